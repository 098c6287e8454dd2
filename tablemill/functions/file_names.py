"""Expressions for parsing and sanitizing user-supplied file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_BYTES = 255


def file_type(file_name: Column) -> Column:
    """Return the file extension, or the whole name if it has no dot, in lowercase."""
    return F.lower(F.substring_index(file_name, ".", -1))


def stored_name(job_id: Column, file_name: Column) -> Column:
    """Build an upload's storage name: the job id, then the file name with slashes removed."""
    return F.concat_ws("_", job_id, F.translate(file_name, "/\\", ""))


def safe_file_name(name: Column) -> Column:
    """Replace a file name with its SHA-256 if it is too long or could allow path traversal."""
    is_unsafe = (F.octet_length(name) > MAX_NAME_BYTES) | name.rlike(
        r"[/\\\x00]|^\.{0,2}\z"
    )
    return F.when(is_unsafe, F.sha2(name, 256)).otherwise(name)
