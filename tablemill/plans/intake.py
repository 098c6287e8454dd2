"""Receiving, storing and validating uploads."""

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.file_names import file_type, safe_file_name, stored_name
from tablemill.functions.text_types import NUMERIC_TYPES
from tablemill.operators.prefilter import prefilter
from tablemill.sources.uploads import ACCEPTED_TYPES, load_uploads
from tablemill.storage.batch_tables import BatchTable
from tablemill.storage.file_store import store_files


def ingest_uploads(uploads: DataFrame, root: str) -> DataFrame:
    """Store and validate the uploads with no status recorded under ``root``. Returns all statuses.

    An upload in an unknown format is REFUSED. All others are stored unchanged in ``root/uploads``
    and marked READY with their shape, or FAILED with an ``error``. ``steps`` holds the timestamped
    status history. Statuses are committed last, so after an interruption the next run stores any
    missing files and records each upload exactly once. File contents are never shuffled.
    """
    received_at = dt.datetime.now(dt.UTC)
    status_table = BatchTable(uploads.sparkSession, f"{root}/status")
    pending = uploads.select("job_id", "file_name")
    if (existing_statuses := status_table.read()) is not None:
        pending = pending.join(existing_statuses, "job_id", "left_anti")
        if pending.isEmpty():
            return existing_statuses
        uploads = prefilter(uploads, pending, "job_id")

    file_format = file_type(F.col("file_name"))
    is_accepted = file_format.isin(*ACCEPTED_TYPES)
    name = F.when(is_accepted, stored_name(F.col("job_id"), F.col("file_name")))
    store_files(
        uploads.filter(is_accepted), f"{root}/uploads", name, F.col("file_bytes")
    )
    stored_at = dt.datetime.now(dt.UTC)

    is_ready = F.col("names").isNotNull()
    status = F.when(is_ready, "READY").when(is_accepted, "FAILED").otherwise("REFUSED")
    prior_statuses = {
        "RECEIVED": received_at,
        "STORED": stored_at,
        "VALIDATING": stored_at,
    }
    final_entry = _status_entry(status, F.current_timestamp())
    history = F.when(
        is_accepted,
        F.array(
            *map(_status_entry, prior_statuses, prior_statuses.values()), final_entry
        ),
    )
    numeric_dtypes = F.filter("dtypes", lambda dtype: dtype.isin(*NUMERIC_TYPES))
    new_statuses = pending.join(
        load_uploads(uploads).schemas(), "job_id", "left"
    ).select(
        "job_id",
        file_format.alias("file_type"),
        status.alias("status"),
        name.alias("stored_name"),
        "row_count",
        F.array_size("names").alias("column_count"),
        F.when(is_ready, F.size(numeric_dtypes)).alias("numeric_count"),
        _file_path(root, name).alias("file_path"),
        "error",
        history.otherwise(F.array(final_entry)).alias("steps"),
    )
    status_table.append(uuid.uuid4().hex, new_statuses)
    return status_table.read()


def stored_file_path(spark: SparkSession, root: str, name: str) -> str:
    """Return the path of the upload with this ``stored_name``, sanitizing invalid file names."""
    return spark.range(1).select(_file_path(root, F.lit(name))).first()[0]


def _file_path(root: str, name: Column) -> Column:
    return F.concat(F.lit(f"{root}/uploads/"), safe_file_name(name))


def _status_entry(status: str | Column, time: dt.datetime | Column) -> Column:
    return F.struct(F.lit(status).alias("status"), F.lit(time).alias("written_at"))
