"""Expressions that parse delimited text into lines, records and fields.

The regexes use possessive quantifiers to avoid backtracking and deep recursion on long fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import let

# Matches the content of a quoted field. Quotes are escaped by doubling; backslashes are literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8, stripping the BOM and replacing invalid bytes with U+FFFD."""
    text = content.cast("string")
    without_bom = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.make_valid_utf8(without_bom)


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping blank ones.

    Handles LF and CRLF line endings, as well as a trailing CR in a truncated file.
    """
    return _drop_blank_lines(F.split(text, r"\r?\n|\r\z"))


def split_records(text: Column, sep: str = ",") -> Column:
    """Split text like ``split_lines``, but preserve line breaks inside quoted fields."""
    sep = re.escape(sep)
    field_pattern = (
        rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^{sep}\r\n]++|\r(?!\n|\z))*+'
    )
    record_pattern = rf"({field_pattern}(?:{sep}{field_pattern})*+)\r?(?:\n|\z)"
    return _drop_blank_lines(F.regexp_extract_all(text, F.lit(record_pattern), 1))


def split_fields(record: Column, sep: str = ",") -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields become null."""
    escaped_sep = re.escape(sep)
    field_pattern = (
        rf'{escaped_sep}((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{escaped_sep}]*+)'
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(sep), record), F.lit(field_pattern), 1
    )
    fields = F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, escaped_sep)
    )
    return F.transform(fields, lambda value: F.when(value != "", value))


def normalize_header_names(fields: Column) -> Column:
    """Name empty header fields ``_cN`` and suffix duplicates with N, the column index."""

    def normalize_names(lower_names: Column) -> Column:
        def normalize_name(field: Column, index: Column) -> Column:
            occurrences = F.size(lower_names) - F.size(
                F.array_remove(lower_names, lower_names[index])
            )
            return (
                F.when(field.isNull(), F.concat(F.lit("_c"), index))
                .when(occurrences > 1, F.concat(field, index))
                .otherwise(field)
            )

        return F.transform(fields, normalize_name)

    return let(F.transform(fields, F.lower), normalize_names)


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'^"({_QUOTED_CONTENT_PATTERN})"?\z'
    unquoted = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(quoted_pattern), unquoted
    ).otherwise(field)


def _drop_blank_lines(lines: Column) -> Column:
    return F.filter(lines, lambda line: line.rlike(r"\S"))
