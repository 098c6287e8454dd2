"""Readers for CSV and TSV files with a header row."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from tablemill.functions.columns import quote_identifier
from tablemill.functions.delimited import (
    decode_text,
    normalize_header_names,
    split_fields,
    split_records,
)
from tablemill.functions.text_types import infer_column_type, parse_text_sql
from tablemill.sources.schemas import (
    Schema,
    to_struct_type,
    override_types_by_position,
    build_string_schema,
)
from tablemill.sources.whole_files import read_whole_files

logger = logging.getLogger(__name__)

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"header": True, "escape": '"'}

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

# Use two Unicode noncharacters as the delimiter and disable quoting to read whole lines.
_RAW_LINE_OPTIONS = {"sep": "\uffff\ufffe", "quote": "", "lineSep": "\n"}
_LINE_WITHOUT_CR = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
_MAX_REPORTED_HEADERS = 5

# Takes a field count and returns ``path`` plus that many string columns (``field_0``, ...).
FieldReader = Callable[[int], DataFrame]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    expected: Schema | None = None,
    path_column: str | None = None,
    **options,
) -> DataFrame:
    """Read a CSV file, directory or glob pattern into a typed DataFrame.

    Fields map by position: short rows are padded with nulls and long rows are truncated. Empty
    fields and values that cannot be cast become null. Large files are split across tasks.

    Args:
        schema: Explicit schema. If omitted, names come from the most common header and types
            are inferred from all values, each requiring an extra pass.
        expected: Name and type overrides for the leading columns when the schema is inferred.
        path_column: Name of an optional column containing each row's source file path.
        options: Spark CSV reader options, such as ``multiline=True`` for quoted line breaks.
    """
    read_fields = _make_field_reader(spark.read, path, options)
    if schema is None:
        names = _most_common_header(spark, path, options.get("sep", ","))
        schema = override_types_by_position(
            _infer_column_types(names, read_fields), expected
        )
    return _cast_fields(read_fields, to_struct_type(schema), path_column)


def read_tsv(
    spark: SparkSession, path: str, schema: Schema | None = None, **options
) -> DataFrame:
    """Read TSV files into a typed DataFrame. Accepts the same arguments as ``read_csv``."""
    return read_csv(spark, path, schema, sep="\t", **options)


def stream_csv(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    path_column: str | None = None,
    **options,
) -> DataFrame:
    """Stream CSV files from a directory, using the same casting rules as ``read_csv``."""
    return _cast_fields(
        _make_field_reader(spark.readStream, input_dir, options),
        to_struct_type(schema),
        path_column,
    )


def infer_csv_schema(spark: SparkSession, path: str, **options) -> StructType:
    """Infer a schema from the most common header and all values; empty if there is no header."""
    names = _most_common_header(spark, path, options.get("sep", ","))
    return _infer_column_types(names, _make_field_reader(spark.read, path, options))


def read_validated_csv(
    spark: SparkSession, path: str, schema: Schema, sep: str = ","
) -> DataFrame:
    """Read spreadsheet-style CSV files and validate each record against a schema.

    Line breaks in quoted fields are preserved exactly, so each file must be read whole.
    Returns one row per record: ``path``, ``record_no``, ``record_text``, the typed
    ``record`` and its ``problem``, which is null, ``wrong_width`` or ``bad_value``.
    """
    schema = to_struct_type(schema)
    raw_records = split_records(decode_text(F.col("file_text")), sep)
    records = (
        read_whole_files(spark, path)
        .select("path", F.posexplode(raw_records).alias("record_no", "record_text"))
        .filter("record_no > 0")
        .withColumn("fields", split_fields(F.col("record_text"), sep))
    )
    cast_sql = ", ".join(
        f"{parse_text_sql(f'get(fields, {i})', field.dataType)} AS {quote_identifier(field.name)}"
        for i, field in enumerate(schema)
    )
    cast_failed_sql = " OR ".join(
        f"(get(fields, {i}) IS NOT NULL AND record.{quote_identifier(field.name)} IS NULL)"
        for i, field in enumerate(schema)
    )
    error_code = F.when(F.size("fields") != len(schema), WRONG_WIDTH).when(
        F.expr(cast_failed_sql), BAD_VALUE
    )
    typed_df = records.withColumn("record", F.expr(f"struct({cast_sql})"))
    return typed_df.withColumn("problem", error_code).drop("fields")


def _most_common_header(spark: SparkSession, path: str, sep: str) -> list[str]:
    """Return the column names of the most common header, breaking ties by code point order."""
    first_splits = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    lines = first_splits.filter(F.col("value").rlike(r"[^\x00-\x20]")).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "monotonically_increasing_id() AS place",
        f"{_LINE_WITHOUT_CR} AS line",
    )
    header_lines = lines.groupBy("file").agg(F.min_by("line", "place").alias("line"))
    names = normalize_header_names(split_fields(decode_text(F.col("line")), sep)).alias(
        "names"
    )
    header_counts = (
        header_lines.select(names)
        .groupBy("names")
        .count()
        .orderBy(F.desc("count"), "names")
    )
    headers = header_counts.take(1 + _MAX_REPORTED_HEADERS)
    for header, file_count in headers[1:]:
        logger.warning(
            "%d of the files have the header %s; loading by position.",
            file_count,
            header,
        )
    return headers[0].names if headers else []


def _infer_column_types(names: list[str], read_fields: FieldReader) -> StructType:
    """Build a schema giving each column the first type that fits all values in its position."""
    if not names:
        return StructType()
    cells = (
        read_fields(len(names))
        .drop("path")
        .selectExpr("posexplode(array(*)) AS (position, value)")
    )
    types = dict(cells.groupBy("position").agg(infer_column_type("value")).collect())
    column_defs = (
        f"{quote_identifier(name)} {types.get(i, 'string')}"
        for i, name in enumerate(names)
    )
    return to_struct_type(", ".join(column_defs))


def _make_field_reader(
    reader: DataFrameReader | DataStreamReader, path: str, options: dict
) -> FieldReader:
    """Build a ``FieldReader`` for a path. Except in multiline mode, calls share one file listing.

    Spark also treats a lone CR as a line ending, so lines are split on LF and parsed individually.
    """
    options = CSV_DIALECT | options

    def build_raw_schema(num_fields: int) -> StructType:
        return build_string_schema(
            f"field_{position}" for position in range(max(num_fields, 1))
        )

    def read_multiline(num_fields: int) -> DataFrame:
        records = (
            reader.schema(build_raw_schema(num_fields)).options(**options).csv(path)
        )
        return records.selectExpr("_metadata.file_path AS path", "*")

    if any(name.lower() == "multiline" and value for name, value in options.items()):
        return read_multiline
    lines = (
        reader.schema("value string").options(**options | _RAW_LINE_OPTIONS).csv(path)
    )

    def parse_lines(num_fields: int) -> DataFrame:
        parsed = F.from_csv(
            F.expr(_LINE_WITHOUT_CR),
            build_raw_schema(num_fields).simpleString(),
            options,
        )
        # The inline generator keeps downstream filters from reparsing the line for each field.
        return lines.select(
            F.col("_metadata.file_path").alias("path"), F.inline(F.array(parsed))
        )

    return parse_lines


def _cast_fields(
    read_fields: FieldReader, schema: StructType, path_column: str | None
) -> DataFrame:
    path_exprs = [f"path AS {quote_identifier(path_column)}"] if path_column else []
    cast_exprs = [
        f"{parse_text_sql(f'field_{position}', field.dataType)} AS {quote_identifier(field.name)}"
        for position, field in enumerate(schema)
    ]
    return read_fields(len(schema)).selectExpr(*path_exprs, *cast_exprs)
