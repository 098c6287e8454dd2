"""CSV and JSON writers whose output round-trips intact. Executors write the part files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tablemill.functions.columns import column
from tablemill.functions.text_types import LOSSLESS_TIMESTAMP_FORMATS
from tablemill.sources.delimited import CSV_DIALECT
from tablemill.sources.schemas import Schema

JSON_ARRAY_BYTES = 16 * 2**20

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_OPTIONS = {**LOSSLESS_TIMESTAMP_FORMATS, "ignoreNullFields": "false"}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_csv(df: DataFrame, path: str, mode: str = "error", sep: str = ",") -> None:
    """Write a directory of UTF-8 CSV files, each with a header row.

    Nested values are serialized as JSON. Empty strings and nulls both become empty fields.
    """
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    flat_df = df.withColumns(
        {name: F.to_json(column(name), _JSON_OPTIONS) for name in nested_columns}
    )
    writer = flat_df.write.options(
        **_CSV_OPTIONS, **LOSSLESS_TIMESTAMP_FORMATS, sep=sep, emptyValue=""
    )
    writer.csv(path, mode=mode)


def read_saved_csv(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read ``write_csv`` output with its original flat schema, or as strings if none is given."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path, schema=schema)


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a directory of JSON Lines files, with explicit nulls and unescaped non-ASCII text."""
    df.write.options(**_JSON_OPTIONS).json(path, mode=mode)


def read_saved_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read ``write_json`` output with its original schema."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def write_json_arrays(
    df: DataFrame, path: str, mode: str = "error", file_bytes: int = JSON_ARRAY_BYTES
) -> None:
    """Write a directory of files, each containing one JSON array of about ``file_bytes`` bytes."""

    def build_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer += batch.column(0).to_pylist()
            buffered_bytes += batch.nbytes
            if buffered_bytes >= file_bytes:
                yield _json_array(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _json_array(buffer)

    json_df = df.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("object"))
    documents = json_df.mapInArrow(build_json_arrays, "document string")
    documents.write.mode(mode).option("maxRecordsPerFile", 1).text(path)


def _json_array(json_objects: list[str]) -> pa.RecordBatch:
    return pa.record_batch({"document": ["[" + ",\n".join(json_objects) + "]"]})
