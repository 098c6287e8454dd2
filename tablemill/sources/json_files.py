"""Readers for JSON files containing a single object or an array of objects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablemill.functions.columns import let
from tablemill.functions.delimited import decode_text
from tablemill.sources.schemas import Schema, to_struct_type, override_types_by_name
from tablemill.sources.whole_files import read_whole_files

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_json(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    multiline: bool = True,
    *,
    expected: Schema | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Read a JSON file, directory or glob pattern into a DataFrame, preserving nested values.

    Only a document's first top-level value is read. Documents that are truncated or contain
    non-object records yield no rows; ``find_malformed_json`` lists them. Values that do not match
    their column's type become null.

    Args:
        schema: Explicit schema. If omitted, the columns are the union of all keys.
        multiline: If true, each file is one document; otherwise each line is (JSON Lines).
        expected: Type overrides for known columns when the schema is inferred.
        path_column: Name of an optional column containing each row's source file path.
    """
    if schema is None:
        resolved_schema = override_types_by_name(
            infer_json_schema(spark, path, multiline), expected
        )
        schema = StructType(sorted(resolved_schema, key=lambda field: field.name))
    records = F.explode(_records(F.col("file_text"), to_struct_type(schema))).alias(
        "record"
    )
    path_exprs = [F.col("path").alias(path_column)] if path_column else []
    return (
        _read_documents(spark, path, multiline)
        .select("path", records)
        .select(*path_exprs, "record.*")
    )


def infer_json_schema(
    spark: SparkSession, path: str, multiline: bool = True
) -> StructType:
    """Infer a schema from the union of keys in all valid documents, sorted by name."""
    # Given a path, Spark's multiline inference can put every file into one task. A Dataset[String]
    # keeps its partitioning, but PySpark lacks that overload, so call the JVM reader directly.
    documents = _read_documents(spark, path, multiline).select(
        decode_text(F.col("file_text"))
    )
    jvm_dataset = getattr(documents._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**_STRICT_JSON_OPTIONS, mode="DROPMALFORMED")
    return DataFrame(reader._jreader.json(jvm_dataset), spark).schema


def find_malformed_json(files: DataFrame) -> DataFrame:
    """Return the rows with malformed ``file_text``, replacing that column with ``error``."""
    text = F.col("file_text")
    error = F.when(
        text.rlike(r"\S"), "not a whole JSON object or array of objects"
    ).otherwise("the file is empty")
    malformed_df = files.filter(_records(text, StructType()).isNull())
    return malformed_df.withColumn("error", error).drop("file_text")


def _read_documents(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    if multiline:
        return read_whole_files(spark, path)
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS path", "value AS file_text"
    )


def _records(text: Column, schema: StructType) -> Column:
    """Parse a JSON document into an array of structs, or null if it is malformed."""
    parsed = F.from_json(decode_text(text), ArrayType(schema), _STRICT_JSON_OPTIONS)
    return let(parsed, lambda records: F.when(F.forall(records, F.isnotnull), records))
