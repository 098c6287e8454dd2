"""Readers for Parquet tables stored as ``<name>.parquet`` in a data directory."""

import datetime as dt
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.storage.paths import SharedPath
from tablemill.storage.workspace import get_shared_root

BYTES_PER_MICRO_BATCH = 256 * 2**30

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, stored as a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read the table ``name`` as a stream of its existing and newly arriving files."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if not SharedPath(spark, path).is_folder():
        # File streams require a directory or glob, so convert the single file's path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


def iter_monthly_batches(
    df: DataFrame, date_column: str
) -> Iterator[tuple[dt.date, DataFrame]]:
    """Yield one batch per calendar month of ``date_column``, which must be non-null, oldest first.

    Rows are partitioned by month in a single write, so each batch scans only its own partition.
    """
    spark = df.sparkSession
    staging_dir = get_shared_root(spark).new_temporary_child("loads")
    monthly_df = df.withColumn("load_month", F.trunc(date_column, "month"))
    monthly_df.write.partitionBy("load_month").parquet(str(staging_dir), mode="append")
    for partition_name in staging_dir.names():
        month = dt.date.fromisoformat(partition_name.removeprefix("load_month="))
        yield month, spark.read.schema(df.schema).parquet(
            str(staging_dir / partition_name)
        )
