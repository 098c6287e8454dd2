"""Streaming ingestion and data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.operators.statistics import null_percentage, number_statistics
from tablemill.sources.delimited import stream_csv
from tablemill.sources.schemas import Schema
from tablemill.sources.tables import UNLIMITED_FILE_AGE
from tablemill.storage.batch_tables import KeyedTable
from tablemill.storage.file_store import file_id_from_path
from tablemill.streaming.live import (
    StreamingResult,
    for_each_batch,
    build_append_sink,
    build_snapshot_sink,
)

FILES_PER_MICRO_BATCH = 10_000


def streaming_file_ingest(
    spark: SparkSession,
    upload_dir: str,
    schema: Schema,
    root: str,
    files_per_batch: int = FILES_PER_MICRO_BATCH,
) -> StreamingResult:
    """Append the typed rows of each new ``<file_id>.csv`` to a table, adding its ``file_id``."""
    stream = stream_csv(
        spark,
        upload_dir,
        schema,
        path_column="file_id",
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return build_append_sink(
        stream.withColumn("file_id", file_id_from_path("file_id")), root
    )


def live_statistics(
    stream: DataFrame, columns: Sequence[str], root: str
) -> StreamingResult:
    """Maintain ``number_statistics`` over all rows so far. The state is a few values per column."""
    return build_snapshot_sink(
        number_statistics(stream, columns).filter("row_count > 0"), root
    )


def live_daily_nulls(
    stream: DataFrame, time_col: str, date_col: str, root: str
) -> StreamingResult:
    """Maintain each column's ``null_percentage`` per day of ``time_col``, output as ``date_col``.

    The state is one row per day, and a micro-batch upserts only the days it contains.
    """
    dated_df = stream.withColumn(date_col, F.to_date(column(time_col)))
    # A day's row count increases monotonically, so it serves as the version column for upserts.
    table = KeyedTable(
        stream.sparkSession, f"{root}/table", [date_col, "column_name"], ["row_count"]
    )
    writer = for_each_batch(
        null_percentage(dated_df, by=[date_col]), root, "update", table.upsert
    )
    return StreamingResult(stream.sparkSession, writer, table.read, state_partitions=1)
