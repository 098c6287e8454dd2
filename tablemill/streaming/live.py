"""Streaming sinks and the materialized results they maintain.

The ``checkpoint`` directory under a result's root tracks the stream's progress. Every sink here
handles replayed micro-batches idempotently, so a restart neither loses nor double-counts input.
No watermarks are used, so late rows are always included.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablemill.storage.batch_tables import BatchTable
from tablemill.storage.workspace import cached, intermediate_scope


@dataclass(frozen=True)
class StreamingResult:
    """A stream writer and a ``read`` function returning its output (None before the first batch).

    Spark opens one state store per shuffle partition for every micro-batch. ``state_partitions``
    lets a query with small state avoid the thousands of partitions used on a large cluster.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame | None]
    state_partitions: int | None = None

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start a query that keeps the result up to date until it is stopped."""
        return self._start(processingTime=trigger_interval)

    def catch_up(self) -> DataFrame | None:
        """Process all input that has arrived since the last run, then stop and return the result."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _start(self, **trigger) -> StreamingQuery:
        # A query copies the session config when it starts, so the override can be temporary.
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = self.spark.conf.get(conf_key)
        self.spark.conf.set(conf_key, self.state_partitions or original_partitions)
        try:
            return self.writer.trigger(**trigger).start()
        finally:
            self.spark.conf.set(conf_key, original_partitions)


def for_each_batch(
    stream: DataFrame,
    root: str,
    output_mode: str,
    handler: Callable[[int, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's ID and DataFrame."""

    @intermediate_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_mode == "append":
            handler(batch_id, batch_df)
            return
        # Evaluating the batch updates the aggregation state. This must happen exactly once, whether
        # ``handler`` reads the batch several times or skips it because it is already committed.
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            handler(batch_id, batch_df)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return writer.foreachBatch(process_batch)


def build_snapshot_sink(
    agg_df: DataFrame,
    root: str,
    finalize: Callable[[DataFrame], DataFrame] = lambda state_df: state_df,
    state_partitions: int = 1,
) -> StreamingResult:
    """After each micro-batch, apply ``finalize`` to the full aggregate and store the result."""
    table = BatchTable(agg_df.sparkSession, f"{root}/table")

    def write_snapshot(batch_id: int, state_df: DataFrame) -> None:
        table.replace(batch_id, finalize(state_df))

    writer = for_each_batch(agg_df, root, "complete", write_snapshot)
    return StreamingResult(agg_df.sparkSession, writer, table.read, state_partitions)


def build_append_sink(stream: DataFrame, root: str) -> StreamingResult:
    """Append every row of a stream to a Parquet table, exactly once."""
    spark, path = stream.sparkSession, f"{root}/table"
    writer = stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{root}/checkpoint"
    )
    return StreamingResult(
        spark, writer, lambda: spark.read.schema(stream.schema).parquet(path)
    )
