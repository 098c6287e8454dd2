"""Streaming views of the service's operational data: job statuses and run timings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.frames import null_safe_join
from tablemill.functions.columns import column
from tablemill.operators.scaling import RUN_ORDER_COLS, scaling_metrics
from tablemill.operators.status import (
    ENTRY_ORDER,
    get_latest_status,
    count_jobs_by_status,
    status_table,
)
from tablemill.storage.batch_tables import KeyedTable
from tablemill.storage.workspace import cached
from tablemill.streaming.live import StreamingResult, for_each_batch


def streaming_status_counts(entries: DataFrame, root: str) -> StreamingResult:
    """Maintain ``count_jobs_by_status`` over a stream of status entries.

    Each job's latest entry is upserted into a table, so late or duplicate entries have no effect.
    A micro-batch writes only its own entries, and jobs are counted at read time.
    """
    jobs_table = status_table(entries.sparkSession, f"{root}/jobs")

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        jobs_table.upsert(batch_id, get_latest_status(batch_df))

    def read_counts() -> DataFrame | None:
        latest_df = jobs_table.read()
        return None if latest_df is None else count_jobs_by_status(latest_df)

    status_df = entries.select("job_id", "status", *ENTRY_ORDER)
    return StreamingResult(
        entries.sparkSession,
        for_each_batch(status_df, root, "append", upsert_batch),
        read_counts,
    )


def streaming_scaling_metrics(
    runs: DataFrame, group_cols: Sequence[str], root: str
) -> StreamingResult:
    """Maintain ``scaling_metrics`` over a stream of runs, correcting for late-arriving baselines.

    A micro-batch reads and recomputes only the groups it contains, and upserts only its own runs
    and the existing runs whose baseline changed.
    """
    table = KeyedTable(
        runs.sparkSession,
        f"{root}/table",
        [*group_cols, "run_id"],
        ["revision"],
        group_cols,
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        combined_df = batch_df.withColumn(
            "stored", F.lit(None).cast("struct<baseline_run_id: bigint>")
        )
        if (existing_df := table.read_like(batch_df)) is not None:
            batch_groups_df = batch_df.select(*map(column, group_cols)).distinct()
            affected_df = null_safe_join(
                existing_df, batch_groups_df, group_cols, "left_semi"
            )
            combined_df = combined_df.union(
                affected_df.select(
                    *map(column, batch_df.columns), F.struct("baseline_run_id")
                )
            )
        with cached(combined_df):
            changed_df = scaling_metrics(
                combined_df, group_cols, RUN_ORDER_COLS
            ).filter("stored IS NULL OR NOT stored.baseline_run_id <=> baseline_run_id")
            table.upsert(
                batch_id,
                changed_df.drop("stored").withColumn("revision", F.lit(batch_id)),
            )

    def read_metrics() -> DataFrame | None:
        metrics_df = table.read()
        return None if metrics_df is None else metrics_df.drop("revision")

    return StreamingResult(
        runs.sparkSession,
        for_each_batch(runs, root, "append", upsert_batch),
        read_metrics,
    )
