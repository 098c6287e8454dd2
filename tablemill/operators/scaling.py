"""Speedup and efficiency metrics for a table of runs with ``nodes`` and ``duration_sec``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.operators.ordered import MIN_BUCKET_ROWS, OrderedGroups, exact_median
from tablemill.storage.workspace import materialize

RUN_ORDER_COLS = ("finished_at", "run_id")


def with_baseline(
    runs_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str] = RUN_ORDER_COLS,
    piece_rows: int = MIN_BUCKET_ROWS,
) -> DataFrame:
    """Add ``baseline_run_id`` and ``baseline_sec`` from the group's latest single-node run so far.

    A single-node run is its own baseline. Both columns are null before the group's first such run.
    """
    sort_key = F.struct(*map(column, order_by)).alias("place")
    single_node_run = F.when(
        F.col("nodes") == 1, F.struct(sort_key, "run_id", "duration_sec")
    )
    groups = OrderedGroups.of(runs_df, by, order_by, piece_rows)
    windowed_df = groups.scan(
        runs_df.withColumn("baseline", single_node_run), maxima=["baseline"]
    )
    baseline = F.coalesce("baseline", "baseline_before")
    return windowed_df.select(
        *map(column, runs_df.columns),
        baseline["run_id"].alias("baseline_run_id"),
        baseline["duration_sec"].alias("baseline_sec"),
    )


def scaling_metrics(
    runs_df: DataFrame,
    by: Sequence[str] = ("job",),
    order_by: str | Sequence[str] = "run_id",
    piece_rows: int = MIN_BUCKET_ROWS,
) -> DataFrame:
    """Add ``baseline_run_id``, ``speedup`` (baseline duration / run duration) and ``efficiency``.

    A single-node run scores 1 and becomes its group's baseline. Any other run scores 0 if the
    baseline is missing or has zero duration, or if its own duration or node count is not positive.
    """
    order_cols = [order_by] if isinstance(order_by, str) else order_by
    is_measurable = "baseline_sec != 0 AND duration_sec > 0 AND nodes > 0"
    speedup_sql = (
        f"IF(nodes = 1, 1D, IF({is_measurable}, baseline_sec / duration_sec, 0D))"
    )
    return (
        with_baseline(runs_df, by, order_cols, piece_rows)
        .withColumn("speedup", F.expr(speedup_sql))
        .withColumn("efficiency", F.expr("speedup / greatest(nodes, 1)"))
        .drop("baseline_sec")
    )


def scaling_summary(runs_df: DataFrame, piece_rows: int = MIN_BUCKET_ROWS) -> DataFrame:
    """Compare node counts per job, measuring each run against a baseline on the same ``dataset``.

    A run is comparable if its dataset is not null and its duration, baseline duration and node
    count are positive. Returns one row per ``job`` and ``nodes``, with the means and the exact
    median speedup of the comparable runs.
    """
    keys = ["job", "nodes"]
    is_comparable = (
        "dataset IS NOT NULL AND baseline_sec > 0 AND duration_sec > 0 AND nodes > 0"
    )
    speedups_df = materialize(
        with_baseline(runs_df, ["job", "dataset"], piece_rows=piece_rows).selectExpr(
            *keys,
            f"IF({is_comparable}, duration_sec, NULL) AS duration_sec",
            f"IF({is_comparable}, baseline_sec / duration_sec, NULL) AS speedup",
        )
    )
    means_df = speedups_df.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        F.count("speedup").alias("comparable_runs"),
        F.avg("duration_sec").alias("mean_duration_sec"),
        F.avg("speedup").alias("mean_speedup"),
    )
    medians_df = exact_median(speedups_df, keys, "speedup", piece_rows)
    return means_df.join(medians_df, keys, "left").select(
        *means_df.columns,
        F.col("median").alias("median_speedup"),
        F.try_divide("mean_speedup", "nodes").alias("mean_efficiency"),
    )
