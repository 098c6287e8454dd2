"""Test run timings and status logs, including skewed groups too large for a single task."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.operators import scaling, status
from tablemill.operators.ordered import OrderedGroups, exact_median
from tablemill.plans.service import STATUS_SCHEMA
from tests.support.tables import assert_same_rows, records


@pytest.fixture(scope="module")
def skewed_runs(spark):
    """Create runs with half the rows in one group, many tied timestamps and few baselines."""
    return spark.range(4000).selectExpr(
        "id AS run_id",
        "'job' AS job",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 101) END AS dataset",
        "IF(id % 499 = 0, 1, 4) AS nodes",
        "double(id % 37 - 1) AS duration_sec",
        "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, 0, id % 3 / 1e6) AS finished_at",
    )


def test_speedup_and_efficiency_edge_cases(spark):
    expected = [
        (1, "a", 2, 6.0, None, 0.0, 0.0),
        (2, "a", 1, 8.0, 2, 1.0, 1.0),
        (3, "a", 2, 5.0, 2, 1.6, 0.8),
        (4, "a", 1, -6.0, 4, 1.0, 1.0),
        (5, "a", 4, 2.0, 4, -3.0, -0.75),
        (6, "a", 8, 0.0, 4, 0.0, 0.0),
        (7, "b", 1, 0.0, 7, 1.0, 1.0),
        (8, "b", 2, 1.0, 7, 0.0, 0.0),
    ]
    schema = "run_id bigint, job string, nodes int, duration_sec double"
    runs_df = create_local_dataframe(spark, [run[:4] for run in expected], schema)
    assert_same_rows(scaling.scaling_metrics(runs_df), expected)


def test_splitting_skewed_group_preserves_results(skewed_runs):
    group_cols = ["job", "dataset"]
    assert (
        OrderedGroups.of(
            skewed_runs, group_cols, scaling.RUN_ORDER_COLS, piece_rows=100
        ).cuts.size
        >= 10
    )
    unsplit_df = scaling.scaling_metrics(
        skewed_runs, group_cols, scaling.RUN_ORDER_COLS
    )
    split_df = scaling.scaling_metrics(
        skewed_runs, group_cols, scaling.RUN_ORDER_COLS, piece_rows=100
    )
    assert_same_rows(split_df, records(unsplit_df))
    summary_df = scaling.scaling_summary(skewed_runs)
    assert_same_rows(
        scaling.scaling_summary(skewed_runs, piece_rows=10), records(summary_df)
    )


def test_small_groups_are_not_split(skewed_runs):
    assert (
        OrderedGroups.of(skewed_runs, ["run_id"], ["finished_at"], piece_rows=100).cuts
        is None
    )


def test_exact_median_matches_spark_median(spark):
    df = spark.range(3001).selectExpr(
        "IF(id < 2000, NULL, id % 40) AS key",
        "IF(id % 9 = 0, NULL, double(id * id % 1009)) AS x",
    )
    expected = records(df.groupBy("key").agg(F.median("x")))
    assert_same_rows(exact_median(df, ["key"], "x", piece_rows=50), expected)


def test_stalled_jobs_ignore_malformed_or_mistyped_details(spark):
    start = dt.datetime(2025, 1, 1)
    # The JSON details are synthetic, and some are deliberately malformed.
    entries = [
        ("good", "STORED", 0, '{"file_path": "old"}'),
        ("good", "STORED", 0, '{"file_path": "new"}'),
        (
            "good",
            "RUNNING",
            1,
            '{"job": "Tree", "max_depth": 4, "y": "p", "x": ["b", "a"]}',
        ),
        (
            "mistyped",
            "RUNNING",
            1,
            '{"job": 7, "k": "3", "max_depth": 2.5, "cols": ["a", 1]}',
        ),
        ("cut", "RUNNING", 1, '{"job": "Tree", "k": 3'),
        ("trailing", "RUNNING", 1, '{"job": "Tree"} x'),
        ("done", "RUNNING", 1, None),
        ("done", "FINISHED", 2, None),
        ("exactly an hour", "RUNNING", 40, None),
        ("newest", "RECEIVED", 100, None),
    ]
    rows = [
        (i, job_id, state, start + dt.timedelta(minutes=minutes), extra, start.date())
        for i, (job_id, state, minutes, extra) in enumerate(entries)
    ]
    stalled_df = status.find_stalled_jobs(
        create_local_dataframe(spark, rows * 2, STATUS_SCHEMA)
    )
    null_detail_rows = [
        (job_id, *[None] * 6) for job_id in ("mistyped", "cut", "trailing")
    ]
    expected = [("good", "new", "Tree", None, 4, "p", ["b", "a"]), *null_detail_rows]
    assert_same_rows(stalled_df.drop("status", "stalled_since"), expected)


def test_splitting_skewed_job_preserves_stage_durations(spark):
    log_df = spark.range(900).selectExpr(
        "id AS entry_id",
        "IF(id < 600, 'hot', string(id % 50)) AS job_id",
        "array('READY', 'RUNNING', 'FINISHED')[int(id % 3)] AS status",
        "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, 0, id * id % 997 / 4) AS written_at",
        """IF(id % 2 = 0, '{"job": "K-Means"}', '{"job": "cut') AS extra""",
        "date '2025-01-01' AS logged_on",
    )
    expected = records(status.compute_stage_durations(log_df.union(log_df)))
    assert sum(row["entries"] for row in expected) == 900
    assert_same_rows(status.compute_stage_durations(log_df, piece_rows=20), expected)
