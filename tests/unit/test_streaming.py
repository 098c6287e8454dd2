"""Tests that streaming results do not depend on batch size, arrival order, restarts or replays."""

import os
from pathlib import Path
from statistics import stdev

import numpy as np
import pytest

from tablemill.operators import itemsets, regression, scaling, statistics, status, trees
from tablemill.sources.tables import stream_table
from tablemill.storage.workspace import get_shared_root
from tablemill.streaming import models, monitoring, profiles
from tests.support.tables import assert_same_rows, records


def delete_last_commit(root: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = root / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Stream a DataFrame in three batches, lowest IDs last, with a restart and a batch replay."""

    def run(df, build_pipeline):
        def process_available():
            stream = stream_table(spark, str(tmp_path), "feed", bytes_per_batch=1)
            return build_pipeline(stream, str(tmp_path / "live")).catch_up()

        def append_batch(condition: str) -> None:
            df.where(condition).coalesce(1).write.parquet(
                str(tmp_path / "feed.parquet"), "append"
            )

        append_batch("id >= 200")
        append_batch("id BETWEEN 100 AND 199")
        process_available()
        delete_last_commit(tmp_path / "live")
        append_batch("id < 100")
        return process_available()

    return run


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(300).selectExpr(
        "id",
        "IF(id % 11 = 0, NULL, 100 * (id DIV 100) + sin(id)) AS x",
        "IF(id = 5, double('NaN'), 3 * cos(id) + id / 100) AS y",
        "IF(id >= 280, 'early', IF(id < 50 OR id = 250, 'late', '')) AS label",
        "IF(id % 50 = 0, NULL, timestamp_ntz '2025-01-01' + make_dt_interval(id % 3 * 90)) AS at",
    )


def test_statistics_match_batch(feed, rows):
    result = feed(
        rows, lambda stream, root: profiles.live_statistics(stream, ["x", "y"], root)
    )
    assert_same_rows(result, records(statistics.number_statistics(rows, ["x", "y"])))


def test_stddev_is_accurate_for_large_values_with_small_variance(spark, feed):
    df = spark.range(300).selectExpr(
        "id",
        f"{2**62} + id AS serial",
        f"id - 150 - {10**18} AS around_a_round_number",
        f"CAST({10**30} + id * 0.01 AS DECIMAL(38, 2)) AS amount",
        f"(id - 150) * {2**63 // 151} AS far_apart",
    )
    result = feed(
        df, lambda stream, root: profiles.live_statistics(stream, stream.columns, root)
    )
    expected = dict(zip(df.columns, map(float, map(stdev, zip(*df.collect())))))
    assert dict(result.select("column_name", "stddev").collect()) == pytest.approx(
        expected, rel=1e-8
    )


def test_daily_nulls_match_batch(feed, rows):
    result = feed(
        rows, lambda stream, root: profiles.live_daily_nulls(stream, "at", "day", root)
    )
    dated_df = rows.selectExpr("*", "date(at) AS day")
    assert_same_rows(result, records(statistics.null_percentage(dated_df, ["day"])))


def test_linear_regression_matches_batch(feed, rows):
    result = feed(
        rows,
        lambda stream, root: models.streaming_linear_regression(
            stream, "y", ["x"], root
        ),
    )
    batch_result = regression.fit_linear(rows, "y", ["x"]).table(rows.sparkSession)
    assert_same_rows(result, records(batch_result.drop("rmse", "r2")))


def test_itemsets_match_batch(feed, rows):
    result = records(
        feed(rows, lambda stream, root: models.live_itemsets(stream, ["label"], root))
    )
    assert_same_rows(result, records(itemsets.frequent_itemsets(rows, ["label"])))
    assert sorted(row["items"] for row in result) == [["label-"], ["label-late"]]


def test_kmeans_finds_clusters_arriving_in_separate_batches(feed, rows):
    result = feed(
        rows, lambda stream, root: models.streaming_kmeans(stream, ["x", "y"], 3, root)
    )
    complete_rows = rows.dropna().toPandas()
    expected = [
        (cluster_id, np.array([points.x.mean(), points.y.mean()]), len(points))
        for cluster_id, points in complete_rows.groupby(complete_rows.id // 100)
    ]
    assert_same_rows(result, expected)


def test_tree_predictions_match_batch(spark, feed, rows, tmp_path):
    tree = trees.tree_fit(rows, "y", ["x"], max_depth=1)
    path = str(tmp_path / "tree.json")
    tree.save(spark, path)
    result = feed(
        rows,
        lambda stream, root: models.streaming_tree_predictions(
            stream, path, ["id"], root
        ),
    )
    assert_same_rows(result, records(rows.select("id", tree.prediction())))


def test_status_counts_match_batch(spark, feed):
    status_log = spark.range(300).selectExpr(
        "id",
        "id AS entry_id",
        "string(id % 130) AS job_id",
        "element_at(array('RUNNING', 'FINISHED', 'FAILED'), int(id % 3) + 1) AS status",
        "timestamp_ntz '2025-01-01' + make_dt_interval(0, id % 7) AS written_at",
        "date '2025-01-01' AS logged_on",
    )
    result = feed(status_log, monitoring.streaming_status_counts)
    assert_same_rows(
        result,
        records(status.count_jobs_by_status(status.get_latest_status(status_log))),
    )


def test_late_arriving_baselines_update_stored_scaling_metrics(spark, feed):
    runs = spark.range(300).selectExpr(
        "id",
        "id AS run_id",
        "string(id % 20) AS job",
        "IF(id % 13 = 0, 1, 2) AS nodes",
        "double(id % 9) AS duration_sec",
        "timestamp_ntz '2025-01-01' + make_dt_interval(0, id DIV 50) AS finished_at",
    )
    result = feed(
        runs,
        lambda stream, root: monitoring.streaming_scaling_metrics(
            stream, ["job"], root
        ),
    )
    assert_same_rows(
        result, records(scaling.scaling_metrics(runs, ["job"], scaling.RUN_ORDER_COLS))
    )


def test_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "uploads"
    root = tmp_path / "live"
    input_dir.mkdir()
    pipeline = profiles.streaming_file_ingest(
        spark, str(input_dir), "n int", str(root), files_per_batch=1
    )
    (input_dir / "1.csv").write_text("n\n1\n1\n")
    (input_dir / "2.csv").write_text("n\nx\n")
    pipeline.catch_up()
    delete_last_commit(root)
    (input_dir / "3.csv").write_text("n\n3\n")
    os.utime(input_dir / "3.csv", (1, 1))
    assert_same_rows(pipeline.catch_up(), [(1, 1), (1, 1), (2, None), (3, 3)])


def test_micro_batches_clean_up_intermediate_tables(spark, feed, rows):
    tables_before = get_shared_root(spark).names()
    feed(rows, lambda stream, root: models.live_itemsets(stream, ["label"], root))
    assert get_shared_root(spark).names() == tables_before
