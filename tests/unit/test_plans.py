"""Tests for job outputs, status logging and recovery from interruptions."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablemill.__main__ import main
from tablemill.errors import InvalidColumnsError, NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.operators.splits import is_held_out
from tablemill.plans import intake, service
from tablemill.plans.batch import JobBatch
from tablemill.plans.incremental import StoredStatistics
from tablemill.plans.jobs import (
    DecisionTreeJob,
    ItemsetsJob,
    KMeansJob,
    LinearRegressionJob,
    StatisticsJob,
)
from tablemill.plans.quarantine import load_with_quarantine
from tablemill.plans.service import JobService, JobInterrupted
from tablemill.sources.delimited import read_validated_csv
from tests.support.tables import assert_same_rows

CSV = "x,prediction,label\n" + "".join(
    f"{x},{2 * x + 1},{'ab'[x % 2]}\n" for x in range(40)
)
TIMING_KEYS = {
    "rows_used",
    "execution_time_sec",
    "nodes_setting",
    "speedup",
    "efficiency",
}


@pytest.fixture(scope="module")
def files(spark):
    return create_local_dataframe(
        spark, [(1, CSV), (2, "")], "file_id bigint, file_text string"
    )


@pytest.fixture(scope="module")
def uploads(spark):
    rows = [
        ("1", "../a\\b.CSV", CSV.encode()),
        ("2", "b.json", b"[{"),
        ("3", "c.xlsx", b""),
    ]
    return create_local_dataframe(
        spark, rows, "job_id string, file_name string, file_bytes binary"
    )


def raise_cluster_failure(*_):
    raise OSError("lost the cluster")


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def collect_statuses(job_service: JobService) -> list[str]:
    return [
        entry.status for entry in job_service.status_log().orderBy("entry_id").collect()
    ]


@pytest.mark.parametrize(
    ("job", "header", "summary"),
    [
        (
            StatisticsJob(),
            "summary,x,prediction,label",
            {"rows", "columns", "dtypes", "null_percentage"},
        ),
        (KMeansJob(), "Cluster ID,x,prediction", {"k", "columns"}),
        (
            LinearRegressionJob("prediction", ["x"]),
            "Feature,Coefficient",
            {"intercept"},
        ),
        (
            DecisionTreeJob("x", ["prediction"], 2),
            "prediction,Predicted x",
            {"max_depth"},
        ),
        (ItemsetsJob(["label"]), "items,freq", {"minSupport", "minConfidence"}),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_job_saves_table_summary_and_statuses(
    spark, files, tmp_path, job, header, summary
):
    job_service = JobService(spark, str(tmp_path))
    result = job_service.submit_files(files, "csv", job)
    (part_file,) = Path(result.table_path).glob("part-*")
    first_line, *rows = part_file.read_text().splitlines()
    assert first_line == header and rows
    assert (
        set(json.loads(Path(result.summary_path).read_text())) == summary | TIMING_KEYS
    )
    assert collect_statuses(job_service) == [
        "RECEIVED",
        "STORED",
        "VALIDATING",
        "READY",
        "RUNNING",
        "FINISHED",
    ]


def test_job_with_invalid_columns_is_logged_as_failed(spark, files, tmp_path):
    job_service = JobService(spark, str(tmp_path))
    with pytest.raises(InvalidColumnsError):
        job_service.submit_files(files, "csv", KMeansJob(["x", "label"]))
    assert (
        "not numeric"
        in job_service.status_log().filter("status = 'FAILED'").first().extra
    )
    assert not (tmp_path / "results").exists()


def test_unreadable_files_fail_validation(spark, files, tmp_path):
    job_service = JobService(spark, str(tmp_path))
    with pytest.raises(NoUsableRowsError):
        job_service.submit_files(files, "json", StatisticsJob())
    assert collect_statuses(job_service) == [
        "RECEIVED",
        "STORED",
        "VALIDATING",
        "FAILED",
    ]
    unreadable_df = spark.read.json(
        str(tmp_path / "unreadable"), recursiveFileLookup=True
    )
    assert_same_rows(unreadable_df.select("file_id"), [(1,), (2,)])


def test_speedup_uses_earlier_single_node_run_as_baseline(spark, tmp_path):
    def run_and_summarize(nodes: int) -> dict:
        job_service = JobService(spark, str(tmp_path), nodes)
        return job_service.run(f"on_{nodes}", StatisticsJob(), spark.range(9)).summary()

    baseline = run_and_summarize(1)
    scaled = run_and_summarize(4)
    assert scaled["speedup"] == pytest.approx(
        baseline["execution_time_sec"] / scaled["execution_time_sec"]
    )
    assert scaled["efficiency"] == pytest.approx(scaled["speedup"] / 4)


def test_batch_resumes_after_interruption_and_write_failure(
    spark, tmp_path, monkeypatch
):
    df = spark.range(20).selectExpr("id AS x", "2 * id AS y")
    steps = [
        (StatisticsJob(), df),
        (KMeansJob(["x"]), df),
        (LinearRegressionJob("y", ["x"]), df),
    ]
    batch = JobBatch(JobService(spark, str(tmp_path)), "batch", steps)
    with pytest.raises(JobInterrupted):
        batch.start(should_stop=lambda job: job.name == "Linear Regression")
    assert [row.status for row in batch.report().collect()] == [
        "FINISHED",
        "FAILED",
        "RUNNING",
    ]
    mtimes_before = snapshot_mtimes(tmp_path / "results")

    write_csv = service.write_csv
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            service, "write_csv", lambda *args: raise_cluster_failure(write_csv(*args))
        )
        batch.start()
    assert snapshot_mtimes(tmp_path / "results") == mtimes_before

    batch.start()
    assert mtimes_before.items() < snapshot_mtimes(tmp_path / "results").items()
    assert_same_rows(
        batch.report().drop("job"),
        [("FINISHED", 1, 20, 5), ("FAILED", None, None, None), ("FINISHED", 3, 20, 1)],
    )


def test_job_without_training_rows_fails_and_reports_row_count(spark, tmp_path):
    holdout_df = (
        spark.range(50)
        .filter(is_held_out("id"))
        .limit(2)
        .selectExpr("id", "2 * id AS y")
    )
    steps = [
        (KMeansJob(), holdout_df.limit(0)),
        (DecisionTreeJob("y", ["id"], key="id"), holdout_df),
    ]
    batch = JobBatch(JobService(spark, str(tmp_path)), "batch", steps)
    batch.start()
    assert_same_rows(
        batch.report().drop("job"),
        [("FAILED", None, row_count, None) for row_count in (0, 2)],
    )


def test_ingest_uploads_is_idempotent(uploads, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(intake, "load_uploads", raise_cluster_failure)
        intake.ingest_uploads(uploads, str(tmp_path))
    mtimes_before = snapshot_mtimes(tmp_path / "uploads")
    assert sorted(path.name for path in mtimes_before) == ["1_..ab.CSV", "2_b.json"]
    assert (tmp_path / "uploads" / "1_..ab.CSV").read_text() == CSV

    for batch_df in (uploads.filter("job_id = '1'"), uploads, uploads):
        status_df = intake.ingest_uploads(batch_df, str(tmp_path))
    assert snapshot_mtimes(tmp_path / "uploads") == mtimes_before
    assert_same_rows(
        status_df.selectExpr("job_id", "status", "error IS NOT NULL"),
        [("1", "READY", False), ("2", "FAILED", True), ("3", "REFUSED", False)],
    )


def make_requests_df(spark, rows):
    schema = "request_id long, job_id string, job string, feature_cols array<string>"
    return create_local_dataframe(
        spark, rows, f"{schema}, target_col string"
    ).selectExpr("*", "1 AS nodes", "int(NULL) AS k", "int(NULL) AS max_depth")


def make_uploads_df(spark, csv_by_job_id: dict[str, str]):
    rows = [
        (job_id, "made-up.csv", text.encode()) for job_id, text in csv_by_job_id.items()
    ]
    return create_local_dataframe(
        spark, rows, "job_id string, file_name string, file_bytes binary"
    )


def test_stored_file_path_resolves_name_exceeding_filesystem_limit(spark, tmp_path):
    upload_df = make_uploads_df(spark, {"1": CSV}).withColumn(
        "file_name", F.lit("é" * 200 + ".csv")
    )
    stored_name = intake.ingest_uploads(upload_df, str(tmp_path)).first().stored_name
    assert (
        Path(intake.stored_file_path(spark, str(tmp_path), stored_name)).read_text()
        == CSV
    )


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic file with one valid record and two intentionally malformed records.
    (tmp_path / "a.csv").write_text('n,reason\n1,ok\ntwo,"x\ny"\n3\n')
    records = read_validated_csv(spark, str(tmp_path / "a.csv"), "n int, reason string")
    counts = load_with_quarantine(
        records.selectExpr("*", "7L AS file_id"), str(tmp_path)
    )
    assert_same_rows(counts, [(7, 3, 1, 1, 1)])
    assert_same_rows(spark.read.parquet(str(tmp_path / "good")), [(7, 1, "ok")])
    expected_quarantined = [
        (7, 2, "bad_value", 'two,"x\ny"'),
        (7, 3, "wrong_width", "3"),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), expected_quarantined
    )


def test_stored_statistics_merge_ignores_duplicate_loads(spark, tmp_path):
    for load_id, df in [
        ("a", spark.range(2)),
        ("b", spark.range(2, 3)),
        ("a", spark.range(2)),
    ]:
        stored_stats = StoredStatistics(spark, str(tmp_path), ["id"])
        stored_stats.merge(load_id, df)
    assert_same_rows(
        stored_stats.current(), [("b", "id", 3, 0.0, 3, 1.0, 1.0, 0.0, 2.0)]
    )


def test_cli_runs_job_or_reports_error(spark, tmp_path, capsys):
    (tmp_path / "data.csv").write_text(CSV)
    common_args = [str(tmp_path / "data.csv"), "--out", str(tmp_path / "out")]
    assert (
        main(["linear", *common_args, "--target", "prediction", "--features", "x"]) == 0
    )
    assert "Coefficient" in capsys.readouterr().out
    assert main(["kmeans", *common_args, "--columns", "x", "nothing"]) == 1
    assert "no column 'nothing'" in capsys.readouterr().err
