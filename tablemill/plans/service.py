"""Run a job on a dataset and persist its results, status log and run timings.

All files are stored under one root directory::

    uploads/<job id>/             uploaded files
    results/<job id>/             result table (CSV) and summary (JSON)
    status/<job id>/<entry>.json  job status history
    timings/<run id>.json         run durations
    unreadable/<job id>/          files that produced no rows, with the reason
"""

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.operators.scaling import scaling_metrics
from tablemill.plans.jobs import Job
from tablemill.plans.saved_results import SavedResult
from tablemill.sources.datasets import load_dataset
from tablemill.sources.json_files import find_malformed_json
from tablemill.sources.sinks import write_csv, write_json
from tablemill.storage.file_store import store_text_files
from tablemill.storage.paths import SharedPath

STATUS_SCHEMA = (
    "entry_id bigint, job_id string, status string, written_at timestamp_ntz,"
    " extra string, logged_on date"
)
TIMING_SCHEMA = "run_id bigint, job string, nodes int, duration_sec double"


class JobInterrupted(Exception):
    """Raised when the caller requests a stop. The job stays RUNNING so it can be resumed."""


class JobService:
    """Runs jobs and stores their results and metadata under ``root``.

    ``nodes`` is the cluster size recorded with each timing. It defaults to the executor count.
    """

    def __init__(self, spark: SparkSession, root: str, nodes: int | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.nodes = nodes or _executor_count(spark)

    def submit_files(
        self, files_df: DataFrame, file_type: str, job: Job, **options
    ) -> SavedResult:
        """Store a DataFrame of ``file_id`` and ``file_text`` as one dataset and run the job on it.

        ``options`` are passed to the reader for ``file_type``. Errors are logged and re-raised.
        """
        job_id = self._receive()
        upload_dir = str(self.root / "uploads" / job_id)
        with self._recording_failure(job_id):
            store_text_files(files_df, upload_dir, file_type)
            if file_type == "json":
                write_json(
                    find_malformed_json(files_df),
                    str(self.root / "unreadable" / job_id),
                )
        return self._load_and_run(job_id, upload_dir, file_type, job, options)

    def submit_path(
        self, path: str, job: Job, format: str | None = None, **options
    ) -> SavedResult:
        """Run the job on an existing file or directory. See ``load_dataset``."""
        return self._load_and_run(self._receive(), path, format, job, options)

    def run(
        self,
        job_id: str,
        job: Job,
        df: DataFrame,
        should_stop: Callable[[Job], bool] | None = None,
        **metadata: Any,
    ) -> SavedResult:
        """Run a job, moving it from RUNNING to FINISHED. ``metadata`` is added to its summary.

        A result saved by a previous attempt is reused instead of recomputed.
        """
        saved_result = self.result(job_id, job)
        self.record(job_id, "RUNNING", job=job.name, **job.settings())
        if should_stop is not None and should_stop(job):
            raise JobInterrupted(job_id)
        with self._recording_failure(job_id):
            if not saved_result.folder.exists():
                self._run_and_save(job, df, saved_result.folder, metadata)
        self.record(
            job_id,
            "FINISHED",
            table_csv=saved_result.table_path,
            summary_json=saved_result.summary_path,
        )
        return saved_result

    def result(self, job_id: str, job: Job) -> SavedResult:
        """Return a handle to the job's result files, which may not exist yet."""
        return SavedResult(self.root / "results" / job_id, job)

    def record(self, job_id: str, status: str, **details: Any) -> None:
        """Append an entry to the job's status log."""
        status_dir = self.root / "status" / job_id
        entry_id = len(status_dir.names()) + 1
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        (status_dir / f"{entry_id:06}.json").write_json(
            {
                "entry_id": entry_id,
                "job_id": job_id,
                "status": status,
                "written_at": now.isoformat(),
                "extra": json.dumps(details, ensure_ascii=False) if details else None,
                "logged_on": now.date().isoformat(),
            }
        )

    def status(self, job_id: str) -> str | None:
        """Return the job's current status, or None if the job is unknown."""
        return self._latest_entry(job_id).get("status")

    def details(self, job_id: str) -> dict[str, Any]:
        """Return the details recorded with the job's current status."""
        return json.loads(self._latest_entry(job_id).get("extra") or "{}")

    def status_log(self) -> DataFrame:
        """Return the status entries of all jobs in the schema ``operators.status`` expects."""
        reader = self.spark.read.schema(STATUS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json(str(self.root / "status"))

    def timings(self) -> DataFrame:
        """Return all runs with speedup and efficiency against each job's single-node baseline."""
        runs = self.spark.read.schema(TIMING_SCHEMA).json(str(self.root / "timings"))
        return scaling_metrics(runs)

    def _latest_entry(self, job_id: str) -> dict[str, Any]:
        status_dir = self.root / "status" / job_id
        file_names = status_dir.names()
        return (status_dir / file_names[-1]).read_json() if file_names else {}

    def _receive(self) -> str:
        job_id = f"{dt.datetime.now(dt.UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        self.record(job_id, "RECEIVED")
        return job_id

    def _load_and_run(
        self,
        job_id: str,
        path: str,
        format: str | None,
        job: Job,
        options: dict[str, Any],
    ) -> SavedResult:
        self.record(job_id, "STORED", file_path=path, file_type=format)
        self.record(job_id, "VALIDATING")
        with self._recording_failure(job_id):
            df = load_dataset(self.spark, path, format, **options)
            if not df.columns:
                raise NoUsableRowsError(f"{path} holds no readable table.")
        self.record(job_id, "READY")
        return self.run(job_id, job, df)

    def _run_and_save(
        self, job: Job, df: DataFrame, output_dir: SharedPath, metadata: dict[str, Any]
    ) -> None:
        start_time = time.perf_counter()
        result = job.run(df)
        timing = self._record_timing(job, time.perf_counter() - start_time)
        summary = {
            **result.summary,
            "rows_used": result.rows_used,
            **timing,
            **metadata,
        }
        with output_dir.drafted() as staging_dir:
            staged_result = SavedResult(staging_dir, job)
            write_csv(result.table.coalesce(1), staged_result.table_path)
            SharedPath(self.spark, staged_result.summary_path).write_json(summary)

    def _record_timing(self, job: Job, duration_sec: float) -> dict[str, Any]:
        run_id = time.time_ns()
        run = {
            "run_id": run_id,
            "job": job.name,
            "nodes": self.nodes,
            "duration_sec": duration_sec,
        }
        (self.root / "timings" / f"{run_id}.json").write_json(run)
        baseline_dir = self.root / "baselines" / job.table_name
        runs = [run]
        baseline_count = baseline_dir.count_numbered()
        if self.nodes == 1:
            (baseline_dir / f"{baseline_count}.json").write_json(run)
        elif baseline_count:
            runs.append((baseline_dir / f"{baseline_count - 1}.json").read_json())
        runs_df = create_local_dataframe(
            self.spark, map(dict.values, runs), TIMING_SCHEMA
        )
        (metrics,) = (
            scaling_metrics(runs_df).filter(F.col("run_id") == run_id).collect()
        )
        return {
            "execution_time_sec": duration_sec,
            "nodes_setting": self.nodes,
            "speedup": metrics.speedup,
            "efficiency": metrics.efficiency,
        }

    @contextmanager
    def _recording_failure(self, job_id: str) -> Iterator[None]:
        try:
            yield
        except NoUsableRowsError as error:
            self.record(job_id, "FAILED", error=str(error), rows_used=error.rows_used)
            raise
        except Exception as error:
            self.record(job_id, "FAILED", error=str(error))
            raise


def _executor_count(spark: SparkSession) -> int:
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    # The list includes the driver, which is the only entry in local mode.
    return max(1, len(executor_infos) - 1)
