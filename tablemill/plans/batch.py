"""A batch of jobs that can be interrupted at any point and resumed by a later run."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemill.errors import InvalidColumnsError, NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.plans.jobs import Job
from tablemill.plans.service import JobService

REPORT_SCHEMA = (
    "job string, status string, finished_in int, rows_used bigint, result_rows int"
)


@dataclass(frozen=True)
class JobBatch:
    """An ordered list of jobs and their input tables. ``name`` identifies the batch across runs."""

    service: JobService
    name: str
    steps: Sequence[tuple[Job, DataFrame]]

    def start(self, should_stop: Callable[[Job], bool] | None = None) -> None:
        """Run the jobs that are not FINISHED yet, leaving the others and their files untouched.

        ``should_stop`` is called as each job begins, for example to check for cluster preemption.
        If it returns True, ``JobInterrupted`` is raised. A job with invalid columns or no usable
        rows is recorded as FAILED and does not block the remaining jobs.
        """
        runs_dir = self.service.root / "starts" / self.name
        run_number = len(runs_dir.names()) + 1
        (runs_dir / f"{run_number:06}.json").write_json(
            {"jobs": [job.name for job, _ in self.steps]}
        )
        for job_id, (job, df) in zip(self._job_ids(), self.steps):
            if self.service.status(job_id) != "FINISHED":
                with suppress(InvalidColumnsError, NoUsableRowsError):
                    self.service.run(
                        job_id, job, df, should_stop, finished_in=run_number
                    )

    def report(self) -> DataFrame:
        """Return each job's saved outcome. ``finished_in`` is the run number that completed it."""
        rows = [
            self._outcome(job_id, job)
            for job_id, (job, _) in zip(self._job_ids(), self.steps)
        ]
        return create_local_dataframe(self.service.spark, rows, REPORT_SCHEMA)

    def _outcome(self, job_id: str, job: Job) -> tuple:
        status = self.service.status(job_id)
        if status != "FINISHED":
            return (
                job.name,
                status,
                None,
                self.service.details(job_id).get("rows_used"),
                None,
            )
        result = self.service.result(job_id, job)
        summary = result.summary()
        return (
            job.name,
            status,
            summary["finished_in"],
            summary["rows_used"],
            result.table().count(),
        )

    def _job_ids(self) -> list[str]:
        return [
            f"{self.name}_{position:03}" for position in range(1, len(self.steps) + 1)
        ]
