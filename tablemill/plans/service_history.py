"""A combined status log covering the full lifecycle of uploads and their requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.plans.intake import ingest_uploads
from tablemill.plans.jobs import StatisticsJob
from tablemill.plans.request_queue import RequestQueue


def process_requests_with_history(
    uploads: DataFrame, requests: DataFrame, root: str
) -> DataFrame:
    """Ingest the uploads, process the requests, and return all status entries under ``root``.

    Each entry has ``job_id``, ``request_id`` (null for upload entries), ``step_no``, ``status``,
    ``written_at`` and ``error``. RUNNING entries also include the job and its settings, and
    FINISHED entries include the result paths. Rerunning completes any pending work without
    duplicating entries.
    """
    ingested = ingest_uploads(uploads, f"{root}/intake")
    upload_log = ingested.select("job_id", "error", F.posexplode("steps")).selectExpr(
        "job_id",
        "pos + 1 AS step_no",
        "col.status",
        "col.written_at",
        "decode(col.status, 'REFUSED', 'the format is not accepted', 'FAILED', error) AS error",
    )

    queue = RequestQueue(uploads.sparkSession, f"{root}/queue", attempt_empty=True)
    queue.serve(requests, uploads)
    setting_exprs = {
        "job": "job",
        "feature_cols": f"IF(job = '{StatisticsJob.name}', NULL, settings.feature_cols)",
        **{name: f"settings.{name}" for name in ("target_col", "k", "max_depth")},
    }
    request_log = queue.log().selectExpr(
        *("job_id", "request_id", "step_no", "status"),
        *(
            f"IF(status = 'RUNNING', {sql}, NULL) AS {name}"
            for name, sql in setting_exprs.items()
        ),
        *("error", "written_at", "table_csv", "summary_json"),
    )
    return request_log.unionByName(upload_log, allowMissingColumns=True)
