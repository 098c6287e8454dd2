"""Job history queries over the status log and run timings."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.operators import scaling, status
from tablemill.queries import duckdb_parts as duck
from tablemill.sources.tables import iter_monthly_batches, read_table
from tablemill.storage.workspace import new_output_path


def job_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status log in monthly batches into a table holding the latest entry per job."""
    status_log = read_table(spark, data_dir, "status_log")
    table = status.status_table(spark, new_output_path(spark, "job_status"))
    for month, batch_df in iter_monthly_batches(status_log, "logged_on"):
        table.upsert(month, status.get_latest_status(batch_df))
    table.compact()
    stored_df = table.read()
    latest_df = status_log if stored_df is None else stored_df
    return latest_df.select("job_id", "entry_id", "status", "written_at", "extra")


JOB_STATUS_UPSERT_SQL = """
SELECT DISTINCT ON (job_id) job_id, entry_id, status, written_at, extra FROM status_log
ORDER BY job_id, written_at DESC, entry_id DESC, logged_on DESC
"""


def stalled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stalled jobs with the file path and settings needed to restart them."""
    return status.find_stalled_jobs(read_table(spark, data_dir, "status_log"))


STALLED_JOBS_SQL = """
WITH entries AS (SELECT *, try_cast(extra AS JSON) AS e FROM status_log),
latest AS (
    SELECT DISTINCT ON (job_id) * FROM entries
    ORDER BY job_id, written_at DESC, entry_id DESC, logged_on DESC),
uploads AS (
    SELECT DISTINCT ON (job_id) job_id,
           if(json_type(e, 'file_path') = 'VARCHAR', e->>'file_path', NULL) AS file_path
    FROM entries WHERE status = 'STORED'
    ORDER BY job_id, written_at DESC, entry_id DESC, logged_on DESC)
SELECT job_id, status, written_at AS stalled_since, file_path,
       if(json_type(e, 'job') = 'VARCHAR', e->>'job', NULL) AS job,
       if(json_type(e, 'k') LIKE '%BIGINT', try_cast(e->>'k' AS INT), NULL) AS k,
       if(json_type(e, 'max_depth') LIKE '%BIGINT', try_cast(e->>'max_depth' AS INT), NULL)
           AS max_depth,
       if(json_type(e, 'y') = 'VARCHAR', e->>'y', NULL) AS target_col,
       CASE WHEN json_type(e, 'cols') = 'ARRAY' THEN e->>'$.cols[*]'
            WHEN json_type(e, 'x') = 'ARRAY' THEN e->>'$.x[*]' END AS feature_cols
FROM latest LEFT JOIN uploads USING (job_id)
WHERE status IN ('RECEIVED', 'STORED', 'VALIDATING', 'RUNNING')
  AND written_at < (SELECT max(written_at) - INTERVAL 1 HOUR FROM status_log)
"""


def status_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stage durations and status transitions, including where jobs fail or stall."""
    return status.compute_stage_durations(read_table(spark, data_dir, "status_log"))


STATUS_STAGE_TIMES_SQL = """
WITH entries AS (
    SELECT DISTINCT ON (entry_id) *, try_cast(extra AS JSON) AS e FROM status_log
    ORDER BY entry_id, logged_on DESC),
stages AS (
    SELECT status,
           if(status = 'RUNNING' AND json_type(e, 'job') = 'VARCHAR', e->>'job', NULL) AS job,
           lead(status) OVER in_order AS next_status,
           (epoch_us(lead(written_at) OVER in_order) - epoch_us(written_at)) / 1e6 AS seconds
    FROM entries WINDOW in_order AS (PARTITION BY job_id ORDER BY written_at, entry_id))
SELECT status, job, next_status, count(*) AS entries, avg(seconds) AS mean_sec,
       median(seconds) AS median_sec, max(seconds) AS max_sec
FROM stages GROUP BY ALL
"""


def scaling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speedup and efficiency against the latest single-node run per session and job."""
    runs = read_table(spark, data_dir, "run_timings")
    return scaling.scaling_metrics(
        runs, ["session_id", "job"], scaling.RUN_ORDER_COLS
    ).select(
        "run_id", "session_id", "job", "nodes", "duration_sec", "speedup", "efficiency"
    )


SCALING_METRICS_SQL = f"""
SELECT run_id, session_id, job, nodes, duration_sec, {duck.SPEEDUP_METRICS}
FROM {duck.runs_with_baseline("session_id, job")}
"""


def scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare node counts per job, measuring each run against a baseline on the same dataset."""
    return scaling.scaling_summary(read_table(spark, data_dir, "run_timings"))


SCALING_SUMMARY_SQL = f"""
SELECT job, nodes, count(*) AS runs, count(speedup) AS comparable_runs,
       avg(duration_sec) FILTER (speedup IS NOT NULL) AS mean_duration_sec,
       avg(speedup) AS mean_speedup, median(speedup) AS median_speedup,
       avg(speedup / nodes) AS mean_efficiency
FROM (
    SELECT *, if(dataset IS NOT NULL AND baseline.sec > 0 AND duration_sec > 0 AND nodes > 0,
                 baseline.sec / duration_sec, NULL) AS speedup
    FROM {duck.runs_with_baseline("job, dataset")})
GROUP BY 1, 2
"""
