"""Derive job state from a status log that may contain late or duplicate entries.

A log has ``job_id``, ``entry_id``, ``status``, ``written_at``, ``extra`` (a JSON string with the
entry's details) and ``logged_on`` (the ingestion date).
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.frames import null_safe_join, get_latest_per_key
from tablemill.operators.ordered import MIN_BUCKET_ROWS, OrderedGroups, exact_median
from tablemill.storage.batch_tables import KeyedTable
from tablemill.storage.workspace import materialize

ENTRY_ORDER = ("written_at", "entry_id", "logged_on")
UNFINISHED_STATUSES = ("RECEIVED", "STORED", "VALIDATING", "RUNNING")


def get_latest_status(log_df: DataFrame) -> DataFrame:
    """Return the latest log entry for each job."""
    return get_latest_per_key(log_df, ["job_id"], ENTRY_ORDER)


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of latest entries per job. Upsert each batch's ``get_latest_status``."""
    return KeyedTable(spark, path, ["job_id"], ENTRY_ORDER)


def count_jobs_by_status(latest_df: DataFrame) -> DataFrame:
    """Count ``jobs`` per status, with the ``written_at`` range. Expects one entry per job."""
    return latest_df.groupBy("status").agg(
        F.count("*").alias("jobs"),
        F.min("written_at").alias("oldest_written_at"),
        F.max("written_at").alias("newest_written_at"),
    )


def find_stalled_jobs(
    log_df: DataFrame, timeout: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Return stalled jobs with the file path and settings needed to restart them.

    A job is stalled if its latest status is in ``UNFINISHED_STATUSES`` and was written more than
    ``timeout`` before the newest log entry. Missing, malformed or wrongly typed fields are null.
    """
    entry = F.struct(*ENTRY_ORDER, "status", "extra")
    jobs_df = log_df.groupBy("job_id").agg(
        F.max(entry).alias("latest"),
        F.max(F.when(F.col("status") == "STORED", entry)).alias("stored"),
    )
    cutoff = log_df.select(F.max("written_at") - F.lit(timeout)).scalar()
    stalled_df = jobs_df.filter(
        F.col("latest.status").isin(*UNFINISHED_STATUSES)
        & (F.col("latest.written_at") < cutoff)
    )
    parsed_df = stalled_df.withColumns(
        {
            "settings": _parse_json_strict("latest.extra"),
            "upload": _parse_json_strict("stored.extra"),
        }
    )
    return parsed_df.select(
        "job_id",
        "latest.status",
        F.col("latest.written_at").alias("stalled_since"),
        _get_typed_field("upload", "file_path", "string").alias("file_path"),
        _get_typed_field("settings", "job", "string").alias("job"),
        _get_typed_field("settings", "k", "int").alias("k"),
        _get_typed_field("settings", "max_depth", "int").alias("max_depth"),
        _get_typed_field("settings", "y", "string").alias("target_col"),
        F.coalesce(
            _get_typed_field("settings", "cols", "array<string>"),
            _get_typed_field("settings", "x", "array<string>"),
        ).alias("feature_cols"),
    )


def compute_stage_durations(
    log_df: DataFrame, piece_rows: int = MIN_BUCKET_ROWS
) -> DataFrame:
    """Aggregate the time until each job's next entry, by ``status``, ``job`` and ``next_status``.

    ``job`` is set only for RUNNING entries. A job's last entry has a null next status and duration.
    Entries are deduplicated by ``entry_id``, keeping the latest arrival.
    """
    job = F.when(
        F.col("status") == "RUNNING", _get_typed_field("settings", "job", "string")
    ).alias("job")
    parsed_df = log_df.withColumn("settings", _parse_json_strict("extra"))
    entries_df = parsed_df.select("job_id", *ENTRY_ORDER, "status", job)
    deduped_df = materialize(
        get_latest_per_key(entries_df, ["entry_id"], ["logged_on"])
    )

    order_cols = ["written_at", "entry_id"]
    entry_structs_df = deduped_df.withColumn(
        "entry", F.struct(*order_cols, "status", "job")
    )
    job_groups = OrderedGroups.of(deduped_df, ["job_id"], order_cols, piece_rows)
    windowed_df = job_groups.scan(entry_structs_df, maxima=["entry"])
    duration_sql = (
        "timestampdiff(MICROSECOND, entry_before.written_at, written_at) / 1e6"
    )
    transitions_df = windowed_df.selectExpr(
        f"""stack(2, entry_before, status, {duration_sql},
            IF(entry_id = entry_overall.entry_id, entry, NULL), NULL, NULL)
            AS (entry, next_status, seconds)"""
    )
    non_null_df = transitions_df.filter("entry IS NOT NULL")
    stages_df = materialize(
        non_null_df.select("entry.status", "entry.job", "next_status", "seconds")
    )

    keys = ["status", "job", "next_status"]
    agg_exprs = (
        "count(*) AS entries",
        "avg(seconds) AS mean_sec",
        "max(seconds) AS max_sec",
    )
    summary_df = stages_df.groupBy(keys).agg(*map(F.expr, agg_exprs))
    joined_df = null_safe_join(
        summary_df, exact_median(stages_df, keys, "seconds", piece_rows), keys, "left"
    )
    return joined_df.selectExpr(
        *keys, "entries", "mean_sec", "median AS median_sec", "max_sec"
    )


def _parse_json_strict(json_col: str) -> Column:
    """Parse a string column as a variant, returning null unless it is exactly one JSON value.

    Spark ignores trailing content after the first value. Wrapping the input in an object turns
    that content into a parse error.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit('{"value":'), json_col, F.lit(',"end":true}'))
    )
    is_fully_parsed = F.try_variant_get(wrapped, "$.end", "boolean")
    return F.when(is_fully_parsed, F.try_variant_get(wrapped, "$.value", "variant"))


def _get_typed_field(variant_col: str, key: str, data_type: str) -> Column:
    """Extract ``key`` from a variant, returning null unless its JSON type matches ``data_type``."""
    json_types = {
        "string": ["STRING"],
        "int": ["BIGINT"],
        "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
    }
    actual_type = F.schema_of_variant(
        F.try_variant_get(variant_col, f"$.{key}", "variant")
    )
    value = F.try_variant_get(variant_col, f"$.{key}", data_type)
    return F.when(actual_type.isin(json_types[data_type]), value)
