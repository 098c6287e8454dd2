"""Streaming queries. Each processes all available input and returns the persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.functions.missing import is_complete
from tablemill.operators.trees import tree_fit
from tablemill.queries import duckdb_parts as duck
from tablemill.queries.common import (
    LISTING_FIELDS,
    PRICE_FEATURES,
    TRIP_MEASURES,
    TRIP_PLAN_COLUMNS,
    TRIP_SIZE_COLUMNS,
    empty_on_no_usable_rows,
    stage_upload_files,
)
from tablemill.queries.history import JOB_STATUS_UPSERT_SQL
from tablemill.sources.tables import read_table, stream_table
from tablemill.storage.workspace import new_output_path
from tablemill.streaming import models, monitoring, profiles
from tablemill.streaming.live import build_append_sink

_STREAMED_MEASURES = (*TRIP_MEASURES, "stop_count", "litres_per_km")
_STREAMED_LABELS = ("service", "vehicle", "area_type", "weather")


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new home listings file into a typed table once and return per-file metrics."""
    input_dir = stage_upload_files(spark, data_dir, "listing_files", "csv")
    output_dir = new_output_path(spark, "live_listings")
    listings = profiles.streaming_file_ingest(
        spark, input_dir, LISTING_FIELDS, output_dir
    ).catch_up()
    file_stats = listings.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_complete(listings.schema)).alias("complete_rows"),
        F.min("listed_on").alias("first_listed_on"),
        F.max("listed_on").alias("last_listed_on"),
    )
    files = read_table(spark, data_dir, "listing_files").select("file_id")
    return files.join(file_stats, "file_id", "left").fillna(0)


def stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running statistics for eight delivery measures."""
    deliveries = stream_table(spark, data_dir, "deliveries")
    output_dir = new_output_path(spark, "live_statistics")
    return profiles.live_statistics(
        deliveries, _STREAMED_MEASURES, output_dir
    ).catch_up()


STREAM_STATISTICS_SQL = f"""
SELECT column_name, {duck.NULL_STATS}, {duck.VALUE_STATS}
FROM {duck.unpivot_numeric("deliveries", _STREAMED_MEASURES)} GROUP BY 1
"""


def stream_daily_null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily null percentage of each device report column, including late data."""
    reports = stream_table(spark, data_dir, "device_reports")
    output_dir = new_output_path(spark, "live_daily_nulls")
    return profiles.live_daily_nulls(
        reports, "sent_at", "sent_on", output_dir
    ).catch_up()


STREAM_DAILY_NULL_PERCENTAGE_SQL = """
SELECT sent_on, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       100.0 * null_count / row_count AS null_percentage
FROM (SELECT sent_at::DATE AS sent_on, COLUMNS(*)::VARCHAR FROM device_reports)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE sent_on)))
GROUP BY 1, 2
"""


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of jobs by status."""
    status_log = stream_table(spark, data_dir, "status_log")
    return monitoring.streaming_status_counts(
        status_log, new_output_path(spark, "live_status")
    ).catch_up()


STREAM_JOB_STATUS_SQL = f"""
SELECT status, count(*) AS jobs,
       min(written_at) AS oldest_written_at, max(written_at) AS newest_written_at
FROM ({JOB_STATUS_UPSERT_SQL}) GROUP BY 1
"""


def stream_scaling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speedup and efficiency per incoming run, updating them when baselines arrive late."""
    runs = stream_table(spark, data_dir, "run_timings").drop("dataset")
    output_dir = new_output_path(spark, "live_scaling")
    metrics_df = monitoring.streaming_scaling_metrics(
        runs, ["session_id", "job"], output_dir
    ).catch_up()
    return metrics_df.select("run_id", "baseline_run_id", "speedup", "efficiency")


STREAM_SCALING_METRICS_SQL = f"""
SELECT run_id, baseline.id AS baseline_run_id, {duck.SPEEDUP_METRICS}
FROM {duck.runs_with_baseline("session_id, job")}
"""


def stream_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the delivery price model without rereading processed rows."""
    deliveries = stream_table(spark, data_dir, "deliveries")
    output_dir = new_output_path(spark, "live_price_model")
    return models.streaming_linear_regression(
        deliveries, "price", PRICE_FEATURES, output_dir
    ).catch_up()


def stream_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a regression tree for trip duration, then score each delivery as it arrives."""
    output_dir = new_output_path(spark, "live_durations")
    deliveries = stream_table(spark, data_dir, "deliveries")
    try:
        tree = tree_fit(
            read_table(spark, data_dir, "deliveries"), "duration_min", TRIP_PLAN_COLUMNS
        )
    except NoUsableRowsError:
        unscored_df = deliveries.selectExpr("delivery_id", "double(NULL) AS prediction")
        return build_append_sink(unscored_df, output_dir).catch_up()
    tree_path = f"{output_dir}/tree.json"
    tree.save(spark, tree_path)
    return models.streaming_tree_predictions(
        deliveries, tree_path, ["delivery_id"], output_dir
    ).catch_up()


def stream_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the frequent itemsets of four categorical delivery columns."""
    deliveries = stream_table(spark, data_dir, "deliveries")
    output_dir = new_output_path(spark, "live_itemsets")
    return models.live_itemsets(deliveries, _STREAMED_LABELS, output_dir).catch_up()


STREAM_ITEMSETS_SQL = f"""
SELECT items, freq, rows_used FROM {duck.itemset_counts(duck.COMPLETE_DELIVERIES, _STREAMED_LABELS)}
WHERE 10 * freq >= rows_used
"""


@empty_on_no_usable_rows(
    "cluster_id int, distance_km double, weight_kg double, row_count bigint"
)
def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming k-means (k=3) on trip distance and weight, reading each delivery only once."""
    deliveries = stream_table(spark, data_dir, "deliveries")
    output_dir = new_output_path(spark, "live_clusters")
    clusters = models.streaming_kmeans(
        deliveries, TRIP_SIZE_COLUMNS, 3, output_dir
    ).catch_up()
    if clusters is None:
        raise NoUsableRowsError("No complete row has arrived.")
    return clusters.selectExpr(
        "cluster_id", "center[0] AS distance_km", "center[1] AS weight_kg", "row_count"
    )
