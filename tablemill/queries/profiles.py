"""Data profiling queries: table shapes, missing values and descriptive statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.operators import distinct, profiling, statistics
from tablemill.plans.incremental import StoredStatistics
from tablemill.queries import duckdb_parts as duck
from tablemill.queries.common import TRIP_MEASURES, empty_on_no_usable_rows
from tablemill.sources.tables import iter_monthly_batches, read_table
from tablemill.storage.workspace import new_output_path

_WAREHOUSE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five summary statistics for the numeric and string columns of ``deliveries``."""
    return profiling.describe_table(read_table(spark, data_dir, "deliveries"))


def profile_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of six tables, scanning each once."""
    return _union_reports(
        {
            name: profiling.column_overview(read_table(spark, data_dir, name))
            for name in _WAREHOUSE_TABLES
        }
    )


PROFILE_MANY_TABLES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name, ordinal::INT AS ordinal,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS dtype,
       dtype IN ('int', 'bigint', 'float', 'double') AS is_numeric,
       (SELECT count(*) FROM {table}) AS row_count, (count(*) OVER ())::INT AS column_count,
       figures.null_percentage
FROM (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE {table}))
LEFT JOIN (SELECT column_name, {duck.NULL_STATS} FROM {duck.unpivot_as_text(table)} GROUP BY 1) figures
USING (column_name)
""" for table in _WAREHOUSE_TABLES)


def null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and percentage for each of the 47 survey columns."""
    survey_df = read_table(spark, data_dir, "survey_answers")
    return statistics.null_percentage(survey_df).drop("row_count")


NULL_PERCENTAGE_SQL = f"""
SELECT column_name, coalesce(null_count, 0) AS null_count, null_percentage
FROM (DESCRIBE survey_answers) LEFT JOIN (
    SELECT column_name, count(*) - count(value) AS null_count, {duck.NULL_STATS}
    FROM {duck.unpivot_as_text("survey_answers")} GROUP BY 1) USING (column_name)
"""


def describe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for each numeric delivery column."""
    stats_df = statistics.number_statistics(read_table(spark, data_dir, "deliveries"))
    return stats_df.drop("row_count", "null_percentage")


_DELIVERY_NUMBERS = (
    *TRIP_MEASURES,
    *(
        "delivery_id",
        "shipper_id",
        "stop_count",
        "start_hour",
        "litres_per_km",
        "tip",
        "rating",
    ),
)
DESCRIBE_NUMBERS_SQL = f"""
SELECT column_name, {duck.VALUE_STATS}
FROM (SELECT unnest({list(_DELIVERY_NUMBERS)}) AS column_name)
LEFT JOIN {duck.unpivot_numeric("deliveries", _DELIVERY_NUMBERS)} USING (column_name)
GROUP BY 1
"""


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min and max per string column, plus statistics of its numeric values."""
    return _union_reports(
        {
            name: statistics.text_statistics(read_table(spark, data_dir, name))
            for name in ("deliveries", "survey_answers")
        }
    )


DESCRIBE_TEXT_SQL = " UNION ALL ".join(rf"""
SELECT '{table}' AS table_name, column_name, count(value) AS value_count,
       min(value) AS min_value, max(value) AS max_value,
       count(number) AS number_count, avg(number) AS mean, stddev_samp(number) AS stddev
FROM (DESCRIBE {table}) LEFT JOIN (
    SELECT *, if(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS number
    FROM {duck.unpivot_as_text(table)}) USING (column_name)
WHERE column_type = 'VARCHAR' GROUP BY 1, 2
""" for table in ("deliveries", "survey_answers"))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shape, types and null percentages of the nested device reports in one row."""
    summary = profiling.profile(read_table(spark, data_dir, "device_reports"))
    return summary.withColumnsRenamed({"rows": "row_count", "columns": "column_count"})


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per delivery column to distinguish keys from categories."""
    return distinct.distinct_counts(read_table(spark, data_dir, "deliveries"))


DISTINCT_COUNTS_SQL = f"""
SELECT column_name, coalesce(sum(copies), 0)::BIGINT AS value_count,
       count(copies) AS distinct_count, coalesce(max(copies), 0) AS top_count
FROM (DESCRIBE deliveries) LEFT JOIN (
    SELECT column_name, count(*) AS copies
    FROM {duck.unpivot_as_text("deliveries")} JOIN (DESCRIBE deliveries) USING (column_name)
    WHERE value IS NOT NULL
    GROUP BY 1, if(column_type != 'VARCHAR' AND value IN ('-0.0', '-nan'), value[2:], value)
) USING (column_name)
GROUP BY 1
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each delivery column, using one sketch per column."""
    return distinct.approx_distinct_counts(read_table(spark, data_dir, "deliveries"))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 approximate quantiles that split each delivery measure into 32 bins."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return statistics.compute_quantile_boundaries(
        deliveries, [*TRIP_MEASURES, "litres_per_km"], bins=32
    )


def statistics_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null percentages and summary statistics of six delivery measures per shipper."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return statistics.number_statistics(deliveries, TRIP_MEASURES, by=["shipper_id"])


STATISTICS_BY_SHIPPER_SQL = f"""
SELECT shipper_id, column_name, {duck.NULL_STATS}, {duck.VALUE_STATS}
FROM {duck.unpivot_numeric("deliveries", TRIP_MEASURES)} GROUP BY 1, 2
"""


@empty_on_no_usable_rows(
    """load_month date, column_name string, row_count bigint, null_percentage double,
    value_count bigint, mean double, stddev double, min_value double, max_value double"""
)
def incremental_statistics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly delivery batches into stored statistics and return each month's snapshot."""
    deliveries = read_table(spark, data_dir, "deliveries").select(
        "loaded_on", *TRIP_MEASURES
    )
    stats_store = StoredStatistics(
        spark, new_output_path(spark, "delivery_statistics"), TRIP_MEASURES
    )
    for month, batch_df in iter_monthly_batches(deliveries, "loaded_on"):
        stats_store.merge(month.isoformat(), batch_df)
    history = stats_store.history()
    if history is None:
        raise NoUsableRowsError("Nothing has been loaded.")
    return history.select(F.to_date("load").alias("load_month"), "*").drop("load")


INCREMENTAL_STATISTICS_MERGE_SQL = f"""
SELECT load_month, column_name, {duck.NULL_STATS}, {duck.VALUE_STATS}
FROM (SELECT DISTINCT date_trunc('month', loaded_on)::DATE AS load_month FROM deliveries)
JOIN {duck.unpivot_numeric("deliveries", TRIP_MEASURES)} ON loaded_on <= last_day(load_month)
GROUP BY 1, 2
"""


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.union, labeled_dfs)
