"""Missing value handling, feature assembly, item encoding and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from tablemill.operators import completeness, prepare, splits
from tablemill.queries import duckdb_parts as duck
from tablemill.queries.common import PRICE_FEATURES
from tablemill.sources.tables import read_table


def incomplete_row_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per survey column to show which cause the most dropped rows."""
    return completeness.summarize_missing_values(
        read_table(spark, data_dir, "survey_answers")
    )


INCOMPLETE_ROW_CAUSES_SQL = f"""
SELECT column_name, count(*) FILTER (is_missing) AS missing_rows,
       count(*) FILTER (is_missing AND gaps = 1) AS only_cause_rows,
       count(*) FILTER (gaps = is_missing::INT) AS complete_without
FROM (DESCRIBE survey_answers) LEFT JOIN (
    SELECT *, sum(is_missing::INT) OVER (PARTITION BY form) AS gaps FROM {duck.ANSWER_MISSING_FLAGS}
) USING (column_name)
GROUP BY 1
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop device reports with a null or NaN in any top-level column."""
    return prepare.drop_incomplete(read_table(spark, data_dir, "device_reports"))


DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM device_reports
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(battery) AND NOT isnan(signal_db)
"""

_BIAS_COLUMNS = ("distance_km", "weight_kg", "temperature_c", "price")


def complete_row_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping incomplete deliveries affects row count and four columns' statistics."""
    return completeness.measure_complete_case_bias(
        read_table(spark, data_dir, "deliveries"), _BIAS_COLUMNS
    )


COMPLETE_ROW_BIAS_SQL = " UNION ALL ".join(
    f"""
SELECT '{policy}' AS policy, column_name, count(delivery_id) AS rows_kept,
       100.0 * rows_kept / (SELECT nullif(count(*), 0) FROM deliveries) AS kept_percentage,
       avg(value) FILTER (isfinite(value)) AS mean,
       stddev_samp(value) FILTER (isfinite(value)) AS stddev
FROM (SELECT unnest({list(_BIAS_COLUMNS)}) AS column_name)
LEFT JOIN {duck.unpivot_numeric(source, _BIAS_COLUMNS)} USING (column_name)
GROUP BY 1, 2
"""
    for policy, source in {
        "keep_all": "deliveries",
        "used_columns": f"(FROM deliveries WHERE NOT isnan(COLUMNS({list(_BIAS_COLUMNS)})))",
        "all_columns": duck.COMPLETE_DELIVERIES,
    }.items()
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a numeric feature array for each complete delivery, excluding IDs and price."""
    deliveries = prepare.drop_incomplete(read_table(spark, data_dir, "deliveries"))
    features = prepare.select_numeric_columns(
        deliveries, exclude=("delivery_id", "shipper_id", "price")
    )
    assembled = prepare.assemble_features(deliveries, features.columns, as_vector=False)
    return assembled.select("delivery_id", "price", "features")


ASSEMBLE_FEATURES_SQL = f"""
SELECT delivery_id, price,
       [distance_km, weight_kg, parcels, stop_count, start_hour, temperature_c, litres_per_km,
        duration_min]::DOUBLE[] AS features
FROM {duck.COMPLETE_DELIVERIES}
"""


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete deliveries 80/20 by key hash, deterministically across runs and clusters."""
    return _split_deliveries(spark, data_dir).select("delivery_id", "price", "side")


KEYED_SPLIT_SQL = f"""
SELECT delivery_id, price, if({duck.held_out("delivery_id")}, 'test', 'train') AS side
FROM {duck.COMPLETE_DELIVERIES}
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each complete survey response to the test set with probability 0.2."""
    responses = prepare.drop_incomplete(read_table(spark, data_dir, "survey_answers"))
    return splits.label_split(responses.select("response_id"))


_BALANCE_COLUMNS = (*PRICE_FEATURES, "duration_min", "price")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keyed split's train and test statistics before relying on holdout error."""
    return splits.summarize_split_balance(
        _split_deliveries(spark, data_dir), _BALANCE_COLUMNS
    )


SPLIT_BALANCE_SQL = f"""
SELECT column_name, count(train) AS train_count, count(test) AS test_count,
       avg(train) AS train_mean, avg(test) AS test_mean,
       stddev_samp(train) AS train_stddev, stddev_samp(test) AS test_stddev
FROM (SELECT unnest({list(_BALANCE_COLUMNS)}) AS column_name) LEFT JOIN (
    SELECT column_name, if({duck.held_out("delivery_id")}, NULL, value) AS train,
           if({duck.held_out("delivery_id")}, value, NULL) AS test
    FROM {duck.unpivot_numeric(duck.COMPLETE_DELIVERIES, _BALANCE_COLUMNS)} WHERE isfinite(value)
) USING (column_name)
GROUP BY 1
"""

_ITEM_COLUMNS = ("service", "vehicle", "fragile", "parcels", "tip", "loaded_on")


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode complete deliveries as baskets of column-value tokens, covering five data types."""
    deliveries = prepare.drop_incomplete(read_table(spark, data_dir, "deliveries"))
    return prepare.encode_items(deliveries, _ITEM_COLUMNS).select(
        "delivery_id", "items"
    )


ENCODE_ITEMS_SQL = f"""
SELECT delivery_id, {duck.item_tokens(_ITEM_COLUMNS)} AS items FROM {duck.COMPLETE_DELIVERIES}
"""


def _split_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = prepare.drop_incomplete(read_table(spark, data_dir, "deliveries"))
    return splits.label_split(deliveries, key="delivery_id")
