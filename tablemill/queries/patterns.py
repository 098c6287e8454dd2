"""Frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.missing import is_complete, missing_column_names
from tablemill.operators import itemsets, rules
from tablemill.queries import duckdb_parts as duck
from tablemill.queries.common import ANSWER_COLUMNS, HOUSEHOLD_TRAITS
from tablemill.sources.tables import read_table

_TRIP_LABELS = ("service", "vehicle", "area_type", "weather", "payment", "fragile")
_SHIPPER_LABELS = ("service", "vehicle", "area_type", "payment", "fragile")
_ALL_FORM_ITEMS = (*HOUSEHOLD_TRAITS, *ANSWER_COLUMNS)
_FIRST_PAGE_ITEMS = (*HOUSEHOLD_TRAITS, *ANSWER_COLUMNS[:6])
_SUPPORT_PERCENTS = [2, 5, 10, 20, 40]


def frequent_itemsets_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with at least 10% support across 39 columns of complete survey responses."""
    responses = read_table(spark, data_dir, "survey_answers")
    freq_itemsets = itemsets.frequent_itemsets(responses, _ALL_FORM_ITEMS)
    return freq_itemsets.selectExpr("items", "size(items) AS item_count", "freq")


_ALL_FORM_BASKETS = (
    f"(SELECT {duck.item_tokens(_ALL_FORM_ITEMS)} basket FROM {duck.COMPLETE_ANSWERS})"
)
FREQUENT_ITEMSETS_WIDE_SQL = f"""
SELECT items, len(items)::INT AS item_count, freq FROM {duck.frequent_itemsets(_ALL_FORM_BASKETS, 10)}
"""


def itemset_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets by size at five support thresholds, mining once at the lowest threshold."""
    responses = read_table(spark, data_dir, "survey_answers")
    freq_itemsets = itemsets.frequent_itemsets(
        responses, _FIRST_PAGE_ITEMS, min(_SUPPORT_PERCENTS) / 100
    )
    return (
        freq_itemsets.withColumn("support_percent", F.explode(F.lit(_SUPPORT_PERCENTS)))
        .filter("100 * freq >= support_percent * rows_used")
        .groupBy("support_percent", F.size("items").alias("item_count"))
        .agg(F.count("*").alias("itemsets"), F.max("freq").alias("max_freq"))
    )


_FIRST_PAGE_BASKETS = f"(SELECT {duck.item_tokens(_FIRST_PAGE_ITEMS)} basket FROM {duck.COMPLETE_ANSWERS})"
ITEMSET_SUPPORT_SWEEP_SQL = f"""
SELECT support_percent, len(items)::INT AS item_count, count(*) AS itemsets, max(freq) AS max_freq
FROM (SELECT *, unnest({_SUPPORT_PERCENTS}) AS support_percent
      FROM {duck.frequent_itemsets(_FIRST_PAGE_BASKETS, 50)})
WHERE 100 * freq >= support_percent * rows_used GROUP BY 1, 2
"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between delivery labels with support >= 0.1 and confidence >= 0.5."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return rules.association_rules(itemsets.frequent_itemsets(deliveries, _TRIP_LABELS))


ASSOCIATION_RULES_SQL = f"""
WITH sets AS {duck.itemset_counts(duck.COMPLETE_DELIVERIES, _TRIP_LABELS)}
SELECT a.items AS antecedent, consequent, r.freq, r.freq / r.rows_used AS support,
       r.freq / a.freq AS confidence, confidence / (c.freq / r.rows_used) AS lift
FROM (SELECT *, unnest(items) AS consequent FROM sets WHERE 10 * freq >= rows_used) r
JOIN sets a ON a.items = list_filter(r.items, lambda token: token != consequent)
JOIN sets c ON c.items = [consequent]
WHERE 2 * r.freq >= a.freq
"""


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for missing household attributes using rules mined from complete responses."""
    responses = read_table(spark, data_dir, "survey_answers")
    rules_df = rules.association_rules(
        itemsets.frequent_itemsets(responses, HOUSEHOLD_TRAITS)
    )
    return rules.suggest_missing(responses, "response_id", HOUSEHOLD_TRAITS, rules_df)


RULE_PREDICTIONS_SQL = f"""
WITH sets AS (
    FROM {duck.itemset_counts(duck.COMPLETE_ANSWERS, HOUSEHOLD_TRAITS)}
    WHERE 10 * freq >= rows_used),
rules AS (
    SELECT a.items AS antecedent, consequent, r.freq / a.freq AS confidence
    FROM (SELECT *, unnest(items) AS consequent FROM sets) r
    JOIN sets a ON a.items = list_filter(r.items, lambda token: token != consequent)
    WHERE 2 * r.freq >= a.freq),
cells AS (
    SELECT response_id, items, unnest({list(HOUSEHOLD_TRAITS)}) AS column_name,
           unnest(items) AS token
    FROM (SELECT response_id, {duck.item_tokens(HOUSEHOLD_TRAITS)} AS items FROM survey_answers))
SELECT response_id, column_name, consequent[len(column_name) + 2:] AS suggestion, confidence
FROM (FROM cells WHERE token IS NULL)
LEFT JOIN rules ON starts_with(consequent, column_name || '-') AND list_has_all(items, antecedent)
QUALIFY row_number() OVER (
    PARTITION BY response_id, column_name ORDER BY confidence DESC, consequent) = 1
"""


def itemsets_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipper's 15 most frequent itemsets, with support computed per shipper."""
    deliveries = read_table(spark, data_dir, "deliveries")
    top_itemsets = itemsets.most_frequent_itemsets(
        deliveries, _SHIPPER_LABELS, by=["shipper_id"]
    )
    return top_itemsets.select("shipper_id", "place", "items", "freq", "rows_used")


ITEMSETS_BY_SHIPPER_SQL = f"""
SELECT grp AS shipper_id,
       (row_number() OVER (PARTITION BY grp ORDER BY freq DESC, items))::INT AS place,
       items, freq, rows_used
FROM {duck.itemset_counts(duck.COMPLETE_DELIVERIES, _SHIPPER_LABELS, "shipper_id")}
WHERE 10 * freq >= rows_used QUALIFY place <= 15
"""


def list_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of alarms that co-occur in at least 10% of device reports."""
    freq_itemsets = itemsets.frequent_itemsets_from_array(
        read_table(spark, data_dir, "device_reports"), "alarms"
    )
    return freq_itemsets.selectExpr("items", "freq", "freq / rows_used AS support")


_ALARM_BASKETS = (
    "(SELECT alarms AS basket FROM device_reports WHERE alarms IS NOT NULL)"
)
LIST_ITEMSETS_SQL = f"""
SELECT items, freq, freq / rows_used AS support FROM {duck.frequent_itemsets(_ALARM_BASKETS, 10)}
"""


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of columns missing together in at least 2% of incomplete survey responses."""
    responses = read_table(spark, data_dir, "survey_answers")
    missing_df = responses.filter(~is_complete(responses.schema)).select(
        missing_column_names(responses.schema).alias("gaps")
    )
    freq_itemsets = itemsets.frequent_itemsets_from_array(
        missing_df, "gaps", min_support=0.02
    )
    return freq_itemsets.selectExpr(
        "items AS column_names", "freq", "freq / rows_used AS support"
    )


_MISSING_COLUMN_BASKETS = f"(SELECT list(column_name) AS basket FROM {duck.ANSWER_MISSING_FLAGS} WHERE is_missing GROUP BY form)"
MISSING_VALUE_PATTERNS_SQL = f"""
SELECT items AS column_names, freq, freq / rows_used AS support
FROM {duck.frequent_itemsets(_MISSING_COLUMN_BASKETS, 50)}
"""


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets over nine delivery columns, estimating support to within 0.01."""
    deliveries = read_table(spark, data_dir, "deliveries")
    columns = [*_TRIP_LABELS, "parcels", "stop_count", "rating"]
    return itemsets.approx_frequent_itemsets(deliveries, columns, error=0.01)
