"""Measure the data loss and bias caused by dropping incomplete rows before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablemill.functions.columns import column, quote_identifier, make_unique_name
from tablemill.functions.missing import finite_or_null_sql, is_complete, is_present_sql
from tablemill.operators.per_column import compute_column_metrics

# Ordered by strictness: each policy keeps a subset of the rows kept by the previous one.
DROP_POLICIES = ("keep_all", "used_columns", "all_columns")


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Summarize each column's missing values and their effect on row completeness.

    ``missing_rows`` counts rows where the column is null or NaN, ``only_cause_rows`` counts those
    with no other missing value, and ``complete_without`` counts the rows that would be complete if
    the column were dropped.
    """
    missing_count_col = make_unique_name("gaps", df.columns)
    flags_df = df.selectExpr(
        *(
            f"IF({is_present_sql(field)}, 0, 1) AS {quote_identifier(field.name)}"
            for field in df.schema
        )
    )
    counts_df = flags_df.withColumn(
        missing_count_col, F.expr(" + ".join(map(quote_identifier, df.columns)))
    )

    def build_metrics(flag_col: str, _: DataType) -> dict[str, str]:
        only_cause_sql = f"count_if({flag_col} = 1 AND {missing_count_col} = 1)"
        return {
            "missing_rows": f"count_if({flag_col} = 1)",
            "only_cause_rows": only_cause_sql,
            "complete_without": f"{only_cause_sql} + count_if({missing_count_col} = 0)",
        }

    return compute_column_metrics(counts_df, df.columns, build_metrics)


def measure_complete_case_bias(df: DataFrame, used_cols: Sequence[str]) -> DataFrame:
    """Compare row counts and statistics of the numeric ``used_cols`` across ``DROP_POLICIES``.

    Uses a single scan and returns one row per ``policy`` and column, with ``rows_kept``,
    ``kept_percentage``, and the ``mean`` and ``stddev`` of the finite values in the retained rows.
    """
    policy_level_col = make_unique_name("strictest_policy", used_cols)
    strictest_level = (
        F.when(is_complete(df.schema), 2)
        .when(is_complete(df.schema[name] for name in used_cols), 1)
        .otherwise(0)
    )

    def build_policy_stats_sql(level: int, policy: str, col_sql: str) -> str:
        predicate = f"{policy_level_col} >= {level}"
        value_sql = (
            f"IF({predicate}, {finite_or_null_sql(f'CAST({col_sql} AS DOUBLE)')}, NULL)"
        )
        return f"""struct(
            '{policy}' AS policy,
            count_if({predicate}) AS rows_kept,
            try_divide(100D * count_if({predicate}), count(*)) AS kept_percentage,
            avg({value_sql}) AS mean,
            stddev_samp({value_sql}) AS stddev)"""

    def build_metrics(col_sql: str, _: DataType) -> dict[str, str]:
        policy_structs = (
            build_policy_stats_sql(*policy, col_sql)
            for policy in enumerate(DROP_POLICIES)
        )
        return {"policies": f"array({', '.join(policy_structs)})"}

    tagged_df = df.select(
        *map(column, used_cols), strictest_level.alias(policy_level_col)
    )
    return (
        compute_column_metrics(tagged_df, used_cols, build_metrics)
        .select("column_name", F.inline("policies"))
        .select(
            "policy", "column_name", "rows_kept", "kept_percentage", "mean", "stddev"
        )
    )
