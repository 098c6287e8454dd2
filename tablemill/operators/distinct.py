"""Per-column cardinality, used to distinguish keys from categorical columns worth mining.

Strings are compared exactly. All NaNs count as one value, as do 0.0 and -0.0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tablemill.functions.columns import quote_identifier
from tablemill.operators.per_column import compute_column_metrics


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute exact ``value_count``, ``distinct_count`` and ``top_count`` (frequency of the mode).

    All columns are counted in one scan. Values are unpivoted into one column per data type to avoid
    casting to string. Partial aggregation reduces frequent values to one row per task before the
    shuffle.
    """
    col_by_type = {field.dataType: quote_identifier(field.name) for field in df.schema}

    def build_struct_sql(position: int, field: StructField) -> str:
        value_exprs = (
            (
                quote_identifier(field.name)
                if data_type == field.dataType
                else f"IF(FALSE, {typed_col}, NULL)"
            )
            for data_type, typed_col in col_by_type.items()
        )
        fields_sql = ", ".join(
            f"{expr} AS slot_{i}" for i, expr in enumerate(value_exprs)
        )
        return f"struct({position} AS position, {quote_identifier(field.name)} IS NOT NULL AS known, {fields_sql})"

    unpivoted_df = df.selectExpr(
        f"inline(array({', '.join(build_struct_sql(*f) for f in enumerate(df.schema))}))"
    )
    value_counts_df = (
        unpivoted_df.filter("known")
        .groupBy(*unpivoted_df.columns)
        .count()
        .select("position", "count")
    )
    zero_counts_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "id", "0L"
    )
    column_stats_df = (
        value_counts_df.union(zero_counts_df)
        .groupBy("position")
        .agg(
            F.sum("count").alias("value_count"),
            F.count_if(F.col("count") > 0).alias("distinct_count"),
            F.max("count").alias("top_count"),
        )
    )
    column_name = F.lit(df.columns)[F.col("position")].alias("column_name")
    return column_stats_df.select(
        column_name, "value_count", "distinct_count", "top_count"
    )


def approx_distinct_counts(df: DataFrame, log2_buckets: int = 15) -> DataFrame:
    """Compute an exact ``value_count`` and a HyperLogLog ``distinct_estimate`` per column.

    Only sketches are shuffled. The standard error is about ``1.04 / sqrt(2 ** log2_buckets)``, or
    0.6% by default.
    """

    def build_metrics(col_sql: str, _: DataType) -> dict[str, str]:
        sketch_sql = f"hll_sketch_agg(IF({col_sql} IS NULL, NULL, xxhash64({col_sql})), {log2_buckets})"
        return {
            "value_count": f"count({col_sql})",
            "distinct_estimate": f"least(hll_sketch_estimate({sketch_sql}), count({col_sql}))",
        }

    return compute_column_metrics(df, df.columns, build_metrics)
