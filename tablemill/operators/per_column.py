"""Aggregate many columns in one scan, with one result row per column."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tablemill.functions.columns import column, quote_identifier, string_literal_sql

# Takes a column's SQL expression and type, and returns metric names mapped to aggregate SQL.
MetricsBuilder = Callable[[str, DataType], dict[str, str]]


def compute_column_metrics(
    df: DataFrame,
    cols: Sequence[str],
    build_metrics: MetricsBuilder,
    by: Sequence[str] = (),
    state_size: Callable[[DataType], int] = lambda _: 0,
) -> DataFrame:
    """Return one row per group and column, with the ``by`` columns, ``column_name`` and metrics.

    All metrics are computed in one aggregation, whose result is then exploded into rows. The input
    is never unpivoted, so each task shuffles a single row per group.

    Spark disables whole-stage codegen when an aggregation has too many buffer fields, making it
    several times slower. Given each column's buffer field count as ``state_size``, the columns are
    batched into as few aggregations as fit under that limit, each reading only its own columns.
    """

    def build_struct_sql(name: str, col_sql: str, data_type: DataType) -> str:
        metric_exprs = (
            f"{sql} AS {alias}"
            for alias, sql in build_metrics(col_sql, data_type).items()
        )
        return f"struct({string_literal_sql(name)} AS column_name, {', '.join(metric_exprs)})"

    def aggregate(struct_exprs: list[str]) -> DataFrame:
        keys = [column(name) for name in by]
        metrics_array = F.expr(f"array({', '.join(struct_exprs)}) AS measured_columns")
        return (
            df.groupBy(*keys)
            .agg(metrics_array)
            .select(*keys, F.inline("measured_columns"))
        )

    if not cols:
        return aggregate(
            [build_struct_sql("", "CAST(NULL AS STRING)", StringType())]
        ).limit(0)
    max_fields = int(df.sparkSession.conf.get("spark.sql.codegen.maxFields"))
    batches: list[list[str]] = [[]]
    field_count = 0
    for name in sorted(cols, key=lambda name: state_size(df.schema[name].dataType)):
        data_type = df.schema[name].dataType
        field_count += state_size(data_type)
        if field_count >= max_fields and batches[-1] and not df.isStreaming:
            batches.append([])
            field_count = state_size(data_type)
        batches[-1].append(build_struct_sql(name, quote_identifier(name), data_type))
    return reduce(DataFrame.union, map(aggregate, batches))
