"""Counts, missing values, moments and ranges per column.

Only null counts as missing. NaN sorts above every number and propagates to the mean and standard
deviation. The sample standard deviation is used, which is null for fewer than two values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, NumericType, StringType

from tablemill.functions.columns import column, quote_identifier
from tablemill.functions.missing import finite_or_null_sql
from tablemill.functions.text_types import parse_number_sql
from tablemill.operators.per_column import compute_column_metrics

# A running variance in double precision stays accurate for values with up to this many digits.
SAFE_DIGITS = 9


def null_percentage_sql(value_count: str, row_count: str = "count(*)") -> str:
    """Build SQL for the unrounded percentage of nulls, which is null if there are no rows."""
    return f"try_divide(100D * ({row_count} - {value_count}), {row_count})"


def statistics_state_size(data_type: DataType) -> int:
    """Return the number of aggregation buffer fields for count, mean, stddev, min and max."""
    if isinstance(data_type, StringType):
        return 8
    return 7 if isinstance(data_type, NumericType) else 1


def stddev_sql(df: DataFrame, cols: Sequence[str]) -> Callable[[str, str], str]:
    """Return a function that builds stddev SQL from a column's SQL and its cast to double.

    Large, closely spaced values such as IDs cause a running variance to lose most of its precision.
    Bigint and wide decimal columns are therefore shifted by their minimum in exact arithmetic
    before the cast to double, which costs an extra pass over those columns. The minimum is unknown
    for a stream, so its values are shifted by multiples of ``10**SAFE_DIGITS`` instead.
    """
    wide_fields = [
        field
        for field in (df.schema[name] for name in cols)
        if field.dataType == LongType()
        or getattr(field.dataType, "precision", 0) > SAFE_DIGITS
    ]
    origins = {}
    if wide_fields and not df.isStreaming:
        minima = df.agg(*(F.min(column(field.name)) for field in wide_fields)).first()
        for field, minimum in zip(wide_fields, minima):
            type_name = field.dataType.simpleString()
            origins[quote_identifier(field.name)] = (
                f"CAST('{minimum or 0}' AS {type_name})"
            )

    def build_stddev(col_sql: str, numeric_sql: str) -> str:
        if df.isStreaming and col_sql in (
            quote_identifier(field.name) for field in wide_fields
        ):
            return _one_pass_stddev_sql(col_sql)
        return f"stddev_samp({offset_sql(col_sql, origins[col_sql]) if col_sql in origins else numeric_sql})"

    return build_stddev


def offset_sql(value: str, origin: str) -> str:
    """Build SQL for the exact ``value - origin`` cast to double, casting first only on overflow."""
    return f"coalesce(double(try_subtract({value}, {origin})), double({value}) - double({origin}))"


def null_percentage(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``null_percentage`` for columns not in ``by``."""

    def build_metrics(col_sql: str, _: DataType) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({col_sql})",
            "null_percentage": null_percentage_sql(f"count({col_sql})"),
        }

    return compute_column_metrics(
        df, [name for name in df.columns if name not in by], build_metrics, by
    )


def number_statistics(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    finite_only: bool = False,
) -> DataFrame:
    """Compute summary statistics for numeric columns (all by default), optionally per group.

    Returns ``row_count``, ``null_percentage``, ``value_count``, ``mean``, ``stddev``, ``min_value``
    and ``max_value``. With ``finite_only``, NaN and infinities count as null. Supports streaming
    DataFrames.
    """
    numeric_cols = (
        _column_names_of_type(df, NumericType) if columns is None else columns
    )
    build_stddev = stddev_sql(df, numeric_cols)

    def build_metrics(col_sql: str, _: DataType) -> dict[str, str]:
        numeric_sql = f"CAST({col_sql} AS DOUBLE)"
        if finite_only:
            numeric_sql = finite_or_null_sql(numeric_sql)
        return {
            "row_count": "count(*)",
            "null_percentage": null_percentage_sql(f"count({numeric_sql})"),
            "value_count": f"count({numeric_sql})",
            "mean": f"try_divide(sum({numeric_sql}), count({numeric_sql}))",
            "stddev": build_stddev(col_sql, numeric_sql),
            "min_value": f"min({numeric_sql})",
            "max_value": f"max({numeric_sql})",
        }

    return compute_column_metrics(
        df, numeric_cols, build_metrics, by, statistics_state_size
    )


def merge_statistics(partials_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``number_statistics`` of a few disjoint subsets into statistics for their union.

    Squared deviations are pooled around the joint mean (Chan, Golub and LeVeque, 1979), which
    avoids the catastrophic cancellation of raw sums of squares.
    """
    keys = [column(name) for name in (*by, "column_name")]
    column_window = Window.partitionBy(*keys)
    joint_mean = F.try_divide(
        F.sum(F.expr("value_count * mean")).over(column_window),
        F.sum("value_count").over(column_window),
    )
    ss_within = "coalesce(pow(stddev, 2) * (value_count - 1), 0)"
    ss_between = "value_count * pow(mean - joint_mean, 2)"
    agg_exprs = {
        "row_count": "sum(row_count)",
        "null_percentage": null_percentage_sql("sum(value_count)", "sum(row_count)"),
        "value_count": "sum(value_count)",
        "mean": "first(joint_mean)",
        "stddev": f"sqrt(try_divide(sum({ss_within} + {ss_between}), sum(value_count) - 1))",
        "min_value": "min(min_value)",
        "max_value": "max(max_value)",
    }
    grouped = partials_df.withColumn("joint_mean", joint_mean).groupBy(*keys)
    return grouped.agg(*(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))


def text_statistics(df: DataFrame) -> DataFrame:
    """Compute summary statistics for every string column.

    Returns ``value_count``, plus ``min_value`` and ``max_value`` in code point order.
    ``number_count``, ``mean`` and ``stddev`` cover the values that parse as finite decimal numbers.
    """

    def build_metrics(col_sql: str, _: DataType) -> dict[str, str]:
        numeric_sql = parse_number_sql(col_sql)
        return {
            "value_count": f"count({col_sql})",
            "min_value": f"min({col_sql})",
            "max_value": f"max({col_sql})",
            "number_count": f"count({numeric_sql})",
            "mean": f"avg({numeric_sql})",
            "stddev": f"stddev_samp({numeric_sql})",
        }

    return compute_column_metrics(
        df, _column_names_of_type(df, StringType), build_metrics
    )


def compute_quantile_boundaries(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 32,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute ``bins - 1`` approximate equal-frequency boundaries of each column's finite values.

    Returns ``column_name``, ``cut_no``, ``value_count`` and ``cut_value``, computed in one pass
    with a mergeable sketch per column. Duplicate boundaries are kept; a column without finite
    values produces no rows.
    """
    probabilities = ", ".join(f"{i}D / {bins}" for i in range(1, bins))

    def build_metrics(col_sql: str, _: DataType) -> dict[str, str]:
        numeric_sql = finite_or_null_sql(f"CAST({col_sql} AS DOUBLE)")
        return {
            "value_count": f"count({numeric_sql})",
            "cuts": f"percentile_approx({numeric_sql}, array({probabilities}), {round(1 / relative_error)})",
        }

    return (
        compute_column_metrics(df, columns, build_metrics)
        .selectExpr(
            "column_name", "value_count", "posexplode(cuts) AS (position, cut_value)"
        )
        .selectExpr("column_name", "position + 1 AS cut_no", "value_count", "cut_value")
    )


def _one_pass_stddev_sql(col_sql: str) -> str:
    """Build stddev SQL for exact numerics, using remainders when they preserve the differences.

    Closely spaced values either lie between two consecutive multiples of the modulus or straddle a
    single multiple.
    """
    modulus = 10**SAFE_DIGITS
    min_sql = f"min({col_sql})"
    max_sql = f"max({col_sql})"
    half_modulus = modulus // 2
    return f"""CASE
        WHEN {min_sql} - {min_sql} % {modulus} = {max_sql} - {max_sql} % {modulus}
            THEN stddev_samp({col_sql} % {modulus})
        WHEN try_subtract({max_sql}, {min_sql}) < {half_modulus}
            THEN stddev_samp(pmod({col_sql} % {modulus} + {half_modulus}, {modulus}) - {half_modulus})
        ELSE stddev_samp({col_sql}) END"""


def _column_names_of_type(df: DataFrame, type_class: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, type_class)]
