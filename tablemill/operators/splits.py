"""Split rows into training and test sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablemill.functions.columns import column, quote_identifier, make_unique_name
from tablemill.functions.missing import finite_or_null_sql
from tablemill.operators.per_column import compute_column_metrics


def is_held_out(key: str, train_fraction: float = 0.8, seed: int = 1) -> Column:
    """Flag test rows by hashing ``key``, with ``train_fraction`` rounded to the nearest percent.

    The hash bucket is the first eight hex digits of the MD5 of ``<seed>:<key>``, modulo 100. This
    is reproducible in any engine, and rows with the same key always land in the same split. A null
    key is treated as an empty string.
    """
    _validate_train_fraction(train_fraction)
    digest_sql = (
        f"md5(concat_ws('', '{seed:d}:', CAST({quote_identifier(key)} AS STRING)))"
    )
    bucket_sql = f"CAST(conv(substr({digest_sql}, 1, 8), 16, 10) AS BIGINT) % 100"
    return F.expr(f"{bucket_sql} >= {round(100 * train_fraction)}")


def label_split(
    df: DataFrame,
    train_fraction: float = 0.8,
    key: str | None = None,
    seed: int = 1,
    output_col: str = "side",
) -> DataFrame:
    """Label each row as ``train`` or ``test``, without a shuffle.

    With a ``key``, the split is deterministic across runs and clusters. Without one, each row is
    sampled independently, and the result also depends on the partitioning.
    """
    _validate_train_fraction(train_fraction)
    if key is None:
        # Sort so that a retried task assigns the same labels even if its input order changes.
        df = df.sortWithinPartitions(
            F.xxhash64(F.struct(*map(column, df.columns)).cast("string"))
        )
        is_test = F.rand(seed) >= train_fraction
    else:
        is_test = is_held_out(key, train_fraction, seed)
    return df.withColumn(output_col, F.when(is_test, "test").otherwise("train"))


def train_test_split(
    df: DataFrame, train_fraction: float = 0.8, key: str | None = None, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint training and test DataFrames using ``label_split``."""
    split_col = make_unique_name("side", df.columns)
    labelled_df = label_split(df, train_fraction, key, seed, split_col)
    is_test = F.col(split_col) == "test"
    return labelled_df.filter(~is_test).drop(split_col), labelled_df.filter(
        is_test
    ).drop(split_col)


def summarize_split_balance(
    labelled_df: DataFrame, columns: Sequence[str], split_col: str = "side"
) -> DataFrame:
    """Compute the count, mean and standard deviation of each column's finite values per split."""

    def build_metrics(col_sql: str, _: DataType) -> dict[str, str]:
        numeric_sql = finite_or_null_sql(f"CAST({col_sql} AS DOUBLE)")
        return {
            f"{split}_{metric}": f"{agg_func}(IF({quote_identifier(split_col)} = '{split}', {numeric_sql}, NULL))"
            for metric, agg_func in (
                ("count", "count"),
                ("mean", "avg"),
                ("stddev", "stddev"),
            )
            for split in ("train", "test")
        }

    return compute_column_metrics(labelled_df, columns, build_metrics)


def _validate_train_fraction(train_fraction: float) -> None:
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}."
        )
