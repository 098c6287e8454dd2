"""DataFrame utilities shared by all layers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablemill.functions.columns import column, quote_identifier, make_unique_name


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {
        key: make_unique_name(f"right_{key}", left.columns + right.columns)
        for key in keys
    }
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(aliases[key])}" for key in keys
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_col = make_unique_name("latest", keys)
    latest_row = F.expr(
        f"max(struct({', '.join(map(quote_identifier, [*order_cols, *value_cols]))}))"
    )
    select_exprs = [
        (
            quote_identifier(name)
            if name in keys
            else f"{latest_col}.{quote_identifier(name)}"
        )
        for name in df.columns
    ]
    return (
        df.groupBy(*map(column, keys))
        .agg(latest_row.alias(latest_col))
        .selectExpr(*select_exprs)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work if it would use fewer than half of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def get_task_slots(spark: SparkSession) -> int:
    """Estimate task concurrency as the larger of default parallelism and shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
