"""Group aggregates and global row indices for heavily skewed data."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.frames import null_safe_join, get_task_slots
from tablemill.storage.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    *aggregates: Column,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, and left-join ``lookup`` on the key.

    Rows are salted with a hash of ``salt_cols`` so that no task processes an entire skewed group.
    Groups are partially aggregated before the shuffle, and the results are replicated only to the
    salts present in each group. Null keys form their own group, which never matches ``lookup``.
    """
    num_salts = get_task_slots(df.sparkSession)
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(num_salts)).cast("int")
    )
    aggregated_df = salted_df.groupBy(key).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    if lookup is not None:
        aggregated_df = aggregated_df.join(lookup, key, "left")
    replicated_df = aggregated_df.withColumn("salt", F.explode("salt"))
    return null_safe_join(salted_df, replicated_df, [key, "salt"]).drop("salt")


def with_global_row_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based row index, ``place``, using a distributed sort on a strict ordering."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        "place", partition_offset + F.col("place") % 2**_ROW_BITS
    )
