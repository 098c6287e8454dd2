"""Frequent itemset mining by counting the subsets of weighted baskets, globally or per group.

Narrow baskets enumerate all their subsets in one step. Wider ones extend their subsets a few tokens
at a time, in token order, and candidates are pruned between steps. Pruning does not affect the
result: an itemset's prefix is at least as frequent as the itemset, and ranks before it.

Subsets far outnumber baskets, so a group of bounded size is counted and ranked in the partition
that holds its baskets. Only the subsets of larger groups are shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.frames import null_safe_join
from tablemill.functions.columns import quote_identifier, make_unique_name
from tablemill.functions.shares import meets_min_fraction_sql
from tablemill.storage.workspace import materialize

# Caps the subsets a basket generates per step at the total for a basket of this width.
MAX_SINGLE_STEP_WIDTH = 6
BASKETS_PER_BLOCK = 20_000


def mine_subsets(
    baskets: DataFrame,
    width: int,
    min_support: float,
    by: Sequence[str] = (),
    top: int | None = None,
    block_baskets: int = BASKETS_PER_BLOCK,
) -> DataFrame:
    """Return the frequent itemsets of each ``by`` group: ``items``, ``freq`` and ``rows_used``.

    Each basket has up to ``width`` ``items`` and a ``weight`` (its row count). With ``top``, each
    group keeps only that many of its most frequent itemsets, ranked in ``place``. A group of more
    than ``block_baskets`` baskets is split across partitions, which does not change its result.
    """
    keys = [quote_identifier(name) for name in by]
    tokens_per_step = _max_tokens_per_step(width)
    added_cols = [f"added_{i}" for i in range(tokens_per_step)]
    items = F.expr(
        f"concat(prefix, array_compact(array({', '.join(added_cols)})))"
    ).alias("items")
    frontier = materialize(
        baskets.selectExpr(
            *keys,
            "CAST(array() AS ARRAY<STRING>) AS prefix",
            "sort_array(array_distinct(items)) AS rest",
            "weight",
        )
    )
    totals = frontier.groupBy(*keys).agg(F.sum("weight").alias("rows_used"))

    def count_itemsets(subsets: DataFrame) -> DataFrame:
        frequencies = subsets.groupBy(*keys, "prefix", *added_cols).agg(
            F.sum("weight").alias("freq")
        )
        return _top_k_per_partition(frequencies.select(*keys, items, "freq"), keys, top)

    frequent, itemset_size = None, 0
    while True:
        parts = _partition_baskets(frontier, by, block_baskets) if by else [frontier]
        candidates = [
            _extend_itemsets(part, keys, width - itemset_size, added_cols)
            for part in parts
        ]
        itemset_size += tokens_per_step
        counts = reduce(DataFrame.union, map(count_itemsets, candidates))
        if frequent is not None:
            all_counts = (
                part.select(*keys, "items", "freq") for part in (counts, frequent)
            )
            counts = _top_k_per_partition(
                reduce(DataFrame.union, all_counts), keys, top
            )
        if by:
            counts = null_safe_join(counts, totals, by)
        else:
            counts = counts.withColumn("rows_used", totals.scalar())
        frequent = counts.filter(
            meets_min_fraction_sql("freq", "rows_used", min_support)
        )
        if itemset_size >= width:
            return frequent

        frequent = materialize(frequent)
        prefixes = frequent.filter(F.size("items") == itemset_size).selectExpr(
            *keys, "items AS prefix"
        )
        if prefixes.isEmpty():
            return frequent
        can_extend = f"{added_cols[-1]} IS NOT NULL AND size(rest) > 0"
        extendable = reduce(DataFrame.union, candidates).filter(can_extend)
        frontier = materialize(
            null_safe_join(
                extendable.withColumn("prefix", items),
                prefixes,
                [*by, "prefix"],
                "semi",
            )
            .groupBy(*keys, "prefix", "rest")
            .agg(F.sum("weight").alias("weight"))
        )


def _max_tokens_per_step(width: int) -> int:
    """Return the maximum number of tokens to add to an itemset in one step."""
    num_tokens = 1
    while (
        num_tokens < width
        and _count_subsets(width, num_tokens + 1) < 2**MAX_SINGLE_STEP_WIDTH
    ):
        num_tokens += 1
    return num_tokens


def _count_subsets(width: int, max_size: int) -> int:
    return sum(math.comb(width, size) for size in range(1, max_size + 1))


def _partition_baskets(
    frontier: DataFrame, by: Sequence[str], block_baskets: int
) -> list[DataFrame]:
    """Return the small groups hash-partitioned by key, and any large groups range-partitioned.

    The partition count scales with the basket count, so that each task's counts fit in memory.
    """
    keys = [quote_identifier(name) for name in by]
    parallelism = frontier.sparkSession.sparkContext.defaultParallelism

    def num_partitions(baskets: int | None) -> int:
        return max(parallelism, math.ceil((baskets or 0) / block_baskets))

    size_col = make_unique_name("size", by)
    group_sizes = frontier.groupBy(*keys).agg(F.count("*").alias(size_col))
    is_large = F.col(size_col) > block_baskets
    sum_exprs = (
        F.sum(F.when(condition, F.col(size_col))) for condition in (~is_large, is_large)
    )
    small_total, large_total = group_sizes.agg(*sum_exprs).first()
    if not large_total:
        return [frontier.repartition(num_partitions(small_total), *keys)]
    large_groups = materialize(group_sizes.filter(is_large).drop(size_col))
    return [
        null_safe_join(frontier, large_groups, by, "anti").repartition(
            num_partitions(small_total), *keys
        ),
        # Range partitioning co-locates similar baskets, so their subsets combine before the shuffle.
        null_safe_join(frontier, large_groups, by, "semi").repartitionByRange(
            num_partitions(large_total), *keys, "rest"
        ),
    ]


def _extend_itemsets(
    frontier: DataFrame, keys: list[str], width: int, added_cols: list[str]
) -> DataFrame:
    """Return one row per combination of up to ``len(added_cols)`` tokens from ``rest``.

    The chosen tokens fill the leading ``added_cols``, and the tokens after them remain in ``rest``.
    """
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, positions))})"
        for size in range(1, len(added_cols) + 1)
        for positions in combinations(range(max(width, 1)), size)
    )
    return (
        frontier.selectExpr("*", f"explode(array({combinations_sql})) AS chosen")
        .filter("array_max(chosen) < size(rest)")
        .selectExpr(
            *keys,
            "prefix",
            *(
                f"get(rest, get(chosen, {i})) AS {name}"
                for i, name in enumerate(added_cols)
            ),
            "slice(rest, array_max(chosen) + 2, size(rest)) AS rest",
            "weight",
        )
    )


def _top_k_per_partition(
    itemsets: DataFrame, keys: list[str], top: int | None
) -> DataFrame:
    """Keep each group's ``top`` itemsets. Tasks apply the limit locally to reduce the shuffle."""
    if top is None:
        return itemsets
    sort_order = (F.desc("freq"), "items")
    if not keys:
        top_itemsets = itemsets.orderBy(*sort_order).limit(top)
        sorted_sql = "sort_array(collect_list(struct(-freq AS rank, items, freq)))"
        ranked = top_itemsets.selectExpr(
            f"posexplode({sorted_sql}) AS (position, itemset)"
        )
        return ranked.selectExpr("itemset.*", "position + 1 AS place").drop("rank")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return itemsets.withColumn("place", rank).filter(F.col("place") <= top)
