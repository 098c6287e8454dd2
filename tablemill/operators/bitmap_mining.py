"""Frequent itemset mining for wide baskets, using bitmaps to count support.

FP-growth shuffles every basket once per item and builds each item's tree in one task. When most
baskets are distinct, those trees grow as large as the data. Count distribution (Agrawal and Shafer,
1996) encodes each partition in place, as one bit per row and frequent item, and shuffles only counts.

The frequent itemsets of each size are materialized and self-joined to generate candidates of the
next size. Candidates are sent to the tasks in fixed-size chunks, with one bitmap scan per chunk.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.functions.columns import string_literal_sql
from tablemill.functions.shares import min_count
from tablemill.operators.blocks import CachedBlocks, cache_blocks
from tablemill.storage.workspace import materialize

CANDIDATES_PER_PASS = 250_000
_CANDIDATE_BATCH_SIZE = 512
_ITEMSET_COUNT_SCHEMA = "items array<int>, freq bigint"


def mine_itemsets_with_bitmaps(
    baskets: DataFrame,
    min_support: float,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
) -> DataFrame:
    """Mine frequent itemsets from an ``items`` column.

    Returns ``items``, ``freq`` and ``rows_used``. Null and duplicate tokens within a basket are
    ignored.
    """
    rows_used, token_counts = _count_frequent_items(baskets, min_support)
    min_freq = min_count(min_support, rows_used)
    tokens = sorted(token_counts)
    singletons = (
        ([item_id], token_counts[token]) for item_id, token in enumerate(tokens)
    )
    itemset_dfs = [
        create_local_dataframe(baskets.sparkSession, singletons, _ITEMSET_COUNT_SCHEMA)
    ]
    with cache_blocks(
        baskets.select("items"), partial(_build_bitmaps, tokens)
    ) as blocks:
        level_dfs = itemset_dfs
        while level_dfs:
            candidates = _generate_candidates(
                reduce(DataFrame.union, level_dfs)
            ).toLocalIterator()
            support_dfs = (
                _count_support(blocks, chunk)
                for chunk in batched(candidates, candidates_per_pass)
            )
            level_dfs = [
                materialize(df.filter(F.col("freq") >= min_freq)) for df in support_dfs
            ]
            itemset_dfs = itemset_dfs + level_dfs

    tokens_sql = (
        f"CAST(array({', '.join(map(string_literal_sql, tokens))}) AS ARRAY<STRING>)"
    )
    return reduce(DataFrame.union, itemset_dfs).selectExpr(
        f"transform(items, item -> {tokens_sql}[item]) AS items",
        "freq",
        f"{rows_used}L AS rows_used",
    )


def _count_frequent_items(
    baskets: DataFrame, min_support: float
) -> tuple[int, dict[str, int]]:
    """Return the number of baskets and the support count of each frequent token.

    The number of tokens collected is bounded by the mean basket size divided by ``min_support``.
    """
    # Add a null sentinel to every basket so the same aggregation also counts the baskets.
    tokens_df = baskets.selectExpr(
        "explode(array_union(items, array(string(NULL)))) AS token"
    )
    counts_df = materialize(tokens_df.groupBy("token").count())
    rows_used = counts_df.agg(F.max("count")).first()[0] or 0
    frequent_df = counts_df.filter(F.col("count") >= min_count(min_support, rows_used))
    return rows_used, dict(frequent_df.dropna().collect())


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by joining pairs of itemsets that differ only in their last item."""
    prefix_sql = "slice(items, 1, size(items) - 1) AS prefix"
    split_df = itemsets.selectExpr(prefix_sql, "array_max(items) AS last")
    pairs_df = split_df.join(
        split_df.withColumnRenamed("last", "next"), "prefix"
    ).filter("last < next")
    return pairs_df.selectExpr("concat(prefix, array(last, next)) AS items").hint(
        "rebalance"
    )


def _build_bitmaps(tokens: list[str], batch: pa.RecordBatch) -> np.ndarray:
    """Build one row of 64-bit words per token, with a bit set for each basket containing it."""
    baskets = batch["items"]
    flattened = baskets.flatten()
    item_ids = (
        pc.index_in(flattened, pa.array(tokens, flattened.type))
        .fill_null(len(tokens))
        .to_numpy()
    )
    membership = np.zeros((len(tokens) + 1, -(-len(baskets) // 64) * 64), dtype=bool)
    membership[
        item_ids, np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    ] = True
    return np.packbits(membership[:-1], axis=1).view(np.uint64)


def _count_support(blocks: CachedBlocks, candidate_rows: Sequence[Row]) -> DataFrame:
    """Count the baskets containing each candidate in one pass, omitting zero counts."""
    candidates = np.array([items for (items,) in candidate_rows], np.int32)

    def count_block(bitmaps: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            candidates, 1 + len(candidates) // _CANDIDATE_BATCH_SIZE
        )
        intersections = (np.bitwise_and.reduce(bitmaps[batch.T]) for batch in batches)
        return np.concatenate(
            [np.bitwise_count(words).sum(1, np.int64) for words in intersections]
        )

    def count_partition(partition_blocks: Iterator[np.ndarray]) -> pa.RecordBatch:
        counts = sum(
            map(count_block, partition_blocks), np.zeros(len(candidates), np.int64)
        )
        offsets = np.arange(0, candidates.size + 1, candidates.shape[1])
        items = pa.ListArray.from_arrays(offsets, candidates.ravel())
        return pa.record_batch({"items": items, "freq": counts}).filter(counts > 0)

    return (
        blocks.per_task(count_partition, _ITEMSET_COUNT_SCHEMA)
        .groupBy("items")
        .agg(F.sum("freq").alias("freq"))
    )
