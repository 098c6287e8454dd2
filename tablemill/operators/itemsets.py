"""Frequent itemset mining over column values.

Each row is treated as a basket of ``<column>-<value>`` tokens. An itemset is frequent if the
fraction of rows containing all its tokens is at least ``min_support``. Results have ``items``
(sorted by code point), ``freq`` (the support count) and ``rows_used``. All counts are exact unless
documented otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, make_unique_name
from tablemill.operators.bitmap_mining import mine_itemsets_with_bitmaps
from tablemill.operators.prepare import validate_columns, drop_incomplete, item_tokens
from tablemill.operators.subset_mining import MAX_SINGLE_STEP_WIDTH, mine_subsets
from tablemill.storage.workspace import materialize

MIN_SUPPORT = 0.1
TOP_ITEMSETS = 15


def count_baskets(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct ``items`` and their row count, ``weight``. Supports streaming."""
    weight_col = make_unique_name("weight", [*by, *cols])
    group_keys = map(column, dict.fromkeys([*by, *cols]))
    counts_df = df.groupBy(*group_keys).agg(F.count("*").alias(weight_col))
    items = item_tokens(cols).alias("items")
    return counts_df.select(*map(column, by), items, F.col(weight_col).alias("weight"))


def frequent_itemsets(
    df: DataFrame,
    cols: Sequence[str],
    min_support: float = MIN_SUPPORT,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Mine all frequent itemsets from complete rows, checking completeness on ``subset`` if given.

    Narrow baskets are mined in a single scan by counting subsets; wider baskets use bitmaps.
    """
    validate_columns(df, cols, numeric=False)
    complete_df = drop_incomplete(df, subset)
    if len(cols) <= MAX_SINGLE_STEP_WIDTH:
        return mine_subsets(count_baskets(complete_df, cols), len(cols), min_support)
    return mine_itemsets_with_bitmaps(
        complete_df.select(item_tokens(cols).alias("items")), min_support
    )


def top_itemsets(itemsets: DataFrame, n: int = TOP_ITEMSETS) -> DataFrame:
    """Return the ``n`` most frequent itemsets, breaking ties lexicographically by ``items``."""
    return itemsets.orderBy(F.desc("freq"), "items").limit(n)


def most_frequent_itemsets(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    n: int = TOP_ITEMSETS,
    min_support: float = MIN_SUPPORT,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Mine the ``top_itemsets`` overall or per ``by`` group, with a 1-based rank in ``place``.

    Candidates that cannot reach the top ``n`` are pruned, so this stays cheap even when there are
    too many frequent itemsets to enumerate, such as in a group with a single wide row.
    """
    validate_columns(df, cols, numeric=False)
    baskets = count_baskets(drop_incomplete(df, subset), cols, by)
    return mine_subsets(baskets, len(cols), min_support, by, top=n)


def frequent_itemsets_from_array(
    df: DataFrame, items_col: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets from an array column. Nulls are skipped; empty arrays count as rows."""
    baskets = df.select(column(items_col).cast("array<string>").alias("items"))
    return mine_itemsets_with_bitmaps(baskets.filter("items IS NOT NULL"), min_support)


def approx_frequent_itemsets(
    df: DataFrame,
    cols: Sequence[str],
    min_support: float = MIN_SUPPORT,
    error: float = 0.01,
    failure_prob: float = 1e-4,
    seed: int = 1,
) -> DataFrame:
    """Mine frequent itemsets and their ``support_estimate`` from a random sample (Toivonen, 1996).

    With probability at least ``1 - failure_prob``, every estimate is within ``error`` of the true
    support. The sample size follows from Hoeffding's inequality and does not grow with the table.
    """
    validate_columns(df, cols, numeric=False)
    # At most 1 / error itemsets per column combination have non-negligible support.
    log_max_itemsets = len(cols) * math.log(2) - math.log(error)
    min_sample_size = (log_max_itemsets + math.log(2 / failure_prob)) / (2 * error**2)
    complete_df = drop_incomplete(df).select(*map(column, cols))
    fraction = 1.5 * min_sample_size / max(df.count(), 1)
    while fraction < 1:
        sample_df = materialize(complete_df.sample(fraction, seed))
        sample_size = sample_df.count()
        if sample_size >= min_sample_size:
            complete_df = sample_df
            break
        fraction *= 1.5 * min_sample_size / max(sample_size, 1)
    itemsets = frequent_itemsets(complete_df, cols, min_support)
    return itemsets.selectExpr("items", "freq / rows_used AS support_estimate")
