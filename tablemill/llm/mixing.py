"""Mix sources to target weights by fitting whole documents into each source's token budget.

Each source is repeated for as many full epochs as its target allows. Filling the remaining budget
is a subset-sum problem, solved on the source's histogram of exact document lengths rather than on
individual documents. Each length's quota of documents is then selected in a seeded random order.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm.budget_fit import allocate_token_budget
from tablemill.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    compute_document_metrics,
    replicate_documents,
    text_or_empty,
)
from tablemill.llm.groups import with_global_row_index
from tablemill.storage.workspace import materialize

# Documents with the same source and length are split into this many hash buckets for ranking. The
# count is fixed so that the selection does not depend on the cluster.
_NUM_BUCKETS = 512
_LENGTH_GROUP_KEYS = ["source_key", "size"]


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = docs.select(
        column(source_col).cast("string").alias("source")
    ).distinct()
    indexed_df = with_global_row_index(sources_df, F.asc_nulls_last("source"))
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    weight_index = (F.col("place") % len(weight_cycle)).cast("int")
    return indexed_df.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Tokens split on ASCII whitespace.

    The budget is ``budget_fraction`` of all tokens, divided among sources according to ``weights``,
    a table of ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources. The result is deterministic for a
    given input and seed on any cluster.

    Returns one row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (tokens across all copies), ``copies``, ``source``, ``row_hash`` and ``repeats``. Null is a valid
    source. Sources without a positive weight get no budget, and multiple weights for one source are
    summed. Null and empty texts have size 0 and are included only in full epochs, or proportionally
    in a partial epoch. Texts are never truncated. Duplicate rows count as one document, and null or
    tied ids are ranked by their texts. Other columns are ignored, and empty input returns no rows.
    """
    token_count = F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    source = column(source_col).cast("string")
    metrics_df = compute_document_metrics(
        docs, id_col, [text_col, source_col], source=source, size=token_count
    )
    metrics_df = _with_source_key(metrics_df).withColumn(
        "draw", F.xxhash64(F.lit(seed), *ROW_KEY)
    )
    metrics_df = metrics_df.withColumn("lot", F.pmod("draw", F.lit(_NUM_BUCKETS)))

    length_counts_df = materialize(metrics_df.groupBy(_LENGTH_GROUP_KEYS).count())
    targets_df = _compute_token_targets(
        length_counts_df, _with_source_key(weights), budget_fraction, max_copies
    )
    length_quotas_df = _allocate_quotas_by_length(
        length_counts_df.join(targets_df, "source_key"), seed
    )
    bucket_quotas_df = _allocate_quotas_by_bucket(metrics_df, length_quotas_df)

    bucket_keys = [*_LENGTH_GROUP_KEYS, "lot"]
    rank = F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("draw", *ROW_KEY)
    )
    copies = F.col("epochs") + (rank <= F.col("quota")).cast("int")
    return (
        metrics_df.join(bucket_quotas_df, bucket_keys)
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(
            *("doc_id", "size", "source_size", "target", "taken"),
            *("copies", "source", "row_hash", "repeats"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all columns."""
    plan_df = plan_mix(
        docs, weights, budget_fraction, max_copies, seed, id_col, text_col, source_col
    )
    return replicate_documents(
        docs, plan_df, F.col("copies"), id_col, [text_col, source_col]
    )


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add a non-null join key, ``source_key``, so that equi-joins also match the null source."""
    return df.withColumn("source_key", F.expr("coalesce('=' || source, '')"))


def _compute_token_targets(
    length_counts_df: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's size and token target, allocating the budget by water-filling."""
    sizes_df = length_counts_df.groupBy("source_key").agg(
        F.expr("sum(size * count) AS source_size")
    )
    valid_weights_df = weights.where("weight > 0 AND weight < double('inf')")
    source_weights_df = valid_weights_df.groupBy("source_key").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = materialize(
        sizes_df.join(source_weights_df, "source_key", "left").fillna({"weight": 0.0})
    )

    token_cap = F.col("source_size") * float(max_copies)
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * tokens_per_weight >= token_cap
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, token_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight,
            (budget_fraction * total_tokens - capped_tokens) / uncapped_weight,
        )
        prev_num_capped = num_capped
    target = F.least(token_cap, F.col("weight") * tokens_per_weight)
    return sources_df.select("source_key", "source_size", target.alias("target"))


def _allocate_quotas_by_length(length_counts_df: DataFrame, seed: int) -> DataFrame:
    """Add each source's full ``epochs`` and each length's ``quota`` for the partial epoch.

    A source of n tokens has fewer than sqrt(2n) + 1 distinct lengths, which bounds rows per task.
    """

    def allocate_source_quotas(source_pdf: pd.DataFrame) -> pd.DataFrame:
        source_pdf = source_pdf.sort_values("size")
        source_key, source_size, target = source_pdf[
            ["source_key", "source_size", "target"]
        ].iloc[0]
        epochs, remaining_tokens = divmod(round(target), max(source_size, 1))
        rng = np.random.default_rng(zlib.crc32(f"{seed}{source_key}".encode()))
        quota = allocate_token_budget(
            source_pdf["size"].to_numpy(),
            source_pdf["count"].to_numpy(),
            remaining_tokens,
            rng,
        )
        return source_pdf.drop(columns="count").assign(epochs=epochs, quota=quota)

    schema = "source_key string, size long, source_size long, target double, epochs int, quota long"
    return length_counts_df.groupBy("source_key").applyInPandas(
        allocate_source_quotas, schema
    )


def _allocate_quotas_by_bucket(
    metrics_df: DataFrame, length_quotas_df: DataFrame
) -> DataFrame:
    """Allocate each length's quota to its buckets in order, carrying the remainder forward."""
    buckets_df = (
        metrics_df.groupBy(*_LENGTH_GROUP_KEYS, "lot")
        .count()
        .join(length_quotas_df, _LENGTH_GROUP_KEYS)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(_LENGTH_GROUP_KEYS).orderBy("lot")
    )
    return buckets_df.withColumn(
        "quota", F.col("quota") - (cumulative_count - F.col("count"))
    ).drop("count")
