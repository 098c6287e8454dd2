"""Shared helpers for document operators: row keys, training samples and applying decisions.

Operators compute decisions on narrow tables to avoid shuffling text. These tables are keyed by
``doc_id`` and a ``row_hash`` of the operator's input columns, which distinguishes rows with null or
duplicate ids. Rows with the same key are one document, and ``repeats`` holds their count.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, make_unique_name
from tablemill.storage.workspace import materialize

ROW_KEY = ("doc_id", "row_hash")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def valid_utf8_text(name: str) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(name))


def compute_document_metrics(
    docs: DataFrame, id_col: str, hash_cols: Sequence[str], **metrics: Column
) -> DataFrame:
    """Materialize ``doc_id``, ``row_hash``, the metrics and ``repeats`` in one scan of ``docs``."""
    metrics_df = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        _row_hash(hash_cols).alias("row_hash"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return materialize(
        metrics_df.groupBy(metrics_df.columns).agg(F.count("*").alias("repeats"))
    )


def min_row_key() -> Column:
    """Build an aggregate that returns a group's minimum row key, ordering null ids last."""
    return F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY))


def replicate_documents(
    docs: DataFrame,
    decisions: DataFrame,
    copies: Column,
    id_col: str,
    hash_cols: Sequence[str],
) -> DataFrame:
    """Emit each document ``copies`` times according to ``decisions``, preserving all columns.

    Only decisions that change the output are joined, so the text is not shuffled as long as they
    are small enough to broadcast. For duplicate rows of a document, an arbitrary one is used.
    """
    copies_df = decisions.select(
        *ROW_KEY, "repeats", copies.cast("int").alias("copies")
    )
    changes_df = materialize(copies_df.filter("copies != 1 OR repeats > 1"))
    change_col = make_unique_name("change", docs.columns)
    change = F.col(change_col)
    join_condition = column(id_col).eqNullSafe(change.doc_id) & (
        _row_hash(hash_cols) == change.row_hash
    )
    df = docs.join(
        changes_df.select(F.struct("*").alias(change_col)), join_condition, "left"
    )
    if not changes_df.filter("copies > 0 AND repeats > 1").isEmpty():
        is_duplicate = F.coalesce(change.repeats, F.lit(1)) > 1
        df = df.filter(~is_duplicate).union(
            df.filter(is_duplicate).dropDuplicates([change_col])
        )
    repeat_array = F.array_repeat(F.lit(0), F.coalesce(change.copies, F.lit(1)))
    return df.withColumn(change_col, F.explode(repeat_array)).drop(change_col)


def sample_training_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    fill_up: bool = False,
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` documents as ``draw``, ``text`` and ``label``.

    ``labels`` must contain the id column and ``label``. Labels other than 0 and 1 are ignored, and
    conflicting labels for an id resolve to 1. With ``fill_up``, the sample is padded with
    unlabelled documents. Sort by ``draw`` for a reproducible order.
    """
    doc_id = column(id_col).cast("long").alias("doc_id")
    valid_labels = labels.select(doc_id, F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    ids_df = (
        docs.select(doc_id)
        .distinct()
        .join(valid_labels, "doc_id", "left" if fill_up else "inner")
    )
    num_ids, num_labelled = ids_df.agg(F.count("*"), F.count("label")).first()
    stratum_size = F.when(F.isnull("label"), num_ids - num_labelled).otherwise(
        num_labelled
    )
    candidate_ids = ids_df.filter(is_sample_candidate("doc_id", max_rows, stratum_size))
    sampled_ids = candidate_ids.orderBy(F.isnull("label"), F.xxhash64("doc_id")).limit(
        max_rows
    )
    texts_df = docs.select(doc_id, valid_utf8_text(text_col).alias("text"))
    sample_df = texts_df.join(F.broadcast(materialize(sampled_ids)), "doc_id")
    deduped_df = sample_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduped_df.select(F.xxhash64("doc_id").alias("draw"), "text", "label")


def is_sample_candidate(
    key: str, sample_size: int, population_size: Column | int
) -> Column:
    """Check, with a wide margin, whether a key's hash may be among the ``sample_size`` smallest.

    Use as a prefilter before a top-k sort, so tasks do not each send k rows to a single task.
    """
    normalized_hash = F.xxhash64(key) * 2.0**-64 + 0.5
    return normalized_hash * population_size <= 2 * sample_size + 100


def iter_batch_slices(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield slices of about ``target_size`` string bytes or list items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // target_size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def _row_hash(hash_cols: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish their positions.
    values = [column(name) for name in hash_cols]
    return F.xxhash64(*values, *map(F.isnull, values))
