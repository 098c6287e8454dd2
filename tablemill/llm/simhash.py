"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. The top levels of
a vantage-point tree partition them into shards, and those near a boundary are replicated to the
neighbouring shards (flagged as ``guest``). Each shard is searched with its own tree and emits a
spanning forest of its near-duplicate pairs rather than every pair. Skewed shards are split further.
Connected components then merge the forests. The search is exact, so no link is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import let
from tablemill.llm.components import connected_components
from tablemill.llm.documents import (
    ROW_KEY,
    min_row_key,
    is_sample_candidate,
    compute_document_metrics,
    replicate_documents,
    text_or_empty,
)
from tablemill.llm.groups import with_group_aggregates
from tablemill.llm.vantage_tree import (
    FINGERPRINT_BITS,
    VantageTree,
    find_spanning_edges,
    should_probe_leaf,
)
from tablemill.storage.workspace import materialize

HASH_SEED = 42
SHARD_ROWS = 2**14

# Each level of the top tree increases replication by about 50%, so its depth is capped.
TOP_TREE_DEPTH = 6

# A shard is split once its row count, including replicas, exceeds this multiple of the target size.
SKEW_FACTOR = 8
_MAX_SAMPLE, _ROWS_PER_SAMPLE = 8_192, 16
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text shorter than a
    shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``fingerprint`` (bigint), ``component_id`` (its
    group's smallest id), ``kept``, ``row_hash`` and ``repeats``. Null and empty texts have
    fingerprint 0 and are matched normally; long texts are not truncated. A null id represents a
    group only if the group has no other id. Duplicate rows count as one document, and exactly one
    document per group is kept, even when ids tie. Other columns are ignored, and empty input yields
    empty output.
    """
    fingerprint = simhash(text_or_empty(text_col), shingle_words)
    fingerprints_df = compute_document_metrics(
        docs, id_col, [text_col], fingerprint=fingerprint
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance)
    )
    lookup_df = components_df.withColumnRenamed("node", "fingerprint")
    joined_df = with_group_aggregates(
        fingerprints_df, "fingerprint", ROW_KEY, lookup=lookup_df
    )
    assigned_df = joined_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    grouped_df = with_group_aggregates(
        assigned_df, "component", ROW_KEY, min_row_key().alias("first")
    )
    return grouped_df.selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND row_hash = first.row_hash AS kept",
        "row_hash",
        "repeats",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicates`` group, keeping all columns."""
    decisions = find_near_duplicates(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return replicate_documents(docs, decisions, F.col("kept"), id_col, [text_col])


def build_fingerprint_edges(
    df: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Build ``fingerprint`` edges with the same connected components as all near-duplicate pairs.

    ``shard_rows`` is the target shard size. The top tree is built from a 1/16 sample of the
    fingerprints, capped at 8,192. Both affect only the partitioning, not which pairs are found.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    distinct_df = df.select("fingerprint").distinct()
    row_count = df.count()
    sample_size = min(row_count // _ROWS_PER_SAMPLE, _MAX_SAMPLE)
    candidates_df = distinct_df.filter(
        is_sample_candidate("fingerprint", sample_size, row_count)
    )
    sample_df = candidates_df.orderBy(F.xxhash64("fingerprint")).limit(sample_size)
    top_tree = VantageTree.build(
        _to_uint64(sample_df.toArrow()["fingerprint"]), TOP_TREE_DEPTH
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _to_uint64(batch["fingerprint"])
            primary_shards = top_tree.homes(fingerprints)
            for shard, nearby_indices in top_tree.leaves_near(
                fingerprints, max_distance
            ):
                routed_indices = nearby_indices[
                    should_probe_leaf(primary_shards[nearby_indices], shard)
                ]
                yield pa.record_batch(
                    {
                        "shard": np.full(len(routed_indices), shard, np.int32),
                        "guest": primary_shards[routed_indices] != shard,
                        "fingerprint": fingerprints[routed_indices].view(np.int64),
                    }
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = _to_uint64(shard["fingerprint"])
        is_replica = shard["guest"].to_numpy()
        # Sort in Spark's signed order so that edges already point to their smallest node.
        primary_fingerprints = np.unique(fingerprints[~is_replica].view(np.int64)).view(
            np.uint64
        )
        endpoints = find_spanning_edges(
            primary_fingerprints, fingerprints[is_replica], max_distance
        )
        return pa.table([nodes.view(np.int64) for nodes in endpoints], names=["a", "b"])

    sharded_df = distinct_df.mapInArrow(
        assign_shards, "shard int, guest boolean, fingerprint long"
    )
    partitioned_df = split_skewed_shards(
        sharded_df, max_distance, SKEW_FACTOR * shard_rows
    )
    return partitioned_df.groupBy("shard", "level", "part").applyInArrow(
        find_shard_edges, "a long, b long"
    )


def split_skewed_shards(
    shards: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Subpartition each ``shard`` by ``level`` and ``part``, co-locating every near-duplicate pair.

    A cell holds the distinct fingerprints of a shard that match under a bit mask, initially empty.
    Cells with more than ``max_rows`` rows are split by adding bits to the mask. A cell with n
    unmasked bits holds at most 2 ** n fingerprints, so this terminates even for the densest cluster
    of near-duplicates. Small cells are hash-partitioned into parts to avoid tiny tasks.
    """
    cell_key = F.expr("struct(shard, agreed, fingerprint & agreed AS bits)")
    row_count = F.count("*")
    cell_mask = F.max("agreed")
    is_skewed = (row_count > max_rows) & (
        F.bit_count(cell_mask) < FINGERPRINT_BITS - max_distance
    )
    refined_masks = F.when(
        is_skewed, let(cell_mask, lambda mask: _refine_masks(mask, max_distance))
    )

    level_dfs = []
    cells = shards.withColumn("agreed", F.lit(0).cast("long")).withColumn(
        "cell", cell_key
    )
    while True:
        cell_sizes = cells.groupBy("shard", "cell").agg(
            row_count.alias("rows"), is_skewed.alias("crowded")
        )
        shard_sizes = cell_sizes.groupBy("shard").agg(
            F.expr("sum(rows) rows"), F.expr("any(crowded) crowded")
        )
        max_shard_size, has_skew = shard_sizes.agg(
            F.max("rows"), F.max("crowded")
        ).first()
        part_id = F.pmod(
            F.xxhash64("cell"), F.lit(1 + 2 * (max_shard_size or 0) // max_rows)
        )
        output_cols = [
            *shards.columns,
            F.lit(len(level_dfs)).alias("level"),
            part_id.alias("part"),
        ]
        if not has_skew:
            return reduce(DataFrame.union, level_dfs, cells.select(output_cols))
        cells = materialize(
            with_group_aggregates(
                cells, "cell", ["fingerprint"], refined_masks.alias("finer")
            )
        )
        level_dfs.append(cells.filter("finer IS NULL").select(output_cols))
        cells = cells.select(*shards.columns, F.explode("finer").alias("agreed"))
        cells = cells.withColumn("cell", cell_key)


def _refine_masks(base_mask: Column, max_distance: int) -> Column:
    """Return ``base_mask`` extended by each of ``max_distance + 1`` disjoint bands of unset bits.

    By the pigeonhole principle, a near-duplicate pair matches under at least one of these masks.
    """
    unset_bits = F.filter(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda bit: F.getbit(base_mask, bit) == 0,
    )

    def set_bit(mask: Column, bit: Column) -> Column:
        return mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    def add_band(band: Column) -> Column:
        band_bits = F.filter(
            unset_bits, lambda _, index: index % (max_distance + 1) == band
        )
        return F.aggregate(band_bits, base_mask, set_bit)

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), add_band)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes())


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
