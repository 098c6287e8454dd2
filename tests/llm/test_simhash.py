import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.llm.queries import near_duplicates
from tablemill.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash,
    split_skewed_shards,
)
from tablemill.llm.vantage_tree import VantageTree, find_spanning_edges
from tests.llm.samples import reference_connected_components, documents, generate_text


def reference_simhash(text: str | None) -> int:
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    unsigned = np.array(
        [fingerprint % 2**64 for fingerprint in fingerprints], np.uint64
    )
    within_distance = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    return [
        (fingerprints[a], fingerprints[b]) for a, b in zip(*np.nonzero(within_distance))
    ]


def generate_chained_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, most at Hamming distance 1 to 5 from an earlier one."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.6
            else rng.getrandbits(64)
        )
    return [fingerprint - 2**63 for fingerprint in set(fingerprints)]


def test_near_duplicates_match_brute_force(data):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in data.records("documents")
    }
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    component_ids = reference_connected_components(fingerprints, pairs)
    actual = [
        (r["doc_id"], r["fingerprint"], r["component_id"])
        for r in data.run(near_duplicates)
    ]
    assert sorted(actual) == sorted(
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    )


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        "",
        " \n",
        "One",
        "ÉA b",
        "a b c\x1cd",
        "a b c d",
        "x " * 70_000,
        generate_text(1, 40_000),
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select("doc_id", simhash(F.col("text")))
        .collect()
    )
    assert [fingerprint % 2**64 for _, fingerprint in sorted(actual)] == list(
        map(reference_simhash, texts)
    )


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(3, 10_000), (3, 10), (5, 20), (0, 20)]
)
def test_sharding_preserves_connected_components(spark, distance, shard_rows):
    fingerprints = generate_chained_fingerprints(1500)
    df = create_local_dataframe(spark, zip(fingerprints * 2), "fingerprint long")
    edges = build_fingerprint_edges(df, distance, shard_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_splitting_skewed_shard_bounds_size_and_preserves_near_duplicate_pairs(spark):
    rng = random.Random(3)
    flip_masks = {
        sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(3000)
    }
    fingerprints = [(0x9E3779B97F4A7C15 ^ mask) - 2**63 for mask in flip_masks]
    shard = create_local_dataframe(
        spark,
        [(0, fingerprint) for fingerprint in fingerprints],
        "shard int, fingerprint long",
    )
    subshards = (
        split_skewed_shards(shard, 3, 300)
        .groupBy("level", "part")
        .agg(F.collect_set("fingerprint"))
    )
    groups = [row[-1] for row in subshards.collect()]
    assert max(map(len, groups)) < 3 * 300 < len(fingerprints) / 2
    assert {
        pair for group in groups for pair in find_pairs_within_distance(group, 3)
    } == {*find_pairs_within_distance(fingerprints, 3)}


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    leaf_visits = sum(
        len(candidates)
        for _, candidates in VantageTree.build(points, 9).leaves_near(points, 3)
    )
    assert leaf_visits < 0.15 * 2**9 * len(points)


def test_dense_cluster_yields_one_edge_per_non_root_point():
    points = np.arange(2**12, dtype=np.uint64)
    nodes, roots = find_spanning_edges(points, points[:0], 3)
    assert len(nodes) == len(points) - 1 and not roots.any()


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    long_text = generate_text(1, 5000)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
        (4, generate_text(2)),
        (4, generate_text(2)),
    ]
    docs = documents(
        spark,
        [*rows, (4, generate_text(3)), (9, None), (8, ""), (None, generate_text(4))],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        3,
        4,
        4,
        8,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
