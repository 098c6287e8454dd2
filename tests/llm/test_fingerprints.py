from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.llm import fingerprints
from tablemill.llm.fingerprints import (
    signature_to_hex,
    fingerprint_texts,
    signature_similarity,
)
from tests.llm.samples import documents, physical_plan, generate_text


def collect_signatures(spark, texts, **options) -> list[list[int]]:
    rows = fingerprint_texts(documents(spark, enumerate(texts)), **options).collect()
    return [signature for _, signature in sorted(rows)]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    """Each weight pattern is tested with 40 vocabularies, for a total of 2,560 signature slots."""
    low_weight_patterns = [((1, 1, 0), (0, 1, 1)), ((9, 1), (1, 9))]
    patterns = [*low_weight_patterns, ((10,), (30,)), ((200, 3, 1), (150, 3, 40))]
    texts = [
        " ".join(
            f"w{case}.{trial}.{term} " * weight for term, weight in enumerate(weights)
        )
        for case, pair in enumerate(patterns)
        for trial in range(40)
        for weights in pair
    ]
    signatures = np.array(collect_signatures(spark, texts)).reshape(
        len(patterns), 40, 2, -1
    )
    collision_rates = (signatures[:, :, 0] == signatures[:, :, 1]).mean(axis=(1, 2))
    expected = [np.minimum(*pair).sum() / np.maximum(*pair).sum() for pair in patterns]
    assert collision_rates == pytest.approx(expected, abs=0.03)


def test_signature_similarity_approximates_text_similarity(spark):
    texts = [generate_text(1, 900), f"{generate_text(1, 600)} {generate_text(2, 300)}"]
    counts_a, counts_b = (Counter(text.lower().split()) for text in texts)
    pair_df = create_local_dataframe(
        spark,
        [collect_signatures(spark, texts, slots=256)],
        "a array<int>, b array<int>",
    )
    similarity, hex_signature = pair_df.select(
        signature_similarity(F.col("a"), F.col("b")), signature_to_hex(F.col("a"))
    ).first()
    assert similarity == pytest.approx(
        (counts_a & counts_b).total() / (counts_a | counts_b).total(), abs=0.1
    )
    assert hex_signature == "".join(f"{slot % 2**32:08x}" for slot in pair_df.first().a)


def test_sample_pruning_does_not_change_signatures(spark, monkeypatch):
    texts = [generate_text(seed, 30 * 3**seed) for seed in range(7)] + [
        "a " * 50_000 + generate_text(9)
    ]
    pruned = collect_signatures(spark, texts)
    monkeypatch.setattr(fingerprints, "_HORIZON", 1e300)
    assert pruned == collect_signatures(spark, texts)


def test_ngram_signatures_depend_on_word_order(spark):
    texts = ["a b c d", "D c\nb  a", "a", "b"]
    unigram_sigs = collect_signatures(spark, texts)
    bigram_sigs = collect_signatures(spark, texts, term_words=2)
    assert unigram_sigs[0] == unigram_sigs[1]
    assert (
        not set(bigram_sigs[0]) & set(bigram_sigs[1])
        and bigram_sigs[2] != bigram_sigs[3]
    )


def test_handles_edge_case_rows(spark):
    long_text = "a " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "x y"),
        (4, "x y"),
        (None, "x y"),
        (5, long_text),
    ]
    actual = fingerprint_texts(
        documents(spark, [*rows, (6, long_text + "b " * 200_000)])
    ).collect()
    by_id = dict(actual)
    assert len(actual) == 7
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4] == by_id[None]
    assert by_id[5] != by_id[6]
    assert fingerprint_texts(documents(spark, [])).count() == 0


def test_partitioned_input_needs_no_extra_shuffle_or_python_udf(spark):
    docs = documents(spark, [(1, "a")]).repartition("doc_id")
    plan = physical_plan(fingerprint_texts(docs))
    assert plan.count("Exchange") == 1 and "Python" not in plan
