import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemill.frames import create_local_dataframe
from tablemill.llm.budget_fit import allocate_token_budget
from tablemill.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tablemill.llm.queries import source_mix
from tests.llm.samples import DOCS_SCHEMA, documents

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def reference_target_sizes(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        targets = {
            s: remaining * weights[s] / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        newly_capped = {s: 3 * sizes[s] for s in uncapped if targets[s] > 3 * sizes[s]}
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), max_size=5), st.floats(0, 1)
)
def test_token_allocation_matches_brute_force_optimum(histogram, budget_fraction):
    lengths, counts = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )
    budget = int(budget_fraction * (lengths @ counts))
    allocation = allocate_token_budget(
        lengths, counts, budget, np.random.default_rng(0)
    )
    candidates = itertools.product(*(range(count + 1) for count in counts))
    assert ((0 <= allocation) & (allocation <= counts)).all()
    assert abs(lengths @ allocation - budget) == min(
        abs(lengths @ c - budget) for c in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 1 + 10**9 // lengths**2
    budget = int(lengths @ counts) * 2 // 5
    allocation = allocate_token_budget(
        lengths, counts, budget, np.random.default_rng(0)
    )
    assert lengths @ allocation == budget
    for bucket in (slice(100), slice(100, 5000), slice(15_000, None)):
        assert allocation[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.4, abs=0.02
        )


def test_source_mix_minimizes_target_error_using_whole_documents(data):
    docs = {row["doc_id"]: row for row in data.records("documents")}
    word_counts = {
        n: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for n, row in docs.items()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in docs.items():
        sizes[row["source"]] += word_counts[doc_id]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_target_sizes(
        sizes, dict(zip(sorted_sources, itertools.cycle([1, 2, 3])))
    )

    rows = data.run(source_mix)
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        source = docs[row["doc_id"]]["source"]
        assert (row["size"], row["source_size"]) == (
            word_counts[row["doc_id"]],
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        sampled_sizes[source] += row["taken"]
    for source, target in targets.items():
        subset_sums = 1
        for doc_id in (n for n in docs if docs[n]["source"] == source):
            subset_sums |= subset_sums << word_counts[doc_id]
        remainder = round(target) % sizes[source]
        min_error = min(
            abs(n - remainder)
            for n, bit in enumerate(reversed(f"{subset_sums:b}"))
            if bit == "1"
        )
        assert abs(sampled_sizes[source] - target) <= min_error + 1


def test_sampling_skewed_lengths_depends_on_seed_not_partitioning(spark):
    rows = [(n, "one two three", "hot") for n in range(3000)]
    docs = documents(
        spark,
        [*rows, *((-n, "w " * n, None) for n in range(1, 60))],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    weights = assign_round_robin_weights(docs, [1, 1])

    def sample_doc_ids(df, seed):
        plan = plan_mix(df, weights, seed=seed).filter("source = 'hot' AND copies > 0")
        return {row.doc_id for row in plan.collect()}

    baseline = sample_doc_ids(docs, 1)
    assert 3 * len(baseline) == 9000 + 1770 - 3 * 1770
    assert baseline == sample_doc_ids(docs.repartition(7), 1) != sample_doc_ids(docs, 2)


def test_mix_sources_upsamples_rows_and_handles_edge_cases(spark):
    small_source_rows = [
        (1, "a b", "small"),
        (1, "a b", "small"),
        (None, "c", "small"),
        (2, None, "small"),
    ]
    other_rows = [(1, "a b", None), (3, "w " * 300_000, "unweighted"), (4, "", "blank")]
    docs = documents(spark, small_source_rows + other_rows, DOCS_WITH_SOURCE_SCHEMA)
    weight_rows = [("small", 1.0), (None, 2.0), ("blank", 1.0), ("unweighted", None)]
    mixed = mix_sources(
        docs, create_local_dataframe(spark, weight_rows, "source string, weight double")
    )
    assert mixed.columns == docs.columns
    actual = Counter((row.doc_id, row.source, row.copies) for row in mixed.collect())
    expected_keys = [(1, "small"), (None, "small"), (2, "small"), (1, None)]
    assert actual == {(*key, "mine"): 3 for key in expected_keys}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], DOCS_WITH_SOURCE_SCHEMA)
    assert mix_sources(docs, assign_round_robin_weights(docs, [1, 2])).count() == 0
