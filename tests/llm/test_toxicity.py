"""Tests for toxicity classification. All abusive texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablemill.frames import create_local_dataframe
from tablemill.llm.label_model import LabelModel
from tablemill.llm.linear_model import Features, LinearModel
from tablemill.llm.queries import quality_scores, toxicity_scores
from tablemill.llm.toxicity import ToxicityClassifier
from tablemill.llm.toxicity_voters import Evidence, Words
from tests.llm.samples import documents, generate_text
from tests.support.tables import DataSet, assert_same_rows


def test_toxicity_scores_are_accurate_on_held_out_documents(data):
    large_dataset = DataSet(data.spark, data.folder.with_name("sf0.1"))
    true_labels = {
        row["doc_id"]: row["toxic"] for row in large_dataset.records("labels")
    }
    rows = large_dataset.run(toxicity_scores)
    assert len(rows) == len(large_dataset.records("documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        held_out = [
            r for r in rows if r["held_out"] and true_labels.get(r["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) > min_recall


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_leak_into_training(data, tmp_path, query):
    baseline = data.run(query)
    held_out_ids = ", ".join(str(row["doc_id"]) for row in baseline if row["held_out"])
    flip_exprs = (
        f"if(doc_id IN ({held_out_ids}), 1 - {c}, {c}) AS {c}"
        for c in ("quality", "toxic")
    )
    labels = data.duckdb.sql(f"SELECT doc_id, {', '.join(flip_exprs)} FROM labels")
    labels.write_parquet(str(tmp_path / "labels.parquet"))
    data.duckdb.table("documents").write_parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(DataSet(data.spark, tmp_path).run(query), baseline)


def test_label_model_estimates_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.8, 0.75, 0.6])
    votes = true_labels[:, None] ^ (rng.random((len(true_labels), 6)) > accuracies)
    votes = np.column_stack([votes, *[votes[:, 5]] * 4])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_probabilities = patterns[:, :5].mean(axis=1)
    model = LabelModel.fit(
        patterns, counts, initial_probabilities, np.zeros(len(counts), bool)
    )

    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies()[:6] == pytest.approx(accuracies, abs=0.02)
    assert model.correlations()[5, 6] > 0.99 and abs(model.correlations()[0, 1]) < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.95
    assert np.mean((votes.mean(axis=1) > 0.5) == true_labels) < 0.8


def test_linear_model_learns_soft_labels_from_hashed_words_alone():
    buckets = np.tile(np.array([7, 9], np.uint16), 2000)
    features = Features(np.ones((4000, 1)), buckets, np.ones(4000, np.int64))
    scores = LinearModel.fit(features, np.tile([0.9, 0.2], 2000)).probabilities(
        features
    )
    assert scores[:2] == pytest.approx([0.9, 0.2], abs=0.01)


def test_weakly_supervised_classifier_detects_toxicity_and_handles_edge_cases(spark):
    toxic_phrases = [
        "You are such an idiot, moron.",
        "Stupid, worthless scum!",
        "Shut up, pathetic loser.",
    ]
    corpus = [
        (n, f"{generate_text(n)} {toxic_phrases[n % 3] * (n % 8 == 0)}")
        for n in range(400)
    ]
    edge_case_rows = [(None, None), (None, ""), (1, "…"), (1, "…")]
    classifier = ToxicityClassifier.fit(documents(spark, corpus + edge_case_rows))

    toxic_suffix_text = f"{generate_text(1, 100_000)} {'“Idiot”,clown ' * 1000}"
    unseen_texts = [
        generate_text(999),
        f"{generate_text(9)} TRASH! Clown!",
        toxic_suffix_text,
    ]
    docs = documents(spark, [*edge_case_rows, *enumerate(unseen_texts, 2)])
    scored = classifier.score(docs, output="label")
    scores = [row.label for row in scored.collect()]
    assert (
        scored.columns == docs.columns
        and scores[0] == scores[1]
        and scores[2] == scores[3]
    )
    assert [score >= 0.3 for score in scores] == [False] * 5 + [True] * 2


def test_learns_new_stems_from_labels_without_overfitting_to_duplicates(spark):
    toxic_rows = [
        (n, f"{generate_text(n)} zork{'aeiou'[n % 5]}n zork{'lmr'[n % 3]}")
        for n in range(40)
    ]
    duplicates = [(n, f"{generate_text(0, 20)} zorkish zorkly") for n in range(40, 60)]
    docs = documents(
        spark,
        [*toxic_rows, *duplicates, *((n, generate_text(n)) for n in range(60, 600))],
    )
    labels = create_local_dataframe(
        spark, [(n, int(n < 60)) for n in range(600)], "doc_id long, label int"
    )
    classifier = ToxicityClassifier.fit(docs, labels)
    assert classifier.stems[0] == "zork" and len(classifier.stems) < 5
    unseen_docs = documents(
        spark, [(1, f"{generate_text(900)} zorkward zorkful"), (2, generate_text(901))]
    )
    assert [row.score >= 0.3 for row in classifier.score(unseen_docs).collect()] == [
        True,
        False,
    ]


def test_unicode_punctuation_does_not_affect_detection():
    ascii_text = "You're such an idiot--a moron...scum. I'll hurt you."
    unicode_text = "You’re such an idiot—a moron…scum. I’ll hurt you."
    evidence = Evidence.of(Words.of(pa.array([ascii_text, unicode_text])), ())
    assert evidence.hits.sum(axis=1).tolist() == [3, 3]
    assert evidence.matches.sum(axis=1).tolist() == [2, 2]


def test_classifier_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    classifier = ToxicityClassifier.fit(empty_docs)
    assert classifier.score(empty_docs).count() == 0
    assert classifier.score(documents(spark, [(1, "text")])).first().score == 0.5
