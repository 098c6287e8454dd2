import zlib

import numpy as np
import pytest

from tablemill.frames import create_local_dataframe
from tablemill.llm.additive_model import AdditiveModel
from tablemill.llm.quality import QualityClassifier
from tablemill.llm.quality_features import (
    FEATURE_NAMES,
    character_classes,
    extract_text_features,
)
from tablemill.llm.queries import quality_scores
from tests.llm.samples import documents, generate_text
from tests.support.tables import DataSet

LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int, words: int = 80) -> str:
    """Generate synthetic text degraded by uppercasing, symbol noise or word repetition."""
    text = generate_text(seed, words)
    return [text.upper(), text.replace(" ", " ### "), f"{text.split()[1]} " * words][
        seed % 3
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(
        spark,
        [
            (n, (generate_low_quality_text, generate_text)[n % 2](n, 20 + n))
            for n in range(300)
        ],
    )
    labels = create_local_dataframe(
        spark, [(n, n % 2) for n in range(300)], LABELS_SCHEMA
    )
    return QualityClassifier.fit(docs, labels, max_training_rows=200)


def test_quality_scores_are_accurate_on_held_out_documents(data):
    large_dataset = DataSet(data.spark, data.folder.with_name("sf0.1"))
    true_labels = {
        row["doc_id"]: row["quality"] for row in large_dataset.records("labels")
    }
    rows = large_dataset.run(quality_scores)
    assert len(rows) == len(large_dataset.records("documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        held_out = [
            r for r in rows if r["held_out"] and true_labels.get(r["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) > 0.97


def test_learning_interactions_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = AdditiveModel.fit(features[:4000], labels[:4000], pairs=1)
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.9
    )
    assert (
        compute_accuracy(AdditiveModel.fit(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )


def test_additive_model_learns_nonlinear_shape_function():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, size=(20_000, 2))
    true_probabilities = 1 / (1 + np.exp(-2 * np.sin(2 * features[:, 0])))
    model = AdditiveModel.fit(
        features, rng.random(len(features)) < true_probabilities, pairs=0, cycles=400
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.04


def test_filter_drops_low_quality_documents_and_preserves_others(spark, classifier):
    clean_rows = [(n, generate_text(1000 + n)) for n in range(10)]
    noisy_suffix_row = (
        20,
        f"{generate_text(1, 300)} {generate_low_quality_text(1, 200_000)}",
    )
    docs = documents(
        spark,
        [
            *clean_rows,
            *((-n, generate_low_quality_text(1000 + n)) for n in range(1, 10)),
            noisy_suffix_row,
        ],
    )
    assert (
        sorted(classifier.keep_good(docs, 0.3).collect())
        == documents(spark, clean_rows).collect()
    )


@pytest.mark.parametrize("length", [40, 40_000])
def test_features_detect_word_repetition_in_short_and_long_texts(length):
    clean_text = generate_text(1, length)
    repetitive_text = " ".join(word for word in clean_text.split() for _ in range(5))
    clean_features, repetitive_features = (
        dict(
            zip(
                FEATURE_NAMES,
                extract_text_features(text, character_classes()),
                strict=True,
            )
        )
        for text in (clean_text, repetitive_text)
    )
    assert (
        clean_features["stutter_share"] < 0.05
        and clean_features["local_variety"] > 0.85
    )
    assert (
        repetitive_features["stutter_share"] > 0.75
        and repetitive_features["local_variety"] < 0.3
    )


def test_scoring_handles_edge_case_rows(spark, classifier):
    docs = documents(
        spark, [(1, None), (2, ""), (None, "\U0001f9ec\0"), (None, "\U0001f9ec\0")]
    )
    scored = classifier.score(docs, output="label")
    scores = [row.label for row in scored.collect()]
    assert scored.columns == docs.columns and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3]
    assert classifier.score(docs.limit(0)).count() == 0
    assert (
        classifier.score(spark.sql("SELECT string(X'61FF') AS text")).first().score >= 0
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    untrained = QualityClassifier.fit(
        docs, create_local_dataframe(spark, [(1, None)], LABELS_SCHEMA)
    )
    assert untrained.score(docs).first().score == 0.5
