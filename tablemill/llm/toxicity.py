"""A toxicity classifier trained with weak supervision.

Lexicon and regex labelling functions vote on every document in the corpus. A label model uses the
vote pattern counts to estimate their accuracies and correlations, and assigns each document a
probability of being toxic. A linear classifier is trained on these probabilistic labels. It also
uses bag-of-words features, so it can score texts on which no labelling function fires.

Hand labels are optional. They extend the lexicons and anchor the label model, but the classifier
is never trained on them directly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.functions.columns import quote_identifier
from tablemill.llm.documents import valid_utf8_text, sample_training_documents
from tablemill.llm.label_model import LabelModel
from tablemill.llm.linear_model import HASH_BUCKETS, Features, LinearModel
from tablemill.llm.stem_mining import mine_stems
from tablemill.llm.toxicity_voters import LABELLING_FUNCTIONS, Evidence, Words
from tablemill.storage.workspace import materialize

MAX_TRAINING_ROWS = 16_000
_VOTE_BITS = 1 << np.arange(len(LABELLING_FUNCTIONS))


@dataclass(frozen=True)
class ToxicityClassifier:
    """Mined ``stems``, a label model in ``LABELLING_FUNCTIONS`` order, and a linear classifier."""

    stems: Sequence[str]
    label_model: LabelModel
    linear_model: LinearModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        max_training_rows: int = MAX_TRAINING_ROWS,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityClassifier":
        """Count votes over all of ``docs`` and train on at most ``max_training_rows`` documents.

        ``labels`` optionally maps ids to a ``label`` of 1 (toxic) or 0. Features come from the text
        only. Null ids and null labels are ignored in training, and duplicate ids are used once.
        """
        if labels is None:
            labels = create_local_dataframe(
                docs.sparkSession, [], f"{quote_identifier(id_col)} long, label int"
            )
        sample_df = sample_training_documents(
            docs, labels, max_training_rows, id_col, text_col, fill_up=True
        )
        sample_df = materialize(sample_df)
        stems = mine_stems(sample_df.dropna())

        votes, hand_labels, features = _featurize_sample(sample_df, stems)
        label_model = _fit_label_model(
            *_count_vote_patterns(docs, text_col, stems), votes, hand_labels
        )
        return cls(
            stems, label_model, LinearModel.fit(features, label_model.posterior(votes))
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add each document's toxicity probability as column ``output``, without a shuffle.

        Null text is scored as an empty string, long texts are not truncated, and identical texts
        get identical scores. All rows (including duplicates) and columns are preserved, except
        that an existing ``output`` column is replaced. Empty input returns an empty DataFrame.
        A model fitted on empty input scores every document 0.5.
        """
        stems, model = self.stems, self.linear_model

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                model.probabilities(_build_features(words, Evidence.of(words, stems)))
                for _, words in Words.in_parts(texts)
            ]
            return pa.array(np.concatenate(scores))

        return docs.withColumn(output, predict_toxicity(valid_utf8_text(text_col)))


def _count_vote_patterns(
    docs: DataFrame, text_col: str, stems: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns in the corpus and their counts.

    The number of labelling functions bounds the size of the collected result.
    """

    @F.arrow_udf("long")
    def encode_votes(texts: pa.Array) -> pa.Array:
        votes = [
            Evidence.of(words, stems).votes() for _, words in Words.in_parts(texts)
        ]
        return pa.array(np.concatenate(votes) @ _VOTE_BITS)

    patterns_df = docs.select(encode_votes(valid_utf8_text(text_col)).alias("pattern"))
    counts = patterns_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    return _unpack_votes(counts["pattern"].to_numpy()), counts["count"].to_numpy()


def _featurize_sample(
    sample_df: DataFrame, stems: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, Features]:
    """Return the training sample's votes, hand labels (-1 if unlabelled) and features."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, words in Words.in_parts(batch["text"]):
                evidence = Evidence.of(words, stems)
                features = _build_features(words, evidence)
                offsets = np.append(0, np.cumsum(features.sizes))
                yield pa.record_batch(
                    {
                        "draw": batch["draw"][row_slice],
                        "label": batch["label"][row_slice].fill_null(-1),
                        "pattern": evidence.votes() @ _VOTE_BITS,
                        "dense": pa.array(list(features.dense), pa.list_(pa.float64())),
                        "buckets": pa.ListArray.from_arrays(
                            offsets, features.buckets.view("i2")
                        ),
                    }
                )

    schema = (
        "draw long, label int, pattern long, dense array<double>, buckets array<short>"
    )
    table = sample_df.mapInArrow(featurize_batches, schema).toArrow().sort_by("draw")
    dense = table["dense"].combine_chunks()
    buckets = table["buckets"].combine_chunks()
    features = Features(
        dense.flatten().to_numpy().reshape(-1, _NUM_DENSE_FEATURES),
        buckets.flatten().to_numpy().view(np.uint16),
        buckets.value_lengths().to_numpy(),
    )
    return (
        _unpack_votes(table["pattern"].to_numpy()),
        table["label"].to_numpy(),
        features,
    )


def _fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, votes: np.ndarray, hand_labels: np.ndarray
) -> LabelModel:
    """Fit the label model, weighting corpus and hand labels equally regardless of corpus size."""
    labelled = np.column_stack([votes, hand_labels == 1])[hand_labels >= 0]
    labelled_patterns, labelled_counts = np.unique(labelled, axis=0, return_counts=True)
    corpus_weight = len(labelled) / counts.sum() if len(labelled) else 1
    return LabelModel.fit(
        np.concatenate([patterns, labelled_patterns[:, :-1]]),
        np.concatenate([corpus_weight * counts, labelled_counts]),
        np.concatenate(
            [
                patterns[:, LABELLING_FUNCTIONS.index("frequent_hits")],
                labelled_patterns[:, -1],
            ]
        ),
        np.arange(len(patterns) + len(labelled_patterns)) >= len(patterns),
    )


# An intercept, the votes, and log1p of the hit count, word count and hits per thousand words.
_NUM_DENSE_FEATURES = len(LABELLING_FUNCTIONS) + 4


def _build_features(words: Words, evidence: Evidence) -> Features:
    hits = evidence.hits.sum(axis=1)
    log_features = np.log1p(
        [hits, evidence.words, 1000 * hits / np.maximum(evidence.words, 1)]
    )
    dense = np.column_stack([np.ones(len(hits)), evidence.votes(), *log_features])

    vocab_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocab_bytes), np.int64, len(vocab_bytes)
    )
    flat_indices = np.sort(
        words.text * HASH_BUCKETS + (hashes % HASH_BUCKETS)[words.word]
    )
    text_indices, buckets = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], HASH_BUCKETS
    )
    return Features(
        dense, buckets.astype(np.uint16), np.bincount(text_indices, minlength=len(hits))
    )


def _unpack_votes(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] & _VOTE_BITS) > 0
