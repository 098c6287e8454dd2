"""Document quality classification using an additive model over document-level text features.

The model is fitted on a bounded sample of labelled documents. Scoring is one pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.additive_model import AdditiveModel
from tablemill.llm.documents import valid_utf8_text, sample_training_documents
from tablemill.llm.quality_features import (
    FEATURE_NAMES,
    character_classes,
    extract_text_features,
)

MAX_TRAINING_ROWS = 30_000


@dataclass(frozen=True)
class QualityClassifier:
    """Quality classifier backed by a fitted ``model`` with terms in ``FEATURE_NAMES`` order."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Train on at most ``max_training_rows`` documents whose ``label`` is 1 (good) or 0.

        Features come from the text only. Rows with a null id or label are ignored, and duplicate
        ids count once. If there are no usable labels, every text scores 0.5.
        """
        char_classes = character_classes()

        @F.arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(_build_feature_matrix(texts, char_classes)), pa.list_(pa.float64())
            )

        sample_df = sample_training_documents(
            docs, labels, max_training_rows, id_col, text_col
        )
        features_df = sample_df.select(
            "draw", "label", extract_features("text").alias("features")
        )
        table = features_df.toArrow().sort_by("draw")
        feature_matrix = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURE_NAMES))
        )
        return cls(AdditiveModel.fit(feature_matrix, table["label"].to_numpy()))

    def score(
        self, docs: DataFrame, text_col: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add each document's probability of being high quality as the column ``output``.

        Null text is treated as empty, long texts are not truncated, and identical texts get the
        same score. All rows (including duplicates) and columns are preserved, except that an
        existing ``output`` column is overwritten. Empty input yields empty output.
        """
        return docs.withColumn(output, self._probability(text_col))

    def keep_good(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
        return docs.filter(self._probability(text_col) >= threshold)

    def _probability(self, text_col: str) -> Column:
        model = self.model
        char_classes = character_classes()

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                model.probabilities(_build_feature_matrix(texts, char_classes))
            )

        return predict_quality(valid_utf8_text(text_col))


def _build_feature_matrix(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    rows = [extract_text_features(text.as_py(), char_classes) for text in texts]
    return np.array(rows, float).reshape(-1, len(FEATURE_NAMES))
