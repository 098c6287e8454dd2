"""Mergeable sufficient statistics for an exact least-squares fit.

The summary stores the R factor from the QR decomposition of the centred rows. Unlike a covariance
matrix, this does not square the condition number, so it stays accurate with extreme outliers.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.blocks import as_matrix

# Relative cutoff below which singular values of the standardised features are treated as zero.
_RANK_TOLERANCE = 1e-11
_MERGE_TASKS = 256


class Factored(NamedTuple):
    """QR summary of a dataset: row count, column means and the R factor of the centred rows."""

    rows: float
    means: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Factored | None":
        """Summarise double columns with a single-pass tree aggregation. Return None if empty."""

        def factorize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = []
            for rows in (as_matrix(batch).T for batch in batches):
                partials = [
                    cls.merge([*partials, cls._from_weighted(rows, np.ones(len(rows)))])
                ]
            yield from (
                pa.record_batch({"part": [partial.packed()]}) for partial in partials
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            merged = cls.merge(map(cls.unpack, partials["part"].to_numpy()))
            return pa.table({"part": [merged.packed()]})

        schema = "part array<double>"
        partials_df = df.mapInArrow(factorize_partition, schema)
        bucketed_df = partials_df.withColumn(
            "merger", F.spark_partition_id() % _MERGE_TASKS
        )
        partials = (
            bucketed_df.groupBy("merger")
            .applyInArrow(merge_partials, schema)
            .toArrow()["part"]
        )
        return (
            cls.merge(map(cls.unpack, partials.to_numpy())) if len(partials) else None
        )

    @classmethod
    def merge(cls, partials: Iterable["Factored"]) -> "Factored":
        """Merge partial summaries into one that covers all of their rows."""
        counts, means, factors = zip(*partials)
        return cls._from_weighted(np.array(means), np.array(counts), *factors)

    @classmethod
    def unpack(cls, values: Iterable[float]) -> "Factored":
        """Deserialise a summary from the output of ``packed``."""
        values = np.asarray(values)
        matrix = values[1:].reshape(-1, int(np.sqrt(len(values))))
        return cls(values[0], matrix[0], matrix[1:])

    def packed(self) -> list[float]:
        """Serialise the summary to a flat list of floats."""
        return np.concatenate([[self.rows], self.means, self.factor.ravel()]).tolist()

    def solve(self) -> tuple[np.ndarray, float, float, float]:
        """Regress the last column on the others.

        Returns the coefficients, the intercept, the residual sum of squares and the total sum of
        squares.
        """
        features = self.factor[:, :-1]
        target = self.factor[:, -1]
        norms = np.linalg.norm(features, axis=0)
        scales = np.where(norms > 0, norms, 1.0)
        coefficients = (
            np.linalg.lstsq(features / scales, target, _RANK_TOLERANCE)[0] / scales
        )
        residuals = target - features @ coefficients
        intercept = self.means[-1] - coefficients @ self.means[:-1]
        return (
            coefficients,
            float(intercept),
            float(residuals @ residuals),
            float(target @ target),
        )

    @classmethod
    def _from_weighted(
        cls, rows: np.ndarray, weights: np.ndarray, *factors: np.ndarray
    ) -> "Factored":
        # Clipping makes the mean of a constant column exact, so its variance is exactly zero.
        means = np.clip(
            weights / weights.sum() @ rows, rows.min(axis=0), rows.max(axis=0)
        )
        padding = np.zeros((len(means), len(means)))
        stacked = np.vstack(
            [np.sqrt(weights)[:, None] * (rows - means), *factors, padding]
        )
        return cls(weights.sum(), means, np.linalg.qr(stacked, mode="r"))
