"""Logistic regression on probabilistic labels, over a few dense features and many hashed ones."""

from dataclasses import dataclass

import numpy as np

from tablemill.llm.additive_model import sigmoid

HASH_BUCKETS = 2**16
_DENSE_PENALTY, _HASHED_PENALTY = 0.1, 2.0
_NUM_EPOCHS = 15


@dataclass(frozen=True)
class Features:
    """A ``dense`` feature matrix and sparse hashed features for the same rows.

    ``buckets`` concatenates each row's distinct hash buckets, and ``sizes`` holds the count per row.
    Hashed vectors are L2-normalised so that long rows do not outweigh short ones.
    """

    dense: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray

    def hashed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row's hashed vector with the per-bucket weights."""
        offsets = np.cumsum(self.sizes) - self.sizes
        non_empty = self.sizes > 0
        products = np.zeros(len(self.sizes))
        products[non_empty] = np.add.reduceat(weights[self.buckets], offsets[non_empty])
        return products * self._scales()

    def hashed_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows' hashed vectors."""
        values = np.repeat(row_weights * self._scales(), self.sizes)
        return np.bincount(self.buckets, values, HASH_BUCKETS)

    def _scales(self) -> np.ndarray:
        return np.maximum(self.sizes, 1) ** -0.5


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one weight per dense feature and per hash bucket."""

    dense: np.ndarray
    hashed: np.ndarray

    @classmethod
    def fit(cls, features: Features, targets: np.ndarray) -> "LinearModel":
        """Maximise the L2-regularised likelihood of ``targets``, which are soft labels in [0, 1].

        Each epoch takes one Newton step on the dense weights, and one along the gradient of the
        hashed weights.
        """
        x_dense = features.dense
        dense_weights = np.zeros(x_dense.shape[1])
        hashed_weights = np.zeros(HASH_BUCKETS)
        hashed_logits = np.zeros(len(x_dense))
        for _ in range(_NUM_EPOCHS):
            probs = sigmoid(x_dense @ dense_weights + hashed_logits)
            hessian = (x_dense.T * probs * (1 - probs)) @ x_dense
            gradient = x_dense.T @ (targets - probs) - _DENSE_PENALTY * dense_weights
            dense_weights += np.linalg.solve(
                hessian + _DENSE_PENALTY * np.eye(len(dense_weights)), gradient
            )

            probs = sigmoid(x_dense @ dense_weights + hashed_logits)
            gradient = (
                features.hashed_sum(targets - probs) - _HASHED_PENALTY * hashed_weights
            )
            if (slope := gradient @ gradient) > 0:
                logit_delta = features.hashed_times(gradient)
                step_size = slope / (
                    probs * (1 - probs) @ logit_delta**2 + _HASHED_PENALTY * slope
                )
                hashed_weights += step_size * gradient
                hashed_logits += step_size * logit_delta
        return cls(dense_weights, hashed_weights)

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        dense_logits = (features.dense * self.dense).sum(axis=1)
        return sigmoid(dense_logits + features.hashed_times(self.hashed))
