"""A generalised additive classifier with pairwise interactions.

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
The tables are trained by cyclic boosting: each in turn gets a small update from a shallow tree that
splits only on that table's features (Lou et al., "Accurate Intelligible Models with Pairwise
Interactions", 2013). Each table can be inspected and plotted independently.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16
_TREE_DEPTH = 2
_LEAF_REGULARIZATION = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass
class Term:
    """A log-odds lookup table with one axis per feature, and the bin edges of each axis."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        edges = [all_edges[feature] for feature in features]
        return cls(
            features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        pairs: int = 8,
        cycles: int = 60,
        learning_rate: float = 0.04,
    ) -> "AdditiveModel":
        """Fit the main effects, then the top ``pairs`` interactions by gain on the residuals.

        With no training rows, the model always predicts a probability of 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)
        features = range(rows.shape[1])

        feature_edges = [_compute_bin_edges(values, FEATURE_BINS) for values in rows.T]
        main_effects = [Term.blank((feature,), feature_edges) for feature in features]
        _boost(main_effects, rows, labels, log_odds, cycles, learning_rate)

        def compute_gain(term: Term) -> float:
            gradient, hessian = _build_histograms(
                term, term.cells(rows), labels, log_odds
            )
            return (gradient * _fit_tree_table(gradient, hessian, _TREE_DEPTH)).sum()

        pair_edges = [_compute_bin_edges(values, PAIR_BINS) for values in rows.T]
        candidates = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=compute_gain, reverse=True)[:pairs]
        _boost(interactions, rows, labels, log_odds, cycles, learning_rate)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, using one table lookup per term."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent distinct values, at quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.linspace(0, 1, bins * 3 // 4), method="lower")
    widest_gaps = np.argsort(np.diff(distinct), kind="stable")[-(bins // 4) :]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            update = learning_rate * _fit_tree_table(
                *_build_histograms(term, cells, labels, log_odds), _TREE_DEPTH
            )
            term.table += update
            log_odds += update.ravel()[cells]


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each cell of a term."""
    predicted = sigmoid(log_odds)
    gradient = np.bincount(cells, labels - predicted, term.table.size)
    hessian = np.bincount(cells, predicted * (1 - predicted), term.table.size)
    return gradient.reshape(term.table.shape), hessian.reshape(term.table.shape)


def _fit_tree_table(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree greedily on the histograms and return the Newton step of each cell's leaf."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + _LEAF_REGULARIZATION)
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        left_grad, left_hess = (
            hist.sum(other_axes).cumsum()[:-1] for hist in (gradient, hessian)
        )
        gains = left_grad**2 / (left_hess + _LEAF_REGULARIZATION)
        gains += (grad_sum - left_grad) ** 2 / (
            hess_sum - left_hess + _LEAF_REGULARIZATION
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(gradient.shape, grad_sum / (hess_sum + _LEAF_REGULARIZATION))
    axis, split_idx = best_split
    children = zip(
        np.split(gradient, [split_idx], axis), np.split(hessian, [split_idx], axis)
    )
    return np.concatenate(
        [_fit_tree_table(*child, depth - 1) for child in children], axis
    )
