"""Brute-force reference implementations of statistics, models and itemset mining."""

import hashlib
import math
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def held_out(key) -> bool:
    return int(hashlib.md5(f"1:{key}".encode()).hexdigest()[:8], 16) % 100 >= 80


def held_out_mask(keys) -> np.ndarray:
    return np.array([held_out(key) for key in keys], dtype=bool)


def describe(values) -> tuple:
    """Return the mean, sample standard deviation, min and max, ordering NaN above all numbers."""
    values = sorted(map(float, values), key=lambda value: (math.isnan(value), value))
    if not values:
        return None, None, None, None
    is_finite = all(map(math.isfinite, values))
    stddev = (
        None if len(values) < 2 else statistics.stdev(values) if is_finite else math.nan
    )
    return sum(values) / len(values), stddev, values[0], values[-1]


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-12)[0]
    return coefficients, y.mean() - coefficients @ x.mean(axis=0)


def is_well_conditioned(x: np.ndarray) -> bool:
    if (x.min(axis=0) == x.max(axis=0)).any():
        return False
    return np.linalg.det(np.atleast_2d(np.corrcoef(x.T))) >= 1e-9


def assert_least_squares(
    terms: list[dict], features, x: np.ndarray, y: np.ndarray
) -> None:
    """Assert that ``terms`` give the same fitted values as a reference least-squares solution."""
    assert sorted(term["feature"] for term in terms) == (
        sorted(features) if len(y) else []
    )
    if len(y):
        coef_by_feature = {term["feature"]: term["coefficient"] for term in terms}
        (intercept,) = {term["intercept"] for term in terms}
        coefficients, expected_intercept = fit_least_squares(x, y)
        fitted = x @ [coef_by_feature[name] for name in features] + intercept
        expected = x @ coefficients + expected_intercept
        np.testing.assert_allclose(
            fitted, expected, rtol=1e-8, atol=1e-8 * np.abs(y).max()
        )


def fit_greedy_tree(x: np.ndarray, y: np.ndarray, max_depth: int):
    """Fit a regression tree, trying every threshold in exact arithmetic, and return a predictor."""
    exact_y = np.array([Fraction(value) for value in y], dtype=object)
    distinct_values = [np.unique(values) for values in x.T]

    def build_subtree(indices: np.ndarray, remaining_depth: int):
        total = exact_y[indices].sum()
        best_gain = 0
        best_split = None
        for feature in range(x.shape[1] if remaining_depth else 0):
            sorted_indices = indices[np.argsort(x[indices, feature])]
            values = x[sorted_indices, feature]
            sums = np.cumsum(exact_y[sorted_indices])
            for i in map(int, np.flatnonzero(values[:-1] < values[1:])):
                n_left, n_right = i + 1, len(indices) - i - 1
                gain = (
                    (sums[i] / n_left - (total - sums[i]) / n_right) ** 2
                    * n_left
                    * n_right
                )
                if gain > best_gain * (1 + Fraction(1, 10**12)):
                    next_value = distinct_values[feature][
                        distinct_values[feature] > values[i]
                    ][0]
                    best_gain = gain
                    best_split = (feature, (values[i] + next_value) / 2)
        if best_split is None:
            return lambda row: float(total / len(indices))
        feature, threshold = best_split
        is_left = x[indices, feature] <= threshold
        left = build_subtree(indices[is_left], remaining_depth - 1)
        right = build_subtree(indices[~is_left], remaining_depth - 1)
        return lambda row: left(row) if row[feature] <= threshold else right(row)

    root = build_subtree(np.arange(len(y)), max_depth)
    return lambda rows: np.array([root(row) for row in rows])


def find_nearest_centers(points: np.ndarray, centers) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array([((points - center) ** 2).sum(axis=1) for center in centers])
    return distances.argmin(axis=0), distances.min(axis=0)


def assert_good_clustering(
    points: np.ndarray, centers, k: int, row_counts=None
) -> np.ndarray:
    """Assert that clusters are sorted, non-empty and near a local optimum; return the labels."""
    centers = [tuple(center) for center in centers]
    assert len(centers) == min(k, len(np.unique(points, axis=0)))
    if not centers:
        return np.array([], dtype=int)
    assert centers == sorted(centers)
    labels, distances = find_nearest_centers(points, centers)
    counts = np.bincount(labels, minlength=len(centers))
    assert counts.all()
    if row_counts is not None:
        assert list(row_counts) == counts.tolist()
    clusters = [points[labels == label] for label in range(len(centers))]
    recentered_cost = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert recentered_cost >= 0.99 * distances.sum()
    return labels


def best_kmeans_cost(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    rng = np.random.default_rng(0)

    def run_kmeans() -> float:
        centers = [rng.choice(points)]
        while (
            len(centers) < k
            and (distances := find_nearest_centers(points, centers)[1]).any()
        ):
            centers.append(rng.choice(points, p=distances / distances.sum()))
        for _ in range(20):
            labels, _ = find_nearest_centers(points, centers)
            centers = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        return find_nearest_centers(points, centers)[1].sum()

    return min(run_kmeans() for _ in range(num_runs))


def token(name: str, value) -> str:
    return (
        f"{name}-{str(value).lower() if isinstance(value, (bool, np.bool_)) else value}"
    )


def frequent_itemsets(
    baskets, min_support: Fraction = Fraction(1, 10)
) -> list[tuple[list[str], int]]:
    """Return all frequent itemsets and their counts, sorted by descending count, then by items."""
    counts = Counter()
    for basket, basket_count in Counter(
        tuple(sorted(set(basket))) for basket in baskets
    ).items():
        for size in range(1, len(basket) + 1):
            counts.update(dict.fromkeys(combinations(basket, size), basket_count))
    frequent = [
        (list(items), n)
        for items, n in counts.items()
        if n >= min_support * len(baskets)
    ]
    return sorted(frequent, key=lambda itemset: (-itemset[1], itemset[0]))


def top_itemsets(columns, rows, n: int = 15) -> list[tuple[int, list[str], int]]:
    """Return (rank, items, count) for the top ``n`` itemsets, treating each row as a basket."""
    baskets = [[token(*cell) for cell in zip(columns, row)] for row in rows]
    return [
        (rank, *itemset)
        for rank, itemset in enumerate(frequent_itemsets(baskets)[:n], 1)
    ]
