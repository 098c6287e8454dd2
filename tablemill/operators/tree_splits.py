"""Split selection for regression tree nodes, from a DataFrame or a single histogram."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.ordered import MIN_BUCKET_ROWS, OrderedGroups

# Relative tolerances below which differences in means or gains are treated as rounding error.
_MEAN_TOLERANCE = 1e-12
_GAIN_TOLERANCE = 1e-10


class Split(NamedTuple):
    """A split on the feature at index ``feature``: values <= ``threshold`` go left, others right."""

    feature: int
    threshold: float
    left_rows: int
    left_mean: float
    right_rows: int
    right_mean: float


def build_feature_ordering(
    weighted_df: DataFrame, by: Sequence[str] = (), bucket_rows: int = MIN_BUCKET_ROWS
) -> OrderedGroups:
    """Build the ordering ``find_best_splits`` uses to scan each feature's values per ``by`` group."""
    values = weighted_df.select(*by, F.posexplode("features").alias("feature", "value"))
    return OrderedGroups.of(values, [*by, "feature"], ["value"], bucket_rows)


def find_best_splits(weighted_df: DataFrame, ordering: OrderedGroups) -> DataFrame:
    """Find the split that most reduces each node's squared error, omitting nodes where none does.

    ``weighted_df`` has the keys of ``ordering``, ``node_id``, the ``features`` array, the number of
    training rows represented (``weight``) and their target sum (``total``). Every boundary between
    adjacent values is evaluated. Ties go to the earlier feature, then the lower boundary.

    Returns ``feature`` (its index), the values just ``below`` and ``above`` the boundary within
    the node, the ``gain``, and ``left_rows``, ``left_mean``, ``right_rows`` and ``right_mean``.
    """
    node_keys = [*ordering.keys[:-1], "node_id"]
    histogram = (
        weighted_df.select(
            *node_keys,
            "weight",
            "total",
            F.posexplode("features").alias("feature", "value"),
        )
        .groupBy(*node_keys, "feature", "value")
        .agg(F.expr("sum(weight) AS weight"), F.expr("sum(total) AS total"))
    )
    cumulative = ordering.scan(
        histogram, sums=["weight", "total"], maxima=["value"], within=["node_id"]
    )
    candidates = cumulative.filter("weight_before > 0").selectExpr(
        *node_keys,
        "feature",
        "value_before AS below",
        "value AS above",
        "weight_before AS left_rows",
        "total_before / weight_before AS left_mean",
        "weight_overall - weight_before AS right_rows",
        "(total_overall - total_before) / (weight_overall - weight_before) AS right_mean",
    )
    valid_splits = candidates.filter(
        f"abs(left_mean - right_mean) > {_MEAN_TOLERANCE} * (abs(left_mean) + abs(right_mean))"
        " AND NOT isnan(left_mean - right_mean)"
    ).selectExpr(
        "*", "pow(left_mean - right_mean, 2) / (1 / left_rows + 1 / right_rows) AS gain"
    )
    best = F.expr(
        f"""min(struct(
            -rint(ln(gain) / {_GAIN_TOLERANCE}) AS rank,
            feature, below, above, gain, left_rows, left_mean, right_rows, right_mean)) AS best"""
    )
    return (
        valid_splits.filter("gain > 0")
        .groupBy(*node_keys)
        .agg(best)
        .select(*node_keys, "best.*")
        .drop("rank")
    )


def find_best_histogram_split(
    weights: np.ndarray, totals: np.ndarray, candidate_mask: np.ndarray | bool = True
) -> tuple[int, int, int, float, int, float] | None:
    """Apply the ``find_best_splits`` criteria to one node's histogram of shape (features, bins).

    Returns the feature index, the left child's last bin, and each child's row count and mean, or
    None if no split reduces the error.
    """

    def compute_child_sums(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return bins[:, :-1].cumsum(axis=1), bins[:, :0:-1].cumsum(axis=1)[:, ::-1]

    (left_rows, right_rows), (left_total, right_total) = compute_child_sums(
        weights
    ), compute_child_sums(totals)
    left_mean = left_total / np.maximum(left_rows, 1)
    right_mean = right_total / np.maximum(right_rows, 1)
    is_valid = candidate_mask & (
        abs(left_mean - right_mean)
        > _MEAN_TOLERANCE * (abs(left_mean) + abs(right_mean))
    )
    gains = np.where(
        is_valid, (left_mean - right_mean) ** 2 * left_rows * right_rows, 0
    )
    if not gains.any():
        return None
    best = divmod(
        int(np.argmax(gains >= gains.max() * (1 - _GAIN_TOLERANCE))), gains.shape[1]
    )
    return (
        *best,
        int(left_rows[best]),
        float(left_mean[best]),
        int(right_rows[best]),
        float(right_mean[best]),
    )


def midpoint(lower: float, upper: float) -> float:
    """Return the midpoint of two values, falling back to ``lower`` if it is not below ``upper``."""
    middle = lower / 2 + upper / 2
    return middle if middle < upper else lower


def midpoint_sql(lower: str, upper: str) -> str:
    """Return the SQL equivalent of ``midpoint``."""
    middle = f"{lower} / 2 + {upper} / 2"
    return f"IF({middle} < {upper}, {middle}, {lower})"
