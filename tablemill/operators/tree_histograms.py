"""Histogram-based split search over a bounded set of thresholds, with one pass per tree level.

A block is a matrix with one row per feature, followed by three rows of statistics for the training
samples with those feature values: their count, target sum and target variance.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tablemill.operators.blocks import CachedBlocks
from tablemill.operators.statistics import compute_quantile_boundaries
from tablemill.operators.tree_model import Tree
from tablemill.operators.tree_splits import Split, find_best_histogram_split, midpoint

WEIGHT, TOTAL, VARIANCE = -3, -2, -1

# Maximum number of bins each task returns, across all nodes and features of a level.
MAX_HISTOGRAM_BINS = 2**17


def compute_exact_thresholds(
    blocks: CachedBlocks, features: int, max_depth: int
) -> list[list[float]] | None:
    """Return the midpoints between each feature's distinct values, or None if too many to bin."""
    max_distinct = 2 * MAX_HISTOGRAM_BINS // (features * 2**max_depth)

    def get_distinct_values(block: np.ndarray) -> np.ndarray:
        unique_values = (np.unique(row)[: max_distinct + 1] for row in block[:WEIGHT])
        return np.array(
            [
                (feature, x)
                for feature, values in enumerate(unique_values)
                for x in values
            ]
        )

    distinct_table = (
        blocks.pick(get_distinct_values)
        .distinct()
        .limit(features * max_distinct + 1)
        .toArrow()
    )
    pairs = sorted(distinct_table["values"].to_pylist())
    values = [
        [x for feature, x in pairs if feature == index] for index in range(features)
    ]
    if max(map(len, values)) > max_distinct:
        return None
    return [
        [midpoint(*neighbours) for neighbours in pairwise(feature_values)]
        for feature_values in values
    ]


def compute_quantile_thresholds(
    rows: DataFrame, features: Sequence[str], bins: int
) -> list[list[float]]:
    """Return up to ``bins - 1`` values per feature that split the rows into equal-frequency bins."""
    boundaries = (
        compute_quantile_boundaries(rows, features, bins)
        .select("column_name", "cut_value")
        .collect()
    )
    return [
        sorted({value for name, value in boundaries if name == feature})
        for feature in features
    ]


def splits_from_histograms(
    blocks: CachedBlocks, thresholds: Sequence[Sequence[float]], tree: Tree, depth: int
) -> dict[int, Split]:
    """Return the best split for each node at ``depth``, omitting nodes with no positive gain."""
    level_size = 2**depth
    bins = 1 + max(map(len, thresholds))
    find_leaves = tree.leaf_finder()
    bin_edges = [np.array(feature_thresholds) for feature_thresholds in thresholds]

    def compute_histograms(block: np.ndarray) -> np.ndarray:
        node_indices = find_leaves(block) - level_size
        block, bin_offsets = (
            block[:, node_indices >= 0],
            node_indices[node_indices >= 0] * bins,
        )
        bin_ids = [
            bin_offsets + np.searchsorted(edges, row)
            for edges, row in zip(bin_edges, block)
        ]
        stats = block[[WEIGHT, TOTAL]]
        return np.array(
            [
                [np.bincount(ids, row, level_size * bins) for ids in bin_ids]
                for row in stats
            ]
        )

    shape = (2, len(bin_edges), level_size, bins)
    weights, totals = blocks.sum(compute_histograms, np.prod(shape)).reshape(shape)
    splits = {}
    for node_index in range(level_size):
        if (
            best := find_best_histogram_split(
                weights[:, node_index], totals[:, node_index]
            )
        ) is not None:
            feature, bin_index, *child_stats = best
            splits[level_size + node_index] = Split(
                feature, thresholds[feature][bin_index], *child_stats
            )
    return splits


def compute_leaf_squared_errors(blocks: CachedBlocks, tree: Tree) -> np.ndarray:
    """Return each leaf's sum of squared errors on the training data, indexed by node id."""
    means = np.zeros(max(tree.nodes) + 1)
    means[list(tree.nodes)] = [node.prediction for node in tree.nodes.values()]
    find_leaves = tree.leaf_finder()

    def sum_squared_errors(block: np.ndarray) -> np.ndarray:
        leaf_ids = find_leaves(block)
        residuals = block[TOTAL] / block[WEIGHT] - means[leaf_ids]
        return np.bincount(
            leaf_ids, block[WEIGHT] * (block[VARIANCE] + residuals**2), len(means)
        )

    return blocks.sum(sum_squared_errors, len(means))
