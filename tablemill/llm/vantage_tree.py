"""Vantage-point trees for Hamming distance search over 64-bit fingerprints.

Each internal node picks a vantage point and splits its points at their median distance from it
(Yianilos, 1993). By the triangle inequality, two points that are ``d`` apart differ by at most
``d`` in their distances from the vantage point, so a search can prune subtrees outside that range.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FINGERPRINT_BITS = 64
LEAF_SIZE = 64
_COMPARISON_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree where node ``n`` has children ``2n`` (inner) and ``2n + 1`` (outer)."""

    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> "VantageTree":
        """Build a tree that partitions unsigned points into ``2 ** depth`` roughly equal leaves."""
        points = np.random.default_rng(0).permutation(np.sort(points))
        vantages = np.zeros(2**depth, np.uint64)
        radii = np.zeros(2**depth, np.int8)
        nodes = np.ones(len(points), np.int64)
        for width in (2**level for level in range(depth)):
            vantages[nodes] = points
            distances = np.bitwise_count(points ^ vantages[nodes])
            histogram = np.bincount(
                (nodes - width) * (FINGERPRINT_BITS + 1) + distances,
                None,
                width * (FINGERPRINT_BITS + 1),
            )
            cumulative_counts = histogram.reshape(width, FINGERPRINT_BITS + 1).cumsum(
                axis=1
            )
            radii[width : 2 * width] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (distances > radii[nodes])
        return cls(vantages, radii)

    def leaves_near(
        self, points: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points that may be within ``max_distance`` of it."""
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if node >= len(self.radii):
                yield node - len(self.radii), indices
                continue
            margins = (
                np.bitwise_count(points[indices] ^ self.vantages[node])
                - self.radii[node]
            )
            stack.append((2 * node, indices[margins <= max_distance]))
            stack.append((2 * node + 1, indices[margins > -max_distance]))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each point is assigned to."""
        leaf_ids = np.empty(len(points), np.int64)
        for leaf, indices in self.leaves_near(points, 0):
            leaf_ids[indices] = leaf
        return leaf_ids


def should_probe_leaf(source_leaves: np.ndarray, leaf: int) -> np.ndarray:
    """Return whether points assigned to ``source_leaves`` should probe ``leaf``.

    For any two leaves, only one probes the other, so each pair is found once. Alternating the
    direction by parity balances the load across leaves.
    """
    return (source_leaves >= leaf) ^ ((source_leaves + leaf) % 2 == 1)


def find_spanning_edges(
    indexed_points: np.ndarray, probe_points: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per point, linking it to the root of its connected component.

    Components are formed from pairs within ``max_distance`` that include an indexed point.
    """
    points = np.concatenate([indexed_points, probe_points])
    roots = np.arange(len(points))
    for left, right in _iter_close_pairs(points, len(indexed_points), max_distance):
        _union_sets(roots, left, right)
    has_parent = roots != np.arange(len(points))
    return points[has_parent], points[roots[has_parent]]


def _iter_close_pairs(
    points: np.ndarray, num_indexed: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for points within ``max_distance`` of each other.

    Each pair includes at least one of the first ``num_indexed`` points.
    """
    tree = VantageTree.build(
        points[:num_indexed], (num_indexed // (2 * LEAF_SIZE)).bit_length()
    )
    leaf_ids = np.concatenate(
        [tree.homes(points[:num_indexed]), np.full(len(points) - num_indexed, -1)]
    )
    for leaf, candidates in tree.leaves_near(points, max_distance):
        members = candidates[leaf_ids[candidates] == leaf]
        queries = candidates[
            (candidates >= num_indexed) | should_probe_leaf(leaf_ids[candidates], leaf)
        ]
        num_batches = 1 + len(queries) * len(members) // _COMPARISON_BATCH_SIZE
        for batch in np.array_split(queries, num_batches):
            is_close = (
                np.bitwise_count(points[batch, None] ^ points[members]) <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), len(members))
            yield batch[rows], members[columns]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing every path to its set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
