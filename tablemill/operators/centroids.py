"""NumPy routines for k-means on a single in-memory block of points.

``points`` has shape ``(num_features, num_points)``; ``centers`` has one row per centre. The cluster
statistics, ``totals``, also have one row per centre: the point count, the sum of squared distances
and the sum of offsets from the centre. They are additive across blocks, which allows an iteration
to be distributed.
"""

import numpy as np

# A clustering has converged when updating its centres would reduce cost by at most this fraction.
CONVERGENCE_THRESHOLD = 0.001
_SEED_TRIALS = 4


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, with shape ``(num_centers, num_points)``."""
    distances = np.zeros((len(centers), points.shape[1]))
    for coordinates, center_coordinates in zip(points, centers.T):
        distances += (coordinates - center_coordinates[:, None]) ** 2
    return distances


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties use the lowest index."""
    distances = squared_distances(points, centers)
    return distances.argmin(axis=0), distances.min(axis=0)


def compute_cluster_stats(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Assign points to their nearest centres and compute weighted cluster statistics."""
    labels, distances = find_nearest_centers(points, centers)
    point_stats = [np.ones_like(distances), distances, *(points - centers.T[:, labels])]
    return np.array(
        [np.bincount(labels, stat * weights, len(centers)) for stat in point_stats]
    ).T


def row_counts(totals: np.ndarray) -> np.ndarray:
    """Return the number of rows in each cluster."""
    return totals[:, 0]


def costs(totals: np.ndarray) -> np.ndarray:
    """Return each cluster's sum of squared distances to its centre."""
    return totals[:, 1]


def center_shifts(totals: np.ndarray) -> np.ndarray:
    """Return the offset from each centre to its cluster mean, or zero for an empty cluster."""
    return totals[:, 2:] / np.where(totals[:, :1] > 0, totals[:, :1], 1)


def cost_reductions(totals: np.ndarray) -> np.ndarray:
    """Return the cost reduction from moving each centre to its cluster mean."""
    return row_counts(totals) * (center_shifts(totals) ** 2).sum(axis=1)


def recenter_stats(totals: np.ndarray) -> np.ndarray:
    """Recompute the statistics around the cluster means, keeping assignments fixed."""
    zero_offsets = np.zeros_like(center_shifts(totals))
    return np.column_stack(
        [row_counts(totals), costs(totals) - cost_reductions(totals), zero_offsets]
    )


def has_cost_converged(totals: np.ndarray, gain: float = CONVERGENCE_THRESHOLD) -> bool:
    """Check whether updating all centres would reduce the cost by at most the fraction ``gain``."""
    return bool(cost_reductions(totals).sum() <= gain * costs(totals).sum())


def in_order(centers: np.ndarray) -> np.ndarray:
    """Return the centres sorted lexicographically by their coordinates."""
    return centers[np.lexsort(centers.T[::-1])]


def sampling_priorities(
    points: np.ndarray, weights: np.ndarray | float, centers: np.ndarray, seed: int
) -> np.ndarray:
    """Compute weighted sampling priorities, where the highest selects the next k-means++ centre.

    Randomness comes from a hash of each point's coordinates, so blocks can be scored independently
    and the result does not depend on partitioning. Existing centres have priority 0.
    """
    state = np.full(points.shape[1], hash((seed, len(centers))) % 2**64, np.uint64)
    for coordinates in points:
        # The mixing steps of the SplitMix64 generator.
        state = state + (coordinates + 0.0).view(np.uint64)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    sampling_weights = (
        weights * squared_distances(points, centers).min(axis=0)
        if len(centers)
        else weights
    )
    return sampling_weights / -np.log(((state >> 12) + 0.5) * 2.0**-52)


def init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` distinct centres by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""

    def sample_points(sampling_weights: np.ndarray, count: int) -> np.ndarray:
        cum_weights = np.cumsum(sampling_weights)
        indices = np.searchsorted(
            cum_weights, rng.random(count) * cum_weights[-1], side="right"
        )
        return points.T[np.minimum(indices, np.flatnonzero(sampling_weights)[-1])]

    centers = [sample_points(weights, 1)[0]]
    min_distances = squared_distances(points, np.array(centers))[0]
    while len(centers) < k and min_distances.any():
        candidates = sample_points(weights * min_distances, _SEED_TRIALS)
        candidate_distances = np.minimum(
            min_distances, squared_distances(points, candidates)
        )
        best_index = np.argmin(candidate_distances @ weights)
        centers.append(candidates[best_index])
        min_distances = candidate_distances[best_index]
    return in_order(np.array(centers))


def fit_block(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    max_iter: int,
    n_init: int = 1,
    gain: float = CONVERGENCE_THRESHOLD,
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means ``n_init`` times and return the lowest-cost centres and statistics."""
    rng = np.random.default_rng(seed)

    def fit_once() -> tuple[np.ndarray, np.ndarray]:
        centers = init_centers(points, weights, k, rng)
        totals = compute_cluster_stats(points, centers, weights)
        for _ in range(max_iter):
            if has_cost_converged(totals, gain):
                break
            centers = in_order(centers + center_shifts(totals))
            totals = compute_cluster_stats(points, centers, weights)
        return centers, totals

    return min(
        (fit_once() for _ in range(n_init)), key=lambda result: costs(result[1]).sum()
    )
