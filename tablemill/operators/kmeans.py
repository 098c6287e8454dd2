"""Euclidean k-means on the unscaled numeric columns of a DataFrame.

Each iteration is one pass over all rows, which stay cached on the executors. MLlib's estimator
cannot accept initial centres, guarantee non-empty clusters, or share passes across several values
of ``k``; the jobs here need all three.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.functions.columns import (
    as_double_sql,
    double_literal_sql,
    quote_identifier,
    make_unique_name,
)
from tablemill.operators import centroids
from tablemill.operators.blocks import CachedBlocks, as_matrix, cache_blocks
from tablemill.operators.prepare import (
    validate_columns,
    filter_usable_rows,
    numeric_column_names,
)

MAX_ITER = 20
TOLERANCE = 1e-4

# Each initialization pass samples _DRAWS_PER_CENTER candidates per centre, or _MIN_DRAWS in total
# if that is more.
_SEED_PASSES = 3
_DRAWS_PER_CENTER = 2
_MIN_DRAWS = 32
_INIT_RUNS = 4
_INIT_MAX_ITER = 100


@dataclass(frozen=True)
class ClusteringModel:
    """Fitted k-means centres and their cluster statistics."""

    columns: Sequence[str]
    centers: np.ndarray
    totals: np.ndarray
    iterations: int

    @property
    def row_counts(self) -> np.ndarray:
        return centroids.row_counts(self.totals).astype(np.int64)

    @property
    def costs(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its centre."""
        return centroids.costs(self.totals)

    @property
    def means(self) -> np.ndarray:
        """The cluster means, which would be the centres of the next iteration."""
        return self.centers + centroids.center_shifts(self.totals)

    def clusters(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster: ``cluster_id``, ``center``, ``row_count`` and ``cost``."""
        column_values = (
            self.centers.tolist(),
            self.row_counts.tolist(),
            self.costs.tolist(),
        )
        schema = "cluster_id int, center array<double>, row_count bigint, cost double"
        return create_local_dataframe(
            spark, zip(range(len(self.centers)), *column_values), schema
        )

    def center_table(
        self, spark: SparkSession, id_column: str = "cluster_id"
    ) -> DataFrame:
        """Return one row per centre, with its ID followed by one column per coordinate."""
        return self.clusters(spark).selectExpr(
            f"cluster_id AS {quote_identifier(make_unique_name(id_column, self.columns))}",
            *(
                f"center[{i}] AS {quote_identifier(name)}"
                for i, name in enumerate(self.columns)
            ),
        )

    def center_of(self, cluster_id: str = "cluster_id") -> Column:
        """Look up the centre coordinates for the cluster ID in the named column."""
        center_exprs = (
            f"array({', '.join(map(double_literal_sql, center))})"
            for center in self.centers
        )
        return F.expr(
            f"get(array({', '.join(center_exprs)}), {quote_identifier(cluster_id)})"
        )


def fit_kmeans(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    k: int = 3,
    seed: int = 1,
    *,
    max_iter: int = MAX_ITER,
    tolerance: float = TOLERANCE,
    subset: Sequence[str] | None = None,
) -> ClusteringModel:
    """Cluster the complete rows on two or more columns, by default the first two numeric ones.

    The model has ``k`` clusters, or one per distinct point if that is fewer. Clusters are never
    empty and are numbered in ascending order of their centre coordinates.

    Args:
        tolerance: Stop once no centre would move further than this distance.
        subset: If given, check only these columns for missing values.
    """
    return fit_kmeans_sweep(
        df, cols, [k], seed, max_iter=max_iter, tolerance=tolerance, subset=subset
    )[k]


def fit_kmeans_sweep(
    df: DataFrame,
    cols: Sequence[str] | None,
    k_values: Sequence[int],
    seed: int = 1,
    *,
    max_iter: int = MAX_ITER,
    tolerance: float = TOLERANCE,
    subset: Sequence[str] | None = None,
) -> dict[int, ClusteringModel]:
    """Fit one model per ``k`` as in ``fit_kmeans``, sharing passes over the data across models."""
    if min(k_values) < 1:
        raise ValueError(f"k must be at least 1, not {min(k_values)}.")
    cols = numeric_column_names(df.schema)[:2] if cols is None else list(cols)
    models: dict[int, ClusteringModel] = {}
    with _cache_point_blocks(df, cols, subset) as (blocks, mean):
        points, weights = _sample_candidate_centers(blocks, mean, max(k_values), seed)
        pending_centers = {
            k: centroids.fit_block(
                points, weights, k, seed, _INIT_MAX_ITER, _INIT_RUNS, 1e-6
            )[0]
            for k in k_values
        }
        iteration = 0
        while pending_centers:
            totals_per_model = _aggregate_cluster_stats(
                blocks, list(pending_centers.values())
            )
            current_centers, pending_centers = pending_centers, {}
            for (k, centers), totals in zip(current_centers.items(), totals_per_model):
                model = ClusteringModel(tuple(cols), centers, totals, iteration)
                reseeded_centers = (
                    _reseed_empty_cluster(blocks, model, k)
                    if iteration < max_iter + k
                    else None
                )
                if reseeded_centers is not None:
                    pending_centers[k] = reseeded_centers
                elif iteration >= max_iter or _has_converged(totals, tolerance):
                    models[k] = _drop_empty_clusters(model)
                else:
                    pending_centers[k] = centroids.in_order(model.means)
            iteration += 1
    return {k: models[k] for k in k_values}


def fit_kmeans_from_mean(
    df: DataFrame,
    cols: Sequence[str],
    scale_factors: Sequence[float],
    *,
    max_iter: int = MAX_ITER,
    tolerance: float = TOLERANCE,
    subset: Sequence[str] | None = None,
) -> ClusteringModel:
    """Run Lloyd's algorithm with centres initialized at the given multiples of the mean point.

    The fit is deterministic, so the centres are the same on any number of nodes. They keep the
    order of ``scale_factors``, and the centre of an empty cluster is left unchanged. Cluster
    statistics reflect the assignments from the last iteration.
    """
    with _cache_point_blocks(df, cols, subset) as (blocks, mean):
        centers = np.outer(scale_factors, mean)
        for iteration in range(1, max_iter + 1):
            (totals,) = _aggregate_cluster_stats(blocks, [centers])
            centers = centers + centroids.center_shifts(totals)
            if _has_converged(totals, tolerance):
                break
    return ClusteringModel(
        tuple(cols), centers, centroids.recenter_stats(totals), iteration
    )


def kmeans_centers(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    k: int = 3,
    seed: int = 1,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``fit_kmeans`` and return its centres: ``cluster_id`` and one double column per feature."""
    model = fit_kmeans(df, cols, k, seed, subset=subset)
    return model.center_table(df.sparkSession)


def assign_clusters(model: ClusteringModel, df: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance``; both are null if any coordinate is not finite."""
    centers = model.centers

    @F.pandas_udf("cluster_id int, squared_distance double")
    def assign(coordinates: pd.DataFrame) -> pd.DataFrame:
        points = coordinates.to_numpy(np.float64).T
        labels, distances = centroids.find_nearest_centers(points, centers)
        assignments = pd.DataFrame(
            {"cluster_id": pd.array(labels, "Int32"), "squared_distance": distances}
        )
        return assignments.where(pd.Series(np.isfinite(points).all(axis=0)), axis=0)

    point = F.expr(f"struct({', '.join(_coordinates_sql(model.columns))})")
    assignment = assign(point)
    return df.withColumns(
        {name: assignment[name] for name in ("cluster_id", "squared_distance")}
    )


def _coordinates_sql(cols: Sequence[str]) -> list[str]:
    return [f"{as_double_sql(name)} AS x{i}" for i, name in enumerate(cols)]


@contextmanager
def _cache_point_blocks(
    df: DataFrame, cols: Sequence[str], subset: Sequence[str] | None
) -> Iterator[tuple[CachedBlocks, np.ndarray]]:
    """Cache the usable rows as blocks of points and yield the blocks and the mean point."""
    validate_columns(df, cols, at_least=2)
    points_df = filter_usable_rows(df, cols, subset).selectExpr(*_coordinates_sql(cols))
    with cache_blocks(points_df, as_matrix) as blocks:
        sums = blocks.sum(
            lambda block: np.append(block.sum(axis=1), block.shape[1]), len(cols) + 1
        )
        if not sums[-1]:
            raise NoUsableRowsError("There is no complete row to cluster.")
        yield blocks, sums[:-1] / sums[-1]


def _sample_candidate_centers(
    blocks: CachedBlocks, mean: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centres with parallel k-means++ (Bahmani et al., 2012).

    Each pass samples rows weighted by their squared distance to the nearest existing candidate.
    Returns the candidates and the number of rows nearest to each.
    """
    draws = max(_MIN_DRAWS, _DRAWS_PER_CENTER * k)
    candidates = np.empty((0, len(mean)))
    for _ in range(_SEED_PASSES):
        centers = candidates if len(candidates) else mean[None]
        block_samples_df = blocks.pick(
            partial(_top_priority_points, centers, draws, seed)
        )
        top_samples_df = (
            block_samples_df.distinct().orderBy(F.desc("values")).limit(draws)
        )
        samples = top_samples_df.toArrow()["values"].to_pylist()
        candidates = np.unique(
            np.vstack([candidates, np.array(samples)[:, 1:]]), axis=0
        )
    (totals,) = _aggregate_cluster_stats(blocks, [candidates])
    return np.ascontiguousarray(candidates.T), centroids.row_counts(totals)


def _top_priority_points(
    centers: np.ndarray, draws: int, seed: int, points: np.ndarray
) -> np.ndarray:
    priorities, indices = np.unique(
        centroids.sampling_priorities(points, 1.0, centers, seed), return_index=True
    )
    return np.column_stack([priorities[-draws:], points.T[indices[-draws:]]])


def _aggregate_cluster_stats(
    blocks: CachedBlocks, center_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute cluster statistics for each set of centres in a single pass over the rows."""
    sizes = [len(centers) for centers in center_sets]
    num_stats = center_sets[0].shape[1] + 2

    def compute_block_stats(points: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                centroids.compute_cluster_stats(points, centers)
                for centers in center_sets
            ]
        )

    totals = blocks.sum(compute_block_stats, sum(sizes) * num_stats).reshape(
        -1, num_stats
    )
    return np.split(totals, np.cumsum(sizes)[:-1])


def _has_converged(totals: np.ndarray, tolerance: float) -> bool:
    return bool(
        np.linalg.norm(centroids.center_shifts(totals), axis=1).max() <= tolerance
    )


def _reseed_empty_cluster(
    blocks: CachedBlocks, model: ClusteringModel, k: int
) -> np.ndarray | None:
    """Return the centres of the non-empty clusters plus the point farthest from them.

    Returns None if there are already ``k`` non-empty clusters or the total cost is zero.
    """
    nonempty_centers = model.centers[model.row_counts > 0]
    if len(nonempty_centers) == k or not model.costs.any():
        return None

    def find_farthest_point(points: np.ndarray) -> np.ndarray:
        _, distances = centroids.find_nearest_centers(points, nonempty_centers)
        return np.array([[distances.max(), *points[:, distances.argmax()]]])

    _, *farthest_point = (
        blocks.pick(find_farthest_point).agg(F.max("values")).first()[0]
    )
    return centroids.in_order(np.vstack([nonempty_centers, farthest_point]))


def _drop_empty_clusters(model: ClusteringModel) -> ClusteringModel:
    is_nonempty = model.row_counts > 0
    return replace(
        model, centers=model.centers[is_nonempty], totals=model.totals[is_nonempty]
    )
