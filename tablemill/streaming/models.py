"""Incremental model training and scoring on streams. Earlier rows are never reprocessed."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.errors import NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.functions.columns import column
from tablemill.operators import centroids
from tablemill.operators.itemsets import MIN_SUPPORT, count_baskets
from tablemill.operators.kmeans import MAX_ITER, fit_kmeans
from tablemill.operators.least_squares import Factored
from tablemill.operators.prepare import (
    validate_columns,
    drop_incomplete,
    filter_usable_rows,
)
from tablemill.operators.regression import LinearFit, prepare_regression_rows
from tablemill.operators.subset_mining import mine_subsets
from tablemill.operators.tree_model import Tree
from tablemill.operators.trees import tree_predict
from tablemill.storage.batch_tables import BatchTable
from tablemill.streaming.live import (
    StreamingResult,
    for_each_batch,
    build_append_sink,
    build_snapshot_sink,
)

MICRO_CLUSTERS_PER_CENTER = 16
_NUM_KMEANS_INITS = 8
_CLUSTERS_TYPE = (
    "array<struct<cluster_id: int, center: array<double>, row_count: bigint>>"
)
_COEFFICIENTS_TYPE = "array<struct<feature: string, coefficient: double, intercept: double, rows_used: bigint>>"


def streaming_linear_regression(
    stream: DataFrame, target: str, features: Sequence[str], root: str
) -> StreamingResult:
    """Maintain an exact least-squares fit of all complete rows, using their QR factor as state.

    The result has one row per ``feature`` with ``coefficient``, ``intercept`` and ``rows_used``.
    """
    spark = stream.sparkSession
    table = BatchTable(spark, f"{root}/table")

    def update_model(batch_id: int, batch_df: DataFrame) -> None:
        state_df = table.read()
        previous_summaries = [] if state_df is None else state_df.first().summaries
        factors = list(
            filter(
                None, [*map(Factored.unpack, previous_summaries), Factored.of(batch_df)]
            )
        )
        summaries, terms = [], []
        if factors:
            summary = Factored.merge(factors)
            fit = LinearFit.of(summary, features)
            feature_coefficients = zip(features, fit.model.coefficients)
            summaries = [summary.packed()]
            terms = [
                (*term, fit.model.intercept, fit.rows_used)
                for term in feature_coefficients
            ]
        schema = f"summaries array<array<double>>, terms {_COEFFICIENTS_TYPE}"
        table.replace(
            batch_id, create_local_dataframe(spark, [(summaries, terms)], schema)
        )

    def read_coefficients() -> DataFrame | None:
        state_df = table.read()
        return None if state_df is None else state_df.select(F.inline("terms"))

    training_df = prepare_regression_rows(stream, target, features)
    return StreamingResult(
        spark,
        for_each_batch(training_df, root, "append", update_model),
        read_coefficients,
    )


def live_itemsets(
    stream: DataFrame,
    cols: Sequence[str],
    root: str,
    min_support: float = MIN_SUPPORT,
    state_partitions: int = 4,
) -> StreamingResult:
    """Maintain the exact frequent itemsets of all complete rows seen so far.

    The state counts every distinct combination of values, frequent or not, so an itemset that
    becomes frequent later still has its full count. High-cardinality columns need more
    ``state_partitions``.
    """
    validate_columns(stream, cols, numeric=False)
    basket_counts = count_baskets(drop_incomplete(stream), cols)
    mine_itemsets = partial(mine_subsets, width=len(cols), min_support=min_support)
    return build_snapshot_sink(basket_counts, root, mine_itemsets, state_partitions)


def streaming_kmeans(
    stream: DataFrame, cols: Sequence[str], k: int, root: str, seed: int = 1
) -> StreamingResult:
    """Cluster all complete rows seen so far, giving ``cluster_id``, ``center`` and ``row_count``.

    Each micro-batch is summarized as weighted micro-clusters, which are merged with the stored ones
    and reclustered (Guha et al., 2003). Unlike updating ``k`` centers incrementally, this can still
    detect a cluster that appears late. Each row is assigned to the center of its micro-cluster.
    """
    validate_columns(stream, cols, at_least=2)
    spark = stream.sparkSession
    table = BatchTable(spark, f"{root}/table")
    micro_k = MICRO_CLUSTERS_PER_CENTER * k

    def update_model(batch_id: int, batch_df: DataFrame) -> None:
        try:
            batch_fit = fit_kmeans(batch_df, cols, micro_k, seed)
        except NoUsableRowsError:
            return
        weighted_points = list(
            zip(batch_fit.means.tolist(), batch_fit.row_counts.tolist())
        )
        if (state_df := table.read()) is not None:
            weighted_points += [
                (cluster.center, cluster.row_count)
                for cluster in state_df.first().micro_clusters
            ]
        state = [
            _recluster(weighted_points, micro_k, seed, 1),
            _recluster(weighted_points, k, seed),
        ]
        schema = f"micro_clusters {_CLUSTERS_TYPE}, clusters {_CLUSTERS_TYPE}"
        table.replace(batch_id, create_local_dataframe(spark, [state], schema))

    def read_clusters() -> DataFrame | None:
        state_df = table.read()
        return None if state_df is None else state_df.select(F.inline("clusters"))

    points_df = filter_usable_rows(stream, cols).select(*map(column, cols))
    return StreamingResult(
        spark, for_each_batch(points_df, root, "append", update_model), read_clusters
    )


def streaming_tree_predictions(
    stream: DataFrame, tree_path: str, passthrough_cols: Sequence[str], root: str
) -> StreamingResult:
    """Score rows with a saved tree, appending ``passthrough_cols`` and ``prediction`` to a table."""
    tree = Tree.load(stream.sparkSession, tree_path)
    return build_append_sink(
        tree_predict(tree, stream).select(*map(column, passthrough_cols), "prediction"),
        root,
    )


def _recluster(
    weighted_points: list[tuple[list[float], int]],
    k: int,
    seed: int,
    num_inits: int = _NUM_KMEANS_INITS,
) -> list[tuple[int, list[float], int]]:
    """Group weighted points into at most ``k`` clusters and return IDs, exact means and weights."""
    points, weights = (
        np.array(values, dtype=float) for values in zip(*weighted_points)
    )
    centers, totals = centroids.fit_block(
        points.T, weights, k, seed, MAX_ITER, num_inits, gain=1e-9
    )
    means = (centers + centroids.center_shifts(totals)).tolist()
    nonempty_clusters = sorted(
        (mean, int(n)) for mean, n in zip(means, centroids.row_counts(totals)) if n
    )
    return [
        (cluster_id, mean, count)
        for cluster_id, (mean, count) in enumerate(nonempty_clusters)
    ]
