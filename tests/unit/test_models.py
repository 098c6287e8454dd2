"""Tests for k-means, linear regression and decision trees on known, edge-case and skewed data."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from tablemill.errors import InvalidColumnsError, NoUsableRowsError
from tablemill.frames import create_local_dataframe
from tablemill.operators import kmeans, regression, tree_histograms, trees
from tablemill.operators.prepare import assemble_features
from tablemill.operators.tree_model import Tree
from tests.support import plain_models
from tests.support.tables import assert_same_rows, records


@pytest.fixture(scope="module")
def blobs(spark):
    offsets = [(0, 0), (0, 2), (2, 0), (2, 2)]
    rows = [
        (x + dx, y + dy, "")
        for x, y in [(200, 0), (0, 0), (100, 100)]
        for dx, dy in offsets
    ]
    invalid_rows = [
        (math.inf, 0, ""),
        (math.nan, 0, ""),
        (None, 0, ""),
        (5000, 0, None),
    ]
    return create_local_dataframe(
        spark, rows + invalid_rows, "`x.1` double, features int, note string"
    )


@pytest.fixture(scope="module")
def grid(spark):
    return spark.range(100).selectExpr(
        "id % 10 AS `x.1`",
        "id DIV 10 AS features",
        "5 + 2 * (id % 10) - 3 * (id DIV 10) AS linear",
        "IF(id % 10 > 4, 100, 0) + IF(id DIV 10 > 6, 10, 0) AS step",
        "sin(id) + id / 30 AS noisy",
    )


FEATURES = ["x.1", "features"]


def test_kmeans_recovers_known_centers_in_sorted_order(blobs):
    centers = kmeans.kmeans_centers(blobs)
    assert centers.columns == ["cluster_id", *FEATURES]
    assert_same_rows(centers, [(0, 1.0, 1.0), (1, 101.0, 101.0), (2, 201.0, 1.0)])


def test_assign_clusters_returns_nearest_center_or_null(blobs):
    assigned_df = kmeans.assign_clusters(
        kmeans.fit_kmeans(blobs), blobs.where("features = 0")
    )
    expected = (
        [(0, 2.0)] * 2 + [(2, 2.0)] * 2 + [(None, None)] * 3 + [(2, 4799.0**2 + 1)]
    )
    assert_same_rows(assigned_df.select("cluster_id", "squared_distance"), expected)


def test_kmeans_finds_one_center_per_distinct_point_despite_incomplete_seeding(
    spark, monkeypatch
):
    for name, value in {
        "_SEED_PASSES": 1,
        "_DRAWS_PER_CENTER": 0,
        "_MIN_DRAWS": 1,
    }.items():
        monkeypatch.setattr(kmeans, name, value)
    df = spark.range(3000).selectExpr("IF(id < 2, id + 1, 0.1D) AS x", "0.7D AS y")
    model = kmeans.fit_kmeans(df, k=5)
    np.testing.assert_allclose(model.centers, [[0.1, 0.7], [1, 0.7], [2, 0.7]])
    assert model.row_counts.tolist() == [2998, 1, 1]


def test_kmeans_seeding_considers_all_rows_regardless_of_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id = 31337, 1e6, sin(id)) AS x", "20D * (id % 2) AS y"
    )
    single_partition, multi_partition = (
        kmeans.fit_kmeans(df.repartition(n)) for n in (1, 5)
    )
    np.testing.assert_allclose(
        single_partition.centers, multi_partition.centers, atol=1e-9
    )
    assert sorted(single_partition.row_counts) == [1, 29_999, 30_000]
    assert (
        np.linalg.norm(single_partition.means - single_partition.centers, axis=1).max()
        <= kmeans.TOLERANCE
    )


def test_kmeans_from_mean_ignores_partitioning_and_keeps_empty_clusters(blobs):
    single_partition, multi_partition = (
        kmeans.fit_kmeans_from_mean(blobs.repartition(n), FEATURES, [0, 1, 50])
        for n in (1, 5)
    )
    np.testing.assert_allclose(single_partition.centers, multi_partition.centers)
    assert single_partition.row_counts.tolist() == [
        4,
        8,
        0,
    ] and single_partition.centers[2, 0] == pytest.approx(50 * 101)


def test_fit_raises_on_invalid_columns_or_no_usable_rows(blobs):
    with pytest.raises(InvalidColumnsError):
        kmeans.fit_kmeans(blobs, ["features"])
    unusable_df = blobs.where("note IS NULL")
    with pytest.raises(NoUsableRowsError):
        kmeans.fit_kmeans(unusable_df)
    for fit in (regression.fit_linear, trees.tree_fit):
        with pytest.raises(NoUsableRowsError):
            fit(unusable_df, "x.1", ["features"])


@pytest.mark.parametrize("extreme_row", [0, 99_999])
def test_least_squares_is_numerically_stable_with_extreme_outlier(spark, extreme_row):
    a, b = (
        f"IF(id = {extreme_row}, 99999999, {trig_fn}(id))" for trig_fn in ("sin", "cos")
    )
    y = "3 * a - 2 * b + 5 + sin(id * id) / 7"
    df = spark.range(100_000).selectExpr(f"{a} AS a", f"{b} AS b", f"{y} AS y")
    matrix = df.toPandas().to_numpy()
    coefficients, intercept = plain_models.fit_least_squares(
        matrix[:, :2], matrix[:, 2]
    )
    fit = regression.fit_linear(df, "y", ["a", "b"])
    assert fit.model.coefficients == pytest.approx(coefficients)
    assert fit.model.intercept == pytest.approx(intercept)
    assert fit.rmse == pytest.approx(
        np.std(matrix[:, 2] - matrix[:, :2] @ coefficients)
    )


def test_least_squares_recovers_known_coefficients(grid):
    expected = [("x.1", 2.0, 5.0), ("features", -3.0, 5.0)]
    assert_same_rows(regression.linear_regression(grid, "linear", FEATURES), expected)


def test_least_squares_handles_collinear_constant_and_large_offset_features(grid):
    df = grid.selectExpr(
        "*", "`x.1` + features AS sum", "0.1D AS flat", "features + 1e12 AS far"
    )
    fit = regression.fit_linear(df, "linear", ["x.1", "far", "sum", "flat"])
    assert fit.r2 == pytest.approx(1) and fit.model.coefficients[3] == 0
    assert df.where(F.abs(fit.model.prediction() - F.col("linear")) > 1e-3).isEmpty()
    assert regression.fit_linear(df, "flat", FEATURES).r2 is None


def test_grouped_regression_returns_null_without_stable_unique_solution(spark):
    groups = {
        "fine": [([1], 3), ([2], 5), ([4], 9)],
        "constant": [([0.1, x], x) for x in range(9)],
        "collinear": [([x, 2 * x], x) for x in range(9)],
        "infinite": [([1], 1), ([math.inf], 2)],
        "unknown": [([None], 1), ([None], 2)],
        None: [([1], 1)],
    }
    rows = [(name, *row) for name, samples in groups.items() for row in samples]
    df = create_local_dataframe(spark, rows, "name string, x array<double>, y double")
    null_fits = [
        (name, len(samples), None, None)
        for name, samples in groups.items()
        if name != "fine"
    ]
    fits = regression.linear_regression_by(df, "name", F.col("x"), F.col("y"))
    assert_same_rows(fits, [("fine", 3, [2.0], 1.0), *null_fits])


def test_predictions_match_mllib_where_it_is_exact(grid):
    assembled_df = assemble_features(grid, FEATURES, "vector")
    params = {"featuresCol": "vector", "labelCol": "noisy"}
    pairs = [
        (
            LinearRegression(**params),
            regression.fit_linear(grid, "noisy", FEATURES).model,
        ),
        (
            DecisionTreeRegressor(**params, maxDepth=3),
            trees.tree_fit(grid, "noisy", FEATURES),
        ),
    ]
    for estimator, model in pairs:
        scored_df = estimator.fit(assembled_df).transform(assembled_df)
        assert scored_df.where(
            F.abs(F.col("prediction") - model.prediction()) > 1e-9
        ).isEmpty()


def test_tree_recovers_step_function_without_extra_splits(spark, grid, tmp_path):
    tree = trees.tree_fit(grid, "step", FEATURES, max_depth=5)
    assert_same_rows(
        tree.table(spark),
        [
            (1, "x.1", 4.5, 100, 53.0, 2521.0),
            (2, "features", 6.5, 50, 3.0, 21.0),
            (3, "features", 6.5, 50, 103.0, 21.0),
            (4, None, None, 35, 0.0, 0.0),
            (5, None, None, 15, 10.0, 0.0),
            (6, None, None, 35, 100.0, 0.0),
            (7, None, None, 15, 110.0, 0.0),
        ],
    )
    tree.save(spark, str(tmp_path / "tree.json"))
    assert Tree.load(spark, str(tmp_path / "tree.json")) == tree
    sample = trees.prediction_sample(
        trees.tree_predict(tree, grid), "step", FEATURES, n=8
    )
    assert sample.columns == [*FEATURES, "Predicted step"]
    assert [tuple(row) for row in sample.collect()] == [
        (0, i, 10.0 * (i > 6)) for i in range(8)
    ]


def test_tree_breaks_ties_by_earlier_feature_and_lower_threshold(spark):
    rows = [(0, 1, 1, 0.1), (0, 9, 9, 0.3), (1, 2, 2, 100.0), (1, 8, 8, 100.0)]
    df = create_local_dataframe(spark, rows, "side int, a int, b int, y double")
    tree = trees.tree_fit(df, "y", ["side", "a", "b"])
    splits = {
        i: (node.feature, node.threshold)
        for i, node in tree.nodes.items()
        if node.feature
    }
    assert splits == {1: ("side", 0.5), 2: ("a", 1.5)}
    incomplete_df = create_local_dataframe(
        spark, [(0, 1, None), (0, 1, math.nan)], "side int, a int, b double"
    )
    assert_same_rows(incomplete_df.select(tree.prediction()), [(None,), (None,)])


def test_high_cardinality_fallback_matches_histogram_tree(spark, grid, monkeypatch):
    expected = records(trees.tree_fit(grid, "linear", ["noisy", "x.1"]).table(spark))
    monkeypatch.setattr(tree_histograms, "MAX_HISTOGRAM_BINS", 99 * 8)
    monkeypatch.delattr(tree_histograms, "splits_from_histograms")
    assert_same_rows(
        trees.tree_fit(grid, "linear", ["noisy", "x.1"]).table(spark), expected
    )


def test_constant_feature_or_target_produces_single_leaf(grid):
    df = grid.withColumn("flat", F.lit(0.1))
    for target, feature in [("flat", "noisy"), ("noisy", "flat")]:
        assert len(trees.tree_fit(df, target, [feature]).nodes) == 1


def test_binned_tree_row_counts_match_split_thresholds(grid):
    tree = trees.tree_fit(grid, "linear", ["noisy"], max_depth=1, max_bins=4)
    assert (
        tree.nodes[2].row_count
        == grid.where(F.col("noisy") <= tree.nodes[1].threshold).count()
    )
