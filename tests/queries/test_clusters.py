"""Check that clusterings are near a local optimum and metrics derived from the centers are exact."""

import numpy as np
import pytest

from tablemill.queries import clusters, streams
from tablemill.queries.common import (
    ANSWER_COLUMNS,
    HOUSEHOLD_LABELS,
    TRIP_MEASURES,
    TRIP_SIZE_COLUMNS,
)
from tests.support import plain_models
from tests.support.plain_models import assert_good_clustering, find_nearest_centers
from tests.support.tables import assert_same_rows, to_matrix


@pytest.fixture(scope="module")
def trips(data):
    return data.complete("deliveries", finite=TRIP_SIZE_COLUMNS)


@pytest.fixture(scope="module")
def forms(data):
    return data.complete("survey_answers")


def sort_by_cluster_id(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: row["cluster_id"])


def trip_centers(rows: list[dict]) -> list[list[float]]:
    return [
        [row[column] for column in TRIP_SIZE_COLUMNS]
        for row in sort_by_cluster_id(rows)
    ]


def centers(rows: list[dict]) -> list[list[float]]:
    return list(
        {row["cluster_id"]: row["center"] for row in sort_by_cluster_id(rows)}.values()
    )


def row_counts(rows: list[dict]) -> list[int]:
    return [row["row_count"] for row in sort_by_cluster_id(rows)]


def test_kmeans_many_columns(data):
    points = to_matrix(data.complete("deliveries", finite=TRIP_MEASURES), TRIP_MEASURES)
    result = sort_by_cluster_id(data.run(clusters.kmeans_many_columns))
    assert_good_clustering(points, centers(result), 10, row_counts(result))
    costs = np.bincount(*find_nearest_centers(points, centers(result)))
    np.testing.assert_allclose([row["cost"] for row in result], costs, rtol=1e-9)
    assert costs.sum() <= 1.25 * plain_models.best_kmeans_cost(points, 10)


def test_kmeans_assign_rows(data, forms):
    result = {row["response_id"]: row for row in data.run(clusters.kmeans_assign_rows)}
    assert sorted(result) == sorted(forms.response_id)
    points = to_matrix(forms, ANSWER_COLUMNS)
    labels = np.array(
        [result[response_id]["cluster_id"] for response_id in forms.response_id]
    )
    assert set(labels) == {0, 1, 2, 3}
    means = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    expected_cost = ((points - means[labels]) ** 2).sum()
    reported_cost = sum(row["squared_distance"] for row in result.values())
    assert reported_cost == pytest.approx(expected_cost, rel=0.01)
    assert find_nearest_centers(points, means)[1].sum() >= 0.99 * expected_cost


def test_kmeans_k_sweep(data, trips):
    result = data.run(clusters.kmeans_k_sweep)
    points = to_matrix(trips, TRIP_SIZE_COLUMNS)
    for k in range(2, 11):
        rows = [row for row in result if row["k"] == k]
        assert_good_clustering(points, trip_centers(rows), k, row_counts(rows))
        for row in rows:
            assert row["total_cost"] == pytest.approx(
                find_nearest_centers(points, trip_centers(rows))[1].sum()
            )


def test_kmeans_fixed_start(data, trips):
    points = to_matrix(trips, TRIP_SIZE_COLUMNS)
    current_centers = np.outer([(2 * j + 1) / 4 for j in range(5)], points.mean(axis=0))
    for iteration in range(1, 21):
        labels, previous_centers = (
            find_nearest_centers(points, current_centers)[0],
            current_centers.copy(),
        )
        for label in set(labels):
            current_centers[label] = points[labels == label].mean(axis=0)
        if np.linalg.norm(current_centers - previous_centers, axis=1).max() <= 1e-4:
            break
    expected = [
        (j, *current_centers[j], (labels == j).sum(), iteration) for j in range(5)
    ]
    assert_same_rows(data.run(clusters.kmeans_fixed_start), expected)


def test_kmeans_by_shipper(data, trips):
    result = data.run(clusters.kmeans_by_shipper)
    assert {row["shipper_id"] for row in result} == set(trips.shipper_id)
    for shipper_id, shipper_trips in trips.groupby("shipper_id"):
        rows = [row for row in result if row["shipper_id"] == shipper_id]
        assert_good_clustering(
            to_matrix(shipper_trips, TRIP_SIZE_COLUMNS),
            trip_centers(rows),
            3,
            row_counts(rows),
        )


def test_cluster_statistics(data, trips):
    result = data.run(clusters.cluster_statistics)
    labels = assert_good_clustering(
        to_matrix(trips, TRIP_SIZE_COLUMNS), centers(result), 3
    )
    expected = []
    for label, center in enumerate(centers(result)):
        for column in ("parcels", "stop_count", "duration_min", "price"):
            values = [
                value for value in trips[column][labels == label] if np.isfinite(value)
            ]
            expected.append(
                (label, column, center, len(values), *plain_models.describe(values))
            )
    assert_same_rows(result, expected)


def test_cluster_itemsets(data, forms):
    result = data.run(clusters.cluster_itemsets)
    labels = assert_good_clustering(
        to_matrix(forms, ANSWER_COLUMNS), centers(result), 4
    )
    rows = forms[list(HOUSEHOLD_LABELS)].values
    expected = [
        (label, rank, center, items, freq)
        for label, center in enumerate(centers(result))
        for rank, items, freq in plain_models.top_itemsets(
            HOUSEHOLD_LABELS, rows[labels == label]
        )
    ]
    assert_same_rows(result, expected)


def test_stream_kmeans(data, trips):
    result = data.run(streams.stream_kmeans)
    points = to_matrix(trips, TRIP_SIZE_COLUMNS)
    assert sum(row_counts(result)) == len(points)
    cost = find_nearest_centers(points, trip_centers(result))[1].sum()
    assert cost <= 1.1 * plain_models.best_kmeans_cost(points, 3)
