"""Test linear models against NumPy and trees against an exhaustive search in exact arithmetic."""

import math

import numpy as np

from tablemill.queries import regressions, streams
from tablemill.queries.common import (
    ANSWER_COLUMNS,
    PRICE_FEATURES,
    TRIP_PLAN_COLUMNS,
    TRIP_SIZE_COLUMNS,
)
from tests.support.plain_models import (
    assert_least_squares,
    fit_greedy_tree,
    held_out_mask,
    is_well_conditioned,
    fit_least_squares,
)
from tests.support.tables import assert_same_rows, complete_frame, is_missing, to_matrix


def rmse(actual: np.ndarray, predicted: np.ndarray) -> float:
    return math.sqrt(np.mean((actual - predicted) ** 2))


def test_linear_regression_wide(data):
    responses = data.complete("survey_answers", finite=["satisfaction"])
    x = to_matrix(responses, ANSWER_COLUMNS)
    y = responses.satisfaction.values
    terms = data.run(regressions.linear_regression_wide)
    assert_least_squares(terms, ANSWER_COLUMNS, x, y)
    coefficients, intercept = fit_least_squares(x, y)
    error = rmse(y, x @ coefficients + intercept)
    metrics = {(term["rows_used"], term["rmse"], term["r2"]) for term in terms}
    assert_same_rows(metrics, [(len(y), error, 1 - error**2 / y.var())])


def test_linear_regression_collinear(data):
    features = ["adults", "children", "household"]
    columns = ["response_id", "monthly_spend", *features]
    rows = [
        {name: response[name] for name in columns}
        for response in data.records("survey_answers")
    ]
    responses = complete_frame(rows, columns, finite=columns)
    coefficients, intercept = fit_least_squares(
        to_matrix(responses, features), responses.monthly_spend.values
    )
    fitted = to_matrix(responses, features) @ coefficients + intercept
    expected = zip(responses.response_id, responses.monthly_spend, fitted)
    assert_same_rows(data.run(regressions.linear_regression_collinear), expected)


def test_linear_regression_by_shipper(data):
    expected = []
    for shipper, trips in data.complete(
        "deliveries", [*TRIP_SIZE_COLUMNS, "price"]
    ).groupby("shipper_id"):
        x = to_matrix(trips, [*TRIP_SIZE_COLUMNS, "parcels"])
        coefficients, intercept = [None] * 3, None
        if is_well_conditioned(x):
            coefficients, intercept = fit_least_squares(x, trips.price.values)
        expected.append((shipper, len(trips), intercept, *coefficients))
    assert_same_rows(
        data.run(regressions.linear_regression_by_shipper), expected, tolerance=1e-7
    )


def test_saved_model_scoring(data):
    trips = data.complete("deliveries", finite=[*PRICE_FEATURES, "price"])
    coefficients, intercept = fit_least_squares(
        to_matrix(trips, PRICE_FEATURES), trips.price.values
    )

    def predict(trip: dict) -> float | None:
        values = np.array([trip[name] for name in PRICE_FEATURES], dtype=float)
        return values @ coefficients + intercept if np.isfinite(values).all() else None

    unpriced_trips = [
        trip for trip in data.records("deliveries") if is_missing(trip["price"])
    ]
    expected = [(trip["delivery_id"], predict(trip)) for trip in unpriced_trips]
    assert_same_rows(data.run(regressions.saved_model_scoring), expected)


def test_stream_linear_regression(data):
    trips = data.complete("deliveries", finite=[*PRICE_FEATURES, "price"])
    terms = data.run(streams.stream_linear_regression)
    assert_least_squares(
        terms, PRICE_FEATURES, to_matrix(trips, PRICE_FEATURES), trips.price.values
    )
    assert all(term["rows_used"] == len(trips) for term in terms)


def test_tree_nodes(data):
    features = [*TRIP_SIZE_COLUMNS, "stop_count", "start_hour", "temperature_c"]
    trips = data.complete("deliveries", finite=[*features, "duration_min"])
    nodes = {node["node_id"]: node for node in data.run(regressions.tree_nodes)}
    assert max(nodes) < 2**6

    def validate_subtree(node_id: int, rows) -> float:
        node = nodes.pop(node_id)
        y = rows.duration_min.values
        stats = (node["row_count"], node["prediction"], node["impurity"])
        assert_same_rows([stats], [(len(y), y.mean(), y.var())])
        if node["feature"] is None:
            assert node["threshold"] is None
            return len(y) * y.var()
        is_left = rows[node["feature"]] <= node["threshold"]
        sse = validate_subtree(2 * node_id, rows[is_left]) + validate_subtree(
            2 * node_id + 1, rows[~is_left]
        )
        assert sse < len(y) * y.var()
        return sse

    actual_sse = validate_subtree(1, trips)
    assert not nodes
    x = to_matrix(trips, features)
    y = trips.duration_min.values
    reference_sse = ((y - fit_greedy_tree(x, y, 5)(x)) ** 2).sum()
    assert len(y) * y.var() - actual_sse >= 0.9 * (len(y) * y.var() - reference_sse)


def test_tree_predictions(data):
    trips = data.complete("deliveries", finite=["duration_min"])
    is_test = held_out_mask(trips.delivery_id)
    train = trips[~is_test]
    test = trips[is_test][["delivery_id", *TRIP_PLAN_COLUMNS, "duration_min"]]
    predict = fit_greedy_tree(
        to_matrix(train, TRIP_PLAN_COLUMNS), train.duration_min.values, 3
    )
    expected = test.assign(
        prediction=predict(to_matrix(test, TRIP_PLAN_COLUMNS))
    ).itertuples(index=False)
    assert_same_rows(data.run(regressions.tree_predictions), expected)


def test_stream_tree_scoring(data):
    train = data.complete("deliveries", finite=["duration_min"])
    predict = fit_greedy_tree(
        to_matrix(train, TRIP_PLAN_COLUMNS), train.duration_min.values, 3
    )
    expected = []
    for trip in data.records("deliveries"):
        values = [trip[name] for name in TRIP_PLAN_COLUMNS]
        expected.append(
            (trip["delivery_id"], None if None in values else predict([values])[0])
        )
    assert_same_rows(data.run(streams.stream_tree_scoring), expected)


def test_tree_depth_sweep(data):
    responses = data.complete("survey_answers", finite=["satisfaction"])
    x = to_matrix(responses, ANSWER_COLUMNS)
    y = responses.satisfaction.values
    is_test = held_out_mask(responses.response_id)
    expected = []
    for depth in range(2, 6):
        predict = fit_greedy_tree(x[~is_test], y[~is_test], depth)
        errors = [rmse(y[mask], predict(x[mask])) for mask in (~is_test, is_test)]
        expected.append((depth, (~is_test).sum(), is_test.sum(), *errors))
    assert_same_rows(data.run(regressions.tree_depth_sweep), expected)


def test_model_comparison(data):
    trips = data.complete("deliveries", finite=["price"])
    x = to_matrix(trips, TRIP_PLAN_COLUMNS)
    y = trips.price.values
    is_test = held_out_mask(trips.delivery_id)
    coefficients, intercept = fit_least_squares(x[~is_test], y[~is_test])
    predictions = {
        "mean": y[~is_test].mean(),
        "linear": x[is_test] @ coefficients + intercept,
        "tree": fit_greedy_tree(x[~is_test], y[~is_test], 3)(x[is_test]),
    }
    expected = []
    for model, predicted in predictions.items():
        error = rmse(y[is_test], predicted)
        mae = np.abs(y[is_test] - predicted).mean()
        r2 = 1 - error**2 / y[is_test].var()
        expected.append((model, (~is_test).sum(), is_test.sum(), error, mae, r2))
    assert_same_rows(data.run(regressions.model_comparison), expected)
