"""Test the file readers and the five jobs on raw files against Python reference implementations."""

import re
from functools import partial

import pytest
from pyspark.sql.types import StructType
from tablemill.queries import jobs, regressions, streams
from tablemill.queries.common import (
    LISTING_FIELDS,
    METER_FIELDS,
    TICKET_FIELDS,
    VISIT_FIELDS,
)
from tests.support import plain_files, plain_models
from tests.support.tables import assert_same_rows, complete_frame, is_missing, to_matrix


def names(ddl: str) -> list[str]:
    return StructType.fromDDL(ddl).names


@pytest.fixture(scope="module")
def listings(data):
    parser = partial(plain_files.parse_delimited_lines, sep=",")
    return plain_files.parse_file_rows(
        data.records("listing_files"), LISTING_FIELDS, parser
    )


@pytest.fixture(scope="module")
def meters(data):
    parser = partial(plain_files.parse_delimited_lines, sep="\t")
    return plain_files.parse_file_rows(
        data.records("meter_files"), METER_FIELDS, parser
    )


@pytest.fixture(scope="module")
def tickets(data):
    ticket_files = data.records("ticket_files")
    return plain_files.parse_file_rows(
        ticket_files, TICKET_FIELDS, plain_files.parse_csv_records
    )


@pytest.fixture(scope="module")
def visits(data):
    fields = names(VISIT_FIELDS)

    def build_row(file_id: int, visit: dict) -> dict:
        values = {name: visit.get(name) for name in fields}
        if (device := values["device"]) is not None:
            values["device"] = {
                "kind": device.get("kind"),
                "width": device.get("width"),
            }
        if values["spend"] is not None:
            values["spend"] = float(values["spend"])
        return {"file_id": file_id, **values}

    return [
        build_row(file["file_id"], visit)
        for file in data.records("visit_files")
        for visit in plain_files.parse_json_objects(file["file_text"]) or []
    ]


def test_stream_file_ingest(data, listings):
    def summarize_file(file: dict) -> tuple:
        rows = [row for row in listings if row["file_id"] == file["file_id"]]
        dates = [row["listed_on"] for row in rows if row["listed_on"]] or [None]
        complete_count = sum(not any(map(is_missing, row.values())) for row in rows)
        return file["file_id"], len(rows), complete_count, min(dates), max(dates)

    expected = map(summarize_file, data.records("listing_files"))
    assert_same_rows(data.run(streams.stream_file_ingest), expected)


def test_statistics_job(data):
    files = [
        plain_files.parse_delimited_lines(f["file_text"], ",")
        for f in data.records("listing_files")
    ]
    headers = [file[0] for file in files if file]
    table = plain_files.build_delimited_table(
        headers[:1] + [row for file in files for row in file[1:]]
    )
    expected = []
    for position, (name, dtype) in enumerate(
        zip(table.names, table.types) if table else []
    ):
        values = [row[position] for row in table.rows if row[position] is not None]
        if dtype == "string":
            numbers = [
                value
                for value in values
                if re.fullmatch(plain_files.NUMBER_PATTERN, value.strip())
            ]
            ranges = (None, None, min(values, default=None), max(values, default=None))
            stats = (len(values), *plain_models.describe(numbers)[:2], *ranges)
        elif dtype in ("boolean", "date", "timestamp"):
            stats = (None,) * 7
        else:
            stats = (len(values), *plain_models.describe(values), None, None)
        row_count = len(table.rows)
        null_pct = 100 * (row_count - len(values)) / row_count if row_count else None
        expected.append((name, position + 1, dtype, row_count, null_pct, *stats))
    assert_same_rows(data.run(jobs.statistics_job), expected)


def test_kmeans_job(data, meters):
    columns = ["day_kwh", "night_kwh"]
    centers = sorted(data.run(jobs.kmeans_job), key=lambda row: row["cluster_id"])
    assert [row["cluster_id"] for row in centers] == list(range(len(centers)))
    points = to_matrix(complete_frame(meters, names(METER_FIELDS)), columns)
    plain_models.assert_good_clustering(
        points, [[row[c] for c in columns] for row in centers], 3
    )


def test_linear_regression_job(data, listings):
    features = ["area_m2", "rooms", "baths", "age_years", "station_km"]
    rows = complete_frame(listings, names(LISTING_FIELDS))
    terms = data.run(jobs.linear_regression_job)
    plain_models.assert_least_squares(
        terms, features, to_matrix(rows, features), rows.price.values
    )


def test_linear_regression_with_special_column_names(data, tickets):
    features = ["items", "features", "hours spent"]
    rows = complete_frame(tickets, names(TICKET_FIELDS))
    terms = data.run(regressions.linear_regression_odd_names)
    costs = rows["cost.total (€)"].values
    plain_models.assert_least_squares(terms, features, to_matrix(rows, features), costs)
    assert all(term["rows_used"] == len(rows) for term in terms)


def test_decision_tree_job(data, listings):
    features = ["rooms", "baths", "storey", "grade"]
    rows = complete_frame(listings, names(LISTING_FIELDS))
    is_test = plain_models.held_out_mask(rows.listing_id)
    train = rows[~is_test]
    sample = rows[is_test].sort_values(["listing_id", *features])[:15]
    expected = []
    if len(train):
        predict = plain_models.fit_greedy_tree(
            to_matrix(train, features), train.price.values, 3
        )
        values = sample[features].values
        expected = [(i + 1, *row, predict([row])[0]) for i, row in enumerate(values)]
    assert_same_rows(data.run(jobs.decision_tree_job), expected)


def test_frequent_itemsets_job(data, visits):
    columns = ["channel", "tier", "market", "is_repeat"]
    rows = complete_frame(visits, names(VISIT_FIELDS))[columns].values
    assert_same_rows(
        data.run(jobs.frequent_itemsets_job), plain_models.top_itemsets(columns, rows)
    )


def test_resumed_analysis_job(data):
    size_cols = ["distance_km", "weight_kg"]
    item_cols = ["service", "vehicle", "area_type"]
    trips = data.complete("deliveries", finite=[*size_cols, "price"])
    result_counts = {
        "K-Means": min(3, len(trips[size_cols].drop_duplicates())),
        "Linear Regression": 2,
        "Decision Tree": min(
            15, int(plain_models.held_out_mask(trips.delivery_id).sum())
        ),
        "FPGrowth": len(plain_models.top_itemsets(item_cols, trips[item_cols].values)),
    }
    expected = [("Statistics", "FINISHED", 1, len(data.records("deliveries")), 5)] + [
        (job, "FINISHED", 1 if job == "K-Means" else 2, len(trips), row_count)
        for job, row_count in result_counts.items()
    ]
    assert_same_rows(data.run(jobs.resumed_analysis_job), expected)
