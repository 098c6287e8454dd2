"""Test profiles that cannot be expressed in SQL and the error bounds of approximate results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tablemill.queries import duckdb_parts, patterns, preparation, profiles
from tablemill.queries.common import TRIP_MEASURES
from tests.support.plain_models import describe
from tests.support.tables import assert_same_rows


def test_describe_table(data):
    table = {row["summary"]: row for row in data.run(profiles.describe_table)}
    assert list(table) == ["count", "mean", "stddev", "min", "max"]
    assert not {"fragile", "booked_at", "loaded_on"} & set(table["count"])
    deliveries = data.records("deliveries")
    for name in (*TRIP_MEASURES, "tip"):
        values = [row[name] for row in deliveries if row[name] is not None]
        stats = [float(row[name]) for row in table.values()]
        assert_same_rows([stats], [(len(values), *describe(values))], tolerance=1e-6)
    services = [row["service"] for row in deliveries if row["service"] is not None]
    assert (table["min"]["service"], table["max"]["service"]) == (
        min(services),
        max(services),
    )


def test_profile_summary(data):
    (summary,) = data.run(profiles.profile_summary)
    reports = data.records("device_reports")
    assert (summary["row_count"], summary["column_count"]) == (len(reports), 11)
    types = {entry["column"]: entry["dtype"] for entry in summary["dtypes"]}
    assert list(types) == list(reports[0])
    assert types["serial_no"] == "decimal(23,0)" and types["sent_at"] == "timestamp_ntz"
    assert types["place"] == "struct<east_m:double,north_m:double,site:string>"
    null_pcts = {
        name: 100 * sum(row[name] is None for row in reports) / len(reports)
        for name in types
    }
    assert dict(summary["null_percentage"]) == pytest.approx(null_pcts)


def test_approx_distinct_counts(data):
    estimates = {
        row["column_name"]: row for row in data.run(profiles.approx_distinct_counts)
    }
    for name, value_count, distinct_count, _ in data.duckdb.sql(
        profiles.DISTINCT_COUNTS_SQL
    ).fetchall():
        estimate = estimates.pop(name)
        assert estimate["value_count"] == value_count
        assert abs(estimate["distinct_estimate"] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
    assert not estimates


def test_approx_feature_bins(data):
    result = data.run(profiles.approx_feature_bins)
    deliveries = data.records("deliveries")
    for name in (*TRIP_MEASURES, "litres_per_km"):
        values = np.array([row[name] for row in deliveries], dtype=float)
        values = values[np.isfinite(values)]
        bin_edges = sorted(
            tuple(row.values())[1:] for row in result if row["column_name"] == name
        )
        assert [edge_no for edge_no, _, _ in bin_edges] == (
            list(range(1, 32)) if len(values) else []
        )
        assert bin_edges == sorted(bin_edges, key=lambda row: row[2])
        for edge_no, value_count, edge in bin_edges:
            assert value_count == len(values) and edge in values
            assert (
                (values < edge).mean() - 0.002
                <= edge_no / 32
                <= (values <= edge).mean() + 0.002
            )


def test_random_split(data):
    responses = data.complete("survey_answers").sort_values("response_id")
    result = data.run(preparation.random_split)
    assert sorted(row["response_id"] for row in result) == list(responses.response_id)
    split_by_id = {row["response_id"]: row["side"] for row in result}
    groups = defaultdict(list)
    for position, response in enumerate(responses.itertuples()):
        for group in (None, response.age_band, position < len(responses) / 2):
            groups[group].append(split_by_id[response.response_id])
    for labels in groups.values():
        assert set(labels) <= {"train", "test"}
        assert abs(labels.count("test") - 0.2 * len(labels)) <= 2 * math.sqrt(
            len(labels)
        )


def test_approx_frequent_itemsets(data):
    columns = "service vehicle area_type weather payment fragile parcels stop_count rating".split()
    counts_sql = duckdb_parts.itemset_counts(duckdb_parts.COMPLETE_DELIVERIES, columns)
    exact = data.duckdb.sql(
        f"SELECT items, freq / rows_used AS s FROM {counts_sql} WHERE s >= 0.09"
    )
    supports = {tuple(items): support for items, support in exact.fetchall()}
    result = data.run(patterns.approx_frequent_itemsets)
    estimates = {tuple(row["items"]): row["support_estimate"] for row in result}
    assert {items for items, support in supports.items() if support >= 0.11} <= set(
        estimates
    )
    assert all(
        abs(estimate - supports[items]) <= 0.01 for items, estimate in estimates.items()
    )
