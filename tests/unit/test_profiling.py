"""Tests for profiling, statistics and data preparation on small tables with edge-case values."""

import math

import pytest
from pyspark.sql import functions as F

from tablemill.errors import InvalidColumnsError
from tablemill.frames import create_local_dataframe
from tablemill.operators import completeness, distinct, prepare, splits, statistics
from tests.support.tables import assert_same_rows, records

NAN, INF = math.nan, math.inf


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [
        (1, 1.0, "a", True),
        (2, NAN, "b", False),
        (3, None, " 10", True),
        (4, 4.0, None, None),
    ]
    return create_local_dataframe(
        spark, rows, "id int, `a.b` double, summary string, `it's ``b``` boolean"
    )


def test_empty_table_returns_zero_counts_and_undefined_percentages(mixed):
    expected = [(name, 0, 0, None) for name in mixed.columns]
    assert_same_rows(statistics.null_percentage(mixed.limit(0)), expected)
    zero_counts = [(name, 0, 0, 0) for name in mixed.columns]
    assert_same_rows(distinct.distinct_counts(mixed.limit(0)), zero_counts)


def test_wide_table_statistics_span_multiple_aggregations(spark):
    wide_df = spark.range(3).selectExpr(*(f"int(id + {i}) AS c{i}" for i in range(20)))
    expected = [
        (f"c{i}", 3, 0.0, 3, i + 1.0, 1.0, float(i), i + 2.0) for i in range(20)
    ]
    assert_same_rows(statistics.number_statistics(wide_df), expected)


def test_stddev_is_accurate_for_large_ids(spark):
    (row,) = statistics.number_statistics(
        spark.range(10**15, 10**15 + 10_000)
    ).collect()
    assert row.stddev == pytest.approx(math.sqrt(10_000 * 10_001 / 12), rel=1e-12)


def test_merged_partial_statistics_match_full_aggregation(spark):
    groups = {
        "plain": [1e9, 1e9 + 1, None, 1e9 + 5],
        "one": [None, 2.0],
        "none": [None, None],
        "inf": [1.0, INF, 2.0],
        "lone inf": [None, INF],
        "both signs": [INF, -INF],
        "nan": [1.0, NAN],
    }
    rows = [
        (name, i % 2, x)
        for name, values in groups.items()
        for i, x in enumerate(values)
    ]
    df = create_local_dataframe(spark, rows, "name string, part int, x double")
    full_stats = statistics.number_statistics(df, ["x"], by=["name"])
    partial_stats = statistics.number_statistics(df, ["x"], by=["name", "part"])
    assert_same_rows(
        statistics.merge_statistics(partial_stats, by=["name"]), records(full_stats)
    )
    inf_stats = full_stats.where("name LIKE '%inf' OR name = 'both signs'").select(
        "mean", "stddev"
    )
    assert_same_rows(inf_stats, [(INF, NAN), (INF, None), (NAN, NAN)])


def test_text_statistics_treats_only_finite_decimal_strings_as_numeric(spark):
    texts = [
        " 007 ",
        "+1e1",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "",
        "1,5",
        None,
    ]
    df = create_local_dataframe(spark, [(text,) for text in texts], "s string")
    expected = ("s", 10, "", "NaN", 2, 8.5, math.sqrt(4.5))
    assert_same_rows(statistics.text_statistics(df), [expected])
    assert statistics.text_statistics(spark.range(1)).isEmpty()


def test_distinct_counts_normalize_signed_zeros_and_nans(spark):
    rows = [
        (0.0, "é"),
        (-0.0, "e\N{COMBINING ACUTE ACCENT}"),
        (NAN, ""),
        (-NAN, ""),
        (INF, None),
    ]
    df = create_local_dataframe(spark, rows, "x double, s string")
    assert_same_rows(distinct.distinct_counts(df), [("x", 5, 3, 2), ("s", 4, 3, 2)])
    assert_same_rows(distinct.approx_distinct_counts(df), [("x", 5, 3), ("s", 4, 3)])


def test_drops_incomplete_rows_and_summarizes_missing_values(mixed):
    assert_same_rows(prepare.drop_incomplete(mixed).select("id"), [(1,)])
    assert_same_rows(prepare.drop_incomplete(mixed, ["a.b"]).select("id"), [(1,), (4,)])
    expected_counts = [(0, 0, 1), (2, 2, 3), (1, 0, 1), (1, 0, 1)]
    expected = [(name, *counts) for name, counts in zip(mixed.columns, expected_counts)]
    assert_same_rows(completeness.summarize_missing_values(mixed), expected)


def test_numeric_columns_and_feature_vectors(spark):
    df = spark.sql(
        "SELECT 1 AS features, 2S AS small, 0.5 AS dec, 0D AS `x.y`, 3L AS y, '1' AS s"
    )
    assert prepare.select_numeric_columns(df, exclude=["y"]).columns == [
        "features",
        "x.y",
    ]
    assert len(prepare.select_numeric_columns(df, any_number=True).columns) == 5
    vector = prepare.assemble_features(df, ["x.y", "features", "dec"]).first().features
    assert vector.toArray().tolist() == [0.0, 1.0, 0.5]
    assert prepare.encode_items(df, ["x.y", "s"]).first()["items"] == ["x.y-0.0", "s-1"]


@pytest.mark.parametrize(
    ("target", "features", "message"),
    [
        ("id", [], "at least 1"),
        ("id", ["summary"], "not numeric"),
        ("ID", ["a.b"], "no column"),
        ("id", ["a.b", "a.b"], "twice"),
        ("id", ["a.b", "id"], "own features"),
    ],
)
def test_rejects_invalid_regression_columns(mixed, target, features, message):
    with pytest.raises(InvalidColumnsError, match=message):
        prepare.validate_regression_columns(mixed, target, features)


@pytest.mark.parametrize("key", ["id", None])
def test_splits_are_disjoint_and_complete(spark, key):
    df = spark.range(5000).withColumn("side", F.lit("kept"))
    train, test = (
        split_df.toPandas() for split_df in splits.train_test_split(df, key=key)
    )
    assert sorted([*train.id, *test.id]) == list(range(5000))
    assert abs(len(test) - 1000) < 120 and set(test.side) == {"kept"}


def test_keyed_split_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        splits.label_split(spark.range(500).repartition(n), key="id") for n in (1, 7)
    )
    assert_same_rows(single_partition, records(multi_partition))
