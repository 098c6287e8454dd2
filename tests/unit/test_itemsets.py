"""Test each itemset mining strategy against brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from tablemill.errors import InvalidColumnsError
from tablemill.frames import create_local_dataframe
from tablemill.operators import itemsets
from tablemill.operators.bitmap_mining import mine_itemsets_with_bitmaps
from tablemill.operators.prepare import encode_items
from tablemill.operators.subset_mining import mine_subsets
from tests.support import plain_models
from tests.support.tables import assert_same_rows, records


@pytest.fixture(scope="module")
def shirts(spark):
    rows = (
        [("red", "S")] * 4 + [("red", "L")] * 2 + [("blue", "L")] * 3 + [("green", "S")]
    )
    return create_local_dataframe(
        spark, rows * 3 + [(None, "L")], "color string, weight string"
    )


def test_default_min_support_is_inclusive(shirts):
    top_rows = itemsets.top_itemsets(
        itemsets.frequent_itemsets(shirts, shirts.columns)
    ).collect()
    assert [(row["items"], row.freq) for row in top_rows] == [
        (["color-red"], 18),
        (["weight-L"], 15),
        (["weight-S"], 15),
        (["color-red", "weight-S"], 12),
        (["color-blue"], 9),
        (["color-blue", "weight-L"], 9),
        (["color-red", "weight-L"], 6),
        (["color-green"], 3),
        (["color-green", "weight-S"], 3),
    ]


@pytest.mark.parametrize(
    "mine",
    [
        lambda df: mine_itemsets_with_bitmaps(df, 0.1),
        lambda df: mine_itemsets_with_bitmaps(df, 0.1, candidates_per_pass=25),
        lambda df: mine_subsets(df.withColumn("weight", F.lit(1)), 12, 0.1),
    ],
    ids=["bitmaps", "several passes a level", "subsets in steps"],
)
def test_miners_match_brute_force(spark, mine):
    rng = random.Random(1)
    baskets = [rng.choices("abcdeé📦 ", k=rng.randrange(13)) for _ in range(150)]
    df = create_local_dataframe(
        spark, [(basket,) for basket in baskets], "items array<string>"
    )
    expected = [(*itemset, 150) for itemset in plain_models.frequent_itemsets(baskets)]
    assert_same_rows(mine(df), expected)


def test_finds_top_itemsets_of_wide_row_without_enumerating_all_subsets(spark):
    columns = [f"c{i:02}" for i in range(40)]
    df = spark.range(1).selectExpr(
        "int(NULL) AS owner", *(f"1 AS {name}" for name in columns)
    )
    top_df = itemsets.most_frequent_itemsets(
        df, columns, by=["owner"], n=3, subset=columns
    )
    expected = [
        (None, [f"{name}-1" for name in columns[:rank]], 1, rank, 1)
        for rank in (1, 2, 3)
    ]
    assert_same_rows(top_df, expected)


def test_colliding_tokens_count_once(spark):
    df = create_local_dataframe(spark, [("b-c", "c")], "a string, `a-b` string")
    assert_same_rows(itemsets.frequent_itemsets(df, df.columns), [(["a-b-c"], 1, 1)])


def test_array_input_ignores_duplicates_and_nulls_but_counts_empty_baskets(spark):
    baskets = [["a", "a", None], ["b"] * 9, [], None, ["a"]]
    df = create_local_dataframe(
        spark, [(items,) for items in baskets], "tags array<string>"
    )
    assert_same_rows(
        itemsets.frequent_itemsets_from_array(df, "tags", 0.5), [(["a"], 2, 4)]
    )


def test_rejects_empty_column_list(shirts):
    with pytest.raises(InvalidColumnsError):
        itemsets.frequent_itemsets(shirts, [])


def test_sampled_support_is_within_requested_error_bound(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS a", "IF(id % 7 < 2, id % 3, NULL) AS b"
    )
    estimates = records(itemsets.approx_frequent_itemsets(df, ["a", "b"], error=0.05))
    assert len(estimates) == 11
    for row in estimates:
        support = {"a": 1 / 2, "b": 1 / 3, "ab": 1 / 6}[
            "".join(item[0] for item in row["items"])
        ]
        assert row["support_estimate"] == pytest.approx(support, abs=0.05)


def test_large_itemset_result_is_materialized(spark):
    df = spark.range(1100).selectExpr(
        "array(string(id), string((id + 1) % 1100)) AS items"
    )
    result_df = mine_itemsets_with_bitmaps(df, 1 / 2000)
    assert_same_rows(
        result_df.groupBy(F.size("items"), "freq").count(), [(1, 2, 1100), (2, 1, 1100)]
    )
    assert result_df.inputFiles()


def test_sampled_support_on_large_table_is_within_default_error_bound(spark):
    df = spark.range(1_000_000).selectExpr("id % 2 AS a", "id % 3 AS b")
    rows = itemsets.approx_frequent_itemsets(df, ["a", "b"]).collect()
    estimates = sorted(row.support_estimate for row in rows)
    assert estimates == pytest.approx([1 / 6] * 6 + [1 / 3] * 3 + [1 / 2] * 2, abs=0.01)
    assert estimates[-1] != 1 / 2
