"""Test that results are unaffected by task retries and cache eviction."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablemill.operators import itemsets, kmeans, regression, splits
from tablemill.operators.blocks import CachedBlocks
from tablemill.storage.file_store import store_files
from tablemill.storage.workspace import materialize
from tests.support.tables import assert_same_rows, records


@pytest.fixture(scope="module")
def steady(spark):
    return spark.range(0, 600, 1, 3).selectExpr(
        "id", "sin(id) + id % 3 * 9 AS x", "cos(id) AS y"
    )


@pytest.fixture(scope="module")
def flaky(steady):
    """Wrap ``steady`` so each task fails on its first attempt, after emitting all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost this task")

    return steady.mapInArrow(fail_once, steady.schema)


def test_retried_tasks_do_not_drop_or_duplicate_rows(steady, flaky):
    assert_same_rows(
        materialize(splits.label_split(flaky)), records(splits.label_split(steady))
    )
    model_dfs = [
        regression.fit_linear(df, "y", ["x"]).table(df.sparkSession)
        for df in (flaky, steady)
    ]
    assert_same_rows(model_dfs[0], records(model_dfs[1]))


def test_retried_tasks_store_each_file_once(flaky, tmp_path):
    store_files(flaky, str(tmp_path), F.col("id").cast("string"), F.lit("content"))
    assert sorted(int(path.name) for path in tmp_path.iterdir()) == list(range(600))


def test_iterative_algorithms_tolerate_cache_eviction(spark, steady, monkeypatch):
    baskets_df = steady.selectExpr("array(id % 2, id % 3, id % 5) AS tags")
    expected_centers = kmeans.fit_kmeans(steady, ["x", "y"]).centers
    expected_itemsets = records(
        itemsets.frequent_itemsets_from_array(baskets_df, "tags")
    )
    original_sum = CachedBlocks.sum

    def clear_cache_and_sum(*args):
        spark.catalog.clearCache()
        return original_sum(*args)

    monkeypatch.setattr(CachedBlocks, "sum", clear_cache_and_sum)
    np.testing.assert_allclose(
        kmeans.fit_kmeans(steady, ["x", "y"]).centers, expected_centers
    )
    assert_same_rows(
        itemsets.frequent_itemsets_from_array(baskets_df, "tags"), expected_itemsets
    )
