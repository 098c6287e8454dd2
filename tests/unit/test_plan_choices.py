"""Tests that alternative execution plans selected by input size produce the same results."""

from tablemill.frames import ensure_min_partitions
from tablemill.operators import blocks, statistics
from tests.support.tables import assert_same_rows, records


def test_block_sums_match_with_and_without_shuffle(spark, monkeypatch):
    df = spark.range(0, 50_000, 1, 5).selectExpr("double(id) AS x", "1D AS one")
    with blocks.cache_blocks(df, blocks.as_matrix) as cached_blocks:
        unshuffled_sums = cached_blocks.sum(lambda block: block.sum(axis=1), 2)
        monkeypatch.setattr(blocks, "_MAX_UNSHUFFLED_VALUES", 0)
        shuffled_sums = cached_blocks.sum(lambda block: block.sum(axis=1), 2)
    assert (
        unshuffled_sums.tolist()
        == shuffled_sums.tolist()
        == [sum(range(50_000)), 50_000]
    )


def test_statistics_match_for_single_and_multiple_aggregations(spark):
    def compute_statistics(max_fields: int):
        session = spark.newSession()
        session.conf.set("spark.sql.codegen.maxFields", max_fields)
        df = session.range(100).selectExpr(
            *(f"sin(id * {n}) AS x{n}" for n in range(5))
        )
        return statistics.number_statistics(df)

    assert_same_rows(compute_statistics(15), records(compute_statistics(100)))


def test_ensure_min_partitions_preserves_rows(spark):
    for partitions in (1, 64):
        assert_same_rows(
            ensure_min_partitions(spark.range(0, 100, 1, partitions)), zip(range(100))
        )
