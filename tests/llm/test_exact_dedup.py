import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tablemill.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tablemill.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.samples import documents, physical_plan
from tests.support.tables import assert_same_rows


def collect_dedup_decisions(spark, index, rows):
    result_df = find_exact_duplicates(documents(spark, rows), index)
    return sorted(
        map(tuple, result_df.select(result_df.columns[:4]).collect()), key=repr
    )


def test_query_matches_reference_sql(data):
    assert_same_rows(
        data.run(exact_duplicates), data.duckdb.sql(EXACT_DUPLICATES_SQL).fetchall()
    )


def test_normalizes_only_ascii_whitespace_runs(spark, tmp_path):
    long_text = "word " * 400_000
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a\tb",
        " a b",
        "a b",
        "A b",
        None,
        "",
        long_text,
        f"{long_text}!",
    ]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), DigestIndex(spark, str(tmp_path))
    )
    rows = sorted(result_df.collect())
    assert [row.keep_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9]
    assert rows[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_incremental_loads_use_persisted_index_and_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "an index")
    index = DigestIndex(spark, path, buckets=3)
    assert collect_dedup_decisions(spark, index, [(5, "old"), (6, "old")]) == [
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]

    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark, path, buckets=50)
    batch = [(1, "old"), (3, "new"), (2, "new")]
    expected = [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert (
        collect_dedup_decisions(spark, reopened, batch)
        == expected
        == collect_dedup_decisions(spark, reopened, batch)
    )
    assert reopened.buckets == 3 and reopened.entries().count() == 2


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    result_df = find_exact_duplicates(
        documents(spark, [(n, str(n)) for n in range(400)]), index
    )
    files = list((tmp_path / "entries").glob("*.parquet"))
    assert len(files) == index.buckets
    for digests in (pq.read_table(file)["digest"].to_pylist() for file in files):
        assert digests == sorted(digests)
    plan = physical_plan(result_df)
    assert "SortMergeJoin [digest" in plan and "Bucketed: true" in plan


@pytest.mark.parametrize("buckets", [2, 32])
def test_anti_join_shuffles_only_incoming_batch_into_buckets(spark, tmp_path, buckets):
    batch_df = spark.range(9).selectExpr(
        "binary(string(id % 2)) AS digest", "id doc_id", "id row_hash"
    )
    plan = physical_plan(DigestIndex(spark, str(tmp_path), buckets).unseen(batch_df))
    assert re.findall(r"Exchange hashpartitioning\(digest#\d+, (\d+)", plan) == [
        str(buckets)
    ]
    assert (
        "SortMergeJoin" in plan and "Bucketed: true" in plan and "Aggregate" not in plan
    )


def test_keeps_one_row_per_text_with_null_tied_and_duplicate_ids(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, "c d"),
        (2, "c  d"),
    ]
    docs = documents(spark, [*rows, (2, "e"), (None, None)])
    deduped_df = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)))
    assert deduped_df.columns == docs.columns
    actual = [
        (row.doc_id, " ".join((row.text or "").split()), row.salt)
        for row in deduped_df.collect()
    ]
    expected = [(1, "a"), (2, "c d"), (2, "e"), (None, ""), (None, "b")]
    assert sorted(actual, key=repr) == [(*row, "mine") for row in expected]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        drop_exact_duplicates(
            documents(spark, []), DigestIndex(spark, str(tmp_path))
        ).count()
        == 0
    )


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for doc_ids in (range(40), range(20, 60)):
        find_exact_duplicates(
            documents(spark, ((n, f"text {n}") for n in doc_ids)), index
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets=3)
    assert sorted(compacted_index.entries().collect()) == sorted(
        index.entries().collect()
    )
    assert (
        len(compacted_index.entries().inputFiles())
        == 3
        < len(index.entries().inputFiles())
    )
    assert (
        find_exact_duplicates(documents(spark, [(0, "text 50")]), compacted_index)
        .first()
        .keep_id
        == 50
    )
