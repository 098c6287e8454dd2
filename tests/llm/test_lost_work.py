"""Verify that results are unchanged when each task's first attempt fails after emitting its rows."""

import pytest
from pyspark import TaskContext

from tablemill.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tablemill.llm.mixing import assign_round_robin_weights, mix_sources
from tablemill.llm.pieces import PieceVocabulary, encode_pieces
from tablemill.llm.warc import archive_pages, read_warc
from tests.support.tables import assert_same_rows, records


@pytest.fixture(scope="module")
def steady(spark):
    return spark.range(0, 600, 1, 3).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 250)) AS text",
        "string(id % 4) AS source",
    )


@pytest.fixture(scope="module")
def flaky(steady):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost this task")

    return steady.mapInArrow(fail_once, steady.schema)


def test_dedup_mixing_and_encoding_are_unaffected_by_task_retries(
    spark, steady, flaky, tmp_path
):
    def run_pipeline(docs, index_name: str):
        deduped_df = drop_exact_duplicates(
            docs, DigestIndex(spark, str(tmp_path / index_name))
        )
        mixed_df = mix_sources(
            deduped_df, assign_round_robin_weights(steady, [1, 2, 3])
        )
        return encode_pieces(mixed_df, PieceVocabulary.load())

    assert_same_rows(
        run_pipeline(flaky, "flaky"), records(run_pipeline(steady, "steady"))
    )


def test_archives_each_page_exactly_once_despite_task_retries(spark, flaky, tmp_path):
    archive_pages(
        flaky, str(tmp_path), id_col="doc_id", url_col="source", html_col="text"
    )
    archived_df = read_warc(spark, str(tmp_path)).selectExpr(
        "bigint(headers['page-id'])"
    )
    assert_same_rows(archived_df, zip(range(600)))
