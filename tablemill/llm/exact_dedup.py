"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is checked against it with a
sort-merge anti-join that shuffles only the batch's digests, never the index, and the new digests
are appended. Document text is read once and is not shuffled.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.frames import get_task_slots
from tablemill.functions.columns import string_literal_sql
from tablemill.llm.documents import (
    ROW_KEY,
    min_row_key,
    compute_document_metrics,
    replicate_documents,
    text_or_empty,
)
from tablemill.llm.groups import with_group_aggregates
from tablemill.storage.paths import SharedPath
from tablemill.storage.workspace import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


class DigestIndex:
    """A persistent index mapping each text digest to the key of the row kept for it.

    If ``path`` already holds an index, it is reopened, even across sessions, and ``buckets`` is
    ignored. For a new index, allow one bucket per few million texts at its eventual size; the
    default is the session's parallelism. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        root = SharedPath(spark, path)
        layout_path = root / "layout.json"
        entries_path = root / "entries"
        if not layout_path.exists():
            entries_path.make_folder()
            layout_path.write_json({"buckets": buckets or get_task_slots(spark)})
        self.spark = spark
        self.buckets = layout_path.read_json()["buckets"]
        self.table = f"digest_index_{hashlib.sha256(entries_path.uri().encode()).hexdigest()[:24]}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table}
                (digest BINARY, keep_id BIGINT, keep_hash BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                LOCATION {string_literal_sql(entries_path.qualified())}""")

    def entries(self) -> DataFrame:
        """Refresh and return the index table, hinted for a sort-merge join on ``digest``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the digests in ``df`` that are not yet indexed, each with its minimum row key."""
        # Materialize the aggregate, or Spark pushes the join below it and sends all duplicates of
        # a text to one task.
        deduped_df = materialize(df.groupBy("digest").agg(min_row_key().alias("first")))
        unmatched_df = deduped_df.join(self.entries(), "digest", "left_anti")
        return unmatched_df.select("digest", "first.doc_id", "first.row_hash")

    def add(self, df: DataFrame) -> None:
        """Append the ``unseen`` digests, writing one sorted file per bucket."""
        self.unseen(df).repartition(self.buckets, "digest").write.insertInto(self.table)

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``path`` with one file per bucket, optionally rebucketing it.

        This index is not modified. If interrupted, call again to complete the copy.
        """
        new_index = DigestIndex(self.spark, path, buckets or self.buckets)
        new_index.add(self.entries().toDF("digest", *ROW_KEY))
        return new_index


def text_digest(text: Column) -> Column:
    """Compute the SHA-256 of UTF-8 text, collapsing each run of ASCII whitespace to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add a batch of documents to the index and map each one to its canonical document.

    An already indexed text keeps its canonical document; a new text gets the one with the smallest
    id in this batch. Reprocessing a batch is idempotent, even after a partial failure, and returns
    the same result.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` (the number of batch rows
    with this text), ``kept``, ``text_sha256``, ``row_hash`` and ``repeats``. Null text is treated
    as empty, and text is never truncated. A null id is kept only if its group has no other id.
    Rows with the same row key are one document, but all count towards ``group_size``. Exactly one
    document per text is ever kept, even when ids tie. Other columns are ignored, and empty input
    produces empty output.
    """
    digest = text_digest(text_or_empty(text_col))
    digests_df = compute_document_metrics(docs, id_col, [text_col], digest=digest)
    index.add(digests_df)
    group_size = F.sum("repeats").alias("group_size")
    grouped_df = with_group_aggregates(
        digests_df, "digest", ROW_KEY, group_size, lookup=index.entries()
    )
    return grouped_df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND row_hash = keep_hash AS kept",
        "lower(hex(digest)) AS text_sha256",
        "row_hash",
        "repeats",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per document kept by ``find_exact_duplicates``, preserving all columns."""
    decisions = find_exact_duplicates(docs, index, id_col, text_col)
    return replicate_documents(docs, decisions, F.col("kept"), id_col, [text_col])
