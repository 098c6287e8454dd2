"""Read WARC archives, and write crawled pages to them with payload deduplication."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.frames import null_safe_join
from tablemill.functions.columns import column
from tablemill.llm.documents import text_or_empty
from tablemill.llm.groups import with_group_aggregates
from tablemill.llm.warc_source import WarcDataSource
from tablemill.storage.paths import SharedPath
from tablemill.storage.workspace import materialize

MIN_REVISIT_BYTES = 1000

# The standard WARC profile for a revisit whose payload digest matches an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    decode: bool = True,
) -> DataFrame:
    """Read an archive or a directory of archives, returning one row per record matching ``where``.

    The header columns are ``record_type``, ``record_id``, ``target_uri``, ``date``,
    ``content_type``, ``payload_digest``, ``refers_to`` and ``content_length``. Predicates on these
    columns in ``where`` are evaluated before a block is decoded. ``headers`` maps each lowercased
    field name to its value, followed by ``archive``, ``http_head`` and ``payload``. Missing fields
    are null, an empty directory returns no rows, and a corrupt archive raises an error naming it.

    Chunked or compressed HTTP bodies are decoded unless ``decode`` is false.
    """
    register_warc(spark)
    parallelism = spark.sparkContext.defaultParallelism
    reader = spark.read.format("warc").options(payloads=payloads, decode=decode)
    records_df = reader.load(
        SharedPath(spark, path).uri(), min_partitions=parallelism
    ).filter(where)
    # A nondeterministic filter blocks pushdown of later filters; see ``WarcDataSource`` for why.
    return records_df.filter(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: dt.datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Append one record per row to the archive directory ``path``, with its HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisit records referring to it. Duplicates are
    detected by digest, and only the list of revisits is joined back to the pages.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null URL or id omits that
    header field, and null ids sort lowest. Rows tied for the largest id, such as duplicate rows,
    are all responses. Other columns are ignored. Empty input produces an empty directory.
    """
    payload = text_or_empty(html_col).cast("binary")
    payloads_df = pages.select(
        column(id_col).cast("long").alias("page_id"),
        column(url_col).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    candidates_df = materialize(
        payloads_df.drop("payload").filter(F.col("size") >= min_revisit_bytes)
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    with_original_df = with_group_aggregates(
        candidates_df, "digest", ["page_id"], original
    )
    revisits_df = with_original_df.filter("NOT page_id <=> original.page_id")
    revisits_df = materialize(
        revisits_df.select("page_id", "digest", "original").distinct()
    )

    capture_time = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    stored_payload = F.when(F.col("original").isNull(), F.col("payload")).otherwise(
        F.lit(b"")
    )
    block = F.concat(
        F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary"), stored_payload
    )
    records_df = null_safe_join(
        payloads_df, revisits_df, ["page_id", "digest"], "left"
    ).select(
        _build_warc_headers(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("headers"),
        block.alias("block"),
    )
    register_warc(pages.sparkSession)
    records_df.write.format("warc").mode("append").save(
        SharedPath(pages.sparkSession, path).uri()
    )


def _build_warc_headers(date: str) -> Column:
    """Build a record's header map. The last three fields are extensions linking to the pages table."""
    original = F.col("original")
    is_revisit = original.isNotNull()
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("url"), date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(original.page_id, original.url, date)
        ),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": original.page_id,
        "Payload-Length": F.col("size"),
    }
    values = F.array(*(value.cast("string") for value in fields.values()))
    headers = F.map_from_arrays(F.lit(list(fields)), values)
    return F.map_filter(headers, lambda _, value: value.isNotNull())


def _record_id(page_id: Column, url: Column, date: str) -> Column:
    """Derive a deterministic UUID from the capture, so a revisit can reference its response."""
    md5_hex = F.md5(F.concat_ws(" ", F.lit(date), "digest", page_id, url))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
