"""Tests for WARC I/O. All pages and archives are synthetic; some are deliberately corrupted."""

import gzip
import io
import zlib

import pytest
from pyspark.sql import functions as F

from tablemill.llm.http_body import decode_body
from tablemill.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tablemill.llm.warc import archive_pages, read_warc, register_warc
from tablemill.llm.warc_format import (
    CorruptArchiveError,
    serialize_record,
    scan_records,
)
from tablemill.llm.warc_source import WarcReader
from tests.llm.samples import PAGES_SCHEMA, documents, physical_plan, generate_text
from tests.support.tables import DataSet, assert_same_rows

BLOCKS = [
    generate_text(1, 9000).encode(),
    b"",
    b"\r\n\r\nWARC/1.1\r\n\r\n",
    generate_text(2, 3000).encode(),
    b"x",
]
RECORD_TYPES = ["resource", "metadata", "resource", "request", "resource"]


def serialize_records(compress: bool) -> list[bytes]:
    return [
        serialize_record([("WARC-Type", t)], block, compress)
        for t, block in zip(RECORD_TYPES, BLOCKS)
    ]


LAYOUTS = {
    "plain": b"".join(serialize_records(False)),
    "members with sizes": b"".join(serialize_records(True)),
    "members without sizes": b"".join(map(gzip.compress, serialize_records(False))),
    "one member": gzip.compress(b"".join(serialize_records(False))),
}


def test_archived_pages_match_reference_sql(data):
    assert_same_rows(
        data.run(archived_pages), data.duckdb.sql(ARCHIVED_PAGES_SQL).fetchall()
    )


def test_archived_pages_match_reference_sql_for_duplicates_near_size_threshold(
    spark, tmp_path
):
    payloads = ["é" * 500, "a" * 999, None, "", "b" * 5000]
    rows = [(n, f"http://site.test/{n}", payloads[n % 5]) for n in range(200)]
    documents(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    dataset = DataSet(spark, tmp_path)
    actual = dataset.run(archived_pages)
    assert sum(row["record_type"] == "revisit" for row in actual) == 78
    assert_same_rows(actual, dataset.duckdb.sql(ARCHIVED_PAGES_SQL).fetchall())


def test_compressed_records_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["members with sizes"]) == LAYOUTS["plain"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_any_subset_of_blocks_in_every_layout(layout):
    for read_mask in range(2 ** len(BLOCKS)):
        records = enumerate(scan_records(io.BytesIO(LAYOUTS[layout])))
        actual = [
            (headers["warc-type"], read_mask >> n & 1 and read_block())
            for n, (headers, read_block) in records
        ]
        assert actual == [
            (t, read_mask >> n & 1 and BLOCKS[n]) for n, t in enumerate(RECORD_TYPES)
        ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_archive_raises(layout):
    with pytest.raises(CorruptArchiveError):
        [
            read_block()
            for _, read_block in scan_records(io.BytesIO(LAYOUTS[layout][:5000]))
        ]


@pytest.mark.parametrize("layout", [*LAYOUTS, "compressed after the cut"])
def test_truncation_in_skipped_block_raises(layout):
    truncated = (
        LAYOUTS[layout][:5000]
        if layout in LAYOUTS
        else gzip.compress(LAYOUTS["plain"][:5000])
    )
    with pytest.raises(CorruptArchiveError):
        list(scan_records(io.BytesIO(truncated)))


def encode_chunked(body: bytes) -> bytes:
    chunks = [body[start : start + 1000] for start in range(0, len(body), 1000)]
    return b"".join(
        b"%X;n=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@pytest.mark.parametrize(
    ("fields", "encode"),
    [
        ("Transfer-Encoding: chunked", encode_chunked),
        ("content-encoding: GZIP", gzip.compress),
        ("Content-Encoding: deflate", zlib.compress),
        ("Content-Encoding: deflate", lambda body: zlib.compress(body, wbits=-15)),
        (
            "Transfer-Encoding: gzip, chunked",
            lambda body: encode_chunked(gzip.compress(body)),
        ),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", bytes),
        ("Content-Encoding: unheard-of", bytes),
    ],
)
def test_decodes_body_and_ignores_unknown_or_mismatched_encodings(fields, encode):
    for body in BLOCKS:
        assert (
            decode_body(f"HTTP/1.1 200 OK\r\n{fields}\r\nServer: x", encode(body))
            == body
        )


def test_truncated_or_oversized_body_is_returned_undecoded():
    compressed = gzip.compress(BLOCKS[0])
    chunked = encode_chunked(BLOCKS[0])
    assert (
        decode_body("Content-Encoding: gzip", compressed, max_bytes=100) == compressed
    )
    assert decode_body("Content-Encoding: gzip", compressed[:-50]) == compressed[:-50]
    assert decode_body("Transfer-Encoding: chunked", chunked[:-50]) == chunked[:-50]


def test_decode_option_selects_decoded_or_raw_payload(spark, tmp_path):
    raw_body = encode_chunked(gzip.compress(BLOCKS[0]))
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    warc_headers = [
        ("WARC-Type", "response"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        serialize_record(warc_headers, http_headers + raw_body, True)
    )
    assert read_warc(spark, str(tmp_path)).first().payload == BLOCKS[0]
    assert read_warc(spark, str(tmp_path), decode=False).first().payload == raw_body


def test_filters_are_pushed_down_and_skipped_blocks_are_not_decoded(spark, tmp_path):
    members = serialize_records(True)
    members[3] = members[3][:-3000] + b"\xff" * 3000
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    filtered = read_warc(
        spark, str(tmp_path), "record_type != 'request' AND content_length > 0"
    )
    assert [row.payload for row in filtered.collect()] == BLOCKS[::2]
    assert "request" not in physical_plan(filtered).partition("BatchScan")[0]
    assert read_warc(spark, str(tmp_path), payloads=False).count() == len(BLOCKS)
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_filters_on_same_dataframe_are_independent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    records = read_warc(spark, str(tmp_path))
    filtered_dfs = [
        records.filter(F.col("record_type") == record_type)
        for record_type in ("resource", "request")
    ]
    assert filtered_dfs[0].union(filtered_dfs[1]).count() == 4
    assert records.count() == 5
    assert read_warc(spark, str(tmp_path), "NOT target_uri LIKE 'http%'").count() == 0


def test_files_roll_over_and_are_balanced_across_partitions(spark, tmp_path):
    register_warc(spark)
    df = spark.range(0, 120, 1, 1).selectExpr(
        "map('N', string(id)) headers", "binary('x') block"
    )
    df.write.format("warc").option("file_bytes", 700).mode("append").save(
        tmp_path.as_uri()
    )
    (tmp_path / ".unfinished.warc.gz").write_bytes(b"left by a lost task")
    partitions = WarcReader(
        {"path": tmp_path.as_uri(), "min_partitions": "4"}
    ).partitions()
    file_counts = [len(partition.value) for partition in partitions]
    assert (
        len(file_counts) == 4
        and max(file_counts) - min(file_counts) <= 1
        and sum(file_counts) > 8
    )
    assert read_warc(spark, str(tmp_path)).count() == 120


def test_edge_case_pages_round_trip_and_revisits_reference_original_response(
    spark, tmp_path
):
    long_text = generate_text(1, 400_000)
    rows = [(9, "http://a.test/\r\nX: y", long_text)] * 2 + [(None, None, long_text)]
    archive_dir = str(tmp_path / "an archive")
    archive_pages(documents(spark, [*rows, (1, "", None)], PAGES_SCHEMA), archive_dir)
    records = read_warc(spark, archive_dir).collect()
    empty, response, duplicate, revisit = sorted(
        records, key=lambda r: r.headers.get("page-id", "x")
    )
    assert (empty.record_type, empty.payload) == ("response", b"")
    assert response.payload == duplicate.payload == long_text.encode()
    assert response.target_uri == "http://a.test/%0D%0AX: y"
    assert (revisit.record_type, revisit.payload, revisit.target_uri) == (
        "revisit",
        b"",
        None,
    )
    assert revisit.refers_to == response.record_id
    assert revisit.payload_digest == response.payload_digest


def test_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(documents(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0
