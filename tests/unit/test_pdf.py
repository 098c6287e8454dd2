"""Tests for PDF page extraction using synthetic documents, some intentionally corrupted."""

import json
import sys

import pytest
from pyspark.sql import functions as F

from tablemill.frames import create_local_dataframe
from tablemill.sources import pdf
from tablemill.sources.datasets import load_dataset
from tests.support.tables import assert_same_rows

PAGES = [
    [rb"caf" + b"\xe9" + rb"  \(a\\b\)", b"endstream /Filter ] TJ"],
    [],
    [b"stream"],
]
EXPECTED_TEXTS = ["café (a\\b) endstream /Filter ] TJ", "", "stream"]


def document(pages: list[list[bytes]]) -> bytes:
    """Build a valid, uncompressed PDF with the given lines on each page."""
    page_refs = b" ".join(b"%d 0 R" % (4 + 2 * i) for i in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Count %d /Kids [%s] /MediaBox [0 0 595 842] >>"
        % (len(pages), page_refs),
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>",
    ]
    for lines in pages:
        text = b"BT /F 9 Tf 12 TL 50 800 Td\n%sET" % b"".join(
            b"(%s) Tj T*\n" % x for x in lines
        )
        page = b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F 3 0 R >> >> /Contents"
        objects.append(b"%s %d 0 R >>" % (page, len(objects) + 2))
        objects.append(b"<< /Length %d >>\nstream\n%s\nendstream" % (len(text), text))
    body = b"%PDF-1.4\n"
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_number, content in enumerate(objects, 1):
        xref += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_number, content)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\n" % (len(objects) + 1)
    return body + xref + trailer + b"startxref\n%d\n" % len(body) + b"%%EOF\n"


def test_reads_one_row_per_page_and_skips_corrupt_pdfs(spark, tmp_path):
    (tmp_path / "good.pdf").write_bytes(document(PAGES))
    (tmp_path / "cut.pdf").write_bytes(document(PAGES)[:-4])
    pages_df = pdf.read_pdf_pages(spark, str(tmp_path), pdf.extract_text_plain)
    assert_same_rows(pages_df.drop("path"), enumerate(EXPECTED_TEXTS, 1))
    loaded_df = load_dataset(spark, str(tmp_path / "good.pdf"))
    assert_same_rows(loaded_df, zip(EXPECTED_TEXTS))


def test_unreadable_pdfs_return_error_messages(spark):
    compressed = document(PAGES).replace(b"/Length", b"/Filter /FlateDecode /Length")
    files_df = create_local_dataframe(
        spark, [(b"",), (b"%PDF-1.4",), (compressed,)], "content binary"
    )
    errors_df = files_df.select(
        pdf.extract_pages(F.col("content"), pdf.extract_text_plain)["error"]
    )
    assert [error for (error,) in errors_df.collect()] == [
        "not a PDF file",
        "the PDF file is cut off",
        "only plain PDF files can be read without pypdf",
    ]


def test_accepts_custom_extractor(spark, tmp_path):
    (tmp_path / "a.pdf").write_bytes(b"%PDF-\falpha\f\fgamma\f%%EOF")
    pages_df = pdf.read_pdf_pages(
        spark, str(tmp_path), lambda data: data.decode().split("\f")[1:-1]
    )
    assert_same_rows(pages_df.drop("path"), [(1, "alpha"), (2, ""), (3, "gamma")])


def test_fails_fast_when_no_extractor_is_available(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(ImportError, match="install pypdf"):
        pdf.read_pdf_pages(spark, "not-even-there.pdf")


def test_pypdf_extractor_matches_plain_extractor():
    pytest.importorskip("pypdf")
    assert [
        " ".join(text.split()) for text in pdf.extract_text_pypdf(document(PAGES))
    ] == EXPECTED_TEXTS
