"""Extract PDF text into DataFrames with one row per page."""

import importlib.util
import io
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PageExtractor = Callable[[bytes], list[str]]

_PLAIN_PDF_TOKEN_PATTERN = re.compile(
    rb"""
      \( (?P<text> (?: [^\\()]++ | \\. )*+ ) \) \s*+ Tj
    | (?P<page> \b stream \r? \n )
    | (?P<not_plain> / (?: Filter | Encrypt | ToUnicode ) \b | \] \s*+ TJ | > \s*+ Tj )
    """,
    re.DOTALL | re.VERBOSE,
)


def extract_text_plain(document: bytes) -> list[str]:
    """Extract text from an uncompressed PDF with one stream of Latin-1 text lines per page.

    Raises ``ValueError`` if the PDF is compressed, encrypted or encodes its text another way.
    """
    pages: list[list[bytes]] = []
    for token in _PLAIN_PDF_TOKEN_PATTERN.finditer(document):
        if token["not_plain"]:
            raise ValueError("only plain PDF files can be read without pypdf")
        if token["page"]:
            pages.append([])
        elif pages:
            pages[-1].append(re.sub(rb"\\([\\()])", rb"\1", token["text"]))
    return [b"\n".join(lines).decode("latin-1") for lines in pages]


def extract_text_pypdf(document: bytes) -> list[str]:
    """Extract the text of each page using the optional ``pypdf`` package."""
    from pypdf import PdfReader

    return [page.extract_text() or "" for page in PdfReader(io.BytesIO(document)).pages]


def extract_text_with_fallback(document: bytes) -> list[str]:
    """Extract text with ``pypdf`` if it is installed, otherwise with ``extract_text_plain``."""
    has_pypdf = importlib.util.find_spec("pypdf") is not None
    return extract_text_pypdf(document) if has_pypdf else extract_text_plain(document)


def require_extractor(extract: PageExtractor | None) -> PageExtractor:
    """Return ``extract`` or the ``pypdf`` extractor, failing fast on the driver without either."""
    if extract is not None:
        return extract
    if importlib.util.find_spec("pypdf") is None:
        raise ImportError(
            "No PDF page extractor: install pypdf, or pass one as extract=."
        )
    return extract_text_pypdf


def validate_and_extract_text(document: bytes, extract: PageExtractor) -> list[str]:
    """Return the text of each page. Raises ``ValueError`` if the file is truncated or not a PDF."""
    if not document.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    if not document.rstrip().endswith(b"%%EOF"):
        raise ValueError("the PDF file is cut off")
    return list(extract(document))


def extract_pages(content: Column, extract: PageExtractor | None = None) -> Column:
    """Extract text into a struct of ``pages`` and ``error``. Corrupt files never fail the job."""
    extract = require_extractor(extract)

    def try_extract(document: bytes) -> tuple[list[str] | None, str | None]:
        try:
            return validate_and_extract_text(bytes(document), extract), None
        except Exception as error:
            return None, str(error) or type(error).__name__

    @F.pandas_udf("pages array<string>, error string")
    def extract_pages_udf(documents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(try_extract, documents), columns=["pages", "error"])

    return extract_pages_udf(content)


def explode_pages(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``pages`` into rows with ``keep_columns``, ``page`` and ``pdf_content``.

    Page numbers start at 1. Whitespace is normalized, and blank pages become empty strings.
    """
    pages = documents.select(
        *keep_columns, F.posexplode("pages").alias("position", "text")
    )
    return pages.select(
        *keep_columns,
        (F.col("position") + 1).alias("page"),
        normalize_whitespace(F.col("text")).alias("pdf_content"),
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)\s+", " "))


def read_pdf_pages(
    spark: SparkSession, path: str, extract: PageExtractor | None = None
) -> DataFrame:
    """Read a PDF file, directory or glob pattern as ``path``, ``page`` and ``pdf_content``.

    ``extract`` runs on the executors and converts a document's bytes to per-page text. Unreadable
    files yield no rows; use ``extract_pages`` to get their errors.
    """
    document = extract_pages(F.col("content"), extract)
    files = spark.read.format("binaryFile").load(path)
    return explode_pages(files.select("path", document["pages"].alias("pages")), "path")
