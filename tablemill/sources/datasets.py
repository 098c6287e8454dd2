"""Load and save datasets in any supported format, inferred from the path's last extension."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablemill.errors import UnsupportedFormatError
from tablemill.sources.delimited import read_csv, read_tsv
from tablemill.sources.json_files import read_json
from tablemill.sources.pdf import (
    PageExtractor,
    extract_text_with_fallback,
    read_pdf_pages,
)
from tablemill.sources.sinks import write_csv, write_json_arrays


def _read_pdf_content(
    spark: SparkSession, path: str, extract: PageExtractor = extract_text_with_fallback
) -> DataFrame:
    return read_pdf_pages(spark, path, extract).select("pdf_content")


def _read_parquet(spark: SparkSession, path: str, **options) -> DataFrame:
    return spark.read.options(**options).parquet(path)


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


READERS = {
    "csv": read_csv,
    "txt": read_tsv,
    "json": read_json,
    "pdf": _read_pdf_content,
    "parquet": _read_parquet,
}
WRITERS = {
    "csv": write_csv,
    "txt": partial(write_csv, sep="\t"),
    "json": write_json_arrays,
    "parquet": _write_parquet,
}


def load_dataset(
    spark: SparkSession, path: str, format: str | None = None, **options
) -> DataFrame:
    """Load a file or directory, passing ``options`` to the format's reader.

    ``txt`` files are read as tab-separated. PDFs yield one ``pdf_content`` row per page.

    Raises:
        UnsupportedFormatError: If ``format`` (by default, the path's extension) is not supported.
    """
    return READERS[_resolve_format(path, format, READERS)](spark, path, **options)


def save_dataset(df: DataFrame, path: str, format: str | None = None) -> None:
    """Write a DataFrame to a new directory that ``load_dataset`` can read from the same path."""
    WRITERS[_resolve_format(path, format, WRITERS)](df, path)


def _resolve_format(path: str, format: str | None, supported: Collection[str]) -> str:
    name = path.rstrip("/").rpartition("/")[2]
    file_format = (format or name.rpartition(".")[2]).lower()
    if file_format not in supported:
        raise UnsupportedFormatError(
            f"{name!r} has the format {file_format!r}; use {', '.join(supported)}."
        )
    return file_format
