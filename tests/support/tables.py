"""Helpers for loading test tables and comparing query results."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class DataSet:
    """A directory of Parquet tables, accessible from Spark queries, DuckDB and Python."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.duckdb = duckdb.connect()
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self.duckdb.read_parquet(str(files)).create_view(path.stem)

    def run(self, query) -> list[dict]:
        return records(query(self.spark, str(self.folder)))

    def records(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def complete(self, table: str, finite=()) -> pd.DataFrame:
        """Return rows with no null or NaN values and no infinities in the ``finite`` columns."""
        columns = self.duckdb.table(table).columns
        return complete_frame(self.records(table), columns, finite)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def complete_frame(rows: list[dict], columns, finite=()) -> pd.DataFrame:
    complete_rows = [
        row
        for row in rows
        if not any(map(is_missing, row.values()))
        and all(math.isfinite(row[c]) for c in finite)
    ]
    return pd.DataFrame(complete_rows, columns=list(columns))


def to_matrix(df: pd.DataFrame, columns) -> np.ndarray:
    return df[list(columns)].to_numpy(float)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing columns by position and floats with tolerance."""
    if isinstance(actual, DataFrame):
        actual = records(actual)
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(_normalize_value, value))
    return value.item() if isinstance(value, np.generic) else value


def _sort_key(value):
    """Build a sort key that compares floats last so rounding errors do not affect row order."""
    leaves = list(_flatten(value))
    non_floats = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return (
        non_floats,
        [f"{leaf + 0.0:.7g}" for leaf in leaves if isinstance(leaf, float)],
        repr(value),
    )


def _flatten(value):
    if isinstance(value, tuple):
        for element in value:
            yield from _flatten(element)
    else:
        yield value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float, Decimal)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
