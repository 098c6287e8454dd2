"""Expressions for detecting missing and non-finite values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tablemill.functions.columns import (
    as_double_sql,
    quote_identifier,
    string_literal_sql,
)


def is_present_sql(field: StructField) -> str:
    """Check that a value is not null or NaN. Nested nulls, empty strings and infinities pass."""
    value = quote_identifier(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"({value} IS NOT NULL AND NOT isnan({value}))"
    return f"({value} IS NOT NULL)"


def is_finite_sql(expr: str) -> str:
    """Check that a double is finite. NaN is excluded because Spark orders it above infinity."""
    return f"(abs({expr}) < CAST('Infinity' AS DOUBLE))"


def finite_or_null_sql(expr: str) -> str:
    """Replace non-finite doubles with null so aggregates skip them."""
    return f"IF({is_finite_sql(expr)}, {expr}, NULL)"


def is_complete(fields: Iterable[StructField]) -> Column:
    """Check that none of the given fields in a row is null or NaN."""
    return _all_of(map(is_present_sql, fields))


def all_finite(names: Iterable[str]) -> Column:
    """Check that all the named numeric columns in a row are finite."""
    return _all_of(is_finite_sql(as_double_sql(name)) for name in names)


def missing_column_names(fields: Iterable[StructField]) -> Column:
    """Return an array with one entry per field: its name if the value is null or NaN, else null."""
    names = (
        f"IF({is_present_sql(field)}, NULL, {string_literal_sql(field.name)})"
        for field in fields
    )
    return F.expr(f"array({', '.join(names)})")


def _all_of(conditions: Iterable[str]) -> Column:
    return F.expr(" AND ".join(conditions) or "TRUE")
