"""Helpers for column references and SQL literals that safely handle special characters."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Backtick-quote a top-level column name so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def string_literal_sql(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal_sql(number: float) -> str:
    """Return ``number`` as a SQL double literal that round-trips exactly."""
    return f"CAST('{float(number)!r}' AS DOUBLE)"


def as_double_sql(name: str) -> str:
    """Cast the named column to double."""
    return f"CAST({quote_identifier(name)} AS DOUBLE)"


def double_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles, in the given order."""
    return F.expr(f"array({', '.join(map(as_double_sql, names))})")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), body)[0]


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    existing_lower = {name.lower() for name in existing_names}
    while candidate.lower() in existing_lower:
        candidate += "_"
    return candidate
