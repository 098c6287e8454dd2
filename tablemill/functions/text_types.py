"""Strict type inference and parsing for text fields.

Spark's casts and CSV schema inference are lenient: they accept ``1d`` as a number and ``2025-01``
as a date. Uploaded files use the strict patterns below instead, both to infer a column's type and
to validate its values on load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablemill.functions.columns import string_literal_sql
from tablemill.functions.missing import finite_or_null_sql

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
FLOAT_PATTERN = DECIMAL_PATTERN + "|NaN"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
BOOLEAN_PATTERN = "true|false"

# Candidate types for inference, in order of precedence. The fallback is string.
INFERRED_TYPES = ("int", "bigint", "decimal", "double", "date", "timestamp", "boolean")

# Types that models treat as numeric by default. Integers wider than bigint are usually ids.
NUMERIC_TYPES = ("int", "bigint", "float", "double")

# Options for Spark's CSV and JSON writers, whose default formats truncate to milliseconds.
LOSSLESS_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (DecimalType, DECIMAL_PATTERN),
    (FractionalType, FLOAT_PATTERN),
    (DateType, DATE_PATTERN),
    ((TimestampType, TimestampNTZType), TIMESTAMP_PATTERN),
    (BooleanType, BOOLEAN_PATTERN),
)


def parse_text_sql(text: str, data_type: DataType) -> str:
    """Parse text as ``data_type``, returning null if it is invalid. Timestamps are read as UTC."""
    if isinstance(data_type, StringType):
        return text
    for types, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, types):
            source = (
                f"concat({text}, 'Z')" if isinstance(data_type, TimestampType) else text
            )
            value = f"try_cast({source} AS {data_type.simpleString()})"
            return f"IF({_full_match_sql(text, pattern)}, {value}, NULL)"
    raise ValueError(
        f"A text field cannot hold a value of type {data_type.simpleString()}."
    )


def parse_number_sql(text: str) -> str:
    """Parse decimal text as a finite double, ignoring surrounding spaces, or return null."""
    number = finite_or_null_sql(f"try_cast({text} AS DOUBLE)")
    may_be_number = f"{text} > '' AND {text} < ':'"
    return f"IF({may_be_number} AND {_full_match_sql(text, f' *+{DECIMAL_PATTERN} *+')}, {number}, NULL)"


def infer_column_type(text: str) -> Column:
    """Build an aggregate that returns the first type name compatible with all non-null values.

    Each value is reduced to a bitmask of compatible types, so the aggregation buffer holds two
    integers regardless of row count.
    """
    common_mask = f"bit_and({_compatible_types_mask_sql(text)})"
    precision = f"max(IF(octet_length({text}) > 18, {_digit_count_sql(text)}, 0))"
    type_exprs = {name: string_literal_sql(name) for name in INFERRED_TYPES}
    type_exprs["decimal"] = f"concat('decimal(', {precision}, ',0)')"
    cases = " ".join(
        f"WHEN {common_mask} & {_type_bitmask(name)} > 0 THEN {type_exprs[name]}"
        for name in type_exprs
    )
    return F.expr(f"CASE {cases} ELSE 'string' END")


def _compatible_types_mask_sql(text: str) -> str:
    """Return a bitmask of compatible types. Cheap character and length checks limit regex work."""

    def mask_if_parses(data_type: DataType, name: str) -> str:
        return (
            f"IF({parse_text_sql(text, data_type)} IS NULL, 0, {_type_bitmask(name)})"
        )

    int_value = f"try_cast({text} AS DECIMAL(38, 0))"
    numeric_mask = _type_bitmask("int", "bigint", "decimal", "double")
    return f"""CASE
        WHEN {text} IS NULL THEN NULL
        WHEN {text} >= ':' THEN CASE
            WHEN {text} IN ('true', 'false') THEN {_type_bitmask("boolean")}
            WHEN {text} = 'NaN' THEN {_type_bitmask("double")}
            ELSE 0 END
        WHEN substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-' THEN IF(
            octet_length({text}) = 10,
            {mask_if_parses(DateType(), "date")},
            {mask_if_parses(TimestampNTZType(), "timestamp")})
        WHEN contains({text}, '.') OR NOT {_full_match_sql(text, INTEGER_PATTERN)}
            THEN IF({_full_match_sql(text, DECIMAL_PATTERN)}, {_type_bitmask("double")}, 0)
        WHEN octet_length({text}) < 10 THEN {numeric_mask}
        WHEN {_digit_count_sql(text)} > 38 THEN {_type_bitmask("double")}
        WHEN {int_value} < {2**31} AND {int_value} >= {-(2**31)} THEN {numeric_mask}
        WHEN octet_length({text}) < 19 OR ({int_value} < {2**63} AND {int_value} >= {-(2**63)})
            THEN {_type_bitmask("bigint", "decimal", "double")}
        ELSE {_type_bitmask("decimal", "double")} END"""


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << INFERRED_TYPES.index(name) for name in type_names)


def _digit_count_sql(text: str) -> str:
    return f"octet_length(TRIM(LEADING '+-0' FROM {text}))"


def _full_match_sql(text: str, pattern: str) -> str:
    anchored_pattern = "^(?:" + pattern + r")\z"
    return f"{text} RLIKE {string_literal_sql(anchored_pattern)}"
