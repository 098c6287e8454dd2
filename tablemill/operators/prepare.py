"""Prepare model inputs: validate columns, filter rows, assemble features and encode items."""

from collections.abc import Collection, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tablemill.errors import InvalidColumnsError
from tablemill.functions.columns import (
    column,
    double_array,
    quote_identifier,
    string_literal_sql,
)
from tablemill.functions.missing import all_finite, is_complete
from tablemill.functions.text_types import NUMERIC_TYPES


def numeric_column_names(schema: StructType, any_number: bool = False) -> list[str]:
    """List the int, bigint, float and double columns, or all numeric ones with ``any_number``."""
    if any_number:
        return [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
    return [
        field.name for field in schema if field.dataType.simpleString() in NUMERIC_TYPES
    ]


def select_numeric_columns(
    df: DataFrame, exclude: Collection[str] = (), any_number: bool = False
) -> DataFrame:
    """Select numeric columns in schema order, except those in ``exclude``, such as a target."""
    numeric_cols = numeric_column_names(df.schema, any_number)
    return df.select(*(column(name) for name in numeric_cols if name not in exclude))


def validate_columns(
    df: DataFrame, cols: Sequence[str], at_least: int = 1, numeric: bool = True
) -> None:
    """Raise ``InvalidColumnsError`` if ``cols`` has too few, unknown or duplicate columns.

    With ``numeric``, non-numeric columns are also rejected.
    """
    if len(cols) < at_least:
        raise InvalidColumnsError(
            f"Choose at least {at_least} column(s), not {len(cols)}."
        )
    numeric_cols = numeric_column_names(df.schema, any_number=True)
    for index, name in enumerate(cols):
        if name not in df.columns:
            raise InvalidColumnsError(f"There is no column {name!r}.")
        if name in cols[:index]:
            raise InvalidColumnsError(f"Column {name!r} is chosen twice.")
        if numeric and name not in numeric_cols:
            raise InvalidColumnsError(f"Column {name!r} is not numeric.")


def validate_regression_columns(
    df: DataFrame, target: str, features: Sequence[str]
) -> None:
    """Require a numeric target and at least one numeric feature, all distinct.

    Raises ``InvalidColumnsError`` otherwise.
    """
    validate_columns(df, features)
    validate_columns(df, [target])
    if target in features:
        raise InvalidColumnsError(
            f"The target {target!r} cannot be one of its own features."
        )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, checking only ``subset`` if it is given."""
    fields = (
        df.schema.fields if subset is None else [df.schema[name] for name in subset]
    )
    return df.filter(is_complete(fields))


def filter_usable_rows(
    df: DataFrame, numeric_cols: Sequence[str], subset: Sequence[str] | None = None
) -> DataFrame:
    """Keep the rows usable for fitting: complete rows whose ``numeric_cols`` are all finite."""
    return drop_incomplete(df, subset).filter(all_finite(numeric_cols))


def assemble_features(
    df: DataFrame,
    cols: Sequence[str],
    output_col: str = "features",
    as_vector: bool = True,
) -> DataFrame:
    """Assemble numeric columns, unscaled and in the order given, into an MLlib vector or array."""
    validate_columns(df, cols)
    values = double_array(cols)
    return df.withColumn(output_col, array_to_vector(values) if as_vector else values)


def item_tokens(cols: Sequence[str]) -> Column:
    """Build an array of one ``<column>-<value>`` token per column. Null values give null tokens."""
    tokens = (
        f"concat({string_literal_sql(name + '-')}, CAST({quote_identifier(name)} AS STRING))"
        for name in cols
    )
    return F.expr(f"array({', '.join(tokens)})")


def encode_items(
    df: DataFrame, cols: Sequence[str], output_col: str = "items"
) -> DataFrame:
    """Add each row's ``item_tokens``. Columns may be of any type; numeric values are not binned."""
    validate_columns(df, cols, numeric=False)
    return df.withColumn(output_col, item_tokens(cols))
