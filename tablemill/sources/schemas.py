"""Reconcile inferred schemas with the schemas that downstream consumers expect."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablemill.functions.columns import column, make_unique_name

logger = logging.getLogger(__name__)

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def override_types_by_name(inferred: StructType, expected: Schema | None) -> StructType:
    """Override inferred types with the expected types, matching columns by name.

    A single malformed value or a batch with a missing column would otherwise change the schema for
    downstream consumers. Schema drift is logged; new columns keep their inferred types.
    """
    types = {field.name: field.dataType for field in inferred}
    for field in to_struct_type(expected) if expected else ():
        inferred_type = (
            types[field.name].simpleString() if field.name in types else "absent"
        )
        expected_type = field.dataType.simpleString()
        if inferred_type != expected_type:
            logger.warning(
                "Column %r is %s in the files; loading %s.",
                field.name,
                inferred_type,
                expected_type,
            )
            types[field.name] = field.dataType
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def override_types_by_position(
    inferred: StructType, expected: Schema | None
) -> StructType:
    """Rename the leading columns to the expected names, then apply ``override_types_by_name``."""
    names = to_struct_type(expected).names if expected else []
    fields = []
    for position, field in enumerate(inferred):
        name = (
            names[position]
            if position < len(names)
            else make_unique_name(field.name, names)
        )
        if name != field.name:
            logger.warning("Column %r is called %r in the files.", name, field.name)
        fields.append(StructField(name, field.dataType))
    return override_types_by_name(StructType(fields), expected)


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns by name. Missing columns and failed casts are null."""

    def cast_field(field: StructField) -> Column:
        value = column(field.name) if field.name in df.columns else F.lit(None)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, to_struct_type(schema)))
