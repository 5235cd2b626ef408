"""Apply a caller-declared schema to any source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructField

from tableferry.frames import Schema, to_struct_type
from tableferry.functions.text import parse_as
from tableferry.names import column, resolve_columns


def apply_schema(
    df: DataFrame, schema: Schema | None = None, *, misfit_column: str | None = None
) -> DataFrame:
    """Select the declared columns and cast them to the declared types.

    Without a schema, the source is returned unchanged. A declared column missing from the source
    raises an error. A value that cannot be cast, such as a fraction in an integer column, becomes
    null and never fails the read. Strings are parsed with the strict rules of
    :func:`~tableferry.functions.text.parse_as`.

    Args:
        misfit_column: name of an added column that counts the failed casts in each row.
    """
    if schema is None:
        return df
    target_schema = to_struct_type(schema)
    source_columns = resolve_columns(target_schema.names, df.columns, "the source")
    cast_columns = [
        _cast_to_declared_type(df.schema[name], field)
        for name, field in zip(source_columns, target_schema)
    ]
    if misfit_column is None:
        return df.select(*cast_columns)
    typed_df = df.select(
        *cast_columns, count_non_null_columns(source_columns).alias(misfit_column)
    )
    return typed_df.withColumn(
        misfit_column,
        column(misfit_column) - count_non_null_columns(target_schema.names),
    )


def _cast_to_declared_type(
    source_field: StructField, target_field: StructField
) -> Column:
    value = column(source_field.name)
    if isinstance(source_field.dataType, StringType):
        return parse_as(value, target_field.dataType).alias(target_field.name)
    converted = value.try_cast(target_field.dataType)
    is_integral = isinstance(target_field.dataType, IntegralType)
    if is_integral and isinstance(source_field.dataType, FractionalType):
        converted = when(value % 1 == 0, converted)
    return converted.alias(target_field.name)


def count_non_null_columns(column_names: list[str]) -> Column:
    """Count how many of the given columns are non-null in each row."""
    return sum((column(name).isNotNull().cast("int") for name in column_names), lit(0))
