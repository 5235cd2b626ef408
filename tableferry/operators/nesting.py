"""Validate and flatten nested columns for targets that support only flat types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode_outer
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tableferry.errors import SchemaMismatch
from tableferry.names import column, require_distinct_columns

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def require_flat_schema(schema: StructType, target: str) -> None:
    """Raise ``SchemaMismatch`` listing all nested columns, if the schema has any."""
    nested_fields = [
        f.simpleString() for f in schema if isinstance(f.dataType, _NESTED_TYPES)
    ]
    if nested_fields:
        raise SchemaMismatch(
            f"{target} takes only flat types, not {', '.join(nested_fields)}"
        )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten structs at any depth into one ``<struct>_<field>`` column per field."""
    while any(isinstance(field.dataType, StructType) for field in df.schema):
        columns = []
        for field in df.schema:
            value = column(field.name)
            if isinstance(field.dataType, StructType):
                columns += [
                    value[n].alias(f"{field.name}_{n}") for n in field.dataType.names
                ]
            else:
                columns.append(value)
        df = df.select(*columns)
        require_distinct_columns(df.columns)
    return df


def unnest_array(
    df: DataFrame, array_col: str, *, position: str, element: str
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    A null or empty array produces one row with position 0 and a null element.
    """
    exploded = df.select(
        "*", posexplode_outer(column(array_col)).alias(position, element)
    )
    return exploded.withColumn(position, coalesce(column(position) + 1, lit(0))).drop(
        array_col
    )
