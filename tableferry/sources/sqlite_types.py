"""Type mapping between Spark and SQLite, which has only five storage classes.

Booleans are stored as 0 and 1; dates, timestamps and decimals as text, which preserves precision.
These columns are declared with both storage class and Spark type, e.g. ``TEXT DECIMAL(18,2)``: the
first word sets SQLite's type affinity, and the second restores the Spark type on read.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
)

from tableferry.functions.text import to_lossless_string
from tableferry.names import column

# SQLite storage classes, ordered from narrowest to widest, mapped to their Spark types.
STORAGE_CLASSES = {
    "null": StringType(),
    "integer": LongType(),
    "real": DoubleType(),
    "text": StringType(),
    "blob": BinaryType(),
}

_RESTORABLE_TYPES_PATTERN = r"boolean|tinyint|smallint|int|float|date|timestamp|timestamp_ntz|decimal\(\d+,\d+\)"
_DECLARATION_PATTERN = re.compile(
    rf"(integer|real|text|blob)(?: ({_RESTORABLE_TYPES_PATTERN}))?"
)


def to_sqlite_type(data_type: DataType) -> str:
    """Return the SQLite column type declaration for ``data_type``."""
    storage_class = _get_storage_class(data_type)
    spark_type = data_type.simpleString()
    return (
        f"{storage_class} {spark_type}"
        if re.fullmatch(_RESTORABLE_TYPES_PATTERN, spark_type)
        else storage_class
    ).upper()


def stored_value(field: StructField) -> Column:
    """Convert a column to its SQLite storage representation."""
    value = column(field.name)
    storage_class = _get_storage_class(field.dataType)
    if storage_class == "text":
        return to_lossless_string(value, field.dataType).alias(field.name)
    return value.cast(STORAGE_CLASSES[storage_class]).alias(field.name)


def resolve_read_types(
    declarations: Collection[str], storage_classes: Collection[str]
) -> tuple[str, str]:
    """Return the storage class to fetch a column as, and its target Spark type.

    Takes the column's declared types and widest storage classes across all files. SQLite does not
    enforce declared types, so a declaration is used only if all files agree and the values match.
    """
    widest_class = max(storage_classes, key=list(STORAGE_CLASSES).index)
    declared_type, *other_types = {declaration.lower() for declaration in declarations}
    type_match = None if other_types else _DECLARATION_PATTERN.fullmatch(declared_type)
    if type_match and widest_class in ("null", type_match[1]):
        return (
            type_match[1],
            type_match[2] or STORAGE_CLASSES[type_match[1]].simpleString(),
        )
    return (
        widest_class.replace("null", "text"),
        STORAGE_CLASSES[widest_class].simpleString(),
    )


def _get_storage_class(data_type: DataType) -> str:
    match data_type:
        case IntegralType() | BooleanType():
            return "integer"
        case FloatType() | DoubleType():
            return "real"
        case BinaryType():
            return "blob"
    return "text"
