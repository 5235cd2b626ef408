"""Exact column statistics for choosing the target's data types and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    length,
    lit,
    map_entries,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
)

from tableferry.names import column


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in a single scan, returning one row per column.

    Reports ``null_count`` and ``distinct_count`` for every column, ``max_chars`` for strings,
    ``max_bytes`` for strings and binary, and ``whole_digits`` (digits before the decimal point,
    at least 1) for integers and decimals.
    """
    profiles = array(*map(_profile_column, df.schema))
    return df.agg(profiles.alias("columns")).select(inline("columns"))


def count_null_values(df: DataFrame) -> Column:
    """Build an aggregate that counts null values across all columns of ``df``."""
    return sum((count_if(column(name).isNull()) for name in df.columns), lit(0))


def max_integer_digits(value: Column) -> Column:
    """Build an aggregate for the maximum number of digits before the decimal point (at least 1)."""
    return greatest(
        _count_integer_digits(F.min(value)), _count_integer_digits(F.max(value))
    )


def _profile_column(field: StructField) -> Column:
    value = column(field.name)
    data_type = field.dataType
    max_chars = max_bytes = max_digits = lit(None)
    if isinstance(data_type, StringType):
        max_chars = F.max(length(value))
    if isinstance(data_type, (StringType, BinaryType)):
        max_bytes = F.max(octet_length(value))
    if isinstance(data_type, (IntegralType, DecimalType)):
        max_digits = max_integer_digits(value)
    if isinstance(data_type, MapType):
        value = sort_array(map_entries(value))
    return struct(
        lit(field.name).alias("column_name"),
        count_if(value.isNull()).alias("null_count"),
        count_distinct(value).alias("distinct_count"),
        max_chars.cast("int").alias("max_chars"),
        max_bytes.cast("int").alias("max_bytes"),
        max_digits.cast("int").alias("whole_digits"),
    )


def _count_integer_digits(value: Column) -> Column:
    """Count integer digits using a string cast, since ``abs`` overflows on the minimum bigint."""
    integer_part = when(value < 0, ceil(value)).otherwise(floor(value))
    return length(replace(integer_part.cast("string"), lit("-"), lit("")))
