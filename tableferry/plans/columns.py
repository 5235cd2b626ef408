"""Infer column definitions for a new database table from the data to be loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    format_string,
    inline,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, LongType, StringType, StructField

from tableferry.connections import Dialect
from tableferry.names import column
from tableferry.operators.profile import max_integer_digits

# Candidate VARCHAR lengths. All databases can index and compare text of up to 4000 bytes.
_TEXT_LENGTHS = (16, 64, 255, 1000, 4000)
# Headroom for growth: strings may double in length, and numbers may gain two digits.
_TEXT_GROWTH_FACTOR = 2
_HEADROOM_DIGITS = 2
_INT32_SAFE_DIGITS = 9


def propose_columns(df: DataFrame, dialects: Sequence[Dialect]) -> DataFrame:
    """Propose the narrowest types that leave headroom, in a single scan without shuffling rows.

    Returns ``db_type``, ``column_name``, ``column_type`` and ``nullable``. Tables auto-created by
    a load must accept any value, so they default to long text types that cannot be indexed.
    Columns with no non-null values fall back to those defaults here too.
    """
    stats = df.agg(
        *(_build_column_stats(field).alias(field.name) for field in df.schema)
    )
    proposals = (
        struct(
            lit(dialect.name).alias("db_type"),
            lit(field.name).alias("column_name"),
            _propose_column_type(
                dialect, field.dataType, column(field.name)["size"]
            ).alias("column_type"),
            column(field.name)["nullable"].alias("nullable"),
        )
        for dialect in dialects
        for field in df.schema
    )
    return stats.select(inline(array(*proposals)))


def _build_column_stats(field: StructField) -> Column:
    """Build aggregates for ``nullable`` and ``size`` (maximum string bytes or integer digits)."""
    value = column(field.name)
    size = lit(None).cast("int")
    if isinstance(field.dataType, StringType):
        size = F.max(octet_length(value))
    elif isinstance(field.dataType, (LongType, DecimalType)):
        size = max_integer_digits(value)
    nullable = coalesce(bool_or(value.isNull()), lit(True))
    return struct(size.alias("size"), nullable.alias("nullable"))


def _propose_column_type(dialect: Dialect, data_type: DataType, size: Column) -> Column:
    candidates = []
    match data_type:
        case StringType():
            type_name = dialect.type_name("varchar")
            candidates = [
                when(size * _TEXT_GROWTH_FACTOR <= n, f"{type_name}({n})")
                for n in _TEXT_LENGTHS
            ]
        case LongType():
            fits_int32 = size + _HEADROOM_DIGITS <= _INT32_SAFE_DIGITS
            candidates = [when(fits_int32, dialect.type_name("integer"))]
        case DecimalType(precision=precision, scale=scale):
            required_precision = size + _HEADROOM_DIGITS + scale
            decimal_type = format_string(
                f"{dialect.type_name('decimal')}(%d,{scale})", required_precision
            )
            candidates = [when(required_precision < precision, decimal_type)]
    return coalesce(*candidates, lit(dialect.column_type(data_type)))
