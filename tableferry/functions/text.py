"""String parsing and formatting. Parsers return null where Spark's casts would guess or fail."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import date_format, regexp_replace, translate, trim, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

_INTEGER = r"[+-]?[0-9]{1,18}"
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COMPACT_DATE = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Format an atomic value as a string that casts back losslessly in any session time zone."""
    if isinstance(data_type, TimestampType):
        return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    return value.cast("string")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, for years 0001 to 9999."""
    return when(full_match(text, _ISO_DATE), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` or ``yyyyMMdd`` format."""
    return parse_iso_date(regexp_replace(text, _COMPACT_DATE, "$1-$2-$3"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, ignoring leading and trailing spaces.

    Integers and decimals must use ASCII digits with an optional sign: no exponents, units or
    grouping separators. Decimals are rounded to the type's scale, with ties away from zero, and
    must then fit its precision. For string types, the input is returned unchanged.
    """
    if isinstance(data_type, StringType):
        return text
    text = trim(text)
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, IntegralType):
        return when(full_match(text, _INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return when(full_match(text, _DECIMAL), text.try_cast(data_type))
    return text.try_cast(data_type)
