"""Strictly parse the top-level entries of JSON objects, preserving value types and exact text.

Parsing uses ``from_json``, which on its own would lose whether a value was quoted, convert decimals
through floating point and ignore trailing content. To prevent this, a single regex first tags
strings and numbers with a type marker, and a sentinel that the payload cannot forge is appended.

Payload size is unrestricted. Two parser limits are not configurable: key length and the nesting
depth of a returned value. Long payloads that fail to parse therefore go through a fallback, which
rewrites keys as values and, after validation, strips the contents of nested values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    least,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import SchemaMismatch
from tableferry.functions.arrays import let
from tableferry.functions.text import full_match, parse_iso_date

_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# The string "a" becomes "|a" and the number 1.50 becomes "1.50|". A number before a colon is not
# tagged, and an unterminated string consumes the remaining input, so invalid JSON stays invalid.
_TYPE_MARKER = "|"
_STRING_OR_NUMBER = rf'(?s)"((?:[^"\\]++|\\.)*+)"?|({_NUMBER})(?!\s*+:)'
_MARKER_REPLACEMENT = f'"$2{_TYPE_MARKER}$1"'

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# The entry "a": 1 becomes "key": "a", "value": 1.
_NEXT_KEY = rf'(?s)\G((?:[^"]++|{_STRING}(?!\s*+:))*+)({_STRING})'
_KEY_AS_VALUE = '$1"key":$2,"value"'
_BRACKET_OR_CONTENT = rf'(?s)[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'
# Shorter payloads cannot reach a nesting depth of 1,000.
_SAFE_LENGTH = 2_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}

# Smaller magnitudes round to zero even at the maximum decimal scale, regardless of the exponent.
_DECIMAL_UNDERFLOW_THRESHOLD = 1e-39


def parse_entries(payload: Column) -> Column:
    """Return the object's entries in source order, or null if it is not a strict JSON object.

    Access the result by key with :func:`lookup_value`, or per entry with :func:`entry_key` and
    :func:`entry_value`.
    """
    tagged_json = regexp_replace(payload, _STRING_OR_NUMBER, _MARKER_REPLACEMENT)
    fallback = let(
        regexp_replace(tagged_json, _NEXT_KEY, _KEY_AS_VALUE), _parse_key_value_pairs
    )
    return coalesce(
        _entries(tagged_json), when(length(payload) > _SAFE_LENGTH, fallback)
    )


def _parse_strict(tagged_json: Column, item_type: str) -> Column:
    """Parse the object as a map or struct; null if it is malformed or has trailing content."""
    wrapped = concat(lit('{"items":['), tagged_json, lit(',{"end":""}]}'))

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinel = get(items, 1)["end"].isNotNull()
        return when(parsed["corrupt"].isNull() & has_sentinel, get(items, 0))

    return let(
        from_json(
            wrapped, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def _entries(tagged_json: Column) -> Column:
    return map_entries(_parse_strict(tagged_json, "map<string, string>"))


def _parse_key_value_pairs(keys_as_values: Column) -> Column:
    """Parse the entries of an object whose keys were rewritten as values."""

    def to_entries(values: Column) -> Column:
        keys = F.filter(values, lambda _, i: i % 2 == 0)
        return transform(
            keys,
            lambda key, i: struct(key.alias("key"), values[2 * i + 1].alias("value")),
        )

    # With no matching struct fields, the parser validates every value without returning any.
    is_valid = _parse_strict(keys_as_values, "struct<end: string>").isNotNull()
    return when(
        is_valid,
        let(_entries(_strip_nested_content(keys_as_values))["value"], to_entries),
    )


def _strip_nested_content(valid_json: Column) -> Column:
    """Replace nested objects and arrays with empty ones."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        is_top_level = least(depth, acc["depth"]) <= 1
        text = when(is_top_level, concat(acc["text"], token)).otherwise(acc["text"])
        return struct(depth.alias("depth"), text.alias("text"))

    tokens = regexp_extract_all(valid_json, lit(_BRACKET_OR_CONTENT), 0)
    return aggregate(tokens, expr("struct(0 AS depth, '' AS text)"), consume_token)[
        "text"
    ]


def entry_key(entry: Column) -> Column:
    """Return the key of an entry from :func:`parse_entries`."""
    return substr(entry["key"], lit(2))


def entry_value(entry: Column) -> Column:
    """Return an entry's tagged value, for :func:`infer_value_type` and :func:`cast_value`."""
    return entry["value"]


def lookup_value(entries: Column, key: str) -> Column:
    """Return the last value for an exact key; null if the key is missing or its value is null."""
    matches = F.filter(entries, lambda entry: entry["key"] == _TYPE_MARKER + key)
    return entry_value(try_element_at(matches, lit(-1)))


def infer_value_type(value: Column) -> Column:
    """Return ``string``, ``nested``, ``boolean``, ``bigint`` or ``double``; null for JSON null."""
    return (
        when(value.isNull(), lit(None))
        .when(value.startswith(_TYPE_MARKER), "string")
        .when(value.startswith("{") | value.startswith("["), "nested")
        .when(value.isin("true", "false"), "boolean")
        .when(cast_value(value, LongType()).isNotNull(), "bigint")
        .otherwise("double")
    )


def cast_value(value: Column, data_type: DataType) -> Column:
    """Cast a tagged value to an atomic type; null on a type mismatch or overflow.

    Numbers may be quoted. Decimals are rounded from the original digits, with ties away from zero.
    Dates must be ``yyyy-MM-dd`` strings and binary values must be Base64 strings.
    """
    string = when(value.startswith(_TYPE_MARKER), substr(value, lit(2)))
    scalar = coalesce(string, substring_index(value, _TYPE_MARKER, 1))
    match data_type:
        case StringType():
            return string
        case DateType():
            return parse_iso_date(string)
        case TimestampType() | TimestampNTZType():
            return string.try_cast(data_type)
        case BinaryType():
            return try_to_binary(string, lit("base64"))
        case BooleanType():
            return when(value.isin("true", "false"), value == "true")
        case IntegralType():
            return when(full_match(scalar, _INTEGER), scalar.try_cast(data_type))
        case DecimalType():
            digits = when(
                F.abs(scalar.try_cast("double")) < _DECIMAL_UNDERFLOW_THRESHOLD, "0"
            ).otherwise(scalar)
            return when(full_match(scalar, _NUMBER), digits.try_cast(data_type))
        case FractionalType():
            return when(full_match(scalar, _NUMBER), scalar.try_cast(data_type))
    raise SchemaMismatch(f"a record value cannot be read as {data_type.simpleString()}")
