"""Pure-Python reference implementation of the JSON record rules, used to verify Spark results."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, DecimalException

_INTEGER_PATTERN = r"-?(0|[1-9][0-9]*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"


class NumberLiteral(str):
    """The original text of an unquoted JSON number."""


def _reject_constant(constant):
    raise ValueError(constant)


def strict_object(payload):
    try:
        value = json.loads(
            payload,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _parse_bigint(value):
    is_integer = isinstance(value, str) and re.fullmatch(_INTEGER_PATTERN, value)
    in_range = is_integer and -(2**63) <= int(value) < 2**63
    return int(value) if in_range else None


def _parse_amount(value):
    if not isinstance(value, str) or not re.fullmatch(_NUMBER_PATTERN, value):
        return None
    try:
        amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except DecimalException:
        return None
    return amount if abs(amount) < 10**16 else None


def _parse_date(value):
    try:
        return date.fromisoformat(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)[0])
    except (TypeError, ValueError):
        return None


def expected_sales_row(record):
    channel = record.get("channel")
    return (
        _parse_date(record.get("cdate")),
        _parse_bigint(record.get("store_id")),
        _parse_bigint(record.get("item_id")),
        _parse_amount(record.get("hs_wq_amt")),
        channel if type(channel) is str else None,
    )


def expected_quarantine_reason(payload):
    record = strict_object(payload)
    if record is None:
        return "unreadable"
    required_keys = ("cdate", "store_id", "item_id", "hs_wq_amt")
    return next(
        (f"missing_{key}" for key in required_keys if record.get(key) is None), None
    )


def expected_inferred_columns(rows):
    """Yield each JSON key's type and statistics from (record ID, received time, payload) rows."""
    occurrences_by_key = defaultdict(list)
    for _, received_at, payload in set(map(tuple, rows)):
        for key, value in (strict_object(payload) or {}).items():
            occurrences_by_key[key].append((received_at, value))
    for key, occurrences in occurrences_by_key.items():
        values = [value for _, value in occurrences if value is not None]
        first_seen = min(received_at for received_at, _ in occurrences)
        yield key, _infer_column_type(values), len(occurrences), len(occurrences) - len(
            values
        ), first_seen


def _infer_column_type(values):
    if not values:
        return "unknown"
    if any(isinstance(value, (list, dict)) for value in values):
        return "nested"
    if all(isinstance(value, bool) for value in values):
        return "boolean"
    if not all(isinstance(value, NumberLiteral) for value in values):
        return "string"
    return (
        "bigint"
        if all(_parse_bigint(value) is not None for value in values)
        else "double"
    )
