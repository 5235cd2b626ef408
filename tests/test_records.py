"""Tests for JSON record parsing. Payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tableferry.jobs.migrations import SALES_RECORD_SCHEMA
from tableferry.loads.routing import LoadCounts, load_records
from tableferry.sources.records import check_required_keys, infer_columns, parse_records
from tests import json_model
from tests.support import to_multiset

SCHEMA = "record_id bigint, received_at timestamp_ntz, payload string"
KEYS = [
    "cdate",
    "store_id",
    "item_id",
    "hs_wq_amt",
    "channel",
    "Store_ID",
    "a.b",
    "",
    "end",
    "|x",
]
KEYS += ["\\" + "u0063date", 'quo\\"te']
VALUES = r"""
    null true false 0 -0 7 -7 "7" "07" "+7" "7|" "|7" 1.0 1e2 1E+2 "1e2" 1.005 -1.005 "2.675"
    1.00499999999999999999999999999999999999999999
    1005e-3 0e999 1e-999999 1e400 9999999999999999.995
    9223372036854775807 9223372036854775808 -9223372036854775808 90071992547409.93 "true" "null" ""
    "2025-04-20" "2025-02-30" "20250420" "0000-01-01" "2025-04-20\n" "{" "[1]" "a\\" "é\t\"1\":"
    [] {} [1,{"k":1,"k":[2.5]}] {"cdate":"2025-04-20"}
""".split()
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"x"',
    "[]",
    "[{}]",
    "{",
    "{}}",
    "{} x",
    "{}{}",
    "{},{}",
    "{'a': 1}",
    "{a: 1}",
    "{1: 2}",
    '{"a": {12 : 2}}',
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": .5}',
    '{"a": +1}',
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 1,}',
    '{"a": "x\ny"}',
    r'{"a": "\x"}',
    r'{"a": "b\1}',
    '{"a": 1} // note',
    '{},{"end":null}]}',
    '{}],"items":[{}',
    '{}],"b":[2',
    '{"a": [1,,2], "b": 1}',
]


@pytest.fixture(scope="module")
def records():
    """Return records with random JSON objects, corrupted copies and known malformed payloads."""
    rng = random.Random(7)

    def generate_object():
        members = (
            f'"{rng.choice(KEYS)}" : {rng.choice(VALUES)}'
            for _ in range(rng.randrange(9))
        )
        return " {" + ",\n".join(members) + "}\r\n"

    def corrupt(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice(["", *'"\\{}[],:.-e0 |'])
            + text[pos + rng.randrange(3) :]
        )

    payloads = [generate_object() for _ in range(2000)]
    payloads += [corrupt(rng.choice(payloads)) for _ in range(4000)]
    payloads += [f'{{"only{n}": {value}}}' for n, value in enumerate(VALUES)]
    payloads += [*MALFORMED_PAYLOADS, '{"channel": "' + '\\"x' * 100_000 + '"}']
    rows = [
        (n, datetime(2025, 4, 1) + timedelta(minutes=n), p)
        for n, p in enumerate(payloads)
    ]
    return rows + rows[::50]


def test_parsed_values_match_reference_model(frame, records):
    parsed_df = parse_records(
        frame(SCHEMA, *records), SALES_RECORD_SCHEMA, keep=["payload"]
    )
    objects = [
        (payload, json_model.strict_object(payload)) for _, _, payload in records
    ]
    expected = to_multiset(
        (p, *json_model.expected_sales_row(obj or {}), obj is None)
        for p, obj in objects
    )
    assert to_multiset(parsed_df) == expected


def test_quarantine_reason_reports_first_missing_key(frame, records):
    checked_df = check_required_keys(frame(SCHEMA, *records), KEYS[:4])
    assert to_multiset(checked_df) == to_multiset(
        (*row, json_model.expected_quarantine_reason(row[2])) for row in records
    )


def test_inferred_columns_match_reference_model(frame, records):
    inferred_df = infer_columns(
        frame(SCHEMA, *records), record_id="record_id", received="received_at"
    )
    assert to_multiset(inferred_df) == to_multiset(
        json_model.expected_inferred_columns(records)
    )


def test_parses_deeply_nested_and_very_long_payloads(frame):
    nested = '[{"a": ' * 3_000 + '"]}"' + "}]" * 3_000
    key = 'k\\"' * 30_000
    valid = [
        f'"x": {nested}',
        f'"x": "{"s" * 21_000_000}"',
        f'"{key}" : {{"{key}": 1}}',
    ]
    malformed = [
        f'"x": {nested[1:]}',
        f'"x": {nested.replace(":", ",", 2_000)}',
        f'"{key}": 01',
    ]
    payloads = [
        f'{{"item_id": 1, {member}, "item_id": 3}}' for member in valid + malformed
    ]
    records_df = frame(
        SCHEMA, *((n, datetime.min, text) for n, text in enumerate(payloads))
    )
    parsed_df = parse_records(records_df, "item_id int", keep=["record_id"])
    assert to_multiset(parsed_df) == to_multiset(
        (n, 3 if n < 3 else None, n >= 3) for n in range(6)
    )
    inferred_df = infer_columns(
        records_df, record_id="record_id", received="received_at"
    )
    assert to_multiset(
        inferred_df.select("key_name", "column_type", "present")
    ) == to_multiset(
        [("item_id", "bigint", 3), ("x", "nested", 2), ('k"' * 30_000, "nested", 1)]
    )


def test_fallback_parsing_matches_reference_model(frame, records):
    long_key = '{"' + "k" * 50_001 + '": 0,'
    payloads = [text.replace("{", long_key, 1) for *_, text in records[::20] if text]
    parsed_df = parse_records(
        frame("payload string", *zip(payloads)), SALES_RECORD_SCHEMA
    )
    objects = map(json_model.strict_object, payloads)
    assert to_multiset(parsed_df) == to_multiset(
        (*json_model.expected_sales_row(obj or {}), obj is None) for obj in objects
    )


def test_malformed_payloads_are_quarantined(catalog, frame):
    df = frame(
        "id int, payload string", (1, '{"a.b": 5}'), (2, "{}"), (3, "{"), (4, None)
    )
    target = catalog.table("target")
    quarantine = catalog.table("aside")
    assert load_records(df, "`a.b` int", target, quarantine, keep=["id"]) == LoadCounts(
        2, 2
    )
    assert to_multiset(target.read()) == to_multiset([(1, 5), (2, None)])
    assert to_multiset(quarantine.read()) == to_multiset([(3, "{"), (4, None)])
