"""Small synthetic retail tables with many nulls, duplicates and boundary values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tableferry.jobs.tables import TABLE_SCHEMAS, table_path

_TICK = timedelta(microseconds=1)
_DAYS = [date(1970, 1, 1), *(date(2025, 3, d) for d in (7, 8, 9, 14, 15, 18, 31))]
_DAYS += [*(date(2025, 4, d) for d in (1, 20, 20, 20, 29, 30)), date(2025, 5, 1)]
_BOUNDARY_TIMESTAMPS = [
    datetime(2023, 1, 1),
    *(datetime(2025, 4, day) for day in (20, 21, 22, 24)),
]
_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    *(ts + n * _TICK for ts in _BOUNDARY_TIMESTAMPS for n in (-1, 0, 1)),
]
_DAYS += [date.min, date.max]
_TIMESTAMPS += [datetime.min, datetime(1970, 1, 1) - _TICK, datetime.max]
_ORDER_IDS = [-(2**63), -1001, -1, *range(0, 4000, 100), 2**63 - 1]
_AMOUNTS = ["0", "0.01", "-5.50", "9999999999.99", "-1e10", "9999999999999999.99"]
_DECIMAL_AMOUNTS = [None, *map(Decimal, _AMOUNTS)]
_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "paid",
    "Paid ",
    'a,"b"\t\r\n',
    "é" * 2000,
    "é" * 2001,
]
_DIRTY_NUMERIC_STRINGS = [None, "", " 12 ", "+007", "1.0005", "-2.345", "1e3", "１２"]
_DIRTY_NUMERIC_STRINGS += ["20250420", "2025-02-30", "9" * 19]
_RECORD = '{"cdate": "2025-04-20", "store_id": 1, "item_id": "2", "hs_wq_amt": 3.005}'
_DB_TYPES = ["MySQL", "oracle", "postgresql", "mssql", "Hive", "sqlite", "warehouse"]
_DAY_TOKENS = ["20250420", "2025-04-20", "2025-0420", "20250431", "20250101"]
_HALF_HOURS = [datetime(2025, 3, 9, 1) + timedelta(minutes=30 * n) for n in range(9)]
_SUCCESS_MESSAGES = [f"sucess {n}" for n in (0, 5, 10, 21)]
_PIECES = [None, "", *"abcdef"]
_TABLE_NAMES = [None, "", *(f"t{n}" for n in range(12))]
_CONNECTIONS = [f"c{n}" for n in range(30)]


def _to_day_token(day: date | None) -> str | None:
    return day and str(day).replace("-", "")


_VALUES_BY_COLUMN = {
    "line_id": range(60),
    "order_id": [None, 7, *_ORDER_IDS, *[100] * 20],
    "parent_order_id": [None, 7, *_ORDER_IDS],
    "store_id": [None, 1, 1, 1, 2, 3, 4, 99],
    "item_id": [None, 1, 2, 3, 99],
    "cdate": [None, *_DAYS],
    "p": [None, "20250230", "2025-03-10", "other", *map(_to_day_token, _DAYS)],
    "qty": [None, Decimal("1.001"), Decimal("-999999999.999")],
    "weight_kg": [None, 0.1, 0.0, float("nan"), float("inf")],
    "is_paid": [None, True, False],
    "receipt_sig": [None, b"", b"\0\n"],
    "op": [*"IIUUUUDDHd"],
    "payload": [None, "{", "{}", _RECORD],
    "db_file": ["a.db", "a.db", "_b c+%.db", "d/é.db", "e-wal", "é" * 100],
    "barcodes": [None, [], [None], ["1", "1", None]],
    "pack": [None, {"unit": None, "per_case": None}, {"unit": "kg", "per_case": 6}],
    "region_name": [None, "", " ", " East", "east", "ÉAST", "north/coast", "\tnorth"],
    "opened_on": [None],
    "db_type": [None, "", *_DB_TYPES, "x"],
    "conn_port": [None, 1],
    "source_tables": [
        None,
        [],
        [None],
        *([name] for name in _TABLE_NAMES),
        ["t1", "t1", "t2"],
    ],
    "target_table": _TABLE_NAMES,
    "job_id": [None, 99, *range(30), *[1] * 15],
    "partition_token": [None, "", "-", *_DAY_TOKENS],
    "executors": [None, 0, 4],
    "started_at": [ts + _TICK * (n % 3) for n, ts in enumerate(_HALF_HOURS)],
    "finished_at": [None, *_HALF_HOURS],
    "out_line": [None, "success 1\n", "Error", "error", "errors", *_SUCCESS_MESSAGES],
    **dict.fromkeys(
        ["etl_time", "changed_at", "arrived_at", "received_at"], _TIMESTAMPS
    ),
    **dict.fromkeys(["create_date", "update_time"], [None, None, *_TIMESTAMPS]),
    **dict.fromkeys(["hs_wq_amt", "total_amt", "list_price"], _DECIMAL_AMOUNTS),
    **dict.fromkeys(["source_db", "target_db"], [None, "", "unknown", *_CONNECTIONS]),
    **dict.fromkeys(["conn_server", "conn_httpport", "db_name", "source_sql"], _PIECES),
    **dict.fromkeys(["conn_username", "conn_password"], ["made-up"]),
}

# Key values for tables whose first column is the key. Duplicate rows share a key.
_KEYS_BY_TABLE = {
    "source_orders": _ORDER_IDS,
    "order_changes": range(-5, 145),
    "raw_records": range(12),
    "stock_counts": range(40),
    "item_dim": range(12),
    "store_dim": range(12),
    "conn_registry": _CONNECTIONS,
    "load_jobs": range(30),
    "load_runs": range(200),
}
_TABLES_WITH_DUPLICATES = (
    "order_item_daily",
    "wh_order_items",
    "replica_orders",
    "order_changes",
    "raw_records",
)


def write_edge_case_tables(output_dir: str, like: str, seed: int = 0) -> None:
    """Write all tables to ``output_dir``, using the table schemas in the ``like`` directory."""
    rng = random.Random(seed)
    schemas = {name: pq.read_schema(table_path(like, name)) for name in TABLE_SCHEMAS}

    def sample_value(table: str, column: str):
        is_dirty = table == "stock_counts" and column != "db_file"
        return rng.choice(
            _DIRTY_NUMERIC_STRINGS
            if is_dirty
            else _VALUES_BY_COLUMN.get(column, _TEXTS)
        )

    def make_row(table: str) -> dict:
        return {column: sample_value(table, column) for column in schemas[table].names}

    def maybe_corrupt(table: str, original: dict) -> dict:
        column = rng.choice(schemas[table].names[1:])
        return (
            original | {column: sample_value(table, column)}
            if rng.random() < 0.4
            else original
        )

    tables = {
        name: [make_row(name) | {schemas[name].names[0]: key} for key in keys]
        for name, keys in _KEYS_BY_TABLE.items()
    }
    lines = (make_row("order_item_daily") for _ in range(150))
    tables["order_item_daily"] = list(
        {(r["line_id"], r["etl_time"]): r for r in lines}.values()
    )
    tables["wh_order_items"] = [
        maybe_corrupt("wh_order_items", line | {"p": _to_day_token(line["cdate"])})
        for line in rng.choices(tables["order_item_daily"], k=120)
    ] + [make_row("wh_order_items") for _ in range(30)]
    tables["replica_orders"] = [
        maybe_corrupt("replica_orders", order)
        for order in rng.choices(tables["source_orders"], k=45)
    ] + [make_row("replica_orders") | {"order_id": 8}]

    for name, rows in tables.items():
        rows = rows + rows[::5] if name in _TABLES_WITH_DUPLICATES else rows
        shuffled = pa.Table.from_pylist(rng.sample(rows, len(rows)), schemas[name])
        pq.write_table(shuffled, table_path(output_dir, name))
