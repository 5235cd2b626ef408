from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tableferry import (
    Batching,
    InvalidArgument,
    LoadError,
    Outcome,
    SchemaMismatch,
    migrate,
    migrate_tables,
    run_import,
    write_table,
)
from tableferry.loads.migrate import AppendAudit, append_with_audit
from tableferry.stores import Written
from tests.support import to_multiset, list_table_names

ORDERS = [(n, datetime(2025, 1 + n % 3, 1)) for n in range(50)] + [(50, None)]


def test_migrate_pushes_down_query_and_writes_partitions(
    spark, database, catalog, frame
):
    database.table("orders").write(frame("id bigint, created timestamp_ntz", *ORDERS))
    result = migrate(
        spark,
        database.connection,
        {"type": "hive", "database": catalog.connection.database},
        "SELECT id, created FROM orders WHERE {fn MOD(id, 2)} = 0;",
        "orders",
        batching=Batching(5, split_by="id"),
        schema="id int, created timestamp_ntz",
        derived={"month": "month(created)"},
        partition_by=["month"],
    )
    assert result.rows == 26
    assert set(catalog.table("orders").partitions()) == {"1", "2", "3", None}
    expected = (
        (order_id, created, created and created.month)
        for order_id, created in ORDERS[::2]
    )
    assert to_multiset(catalog.table("orders").read()) == to_multiset(expected)


def test_source_is_evaluated_once(spark, catalog, store):
    udf_calls = spark.sparkContext.accumulator(0)
    spark.udf.register("noted", lambda n: udf_calls.add(1) or n, "bigint")
    query = "SELECT noted(id) AS id FROM range(30)"
    assert migrate(spark, catalog, store, query, "once").rows == 30
    assert udf_calls.value == 30


def test_errors_are_logged_and_reraised(spark, catalog, database, caplog):
    with pytest.raises(AnalysisException):
        migrate(spark, catalog, database, "SELECT * FROM absent", "target")
    assert "migration into target failed: [TABLE_OR_VIEW_NOT_FOUND]" in caplog.text
    assert list_table_names(database) == set()
    assert spark.catalog.currentDatabase() == "default"


def test_migrate_supports_sqlite_as_source_and_target(spark, catalog, tmp_path):
    with closing(sqlite3.connect(tmp_path / "shop.db")) as conn:
        conn.execute("CREATE TABLE t (k, v)")
        conn.executescript("INSERT INTO t VALUES ('a', 1), ('a', 2), ('b', 5)")
    sqlite_config = {"type": "sqlite", "database": str(tmp_path / "shop.db")}
    migrate(
        spark,
        sqlite_config,
        catalog,
        "SELECT k, total(v) AS v FROM t GROUP BY k",
        "sums",
    )
    assert to_multiset(catalog.table("sums").read()) == to_multiset(
        [("a", 3.0), ("b", 5.0)]
    )
    migrate(spark, catalog, sqlite_config, "SELECT 'c' AS k", "t")
    with closing(sqlite3.connect(tmp_path / "shop.db")) as conn:
        assert conn.execute("SELECT * FROM t WHERE k > 'a'").fetchall() == [
            ("b", 5),
            ("c", None),
        ]


def test_write_table_infers_schema_from_records_with_different_keys(spark, store):
    table = store.table("records")
    write = partial(write_table, spark, store, table="records")
    with pytest.raises(InvalidArgument, match="need a schema"):
        write([])
    with pytest.raises(SchemaMismatch, match="no common type"):
        write([{"qty": 1}, {"qty": "two"}])
    timestamp = datetime(2025, 3, 9, 2, 30)
    records = [
        {"qty": 1, "at": timestamp},
        {"price": Decimal("1.50"), "qty": 2.5, "note": None},
        {},
    ]
    assert write(records).rows == 3
    assert write([]).rows == 0
    assert write(pd.DataFrame({"at": [timestamp], "qty": [float("nan")]})).rows == 1
    assert table.read().columns == ["qty", "at", "price", "note"]
    assert to_multiset(table.read().drop("note")) == to_multiset(
        [
            (1, timestamp, None),
            (2.5, None, Decimal("1.50")),
            (None,) * 3,
            (None, timestamp, None),
        ]
    )


def test_write_table_converts_pandas_dtypes_unsupported_by_spark(spark, catalog):
    data = {
        "at": pd.to_datetime(["2025-03-09 02:30:00.123456000"]),
        "kind": pd.Categorical(["web"]),
        "size": pd.array([200], "uint8"),
        "unset": [None],
    }
    write_table(spark, catalog, pd.DataFrame(data), "records")
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    assert to_multiset(catalog.table("records").read()) == to_multiset(
        [(timestamp, "web", 200, None)]
    )
    nanosecond_pdf = pd.DataFrame(
        {"at": pd.to_datetime(["2025-03-09 02:30:00.123456789"])}
    )
    with pytest.raises(SchemaMismatch, match="the column at has values"):
        write_table(spark, catalog, nanosecond_pdf, "records")


def test_migrate_reports_values_incompatible_with_explicit_schema(
    spark, catalog, store, caplog
):
    query = "VALUES (1.9, 1e20), (2.0, 1.5), (NULL, NULL) AS t(qty, amount)"
    result = migrate(
        spark, catalog, store, query, "typed", schema="qty int, amount decimal(5,2)"
    )
    assert (result.rows, result.misfits) == (3, 2)
    assert to_multiset(store.table("typed").read()) == to_multiset(
        [(2, Decimal("1.5")), *[(None, None)] * 2]
    )
    assert "2 values did not fit" in caplog.text


def test_write_table_casts_records_to_explicit_schema(spark, catalog):
    table = catalog.table("records")
    schema = "day date, amount decimal(9,2), sig binary"
    write = partial(write_table, spark, catalog, table="records")
    assert write([], schema=schema).rows == 0
    records = [
        {
            "day": date(2025, 4, 20),
            "amount": Decimal("1.005"),
            "sig": b"\0\xff",
            "other": [1],
        },
        {"day": "2025-04-31", "amount": float("nan")},
    ]
    assert write(records, schema=schema).misfits == 1
    assert to_multiset(table.read()) == to_multiset(
        [(date(2025, 4, 20), Decimal("1.01"), b"\0\xff"), (None,) * 3]
    )


def test_migrate_tables_continues_after_table_failure(spark, database, catalog, frame):
    for name in ("early", "late", "taken"):
        database.table(name).write(frame("id int", (1,), (1,)))
    catalog.table("taken").write(frame("id int"))
    table_names = ["early", "absent", "taken", "late", "late"]
    outcomes = migrate_tables(spark, database, catalog, table_names)
    assert outcomes["early"] == outcomes["late"] == Outcome.success(2)
    assert (
        "ABSENT" in outcomes["absent"].message and "exists" in outcomes["taken"].message
    )
    assert list_table_names(catalog) == {"early", "late", "taken"}


def test_append_with_audit_returns_audit_metrics(store, frame):
    table = store.table("audited")
    df = frame("amount decimal(9,2)", (Decimal(2),), (None,))
    assert append_with_audit(table, df, "amount") == AppendAudit(2, 2, 2, 0, 2)
    assert append_with_audit(table, df.where("amount > 5"), "amount") == AppendAudit(
        0, 0, None, 2, 2
    )
    assert (
        AppendAudit(2, 2, None, 1, 3).consistent
        and not AppendAudit(2, 2, None, 1, 4).consistent
    )


def test_append_with_audit_detects_no_rows_written(catalog, frame, monkeypatch):
    table = catalog.table("audited")
    df = frame("amount int", (2,))
    table.create_if_missing(df.schema)
    monkeypatch.setattr(table, "write", lambda _: Written(0))
    assert append_with_audit(table, df, "amount") == AppendAudit(1, 0, 2, 0, 0)


def test_run_import_redacts_password_in_outcome_and_logs(spark, catalog, caplog):
    # The dummy password also appears in the failing query.
    registry = {
        "wh": {
            "type": "hive",
            "database": catalog.connection.database,
            "password": "pw_42",
        }
    }
    outcome = run_import(
        spark,
        source="SELECT * FROM pw_42",
        target="t",
        connection="wh",
        registry=registry,
    )
    assert str(outcome).startswith(
        "error [TABLE_OR_VIEW_NOT_FOUND] The table or view `***`"
    )
    log_messages = [
        record.getMessage()
        for record in caplog.records
        if record.name.startswith("tableferry")
    ]
    assert log_messages and "pw_42" not in str(outcome) + "".join(log_messages)
    with pytest.raises(LoadError):
        outcome.raise_for_error()
