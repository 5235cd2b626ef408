"""Warehouse tests with mocked query and load endpoints. The host and credentials are fake."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tableferry import Connection, InvalidArgument, MissingTable, SchemaMismatch, Scope
from tableferry.stores import JdbcDatabase, Warehouse
from tests.support import inject_failure

CONNECTION = Connection.of(
    {
        "type": "warehouse",
        "host": "wh.invalid",
        "port": 9040,
        "load_port": 8040,
        "database": "shop",
        "user": "loader",
        "password": "made-up",
    }
)
SCHEMA = "id int, CDATE date"
ROWS = [(1, date(2025, 4, 20)), (2, None)]


class RecordingQueryEndpoint(JdbcDatabase):
    """Fake endpoint that records all SQL, exposes ``shop.lines`` and returns 5 for every count."""

    def __init__(self, spark):
        super().__init__(spark, Warehouse(spark, CONNECTION).query_port.connection)
        self.events = []

    @contextmanager
    def statements(self):
        yield self

    def columns(self, table):
        return ["id", "cdate"] if table == "shop.lines" else None

    def execute(self, sql):
        self.events.append(sql)

    def number(self, sql):
        self.events.append(sql)
        return 5


@pytest.fixture
def port(spark):
    return RecordingQueryEndpoint(spark)


@pytest.fixture
def table(spark, port):
    return Warehouse(spark, CONNECTION, query_port=port).table("lines")


@pytest.fixture
def connector(monkeypatch, port):
    """Redirect writes to Spark's noop sink and capture the last requested format and options."""
    captured = {}
    original_format = DataFrameWriter.format

    def record_format(writer, name):
        captured["format"] = name
        port.events.append("load")
        return original_format(writer, "noop")

    monkeypatch.setattr(DataFrameWriter, "format", record_format)
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **opts: captured.update(opts) or writer,
    )
    return captured


def test_write_passes_table_address_and_credentials_to_connector(
    table, port, connector, frame
):
    assert table.write(frame(SCHEMA, *ROWS)).rows == 2
    assert port.connection.address == "jdbc:mysql://wh.invalid:9040/"
    assert connector == {
        "format": "doris",
        "doris.table.identifier": "shop.lines",
        "doris.fenodes": "wh.invalid:8040",
        "doris.write.fields": "id,cdate",
        "doris.sink.enable-2pc": "true",
        "user": "loader",
        "password": "made-up",
    }


@pytest.mark.parametrize(
    ("scope", "clearing", "counted"),
    [
        (None, "TRUNCATE TABLE shop.lines", "shop.lines"),
        (
            Scope("202504"),
            "TRUNCATE TABLE shop.lines PARTITION (`p202504`)",
            "shop.lines PARTITION (`p202504`)",
        ),
        (
            Scope("2025-04-20", "cdate"),
            "DELETE FROM shop.lines PARTITION `p20250420` "
            "WHERE `cdate` >= {d '2025-04-20'} AND `cdate` < {d '2025-04-21'}",
            "shop.lines PARTITION (`p20250420`)",
        ),
    ],
)
def test_refresh_runs_preflight_then_clears_loads_and_counts(
    table, port, connector, frame, scope, clearing, counted
):
    assert table.refresh(frame(SCHEMA, *ROWS), scope) == 5
    assert port.events == ["load", clearing, "load", f"SELECT COUNT(*) FROM {counted}"]


def test_refresh_does_not_clear_table_when_preflight_fails(table, port, frame):
    with pytest.raises(SchemaMismatch, match="no column extra"):
        table.refresh(frame("extra int"))
    with pytest.raises(Exception, match="planted"):
        table.refresh(inject_failure(frame(SCHEMA, *ROWS), "id", 2))
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        table.refresh(frame(SCHEMA, *ROWS))
    assert port.events == []


def test_write_does_not_create_or_replace_tables(spark, table, port, frame):
    with pytest.raises(InvalidArgument):
        table.write(frame(SCHEMA), "replace")
    with pytest.raises(MissingTable):
        Warehouse(spark, CONNECTION, query_port=port).table("other").write(
            frame(SCHEMA)
        )
