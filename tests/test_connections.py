"""All hosts, users and passwords in this file are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.types import StructType

from tableferry import (
    Connection,
    Dialect,
    InvalidArgument,
    open_store,
    register_dialect,
)
from tableferry.connections import dialects, named_connection, resolve_targets
from tableferry.stores import (
    Catalog,
    HiveServer,
    JdbcDatabase,
    SqliteDatabase,
    Warehouse,
)
from tests.support import to_multiset

SERVER_CONFIG = {
    "host": "db.invalid",
    "database": "shop",
    "user": "loader",
    "password": "made@up/pass",
}
REGISTRY_SCHEMA = (
    "conn_name string, db_type string, conn_server string, conn_port int, conn_httpport string, "
    "db_name string, conn_username string, conn_password string"
)
JOBS_SCHEMA = "job_id bigint, source_sql string, target_table string, target_db string"


@pytest.mark.parametrize(
    ("settings", "address"),
    [
        ({"type": "MySQL", "port": 3307}, "jdbc:mysql://db.invalid:3307/shop"),
        ({"type": "mysql"}, "jdbc:mysql://db.invalid/shop"),
        (
            {"type": "postgresql", "port": "5433"},
            "jdbc:postgresql://db.invalid:5433/shop",
        ),
        (
            {"type": "mssql", "port": 1434},
            "jdbc:sqlserver://db.invalid:1434;databaseName=shop",
        ),
        ({"type": "oracle"}, "jdbc:oracle:thin:@//db.invalid:1521/shop"),
        ({"type": "oracle", "sid": "one"}, "jdbc:oracle:thin:@db.invalid:1521:one"),
        ({"type": "hive", "host": None}, "hive://localhost:10000/shop"),
        ({"type": "sqlite"}, "sqlite:///shop"),
        ({"type": "warehouse", "load_port": "8040"}, "db.invalid:8040"),
    ],
)
def test_builds_address_for_each_database_type(settings, address):
    assert Connection.of(SERVER_CONFIG | settings).address == address


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"type": "flatstore"}, "unsupported database type"),
        ({}, "unsupported database type"),
        ({"type": "mysql", "host": ""}, "lacks server"),
        ({"type": "warehouse"}, "lacks load_port"),
        ({"type": "mysql", "port": "many"}, "port must be"),
        ({"type": "mysql", "hots": "x"}, "unknown connection settings: hots"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(settings, complaint):
    with pytest.raises(InvalidArgument, match=complaint):
        assert Connection.of(SERVER_CONFIG | settings).address


@pytest.mark.parametrize(
    ("name", "types"),
    [
        ("mysql", ["LONGTEXT", "DATETIME(6)", "DOUBLE PRECISION", "LONGBLOB"]),
        ("postgresql", ["TEXT", "TIMESTAMP", "DOUBLE PRECISION", "BYTEA"]),
        (
            "mssql",
            ["NVARCHAR(MAX)", "DATETIME2(6)", "DOUBLE PRECISION", "VARBINARY(MAX)"],
        ),
        ("oracle", ["CLOB", "TIMESTAMP", "BINARY_DOUBLE", "BLOB"]),
    ],
)
def test_column_type_mapping_is_lossless(name, types):
    schema = StructType.fromDDL(
        "a string, b timestamp_ntz, c double, d binary, e decimal(28,2)"
    )
    mapped_types = [
        dialects.find_dialect(name).column_type(field.dataType) for field in schema
    ]
    assert mapped_types == [*types, "DECIMAL(28,2)"]


def test_password_is_only_exposed_in_jdbc_properties(spark):
    database = open_store(
        spark, SERVER_CONFIG | {"type": "mysql", "properties": {"useSSL": "true"}}
    )
    assert database.properties["password"] == SERVER_CONFIG["password"]
    assert (
        database.properties["useSSL"] == database.properties["useCursorFetch"] == "true"
    )
    assert (
        SERVER_CONFIG["password"]
        not in repr(database.connection) + database.connection.address
    )
    assert (
        database.connection.redact(f"denied for {SERVER_CONFIG['password']}")
        == "denied for ***"
    )
    assert (
        Connection.of({"type": "mysql", "password": 1234}).redact("for 1234")
        == "for ***"
    )


def test_open_store_dispatches_on_database_type(spark):
    expected = {
        "oracle": JdbcDatabase,
        "hive": HiveServer,
        "sqlite": SqliteDatabase,
        "warehouse": Warehouse,
    }
    assert {
        name: type(open_store(spark, SERVER_CONFIG | {"type": name}))
        for name in expected
    } == expected


def test_remote_hive_server_is_not_treated_as_session_catalog(spark, frame):
    assert type(open_store(spark, {"type": "hive", "database": "shop"})) is Catalog
    remote_connection = Connection.of(SERVER_CONFIG | {"type": "hive"})
    with pytest.raises(InvalidArgument, match="not the session's catalog"):
        Catalog(spark, remote_connection)
    server = open_store(spark, remote_connection)
    assert server.connection.address.startswith("jdbc:hive2://db.invalid:10000/shop?")
    assert "org.apache.hive.jdbc.HiveDriver" in server.properties.values()
    assert server.properties["password"] == SERVER_CONFIG["password"]
    assert server.literal(date(2025, 4, 20)) == "DATE '2025-04-20'"
    table = server.table("orders")
    df = frame("id int")
    for load in (
        table.write,
        table.refresh,
        lambda source_df: table.merge(source_df, ["id"]),
    ):
        with pytest.raises(InvalidArgument, match="takes no bulk loads"):
            load(df)


def test_named_connection_from_a_table_or_a_mapping(frame):
    registry_df = frame(
        REGISTRY_SCHEMA,
        ("wh", "warehouse", "db.invalid", 9040, "8040", "shop", "u", "made-up"),
    )
    connection = named_connection(registry_df, "wh")
    assert (connection.port, connection.load_port, connection.password) == (
        9040,
        8040,
        "made-up",
    )
    assert named_connection({"wh": connection}, "wh") is connection
    for registry in (registry_df, {"wh": connection}):
        with pytest.raises(InvalidArgument, match="unknown connection 'WH'"):
            named_connection(registry, "WH")


def test_job_status_reports_first_validation_error(frame):
    registry_df = frame(
        REGISTRY_SCHEMA,
        ("good", "ORACLE", "h", None, None, "d", "u", "made-up"),
        ("no_db", "mysql", "h", 1, None, "", "u", "made-up"),
        ("no_type", None, "h", 1, None, "d", "u", "made-up"),
        ("", "mysql", "h", 1, None, "d", "u", "made-up"),
    )
    targets = ["good", "GOOD", "no_db", "no_type", "", None]
    jobs_df = frame(
        JOBS_SCHEMA,
        (9, "", "t", "good"),
        *((i, "q", "t", db) for i, db in enumerate(targets)),
    )
    assert to_multiset(
        resolve_targets(jobs_df, registry_df.drop("conn_username", "conn_password"))
    ) == to_multiset(
        [
            (0, "ok", "jdbc:oracle:thin:@//h:1521/d"),
            (1, "unknown_connection", None),
            (2, "incomplete", None),
            (3, "unsupported_type", None),
            *((job_id, "missing_argument", None) for job_id in (4, 5, 9)),
        ]
    )


def test_registers_custom_dialect(frame, monkeypatch):
    monkeypatch.setattr(dialects, "_registered", dict(dialects._registered))
    register_dialect(
        Dialect("Db2", "jdbc:db2://{server}/{database}", default_port=50000)
    )
    registry_df = frame(REGISTRY_SCHEMA, ("c", "db2", "h", None, None, "d", None, None))
    assert named_connection(registry_df, "c").address == "jdbc:db2://h:50000/d"
    resolved_df = resolve_targets(frame(JOBS_SCHEMA, (1, "q", "t", "c")), registry_df)
    assert to_multiset(resolved_df) == to_multiset([(1, "ok", "jdbc:db2://h:50000/d")])
