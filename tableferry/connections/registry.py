"""Registry of named connections.

A registry is a mapping from names to connections, or a table with the columns ``conn_name``,
``db_type``, ``conn_server``, ``conn_port``, ``conn_httpport``, ``db_name``, ``conn_username`` and
``conn_password``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import Formatter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tableferry.connections.connection import Connection
from tableferry.connections.dialects import Dialect, get_registered_dialects
from tableferry.errors import InvalidArgument
from tableferry.functions.text import ascii_lower, empty_to_null

Registry = DataFrame | Mapping[str, Connection | Mapping[str, Any]]

# Maps each connection setting to its column in the registry table.
_SETTING_COLUMNS = {
    "type": "db_type",
    "host": "conn_server",
    "port": "conn_port",
    "load_port": "conn_httpport",
    "database": "db_name",
    "user": "conn_username",
    "password": "conn_password",
}


def named_connection(registry: Registry, name: str) -> Connection:
    """Look up a connection by its exact name."""
    if isinstance(registry, DataFrame):
        setting_cols = [
            col(col_name).alias(key) for key, col_name in _SETTING_COLUMNS.items()
        ]
        row = registry.filter(col("conn_name") == name).select(*setting_cols).first()
        entry = row and row.asDict()
    else:
        entry = registry.get(name)
    if entry is None:
        raise InvalidArgument(f"unknown connection {name!r}")
    return Connection.of(entry)


def resolve_targets(
    jobs: DataFrame, registry: DataFrame, dialects: Iterable[Dialect] | None = None
) -> DataFrame:
    """Validate each job's required arguments and resolve its target connection URL.

    No connection is opened and the credential columns are never read. ``status`` is the first
    match among ``missing_argument``, ``unknown_connection``, ``unsupported_type``,
    ``incomplete`` and ``ok``; ``address`` is null unless the status is ``ok``.
    """
    by_name = {
        dialect.name.lower(): dialect
        for dialect in dialects or get_registered_dialects()
    }
    db_type = ascii_lower(col("db_type"))
    url_exprs = [
        when(db_type == name, _build_connection_url(dialect))
        for name, dialect in by_name.items()
    ]
    connections_df = registry.select(
        "conn_name",
        coalesce(db_type.isin(*by_name), lit(False)).alias("supported"),
        coalesce(*url_exprs).alias("address"),
    )
    source_sql, target_table, target_db = (
        empty_to_null(col(name)) for name in ("source_sql", "target_table", "target_db")
    )
    status = (
        when(
            source_sql.isNull() | target_table.isNull() | target_db.isNull(),
            "missing_argument",
        )
        .when(col("conn_name").isNull(), "unknown_connection")
        .when(~col("supported"), "unsupported_type")
        .when(col("address").isNull(), "incomplete")
        .otherwise("ok")
    )
    return (
        jobs.join(connections_df, col("target_db") == col("conn_name"), "left")
        .select("job_id", status.alias("status"), "address")
        .withColumn("address", when(col("status") == "ok", col("address")))
    )


def _build_connection_url(dialect: Dialect) -> Column:
    """Render the dialect's URL template for a registry row; null if a required field is missing."""

    def get_setting(key: str) -> Column:
        return empty_to_null(col(_SETTING_COLUMNS[key]).cast("string"))

    host = coalesce(get_setting("host"), lit(dialect.default_host))
    port = coalesce(get_setting("port"), lit(dialect.default_port).cast("string"))
    url_fields = {
        "host": host,
        "server": coalesce(concat(host, lit(":"), port), host),
        "load_port": get_setting("load_port"),
        "database": get_setting("database"),
    }
    parts = []
    for literal, name, _, _ in Formatter().parse(dialect.address):
        parts.append(lit(literal))
        if name:
            parts.append(url_fields[name])
    return concat(*parts)
