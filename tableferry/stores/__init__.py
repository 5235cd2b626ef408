"""Storage backends with a common interface for querying, writing and refreshing tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tableferry.connections import Connection, StoreKind
from tableferry.stores.base import Batching, SaveMode, Scope, Store, Table, Written
from tableferry.stores.catalog import Catalog, CatalogTable
from tableferry.stores.database import Database, DatabaseTable
from tableferry.stores.hive_server import HiveServer
from tableferry.stores.jdbc import JdbcDatabase
from tableferry.stores.metastore import Partitions
from tableferry.stores.ranged import RangedTable
from tableferry.stores.sqlite import SqliteDatabase
from tableferry.stores.warehouse import Warehouse, WarehouseTable

__all__ = [
    "Batching",
    "Catalog",
    "CatalogTable",
    "Database",
    "DatabaseTable",
    "HiveServer",
    "JdbcDatabase",
    "Partitions",
    "RangedTable",
    "SaveMode",
    "Scope",
    "SqliteDatabase",
    "Store",
    "StoreSpec",
    "Table",
    "Warehouse",
    "WarehouseTable",
    "Written",
    "open_store",
]

StoreSpec = Store | Connection | Mapping[str, Any]

_STORE_CLASSES: dict[StoreKind, type[Store]] = {
    StoreKind.CATALOG: Catalog,
    StoreKind.JDBC: JdbcDatabase,
    StoreKind.SQLITE: SqliteDatabase,
    StoreKind.WAREHOUSE: Warehouse,
}


def open_store(spark: SparkSession, spec: StoreSpec) -> Store:
    """Return the store for a connection or a dictionary of connection settings."""
    if isinstance(spec, Store):
        return spec
    connection = Connection.of(spec)
    if connection.dialect.kind is StoreKind.CATALOG and connection.names_server:
        return HiveServer(spark, connection)
    return _STORE_CLASSES[connection.dialect.kind](spark, connection)
