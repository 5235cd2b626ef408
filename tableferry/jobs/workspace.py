"""An isolated workspace where a job can load tables without modifying its inputs."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.connections import Connection, embedded_database
from tableferry.connections.dialects import HIVE, SQLITE
from tableferry.jobs.tables import read_table, table_path
from tableferry.scratch import ScratchDirectory, to_local_path, qualify_path
from tableferry.session import runs_in_one_process, uses_hive
from tableferry.stores import (
    Catalog,
    CatalogTable,
    Database,
    JdbcDatabase,
    RangedTable,
    SqliteDatabase,
    open_store,
)

_DATABASE_SETTINGS = "spark.tableferry.database"


class Workspace:
    """A temporary catalog database in shared scratch storage, kept until the application exits."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._id = uuid.uuid4().hex[:12]
        self._folder = ScratchDirectory(spark).folder
        db_name = self.unique("workspace")
        spark.sql(
            f"CREATE DATABASE {db_name} LOCATION :folder",
            args={"folder": self.path("tables")},
        )
        self.catalog = Catalog(spark, Connection(HIVE, database=db_name))
        if uses_hive(spark):
            atexit.register(self._leave_metastore)

    def path(self, name: str) -> str:
        """Return a path in the workspace for non-table files."""
        return f"{self._folder}/{name}"

    def unique(self, name: str) -> str:
        """Suffix ``name`` with the workspace id to make it unique across workspaces."""
        return f"{name}_{self._id}"

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self._data_dir, name)

    def register(self, *names: str) -> None:
        """Register input tables as external tables in the workspace catalog, without copying."""
        for name in names:
            # Read first to fail on missing files; the catalog would just show an empty table.
            schema = self.read(name).schema
            location = qualify_path(self.spark, table_path(self._data_dir, name))
            self.spark.catalog.createTable(
                self.table(name).name, location, "parquet", schema
            )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> CatalogTable:
        """Return a handle to a workspace table, which may not exist yet."""
        return self.catalog.table(name, partition_by=partition_by)

    def ranged_table(self, name: str, key: str) -> RangedTable:
        """Return a workspace table that is range-clustered on ``key`` for merges."""
        return RangedTable(self.spark, self.table(name).name, key)

    def replica(self) -> RangedTable:
        """Create a working copy of the order replica, clustered by ``order_id``."""
        table = self.ranged_table("replica_orders", "order_id")
        table.write(self.read("replica_orders"))
        return table

    def working_copy(self, name: str, partition_by: Sequence[str] = ()) -> CatalogTable:
        """Create a writable copy of an input table."""
        table = self.table(name, partition_by)
        table.write(self.read(name))
        return table

    def warehouse(self) -> CatalogTable:
        """Create a working copy of the warehouse's order lines, partitioned by day."""
        return self.working_copy("wh_order_items", ["p"])

    def database(self, role: str) -> Database:
        """Return the relational database for the ``source`` or ``target`` role.

        It is configured by ``spark.tableferry.database.<role>.type``, ``.host``, ``.user`` and so
        on. Without these settings, the workspace creates an embedded database: Derby if all tasks
        run in this JVM, and otherwise an SQLite file, which executors can also open.
        """
        prefix = f"{_DATABASE_SETTINGS}.{role}."
        settings = {
            key.removeprefix(prefix): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if settings:
            return open_store(self.spark, settings)
        if not runs_in_one_process(self.spark):
            return self.sqlite_file(role)
        db_dir = self.path(f"{role}_database")
        is_local = db_dir.startswith("file:")
        location = to_local_path(db_dir) if is_local else f"memory:{self.unique(role)}"
        return JdbcDatabase(self.spark, embedded_database(location))

    def sqlite_file(self, name: str) -> SqliteDatabase:
        """An SQLite database in the workspace, which has to lie on a mounted file system."""
        path = to_local_path(self.path(f"{name}.db"))
        return SqliteDatabase(
            self.spark, Connection(SQLITE, database=path, max_connections=4)
        )

    def _leave_metastore(self) -> None:
        if SparkSession.getActiveSession():
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {self.catalog.connection.database} CASCADE"
            )
