"""Store for an external analytical warehouse with named partitions.

Executors write rows to the HTTP load port through the warehouse's Spark connector. SQL statements
go to the query port, which uses the MySQL protocol. The connector and JDBC driver JARs must both
be on the application classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.connections import Connection
from tableferry.connections.dialects import MYSQL
from tableferry.errors import InvalidArgument, MissingTable
from tableferry.scratch import ScratchDirectory, observe_row_count
from tableferry.stores.base import Batching, Scope, Store, Table
from tableferry.stores.database import Database
from tableferry.stores.jdbc import JdbcDatabase

_QUERY_DIALECT = replace(MYSQL, name="warehouse", address="jdbc:mysql://{server}/")


@dataclass(frozen=True)
class Connector:
    """The Spark data source format and option names used to write to a warehouse."""

    format: str
    table_option: str
    address_option: str
    columns_option: str
    options: Mapping[str, str] = field(default_factory=dict)


# Format and option names of the warehouse's published Spark connector. Two-phase commit ensures
# that rows from failed task attempts never become visible.
DEFAULT_CONNECTOR = Connector(
    format="doris",
    table_option="doris.table.identifier",
    address_option="doris.fenodes",
    columns_option="doris.write.fields",
    options={"doris.sink.enable-2pc": "true"},
)


class Warehouse(Store):
    """A warehouse. ``query_port`` overrides the SQL connection derived from ``connection``."""

    def __init__(
        self,
        spark: SparkSession,
        connection: Connection,
        connector: Connector = DEFAULT_CONNECTOR,
        query_port: Database | None = None,
    ):
        super().__init__(spark, connection)
        self.connector = connector
        self.query_port = query_port or JdbcDatabase(
            spark, replace(connection, dialect=_QUERY_DIALECT, properties={})
        )

    def query(self, sql: str, batching: Batching = Batching()) -> DataFrame:
        return self.query_port.query(sql, batching)

    def table(
        self,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        batching: Batching = Batching(),
    ) -> WarehouseTable:
        if partition_by:
            raise InvalidArgument("only catalog tables can be created with partitions")
        if "." not in name:
            if not self.connection.database:
                raise InvalidArgument(
                    f"name the warehouse table as database.table, not {name!r}"
                )
            name = f"{self.connection.database}.{name}"
        return WarehouseTable(self, name, batching)


class WarehouseTable(Table):
    """An existing warehouse table with partitions named ``p<token>``.

    Keys, buckets and partitions are managed in the warehouse, so this class never creates or
    redefines tables. A refresh is not atomic: readers can see missing rows between the delete and
    the load.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, batching: Batching = Batching()
    ):
        super().__init__(warehouse.spark, name)
        self._warehouse = warehouse
        self._sql = warehouse.query_port
        self._queried = warehouse.query_port.table(name, batching=batching)

    def exists(self) -> bool:
        return self._queried.exists()

    def read(self) -> DataFrame:
        return self._queried.read()

    def count(self, scope: Scope | None = None) -> int:
        with self._sql.statements() as session:
            return session.number(f"SELECT COUNT(*) FROM {self._part(scope)}")

    def load(self, df: DataFrame) -> int:
        """Write ``df`` using only the load port and return the number of rows written."""
        connection = self._warehouse.connection
        connector = self._warehouse.connector
        options = {
            **connector.options,
            **connection.properties,
            **connection.credentials,
            connector.table_option: self.name,
            connector.address_option: connection.address,
            connector.columns_option: ",".join(df.columns),
        }
        df, observation = observe_row_count(df)
        df.write.format(connector.format).options(**options).mode("append").save()
        return observation.get["count"]

    def _create_from(self, df: DataFrame) -> int:
        raise MissingTable(f"create the table {self.name} in the warehouse first")

    def _append(self, df: DataFrame) -> int:
        return self.load(self._with_stored_names(df))

    def _replace(self, df: DataFrame) -> int:
        raise InvalidArgument(
            f"the warehouse table {self.name} can be refreshed but not redefined"
        )

    def _refresh(self, df: DataFrame, scope: Scope | None) -> None:
        df = self._with_stored_names(df)
        delete_sql = self._clearing(scope)
        with ScratchDirectory(self.spark) as scratch:
            staged = scratch.stage(df)
            # Run an empty load to detect a missing connector or address before deleting any rows.
            self.load(staged.rows.limit(0))
            with self._sql.statements() as session:
                session.execute(delete_sql)
            self.load(staged.rows)

    def _clearing(self, scope: Scope | None) -> str:
        if scope is None or not scope.date_column:
            return f"TRUNCATE TABLE {self._part(scope)}"
        day_filter = self._queried.falls_on(scope.date_column, scope.day)
        return f"DELETE FROM {self.name} PARTITION {self._partition_name(scope)} WHERE {day_filter}"

    def _part(self, scope: Scope | None) -> str:
        return (
            f"{self.name} PARTITION ({self._partition_name(scope)})"
            if scope
            else self.name
        )

    def _partition_name(self, scope: Scope) -> str:
        return self._sql.quote(f"p{scope.partition}")

    def _with_stored_names(self, df: DataFrame) -> DataFrame:
        return df.toDF(*self._queried.stored_names(df.columns))
