"""Database servers accessed over JDBC.

Rows are transferred with Spark's JDBC data source. Operations it does not support, such as DDL,
deletes and their transactions, use the same JDBC driver directly, so no Python client is needed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property, partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import convert_timezone, lit
from pyspark.sql.types import StructType

from tableferry.errors import InvalidArgument, StatementFailed
from tableferry.names import column, resolve_columns
from tableferry.plans import slices
from tableferry.stores.base import Batching
from tableferry.stores.database import Database, StatementExecutor

logger = logging.getLogger(__name__)

# SQLSTATE prefixes for an unknown object: standard class 42 and SQL Server's vendor code.
_UNKNOWN_OBJECT_SQLSTATES = ("42", "S0002")
# The Spark option that specifies the JDBC driver class.
_DRIVER_CLASS_OPTION = "driver"
# Number of keys sampled per batch when planning slices.
_KEYS_PER_BATCH = 100


class JdbcDatabase(Database):
    """A database that all executors can reach over JDBC.

    If the database folds unquoted identifiers to uppercase, uppercase names are lowercased on read,
    and lowercase columns are created in uppercase so that SQL can reference them without quotes.
    """

    @property
    def properties(self) -> dict[str, str]:
        """The JDBC connection properties, including credentials."""
        connection = self.connection
        dialect = self.connection.dialect
        driver_option = (
            {_DRIVER_CLASS_OPTION: dialect.jdbc_class} if dialect.jdbc_class else {}
        )
        overrides = {key: str(value) for key, value in connection.properties.items()}
        return {
            **driver_option,
            **dialect.jdbc_properties,
            **overrides,
            **connection.credentials,
        }

    def literal(self, value: slices.Bound) -> str:
        return slices.sql_literal(value, self.connection.dialect.jdbc_escapes)

    def split_column(self, table: str) -> str | None:
        with self.statements() as database:
            key = database.first_key_column(table)
        is_sliceable = key and slices.is_sliceable(
            self._read(table, Batching()).schema[key]
        )
        return key if is_sliceable else None

    def scan(self, relation: str, batching: Batching) -> DataFrame:
        df = self._read(relation, batching)
        if batching.split_by and (
            predicates := self._slices(relation, df.schema, batching)
        ):
            # Each task reads its slices sequentially, opening one connection per slice.
            df = self._read(relation, batching, predicates)
            df = df.coalesce(self.connection.max_connections)
        if self.connection.dialect.upper_case:
            df = df.toDF(
                *(name.lower() if name.isupper() else name for name in df.columns)
            )
        return _convert_timezone(df, "UTC", self._clock_zone)

    def send(self, rows: DataFrame, table: str, batching: Batching) -> None:
        options = {"batchsize": str(batching.rows), **self.properties}
        rows = _convert_timezone(rows, self._clock_zone, "UTC")
        rows.write.jdbc(
            self.connection.address, table, mode="append", properties=options
        )

    @cached_property
    def _clock_zone(self) -> str:
        """The time zone Spark assumes when converting this database's naive timestamps to UTC."""
        zone = self.spark._jvm.java.time.ZoneId.systemDefault().normalized().toString()
        return (
            "UTC" if zone == "Z" or self.connection.dialect.keeps_wall_clock else zone
        )

    @contextmanager
    def _connect(self, *, atomic: bool) -> Iterator[_JdbcStatementExecutor]:
        try:
            with closing(self._open()) as conn:
                conn.setAutoCommit(not atomic)
                try:
                    yield _JdbcStatementExecutor(conn)
                except BaseException:
                    if atomic:
                        conn.rollback()
                    raise
                if atomic:
                    conn.commit()
        except Py4JJavaError as error:
            message = self.connection.redact(error.java_exception.toString())
            raise StatementFailed(message) from error

    def _open(self) -> JavaObject:
        java = self.spark._jvm.java
        url = self.connection.address
        properties = self.properties
        java_properties = java.util.Properties()
        driver_class = properties.pop(_DRIVER_CLASS_OPTION, None)
        for key, value in properties.items():
            java_properties.setProperty(key, value)
        if driver_class is None:
            return java.sql.DriverManager.getConnection(url, java_properties)
        # JARs passed to spark-submit are only visible to the context class loader.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        conn = (
            loader.loadClass(driver_class).newInstance().connect(url, java_properties)
        )
        if conn is None:
            raise InvalidArgument(f"{driver_class} does not serve the address {url}")
        return conn

    def _read(
        self, relation: str, batching: Batching, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {
            "fetchsize": str(batching.rows),
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.connection.address, relation, predicates=predicates, properties=options
        )

    def _slices(
        self, relation: str, schema: StructType, batching: Batching
    ) -> list[str] | None:
        """Build predicates for similarly sized slices, or return None if one slice is enough."""
        requested_columns = filter(None, (batching.split_by, batching.spread_by))
        key, *spread_columns = resolve_columns(
            requested_columns, schema.names, "the source"
        )
        slices.require_sliceable(
            schema[key], *(schema[name] for name in spread_columns)
        )
        key, bounds = self.quote(key), batching.bounds
        if bounds is None:
            bounds = self._slice_ends(relation, key, batching)
        if not bounds:
            return None
        non_null_bounds = sorted(bound for bound in bounds if bound is not None)
        if not spread_columns and len(set(bounds)) < len(bounds):
            logger.warning(
                "one value of %s fills several slices; give spread_by to divide it", key
            )
        modulo = (
            partial(self._remainder, self.quote(*spread_columns))
            if spread_columns
            else None
        )
        return slices.conditions(
            key,
            map(self.literal, non_null_bounds),
            len(bounds) - len(non_null_bounds),
            modulo,
        )

    def _slice_ends(
        self, relation: str, key: str, batching: Batching
    ) -> list[slices.Bound | None]:
        """Compute the upper bound of every slice except the last, using a single query.

        The database sorts a sample of the keys and returns those on batch boundaries. A small
        relation is then distributed across all connections, while a large one is split into as
        many slices as the slice size requires.
        """
        dialect = self.connection.dialect
        step = max(batching.rows // _KEYS_PER_BATCH, 1)

        def select_every_nth(n: int, numbered_sql: str) -> str:
            return f"(SELECT n, k FROM ({numbered_sql}) p WHERE {self._remainder('n', n)} = 0) s"

        sample_sql = select_every_nth(
            step, f"SELECT {key} k, {dialect.row_number} n FROM {relation}"
        )
        bounds_sql = select_every_nth(
            batching.rows // step,
            dialect.numbering.format(key="k", relation=sample_sql),
        )
        batch_bounds = [
            bound for _, bound in sorted(self._read(bounds_sql, batching).collect())
        ]
        batches_per_connection = math.ceil(
            (len(batch_bounds) + 1) / self.connection.max_connections
        )
        stride = min(batches_per_connection, batching.slice_batches)
        return batch_bounds[stride - 1 :: stride]

    def _remainder(self, dividend: str, divisor: int) -> str:
        return slices.sql_remainder(
            dividend, divisor, self.connection.dialect.jdbc_escapes
        )


def _convert_timezone(df: DataFrame, from_zone: str, to_zone: str) -> DataFrame:
    """Convert all ``timestamp_ntz`` columns from one time zone to another."""
    if from_zone == to_zone:
        return df
    zones = lit(from_zone), lit(to_zone)
    ntz_columns = (
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    )
    return df.withColumns(
        {name: convert_timezone(*zones, column(name)) for name in ntz_columns}
    )


class _JdbcStatementExecutor(StatementExecutor):
    def __init__(self, conn: JavaObject):
        self._handle = conn

    def execute(self, sql: str) -> int:
        with closing(self._handle.createStatement()) as statement:
            statement.execute(sql)
            return statement.getUpdateCount()

    def number(self, sql: str) -> int | None:
        with closing(self._handle.createStatement()) as statement:
            result = statement.executeQuery(sql)
            result.next()
            value = result.getLong(1)
            return None if result.wasNull() else value

    def columns(self, table: str) -> list[str] | None:
        with closing(self._handle.createStatement()) as statement:
            try:
                result = statement.executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if (error.java_exception.getSQLState() or "").startswith(
                    _UNKNOWN_OBJECT_SQLSTATES
                ):
                    return None
                raise
            metadata = result.getMetaData()
            return [
                metadata.getColumnLabel(i + 1) for i in range(metadata.getColumnCount())
            ]

    def first_key_column(self, table: str) -> str | None:
        """Return the leading column of the table's primary key, if it has one."""
        metadata = self._handle.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            table = table.upper()
        elif metadata.storesLowerCaseIdentifiers():
            table = table.lower()
        catalog, schema, name = [None, None, *table.split(".")][-3:]
        if metadata.supportsSchemasInTableDefinitions():
            keys = metadata.getPrimaryKeys(
                catalog, schema or self._handle.getSchema(), name
            )
        else:
            keys = metadata.getPrimaryKeys(
                schema or self._handle.getCatalog(), None, name
            )
        with closing(keys):
            while keys.next():
                if keys.getInt("KEY_SEQ") == 1:
                    return keys.getString("COLUMN_NAME")
        return None
