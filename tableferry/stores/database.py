"""Relational database stores with parallel reads and atomic writes.

Spark tasks commit to a database independently: a failed job leaves a partial load, and a retried
task inserts duplicates. To avoid this, tasks write to a staging table. Its row count is verified,
and a single database transaction then publishes the rows.

Rows are first staged in the shared scratch directory as files of bounded size. Each file is loaded
by one task in one transaction, with concurrency capped at the database's connection limit. The
source is therefore evaluated once at full parallelism, regardless of database speed or retries.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import raise_error, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    NullType,
    StructField,
    StructType,
)

from tableferry.errors import (
    InvalidArgument,
    MissingTable,
    PartialLoad,
    SchemaMismatch,
    VerificationFailed,
)
from tableferry.functions.numbers import is_non_finite
from tableferry.names import column, resolve_columns, quoted
from tableferry.operators.nesting import require_flat_schema
from tableferry.scratch import ScratchDirectory, StagedResult
from tableferry.stores.base import Batching, SaveMode, Scope, Store, Table, Written

logger = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3


class StatementExecutor(ABC):
    """Executes SQL statements on one open connection. Not used to transfer table data.

    Database errors are raised as :class:`~tableferry.errors.StatementFailed`.
    """

    @abstractmethod
    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""

    @abstractmethod
    def number(self, sql: str) -> int | None:
        """Run a scalar query and return its integer result."""

    @abstractmethod
    def columns(self, table: str) -> list[str] | None:
        """Return the table's column names as stored, or None if the table does not exist."""


class Database(Store):
    """A relational database. Queries are pushed down to it and use its SQL dialect."""

    def query(self, sql: str, batching: Batching = Batching()) -> DataFrame:
        # The newline terminates any trailing comment; Oracle rejects AS before a table alias.
        return self.scan(f"({sql.strip().rstrip(';')}\n) q", batching)

    def table(
        self,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        batching: Batching = Batching(),
    ) -> DatabaseTable:
        if partition_by:
            raise InvalidArgument("only catalog tables can be created with partitions")
        return DatabaseTable(self, name, batching)

    def transaction(self) -> AbstractContextManager[StatementExecutor]:
        """Open a transaction that commits at the end of the block."""
        return self._connect(atomic=True)

    def statements(self) -> AbstractContextManager[StatementExecutor]:
        """Open a connection in autocommit mode."""
        return self._connect(atomic=False)

    def quote(self, name: str) -> str:
        """Quote an identifier for this database."""
        return quoted(name, self.connection.dialect.quote)

    def column_type(self, data_type: DataType) -> str:
        """Return the SQL type used to create a column of ``data_type``."""
        return self.connection.dialect.column_type(data_type)

    def split_column(self, table: str) -> str | None:
        """Return the default split column for reading a table in parallel, if any."""
        return None

    def require_writable(self) -> None:
        """Raise if this type of database does not support loads."""

    @abstractmethod
    def literal(self, value: date) -> str:
        """Format a date or timestamp as a SQL literal for this database."""

    @abstractmethod
    def scan(self, relation: str, batching: Batching) -> DataFrame:
        """Read a table or an aliased subquery, in parallel slices if configured in ``batching``."""

    @abstractmethod
    def send(self, rows: DataFrame, table: str, batching: Batching) -> None:
        """Insert rows using one transaction per task.

        This is not safe against task failures or retries; write through :meth:`table` instead.
        """

    @abstractmethod
    def _connect(self, *, atomic: bool) -> AbstractContextManager[StatementExecutor]:
        """Open a connection for a block. If ``atomic``, run its statements in one transaction."""


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows deleted and inserted by a merge."""

    removed: int
    added: int


@dataclass(frozen=True)
class _StagingTable:
    """A staging table's name, SQL column list and row count."""

    name: str
    columns: str
    rows: int

    def insert_into(self, table: str) -> str:
        return f"INSERT INTO {table} ({self.columns}) SELECT {self.columns} FROM {self.name}"


class DatabaseTable(Table):
    """A table in a relational database. NaN and infinite values are stored as null.

    It has no named partitions, so a refresh scope needs a date column and covers that day's rows.
    """

    def __init__(self, database: Database, name: str, batching: Batching = Batching()):
        super().__init__(database.spark, name)
        self._database = database
        self._dialect = database.connection.dialect
        self._batching = batching

    def exists(self) -> bool:
        return self._columns(self.name) is not None

    def write(self, rows: DataFrame, mode: SaveMode | str = SaveMode.APPEND) -> Written:
        self._database.require_writable()
        return super().write(rows, mode)

    def refresh(self, rows: DataFrame, scope: Scope | None = None) -> int:
        self._database.require_writable()
        return super().refresh(rows, scope)

    def read(self) -> DataFrame:
        split_by = self._batching.split_by or self._database.split_column(self.name)
        return self._database.scan(
            self.name, replace(self._batching, split_by=split_by)
        )

    def count(self, scope: Scope | None = None) -> int:
        return self._count(f"{self.name}{self._where(scope)}")

    def stored_names(self, names: Sequence[str]) -> list[str]:
        """Resolve column names to their stored spelling, raising if any is missing."""
        columns = self._columns(self.name)
        if columns is None:
            raise MissingTable(f"the table {self.name} does not exist")
        return resolve_columns(names, columns, f"the table {self.name}")

    def quoted_column(self, name: str) -> str:
        """Resolve a column name and quote it for this database."""
        return self._database.quote(self.stored_names([name])[0])

    def falls_on(self, name: str, day: date) -> str:
        """Build a SQL predicate that filters a date or timestamp column to ``day``."""
        col = self.quoted_column(name)
        literal = self._database.literal
        lower = f"{col} >= {literal(day)}"
        return (
            lower
            if day == date.max
            else f"{lower} AND {col} < {literal(day + timedelta(1))}"
        )

    def merge(self, rows: DataFrame, key: Sequence[str]) -> MergeCounts:
        """Upsert ``rows`` in one transaction, replacing all existing rows with the same ``key``.

        Only ``rows`` are transferred; the target is not read into Spark. They must include every
        target column and have unique, non-null keys, which makes the merge idempotent.
        """
        self._database.require_writable()
        if not key:
            raise InvalidArgument("a merge needs at least one key column")
        key_columns = [self._database.quote(name) for name in self.stored_names(key)]
        resolve_columns(self._columns(self.name), rows.columns, "the source")
        with self._staged(rows, like_target=True) as staging:
            key_list = ", ".join(key_columns)
            self._execute(
                f"CREATE INDEX {_generate_temp_name()} ON {staging.name} ({key_list})"
            )
            not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
            key_count = self._count(
                f"(SELECT DISTINCT {key_list} FROM {staging.name} WHERE {not_null}) k"
            )
            if key_count != staging.rows:
                raise SchemaMismatch(
                    f"{staging.rows - key_count} rows have a null or repeated key"
                )
            join_condition = " AND ".join(
                f"staged.{name} = {self.name}.{name}" for name in key_columns
            )
            has_match = (
                f"EXISTS (SELECT 1 FROM {staging.name} staged WHERE {join_condition})"
            )
            with self._database.transaction() as database:
                deleted_count = database.execute(
                    f"DELETE FROM {self.name} WHERE {has_match}"
                )
                database.execute(staging.insert_into(self.name))
        return MergeCounts(deleted_count, staging.rows)

    def _create_from(self, rows: DataFrame) -> int:
        with self._staged(rows, like_target=False) as staging:
            self._execute(self._renaming(staging.name, self.name))
        return staging.rows

    def _append(self, rows: DataFrame) -> int:
        if self._batching.insert_only:
            return self._append_by_inserts(rows)
        if self._batching.direct:
            return self._append_directly(rows)
        with self._staged(rows, like_target=True) as staging:
            self._execute(staging.insert_into(self.name))
        return staging.rows

    def _replace(self, rows: DataFrame) -> int:
        backup_table = self._sibling_name()
        with self._staged(rows, like_target=False) as staging:
            try:
                with self._database.transaction() as database:
                    database.execute(self._renaming(self.name, backup_table))
                    database.execute(self._renaming(staging.name, self.name))
            except Exception:
                # MySQL and Oracle implicitly commit each rename, so a rollback does not undo it.
                if self._columns(backup_table) is not None:
                    self._execute(self._renaming(backup_table, self.name))
                raise
        self._drop_if_present(backup_table)
        return staging.rows

    def _refresh(self, rows: DataFrame, scope: Scope | None) -> None:
        delete_sql = f"DELETE FROM {self.name}{self._where(scope)}"
        with self._staged(rows, like_target=True) as staging:
            with self._database.transaction() as database:
                database.execute(delete_sql)
                database.execute(staging.insert_into(self.name))

    def _append_directly(self, rows: DataFrame) -> int:
        rows = self._prepared(rows, self.stored_names(rows.columns))
        if self.count():
            raise InvalidArgument(
                f"a direct load needs an empty table, but {self.name} has rows"
            )
        try:
            return self._fill(self.name, rows)
        except Exception:
            self._execute(f"DELETE FROM {self.name}")
            raise

    def _append_by_inserts(self, rows: DataFrame) -> int:
        rows = self._prepared(rows, self.stored_names(rows.columns))
        with ScratchDirectory(self.spark) as scratch:
            staged = scratch.stage(rows, self._batching.slice_rows)
            initial_count = self.count()
            try:
                self._send(staged, self.name)
                if (loaded_count := self.count() - initial_count) != staged.count:
                    raise VerificationFailed(
                        f"{staged.count} rows were sent, {loaded_count} arrived"
                    )
            except Exception as error:
                message = (
                    f"the append to {self.name} failed, and rows of it may have stayed"
                )
                raise PartialLoad(message) from error
        return staged.count

    @contextmanager
    def _staged(self, rows: DataFrame, *, like_target: bool) -> Iterator[_StagingTable]:
        """Load ``rows`` into a staging table that is dropped on exit.

        Columns are based on the target table if ``like_target``, otherwise on the DataFrame.
        """
        if self._batching.insert_only:
            raise InvalidArgument(
                f"inserts alone can only append to {self.name} once it exists"
            )
        names = (
            self.stored_names(rows.columns) if like_target else self._new_names(rows)
        )
        rows = self._prepared(rows, names)
        columns = ", ".join(map(self._database.quote, names))
        staging_name = self._sibling_name()
        try:
            if like_target and (clone_sql := self._dialect.clone):
                self._execute(
                    clone_sql.format(new=staging_name, table=self.name, columns=columns)
                )
            else:
                self._execute(
                    f"CREATE TABLE {staging_name} ({self._definition(rows.schema)})"
                )
            yield _StagingTable(staging_name, columns, self._fill(staging_name, rows))
        finally:
            self._drop_if_present(staging_name)

    def _prepared(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Convert columns to values the database can store and rename them to ``names``."""
        require_flat_schema(rows.schema, f"the table {self.name}")
        columns = (
            _to_storable_column(field, self._dialect.max_precision)
            for field in rows.schema
        )
        return rows.select(*columns).toDF(*names)

    def _fill(self, table: str, rows: DataFrame) -> int:
        """Load ``rows`` into an empty table and return the verified row count.

        If an executor is lost just after a task commits, the retried task inserts duplicates.
        This causes a row count mismatch, so the table is cleared and the load is retried.
        """
        with ScratchDirectory(self.spark) as scratch:
            staged = scratch.stage(rows, self._batching.slice_rows)
            for _ in range(_MAX_LOAD_ATTEMPTS):
                self._send(staged, table)
                if (loaded_count := self._count(table)) == staged.count:
                    return loaded_count
                logger.warning(
                    "%d rows arrived for %s, not %d",
                    loaded_count,
                    self.name,
                    staged.count,
                )
                self._execute(f"DELETE FROM {table}")
        raise VerificationFailed(
            f"could not store an exact copy of the rows for {self.name}"
        )

    def _send(self, staged: StagedResult, table: str) -> None:
        """Insert each staged file in its own task. The first failure cancels pending loads."""

        def load_file(file_uri: str) -> None:
            df = self.spark.read.schema(staged.rows.schema).parquet(unquote(file_uri))
            self._database.send(df.coalesce(1), table, self._batching)

        with ThreadPoolExecutor(self._database.connection.max_connections) as pool:
            list(
                pool.map(
                    inheritable_thread_target(self.spark)(load_file),
                    staged.rows.inputFiles(),
                )
            )

    def _definition(self, schema: StructType) -> str:
        def build_column_ddl(field: StructField) -> str:
            parts = self._database.quote(field.name), self._database.column_type(
                field.dataType
            )
            return " ".join(parts if field.nullable else (*parts, "NOT NULL"))

        return ", ".join(map(build_column_ddl, schema))

    def _where(self, scope: Scope | None) -> str:
        if scope is None:
            return ""
        if not scope.date_column:
            raise InvalidArgument(
                f"{self.name} has no partitions; name a date column instead"
            )
        return f" WHERE {self.falls_on(scope.date_column, scope.day)}"

    def _new_names(self, rows: DataFrame) -> list[str]:
        uppercase = self._dialect.upper_case
        return [
            name.upper() if uppercase and name.islower() else name
            for name in rows.columns
        ]

    def _sibling_name(self) -> str:
        """Generate a unique table name in the same schema as this table."""
        schema, dot, _ = self.name.rpartition(".")
        return f"{schema}{dot}{_generate_temp_name()}"

    def _renaming(self, table: str, new_name: str) -> str:
        return self._dialect.rename.format(
            table=table, new=new_name, bare=new_name.rpartition(".")[2]
        )

    def _drop_if_present(self, table: str) -> None:
        with self._database.statements() as database:
            if database.columns(table) is not None:
                database.execute(f"DROP TABLE {table}")

    def _columns(self, table: str) -> list[str] | None:
        with self._database.statements() as database:
            return database.columns(table)

    def _count(self, relation: str) -> int:
        with self._database.statements() as database:
            return database.number(f"SELECT {self._dialect.count}(*) FROM {relation}")

    def _execute(self, sql: str) -> None:
        with self._database.statements() as database:
            database.execute(sql)


def _generate_temp_name() -> str:
    """Generate a unique identifier within every supported database's length limit."""
    return f"ferry_{uuid.uuid4().hex[:20]}"


def _to_storable_column(field: StructField, max_precision: int) -> Column:
    value = column(field.name)
    match field.dataType:
        case FloatType() | DoubleType():
            return when(~is_non_finite(value), value)
        case DecimalType(precision=precision, scale=scale) if precision > max_precision:
            narrowed = value.try_cast(
                DecimalType(max_precision, min(scale, max_precision))
            )
            message = f"the column {field.name} has a value of more than {max_precision} digits"
            return when(narrowed.eqNullSafe(value), value).otherwise(
                raise_error(message)
            )
        case NullType():
            return value.cast("string")
    return value
