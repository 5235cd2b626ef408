"""Base classes for stores and tables, plus save modes, refresh scopes and batching options."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tableferry.connections import Connection
from tableferry.errors import InvalidArgument, MissingTable, TableExists
from tableferry.names import validate_table_name, require_distinct_columns

DAY_TOKEN_PATTERN = re.compile(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}")
_TOKEN_PATTERN = re.compile(r"[0-9A-Za-z_-]+")


class SaveMode(Enum):
    """Write behavior when the target table exists. A missing table is always created.

    The values are the pandas and Spark aliases for each mode.
    """

    APPEND = ("append",)
    REPLACE = ("replace", "overwrite")
    FAIL = ("fail", "error", "errorifexists")
    IGNORE = ("ignore",)

    @classmethod
    def of(cls, name: SaveMode | str) -> SaveMode:
        """Resolve a save mode from an enum member or one of its aliases."""
        for mode in cls:
            if name is mode or str(name).lower() in mode.value:
                return mode
        raise InvalidArgument(
            f"unknown save mode {name!r}; use append, replace, fail or ignore"
        )


@dataclass(frozen=True)
class Batching:
    """Batching and parallelism options for database reads and writes.

    Attributes:
        rows: the number of rows a task fetches or inserts per batch.
        split_by: a numeric, date or timestamp column used to split reads into parallel ranges. It
            may contain duplicates, gaps and nulls. If unset, a table is split by its primary key
            if that is such a column, and a query is read over a single connection.
        spread_by: an integer column used to further split a skewed ``split_by`` value.
        bounds: the ``split_by`` values at which slices end. If unset, one query computes them.
        slice_batches: the maximum number of batches per read slice or write transaction. Larger
            tables use more slices or transactions, never larger ones or more connections.
        direct: whether to append directly to the target table, which must be empty. This avoids
            a staging copy of every row, but readers can see a partial load.
        insert_only: whether an append uses only reads and inserts, for accounts with no other
            privileges. The table may have rows, but no concurrent writer. The load is not atomic:
            after a failure or a row count mismatch, some inserted rows may remain.
    """

    rows: int = 10_000
    split_by: str | None = None
    spread_by: str | None = None
    bounds: Sequence[Any] | None = None
    slice_batches: int = 10
    direct: bool = False
    insert_only: bool = False

    def __post_init__(self) -> None:
        if self.rows < 1 or self.slice_batches < 1:
            raise InvalidArgument(
                "a batch needs at least one row, and a slice at least one batch"
            )

    @property
    def slice_rows(self) -> int:
        """The maximum number of rows per slice or transaction."""
        return self.rows * self.slice_batches


@dataclass(frozen=True)
class Scope:
    """The rows that a refresh deletes: a whole partition, or one day's rows within it.

    Attributes:
        token: the partition identifier. Dates may use ``yyyyMMdd`` or ``yyyy-MM-dd``.
        date_column: if set, only rows where this column matches the token's date are deleted.
    """

    token: str
    date_column: str | None = None

    def __post_init__(self) -> None:
        if not _TOKEN_PATTERN.fullmatch(self.token):
            raise InvalidArgument(f"not a valid partition token: {self.token!r}")
        if self.day is None and (
            self.date_column or DAY_TOKEN_PATTERN.fullmatch(self.token)
        ):
            raise InvalidArgument(f"the partition token {self.token!r} is no real date")

    @property
    def day(self) -> date | None:
        """The token parsed as a date, or None if it is not a valid date."""
        try:
            return (
                date.fromisoformat(self.token)
                if DAY_TOKEN_PATTERN.fullmatch(self.token)
                else None
            )
        except ValueError:
            return None

    @property
    def partition(self) -> str:
        """The token, with dates normalized to ``yyyyMMdd``."""
        return self.token.replace("-", "") if self.day else self.token


@dataclass(frozen=True)
class Written:
    """The result of a write: the number of rows written, and whether the save mode skipped it.

    Attributes:
        misfits: the number of values written as null because they did not match a declared schema.
    """

    rows: int
    skipped: bool = False
    misfits: int = 0


class Table(ABC):
    """A named target table, which may not exist yet.

    Columns are always matched by name. Columns missing from the source get their default value;
    columns missing from the table are rejected before anything is written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = validate_table_name(name)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def count(self, scope: Scope | None = None) -> int:
        """Return the row count of the whole table or of the scope's partition."""

    def write(self, df: DataFrame, mode: SaveMode | str = SaveMode.APPEND) -> Written:
        """Write ``df`` using the given save mode, counting rows in the same pass."""
        mode = SaveMode.of(mode)
        require_distinct_columns(df.columns)
        if not self.exists():
            return Written(self._create_from(df))
        if mode is SaveMode.FAIL:
            raise TableExists(f"the table {self.name} exists already")
        if mode is SaveMode.IGNORE:
            return Written(0, skipped=True)
        return Written(
            self._append(df) if mode is SaveMode.APPEND else self._replace(df)
        )

    def refresh(self, df: DataFrame, scope: Scope | None = None) -> int:
        """Delete the rows in ``scope``, or all rows if it is None, and insert all of ``df``.

        The table definition is preserved. ``df`` is fully evaluated before anything is deleted,
        so it may read from this table, and a source failure leaves the table unchanged. Rows that
        belong to other partitions are appended to them. Returns :meth:`count` after the load.
        """
        if not self.exists():
            raise MissingTable(f"the table {self.name} does not exist")
        self._refresh(df, scope)
        return self.count(scope)

    @abstractmethod
    def _create_from(self, df: DataFrame) -> int:
        """Create the table from the schema and data of ``df``."""

    @abstractmethod
    def _append(self, df: DataFrame) -> int:
        """Append ``df`` to the existing table."""

    @abstractmethod
    def _replace(self, df: DataFrame) -> int:
        """Replace the existing table, including its definition."""

    @abstractmethod
    def _refresh(self, df: DataFrame, scope: Scope | None) -> None:
        """Perform :meth:`refresh` on the existing table."""


class Store(ABC):
    """A storage backend that runs queries and provides access to tables."""

    def __init__(self, spark: SparkSession, connection: Connection):
        self.spark = spark
        self.connection = connection

    @abstractmethod
    def query(self, sql: str, batching: Batching = Batching()) -> DataFrame:
        """Return the result of a query written in this store's SQL dialect."""

    @abstractmethod
    def table(
        self,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        batching: Batching = Batching(),
    ) -> Table:
        """Return a table in this store. ``partition_by`` applies when creating a catalog table."""
