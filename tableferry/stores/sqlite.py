"""SQLite files as the source or target of a load.

Like :mod:`tableferry.sources.sqlite`, this requires a file system mounted on all executors.
For writes, the file system must also support file locking.
"""

from __future__ import annotations

import os
import sqlite3
import sys
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, url_encode
from pyspark.sql.types import DataType

from tableferry.errors import InvalidArgument, StatementFailed
from tableferry.names import quoted
from tableferry.scratch import to_local_path
from tableferry.sources.sqlite import scan_sqlite
from tableferry.sources.sqlite_types import to_sqlite_type, stored_value
from tableferry.stores.base import Batching
from tableferry.stores.database import Database, StatementExecutor

# Pickle task functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCK_TIMEOUT_SECONDS = 3_600


class SqliteDatabase(Database):
    """The SQLite file at the connection's ``database`` path, created if it does not exist.

    For reads, the path may also be a directory or a glob. The query then runs against every file
    and the results are unioned.
    """

    @property
    def path(self) -> str:
        """The absolute path of the file, directory or glob."""
        if not self.connection.database:
            raise InvalidArgument("the sqlite connection lacks database")
        return os.path.abspath(to_local_path(self.connection.database))

    def column_type(self, data_type: DataType) -> str:
        return to_sqlite_type(data_type)

    def literal(self, value: date) -> str:
        # Dates and timestamps are stored and compared as text, without trailing fractional zeros.
        text = str(value)
        return f"'{text.rstrip('0') if '.' in text else text}'"

    def scan(self, relation: str, batching: Batching) -> DataFrame:
        return scan_sqlite(
            self.spark,
            self.path,
            relation,
            split_by=batching.split_by,
            spread_by=batching.spread_by,
            slice_rows=batching.slice_rows,
            batch_rows=batching.rows,
        )

    def send(self, rows: DataFrame, table: str, batching: Batching) -> None:
        insert = partial(
            _insert_batches,
            path=self.path,
            table=table,
            columns=[self.quote(name) for name in rows.columns],
            batch_rows=batching.rows,
        )
        rows.select(*map(stored_value, rows.schema)).mapInArrow(
            insert, "sent bigint"
        ).collect()

    @contextmanager
    def _connect(self, *, atomic: bool) -> Iterator[StatementExecutor]:
        try:
            with _opened(self.path) as conn, conn:
                # Otherwise, a table swap would repoint views and foreign keys at the backup table.
                conn.execute("PRAGMA legacy_alter_table = ON")
                if atomic:
                    conn.execute("BEGIN IMMEDIATE")
                yield _SqliteStatementExecutor(conn)
        except sqlite3.Error as error:
            raise StatementFailed(f"{self.path}: {error}") from error


def export_sqlite_files(
    df: DataFrame, output_dir: str, table: str, file_key: Column
) -> int:
    """Write ``table`` to one new SQLite file per ``file_key`` value and return the file count.

    Each file has a single writer, so choose a ``file_key`` whose groups fit on one machine. Files
    are written in parallel, each streamed to a temporary path and then renamed, so task retries
    are safe. File names are URL-encoded and end in ``.db``. ``output_dir`` must not already exist.
    """
    output_dir, table = os.path.abspath(to_local_path(output_dir)), quoted(table)
    os.makedirs(output_dir)
    columns = [
        f"{quoted(field.name)} {to_sqlite_type(field.dataType)}" for field in df.schema
    ]
    create_sql = f"CREATE TABLE {table} ({', '.join(columns)})"
    insert_sql = f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})"

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        with _opened(temp_path) as conn, conn:
            conn.execute("BEGIN")
            conn.execute(create_sql)
            for file_names, *values in batches:
                conn.executemany(insert_sql, zip(*map(_as_list, values)))
        os.replace(temp_path, f"{output_dir}/{file_names[0]}")
        yield pa.record_batch({"file": file_names[:1]})

    file_name = concat(
        url_encode(coalesce(file_key.cast("string"), lit("null"))), lit(".db")
    )
    export_df = df.select(file_name.alias("_file"), *map(stored_value, df.schema))
    return export_df.groupBy("_file").applyInArrow(write_file, "file string").count()


class _SqliteStatementExecutor(StatementExecutor):
    def __init__(self, conn: sqlite3.Connection):
        self._handle = conn

    def execute(self, sql: str) -> int:
        return self._handle.execute(sql).rowcount

    def number(self, sql: str) -> int | None:
        return self._handle.execute(sql).fetchall()[0][0]

    def columns(self, table: str) -> list[str] | None:
        schema, _, name = table.rpartition(".")
        sql = "SELECT name FROM pragma_table_info(?, ?)"
        cursor = self._handle.execute(sql, (name, schema or "main"))
        return [column for (column,) in cursor] or None


def _opened(path: str) -> closing[sqlite3.Connection]:
    return closing(
        sqlite3.connect(path, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level=None)
    )


def _insert_batches(
    batches: Iterator[pa.RecordBatch],
    *,
    path: str,
    table: str,
    columns: list[str],
    batch_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Insert a task's rows and yield the inserted row count.

    SQLite allows one writer per file at a time, so tasks first load in-memory temp tables in
    parallel. Each holds the write lock only for the single statement that copies its rows over.
    """
    column_list = ", ".join(columns)
    placeholders = ", ".join("?" * len(columns))
    with _opened(path) as conn:
        conn.execute("PRAGMA temp_store = MEMORY")
        conn.execute(f"CREATE TEMP TABLE task_rows ({column_list})")
        with conn:
            conn.execute("BEGIN")
            for batch in batches:
                for start in range(0, len(batch), batch_rows):
                    values = map(_as_list, batch.slice(start, batch_rows))
                    conn.executemany(
                        f"INSERT INTO task_rows VALUES ({placeholders})", zip(*values)
                    )
        row_count = conn.execute(
            f"INSERT INTO {table} ({column_list}) SELECT * FROM task_rows"
        ).rowcount
    yield pa.record_batch({"sent": [row_count]})


def _as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list via pandas, which is much faster than ``to_pylist``.

    Numeric nulls may become NaN, which SQLite stores as null.
    """
    return values.to_pandas(integer_object_nulls=True).tolist()
