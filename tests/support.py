"""Shared test helpers."""

from __future__ import annotations

import math
import os
import sqlite3
from collections import Counter, namedtuple
from collections.abc import Iterable
from contextlib import closing
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tableferry.jobs.tables import table_path
from tableferry.stores import (
    Catalog,
    CatalogTable,
    Database,
    Partitions,
    SqliteDatabase,
)

_DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def data_folder(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(data_root, scale))


def to_multiset(rows: DataFrame | Iterable[Iterable[Any]]) -> Counter:
    """Convert rows to a multiset of tuples, treating NaN values as equal."""

    def normalize(value: Any) -> Any:
        if isinstance(value, float) and math.isnan(value):
            return ("NaN",)
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return bytes(value) if isinstance(value, bytearray) else value

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table's rows as named tuples without using Spark."""
    table = pq.read_table(table_path(data_dir, name))
    row_type = namedtuple(name, table.column_names)
    return [row_type(**values) for values in table.to_pylist()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(t).lower(), str(t).lower()) for t in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        expected_rows = to_multiset(expected.fetchall())
        actual_rows = to_multiset(actual_df)
    missing = list(expected_rows - actual_rows)
    extra = list(actual_rows - expected_rows)
    assert (missing[:3], extra[:3]) == (
        [],
        [],
    ), f"{len(missing)} lacking, {len(extra)} surplus"


def list_data_files(table: CatalogTable, partitions: Partitions = None) -> set[str]:
    """Return the paths of non-empty data files in the given partitions, or in the whole table."""
    return {
        row[0] for row in table.read(partitions).select("_metadata.file_path").collect()
    }


def list_table_names(store: Catalog | Database) -> set[str]:
    """Return the names of all tables in a store, lowercased except for SQLite."""
    if isinstance(store, Catalog):
        tables_df = store.query("SHOW TABLES").select("tableName")
    elif isinstance(store, SqliteDatabase):
        with closing(sqlite3.connect(store.path)) as conn:
            return {
                name
                for (name,) in conn.execute(
                    "SELECT DISTINCT tbl_name FROM sqlite_schema"
                )
            }
    else:
        tables_df = store.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
    return {name.lower() for (name,) in tables_df.collect()}


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty Spark partition."""
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def inject_failure(df: DataFrame, key: str, value: Any) -> DataFrame:
    """Repartition ``df`` and fail any task that evaluates a row where ``key`` equals ``value``."""
    failing_col = when(col(key) == value, raise_error("planted")).otherwise(col(key))
    return df.repartition(4).withColumn(key, failing_col)
