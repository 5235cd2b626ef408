"""Read multiple SQLite files as a single table.

Spark does not bundle a JDBC driver for SQLite, so tasks open the files read-only with Python's
``sqlite3`` module. Each file is split into ranges between its minimum and maximum rowid, without a
scan. One parallel pass infers the column types in each range and splits oversized ranges further;
a second pass reads the resulting slices. This spreads a large file across multiple tasks.

The files must be on a file system that is mounted at the same path on every executor.
"""

from __future__ import annotations

import glob
import math
import sqlite3
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StringType, StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tableferry.errors import InvalidArgument, SchemaMismatch
from tableferry.names import column, quoted
from tableferry.plans.slices import conditions, count_non_null_slices
from tableferry.scratch import ScratchDirectory, to_local_path
from tableferry.sources.sqlite_types import STORAGE_CLASSES, resolve_read_types

# Pickle the task functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[conditions.__module__])

SLICE_ROWS = 100_000

# Assumed bytes per row. Rowids can be sparse, so file size also caps the number of ranges.
_ROW_BYTES = 32
# Approximate number of keys sampled per bound. A poor estimate causes skew, but never data loss.
_KEYS_PER_BOUND = 1_000
_WHOLE_FILE_PREDICATE = "1"
_LOCK_TIMEOUT_SECONDS = 3_600
# Sidecar files that SQLite creates while a database is in use.
_SIDECAR_SUFFIXES = ("-journal", "-wal", "-shm")
_STORAGE_CLASS_NAMES = tuple(STORAGE_CLASSES)
_COLUMN_INFO_TYPE = pa.struct(
    dict.fromkeys(("name", "declared", "widest"), pa.string())
)
_SLICE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "condition": pa.string(),
        "layout": pa.list_(_COLUMN_INFO_TYPE),
    }
)


def read_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    file_column: str | None = None,
    split_by: str | None = None,
    slice_rows: int = SLICE_ROWS,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Read the same table from every file matching ``path`` (a file, directory or glob).

    Each column gets the narrowest type that fits all of its stored values; text is always read as
    strings. An unreadable file fails the read with an error that names the file.

    Args:
        file_column: name of an added column containing each row's source file name.
        split_by: column used to partition a table without rowids. Unless it is indexed, each
            slice does a full table scan.
    """
    return scan_sqlite(
        spark,
        path,
        quoted(table),
        file_column=file_column,
        split_by=split_by,
        slice_rows=slice_rows,
        batch_rows=batch_rows,
    )


def scan_sqlite(
    spark: SparkSession,
    path: str,
    relation: str,
    *,
    file_column: str | None = None,
    split_by: str | None = None,
    spread_by: str | None = None,
    slice_rows: int = SLICE_ROWS,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Like :func:`read_sqlite`, but read any ``FROM`` clause relation, such as a subquery.

    ``spread_by`` is an integer column used to split a skewed ``split_by`` value across slices.
    """
    files_df = spark.createDataFrame(pa.table({"path": _list_files(path)}))
    key, spread = (name and quoted(name) for name in (split_by, spread_by))
    split_range = partial(
        _split_range, relation=relation, key=key, spread=spread, slice_rows=slice_rows
    )
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    find_ranges = partial(_find_rowid_ranges, relation=relation, slice_rows=slice_rows)
    ranges_df = files_df.mapInArrow(
        find_ranges, "path string, span string"
    ).repartition(num_partitions)
    plan_slices = partial(_plan_slices, relation=relation, cut=split_range)
    staged_plan = ScratchDirectory(spark).stage(
        ranges_df.mapInArrow(plan_slices, from_arrow_schema(_SLICE_SCHEMA)),
        layouts=collect_set("layout"),
    )

    select_exprs = []
    schema = StructType()
    output_columns = []
    for name, (storage_class, spark_type) in _resolve_column_types(
        staged_plan.metrics["layouts"], path
    ).items():
        select_exprs.append(f"CAST({quoted(name)} AS {storage_class})")
        schema.add(name, STORAGE_CLASSES[storage_class])
        output_columns.append(column(name).cast(spark_type).alias(name))
    if file_column:
        select_exprs.append(":file")
        schema.add(file_column, StringType())
        output_columns.append(column(file_column))
    fetch_slices = partial(
        _fetch_slices,
        select=f"SELECT {', '.join(select_exprs)} FROM {relation}",
        schema=to_arrow_schema(schema),
        batch_rows=batch_rows,
    )
    slices_df = staged_plan.rows.select("path", "condition")
    partitioned_df = slices_df.repartitionByRange(
        min(staged_plan.count, num_partitions), *slices_df.columns
    )
    return partitioned_df.mapInArrow(fetch_slices, schema).select(*output_columns)


def _list_files(path: str) -> list[str]:
    local_path = Path(to_local_path(path))
    if local_path.is_file():
        return [str(local_path.absolute())]
    pattern = (
        f"{glob.escape(str(local_path))}/*" if local_path.is_dir() else str(local_path)
    )
    matches = (
        Path(name)
        for name in glob.glob(pattern)
        if not name.endswith(_SIDECAR_SUFFIXES)
    )
    files = sorted(str(file.absolute()) for file in matches if not file.is_dir())
    if not files:
        raise InvalidArgument(f"no SQLite files at {path}")
    return files


def _resolve_column_types(
    layouts: Sequence[list[Row]], path: str
) -> dict[str, tuple[str, str]]:
    """Resolve each column's storage class and Spark type from the files' distinct layouts."""
    types_by_column = defaultdict(list)
    for layout in sorted(layouts):
        for name, declared_type, widest_class in layout:
            types_by_column[name].append((declared_type, widest_class))
    if missing_columns := [
        name for name, types in types_by_column.items() if len(types) < len(layouts)
    ]:
        raise SchemaMismatch(
            f"only some files at {path} have {', '.join(sorted(missing_columns))}"
        )
    return {
        name: resolve_read_types(*zip(*types))
        for name, types in types_by_column.items()
    }


@contextmanager
def _opened(path: str) -> Iterator[sqlite3.Connection]:
    try:
        uri = f"{Path(path).as_uri()}?mode=ro"
        with closing(
            sqlite3.connect(uri, timeout=_LOCK_TIMEOUT_SECONDS, uri=True)
        ) as database:
            yield database
    except sqlite3.Error as error:
        raise OSError(f"cannot read the SQLite file {path}: {error}") from error


def _find_rowid_ranges(
    batches: Iterator[pa.RecordBatch], *, relation: str, slice_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield predicates that split each file into equal-width rowid ranges."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            predicates = [_WHOLE_FILE_PREDICATE]
            with _opened(path) as database:
                if key := _find_rowid_column(database, relation):
                    bound_queries = (
                        f"SELECT {agg}({key}) FROM {relation}" for agg in ("min", "max")
                    )
                    min_rowid, max_rowid = (
                        database.execute(query).fetchone()[0] or 0
                        for query in bound_queries
                    )
                    estimated_rows = min(
                        max_rowid - min_rowid + 1,
                        Path(path).stat().st_size // _ROW_BYTES,
                    )
                    num_ranges = math.ceil(estimated_rows / slice_rows)
                    bounds = (
                        min_rowid + (max_rowid - min_rowid) * i // num_ranges
                        for i in range(1, num_ranges)
                    )
                    predicates = conditions(key, map(str, bounds))
            yield pa.record_batch(
                {"path": [path] * len(predicates), "span": predicates}
            )


def _plan_slices(
    batches: Iterator[pa.RecordBatch],
    *,
    relation: str,
    cut: Callable[[sqlite3.Connection, str, int], list[str]],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, span in zip(batch["path"].to_pylist(), batch["span"].to_pylist()):
            with _opened(path) as database:
                row_count, layout = _inspect_range(database, relation, span)
                file_info = {"path": path, "layout": layout}
                slices = [
                    file_info | {"condition": predicate}
                    for predicate in cut(database, span, row_count)
                ]
            yield pa.RecordBatch.from_pylist(slices, _SLICE_SCHEMA)


def _inspect_range(
    database: sqlite3.Connection, relation: str, span: str
) -> tuple[int, list[dict]]:
    """Return a range's row count and each column's name, declared type and widest storage class."""
    database.execute(
        f"CREATE TEMP VIEW described AS SELECT * FROM {relation} WHERE {span}"
    )
    columns = database.execute(
        """SELECT name, type, printf('"%w"', name) FROM pragma_table_info('described')"""
    ).fetchall()
    rank_cases = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(_STORAGE_CLASS_NAMES)
    )
    max_ranks_sql = ", ".join(
        f"max(CASE typeof({quoted_name}) {rank_cases} END)"
        for *_, quoted_name in columns
    )
    row_count, *max_ranks = database.execute(
        f"SELECT count(*), {max_ranks_sql} FROM described"
    ).fetchone()
    return row_count, [
        {
            "name": name,
            "declared": declared_type,
            "widest": _STORAGE_CLASS_NAMES[rank or 0],
        }
        for (name, declared_type, _), rank in zip(columns, max_ranks)
    ]


def _split_range(
    database: sqlite3.Connection,
    span: str,
    rows: int,
    *,
    relation: str,
    key: str | None,
    spread: str | None,
    slice_rows: int,
) -> list[str]:
    """Build predicates that split a range of ``rows`` rows into slices of about ``slice_rows``."""
    key = _find_rowid_column(database, relation) or key
    num_slices = math.ceil(rows / slice_rows)
    if key is None or num_slices < 2:
        return [span]
    (non_null_rows,) = database.execute(
        f"SELECT count({key}) FROM {relation} WHERE {span}"
    ).fetchone()
    non_null_slices = count_non_null_slices(num_slices, non_null_rows, rows)
    sample_modulus = max(non_null_rows // (_KEYS_PER_BOUND * num_slices), 1)
    ntile_query = f"""
        SELECT {key} AS value, ntile({non_null_slices}) OVER (ORDER BY {key}) AS tile
        FROM {relation} WHERE {span} AND {key} IS NOT NULL AND random() % {sample_modulus} = 0
    """
    cursor = database.execute(
        f"SELECT quote(max(value)) FROM ({ntile_query}) GROUP BY tile ORDER BY tile"
    )
    bounds = [bound for (bound,) in cursor][:-1]
    predicates = conditions(
        key,
        bounds,
        num_slices - non_null_slices,
        spread and partial(_remainder, spread),
    )
    return [f"{span} AND {predicate}" for predicate in predicates]


def _find_rowid_column(database: sqlite3.Connection, relation: str) -> str | None:
    """Return the rowid column name, or None if the relation has no usable rowid.

    For subqueries, views and ``WITHOUT ROWID`` tables, the rowid is either missing or null.
    """
    if relation.startswith("("):
        return None
    try:
        first_row = database.execute(f"SELECT rowid FROM {relation} LIMIT 1").fetchone()
    except sqlite3.OperationalError:
        return None
    return None if first_row == (None,) else "rowid"


def _remainder(name: str, divisor: int) -> str:
    return f"abs(coalesce({name}, 0) % {divisor})"


def _fetch_slices(
    batches: Iterator[pa.RecordBatch],
    *,
    select: str,
    schema: pa.Schema,
    batch_rows: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, predicate in zip(
            batch["path"].to_pylist(), batch["condition"].to_pylist()
        ):
            with _opened(path) as database:
                cursor = database.execute(
                    f"{select} WHERE {predicate}", {"file": Path(path).name}
                )
                while rows := cursor.fetchmany(batch_rows):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
