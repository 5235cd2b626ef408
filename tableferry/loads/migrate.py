"""Copy query results, records and whole tables from one store to another."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tableferry.frames import Schema, from_arrow
from tableferry.loads.outcomes import Outcome, logging_errors
from tableferry.names import column
from tableferry.operators.graph import find_ancestors
from tableferry.scratch import observe_row_count
from tableferry.sources.declared import apply_schema
from tableferry.sources.records import from_records
from tableferry.stores import Batching, SaveMode, StoreSpec, Table, Written, open_store

logger = logging.getLogger(__name__)

Records = pd.DataFrame | Iterable[Mapping[str, Any]]

_TYPE_MISMATCH_COLUMN = "_misfits"


def migrate(
    spark: SparkSession,
    source: StoreSpec,
    target: StoreSpec,
    query: str,
    table: str,
    *,
    mode: SaveMode | str = SaveMode.APPEND,
    batching: Batching = Batching(),
    schema: Schema | None = None,
    derived: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> Written:
    """Run ``query`` against the source and write the result to a table in the target.

    Rows are fetched once and counted during the write. Errors are logged and re-raised, and the
    session stays open.

    Args:
        source, target: stores, connections, or dictionaries of connection settings.
        mode: the behavior if the table exists: ``append``, ``replace``, ``fail`` or ``ignore``.
        batching: the batch size and the split column for parallel database reads.
        schema: the schema to apply to the result. Defaults to the source schema. Values that
            cannot be cast are written as null, logged, and counted in the result.
        derived: additional columns, as Spark SQL expressions over the result.
        partition_by: partition columns, if the load creates a catalog table.
    """
    source_store = open_store(spark, source)
    target_store = open_store(spark, target)
    with logging_errors(
        f"migration into {table}", source_store.connection, target_store.connection
    ):
        mode = SaveMode.of(mode)
        target_table = target_store.table(
            table, partition_by=partition_by, batching=batching
        )
        df = apply_schema(
            source_store.query(query, batching),
            schema,
            misfit_column=_TYPE_MISMATCH_COLUMN,
        )
        if derived:
            df = df.withColumns(
                {name: expr(expression) for name, expression in derived.items()}
            )
        write_result = _write(target_table, df, mode)
    logger.info("moved %d rows into %s", write_result.rows, target_table.name)
    return write_result


def _write(table: Table, df: DataFrame, mode: SaveMode | str) -> Written:
    """Write ``df``, counting any type mismatches flagged by a declared schema in the same pass."""
    if _TYPE_MISMATCH_COLUMN not in df.columns:
        return table.write(df, mode)
    df, observation = observe_row_count(df, misfits=F.sum(_TYPE_MISMATCH_COLUMN))
    write_result = table.write(df.drop(_TYPE_MISMATCH_COLUMN), mode)
    if write_result.rows and (mismatch_count := observation.get["misfits"]):
        logger.warning(
            "%d values did not fit the schema, and are null in %s",
            mismatch_count,
            table.name,
        )
        return replace(write_result, misfits=mismatch_count)
    return write_result


def read_query(
    spark: SparkSession,
    source: StoreSpec,
    query: str,
    *,
    batching: Batching = Batching(),
    schema: Schema | None = None,
) -> DataFrame:
    """Run the read step of :func:`migrate`, so callers can transform the result before writing."""
    source_store = open_store(spark, source)
    with logging_errors("reading a query's result", source_store.connection):
        return apply_schema(source_store.query(query, batching), schema)


def write_table(
    spark: SparkSession,
    target: StoreSpec,
    data: DataFrame | Records,
    table: str,
    *,
    mode: SaveMode | str = SaveMode.APPEND,
    batching: Batching = Batching(),
    schema: Schema | None = None,
    partition_by: Sequence[str] = (),
) -> Written:
    """Run the write step of :func:`migrate` on caller-provided data.

    ``data`` is a Spark DataFrame, a pandas DataFrame or a list of dictionaries with any keys. An
    empty list requires either a ``schema`` or an existing table to take the schema from.
    """
    target_store = open_store(spark, target)
    with logging_errors(f"writing to {table}", target_store.connection):
        target_table = target_store.table(
            table, partition_by=partition_by, batching=batching
        )
        write_result = _write(
            target_table, _to_dataframe(data, schema, target_table), mode
        )
    logger.info("wrote %d rows to %s", write_result.rows, target_table.name)
    return write_result


def _to_dataframe(
    data: DataFrame | Records, schema: Schema | None, table: Table
) -> DataFrame:
    if isinstance(data, pd.DataFrame):
        data = from_arrow(table.spark, pa.Table.from_pandas(data, preserve_index=False))
    if isinstance(data, DataFrame):
        return apply_schema(data, schema, misfit_column=_TYPE_MISMATCH_COLUMN)
    records = list(data)
    if not records and schema is None and table.exists():
        return table.read().limit(0)
    return from_records(
        table.spark, records, schema, misfit_column=_TYPE_MISMATCH_COLUMN
    )


def migrate_tables(
    spark: SparkSession,
    source: StoreSpec,
    target: StoreSpec,
    tables: Iterable[str],
    *,
    mode: SaveMode | str = SaveMode.FAIL,
    batching: Mapping[str, Batching] | None = None,
    max_workers: int = 4,
) -> dict[str, Outcome]:
    """Copy whole tables under the same names, running up to ``max_workers`` copies concurrently.

    A failed table does not stop the others. ``batching`` optionally maps table names to their
    database read settings. Returns the outcome for each table.
    """
    source_store = open_store(spark, source)
    target_store = open_store(spark, target)
    mode = SaveMode.of(mode)

    def copy_table(name: str) -> Outcome:
        table_batching = (batching or {}).get(name, Batching())
        try:
            with logging_errors(
                f"copying {name}", source_store.connection, target_store.connection
            ):
                df = source_store.table(name, batching=table_batching).read()
                target_table = target_store.table(name, batching=table_batching)
                return Outcome.success(target_table.write(df, mode).rows)
        except Exception as error:
            return Outcome.error(
                error, source_store.connection, target_store.connection
            )

    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(copy_table), name)
            for name in dict.fromkeys(tables)
        }
    return {name: future.result() for name, future in futures.items()}


@dataclass(frozen=True)
class AppendAudit:
    """Read and write metrics for an append, with the target's row counts before and after."""

    rows_read: int
    rows_written: int
    amount_written: Decimal | None
    target_before: int
    target_after: int

    @property
    def consistent(self) -> bool:
        """Whether rows read, rows written and the increase in the target's row count all match."""
        return (
            self.rows_read
            == self.rows_written
            == self.target_after - self.target_before
        )


def append_with_audit(table: Table, df: DataFrame, amount_column: str) -> AppendAudit:
    """Append ``df``, collecting metrics in the same pass, and count the target before and after."""
    count_before = table.count() if table.exists() else 0
    aggregates = {"count": count(lit(1)), "amount": F.sum(column(amount_column))}
    observed_df, observation = observe_row_count(df, **aggregates)
    write_result = table.write(observed_df)
    # An empty write may never evaluate the source, so compute the metrics separately in that case.
    metrics = (
        observation.get
        if write_result.rows
        else df.agg(*aggregates.values()).toDF(*aggregates).first()
    )
    return AppendAudit(
        metrics["count"],
        write_result.rows,
        metrics["amount"],
        count_before,
        table.count(),
    )


def filter_with_ancestors(
    df: DataFrame, condition: str, *, key: str, parent: str
) -> DataFrame:
    """Return the rows matching the SQL ``condition`` along with all of their ancestors.

    Every parent reference that resolves in the source also resolves in the result. The added
    ``hops`` column is the shortest distance from a matching row. ``key`` must be unique.
    """
    is_match = coalesce(expr(condition), lit(False))
    matched_df = df.where(expr(condition))
    unmatched_df = df.where(~is_match)
    # A path through a matching row is never the shortest, so traverse only unmatched rows' edges.
    edges_df = unmatched_df.select(
        column(key).alias("node"), column(parent).alias("parent")
    )
    parents_df = matched_df.select(column(parent).alias("node")).distinct()
    ancestors_df = find_ancestors(
        edges_df, parents_df.join(edges_df, "node", "left_semi")
    ).toDF(key, "hops")
    return matched_df.withColumn("hops", lit(0)).unionByName(
        unmatched_df.join(ancestors_df, key).withColumn("hops", col("hops").cast("int"))
    )
