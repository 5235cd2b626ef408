"""Incremental loads that apply new data and rewrite only the affected parts of the target.

All loads are idempotent: rerunning one with the same input has no effect.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)

from tableferry.frames import union_by_name
from tableferry.functions.text import to_lossless_string
from tableferry.names import column, resolve_columns
from tableferry.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    ChangeLog,
    derive_changes,
)
from tableferry.operators.keys import join_null_safe, get_latest_per_key
from tableferry.scratch import ScratchDirectory, StagedResult
from tableferry.stores import CatalogTable, Partitions, RangedTable, Table

logger = logging.getLogger(__name__)

_OP_COLUMN = "_op"
_STORED_COLUMN = "_stored"
_INCOMING_COLUMN = "_offered"


@dataclass(frozen=True)
class MergeResult:
    """The number of keys inserted, replaced and deleted by a merge."""

    inserted: int = 0
    replaced: int = 0
    deleted: int = 0


def append_after_watermark(
    table: Table, source_df: DataFrame, watermark_column: str
) -> int:
    """Append source rows whose ``watermark_column`` is strictly greater than the target's maximum.

    The watermark is passed as a literal to allow predicate pushdown to a database or Parquet
    reader. Rows with a null ``watermark_column`` are skipped. Returns the number of rows appended.
    """
    watermark_expr = column(watermark_column)
    data_type = source_df.select(watermark_expr).schema[0].dataType
    max_expr = to_lossless_string(F.max(watermark_expr), data_type)
    watermark = table.read().agg(max_expr).first()[0] if table.exists() else None
    is_new = (
        watermark_expr.isNotNull()
        if watermark is None
        else watermark_expr > lit(watermark).cast(data_type)
    )
    return table.write(source_df.filter(is_new)).rows


def append_new_keys(
    table: CatalogTable, rows: DataFrame, key: Sequence[str]
) -> Partitions:
    """Append one row for each key missing from the table and return the partitions of ``rows``.

    Rows with the same key must be exact duplicates. They therefore share a partition, so only the
    key columns of the affected partitions need to be scanned. ``rows`` is evaluated twice and must
    be deterministic, like a streaming micro-batch.
    """
    table.create_if_missing(rows.schema)
    rows = table.conform(rows)
    partitions = table.partitions_of(rows)
    if partitions != []:
        # Existing keys rank first, so one aggregation deduplicates against both batch and table.
        existing_keys_df = table.read(partitions).select(
            *map(column, key), lit(True).alias(_STORED_COLUMN)
        )
        deduplicated_df = get_latest_per_key(
            union_by_name([rows, existing_keys_df]), key, _STORED_COLUMN
        )
        table.write(
            deduplicated_df.filter(col(_STORED_COLUMN).isNull()).drop(_STORED_COLUMN)
        )
    return partitions


def upsert(
    table: CatalogTable,
    rows: DataFrame,
    key: Sequence[str],
    version: str,
    *,
    delete_flag: str | None = None,
) -> MergeResult:
    """Upsert ``rows`` into a table, keeping the latest version of each key.

    The latest row for a key is inserted if the key is new. If its version is strictly greater
    than that of every existing row for the key, it replaces them all, across partitions. Null
    versions sort first, and ties keep the existing rows.

    Changed keys are identified from keys and versions alone, and only their rows are shuffled in
    full, so ``rows`` is evaluated twice. Only partitions that gain or lose rows are rewritten. If
    a key's partition never changes, include the partition column in ``key`` or use a
    :class:`~tableferry.stores.RangedTable` to avoid scanning other partitions.

    Args:
        delete_flag: a boolean column of ``rows``. If it is true for the latest version of a key,
            the key is deleted instead of upserted.
    """
    flag_columns = [delete_flag] if delete_flag else []
    is_delete = coalesce(*map(column, flag_columns), lit(False))
    if not table.exists():
        initial_df = (
            get_latest_per_key(rows, key, version)
            .filter(~is_delete)
            .drop(*flag_columns)
        )
        return MergeResult(inserted=table.write(initial_df).rows)
    key = resolve_columns(key, table.schema.names, f"the table {table.name}")
    rows = table.conform(rows, keep=flag_columns)
    # Wrap the version in a struct so a null version sorts first and is distinct from a missing key.
    is_newer = struct(column(version).alias("version")) > col(_STORED_COLUMN)
    op = (
        when(col(_STORED_COLUMN).isNull() & ~is_delete, INSERT)
        .when(is_newer & is_delete, DELETE)
        .when(is_newer, UPDATE)
    )
    with ScratchDirectory(table.spark) as scratch:
        candidates_df = join_null_safe(
            rows, _find_upsert_keys(table, rows, key, version, scratch), key, "inner"
        )
        latest_df = (
            get_latest_per_key(candidates_df, key, version)
            .withColumn(_OP_COLUMN, op)
            .dropna(subset=_OP_COLUMN)
        )
        changes_df = latest_df.drop(_STORED_COLUMN, *flag_columns)
        return _execute_merge(
            table, key, changes_df, scratch, located=table.is_placed_by(key)
        )


def apply_changes(
    table: CatalogTable,
    log_df: DataFrame,
    log: ChangeLog,
    *,
    version: str = "last_change_id",
) -> MergeResult:
    """Apply a change log to a table, using only the latest change for each key.

    The table's ``version`` column stores the log position of the change that produced each row,
    or null for rows from the snapshot.
    """
    changes_df = log.effective(log_df).select(
        column(log.key),
        *map(column, log.values),
        column(log.position).alias(version),
        log.is_delete.alias("_deleted"),
    )
    return upsert(table, changes_df, [log.key], version, delete_flag="_deleted")


def mirror(table: CatalogTable, source_df: DataFrame, key: str) -> MergeResult:
    """Sync a table with ``source_df`` by merging the differences. Source keys must be unique.

    Unlike a versioned upsert, this also propagates source deletes and repairs duplicated or
    corrupted target rows. Partitions with no differences are not rewritten.
    """
    changes_df = derive_changes(
        table.read(), table.conform(source_df), key, op=_OP_COLUMN
    )
    with ScratchDirectory(table.spark) as scratch:
        return _execute_merge(table, [key], changes_df, scratch, located=False)


def delete_by_keys(table: CatalogTable, keys_df: DataFrame) -> int:
    """Delete rows that match ``keys_df`` on all of its columns and return the number deleted.

    Null keys never match. Only partitions with matching rows are rewritten.
    """
    key = keys_df.columns
    with ScratchDirectory(table.spark) as scratch:
        selected_columns = dict.fromkeys(filter(None, [*key, table.partition_column]))
        matched_df = (
            table.read()
            .join(keys_df, key, "left_semi")
            .select(*map(column, selected_columns))
        )
        staged, affected_partitions = _staged(matched_df, table, scratch)
        if staged.count:
            table.overwrite(
                table.read(affected_partitions).join(staged.rows, key, "left_anti"),
                affected_partitions,
            )
    return staged.count


def _staged(
    rows: DataFrame, table: CatalogTable, scratch: ScratchDirectory, **metrics: Column
) -> tuple[StagedResult, Partitions]:
    """Stage ``rows`` and collect their partition values for ``table`` in the same pass."""
    if not table.partition_column:
        return scratch.stage(rows, **metrics), None
    partitions = collect_set(struct(column(table.partition_column)))
    staged = scratch.stage(rows, partitions=partitions, **metrics)
    return staged, [value for (value,) in staged.metrics["partitions"]]


def _find_upsert_keys(
    table: CatalogTable,
    rows: DataFrame,
    key: Sequence[str],
    version: str,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return incoming keys that are new or have a newer version, along with their stored version.

    Both sides are aggregated to one row per key before the join. If the incoming side is small
    enough to broadcast, Spark pushes the semi join below the table's aggregation.
    """
    key_cols = list(map(column, key))
    max_version = struct(F.max(column(version)).alias("version"))
    if table.is_placed_by(key):
        group_cols = map(column, dict.fromkeys([*key, table.partition_column]))
        staged, partitions = _staged(
            rows.groupBy(*group_cols).agg(max_version.alias(_INCOMING_COLUMN)),
            table,
            scratch,
        )
    else:
        staged = scratch.stage(
            rows.groupBy(*key_cols).agg(max_version.alias(_INCOMING_COLUMN))
        )
        partitions = None
    incoming_df = staged.rows
    existing_df = (
        table.read(partitions).groupBy(*key_cols).agg(max_version.alias(_STORED_COLUMN))
    )
    matched_df = join_null_safe(
        existing_df, incoming_df.select(*key_cols), key, "left_semi"
    )
    needs_upsert = col(_STORED_COLUMN).isNull() | (
        col(_INCOMING_COLUMN) > col(_STORED_COLUMN)
    )
    return (
        join_null_safe(incoming_df, matched_df, key, "left")
        .filter(needs_upsert)
        .select(*key_cols, _STORED_COLUMN)
    )


def _execute_merge(
    table: CatalogTable,
    key: Sequence[str],
    changes_df: DataFrame,
    scratch: ScratchDirectory,
    *,
    located: bool,
) -> MergeResult:
    """Apply inserts, updates and deletes to the table in a single write.

    ``located`` means changes share their existing rows' partitions, so no lookup scan is needed.
    """
    ops = {"inserted": INSERT, "replaced": UPDATE, "deleted": DELETE}
    op_counts = {name: count_if(col(_OP_COLUMN) == op) for name, op in ops.items()}
    staged, affected_partitions = _staged(changes_df, table, scratch, **op_counts)
    result = MergeResult(**{name: staged.metrics[name] for name in ops})
    if staged.count:
        keys_df = staged.rows.select(*map(column, key))
        upserts_df = staged.rows.filter(col(_OP_COLUMN) != DELETE).drop(_OP_COLUMN)
        if not located:
            matched_df = join_null_safe(table.read(), keys_df, key, "left_semi")
            affected_partitions = table.partitions_of(
                union_by_name([matched_df, upserts_df])
            )
        unchanged_df = join_null_safe(
            table.read(affected_partitions), keys_df, key, "left_anti"
        )
        table.overwrite(unchanged_df.unionByName(upserts_df), affected_partitions)
    if result.inserted and isinstance(table, RangedTable):
        table.rebalance(affected_partitions)
    logger.info("merged into %s: %s", table.name, result)
    return result
