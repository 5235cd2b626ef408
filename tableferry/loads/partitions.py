"""Loads that process multiple partitions of a catalog table in a single job.

Only partition values are collected to the driver, and the catalog already tracks just as many.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct, when

from tableferry.frames import union_by_name
from tableferry.functions.times import date_range, wall_clock
from tableferry.loads.ledgers import LoadWatermarks
from tableferry.names import column
from tableferry.operators.reconcile import compare_fingerprints
from tableferry.scratch import ScratchDirectory
from tableferry.stores import CatalogTable, Scope

logger = logging.getLogger(__name__)


def backfill(
    table: CatalogTable, source_df: DataFrame, start_date: date, end_date: date
) -> dict[date, int]:
    """Overwrite the daily partitions from ``start_date`` through ``end_date`` with source rows.

    Days with no source rows are left empty, and rows outside the range are ignored. If an in-range
    date is formatted differently from the table's partitions, the load fails without changes.
    Returns the row count for each day after the load.
    """
    dates = date_range(start_date, end_date)
    partition_dates = table.daily_partitions(dates)
    in_range_df = table.conform(source_df).filter(
        table.in_partitions([*partition_dates, *table.misspelt_days(dates)])
    )
    table.overwrite(table.refusing_misspelt(in_range_df, dates), partition_dates)
    partition_counts = dict(
        table.read(partition_dates)
        .groupBy(column(table.partition_column))
        .count()
        .collect()
    )
    daily_counts = {
        day: partition_counts.get(value, 0) for value, day in partition_dates.items()
    }
    for day, count in daily_counts.items():
        logger.info("refreshed %s: %d rows in %s", table.name, count, day)
    return daily_counts


def refresh_with_audit(
    table: CatalogTable, source_df: DataFrame, scope: Scope
) -> DataFrame:
    """Refresh ``scope`` from ``source_df`` and return audit counts for every table partition.

    ``rows_before``, ``rows_removed`` and ``rows_added`` are computed before the refresh.
    ``rows_after`` and the overall ``table_rows`` are read back afterwards for reconciliation.
    """
    partition_col = column(table.partition_column)
    removed_df = table.read([table.partition_named(scope)]).filter(
        table.cleared_by(scope)
    )

    def count_by_partition(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(partition_col).agg(F.count(lit(1)).alias(name))

    scratch = ScratchDirectory(table.spark)
    pre_refresh_counts = [
        count_by_partition(table.read(), "rows_before"),
        count_by_partition(removed_df, "rows_removed"),
        count_by_partition(table.conform(source_df), "rows_added"),
    ]
    staged_before = scratch.stage(union_by_name(pre_refresh_counts))
    table.refresh(source_df, scope)
    staged_after = scratch.stage(
        count_by_partition(table.read(), "rows_after"), total=F.sum("rows_after")
    )
    audit_df = union_by_name([staged_before.rows, staged_after.rows])
    return audit_df.groupBy(partition_col).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in audit_df.columns[1:]),
        lit(staged_after.metrics["total"] or 0).cast("bigint").alias("table_rows"),
    )


def refresh_changed_partitions(
    table: CatalogTable,
    source_df: DataFrame,
    arrival_column: str,
    watermarks: LoadWatermarks,
    *,
    first_mark: datetime | None = None,
) -> list[Any]:
    """Reload partitions with new source rows since the last load and return their values.

    A partition is reloaded if any row's ``arrival_column`` is at or after the stored watermark,
    which falls back to ``first_mark``. With neither, all source partitions are reloaded. The latest
    arrival time becomes the watermark only on success, so the next run recovers from a failure.
    """
    watermark = watermarks.latest(table.name) or first_mark
    recent_df = (
        source_df
        if watermark is None
        else source_df.filter(column(arrival_column) >= wall_clock(watermark))
    )
    max_arrival = F.max(column(arrival_column)).cast("timestamp_ntz")
    latest_by_partition = dict(
        recent_df.groupBy(column(table.partition_column)).agg(max_arrival).collect()
    )
    if latest_by_partition:
        table.overwrite(
            source_df.filter(table.in_partitions(latest_by_partition)),
            latest_by_partition,
        )
    if arrival_times := list(filter(None, latest_by_partition.values())):
        watermarks.record(table.name, max(arrival_times))
    return list(latest_by_partition)


def repair_partitions(table: CatalogTable, source_df: DataFrame) -> DataFrame:
    """Reconcile each partition with the source on all columns and reload those that differ.

    Returns ``rows_before`` and ``action`` for each partition on either side. The action is
    ``kept``, ``reloaded``, or ``target_only`` (no source rows, so left unchanged).
    """
    source_df = table.conform(source_df)
    partition_col = column(table.partition_column)
    action = (
        when(col("source_rows") == 0, "target_only")
        .when(col("agrees"), "kept")
        .otherwise("reloaded")
    )
    comparison_df = compare_fingerprints(source_df, table.read(), partition_col).select(
        partition_col, action.alias("action"), col("target_rows").alias("rows_before")
    )
    mismatched_expr = collect_list(
        when(col("action") == "reloaded", struct(partition_col))
    )
    report = ScratchDirectory(table.spark).stage(
        comparison_df, differing=mismatched_expr
    )
    if partitions_to_reload := [value for (value,) in report.metrics["differing"]]:
        table.overwrite(
            source_df.filter(table.in_partitions(partitions_to_reload)),
            partitions_to_reload,
        )
    return report.rows
