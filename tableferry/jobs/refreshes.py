"""Jobs that run full or partition-level refreshes of a warehouse table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tableferry.frames import union_by_name
from tableferry.jobs.tables import (
    SALES_DAY,
    SALES_DAY_PARTITION,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_LINES_SQL,
    WAREHOUSE_LOADED_AT,
    line_totals,
    to_warehouse_lines,
)
from tableferry.jobs.workspace import Workspace
from tableferry.loads.imports import refresh
from tableferry.loads.ledgers import LoadWatermarks
from tableferry.loads.maintenance import RestorePoint, compact
from tableferry.loads.partitions import (
    refresh_with_audit,
    backfill,
    refresh_changed_partitions,
    repair_partitions,
)
from tableferry.operators.keys import join_null_safe
from tableferry.scratch import materialize
from tableferry.stores import CatalogTable, Scope

# A daily load covers lines sold that day, plus lines that arrived that day for any sales date.
_DAILY_LOAD_FILTER = f"""
    cdate = DATE '{SALES_DAY}'
    OR etl_time >= TIMESTAMP_NTZ '{SALES_DAY}'
    AND etl_time < TIMESTAMP_NTZ '{SALES_DAY + timedelta(days=1)}'
"""

_DAILY_LOAD_SQL = (
    f"{WAREHOUSE_LINES_SQL} WHERE DATE '2025-04-20' IN (cdate, etl_time::DATE)"
)


def prepare_lines_query(workspace: Workspace, condition: str = "true") -> str:
    """Register the order lines in the catalog; return a query for them in the warehouse schema."""
    workspace.register("order_item_daily")
    return f"""
        SELECT {", ".join(WAREHOUSE_COLUMNS)}, replace(CAST(cdate AS STRING), '-') AS p
        FROM {workspace.table("order_item_daily").name}
        WHERE {condition}
    """


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the entire warehouse table with the order lines from the catalog.

    The table definition is preserved, and partitions no longer in the source are dropped. Returns
    the whole table.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    refresh(spark, prepare_lines_query(workspace), target.name)
    return target.read()


def partition_refresh_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate one day's partition, regardless of its rows' dates, and load that day's lines.

    Late-arriving lines for other days are appended to their own partitions, which keep their
    existing rows. Returns the whole table.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    refresh(
        spark,
        prepare_lines_query(workspace, _DAILY_LOAD_FILTER),
        target.name,
        SALES_DAY_PARTITION,
    )
    return target.read()


AFTER_PARTITION_TRUNCATE_SQL = f"""
SELECT * FROM wh_order_items WHERE p IS DISTINCT FROM '20250420' UNION ALL {_DAILY_LOAD_SQL}
"""


def partition_refresh_delete_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete only rows with a matching date from one day's partition, and load that day's lines.

    Use this when a partition holds mixed dates: rows with a different or null date are preserved.
    Returns the whole table.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    source_query = prepare_lines_query(workspace, _DAILY_LOAD_FILTER)
    refresh(spark, source_query, target.name, SALES_DAY_PARTITION, date_column="cdate")
    return target.read()


AFTER_DELETE_BY_DATE_SQL = f"""
SELECT * FROM wh_order_items WHERE (p = '20250420' AND cdate = DATE '2025-04-20') IS NOT TRUE
UNION ALL {_DAILY_LOAD_SQL}
"""


def refresh_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one day by date and report before, removed, added and after row counts per partition.

    The single count that an import reports includes retained rows and excludes late-arriving lines
    for other days. This audit gives the full breakdown.
    """
    workspace = Workspace(spark, data_dir)
    scope = Scope(SALES_DAY_PARTITION, date_column="cdate")
    return refresh_with_audit(workspace.warehouse(), _read_daily_load(workspace), scope)


ROW_ACCOUNTING_SQL = f"""
WITH moves AS (
    SELECT p, 1 AS was, ((p = '20250420' AND cdate = DATE '2025-04-20') IS TRUE)::INT AS gone,
        0 AS came
    FROM wh_order_items
    UNION ALL SELECT p, 0, 0, 1 FROM ({_DAILY_LOAD_SQL})
)
SELECT p, sum(was)::BIGINT AS rows_before, sum(gone)::BIGINT AS rows_removed,
    sum(came)::BIGINT AS rows_added, sum(was - gone + came)::BIGINT AS rows_after,
    (sum(sum(was - gone + came)) OVER ())::BIGINT AS table_rows
FROM moves GROUP BY p
"""


def partition_refresh_empty_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear a day deleted from the source by refreshing it, and return the remaining daily totals.

    Spark's dynamic partition overwrite alone would leave stale rows in a partition with no new data.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    refresh(
        spark,
        prepare_lines_query(workspace, "cdate = DATE '2025-03-18'"),
        target.name,
        "20250318",
    )
    return target.read().groupBy("p").agg(*line_totals())


TOTALS_AFTER_WITHDRAWAL_SQL = f"""
SELECT p, count(*) AS row_count, sum(hs_wq_amt)::DECIMAL(28,2) AS amount
FROM (
    SELECT * FROM wh_order_items WHERE p IS DISTINCT FROM '20250318'
    UNION ALL {WAREHOUSE_LINES_SQL} WHERE cdate = DATE '2025-03-18'
) GROUP BY p
"""


def refresh_from_own_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a partition that was loaded twice by reloading it from its own distinct rows.

    No other source is needed: the query reads the pre-refresh data. Returns the whole table.
    """
    target = Workspace(spark, data_dir).warehouse()
    duplicated_partition = "20250314"
    source_query = (
        f"SELECT DISTINCT * FROM {target.name} WHERE p = '{duplicated_partition}'"
    )
    refresh(spark, source_query, target.name, duplicated_partition)
    return target.read()


AFTER_CLEANING_SQL = """
SELECT * FROM wh_order_items WHERE p IS DISTINCT FROM '20250314'
UNION ALL SELECT DISTINCT * FROM wh_order_items WHERE p = '20250314'
"""


def _build_after_backfill_sql(
    start_date: str, end_date: str, extra_columns: str = ""
) -> str:
    return f"""
    SELECT {", ".join(WAREHOUSE_COLUMNS)}{extra_columns}, strftime(cdate, '%Y%m%d') AS p
    FROM order_item_daily WHERE cdate BETWEEN DATE '{start_date}' AND DATE '{end_date}'
    UNION ALL BY NAME
    SELECT * FROM wh_order_items WHERE p IS NULL OR p NOT IN (
        SELECT strftime(day, '%Y%m%d')
        FROM generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) AS days(day)
    )
    """


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily partitions from 2025-03-08 through 2025-03-31 in a single job.

    The source is scanned once rather than once per day. Days with no source rows end up empty.
    Returns the whole table.
    """
    start_date = date(2025, 3, 8)
    end_date = date(2025, 3, 31)
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    lines = workspace.read("order_item_daily").filter(
        col("cdate").between(start_date, end_date)
    )
    backfill(target, to_warehouse_lines(lines), start_date, end_date)
    return target.read()


AFTER_BACKFILL_SQL = _build_after_backfill_sql("2025-03-08", "2025-03-31")


def refresh_with_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``qty`` and ``channel`` to the warehouse schema and backfill them for April 2025 only.

    Older partitions are not rewritten, so their new columns are null. Returns the whole table.
    """
    start_date = date(2025, 4, 1)
    end_date = date(2025, 4, 30)
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    lines = workspace.read("order_item_daily").filter(
        col("cdate").between(start_date, end_date)
    )
    extended_lines = to_warehouse_lines(lines, "qty", "channel")
    target.add_columns(extended_lines.schema)
    backfill(target, extended_lines, start_date, end_date)
    return target.read()


AFTER_ADDED_COLUMNS_SQL = _build_after_backfill_sql(
    "2025-04-01", "2025-04-30", ", qty, channel"
)


def refresh_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the partitions that have new source lines since the last load.

    Lines can arrive weeks late, outside any fixed lookback window. Reports whether each partition
    was ``refreshed``, and its row counts before and after.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    watermarks = LoadWatermarks(workspace.table("load_marks"))
    counts_before = materialize(
        target.read().groupBy("p").agg(count(lit(1)).alias("rows_before"))
    )
    source = to_warehouse_lines(workspace.read("order_item_daily"))
    refreshed_partitions = refresh_changed_partitions(
        target, source, "etl_time", watermarks, first_mark=WAREHOUSE_LOADED_AT
    )
    return join_null_safe(
        _compute_target_totals(target), counts_before, ["p"], "left"
    ).select(
        "p",
        coalesce(target.in_partitions(refreshed_partitions), lit(False)).alias(
            "refreshed"
        ),
        coalesce("rows_before", lit(0)).alias("rows_before"),
        "rows_after",
        "amount_after",
    )


LATE_PARTITIONS_SQL = f"""
WITH due AS (
    SELECT p, count(*) AS n, sum(hs_wq_amt) AS amount FROM ({WAREHOUSE_LINES_SQL})
    GROUP BY p HAVING max(etl_time) >= TIMESTAMP '2025-04-22'
), stored AS (SELECT p, count(*) AS n, sum(hs_wq_amt) AS amount FROM wh_order_items GROUP BY p)
SELECT coalesce(due.p, stored.p) AS p, due.n IS NOT NULL AS refreshed,
    coalesce(stored.n, 0) AS rows_before, coalesce(due.n, stored.n) AS rows_after,
    if(refreshed, due.amount, stored.amount)::DECIMAL(28,2) AS amount_after
FROM due FULL JOIN stored ON due.p IS NOT DISTINCT FROM stored.p
"""


def repair_differing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the entire warehouse table with its source and reload the partitions that differ.

    Fingerprints also catch mismatches that leave counts and sums unchanged. Reports each
    partition's ``action``, and its row counts before and after.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    actions = repair_partitions(
        target, to_warehouse_lines(workspace.read("order_item_daily"))
    )
    return join_null_safe(actions, _compute_target_totals(target), ["p"], "inner")


REPAIRED_PARTITIONS_SQL = f"""
WITH lines AS ({WAREHOUSE_LINES_SQL}),
differing AS (
    (FROM lines EXCEPT ALL FROM wh_order_items)
    UNION ALL (FROM wh_order_items EXCEPT ALL FROM lines)
), wanted AS (SELECT p, count(*) AS n, sum(hs_wq_amt) AS amount FROM lines GROUP BY p),
stored AS (SELECT p, count(*) AS n, sum(hs_wq_amt) AS amount FROM wh_order_items GROUP BY p)
SELECT coalesce(wanted.p, stored.p) AS p,
    CASE WHEN wanted.n IS NULL THEN 'target_only'
        WHEN EXISTS (FROM differing d WHERE d.p IS NOT DISTINCT FROM wanted.p) THEN 'reloaded'
        ELSE 'kept' END AS action,
    coalesce(stored.n, 0) AS rows_before, coalesce(wanted.n, stored.n) AS rows_after,
    if(wanted.n IS NULL, stored.amount, wanted.amount)::DECIMAL(28,2) AS amount_after
FROM wanted FULL JOIN stored ON wanted.p IS NOT DISTINCT FROM stored.p
"""


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one day and compact the small files that late lines leave in earlier partitions.

    Returns totals per partition after compaction, which must not drop or duplicate any rows.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    target.refresh(_read_daily_load(workspace), Scope(SALES_DAY_PARTITION))
    compact(target)
    return target.read().groupBy("p").agg(*line_totals())


TOTALS_AFTER_COMPACTION_SQL = f"""
SELECT p, count(*) AS row_count, sum(hs_wq_amt)::DECIMAL(28,2) AS amount
FROM ({AFTER_PARTITION_TRUNCATE_SQL}) GROUP BY p
"""


def undo_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a restore point, refresh one day, then roll it back, including late-arriving lines.

    Reports each partition's row count after the refresh and its totals after the rollback.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    daily_lines = _read_daily_load(workspace)
    restore_point = RestorePoint(target, workspace.table("restore_point"))
    restore_point.save({SALES_DAY_PARTITION, *target.partitions_of(daily_lines)})
    target.refresh(daily_lines, Scope(SALES_DAY_PARTITION))
    refreshed_counts = materialize(target.read().groupBy("p").count())
    restore_point.restore()
    combined_totals = union_by_name([refreshed_counts, _compute_target_totals(target)])
    return combined_totals.groupBy("p").agg(
        coalesce(F.sum("count"), lit(0)).alias("rows_refreshed"),
        coalesce(F.sum("rows_after"), lit(0)).alias("rows_restored"),
        F.max("amount_after").alias("amount_restored"),
    )


TOTALS_AROUND_ROLLBACK_SQL = f"""
SELECT p, count(*) FILTER (refreshed) AS rows_refreshed,
    count(*) FILTER (NOT refreshed) AS rows_restored,
    (sum(hs_wq_amt) FILTER (NOT refreshed))::DECIMAL(28,2) AS amount_restored
FROM (
    SELECT true AS refreshed, * FROM ({AFTER_PARTITION_TRUNCATE_SQL})
    UNION ALL SELECT false, * FROM wh_order_items
) GROUP BY p
"""


def _read_daily_load(workspace: Workspace) -> DataFrame:
    return to_warehouse_lines(
        workspace.read("order_item_daily").filter(_DAILY_LOAD_FILTER)
    )


def _compute_target_totals(target: CatalogTable) -> DataFrame:
    return target.read().groupBy("p").agg(*line_totals("rows_after", "amount_after"))
