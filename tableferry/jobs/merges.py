"""Jobs that update an existing target incrementally, without a full reload."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from tableferry.functions.times import start_of_period, wall_clock
from tableferry.jobs.tables import (
    LAST_CHANGES_SQL,
    ORDER_LOG,
    WAREHOUSE_LINES_SQL,
    WAREHOUSE_LOADED_AT,
    read_tables,
    to_warehouse_lines,
)
from tableferry.jobs.workspace import Workspace
from tableferry.loads.ledgers import AppliedLabels
from tableferry.loads.merge import (
    append_after_watermark,
    apply_changes,
    mirror,
    delete_by_keys,
    upsert,
)
from tableferry.loads.totals import RunningTotals
from tableferry.operators.changes import (
    derive_changes,
    build_state_history,
    find_deleted_or_unknown_keys,
)

logger = logging.getLogger(__name__)


def append_since_high_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders created after the replica's high watermark; the second run is a no-op.

    The watermark is read from the target, so no separate state is stored. Missing orders with an
    older or null creation date are not backfilled; use :func:`resync_replica` for those.
    """
    workspace = Workspace(spark, data_dir)
    orders = workspace.read("source_orders")
    target = workspace.working_copy("replica_orders")
    for _ in range(2):
        append_after_watermark(target, orders, "create_date")
    return target.read()


AFTER_WATERMARK_APPEND_SQL = """
SELECT * FROM replica_orders UNION ALL SELECT * FROM source_orders
WHERE create_date > (SELECT coalesce(max(create_date), '-infinity') FROM replica_orders)
"""


def upsert_changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders that are new, or newer than all of their existing rows, into the replica.

    An append would leave changed orders stale. Existing rows are kept when update times tie, as are
    orders that exist only in the replica. Only the affected ID ranges are rewritten.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.replica()
    upsert(target, workspace.read("source_orders"), ["order_id"], "update_time")
    return target.rows()


MERGED_ORDERS_SQL = """
WITH winners AS (
    SELECT * FROM source_orders s WHERE NOT EXISTS (
        FROM replica_orders r WHERE r.order_id = s.order_id
        AND coalesce(r.update_time, '-infinity') >= coalesce(s.update_time, '-infinity')
    )
)
SELECT * FROM winners UNION ALL SELECT * FROM replica_orders ANTI JOIN winners USING (order_id)
"""


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an orders snapshot, then apply subsequent inserts, updates and deletes from the CDC log.

    This catches a bulk load up with the live source. Each remaining order has the
    ``last_change_id`` applied to it, or null if there was none.
    """
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.read("source_orders").select(ORDER_LOG.key, *ORDER_LOG.values)
    target = workspace.ranged_table("orders", ORDER_LOG.key)
    target.write(snapshot.withColumn("last_change_id", lit(None).cast("bigint")))
    apply_changes(target, workspace.read("order_changes"), ORDER_LOG)
    return target.rows()


CURRENT_ORDERS_SQL = f"""
WITH last AS ({LAST_CHANGES_SQL})
SELECT order_id, store_id, status, total_amt, change_id AS last_change_id FROM last WHERE op <> 'D'
UNION ALL
SELECT order_id, store_id, status, total_amt, NULL
FROM source_orders ANTI JOIN last USING (order_id)
"""


def derive_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserts, updates and deletes needed to sync the replica with the source.

    This snapshot diff substitutes for CDC when the source has no change log.
    """
    replica, orders = read_tables(spark, data_dir, "replica_orders", "source_orders")
    return derive_changes(replica, orders, "order_id")


DERIVED_CHANGES_SQL = """
WITH copies AS (SELECT order_id, list(r) AS stored FROM replica_orders r GROUP BY order_id)
SELECT s.*, if(stored IS NULL, 'I', 'U') AS op
FROM source_orders s LEFT JOIN copies USING (order_id) WHERE stored IS DISTINCT FROM [s]
UNION ALL BY NAME
SELECT order_id, 'D' AS op FROM copies ANTI JOIN source_orders USING (order_id)
"""


def resync_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the orders replica with its source, copying only the orders that differ.

    This repairs drift that incremental loads miss: deleted, duplicated and corrupted rows.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.replica()
    mirror(target, workspace.read("source_orders"), "order_id")
    return target.rows()


MIRRORED_ORDERS_SQL = "SELECT * FROM source_orders"


def purge_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the lines of orders that no longer exist in the source, across all partitions.

    Daily refreshes skip old partitions, so deletes would not propagate to them. An order's latest
    logged change determines whether it exists, falling back to the snapshot. Lines with a null
    order ID are kept, and unaffected partitions are not rewritten. Returns the full table.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    orders = workspace.read("source_orders")
    changes = workspace.read("order_changes")
    deleted_count = delete_by_keys(
        target, find_deleted_or_unknown_keys(target.read(), orders, changes, ORDER_LOG)
    )
    logger.info(
        "removed %d rows from %s, which has %d left",
        deleted_count,
        target.name,
        target.count(),
    )
    return target.read()


LINES_OF_UNDELETED_ORDERS_SQL = f"""
SELECT w.* FROM wh_order_items w LEFT JOIN ({LAST_CHANGES_SQL}) c USING (order_id)
WHERE w.order_id IS NULL
    OR coalesce(c.op <> 'D', w.order_id IN (SELECT order_id FROM source_orders))
"""


def load_latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines in two batches, keeping only the latest version of each line.

    This prevents double counting, even when a correction moves a line to another daily partition.
    The version with the latest ``etl_time`` is kept regardless of batch order.
    """
    workspace = Workspace(spark, data_dir)
    lines = to_warehouse_lines(workspace.read("order_item_daily"))
    target = workspace.table("lines", ["p"])
    in_first_batch = col("etl_time") < wall_clock(WAREHOUSE_LOADED_AT)
    for batch in (lines.filter(in_first_batch), lines.filter(~in_first_batch)):
        upsert(target, batch, ["line_id"], "etl_time")
    return target.read()


LATEST_LINE_VERSIONS_SQL = f"""
{WAREHOUSE_LINES_SQL} QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY etl_time DESC) = 1
"""


def load_additive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each ingestion month's lines to the daily store totals, then replay the first batch.

    Totals cannot be deleted and reloaded like detail rows. For idempotency, each batch has a label
    and is skipped if that label was already applied, so the replay is a no-op.
    """
    workspace = Workspace(spark, data_dir)
    lines = workspace.read("order_item_daily").withColumns(
        {
            "month": trunc("cdate", "month"),
            "row_count": lit(1),
            "last_etl_time": col("etl_time"),
        }
    )
    totals = RunningTotals(
        workspace.table("store_totals", ["month"]),
        key=["month", "cdate", "store_id"],
        combine={
            "row_count": F.sum,
            "qty": F.sum,
            "hs_wq_amt": F.sum,
            "last_etl_time": F.max,
        },
    )
    totals.create_if_missing(lines)
    applied_labels = AppliedLabels(workspace.table("applied_loads"))
    etl_time = col("etl_time")
    months = sorted(
        lines.select(start_of_period(etl_time, "month")).distinct().collect()
    )
    for (month,) in months + months[:1]:
        start = wall_clock(month)
        in_month = (etl_time >= start) & (etl_time < start + expr("INTERVAL 1 MONTH"))
        totals.submit(lines.filter(in_month), f"{month:%Y-%m}", applied_labels)
    return totals.read().drop("month")


STORE_TOTALS_SQL = """
SELECT cdate, store_id, count(*) AS row_count, sum(qty)::DECIMAL(22,3) AS qty,
    sum(hs_wq_amt)::DECIMAL(28,2) AS hs_wq_amt, max(etl_time) AS last_etl_time
FROM order_item_daily GROUP BY ALL
"""


def load_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an SCD Type 2 order history table, with change IDs bounding each version's validity.

    A merge keeps only the current state. This table supports looking up an order as of any
    position in the change log.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.table("order_history")
    orders = workspace.read("source_orders")
    changes = workspace.read("order_changes")
    target.write(build_state_history(orders, changes, ORDER_LOG))
    return target.read()


ORDER_HISTORY_SQL = """
WITH events AS (
    SELECT order_id, NULL::BIGINT AS change_id, struct_pack(store_id, status, total_amt) AS state
    FROM source_orders
    UNION
    SELECT order_id, change_id,
        CASE WHEN op <> 'D' THEN struct_pack(store_id, status, total_amt) END
    FROM order_changes WHERE order_id IS NOT NULL AND op IN ('I', 'U', 'D')
), turns AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
), periods AS (
    SELECT *, lead(change_id) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST) AS ended
    FROM turns
)
SELECT order_id,
    (row_number() OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST))::INT AS version_no,
    state.store_id, state.status, state.total_amt,
    change_id AS from_change_id, ended AS to_change_id
FROM periods WHERE state IS NOT NULL
"""
