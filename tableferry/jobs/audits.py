"""Jobs that reconcile targets with their sources and validate key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tableferry.functions.numbers import MONEY_TOTAL_TYPE, floor_div, money_sum_or_zero
from tableferry.jobs.tables import (
    LATEST_LINES_SQL,
    WAREHOUSE_LINES_SQL,
    read_table,
    read_tables,
    to_warehouse_lines,
)
from tableferry.operators import reconcile
from tableferry.operators.constraints import (
    ForeignKey,
    find_duplicate_keys,
    find_orphan_keys,
)
from tableferry.operators.keys import get_latest_per_key

_ORDER_VALUE_COLUMNS = (
    "parent_order_id",
    "store_id",
    "status",
    "create_date",
    "update_time",
    "total_amt",
    "weight_kg",
    "is_paid",
    "receipt_sig",
    "note",
)


def _read_source_and_replica(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "source_orders", "replica_orders")


def reconcile_partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and amounts per partition between the source and the warehouse.

    This is the cheapest post-load check and shows which days need investigation. Target rows are
    grouped by their stored partition, regardless of their date column.
    """
    source = to_warehouse_lines(read_table(spark, data_dir, "order_item_daily"))
    target = read_table(spark, data_dir, "wh_order_items")
    return reconcile.compare_totals(source, target, by="p", amount="hs_wq_amt")


PARTITION_TOTALS_SQL = f"""
WITH s AS (SELECT p, count(*) AS n, sum(hs_wq_amt) AS amt FROM ({WAREHOUSE_LINES_SQL}) GROUP BY p),
t AS (SELECT p, count(*) AS n, sum(hs_wq_amt) AS amt FROM wh_order_items GROUP BY p)
SELECT coalesce(s.p, t.p) AS p, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
    coalesce(s.amt, 0)::DECIMAL(28,2) AS source_amt,
    coalesce(t.amt, 0)::DECIMAL(28,2) AS target_amt,
    CASE WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'extra'
        WHEN s.n <> t.n THEN 'rows_differ' WHEN source_amt <> target_amt THEN 'amount_differs'
        ELSE 'equal' END AS verdict
FROM s FULL JOIN t ON s.p IS NOT DISTINCT FROM t.p
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that are missing, extra, changed or duplicated in the replica.

    Matching totals can hide row-level errors. The result has a ``verdict`` for each mismatched
    order and can be used to drive a repair.
    """
    comparison = reconcile.compare_keys(
        *_read_source_and_replica(spark, data_dir), "order_id"
    )
    return comparison.filter(col("verdict") != "right")


MISMATCHED_ORDERS_SQL = """
WITH keys AS (
    SELECT coalesce(s.order_id, r.order_id) AS id, count(s.order_id) AS in_source,
        count(r.order_id) AS target_rows, count(*) FILTER (s IS NOT DISTINCT FROM r) AS equal_rows
    FROM source_orders s FULL JOIN replica_orders r ON s.order_id = r.order_id GROUP BY ALL
)
SELECT id AS order_id,
    CASE WHEN target_rows = 0 THEN 'missing' WHEN in_source = 0 THEN 'extra'
        WHEN equal_rows < target_rows THEN 'changed' ELSE 'repeated' END AS verdict,
    target_rows, equal_rows
FROM keys WHERE target_rows <> 1 OR equal_rows <> 1
"""


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost, gained or altered in each column of the orders replica.

    Mismatches concentrated in one column point to the root cause, such as a data type that
    truncates strings or rounds numbers.
    """
    return reconcile.compare_columns(
        *_read_source_and_replica(spark, data_dir), "order_id"
    )


COLUMN_MISMATCHES_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS compared,
        count(*) FILTER (s.{column} IS NOT NULL AND r.{column} IS NULL) AS lost,
        count(*) FILTER (s.{column} IS NULL AND r.{column} IS NOT NULL) AS gained,
        count(*) FILTER (s.{column} <> r.{column}) AS altered,
        min(order_id) FILTER (s.{column} IS DISTINCT FROM r.{column}) AS first_order_id
    FROM source_orders s JOIN replica_orders r USING (order_id)
    """ for column in _ORDER_VALUE_COLUMNS)


def reconcile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica orders using one compact fingerprint per range of 1,000 IDs.

    Each side computes its fingerprints independently, so remote systems can narrow down
    mismatches without transferring rows.
    """
    key_range = floor_div(col("order_id"), 1000).alias("key_range")
    return reconcile.compare_fingerprints(
        *_read_source_and_replica(spark, data_dir), key_range
    )


def sampled_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the replica's mismatch rate from a deterministic 10% sample of order IDs.

    Use this to decide whether a full reconciliation is worth the cost.
    """
    return reconcile.estimate_mismatch_rate(
        *_read_source_and_replica(spark, data_dir), "order_id", 0.1
    )


def missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the orders missing from the replica into the fewest ID ranges to backfill.

    Rows are usually lost in whole batches, so a few range queries on the source can recover them.
    """
    return reconcile.find_missing_ranges(
        *_read_source_and_replica(spark, data_dir), "order_id"
    )


MISSING_RANGES_SQL = """
WITH numbered AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS n FROM source_orders),
missing AS (
    SELECT order_id, n - row_number() OVER (ORDER BY order_id) AS island
    FROM numbered ANTI JOIN replica_orders USING (order_id)
)
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, count(*) AS missing_rows
FROM missing GROUP BY island
"""


def duplicate_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line IDs in the warehouse and classify them as ``repeat`` or ``conflict``.

    The warehouse does not enforce uniqueness. Repeats are exact duplicates from a double load and
    are safe to drop; conflicting versions need manual resolution.
    """
    lines = read_table(spark, data_dir, "wh_order_items")
    return find_duplicate_keys(lines, "line_id", partition="p", loaded_at="etl_time")


DUPLICATE_LINES_SQL = """
SELECT line_id, count(*) AS row_count,
    count(DISTINCT (order_id, cdate, store_id, item_id, hs_wq_amt, etl_time)) AS versions,
    count(DISTINCT [p]) AS partition_count, if(versions = 1, 'repeat', 'conflict') AS kind,
    max(etl_time) AS last_etl_time
FROM wh_order_items GROUP BY line_id HAVING count(*) > 1
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced order, store and item IDs that are missing from their parent tables.

    A target that enforces foreign keys would reject the orphan rows mid-migration.
    """
    lines, orders, stores, items = read_tables(
        spark, data_dir, "order_item_daily", "source_orders", "store_dim", "item_dim"
    )
    return find_orphan_keys(
        {
            "line_order": ForeignKey(lines, "order_id", orders, "order_id"),
            "line_store": ForeignKey(lines, "store_id", stores, "store_id"),
            "line_item": ForeignKey(lines, "item_id", items, "item_id"),
            "order_parent": ForeignKey(orders, "parent_order_id", orders, "order_id"),
        }
    )


ORPHANS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{fk_name}' AS link, {fk_column} AS missing_id, count(*) AS row_count FROM {child}
    WHERE {fk_column} IS NOT NULL AND {fk_column} NOT IN (SELECT {key} FROM {parent}) GROUP BY {fk_column}
    """
    for fk_name, child, fk_column, parent, key in (
        ("line_order", "order_item_daily", "order_id", "source_orders", "order_id"),
        ("line_store", "order_item_daily", "store_id", "store_dim", "store_id"),
        ("line_item", "order_item_daily", "item_id", "item_dim", "item_id"),
        (
            "order_parent",
            "source_orders",
            "parent_order_id",
            "source_orders",
            "order_id",
        ),
    )
)


def order_totals_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose total is null or differs from the sum of their latest line versions.

    Orders and lines are loaded into the catalog separately, so a ``difference`` can reveal errors
    that neither load's row counts would show. Orders without lines are not checked.
    """
    lines = read_table(spark, data_dir, "order_item_daily")
    line_versions = lines.select("line_id", "etl_time", "order_id", "hs_wq_amt")
    latest_lines = get_latest_per_key(line_versions, ["line_id"], "etl_time")
    line_totals = latest_lines.groupBy("order_id").agg(
        count(lit(1)).alias("line_count"),
        money_sum_or_zero("hs_wq_amt").alias("line_amt"),
    )
    order_totals = read_table(spark, data_dir, "source_orders").select(
        "order_id", "total_amt"
    )
    return (
        line_totals.join(order_totals, "order_id")
        .filter(~col("total_amt").eqNullSafe(col("line_amt")))
        .withColumn(
            "difference", (col("total_amt") - col("line_amt")).cast(MONEY_TOTAL_TYPE)
        )
    )


UNBALANCED_ORDERS_SQL = f"""
SELECT order_id, count(*) AS line_count, coalesce(sum(hs_wq_amt), 0)::DECIMAL(28,2) AS line_amt,
    total_amt, (total_amt - line_amt)::DECIMAL(28,2) AS difference
FROM ({LATEST_LINES_SQL}) JOIN source_orders USING (order_id)
GROUP BY order_id, total_amt HAVING total_amt IS DISTINCT FROM line_amt
"""
