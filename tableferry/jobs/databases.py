"""Jobs that read from or write to relational databases.

Jobs with a database source take that database as an argument instead of a data directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.errors import SchemaMismatch
from tableferry.functions.times import wall_clock
from tableferry.jobs.tables import (
    ORDERS_SINCE,
    REPLICA_LOADED_AT,
    SALES_DAY,
    SALES_DAY_PARTITION,
)
from tableferry.jobs.workspace import Workspace
from tableferry.loads.imports import refresh
from tableferry.loads.migrate import migrate
from tableferry.operators.nesting import flatten_structs, unnest_array
from tableferry.sources.sqlite import read_sqlite
from tableferry.stores import Batching, Catalog, Database, Written
from tableferry.stores.sqlite import export_sqlite_files

# Parallel read settings. Keys can be skewed: an order may have many lines, and an item many sales.
BY_ORDER = Batching(split_by="order_id")
BY_ORDER_AND_LINE = Batching(split_by="order_id", spread_by="line_id")
BY_ITEM_AND_STORE = Batching(split_by="item_id", spread_by="store_id")

_SALES_DAY_FILTER = f"cdate = DATE '{SALES_DAY}'"


def copy_recent_orders(
    source: Database, source_table: str, target: Database, table: str
) -> Written:
    """Append recent orders to a table in another database, pushing the filter down to the source."""
    query = f"SELECT * FROM {source_table} WHERE create_date > {source.literal(ORDERS_SINCE)}"
    return migrate(source.spark, source, target, query, table, batching=BY_ORDER)


def copy_order_lines(
    source: Database, source_table: str, target: Database, table: str
) -> Written:
    """Copy all order lines to an empty table in another database, in batches of 10,000."""
    query = f"SELECT * FROM {source_table}"
    batching = replace(BY_ORDER_AND_LINE, direct=True)
    return migrate(source.spark, source, target, query, table, batching=batching)


def ingest_orders(
    source: Database, source_table: str, catalog: Catalog, table: str
) -> Written:
    """Ingest orders from a database into a catalog table partitioned by creation month."""
    return migrate(
        source.spark,
        source,
        catalog,
        f"SELECT * FROM {source_table}",
        table,
        batching=BY_ORDER,
        derived={"create_month": "date_format(to_date(create_date), 'yyyyMM')"},
        partition_by=["create_month"],
    )


def build_item_sales_query(table: str, condition: str = "true") -> str:
    """Build a query that sums order line amounts by day, store and item."""
    return f"""
        SELECT cdate, store_id, item_id, CAST(sum(hs_wq_amt) AS DECIMAL(28,2)) AS hs_wq_amt
        FROM {table}
        WHERE {condition}
        GROUP BY cdate, store_id, item_id
    """


def migrate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one day's sales by store and item in the catalog, and append them to a database.

    Reports query the small aggregate table instead of the order lines. The job creates and returns
    that table. All lines are counted, including duplicates and refunds.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("order_item_daily")
    target = workspace.database("target")
    table = workspace.unique("item_sales")
    query = build_item_sales_query("order_item_daily", _SALES_DAY_FILTER)
    migrate(spark, workspace.catalog, target, query, table)
    return target.table(table, batching=BY_ITEM_AND_STORE).read()


DAILY_SALES_SQL = """
SELECT cdate, store_id, item_id, sum(hs_wq_amt)::DECIMAL(28,2) AS hs_wq_amt
FROM order_item_daily WHERE cdate = DATE '2025-04-20' GROUP BY ALL
"""


def refresh_daily_sales_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one day's item sales in a database table, twice to simulate a scheduler retry.

    Unlike an append, this is idempotent: the day's rows are deleted and reinserted in a single
    transaction. Returns the full table.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("wh_order_items", "order_item_daily")
    database = workspace.database("target")
    table = workspace.unique("item_sales")
    migrate(
        spark,
        workspace.catalog,
        database,
        build_item_sales_query("wh_order_items"),
        table,
    )
    query = build_item_sales_query(
        workspace.table("order_item_daily").name, _SALES_DAY_FILTER
    )
    for _ in range(2):
        refresh(
            spark,
            query,
            table,
            SALES_DAY_PARTITION,
            date_column="cdate",
            connection=database,
        )
    return database.table(table, batching=BY_ITEM_AND_STORE).read()


REFRESHED_ITEM_SALES_SQL = f"""
SELECT cdate, store_id, item_id, sum(hs_wq_amt)::DECIMAL(28,2) AS hs_wq_amt
FROM wh_order_items WHERE cdate IS DISTINCT FROM DATE '2025-04-20' GROUP BY ALL
UNION ALL {DAILY_SALES_SQL}
"""


def merge_orders_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a database replica only the orders that changed since it was loaded.

    Each changed order replaces all existing rows with its ID. The merge is a single transaction.
    """
    workspace = Workspace(spark, data_dir)
    replica, orders = (
        workspace.read(name).select(
            "order_id", "store_id", "status", "total_amt", "update_time"
        )
        for name in ("replica_orders", "source_orders")
    )
    target = workspace.database("target").table(
        workspace.unique("orders"), batching=BY_ORDER
    )
    target.write(replica)
    changed_orders = orders.filter(col("update_time") >= wall_clock(REPLICA_LOADED_AT))
    target.merge(changed_orders, ["order_id"])
    return target.read()


ORDERS_MERGED_BY_KEY_SQL = """
WITH changed AS (SELECT * FROM source_orders WHERE update_time >= TIMESTAMP '2025-04-24')
SELECT order_id, store_id, status, total_amt, update_time
FROM (FROM changed UNION ALL FROM replica_orders ANTI JOIN changed USING (order_id))
"""


def append_with_insert_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append recent orders to a populated database table using only ``SELECT`` and ``INSERT``.

    Many ETL accounts have no other privileges. That rules out a staging table, so the increase in
    row count is validated against the number of rows sent instead. Returns the full table.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("source_orders")
    database = workspace.database("target")
    table = workspace.unique("orders")
    database.table(table).write(workspace.read("replica_orders"))
    query = f"SELECT * FROM source_orders WHERE create_date > TIMESTAMP_NTZ '{ORDERS_SINCE}'"
    migrate(
        spark,
        workspace.catalog,
        database,
        query,
        table,
        batching=Batching(insert_only=True),
    )
    return database.table(table, batching=BY_ORDER).read()


ORDERS_AFTER_APPEND_SQL = """
SELECT * REPLACE (CASE WHEN isfinite(weight_kg) THEN weight_kg END AS weight_kg)
FROM (FROM replica_orders UNION ALL FROM source_orders WHERE create_date > TIMESTAMP '2023-01-01')
"""


def migrate_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the item dimension to a database, flattening it when the nested schema is rejected.

    The result has one row per barcode. Items without barcodes are preserved as a single row with
    ``barcode_no`` 0.
    """
    workspace = Workspace(spark, data_dir)
    items = workspace.read("item_dim")
    table = workspace.unique("item_barcodes")
    batching = Batching(split_by="item_id", spread_by="barcode_no")
    target = workspace.database("target").table(table, batching=batching)
    try:
        target.write(items)
    except SchemaMismatch:
        keys = ["item_id", "barcode_no", "barcode"]
        barcodes = unnest_array(
            items, "barcodes", position="barcode_no", element="barcode"
        )
        target.write(
            flatten_structs(barcodes.select(*keys, *barcodes.drop(*keys).columns))
        )
    return target.read()


ITEM_BARCODES_SQL = """
WITH numbered AS (
    SELECT *, unnest(CASE WHEN len(barcodes) > 0 THEN range(1, len(barcodes) + 1) ELSE [0] END) AS n
    FROM item_dim
)
SELECT item_id, n::INT AS barcode_no, barcodes[n] AS barcode, item_name, category, list_price,
    pack.unit AS pack_unit, pack.per_case AS pack_per_case
FROM numbered
"""


def export_store_sales_to_sqlite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily sales to one SQLite file per store for offline use.

    Each file has one row per day, and the files are written and read back in parallel. Dates and
    decimals keep their types on the round trip, although SQLite has no native type for either.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("order_item_daily")
    query = """
        SELECT cdate, store_id, count(*) AS row_count, sum(qty) AS qty,
            sum(hs_wq_amt) AS hs_wq_amt, max(etl_time) AS last_etl_time
        FROM order_item_daily
        GROUP BY cdate, store_id
    """
    sales = workspace.catalog.query(query)
    output_dir = workspace.path("store_files")
    if not export_sqlite_files(sales, output_dir, "store_sales", col("store_id")):
        return sales.limit(0)
    return read_sqlite(spark, output_dir, "store_sales")


STORE_SALES_SQL = """
SELECT cdate, store_id, count(*) AS row_count, sum(qty)::DECIMAL(22,3) AS qty,
    sum(hs_wq_amt)::DECIMAL(28,2) AS hs_wq_amt, max(etl_time) AS last_etl_time
FROM order_item_daily GROUP BY ALL
"""
