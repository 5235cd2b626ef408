"""Schemas, readers and shared views for the retailer's tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tableferry.functions.numbers import money_sum
from tableferry.functions.times import format_partition_date
from tableferry.operators.changes import ChangeLog

# Reads use explicit schemas so that Spark does not open files to infer them during planning.
TABLE_SCHEMAS = {
    # Sales order lines, including every version received.
    "order_item_daily": """
        line_id bigint, order_id bigint, cdate date, store_id bigint, item_id bigint,
        qty decimal(12,3), hs_wq_amt decimal(18,2), channel string, remark string,
        etl_time timestamp_ntz
    """,
    # The warehouse's order lines, with the daily partition column p.
    "wh_order_items": """
        line_id bigint, order_id bigint, cdate date, store_id bigint, item_id bigint,
        hs_wq_amt decimal(18,2), etl_time timestamp_ntz, p string
    """,
    # The operational database's order table, and a replica from earlier loads with no primary key.
    **dict.fromkeys(
        ("source_orders", "replica_orders"),
        """
        order_id bigint, parent_order_id bigint, store_id bigint, status string,
        create_date timestamp_ntz, update_time timestamp_ntz, total_amt decimal(18,2),
        weight_kg double, is_paid boolean, receipt_sig binary, note string
        """,
    ),
    # The change log of source_orders.
    "order_changes": """
        change_id bigint, order_id bigint, op string, store_id bigint, status string,
        total_amt decimal(18,2), changed_at timestamp_ntz, arrived_at timestamp_ntz
    """,
    # Raw sales records received as JSON.
    "raw_records": "record_id bigint, received_at timestamp_ntz, payload string",
    # Rows from the stores' SQLite files, as strings.
    "stock_counts": """
        count_id bigint, db_file string, store_no string, item_no string, count_date string,
        qty string, unit_cost string
    """,
    "item_dim": """
        item_id bigint, item_name string, category string, list_price decimal(18,2),
        barcodes array<string>, pack struct<unit: string, per_case: int>
    """,
    "store_dim": "store_id bigint, store_name string, region_name string, opened_on date",
    # Named connections.
    "conn_registry": """
        conn_name string, db_type string, conn_server string, conn_port int, conn_httpport string,
        conn_username string, conn_password string, db_name string
    """,
    # Scheduled loads.
    "load_jobs": """
        job_id bigint, source_db string, source_sql string, source_tables array<string>,
        target_db string, target_table string
    """,
    # One row per load attempt.
    "load_runs": """
        run_id bigint, job_id bigint, partition_token string, executors int,
        started_at timestamp_ntz, finished_at timestamp_ntz, out_line string
    """,
}

# The business date that the daily jobs load, and the timestamp of the last warehouse load.
SALES_DAY = date(2025, 4, 20)
SALES_DAY_PARTITION = f"{SALES_DAY:%Y%m%d}"
WAREHOUSE_LOADED_AT = datetime(2025, 4, 22)
# Order migrations only include orders created strictly after this timestamp.
ORDERS_SINCE = datetime(2023, 1, 1)
# Timestamp of the last append to the order replica.
REPLICA_LOADED_AT = datetime(2025, 4, 24)

WAREHOUSE_COLUMNS = (
    "line_id",
    "order_id",
    "cdate",
    "store_id",
    "item_id",
    "hs_wq_amt",
    "etl_time",
)
ORDER_LOG = ChangeLog(key="order_id", values=("store_id", "status", "total_amt"))


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def to_warehouse_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the warehouse columns and any ``extra_cols``, and add the partition column ``p``."""
    return lines.select(
        *WAREHOUSE_COLUMNS, *extra_cols, format_partition_date(col("cdate")).alias("p")
    )


def line_totals(
    count_alias: str = "row_count", amount_alias: str = "amount"
) -> tuple[Column, Column]:
    """Return aggregate expressions for the row count and total amount of order lines."""
    return count(lit(1)).alias(count_alias), money_sum("hs_wq_amt").alias(amount_alias)


WAREHOUSE_LINES_SQL = f"""
SELECT {", ".join(WAREHOUSE_COLUMNS)}, strftime(cdate, '%Y%m%d') AS p FROM order_item_daily
"""

LATEST_LINES_SQL = """
SELECT * FROM order_item_daily
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY etl_time DESC) = 1
"""

LAST_CHANGES_SQL = """
SELECT * FROM order_changes WHERE order_id IS NOT NULL AND op IN ('I', 'U', 'D')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
"""
