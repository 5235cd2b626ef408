"""Jobs that rebuild reporting tables from the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from tableferry.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero
from tableferry.jobs.tables import LATEST_LINES_SQL
from tableferry.jobs.workspace import Workspace
from tableferry.loads.layers import Layer, refresh_layers

# No broadcast hints: Spark picks the join strategy by size and splits skewed partitions.
_WIDE_SALES_LAYER = Layer(
    "wide_sales",
    """
    SELECT line.line_id, line.etl_time, line.cdate, line.store_id, line.item_id, line.hs_wq_amt,
        head.status AS order_status, store.store_name, store.region_name,
        item.item_name, item.category
    FROM order_item_daily AS line
    LEFT JOIN source_orders AS head ON head.order_id = line.order_id
    LEFT JOIN item_dim AS item ON item.item_id = line.item_id
    LEFT JOIN store_dim AS store ON store.store_id = line.store_id
    """,
)

_SUMMARY_LAYERS = (
    Layer(
        "sales_detail",
        """
        SELECT latest.*
        FROM (
            SELECT max_by(struct(*), etl_time) AS latest
            FROM order_item_daily
            GROUP BY line_id
        )
        WHERE latest.cdate IS NOT NULL
        """,
    ),
    Layer(
        "sales_daily",
        """
        SELECT cdate, store_id, count(*) AS line_count, sum(hs_wq_amt) AS amount
        FROM sales_detail
        GROUP BY cdate, store_id
        """,
    ),
    Layer(
        "sales_monthly",
        """
        SELECT if(grouping(region_name) = 1, 'all', 'region') AS level, sale_month, region_name,
            sum(line_count) AS line_count, count(*) AS store_days,
            CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
        FROM (
            SELECT date_format(cdate, 'yyyyMM') AS sale_month, region_name, line_count, amount
            FROM sales_daily LEFT JOIN store_dim USING (store_id)
        )
        GROUP BY GROUPING SETS ((sale_month, region_name), (sale_month))
        """,
    ),
)


def refresh_wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the denormalized table of order lines with order status, store and item attributes.

    Reports can query it without joins. Unmatched lines are kept, with nulls in the joined columns.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("order_item_daily", "source_orders", "store_dim", "item_dim")
    refresh_layers(workspace.catalog, [_WIDE_SALES_LAYER])
    return workspace.table(_WIDE_SALES_LAYER.table).read()


WIDE_SALES_SQL = """
SELECT line_id, etl_time, cdate, store_id, item_id, hs_wq_amt,
    (SELECT status FROM source_orders o WHERE o.order_id = l.order_id) AS order_status,
    store_name, region_name, item_name, category
FROM order_item_daily l LEFT JOIN store_dim USING (store_id) LEFT JOIN item_dim USING (item_id)
"""


def refresh_summary_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the detail, daily and monthly sales tables in order, and return the monthly table.

    Each layer reads the persisted upstream table, so all three are consistent. The result has one
    row per month and region, plus a total row for each month.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("order_item_daily", "store_dim")
    refresh_layers(workspace.catalog, _SUMMARY_LAYERS)
    return workspace.table(_SUMMARY_LAYERS[-1].table).read()


MONTHLY_SALES_SQL = f"""
WITH detail AS (
    SELECT strftime(cdate, '%Y%m') AS sale_month, region_name, cdate, store_id, hs_wq_amt
    FROM ({LATEST_LINES_SQL}) LEFT JOIN store_dim USING (store_id) WHERE cdate IS NOT NULL
), levels AS (
    SELECT 'region' AS level, * FROM detail
    UNION ALL SELECT 'all', * REPLACE (NULL AS region_name) FROM detail
)
SELECT level, sale_month, region_name, count(*) AS line_count,
    count(DISTINCT (cdate, store_id)) AS store_days,
    coalesce(sum(hs_wq_amt), 0)::DECIMAL(28,2) AS amount
FROM levels GROUP BY ALL
"""


def compute_month_to_date(lines: DataFrame) -> DataFrame:
    """Compute the daily amount and month-to-date amount and order count per store and sales day.

    A running distinct count would have to keep all of a store's order IDs in state. Instead, each
    order is counted on its first day in the month, which reduces it to a running sum over at most
    31 rows per store and month.
    """
    month = trunc("cdate", "month")
    dated_lines = lines.filter(col("cdate").isNotNull())
    order_first_dates = (
        dated_lines.filter(col("order_id").isNotNull())
        .groupBy("store_id", month, "order_id")
        .agg(F.min("cdate").alias("cdate"))
    )
    daily_totals = (
        dated_lines.select("cdate", "store_id", "hs_wq_amt")
        .unionByName(
            order_first_dates.select("cdate", "store_id", "order_id"),
            allowMissingColumns=True,
        )
        .groupBy("cdate", "store_id")
        .agg(
            money_sum_or_zero("hs_wq_amt").alias("day_amt"),
            count("order_id").alias("new_orders"),
        )
    )
    mtd_window = Window.partitionBy("store_id", month).orderBy("cdate")
    return daily_totals.select(
        "cdate",
        "store_id",
        "day_amt",
        F.sum("day_amt").over(mtd_window).cast(MONEY_TOTAL_TYPE).alias("month_amt"),
        F.sum("new_orders").over(mtd_window).alias("month_orders"),
    )


def refresh_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily partitions of month-to-date sales per store.

    A late-arriving line affects every later day of its month, so all days are rebuilt together.
    """
    workspace = Workspace(spark, data_dir)
    mtd_sales = compute_month_to_date(workspace.read("order_item_daily"))
    target = workspace.table("month_to_date", ["cdate"])
    target.create_if_missing(mtd_sales.schema)
    target.overwrite(mtd_sales)
    return target.read().select(*mtd_sales.columns)


MONTH_TO_DATE_SQL = """
SELECT DISTINCT cdate, store_id,
    coalesce(sum(hs_wq_amt) OVER (PARTITION BY store_id, cdate), 0)::DECIMAL(28,2) AS day_amt,
    coalesce(sum(hs_wq_amt) OVER so_far, 0)::DECIMAL(28,2) AS month_amt,
    count(DISTINCT order_id) OVER so_far AS month_orders
FROM order_item_daily WHERE cdate IS NOT NULL
WINDOW so_far AS (PARTITION BY store_id, date_trunc('month', cdate) ORDER BY cdate)
"""
