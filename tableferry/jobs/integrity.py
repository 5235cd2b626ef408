"""Jobs that preserve referential integrity while loading related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tableferry.frames import union_with_label, union_by_name
from tableferry.functions.times import wall_clock
from tableferry.jobs.tables import WAREHOUSE_LOADED_AT
from tableferry.jobs.workspace import Workspace
from tableferry.loads.dimensions import PLACEHOLDER_COLUMN, Dimension
from tableferry.loads.related import (
    OUTCOME_COLUMN,
    ForeignKey,
    SourceTable,
    migrate_related,
)


def migrate_related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate stores, items, orders and lines together, quarantining foreign key violations.

    This allows the target to enforce its foreign keys. Reports row counts by table, ID and
    ``outcome``, which is either ``loaded`` or the quarantine reason.
    """
    workspace = Workspace(spark, data_dir)
    store_fk = ForeignKey("store_id", "store_dim", "store")
    item_fk = ForeignKey("item_id", "item_dim", "item")
    order_fk = ForeignKey("order_id", "source_orders", "order")
    parent_order_fk = ForeignKey("parent_order_id", "source_orders", "order")
    table_keys = {
        "store_dim": ("store_id", []),
        "item_dim": ("item_id", []),
        "source_orders": ("order_id", [store_fk, parent_order_fk]),
        "order_item_daily": ("line_id", [store_fk, item_fk, order_fk]),
    }
    tables = {
        name: SourceTable(workspace.read(name), *keys)
        for name, keys in table_keys.items()
    }
    migrate_related(tables, workspace.catalog)

    def read_outcomes(name: str) -> DataFrame:
        df = union_by_name(
            workspace.table(table).read() for table in (name, f"{name}_held")
        )
        return df.select(col(tables[name].key).alias("row_id"), OUTCOME_COLUMN).fillna(
            "loaded"
        )

    outcomes = union_with_label(
        "table_name", **{name: read_outcomes(name) for name in tables}
    )
    by_outcome = outcomes.groupBy("table_name", "row_id", OUTCOME_COLUMN)
    return by_outcome.agg(count(lit(1)).alias("row_count"))


ROW_OUTCOMES_SQL = """
WITH RECURSIVE orders AS (
    SELECT order_id, parent_order_id,
        CASE WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_dim)
            THEN 'unknown_store'
        WHEN parent_order_id IS NOT NULL
            AND parent_order_id NOT IN (SELECT order_id FROM source_orders)
            THEN 'unknown_order' END AS fault
    FROM source_orders
), held(order_id) AS (
    SELECT order_id FROM orders WHERE fault IS NOT NULL
    UNION SELECT o.order_id FROM orders o JOIN held h ON o.parent_order_id = h.order_id
), outcomes(table_name, row_id, outcome) AS (
    SELECT 'store_dim', store_id, 'loaded' FROM store_dim
    UNION ALL SELECT 'item_dim', item_id, 'loaded' FROM item_dim
    UNION ALL SELECT 'source_orders', order_id,
        coalesce(fault, if(order_id IN (FROM held), 'held_order', 'loaded'))
    FROM orders
    UNION ALL SELECT 'order_item_daily', line_id,
        CASE WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_dim)
            THEN 'unknown_store'
        WHEN item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item_dim)
            THEN 'unknown_item'
        WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM source_orders)
            THEN 'unknown_order'
        WHEN order_id IN (FROM held) THEN 'held_order' ELSE 'loaded' END
    FROM order_item_daily
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
"""


def load_with_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines into a fact table with surrogate keys, in two batches.

    Late-arriving items and stores first get a placeholder dimension row, so their lines are neither
    dropped nor orphaned. Returns the facts with source IDs looked up from the stored dimensions.
    """
    workspace = Workspace(spark, data_dir)
    dimensions = {}
    fact_table = workspace.table("facts")
    for name in ("item", "store"):
        dimensions[name] = Dimension(workspace.table(name), f"{name}_id", f"{name}_key")
        dimensions[name].create(workspace.read(f"{name}_dim"))
    columns = ["line_id", "etl_time", "cdate", "hs_wq_amt"]
    lines = workspace.read("order_item_daily").select(*columns, "item_id", "store_id")
    in_first_batch = col("etl_time") < wall_clock(WAREHOUSE_LOADED_AT)
    for batch in (lines.filter(in_first_batch), lines.filter(~in_first_batch)):
        keyed_batch = batch
        for dimension in dimensions.values():
            dimension.extend(batch)
            keyed_batch = dimension.keyed(keyed_batch)
        fact_table.write(keyed_batch)

    facts = fact_table.read()
    for name, dimension in dimensions.items():
        dim_columns = [dimension.key, dimension.source_id, f"{name}_placeholder"]
        members = dimension.table.read().withColumnRenamed(
            PLACEHOLDER_COLUMN, dim_columns[-1]
        )
        facts = facts.join(members.select(*dim_columns), dimension.key, "left")
        columns += dim_columns
    return facts.select(*columns)


def _build_surrogate_keys_sql(name: str) -> str:
    return f"""
    SELECT {name}_id, row_number() OVER (ORDER BY min(load_no), {name}_id) - 1 AS {name}_key,
        min(load_no) > 0 AS {name}_placeholder
    FROM (
        SELECT NULL AS {name}_id, -1 AS load_no
        UNION ALL SELECT {name}_id, 0 FROM {name}_dim
        UNION ALL SELECT {name}_id, if(etl_time < TIMESTAMP '2025-04-22', 1, 2)
        FROM order_item_daily
    ) GROUP BY {name}_id
    """


KEYED_FACTS_SQL = f"""
SELECT line_id, etl_time, cdate, hs_wq_amt, item_key, i.item_id, item_placeholder,
    store_key, s.store_id, store_placeholder
FROM order_item_daily l
JOIN ({_build_surrogate_keys_sql("item")}) i ON i.item_id IS NOT DISTINCT FROM l.item_id
JOIN ({_build_surrogate_keys_sql("store")}) s ON s.store_id IS NOT DISTINCT FROM l.store_id
"""
