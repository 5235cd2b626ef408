"""Jobs that migrate query results, records or whole tables into the catalog."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    trim,
)

from tableferry.frames import from_tuples, union_with_label, union_by_name
from tableferry.functions.numbers import is_non_finite
from tableferry.functions.text import ascii_lower, empty_to_null
from tableferry.jobs.tables import ORDERS_SINCE, TABLE_SCHEMAS, line_totals, read_table
from tableferry.jobs.workspace import Workspace
from tableferry.loads.migrate import (
    append_with_audit,
    migrate,
    migrate_tables,
    filter_with_ancestors,
)
from tableferry.loads.routing import (
    DESTINATION_COLUMN,
    FOLDER_COLUMN,
    FanOutWriter,
    load_records,
    load_with_quarantine,
)
from tableferry.operators.constraints import (
    REASONS_COLUMN,
    ForeignKey,
    with_parent_exists_flag,
    with_violation_reasons,
)
from tableferry.operators.profile import count_null_values
from tableferry.sources.declared import apply_schema
from tableferry.sources.load_files import export_load_files, read_load_files

RECENT_ORDER_FILTER = f"create_date > TIMESTAMP_NTZ '{ORDERS_SINCE}'"

SALES_RECORD_SCHEMA = "cdate date, store_id bigint, item_id bigint, hs_wq_amt decimal(18,2), channel string"
STOCK_COUNT_SCHEMA = (
    "count_id bigint, store_no bigint, item_no bigint, count_date date, "
    "qty decimal(12,3), unit_cost decimal(12,2)"
)


def migrate_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the orders replica, including its schema, with totals per store and status.

    Use this mode when the target schema has changed. The old table stays in place until the
    new one is fully written.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("source_orders")
    target = workspace.working_copy("replica_orders")
    query = """
        SELECT store_id, status, count(*) AS order_count, sum(total_amt) AS total_amt
        FROM source_orders
        GROUP BY store_id, status
    """
    migrate(
        spark, workspace.catalog, workspace.catalog, query, target.name, mode="replace"
    )
    return target.read()


ORDER_TOTALS_SQL = """
SELECT store_id, status, count(*) AS order_count, sum(total_amt)::DECIMAL(28,2) AS total_amt
FROM source_orders GROUP BY ALL
"""


def migrate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON sales records into a typed table and quarantine malformed payloads.

    Keys and types vary between producers, so missing or invalid values become null instead of
    failing the load.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.table("sales_records")
    quarantine = workspace.table("unreadable_records")
    load_records(
        workspace.read("raw_records"),
        SALES_RECORD_SCHEMA,
        target,
        quarantine,
        keep=["record_id"],
    )
    return target.read()


def read_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw stock counts to the declared schema, counting failed casts in ``bad_fields``.

    Casting is strict: values such as ``3 kg`` or ``1e3`` become null. No rows are dropped.
    """
    stock_counts = read_table(spark, data_dir, "stock_counts")
    return apply_schema(stock_counts, STOCK_COUNT_SCHEMA, misfit_column="bad_fields")


TYPED_STOCK_COUNTS_SQL = r"""
WITH trimmed AS (
    SELECT count_id, trim(COLUMNS(* EXCLUDE (count_id, db_file)), ' ') FROM stock_counts
), typed AS (
    SELECT count_id,
        CASE WHEN store_no ~ '^[+-]?[0-9]{1,18}$' THEN TRY_CAST(store_no AS BIGINT) END AS store,
        CASE WHEN item_no ~ '^[+-]?[0-9]{1,18}$' THEN TRY_CAST(item_no AS BIGINT) END AS item,
        CASE WHEN count_date ~ '^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})$' AND count_date >= '0001'
            THEN try_strptime(replace(count_date, '-', ''), '%Y%m%d')::DATE END AS counted,
        CASE WHEN qty ~ '^[+-]?[0-9]+(\.[0-9]+)?$' THEN TRY_CAST(qty AS DECIMAL(12,3)) END AS units,
        CASE WHEN unit_cost ~ '^[+-]?[0-9]+(\.[0-9]+)?$'
            THEN TRY_CAST(unit_cost AS DECIMAL(12,2)) END AS cost,
        list_count([store_no, item_no, count_date, qty, unit_cost]) AS given
    FROM trimmed
)
SELECT count_id, store AS store_no, item AS item_no, counted AS count_date, units AS qty,
    cost AS unit_cost,
    (given - list_count([store::TEXT, item::TEXT, counted::TEXT, units::TEXT, cost::TEXT]))::INT
        AS bad_fields
FROM typed
"""


def migrate_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy tables to another catalog database and report the status and target metrics of each.

    One listed table does not exist; it fails without aborting the others.
    """
    table_names = [
        "store_dim",
        "source_orders",
        "no_such_table",
        "order_item_daily",
        "stock_counts",
    ]
    source = Workspace(spark, data_dir)
    target = Workspace(spark, data_dir)
    source.register(*(name for name in table_names if name in TABLE_SCHEMAS))
    results = migrate_tables(spark, source.catalog, target.catalog, table_names)
    report = from_tuples(
        spark,
        (
            (name, result.status, result.rows, result.message)
            for name, result in results.items()
        ),
        "table_name string, status string, source_rows bigint, message string",
    )

    def compute_table_metrics(name: str) -> DataFrame:
        target_df = target.table(name).read()
        return target_df.agg(
            lit(name).alias("table_name"),
            count(lit(1)).alias("target_rows"),
            lit(len(target_df.columns)).alias("column_count"),
            count_null_values(target_df).alias("null_cells"),
        )

    target_metrics = union_by_name(
        compute_table_metrics(name) for name, result in results.items() if result.ok
    )
    return report.join(target_metrics, "table_name", "left").select(
        "table_name", "status", "source_rows", *target_metrics.columns[1:], "message"
    )


def migrate_with_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy recent orders and, recursively, the ancestor orders they renew or replace.

    Filtering by date alone would leave dangling parent references in the target. ``hops`` is an
    order's distance from the nearest recent order.
    """
    workspace = Workspace(spark, data_dir)
    orders = workspace.read("source_orders")
    target = workspace.table("orders")
    target.write(
        filter_with_ancestors(
            orders, RECENT_ORDER_FILTER, key="order_id", parent="parent_order_id"
        )
    )
    return target.read().select("order_id", "parent_order_id", "create_date", "hops")


ORDERS_WITH_ANCESTORS_SQL = """
WITH RECURSIVE walk AS (
    SELECT order_id, parent_order_id, create_date, [order_id] AS trail
    FROM source_orders WHERE create_date > TIMESTAMP '2023-01-01'
    UNION ALL
    SELECT o.order_id, o.parent_order_id, o.create_date, list_append(trail, o.order_id)
    FROM walk JOIN source_orders o ON o.order_id = walk.parent_order_id
    WHERE NOT list_contains(trail, o.order_id)
)
SELECT order_id, parent_order_id, create_date, min(len(trail) - 1)::INT AS hops
FROM walk GROUP BY ALL
"""


def transfer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append recent orders to the replica and reconcile the transfer's row counts with the target.

    Metrics are collected during the write, so the source is read only once. Returns a single row
    whose ``consistent`` flag shows whether the counts match.
    """
    workspace = Workspace(spark, data_dir)
    recent_orders = workspace.read("source_orders").filter(RECENT_ORDER_FILTER)
    audit = append_with_audit(
        workspace.working_copy("replica_orders"), recent_orders, "total_amt"
    )
    return from_tuples(
        spark,
        [(*astuple(audit), audit.consistent)],
        "rows_read bigint, rows_written bigint, amount_written decimal(28,2), "
        "target_before bigint, target_after bigint, consistent boolean",
    )


TRANSFER_METRICS_SQL = """
SELECT count(*) AS rows_read, count(*) AS rows_written,
    sum(total_amt)::DECIMAL(28,2) AS amount_written,
    (SELECT count(*) FROM replica_orders) AS target_before,
    (SELECT count(*) FROM replica_orders) + count(*) AS target_after,
    true AS consistent
FROM source_orders WHERE create_date > TIMESTAMP '2023-01-01'
"""


def transfer_through_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders to delimited load files and load a new table from only those files.

    Use this between systems with no direct connection. A manifest records the schema and row
    count, and the round trip is lossless.
    """
    workspace = Workspace(spark, data_dir)
    export_dir = workspace.path("export")
    target = workspace.table("orders")
    export_load_files(workspace.read("source_orders"), export_dir)
    target.write(read_load_files(spark, export_dir))
    return target.read()


ALL_ORDERS_SQL = "SELECT * FROM source_orders"


def fan_out_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route order lines to one directory per store region and return totals per destination.

    This lets each region receive only its own lines. Region names are trimmed and lowercased, and
    lines without a region go to ``unassigned``.
    """
    workspace = Workspace(spark, data_dir)
    normalized_region = empty_to_null(ascii_lower(trim("region_name"))).alias(
        DESTINATION_COLUMN
    )
    store_regions = workspace.read("store_dim").select("store_id", normalized_region)
    lines = workspace.read("order_item_daily")
    lines_with_region = lines.join(store_regions, "store_id", "left").select(
        *lines.columns, DESTINATION_COLUMN
    )
    writer = FanOutWriter(workspace.table("regional_lines", [FOLDER_COLUMN]))
    writer.write(lines_with_region, coalesce(DESTINATION_COLUMN, lit("unassigned")))
    row_count, amount = line_totals()
    store_count = count_distinct("store_id").alias("store_count")
    return writer.read().groupBy(DESTINATION_COLUMN).agg(row_count, store_count, amount)


REGIONAL_TOTALS_SQL = """
SELECT coalesce(nullif(translate(trim(region_name, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), 'unassigned')
        AS destination,
    count(*) AS row_count, count(DISTINCT store_id) AS store_count,
    sum(hs_wq_amt)::DECIMAL(28,2) AS amount
FROM order_item_daily LEFT JOIN store_dim USING (store_id) GROUP BY ALL
"""


def validated_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders that meet the target's stricter constraints and quarantine the rest with reasons.

    A single invalid row would otherwise fail the whole load at the target. Returns each order's
    ``destination`` and all the rules it violates.
    """
    workspace = Workspace(spark, data_dir)
    store_fk = ForeignKey(
        workspace.read("source_orders"),
        "store_id",
        workspace.read("store_dim"),
        "store_id",
    )
    violations = {
        "missing_store": col("store_id").isNull(),
        "unknown_store": col("store_id").isNotNull() & ~col("store_known"),
        "missing_date": col("create_date").isNull(),
        "amount_overflow": F.abs("total_amt") >= 10**10,
        "bad_number": is_non_finite(col("weight_kg")),
        "note_too_long": octet_length("note") > 4000,
    }
    validated_orders = with_violation_reasons(
        with_parent_exists_flag(store_fk, "store_known"), violations
    ).drop("store_known")
    target = workspace.table("orders")
    quarantine = workspace.table("quarantined_orders")
    load_with_quarantine(validated_orders, target, quarantine)
    routed_orders = union_with_label(
        DESTINATION_COLUMN, target=target.read(), quarantine=quarantine.read()
    )
    return routed_orders.select("order_id", DESTINATION_COLUMN, REASONS_COLUMN)


ORDER_VIOLATIONS_SQL = """
WITH checked AS (
    SELECT order_id, nullif(concat_ws(',',
        CASE WHEN store_id IS NULL THEN 'missing_store'
            WHEN store_id NOT IN (SELECT store_id FROM store_dim) THEN 'unknown_store' END,
        CASE WHEN create_date IS NULL THEN 'missing_date' END,
        CASE WHEN abs(total_amt) >= 10000000000 THEN 'amount_overflow' END,
        CASE WHEN NOT isfinite(weight_kg) THEN 'bad_number' END,
        CASE WHEN strlen(note) > 4000 THEN 'note_too_long' END), '') AS reasons
    FROM source_orders
)
SELECT order_id, if(reasons IS NULL, 'target', 'quarantine') AS destination, reasons FROM checked
"""
