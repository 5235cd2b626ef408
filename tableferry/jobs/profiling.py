"""Jobs that profile a source before migration: columns, keys, skew and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from tableferry.connections.dialects import MYSQL, ORACLE, POSTGRESQL, SQL_SERVER
from tableferry.functions.numbers import floor_div
from tableferry.functions.times import seconds_between
from tableferry.jobs.tables import read_table
from tableferry.operators import sketches
from tableferry.operators.profile import profile_columns
from tableferry.plans.columns import propose_columns
from tableferry.plans.ranges import compute_batch_ranges, estimate_split_points
from tableferry.sources.records import infer_columns


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a column type for each key in the JSON sales records and report when it appeared.

    The result is a draft target schema. A key first seen recently indicates schema drift from a
    producer.
    """
    records = read_table(spark, data_dir, "raw_records")
    return infer_columns(records, record_id="record_id", received="received_at")


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each orders column: null count, distinct count, maximum length and integer digits.

    The statistics are exact and show which columns can be keys, be non-nullable, or use a narrower
    type in the target.
    """
    return profile_columns(read_table(spark, data_dir, "source_orders"))


_NUMBER_SIZES_SQL = (
    "NULL, NULL, length(trunc(max(abs({0}::DECIMAL(38,2))))::HUGEINT::TEXT)"
)
_TEXT_SIZES_SQL = "max(length({0})), max(strlen({0})), NULL"
_NO_SIZES_SQL = "NULL, NULL, NULL"

ORDER_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, nulls AS null_count, distincts AS distinct_count,
        chars::INT AS max_chars, bytes::INT AS max_bytes, digits::INT AS whole_digits
    FROM (SELECT count(*) - count({name}), count(DISTINCT {name}), {sizes_sql.format(name)}
        FROM source_orders) AS measured(nulls, distincts, chars, bytes, digits)
    """
    for name, sizes_sql in {
        "order_id": _NUMBER_SIZES_SQL,
        "parent_order_id": _NUMBER_SIZES_SQL,
        "store_id": _NUMBER_SIZES_SQL,
        "status": _TEXT_SIZES_SQL,
        "create_date": _NO_SIZES_SQL,
        "update_time": _NO_SIZES_SQL,
        "total_amt": _NUMBER_SIZES_SQL,
        "weight_kg": _NO_SIZES_SQL,
        "is_paid": _NO_SIZES_SQL,
        "receipt_sig": "NULL, max(octet_length({0})), NULL",
        "note": _TEXT_SIZES_SQL,
    }.items()
)


def propose_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose column types sized to the orders data for each SQL dialect.

    Text columns created with these types can be indexed, unlike those in a table that a load
    creates automatically.
    """
    orders = read_table(spark, data_dir, "source_orders")
    return propose_columns(orders, [MYSQL, ORACLE, POSTGRESQL, SQL_SERVER])


def plan_batch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order lines into order ID ranges of about 10,000 rows each.

    The IDs are too skewed for equal-width ranges. No order spans batches, so each batch can be
    committed or retried independently.
    """
    return compute_batch_ranges(
        read_table(spark, data_dir, "order_item_daily"), "order_id", 10_000
    )


BATCH_RANGES_SQL = """
SELECT if(order_id IS NULL, 0, (place - 1) // 10000 + 1) AS batch_no,
    min(order_id) AS low_key, max(order_id) AS high_key, count(*) AS row_count
FROM (SELECT order_id, rank() OVER (ORDER BY order_id NULLS LAST) AS place FROM order_item_daily)
GROUP BY ALL
"""


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the order IDs that split the orders into 16 equal-sized partitions.

    A single scan with no sort gives bounds that are accurate enough for parallel reads.
    """
    return estimate_split_points(
        read_table(spark, data_dir, "source_orders"), "order_id", 16
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct line, order and item counts per day and overall.

    A day with far more rows than distinct lines was probably loaded twice.
    """
    keys_by_alias = {
        "approx_lines": "line_id",
        "approx_orders": "order_id",
        "approx_items": "item_id",
    }
    lines = read_table(spark, data_dir, "order_item_daily")
    counts = sketches.estimate_distinct_counts(lines, "cdate", keys_by_alias)
    level = when(col("overall"), "all").otherwise("day")
    return counts.select(level.alias("level"), "cdate", "row_count", *keys_by_alias)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, items and orders that account for at least 1% of all order lines.

    A hot key skews its partition or bucket, so its column is a poor choice for partitioning a load.
    """
    lines = read_table(spark, data_dir, "order_item_daily")
    return sketches.find_frequent_values(
        lines, ["store_id", "item_id", "order_id"], share=0.01
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per store, in minutes since the start of the sales day.

    The upper quantiles indicate the lookback window that a daily refresh needs.
    """
    lines = read_table(spark, data_dir, "order_item_daily").filter(
        col("cdate").isNotNull()
    )
    lag_seconds = floor(
        seconds_between(col("cdate").cast("timestamp_ntz"), col("etl_time"))
    )
    quantiles = {"p50_minutes": 0.5, "p95_minutes": 0.95, "p99_minutes": 0.99}
    return sketches.estimate_quantiles(
        lines, "store_id", floor_div(lag_seconds.cast("bigint"), 60), quantiles
    )
