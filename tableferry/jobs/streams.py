"""The retailer's streaming loads.

Each function takes a stream with a schema from :data:`tableferry.jobs.tables.TABLE_SCHEMAS` and
returns a load that is ready to start. Its tables are created in the given catalog database.
Late data is never dropped, and results are unaffected by arrival order or restarts.

A micro-batch appends where possible and otherwise overwrites the affected partitions. For loads
that accept ``period``, choose ``day``, ``week`` or ``month`` so that a partition is not much larger
than a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    to_date,
    when,
)

from tableferry.frames import to_struct_type
from tableferry.functions.times import (
    seconds_between,
    start_of_hour,
    start_of_period,
    wall_clock,
)
from tableferry.jobs.tables import ORDER_LOG, to_warehouse_lines
from tableferry.loads.merge import append_new_keys
from tableferry.loads.totals import RunningTotals
from tableferry.loads.versions import VersionedTable
from tableferry.monitoring import incidents
from tableferry.scratch import ScratchDirectory
from tableferry.settings import tune_for_narrow_rows
from tableferry.sources.records import check_required_keys
from tableferry.stores import Catalog, RangedTable
from tableferry.streaming import StreamingLoad, append_once, keep_latest, keep_totals

_REQUIRED_KEYS = ("cdate", "store_id", "item_id", "hs_wq_amt")
_LATE_THRESHOLD_SECONDS = 300


def append_line_versions(
    lines: DataFrame, catalog: Catalog, table: str = "line_versions"
) -> StreamingLoad:
    """Append each order line version to its daily partition, skipping duplicates."""
    target = catalog.table(table, partition_by=["p"])
    return StreamingLoad(
        to_warehouse_lines(lines), append_once(target, ["line_id", "etl_time"])
    )


def keep_item_sales(
    lines: DataFrame, catalog: Catalog, table: str = "item_sales"
) -> StreamingLoad:
    """Maintain running totals of sales amount and line count by day, store and item."""
    key = ["cdate", "store_id", "item_id"]
    totals = RunningTotals(
        catalog.table(table, partition_by=["cdate"]),
        key,
        {"hs_wq_amt": F.sum, "row_count": F.sum},
    )
    measures = lines.select(*key, "hs_wq_amt", lit(1).alias("row_count"))
    return StreamingLoad(measures, keep_totals(totals))


def get_order_replica(
    catalog: Catalog, table: str = "replicated_orders"
) -> VersionedTable:
    """Return the target table of :func:`replicate_orders`."""
    ranged_table = RangedTable(catalog.spark, catalog.table(table).name, "order_id")
    return VersionedTable(ranged_table, "last_change_id")


def replicate_orders(
    changes: DataFrame, catalog: Catalog, table: str = "replicated_orders"
) -> StreamingLoad:
    """Replicate the latest change for each order.

    Deleted orders are kept as tombstones so that older, late-arriving changes cannot restore them.
    Each micro-batch is appended to the matching id ranges, which are compacted periodically.
    """
    states = ORDER_LOG.effective(changes).select(
        "order_id",
        col("change_id").alias("last_change_id"),
        "changed_at",
        ORDER_LOG.is_delete.alias("is_deleted"),
        *(
            when(~ORDER_LOG.is_delete, col(name)).alias(name)
            for name in ORDER_LOG.values
        ),
    )
    return StreamingLoad(states, keep_latest(get_order_replica(catalog, table)))


def screen_records(
    records: DataFrame,
    catalog: Catalog,
    table: str = "complete_records",
    quarantine: str = "quarantined_records",
    *,
    period: str = "week",
) -> StreamingLoad:
    """Append complete sales records to ``table`` and quarantine the rest, skipping duplicates."""
    write_target, write_quarantine = (
        append_once(catalog.table(name, partition_by=["period"]), ["record_id"])
        for name in (table, quarantine)
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with ScratchDirectory(batch_df.sparkSession) as scratch:
            staged_df = scratch.stage(batch_df).rows
            write_target(
                staged_df.filter(col("reason").isNull()).drop("reason"), batch_label
            )
            write_quarantine(staged_df.filter(col("reason").isNotNull()), batch_label)

    with_period = records.withColumn(
        "period", start_of_period(col("received_at"), period)
    )
    return StreamingLoad(
        check_required_keys(with_period, _REQUIRED_KEYS), process_batch
    )


def track_differences(
    source: DataFrame,
    warehouse: DataFrame,
    catalog: Catalog,
    table: str = "open_differences",
    *,
    period: str = "week",
) -> StreamingLoad:
    """Maintain a table of the line versions whose row counts differ between two streams.

    Each micro-batch's counts are appended to ``<table>_counts``, since a reconciled version can
    diverge again. Only the versions in the micro-batch are re-aggregated. A larger micro-batch or
    period increases the number of tasks rather than their size.
    """
    key = ["line_id", "etl_time", "period"]
    measures = ["source_rows", "target_rows"]
    sums = [F.sum(name).alias(name) for name in measures]
    counts_table = catalog.table(f"{table}_counts", partition_by=["period"])
    differences_table = catalog.table(table, partition_by=["period"])

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        spark = batch_df.sparkSession
        count_log = counts_table.on(spark)
        target = differences_table.on(spark)
        with ScratchDirectory(spark) as scratch, tune_for_narrow_rows(
            spark, batch_df.count()
        ):
            staged = scratch.stage(
                batch_df.groupBy(*key).agg(*sums),
                periods=collect_set("period"),
                span=array(F.min("etl_time"), F.max("etl_time")),
            )
            target.create_if_missing(staged.rows.schema)
            if not staged.count:
                return
            count_log.write(staged.rows.withColumn("delivery", lit(batch_label)))
            periods = staged.metrics["periods"]
            time_range = map(wall_clock, staged.metrics["span"])
            counts = count_log.read(periods).filter(
                col("etl_time").between(*time_range)
            )
            # Deduplicate, since a replayed micro-batch appends the same rows with the same label.
            totals = (
                counts.join(staged.rows, key, "left_semi")
                .distinct()
                .groupBy(*key)
                .agg(*sums)
            )
            unaffected = target.read(periods).join(staged.rows, key, "left_anti")
            mismatches = totals.filter(col("source_rows") != col("target_rows"))
            # The log has every version in the batch or target, so its size bounds each join side.
            with tune_for_narrow_rows(spark, count_log.read(periods).count()):
                target.overwrite(unaffected.unionByName(mismatches), periods)

    def to_version_counts(lines: DataFrame, **increments: int) -> DataFrame:
        period_col = start_of_period(col("etl_time"), period).alias("period")
        count_cols = (lit(value).alias(name) for name, value in increments.items())
        return lines.select("line_id", "etl_time", period_col, *count_cols)

    source_counts = to_version_counts(source, source_rows=1, target_rows=0)
    return StreamingLoad(
        source_counts.union(to_version_counts(warehouse, source_rows=0, target_rows=1)),
        process_batch,
    )


def monitor_lag(
    changes: DataFrame, catalog: Catalog, table: str = "hourly_lag"
) -> StreamingLoad:
    """Maintain hourly change counts and arrival lag metrics by event time.

    Per-change lags are deduplicated into ``<table>_changes`` so that no change is counted twice.
    The hourly metrics of each day affected by a micro-batch are recomputed from that table.
    """
    changes_table = catalog.table(f"{table}_changes", partition_by=["day"])
    hourly_table = catalog.table(table, partition_by=["day"])

    def process_batch(batch_df: DataFrame, _: str) -> None:
        days = append_new_keys(
            changes_table.on(batch_df.sparkSession), batch_df, ["change_id"]
        )
        by_hour = changes_table.read(days).groupBy("hour_start", "day")
        metrics = by_hour.agg(
            count(lit(1)).alias("change_count"),
            count_if(col("lag") > _LATE_THRESHOLD_SECONDS).alias("late_count"),
            F.max("lag").alias("max_lag_seconds"),
            (F.sum("lag") / count(lit(1))).alias("mean_lag_seconds"),
        )
        hourly_table.create_if_missing(metrics.schema)
        if days:
            hourly_table.overwrite(metrics, days)

    changed_at = col("changed_at")
    lags = changes.select(
        "change_id",
        start_of_hour(changed_at).alias("hour_start"),
        floor(seconds_between(changed_at, col("arrived_at")))
        .cast("bigint")
        .alias("lag"),
        to_date(changed_at).alias("day"),
    )
    return StreamingLoad(lags, process_batch)


def track_incidents(
    runs: DataFrame,
    jobs: DataFrame,
    catalog: Catalog,
    table: str = "incidents",
    *,
    period: str = "week",
) -> StreamingLoad:
    """Maintain incidents per target connection. A late-arriving failure may merge two incidents.

    ``jobs`` is a static DataFrame. Failure aggregates are stored in ``<table>_slots``, from which
    only the incidents a micro-batch can affect are recomputed. Incidents are partitioned by the
    ``period`` of their last failure to avoid rewriting the files of closed incidents.
    """
    slots = RunningTotals(
        catalog.table(f"{table}_slots", partition_by=["period"]),
        [*incidents.SLOT_KEY, "period"],
        incidents.SLOT_AGGREGATIONS,
    )
    target = catalog.table(table, partition_by=["period"])
    start_period, end_period = (
        start_of_period(col(name), period) for name in ("first_start", "last_start")
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        target.create_if_missing(
            to_struct_type(f"{incidents.INCIDENT_SCHEMA}, period date")
        )
        summaries = incidents.aggregate_failures_by_slot(batch_df, jobs).withColumn(
            "period", start_period
        )
        if not (
            batch_periods := slots.on(batch_df.sparkSession).add(summaries, batch_label)
        ):
            return
        earliest, latest = batch_df.agg(
            F.min("started_at"), F.max("started_at")
        ).first()
        window_start = wall_clock(earliest) - lit(incidents.INCIDENT_GAP)
        window_end = wall_clock(latest) + lit(incidents.INCIDENT_GAP)
        in_window = (col("last_start") >= window_start) & (
            col("first_start") <= window_end
        )
        candidates = target.read().filter(
            col("period") >= start_of_period(window_start, period)
        )
        reopened_spans = (
            candidates.filter(in_window)
            .select(start_period, end_period)
            .distinct()
            .collect()
        )
        periods_to_read = {
            *batch_periods,
            *(day for span in reopened_spans for day in span),
        }
        min_period, max_period = (
            to_date(wall_clock(day))
            for day in (min(periods_to_read), max(periods_to_read))
        )
        recomputed = incidents.group_into_incidents(
            slots.read().filter(col("period").between(min_period, max_period))
        )
        # A recomputed incident ends at a failure in this batch or where a reopened incident ended.
        periods_to_write = {*batch_periods, *(end for _, end in reopened_spans)}
        unaffected = target.read(periods_to_write).filter(~in_window)
        recomputed = recomputed.filter(in_window).withColumn("period", end_period)
        target.overwrite(unaffected.unionByName(recomputed), periods_to_write)

    return StreamingLoad(incidents.failed_runs(runs), process_batch)
