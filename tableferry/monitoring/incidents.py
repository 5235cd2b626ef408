"""Sessionization of failed runs into incidents per target connection.

Failures are pre-aggregated into time slots as wide as the incident gap. An incident boundary
cannot fall between failures in the same slot, so slot aggregates can be merged in any order and
are sufficient to derive incidents, regardless of how many runs a connection has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lit, when

from tableferry.functions.numbers import floor_div
from tableferry.functions.outcomes import reports_error
from tableferry.functions.times import epoch_micros

INCIDENT_GAP = timedelta(minutes=30)
INCIDENT_SCHEMA = (
    "target_db string, first_start timestamp_ntz, last_start timestamp_ntz, "
    "failed_runs bigint, failed_jobs bigint"
)

# Grouping key and aggregate functions for merging slot summaries.
SLOT_KEY = ("target_db", "slot", "job_id")
SLOT_AGGREGATIONS = {"first_start": F.min, "last_start": F.max, "failed_runs": F.sum}


def failed_runs(runs: DataFrame) -> DataFrame:
    """Return ``job_id`` and ``started_at`` for runs that reported an error."""
    return runs.filter(reports_error(col("out_line"))).select("job_id", "started_at")


def aggregate_failures_by_slot(
    failures: DataFrame, jobs: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Aggregate the output of :func:`failed_runs` by connection, time slot and job."""
    slot = floor_div(epoch_micros(col("started_at")), gap // timedelta(microseconds=1))
    summaries = failures.groupBy("job_id", slot.alias("slot")).agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        count(lit(1)).alias("failed_runs"),
    )
    targets = jobs.select("job_id", "target_db").filter(col("target_db").isNotNull())
    return summaries.join(targets, "job_id")


def group_into_incidents(slots: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Group a connection's consecutive failures into one incident if at most ``gap`` apart."""
    slot_bounds = slots.groupBy("target_db", "slot").agg(
        F.min("first_start").alias("opens"), F.max("last_start").alias("closes")
    )
    # Window partitions have one row per slot with failures, so the time range bounds their size.
    window = Window.partitionBy("target_db").orderBy("slot")
    within_gap = col("opens") - lag("closes").over(window) <= lit(gap)
    start_flags = slot_bounds.withColumn("starts", when(within_gap, 0).otherwise(1))
    incident_ids = start_flags.select(
        "target_db", "slot", F.sum("starts").over(window).alias("incident")
    )
    return (
        slots.join(incident_ids, ["target_db", "slot"])
        .groupBy("target_db", "incident")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("failed_runs").alias("failed_runs"),
            count_distinct("job_id").alias("failed_jobs"),
        )
        .drop("incident")
    )
