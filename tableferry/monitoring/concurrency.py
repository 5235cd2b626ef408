"""Load concurrency metrics for each target system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, stack, struct

from tableferry.operators.ordered import OrderedRows


def compute_peak_concurrency(
    runs: DataFrame, jobs: DataFrame, *, blocks: int | None = None
) -> DataFrame:
    """Compute the peak number of concurrent runs and executors for each ``target_db``.

    Returns ``peak_runs``, the time it was first reached (``peak_at``), and ``peak_executors``.
    Runs are half-open intervals ``[start, end)``; those without a positive duration are excluded.
    A sweep line over the start and end events avoids a self-join.
    """
    targets = jobs.select("job_id", "target_db").filter(col("target_db").isNotNull())
    events = stack(lit(2), "started_at", lit(1), "finished_at", lit(-1)).alias(
        "at", "step"
    )
    deltas = (
        runs.filter(col("finished_at") > col("started_at"))
        .join(targets, "job_id")
        .select(
            "target_db",
            greatest("executors", lit(0)).cast("bigint").alias("size"),
            events,
        )
        .groupBy("target_db", "at")
        .agg(
            F.sum("step").alias("run_step"),
            F.sum(col("step") * col("size")).alias("growth"),
        )
    )
    running_totals = (
        OrderedRows.of(deltas, ["target_db"], ["at"], blocks)
        .running_total("runs", col("run_step"))
        .running_total("executors", col("growth"))
        .rows
    )
    return running_totals.groupBy("target_db").agg(
        F.max("runs").alias("peak_runs"),
        min_by("at", struct(-col("runs"), "at")).alias("peak_at"),
        F.max("executors").alias("peak_executors"),
    )
