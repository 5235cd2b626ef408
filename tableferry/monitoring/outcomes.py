"""Run outcome reports: daily summaries, pending backfills and row count anomalies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
)

from tableferry.functions.outcomes import parse_row_count, reports_error
from tableferry.functions.text import parse_date
from tableferry.operators.ordered import OrderedRows


def summarize_daily_runs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count ``runs`` by outcome for each ``run_date`` and ``target_db``.

    Runs are counted as ``successes``, ``errors`` or ``unclear``. ``reported_rows`` is the total
    row count of successful runs. Runs with a null or unknown job fall under a null ``target_db``.
    """
    out_line = col("out_line")
    outcomes = runs.select(
        "job_id",
        to_date("started_at").alias("run_date"),
        parse_row_count(out_line).alias("rows"),
        reports_error(out_line).alias("erred"),
    )
    measures = {
        "runs": count(lit(1)),
        "successes": count("rows"),
        "errors": count_if("erred"),
        "unclear": count_if(col("rows").isNull() & ~col("erred")),
        "reported_rows": coalesce(F.sum("rows"), lit(0)),
    }
    # Pre-aggregate to one row per job and day so that frequent jobs do not skew the join.
    by_job = outcomes.groupBy("job_id", "run_date").agg(
        *(v.alias(k) for k, v in measures.items())
    )
    return (
        by_job.join(jobs.select("job_id", "target_db"), "job_id", "left")
        .groupBy("run_date", "target_db")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def get_latest_attempts(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's number of ``attempts``, ``last_run_id`` and that run's ``loaded_rows``.

    ``loaded_rows`` is null unless the latest attempt succeeded.
    """
    attempt = struct(
        "started_at", "run_id", parse_row_count(col("out_line")).alias("rows")
    )
    aggregated_df = runs.groupBy(*group_cols).agg(
        count(lit(1)).alias("attempts"), F.max(attempt).alias("last")
    )
    return aggregated_df.select(
        *group_cols,
        "attempts",
        col("last.run_id").alias("last_run_id"),
        col("last.rows").alias("loaded_rows"),
    )


def get_daily_runs(runs: DataFrame) -> DataFrame:
    """Return runs with a ``job_id`` and a valid date token, parsed into ``partition_date``."""
    dated_runs = runs.withColumn("partition_date", parse_date(col("partition_token")))
    return dated_runs.filter(
        col("job_id").isNotNull() & col("partition_date").isNotNull()
    )


def find_failed_jobs(runs: DataFrame) -> DataFrame:
    """Return the ``job_id`` of each job whose latest run did not succeed."""
    return (
        get_latest_attempts(runs, "job_id")
        .filter(col("loaded_rows").isNull())
        .select("job_id")
    )


def find_pending_backfills(
    runs: DataFrame, jobs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the dates each daily job must backfill, from ``start_date`` through ``end_date``.

    ``reason`` is ``never_ran`` or ``failed``. Only the latest attempt counts, because a load
    truncates its partition first. A job is daily if any of its runs has a date partition token.
    """
    latest_attempts = get_latest_attempts(
        get_daily_runs(runs), "job_id", "partition_date"
    )
    in_range = col("partition_date").between(lit(start_date), lit(end_date))
    state = struct("attempts", "last_run_id", "loaded_rows")
    # Attempts are already aggregated by day, so each map has at most one entry per day in range.
    by_day = map_from_entries(
        collect_list(when(in_range, struct("partition_date", state)))
    )
    job_histories = (
        latest_attempts.groupBy("job_id")
        .agg(by_day.alias("by_day"))
        .join(jobs, "job_id", "left_semi")
    )
    day_state = try_element_at("by_day", col("partition_date"))
    return (
        job_histories.withColumn(
            "partition_date", explode(sequence(lit(start_date), lit(end_date)))
        )
        .filter(day_state["loaded_rows"].isNull())
        .select(
            "job_id",
            "partition_date",
            when(day_state.isNull(), "never_ran").otherwise("failed").alias("reason"),
            coalesce(day_state["attempts"], lit(0)).alias("attempts"),
            day_state["last_run_id"].alias("last_run_id"),
        )
    )


def detect_row_count_anomalies(
    runs: DataFrame, *, history: int = 7, factor: int = 2, blocks: int | None = None
) -> DataFrame:
    """Return successful runs whose row count is over ``factor`` times above or below baseline.

    The baseline, ``usual_rows``, is the median of the job's previous ``history`` successful runs.
    Runs with insufficient history are skipped. ``kind`` is ``low`` or ``high``.
    """
    row_count = col("loaded_rows")
    baseline = col("usual_rows")
    successful_runs = runs.select(
        "run_id",
        "job_id",
        "started_at",
        parse_row_count(col("out_line")).alias("loaded_rows"),
    ).filter(col("job_id").isNotNull() & row_count.isNotNull())

    def collect_recent_counts(window: WindowSpec) -> Column:
        return collect_list(row_count).over(window.rowsBetween(-history, -1))

    ordered_runs = OrderedRows.of(
        successful_runs, ["job_id"], ["started_at", "run_id"], blocks
    )
    kind = when(row_count * factor < baseline, "low").when(
        row_count > baseline * factor, "high"
    )
    return (
        ordered_runs.look_back("recent", history, collect_recent_counts)
        .rows.filter(size("recent") == history)
        .withColumn("usual_rows", get(sort_array("recent"), history // 2))
        .select("run_id", "job_id", "loaded_rows", "usual_rows", kind.alias("kind"))
        .filter(col("kind").isNotNull())
    )
