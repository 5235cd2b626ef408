"""Freshness checks for loads whose output is stale even though they did not fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
)

from tableferry.functions.outcomes import parse_row_count
from tableferry.operators.keys import join_lookup


def find_stale_jobs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return jobs with a source table that was loaded after their last successful run started.

    The result has ``job_id``, that run's start time (``last_read_at``), the number of updated
    sources (``newer_inputs``) and their latest load completion time (``newest_input_at``). If a
    job has never succeeded, every loaded source counts as newer. A job's own target is not
    treated as an input.
    """
    last_successes = (
        runs.filter(parse_row_count(col("out_line")).isNotNull())
        .groupBy("job_id")
        .agg(
            F.max("started_at").alias("last_read_at"),
            F.max("finished_at").alias("finished_at"),
        )
    )
    job_times = jobs.join(last_successes, "job_id", "left")
    table_load_times = job_times.groupBy(col("target_table").alias("table")).agg(
        F.max("finished_at").alias("loaded_at")
    )
    input_tables = array_except("source_tables", array("target_table"))
    job_inputs = job_times.select(
        "job_id", "last_read_at", explode(input_tables).alias("table")
    )
    is_newer = coalesce(
        col("loaded_at") > col("last_read_at"), col("loaded_at").isNotNull()
    )
    return (
        join_lookup(job_inputs, table_load_times, "table", "inner")
        .filter(is_newer)
        .groupBy("job_id", "last_read_at")
        .agg(
            count(lit(1)).alias("newer_inputs"),
            F.max("loaded_at").alias("newest_input_at"),
        )
    )
