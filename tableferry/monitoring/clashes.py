"""Detection of write conflicts between concurrent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    replace,
    when,
)

from tableferry.functions.numbers import floor_div
from tableferry.functions.times import MICROS_PER_SECOND, epoch_micros
from tableferry.operators.intervals import find_overlapping_pairs


def find_conflicting_runs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return run pairs (``run_a``, ``run_b``) that could have overwritten each other's rows.

    Two runs conflict if they overlap in time and write to the same ``target_table``, and either
    both write the same partition or one writes the full table. ``overlap_seconds`` is the
    duration of the overlap.
    """
    intervals = (
        runs.filter(col("finished_at") > col("started_at"))
        .join(jobs.filter(col("target_table").isNotNull()), "job_id")
        .select(
            col("run_id").alias("id"),
            "target_table",
            replace("partition_token", lit("-"), lit("")).alias("token"),
            epoch_micros(col("started_at")).alias("start"),
            epoch_micros(col("finished_at")).alias("end"),
        )
    )
    # Use blocking keys so that loads of different partitions are never compared.
    table_key = lit("table")
    any_partition_key = lit("any partition")
    partition_key = concat(lit("partition "), "token")
    is_full_load = col("token").isNull()
    pairs = find_overlapping_pairs(
        intervals,
        ["target_table"],
        listed_in=when(is_full_load, array(table_key)).otherwise(
            array(partition_key, any_partition_key)
        ),
        looks_in=array(table_key, coalesce(partition_key, any_partition_key)),
    )
    overlap_micros = least("a.end", "b.end") - greatest("a.start", "b.start")
    return pairs.select(
        col("a.id").alias("run_a"),
        col("b.id").alias("run_b"),
        "target_table",
        floor_div(overlap_micros, MICROS_PER_SECOND).alias("overlap_seconds"),
    )
