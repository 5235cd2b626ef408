"""Dependency analysis for load jobs.

``jobs`` has a unique ``job_id``, the ``source_tables`` that a job reads and the ``target_table``
that it writes. A job is *upstream* of every other job that reads its target. Jobs are connected
through their tables rather than pairwise, so the cost of a table grows with the sum of its writers
and readers, not their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tableferry.frames import union_by_name
from tableferry.operators.graph import connected_components
from tableferry.operators.keys import join_lookup
from tableferry.operators.paths import longest_paths, shortest_paths


def assign_execution_waves(jobs: DataFrame) -> DataFrame:
    """Assign jobs to ordered waves, where the jobs in each wave can run in parallel.

    ``wave`` is 1 for a job with no upstream jobs, otherwise the highest upstream wave plus one. A
    job in a cycle, or anywhere downstream of one, is ``blocked`` and has no wave. ``feeder_count``
    is the number of direct upstream jobs.
    """
    reads_own_target = coalesce(
        array_contains("source_tables", col("target_table")), lit(False)
    )
    writer_counts = jobs.groupBy(col("target_table").alias("table")).agg(
        count(lit(1)).alias("writers"), count_if(reads_own_target).alias("rereaders")
    )
    job_inputs = join_lookup(_get_job_inputs(jobs), writer_counts, "table", "inner")
    is_own_target = col("table").eqNullSafe(col("target_table"))

    # A job that reads its own target depends only on the "draft" node, which represents the other
    # writers' output. Two such jobs depend on each other, so both depend on the final table.
    job_node = _build_node("job", "job_id")
    needs_draft = is_own_target & (col("rereaders") == 1)
    input_node = when(needs_draft, _build_node("draft", "table")).otherwise(
        _build_node("table", "table")
    )
    edges = [
        _build_edges(jobs, job_node, _build_node("table", "target_table"), 0),
        _build_edges(
            jobs.filter(~reads_own_target),
            job_node,
            _build_node("draft", "target_table"),
            0,
        ),
        _build_edges(job_inputs, input_node, job_node, 1),
    ]
    depths = longest_paths(union_by_name(edges), _build_start_nodes(jobs))

    upstream_count = F.sum(col("writers") - is_own_target.cast("int")).alias("feeders")
    return (
        jobs.join(job_inputs.groupBy("job_id").agg(upstream_count), "job_id", "left")
        .join(depths, job_node == col("node"))
        .select(
            "job_id",
            coalesce("feeders", lit(0)).alias("feeder_count"),
            (col("length") + 1).alias("wave"),
            col("length").isNull().alias("blocked"),
        )
    )


def find_downstream_jobs(jobs: DataFrame, root_jobs: DataFrame) -> DataFrame:
    """Return the jobs in ``root_jobs.job_id`` and all of their transitive downstream jobs.

    ``hops`` is the shortest distance from a root job, and ``cause_job_id`` is the nearest root job.
    Ties are broken by the lowest job ID.
    """
    job_node = _build_node("job", "job_id")
    write_edges = _build_edges(jobs, job_node, _build_node("table", "target_table"), 0)
    read_edges = _build_edges(
        _get_job_inputs(jobs), _build_node("table", "table"), job_node, 1
    )
    distances = shortest_paths(
        write_edges.union(read_edges), _build_start_nodes(root_jobs)
    )
    return jobs.join(distances, job_node == col("node")).select(
        "job_id", col("length").alias("hops"), col("origin").alias("cause_job_id")
    )


def find_independent_groups(jobs: DataFrame) -> DataFrame:
    """Split jobs into groups that share no written table.

    Jobs are connected if they write the same table or one is upstream of the other. Only reading
    the same table does not connect them. ``group_id`` is the lowest job ID in the group and
    ``group_size`` is its number of jobs.
    """
    # Pick one writer to represent each table, and connect all of its readers and writers to it.
    job_outputs = jobs.select("job_id", col("target_table").alias("table"))
    representatives = job_outputs.groupBy("table").agg(F.min("job_id").alias("deputy"))
    edges = join_lookup(
        _get_job_inputs(jobs).select("job_id", "table").union(job_outputs),
        representatives,
        "table",
        "inner",
    )
    components = connected_components(edges.select("job_id", "deputy")).toDF(
        "job_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count(lit(1)) + 1).alias("group_size")
    )
    job_groups = jobs.join(components, "job_id", "left").select(
        "job_id", coalesce("group_id", "job_id").alias("group_id")
    )
    return join_lookup(job_groups, group_sizes, "group_id").fillna({"group_size": 1})


def _get_job_inputs(jobs: DataFrame) -> DataFrame:
    """Return one row per job and distinct ``table`` that it reads."""
    source_table = explode(array_distinct("source_tables")).alias("table")
    return jobs.select("job_id", "target_table", source_table)


def _build_node(node_type: str, column_name: str) -> Column:
    """Build the graph node ID for the job or table in ``column_name``. Null input returns null."""
    return concat(lit(f"{node_type} "), col(column_name).cast("string"))


def _build_edges(df: DataFrame, src: Column, dst: Column, weight: int) -> DataFrame:
    return df.select(src, dst, lit(weight)).toDF("via", "node", "length").dropna()


def _build_start_nodes(jobs: DataFrame) -> DataFrame:
    return (
        jobs.select(_build_node("job", "job_id"), "job_id")
        .toDF("node", "origin")
        .dropna()
    )
