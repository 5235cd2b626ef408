"""Graph traversals implemented as iterative joins.

Each iteration is staged in the shared directory, which keeps query plans short and lets a job
recover from executor loss. Traversal depth is unlimited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tableferry.operators.keys import join_lookup
from tableferry.scratch import ScratchDirectory, materialize


def find_ancestors(edges: DataFrame, direct_parents: DataFrame) -> DataFrame:
    """Return each ``node`` reachable through parent edges, with its minimum number of ``hops``.

    ``edges`` has one row per ``node`` with its ``parent``, which may be null, unknown or part of
    a cycle. Traversal starts from ``direct_parents`` at one hop. The result may include unknown
    nodes.

    Pointer jumping doubles the distance each edge spans on every iteration, so chains of length
    n take about log2(n) iterations.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        seeds = direct_parents.select("node").filter(col("node").isNotNull()).distinct()
        visited = scratch.stage(seeds.withColumn("hops", lit(1).cast("bigint")))
        jumps, stride = (
            edges.filter(col("parent").isNotNull()).select("node", "parent"),
            1,
        )
        while True:
            expanded = visited.rows.join(jumps, "node").select(
                col("parent").alias("node"), (col("hops") + stride).alias("hops")
            )
            min_hops = (
                visited.rows.union(expanded)
                .groupBy("node")
                .agg(F.min("hops").alias("hops"))
            )
            visited = scratch.stage(min_hops, farthest=F.max("hops"))
            stride *= 2
            # Hop counts are contiguous: if no node is exactly `stride` hops away, none is farther.
            if visited.metrics["farthest"] != stride:
                return materialize(visited.rows)
            next_jumps = jumps.toDF("via", "parent")
            jumps = scratch.stage(
                jumps.toDF("node", "via").join(next_jumps, "via").drop("via")
            ).rows


def find_descendants(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` in ``roots`` along with all of its descendants.

    Uses the same ``edges`` format and pointer jumping as :func:`find_ancestors`.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        visited = scratch.stage(roots.select("node").distinct())
        jumps = edges.filter(col("parent").isNotNull()).select("node", "parent")
        while True:
            children = jumps.join(
                visited.rows.toDF("parent"), "parent", "left_semi"
            ).select("node")
            previous, visited = visited, scratch.stage(
                visited.rows.union(children).distinct()
            )
            if visited.count == previous.count:
                return materialize(visited.rows)
            next_jumps = jumps.toDF("via", "parent")
            jumps = scratch.stage(
                jumps.toDF("node", "via").join(next_jumps, "via").drop("via")
            ).rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    The two columns of ``edges`` are the endpoints of each undirected edge. The smallest node of
    each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which need a logarithmic number of iterations in practice and
    never add edges. A node's smallest neighbour is computed with an aggregation and a join, so
    the edges of a high-degree node are not collected in a single task.
    """
    src, dst = (col(name) for name in edges.columns)
    oriented = (
        edges.filter(src != dst)
        .select(greatest(src, dst), least(src, dst))
        .toDF("high", "low")
    )
    with ScratchDirectory(edges.sparkSession) as scratch:
        current = scratch.stage(oriented.distinct()).rows
        while not _is_star_forest(current):
            current = scratch.stage(_small_star(_large_star(current))).rows
        return materialize(current.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return join_lookup(edges, min_neighbours, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    endpoint = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    rewired = join_lookup(edges, min_neighbours, "high", "inner").select(
        endpoint, "least"
    )
    return rewired.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(count(lit(1)).alias("all"), F.sum("is_high").alias("down"))
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()
