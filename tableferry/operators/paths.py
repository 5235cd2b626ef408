"""Multi-source shortest and longest paths in a directed graph.

The state is a table of candidate paths into each node. A resolved path stores its ``length`` from
the start ``origin``; a partial path stores only its length from the intermediate node ``via``.
Each iteration extends partial paths backwards. If ``via`` has exactly one partial path, that whole
path is prepended (pointer jumping), so chains and trees of depth n take about log2(n) iterations,
and no graph takes more than one iteration per level. The state never has more rows than there are
edges and nodes combined.

``edges`` has the columns ``via``, ``node`` and ``length``; every cycle must have a positive length,
and a search fails if a length in its result reaches one billion.
``starts`` has ``node`` and an integer ``origin``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from tableferry.errors import InvalidArgument
from tableferry.frames import union_by_name
from tableferry.operators.keys import join_lookup
from tableferry.scratch import ScratchDirectory

# Caps lengths that would double around a cycle until overflow. Such paths never affect a result.
_INFINITE_LENGTH = 1_000_000_000


def shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``length`` and ``origin`` of its shortest path.

    Ties are broken by the smallest origin.
    """
    is_resolved = col("via").isNull()
    # Resolved paths improve monotonically, so they have converged once these sums stop changing.
    sums = (
        F.sum(when(is_resolved, col(c).cast("decimal(28,0)")))
        for c in ("length", "origin")
    )
    with ScratchDirectory(edges.sparkSession) as scratch:
        paths = _extend_until_converged(
            scratch,
            edges,
            starts,
            _select_shortest_paths,
            struct(count_if(is_resolved), *sums),
        )
        return _checked(paths.filter(is_resolved).select("node", "length", "origin"))


def longest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each ``node`` with its longest path ``length``; null in or downstream of a cycle."""
    partial_count = count("via")
    with ScratchDirectory(edges.sparkSession) as scratch:
        # Each iteration resolves at least one path until only cycles and downstream nodes remain.
        paths = _extend_until_converged(
            scratch, edges, starts, _select_longest_paths, partial_count
        )
        length = when(partial_count == 0, F.max("length"))
        return _checked(paths.groupBy("node").agg(length.alias("length")))


def _checked(paths: DataFrame) -> DataFrame:
    """Materialize the paths, raising ``InvalidArgument`` if any length reached the cap."""
    staged = ScratchDirectory(paths.sparkSession).stage(paths, longest=F.max("length"))
    if (staged.metrics["longest"] or 0) >= _INFINITE_LENGTH:
        raise InvalidArgument(f"a path has a length of {_INFINITE_LENGTH} or more")
    return staged.rows


def _extend_until_converged(
    scratch: ScratchDirectory,
    edges: DataFrame,
    starts: DataFrame,
    select_best: Callable[[DataFrame], DataFrame],
    convergence_metric: Column,
) -> DataFrame:
    """Extend paths until the aggregate ``convergence_metric`` stops changing."""
    initial_paths = union_by_name([edges, starts.withColumn("length", lit(0))])
    paths = scratch.stage(select_best(initial_paths), progress=convergence_metric)
    while True:
        previous_metric = paths.metrics["progress"]
        paths = scratch.stage(
            select_best(_extend_paths(paths.rows)), progress=convergence_metric
        )
        if paths.metrics["progress"] == previous_metric:
            return paths.rows


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path per ``node`` and ``via``, dropping self-loops.

    A self-loop never shortens a path and would stop other paths from extending through its node.
    """
    return _select_best_paths(paths.filter(~col("via").eqNullSafe(col("node"))), F.min)


def _select_longest_paths(paths: DataFrame) -> DataFrame:
    return _select_best_paths(paths, F.max)


def _select_best_paths(
    paths: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    best_paths = paths.groupBy("node", "via").agg(
        agg_fn(struct("length", "origin")).alias("best")
    )
    return best_paths.select("node", "via", "best.*")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each partial path by prepending the known paths into its ``via`` node."""
    is_resolved = col("via").isNull()
    path = struct("via", "length", "origin")
    # Defer nodes with multiple partial paths; prepending them all would multiply the row count.
    noop_prefix = expr("struct(node AS via, 0 AS length, NULL AS origin)")
    partial_prefix = when(count("via") > 1, noop_prefix).otherwise(
        F.max(when(~is_resolved, path))
    )
    prefixes = paths.groupBy("node").agg(
        array(F.max(when(is_resolved, path)), partial_prefix)
    )
    total_length = least(col("length") + col("lead.length"), lit(_INFINITE_LENGTH))
    extended = (
        join_lookup(paths, prefixes.toDF("via", "leads"), "via", "inner")
        .select("node", "length", explode("leads").alias("lead"))
        .filter(col("lead").isNotNull())
        .select("node", "lead.via", total_length.alias("length"), "lead.origin")
    )
    return paths.filter(is_resolved).unionByName(extended)
