"""Sharding by consistent hashing with bounded loads, using only DataFrame operations.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard has many virtual nodes on a 64-bit hash ring. A row is assigned to the first node clockwise
from its key whose shard has spare capacity. Loads are therefore bounded regardless of key skew, and
most rows keep their shard when a new shard is added.

Rows are inserted in ring order, so a row's assignment depends only on its rank. The ring traversal
needs only the row counts between adjacent nodes, not the rows themselves.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    from_json,
    inline,
    lit,
    struct,
    xxhash64,
)

from tableferry.errors import InvalidArgument
from tableferry.operators.ordered import OrderedRows
from tableferry.scratch import materialize

_RUNS_SCHEMA = "array<struct<arc: long, first_rank: long, end_rank: long, shard: int, first_slot: long>>"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | str = "doc_id",
    *,
    order: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard capacity is ``1 + slack`` times the mean row count, rounded up. With zero slack, shard
    sizes differ by at most one; with more slack, fewer rows move when shards or rows are added.

    Rows with the same ``key``, including null, get consecutive slots sorted by ``order`` and are
    split only when their shard is full. Hot keys are never collected into a single task. Duplicate
    rows each get a slot, and empty input returns no rows. Load is measured in rows, not text size.
    Existing ``shard`` and ``slot`` columns are replaced. All other columns go through two shuffles,
    so pass only those that are needed.
    """
    if min(num_shards, virtual_nodes) < 1 or slack < 0:
        raise InvalidArgument(
            "shards and virtual nodes must be positive, and slack not negative"
        )
    spark = df.sparkSession
    owner = col("id") % num_shards
    replica = floor(col("id") / num_shards)
    nodes_df = spark.range(num_shards * virtual_nodes).select(
        xxhash64(lit("node"), owner, replica).alias("position"), owner.alias("owner")
    )
    hashed_df = df.select(xxhash64(key), order, struct("*")).toDF(
        "position", "order", "row"
    )
    ring_df = materialize(hashed_df).unionByName(nodes_df, allowMissingColumns=True)
    is_node = col("owner").isNotNull()
    ranked_df = materialize(
        OrderedRows.of(ring_df, key=[], order=["position", "owner", "order"])
        .running_total("rank", (~is_node).cast("int"))
        .running_total("arc", is_node.cast("int"))
        .rows
    )
    # Both the collect and the broadcast are limited to about one row per virtual node.
    nodes = sorted(ranked_df.filter(is_node).select("arc", "rank", "owner").collect())
    runs = _walk_hash_ring(
        arc_ends=[*(node["rank"] for node in nodes), ranked_df.count() - len(nodes)],
        owners=[node["owner"] for node in nodes],
        slack=slack,
    )
    runs_df = spark.range(1).select(
        inline(from_json(lit(json.dumps(list(runs))), _RUNS_SCHEMA))
    )
    rank = col("rank") - 1
    assigned_df = (
        ranked_df.filter(~is_node)
        .join(broadcast(runs_df), "arc")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    )
    slot = col("first_slot") + rank - col("first_rank")
    passthrough_cols = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return assigned_df.select(*passthrough_cols, "shard", slot.alias("slot"))


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _walk_hash_ring(
    arc_ends: Sequence[int], owners: Sequence[int], slack: float
) -> Iterator[dict[str, int]]:
    """Yield runs of consecutive ranks that share an arc and a shard.

    Arc i ends at node i, which has ``arc_ends[i]`` rows before it. A final arc follows the last node.
    """
    num_shards = max(owners) + 1
    base_capacity, remainder = divmod(math.ceil(arc_ends[-1] * (1 + slack)), num_shards)
    capacities = [base_capacity + (shard < remainder) for shard in range(num_shards)]
    loads = [0] * num_shards
    rank = node = 0
    for arc, arc_end in enumerate(arc_ends):
        node = max(node, arc)
        while rank < arc_end:
            shard = owners[node % len(owners)]
            end = min(arc_end, rank + capacities[shard] - loads[shard])
            if end == rank:
                node += 1
                continue
            yield dict(
                arc=arc,
                first_rank=rank,
                end_rank=end,
                shard=shard,
                first_slot=loads[shard],
            )
            loads[shard] += end - rank
            rank = end
