from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, lit

from tableferry.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    COLLIDING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    get_preserved_columns,
    with_colliding_columns,
)
from tests.support import to_multiset


def collect_shard_rows(assigned_df):
    """Assert that each shard's slots are contiguous from 0 and return the row count per shard."""
    assignments = assigned_df.select("shard", "slot").collect()
    sizes = Counter(shard for shard, _ in assignments)
    assert to_multiset(assignments) == to_multiset(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )
    return sizes


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_assignment_matches_sequential_consistent_hashing(spark, configure, slack):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1_003).toDF("doc_id")
    n_shards = 7
    nodes_df = spark.range(n_shards * 3).selectExpr(
        "xxhash64('node', id % 7, id DIV 7)", "id % 7"
    )
    positions, owners = zip(*sorted(nodes_df.collect()))
    capacity, remainder = divmod(math.ceil(1_003 * (1 + slack)), n_shards)
    sizes, expected = Counter(), []
    for position, doc_id in sorted(
        df.selectExpr("xxhash64(doc_id)", "doc_id").collect()
    ):
        candidates = (
            owners[i % len(owners)] for i in count(bisect_left(positions, position))
        )
        shard = next(
            owner
            for owner in candidates
            if sizes[owner] < capacity + (owner < remainder)
        )
        expected.append((doc_id, shard, sizes[shard]))
        sizes[shard] += 1
    assert to_multiset(
        assign_shards(df, n_shards, slack=slack, virtual_nodes=3)
    ) == to_multiset(expected)


def test_hot_key_overflows_while_most_keys_stay_colocated(spark):
    df = spark.range(3_001).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id % 500) AS k"
    )
    assigned_df = assign_shards(df, 24, "k")
    assert set(collect_shard_rows(assigned_df).values()) == {125, 126}
    split_keys_df = (
        assigned_df.groupBy("k").agg(count_distinct("shard").alias("n")).filter("n > 1")
    )
    assert split_keys_df.count() < 24
    assert not any(
        operator in get_executed_plan(assigned_df)
        for operator in ("Python", "Arrow", "RDD")
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        to_multiset(assign_shards(df, n, slack=0.1).drop("slot")) for n in (24, 25)
    )
    assert (before - after).total() < 0.08 * 20_000


def test_edge_case_rows(frame):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None), (1, "")]
    assigned_df = assign_shards(
        with_colliding_columns(frame(DOCS_SCHEMA, *rows)).withColumn("Slot", lit("x")),
        24,
    )
    assert set(collect_shard_rows(assigned_df).values()) == {1}
    assert to_multiset(assigned_df.select("doc_id", "text")) == to_multiset(rows)
    assert get_preserved_columns(assigned_df) == set(COLLIDING_COLUMNS)
    assert assign_shards(frame(DOCS_SCHEMA), 24).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        assert pq.read_table(tmp_path / f"out/shard={shard}")["slot"].to_pylist() == [
            *range(30)
        ]
