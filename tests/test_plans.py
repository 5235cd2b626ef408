"""Physical plan checks that ensure the loads scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tableferry import Batching, migrate
from tableferry.jobs import audits, profiling, scheduling
from tableferry.operators.keys import join_lookup

# Spark's size thresholds, scaled down so that a few thousand rows count as large.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan(capsys):
    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS k"
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.duplicate_target_keys,
        audits.order_totals_crosscheck,
        audits.orphan_references,
        audits.reconcile_columns,
        audits.sampled_reconcile,
        scheduling.loads_to_rerun,
        scheduling.overlapping_loads,
        scheduling.predict_load_duration,
        scheduling.resolve_job_connections,
        scheduling.run_outcome_summary,
        scheduling.stale_loads,
    ],
)
def test_jobs_avoid_cross_joins_forced_broadcasts_and_udfs(
    spark, odd_tables, configure, plan, job
):
    configure(LARGE_DATA_SETTINGS)
    assert not re.search("Cartesian|Broadcast|EvalPython", plan(job(spark, odd_tables)))


@pytest.mark.parametrize(
    "job",
    [
        audits.reconcile_fingerprints,
        audits.reconcile_partition_totals,
        profiling.approx_arrival_lag,
        profiling.approx_hot_keys,
        profiling.approx_split_points,
        profiling.propose_target_columns,
    ],
)
def test_summaries_shuffle_only_partial_aggregates(spark, odd_tables, plan, job):
    (shuffle_input,) = re.findall(r"Exchange .*\n(.*)", plan(job(spark, odd_tables)))
    assert "partial_" in shuffle_input


def test_partition_totals_prune_unused_columns(spark, odd_tables, plan):
    plan_text = plan(audits.reconcile_partition_totals(spark, odd_tables), "formatted")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_text) == [
        "cdate:date,hs_wq_amt:decimal(18,2)",
        "hs_wq_amt:decimal(18,2),p:string",
    ]


def test_partitions_are_pruned(catalog, frame, plan):
    table = catalog.table("lines", partition_by=["p"])
    table.write(frame("id int, p int", (1, 1), (2, 2), (3, None)))
    plan_text = plan(table.read([1, None]), "formatted")
    assert re.search(
        r"PartitionFilters: \[\(\(p#\d+ = 1\) OR isnull\(p#\d+\)\)\]", plan_text
    )


def test_lookup_join_splits_skewed_partition(skewed, configure, plan):
    configure(LARGE_DATA_SETTINGS)
    joined_df = join_lookup(skewed, skewed.groupBy("k").count(), "k")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(catalog, skewed, configure):
    configure(LARGE_DATA_SETTINGS)
    table = catalog.table("lines", partition_by=["k"])
    table.write(skewed.filter("k < 5"))
    rows_per_file_df = table.read([0]).groupBy("_metadata.file_path").count()
    assert rows_per_file_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.3


def test_database_migration_does_not_shuffle(spark, database, sqlite, plan):
    database.table("numbers").write(spark.range(100))
    sent_dfs = []
    send = sqlite.send
    batching = Batching(10, split_by="id")
    sqlite.send = lambda df, *destination: sent_dfs.append(df) or send(df, *destination)
    result = migrate(
        spark, database, sqlite, "SELECT * FROM numbers", "numbers", batching=batching
    )
    assert result.rows == 100 and len(sent_dfs) == 4
    read_plan, *write_plans = map(
        plan, [database.query("SELECT * FROM numbers", batching), *sent_dfs]
    )
    assert "numPartitions=4" in read_plan and "Exchange" not in read_plan + "".join(
        write_plans
    )
