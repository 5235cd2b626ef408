"""Tests for loads whose tasks fail and are retried, as happens when an executor is lost."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tableferry import Batching, Scope
from tableferry.scratch import ScratchDirectory
from tests.support import to_multiset, list_table_names

ROWS = [(n, str(n % 2)) for n in range(2000)]


@pytest.fixture
def rows(spark):
    """Return ``ROWS`` as a DataFrame with two partitions."""
    return spark.range(len(ROWS), numPartitions=2).selectExpr(
        "id", "string(id % 2) AS p"
    )


@pytest.fixture
def interrupt(tmp_path):
    """Yield a transform that fails both tasks' first attempts after most rows are processed."""

    @udf("bigint")
    def fail_first_attempt(row_id):
        if row_id % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"{row_id}.failed").touch()
            raise OSError("planted")
        return row_id

    yield lambda df: df.withColumn("id", fail_first_attempt("id"))
    assert len(list(tmp_path.glob("*.failed"))) == 2


@pytest.fixture
def interrupted(rows, interrupt):
    return interrupt(rows)


def test_failed_insert_task_leaves_no_partial_writes(either_database, rows, interrupt):
    send = either_database.send
    either_database.send = lambda df, *destination: send(interrupt(df), *destination)
    table = either_database.table("target", batching=Batching(50, slice_batches=20))
    assert table.write(rows).rows == len(ROWS)
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_rows_are_written_and_counted_exactly_once(store, interrupted):
    table = store.table("target", batching=Batching(50))
    assert table.write(interrupted).rows == len(ROWS)
    assert table.refresh(interrupted) == len(ROWS)
    assert to_multiset(table.read()) == to_multiset(ROWS)
    assert list_table_names(store) == {"target"}


def test_partition_refresh_appends_out_of_scope_rows_once(catalog, frame, interrupted):
    table = catalog.table("lines", partition_by=["p"])
    table.write(frame("id bigint, p string", (-1, "0"), (-2, "1")))
    assert table.refresh(interrupted, Scope("0")) == len(ROWS) // 2
    assert to_multiset(table.read()) == to_multiset([*ROWS, (-2, "1")])


def test_staging_metrics_ignore_failed_attempts(spark, interrupted):
    with ScratchDirectory(spark) as scratch:
        staged = scratch.stage(interrupted, total=F.sum("id"))
    assert staged.metrics == {"count": len(ROWS), "total": sum(n for n, _ in ROWS)}
