"""Tests for how jobs resolve file locations and databases, locally and on a cluster."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tableferry import InvalidArgument
from tableferry.jobs import databases, workspace
from tableferry.jobs.workspace import Workspace
from tableferry.scratch import ScratchDirectory, to_local_path, get_checkpoint_dir
from tableferry.stores import SqliteDatabase
from tests.support import assert_matches_sql


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained = ScratchDirectory(spark).stage(spark.range(3))
    with ScratchDirectory(spark) as scratch:
        temp_path = Path(to_local_path(scratch.stage(spark.range(3)).path))
        assert temp_path.is_dir() and temp_path.is_relative_to(checkpoint_dir)
    assert not temp_path.parent.exists()
    assert retained.rows.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgument, match="set spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    fake_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://c/shared/"}
    )
    assert get_checkpoint_dir(fake_spark) == "hdfs://c/shared"
    with pytest.raises(InvalidArgument, match="mounted file system"):
        to_local_path(get_checkpoint_dir(fake_spark))


def test_missing_input_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Workspace(spark, str(tmp_path)).register("order_item_daily")


def test_databases_are_resolved_from_spark_conf(spark, odd_tables, configure):
    # The host is a placeholder for the test.
    settings = {"type": "postgresql", "host": "db.invalid", "database": "shop"}
    configure(
        {f"spark.tableferry.database.target.{key}": v for key, v in settings.items()}
    )
    target = Workspace(spark, odd_tables).database("target")
    assert target.connection.address == "jdbc:postgresql://db.invalid/shop"


def test_cluster_uses_database_accessible_to_executors(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(workspace, "runs_in_one_process", lambda _: False)
    assert isinstance(Workspace(spark, odd_tables).database("target"), SqliteDatabase)
    refreshed_df = databases.refresh_daily_sales_in_database(spark, odd_tables)
    assert_matches_sql(refreshed_df, databases.REFRESHED_ITEM_SALES_SQL, odd_tables)
