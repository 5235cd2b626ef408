"""Tests for loading Hive-format tables using an embedded metastore.

A session's catalog implementation cannot be changed, so the Hive session runs in a separate
process. Its JVM uses a non-UTC time zone, as many Hive installations do.
"""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from datetime import date, datetime
from multiprocessing import get_context

import pytest
from pyspark.sql import SparkSession

from tableferry import CatalogTable, local_session, migrate, open_store, refresh
from tableferry.connections import embedded_database
from tableferry.loads.maintenance import compact
from tableferry.loads.merge import upsert
from tests.support import to_multiset

DAY = date(2025, 4, 20)


@pytest.fixture(scope="module")
def in_hive(tmp_path_factory):
    """Yield a helper that runs a function in the Hive session's process and returns its result."""
    folder = str(tmp_path_factory.mktemp("hive"))
    with ProcessPoolExecutor(1, get_context("spawn"), start_session, [folder]) as pool:
        yield lambda func, *args: pool.submit(func, *args).result()


def start_session(folder):
    settings = {
        "spark.sql.catalogImplementation": "hive",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Asia/Kolkata",
        "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:metastore;create=true",
        "spark.hadoop.hive.exec.scratchdir": f"{folder}/scratch",
    }
    local_session(
        folder, cores=2, memory="1g", settings=settings
    ).sparkContext.setLogLevel("OFF")


def refresh_partitioned(name, storage_clause):
    spark = SparkSession.active()
    date_literal = f"DATE '{DAY}'"
    results = []
    spark.sql(
        f"CREATE TABLE {name} (id int, cdate date) PARTITIONED BY (p string) {storage_clause}"
    )
    initial_values = f"(1, {date_literal}, '20250420'), (2, NULL, '20250420'), (3, NULL, 'x'), (4, NULL, NULL)"
    for source_sql, partition_value, date_column in [
        (f"VALUES {initial_values} AS t(id, cdate, p)", None, None),
        (f"SELECT 5 AS id, {date_literal} AS cdate", "2025-04-20", "cdate"),
        (f"SELECT id, 'x' AS p FROM {name} WHERE id = 5", "20250420", None),
        ("SELECT 6 AS id, 'y' AS p", None, None),
        (f"SELECT 7 AS id, {date_literal} AS cdate", "20250420", "cdate"),
    ]:
        row_count = refresh(
            spark, source_sql, name, partition_value, date_column=date_column
        )
        results.append(
            (row_count, to_multiset(CatalogTable(spark, name).read().select("id", "p")))
        )
    return results


def refresh_unpartitioned(name, storage_clause):
    def get_table_ddl():
        ddl = spark.sql(f"SHOW CREATE TABLE {name} AS SERDE").first()[0]
        return [line for line in ddl.splitlines() if "lastDdlTime" not in line]

    spark = SparkSession.active()
    spark.sql(
        f"CREATE TABLE {name} (id int) COMMENT 'kept' {storage_clause} TBLPROPERTIES ('a' = 'b')"
    )
    ddl_before = get_table_ddl()
    refresh(spark, "SELECT 1 AS id", name)
    refresh(spark, f"SELECT explode(array(id, 2)) AS id FROM {name}", name)
    return to_multiset(spark.table(name)), ddl_before, get_table_ddl()


def merge_and_compact(name, storage_clause):
    spark = SparkSession.active()
    spark.sql(
        f"CREATE TABLE {name} (id int, version int) PARTITIONED BY (p string) {storage_clause}"
    )
    table = CatalogTable(spark, name)
    table.write(spark.sql("VALUES (1, 1, NULL), (2, 1, 'a') AS t(id, version, p)"))
    upsert(
        table, spark.sql("SELECT 1 AS id, 2 AS version, 'b' AS p"), ["id"], "version"
    )
    table.write(spark.sql("SELECT 3 AS id, 'a' AS p"))
    return compact(table), to_multiset(table.read())


def migrate_there_and_back(timestamp):
    spark = SparkSession.active()
    database = open_store(spark, embedded_database("memory:shop"))
    hive_config = {"type": "hive"}
    with database.statements() as sql:
        sql.execute("CREATE TABLE moments (created TIMESTAMP)")
        sql.execute(f"INSERT INTO moments VALUES ('{timestamp}')")
        migrate(spark, database, hive_config, "SELECT * FROM moments", "moments")
        migrate(spark, hive_config, database, "SELECT * FROM moments", "moments")
        unchanged_count = sql.number(
            f"SELECT COUNT(*) FROM moments WHERE created = '{timestamp}'"
        )
    return spark.table("moments").first()[0], unchanged_count


@pytest.fixture(params=["textfile", "parquet", "external"])
def table(request, tmp_path):
    """Return a table name and its ``STORED AS`` clause."""
    is_external = request.param == "external"
    storage = f"textfile LOCATION '{tmp_path}'" if is_external else request.param
    return f"{request.function.__name__}_{request.param}", f"STORED AS {storage}"


def test_refresh_modes(in_hive, table):
    other_rows = [(3, "x"), (4, None)]
    assert in_hive(refresh_partitioned, *table) == [
        (4, to_multiset([(1, "20250420"), (2, "20250420"), *other_rows])),
        (2, to_multiset([(5, "20250420"), (2, "20250420"), *other_rows])),
        (0, to_multiset([(5, "x"), *other_rows])),
        (1, to_multiset([(6, "y")])),
        (1, to_multiset([(6, "y"), (7, "20250420")])),
    ]


def test_refresh_preserves_table_ddl(in_hive, table):
    rows, ddl_before, ddl_after = in_hive(refresh_unpartitioned, *table)
    assert rows == to_multiset([(1,), (2,)])
    assert ddl_after == ddl_before


def test_upsert_moves_key_from_null_partition_and_compaction_merges_files(
    in_hive, table
):
    expected = [(1, 2, "b"), (2, 1, "a"), (3, None, "a")]
    assert in_hive(merge_and_compact, *table) == (["a"], to_multiset(expected))


def test_database_catalog_round_trip_preserves_wall_clock_time(in_hive):
    timestamp = datetime(2025, 4, 20, 0, 0, 0, 1)
    assert in_hive(migrate_there_and_back, timestamp) == (timestamp, 2)
