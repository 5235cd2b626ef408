from __future__ import annotations

import threading
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tableferry import (
    Batching,
    InvalidArgument,
    PartialLoad,
    SchemaMismatch,
    Scope,
    VerificationFailed,
    migrate,
)
from tableferry.stores import JdbcDatabase
from tableferry.stores.database import MergeCounts
from tests.support import (
    to_multiset,
    inject_failure,
    get_partition_sizes,
    list_table_names,
)

DAY = date(2025, 4, 20)


def test_round_trip_preserves_values_and_types(either_database, frame):
    schema = (
        "id bigint, `Mixed Case` string, at timestamp_ntz, day date, amount decimal(18,2), "
        "paid boolean, bytes binary, weight double"
    )
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (
            2**63 - 1,
            " é漢😀\n\0" * 9000,
            dst_gap_time,
            DAY,
            Decimal("9" * 16),
            True,
            b"\0",
            0.1,
        ),
        (
            -(2**63),
            "",
            datetime(1970, 1, 1),
            date(1970, 1, 1),
            Decimal("-0.01"),
            False,
            b"",
            1e308,
        ),
        (0, *[None] * 7),
    ]
    non_finite_rows = [(0, *[None] * 6, float(text)) for text in ("nan", "inf", "-inf")]
    table = either_database.table("main.orders")
    table.write(frame(schema, *rows, *non_finite_rows))
    assert table.read().dtypes == frame(schema).dtypes
    assert to_multiset(table.read()) == to_multiset(rows + [rows[-1]] * 3)


def test_rejects_nested_columns_and_reports_their_names(database, frame):
    with pytest.raises(SchemaMismatch, match="codes:array<string>, pack:struct<n:int>"):
        database.table("items").write(
            frame("id int, codes array<string>, pack struct<n: int>")
        )
    assert list_table_names(database) == set()


@pytest.mark.parametrize(
    ("key_type", "key"),
    [
        ("bigint", lambda n: n**6 - 2**62),
        ("decimal(18,2)", lambda n: Decimal(n**3) / 100),
        ("double", lambda n: n**3 / 7),
        ("date", lambda n: DAY + timedelta(days=n * n // 100)),
        (
            "timestamp_ntz",
            lambda n: datetime(2025, 1, 1) + timedelta(microseconds=n**4),
        ),
    ],
)
def test_partitioned_read_is_complete_and_balanced_with_skewed_keys(
    database, frame, key_type, key
):
    rows = [(key(n),) for n in range(400)] + [(None,)] * 10
    database.table("keyed").write(frame(f"k {key_type}", *rows))
    partitioned_df = database.query(
        "SELECT * FROM keyed -- all of it", Batching(10, split_by="k")
    )
    assert to_multiset(partitioned_df) == to_multiset(rows)
    assert max(get_partition_sizes(partitioned_df)) <= 110


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_is_split_across_partitions(database, frame, hot):
    rows = (
        [(hot, n - 100) for n in range(600)]
        + [(n, n) for n in range(200)]
        + [(hot, None)]
    )
    table = database.table(
        "keyed", batching=Batching(10, split_by="k", spread_by="line")
    )
    table.write(frame("k int, line bigint", *rows))
    assert to_multiset(table.read()) == to_multiset(rows)
    assert max(get_partition_sizes(table.read())) <= 210


@pytest.mark.parametrize("name", ["keyed", "Shop.Keyed"])
@pytest.mark.parametrize(("key", "slices"), [("k, code", 4), ("code, k", 1)])
def test_read_splits_by_primary_key_if_range_partitionable(
    database, frame, name, key, slices
):
    with database.statements() as sql:
        sql.execute(
            f"CREATE TABLE {name} (code VARCHAR(3), k INT, PRIMARY KEY ({key}))"
        )
    rows = [("a", n**3) for n in range(100)]
    table = database.table(name, batching=Batching(10))
    table.write(frame("code string, k int", *rows))
    assert to_multiset(table.read()) == to_multiset(rows)
    assert len(get_partition_sizes(table.read())) == slices


def test_split_key_edge_cases(database, frame):
    table = database.table("keyed", batching=Batching(1, split_by="k"))
    table.write(frame("k int, name string"))
    assert table.read().count() == 0
    table.write(frame("k int", *[(None,)] * 5))
    assert table.read().count() == 5
    with pytest.raises(InvalidArgument, match="cannot split by NAME"):
        database.query("SELECT * FROM keyed", Batching(split_by="name"))


def test_constraint_violation_rolls_back_delete_and_insert(database, frame):
    with database.statements() as sql:
        sql.execute(
            "CREATE TABLE sales (id INT PRIMARY KEY, cdate DATE, origin INT DEFAULT 7)"
        )
    schema = "id int, cdate date"
    table = database.table("sales")
    table.write(frame(schema, (1, DAY), (2, None), (3, date(2025, 4, 21))))
    before = to_multiset(table.read())
    with pytest.raises(Exception, match="duplicate key"):
        table.refresh(frame(schema, (4, DAY), (2, DAY)), Scope("20250420", "cdate"))
    assert to_multiset(table.read()) == before
    assert list_table_names(database) == {"sales"}

    assert (
        table.refresh(frame(schema, (4, DAY), (5, DAY)), Scope("20250420", "cdate"))
        == 2
    )
    assert to_multiset(table.read().select("id", "origin")) == to_multiset(
        (n, 7) for n in (2, 3, 4, 5)
    )
    with pytest.raises(InvalidArgument, match="name a date column"):
        table.refresh(frame(schema), Scope("20250420"))


@pytest.mark.parametrize("lost_executors", [1, 3])
def test_task_retries_do_not_duplicate_target_rows(
    either_database, frame, monkeypatch, lost_executors
):
    database = either_database
    failures = iter(range(lost_executors))
    df = frame("id int", (1,), (2,), (2,)).coalesce(1)
    original_send = database.send

    def send_with_task_retry(staged_df, *destination):
        if next(failures, None) is not None:
            original_send(staged_df.limit(1), *destination)
        return original_send(staged_df, *destination)

    monkeypatch.setattr(database, "send", send_with_task_retry)
    table = database.table("target")
    if lost_executors == 3:
        with pytest.raises(VerificationFailed):
            table.write(df)
        assert list_table_names(database) == set()
    else:
        assert table.write(df).rows == 3
        assert to_multiset(table.read()) == to_multiset(df)
        assert list_table_names(database) == {"target"}


def test_staging_table_can_inherit_target_column_types(spark, database, frame):
    clone_sql = "CREATE TABLE {new} AS SELECT {columns} FROM {table} WITH NO DATA"
    dialect = replace(
        database.connection.dialect, clone=clone_sql, types={"string": "VARCHAR(3)"}
    )
    table = JdbcDatabase(spark, replace(database.connection, dialect=dialect)).table(
        "codes"
    )
    table.write(frame("code string", ("abc",)))
    table.write(frame("code string", ("de",)))
    with pytest.raises(Exception, match="truncation"):
        table.write(frame("code string", ("fghi",)))
    assert to_multiset(table.read()) == to_multiset([("abc",), ("de",)])


def test_merge_replaces_all_matching_rows_and_is_idempotent(either_database, frame):
    schema = "a int, b int, value string"
    table = either_database.table("keyed")
    unmatched_rows = [(1, 2, "other key"), (None, 1, "no key")]
    source_rows = [(1, 1, "new"), (3, 1, None)]
    table.write(frame(schema, *unmatched_rows, (1, 1, "old"), (1, 1, "older")))
    for _ in range(2):
        assert table.merge(frame(schema, *source_rows), ["a", "b"]) == MergeCounts(
            removed=2, added=2
        )
    with pytest.raises(InvalidArgument, match="at least one key column"):
        table.merge(frame(schema), [])
    for error_pattern, invalid_df in [
        ("null or repeated key", frame(schema, (1, 1, "x"), (1, 1, "y"))),
        ("null or repeated key", frame(schema, (1, 1, "x"), (None, 1, "y"))),
        ("(?i)has no column value", frame("a int, b int", (1, 1))),
    ]:
        with pytest.raises(SchemaMismatch, match=error_pattern):
            table.merge(invalid_df, ["a", "b"])
    assert to_multiset(table.read()) == to_multiset(unmatched_rows + source_rows)
    assert list_table_names(either_database) == {"keyed"}


def test_append_with_insert_only_privileges(either_database, frame, monkeypatch):
    df = frame("id int", (1,), (1,)).coalesce(1)
    original_send = either_database.send
    either_database.table("target").write(df)
    with either_database.statements() as statements:
        monkeypatch.setattr(
            type(statements), "execute", lambda _, sql: pytest.fail(sql)
        )
    table = either_database.table("target", batching=Batching(insert_only=True))
    assert table.write(df).rows == 2
    assert to_multiset(table.read()) == to_multiset([(1,)] * 4)
    with pytest.raises(InvalidArgument, match="can only append"):
        table.write(df, "replace")

    monkeypatch.setattr(
        either_database, "send", lambda *args: [original_send(*args) for _ in range(2)]
    )
    with pytest.raises(PartialLoad, match="may have stayed"):
        table.write(df)


def test_decimal_overflow_error_reports_column_name(database, frame):
    table = database.table("wide")
    schema = "total decimal(38,2)"
    table.write(frame(schema, (Decimal("9" * 29),), (None,)))
    with pytest.raises(
        Exception, match="column total has a value of more than 31 digits"
    ):
        table.write(frame(schema, (Decimal("9" * 30),)))
    assert table.count() == 2


class TestBoundedCopies:
    BATCHING = Batching(rows=10, split_by="id", slice_batches=2)

    @pytest.fixture
    def calls(self, spark, database, monkeypatch):
        """Populate the ``numbers`` table, then record every JDBC read and write with its options."""
        database.table("numbers").write(spark.range(205))
        recorded_calls = {DataFrameReader: [], DataFrameWriter: []}

        def make_jdbc_spy(io_class):
            def jdbc(self, address, table, original=io_class.jdbc, **options):
                recorded_calls[io_class].append({"table": table, **options})
                return original(self, address, table, **options)

            return jdbc

        for io_class in recorded_calls:
            monkeypatch.setattr(io_class, "jdbc", make_jdbc_spy(io_class))
        return recorded_calls.values()

    def copy(self, database, batching):
        query = "SELECT * FROM numbers"
        migrate(database.spark, database, database, query, "target", batching=batching)
        assert database.table("target").count() == 205

    def test_single_query_plans_partitions_of_bounded_size(self, database, calls):
        self.copy(database, self.BATCHING)
        (_, planning_read, partitioned_read), writes = calls
        assert (
            "ROW_NUMBER" in planning_read["table"] and not planning_read["predicates"]
        )
        assert len(partitioned_read["predicates"]) == 11
        assert partitioned_read["properties"]["fetchsize"] == "10"
        assert {write["properties"]["batchsize"] for write in writes} == {"10"}

    def test_explicit_bounds_skip_planning_query(self, database, calls):
        self.copy(database, replace(self.BATCHING, bounds=[150, 50]))
        (_, partitioned_read), _ = calls
        assert len(partitioned_read["predicates"]) == 3

    def test_transaction_size_and_connection_limits_are_independent(
        self, database, calls, monkeypatch
    ):
        partition_sizes = []
        connection_slots = threading.Semaphore(4)
        original_send = database.send

        def send_spy(df, *destination):
            assert connection_slots.acquire(blocking=False)
            partition_sizes.extend(get_partition_sizes(df))
            original_send(df, *destination)
            connection_slots.release()

        monkeypatch.setattr(database, "send", send_spy)
        self.copy(database, self.BATCHING)
        assert max(partition_sizes) == 20
        assert (
            len(
                get_partition_sizes(
                    database.query("SELECT * FROM numbers", self.BATCHING)
                )
            )
            == 4
        )


def test_direct_load_requires_empty_table(either_database, frame):
    df = frame("id int", *zip(range(40)))
    table = either_database.table("target", batching=Batching(7, direct=True))
    table.write(df.limit(0))
    with pytest.raises(Exception, match="planted"):
        table.write(inject_failure(df, "id", 39))
    assert table.write(df).rows == 40
    with pytest.raises(InvalidArgument, match="needs an empty table"):
        table.write(df)
    assert to_multiset(table.read()) == to_multiset(df)


@pytest.mark.parametrize("day", [DAY, date.max])
def test_refresh_by_date_covers_the_whole_day(sqlite, frame, day):
    previous_day_end = datetime.combine(day - timedelta(1), time.max)
    other_day_start = datetime(2025, 4, 21)
    day_bounds = [
        datetime.combine(day, time_of_day) for time_of_day in (time.min, time.max)
    ]
    schema = "sold timestamp_ntz"
    table = sqlite.table("sales")
    table.write(frame(schema, *zip([previous_day_end, other_day_start, *day_bounds])))
    assert table.refresh(frame(schema), Scope(str(day), "sold")) == 0
    assert to_multiset(table.read()) == to_multiset(
        [(previous_day_end,), (other_day_start,)]
    )


def test_view_remains_valid_after_table_is_replaced(sqlite, frame):
    sqlite.table("orders").write(frame("id int", (1,)))
    with sqlite.statements() as sql:
        sql.execute("CREATE VIEW shown AS SELECT id FROM orders")
    sqlite.table("orders").write(frame("id int", (2,)), "replace")
    assert to_multiset(sqlite.table("shown").read()) == to_multiset([(2,)])
