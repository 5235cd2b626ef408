"""Tests for the write behavior shared by catalog and database tables."""

from __future__ import annotations

import pytest

from tableferry import InvalidArgument, MissingTable, SchemaMismatch, TableExists
from tableferry.stores import Written
from tests.support import to_multiset, inject_failure, list_table_names

OLD_ROWS = [(1, "a"), (1, "a"), (2, None)]
NEW_ROWS = [(2, ""), (3, "c")]
SCHEMA = "id bigint, name string"


@pytest.fixture
def table(store, frame):
    table = store.table("target")
    assert table.write(frame(SCHEMA, *OLD_ROWS), "fail") == Written(3)
    return table


def test_append_matches_columns_by_name(table, frame):
    assert table.write(frame("NAME string, id int", ("c", 3))) == Written(1)
    assert table.write(frame("id bigint", (4,))) == Written(1)
    assert to_multiset(table.read()) == to_multiset([*OLD_ROWS, (3, "c"), (4, None)])
    assert to_multiset(table.read().filter("name = 'c'")) == to_multiset([(3, "c")])
    assert table.read().dtypes == [("id", "bigint"), ("name", "string")]


def test_overwrite_replaces_data_and_schema(store, table):
    assert table.write(table.read().groupBy("id").count(), "overwrite") == Written(2)
    assert table.read().columns == ["id", "count"]
    assert to_multiset(table.read()) == to_multiset([(1, 2), (2, 1)])
    assert list_table_names(store) == {"target"}


def test_skipped_and_rejected_writes_leave_table_unchanged(table, frame):
    new_df = frame(SCHEMA, *NEW_ROWS)
    assert table.write(new_df, "ignore") == Written(0, skipped=True)
    for mode in ("fail", "error"):
        with pytest.raises(TableExists):
            table.write(new_df, mode)
    with pytest.raises(InvalidArgument, match="unknown save mode"):
        table.write(new_df, "merge")
    with pytest.raises(SchemaMismatch, match="no column colour"):
        table.write(new_df.withColumnRenamed("name", "colour"))
    with pytest.raises(SchemaMismatch, match="repeated column names: id"):
        table.write(new_df.toDF("id", "ID"))
    assert to_multiset(table.read()) == to_multiset(OLD_ROWS)


def test_failed_loads_leave_store_unchanged(store, table, frame):
    failing_df = inject_failure(frame(SCHEMA, *((i, "x") for i in range(40))), "id", 39)
    loads = [
        lambda: table.write(failing_df),
        lambda: table.write(failing_df, "replace"),
        lambda: table.refresh(failing_df),
        lambda: store.table("missing").write(failing_df),
    ]
    for load in loads:
        with pytest.raises(Exception, match="planted"):
            load()
    assert to_multiset(table.read()) == to_multiset(OLD_ROWS)
    assert list_table_names(store) == {"target"}


def test_refresh_accepts_self_referencing_or_empty_source(table):
    assert table.refresh(table.read().distinct()) == 2
    assert to_multiset(table.read()) == to_multiset(set(OLD_ROWS))
    assert table.refresh(table.read().limit(0)) == 0


def test_empty_source_creates_an_empty_table(store, frame):
    table = store.table("target")
    with pytest.raises(MissingTable):
        table.refresh(frame(SCHEMA))
    assert table.write(frame(SCHEMA)) == Written(0)
    assert table.exists() and table.count() == 0


@pytest.mark.parametrize(
    "name", ["", "t; DROP TABLE x", "a b", "a..b", "t`", "t\n", "a.b.c.d"]
)
def test_unsafe_table_names_are_rejected(store, name):
    with pytest.raises(InvalidArgument, match="not a valid table name"):
        store.table(name)
