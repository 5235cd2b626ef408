from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tableferry import InvalidArgument, LoadError, SchemaMismatch, Scope
from tableferry.scratch import ScratchDirectory
from tableferry.stores.catalog import DASHED_DAYS, DAY_FORMAT_PROPERTY
from tests.support import to_multiset, list_data_files, inject_failure

SCHEMA = "id int, cdate date, p string"
DAY, NEXT = date(2025, 4, 20), date(2025, 4, 21)
MATCHING_DAY_ROWS = [(1, DAY, "20250420"), (1, DAY, "20250420")]
MISPARTITIONED_ROWS = [(2, None, "20250420"), (3, NEXT, "20250420")]
OTHER_PARTITION_ROWS = [
    (4, DAY, "20250421"),
    (5, None, None),
    (6, None, "a/b=c %20'\\${x}"),
]
OTHER_PARTITIONS = [row[2] for row in OTHER_PARTITION_ROWS]
STORED_ROWS = MATCHING_DAY_ROWS + MISPARTITIONED_ROWS + OTHER_PARTITION_ROWS
OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


@pytest.fixture(params=["managed", "external"])
def either_table(request, catalog, frame, tmp_path):
    table = catalog.table("lines", partition_by=["p"])
    if request.param == "external":
        catalog.query(
            f"CREATE TABLE lines ({SCHEMA}) USING orc PARTITIONED BY (p) LOCATION '{tmp_path}'"
        )
    table.write(frame(SCHEMA, *STORED_ROWS))
    return table


@pytest.fixture
def table(catalog, frame):
    table = catalog.table("lines", partition_by=["p"])
    table.write(frame(SCHEMA, *STORED_ROWS))
    return table


def test_truncating_refresh_appends_out_of_scope_rows_without_rewriting_partitions(
    table, frame
):
    untouched_files = list_data_files(table, OTHER_PARTITIONS)
    source = [
        (7, DAY, "20250420"),
        (8, NEXT, "20250421"),
        (9, None, None),
        (10, None, "new"),
    ]
    assert table.refresh(frame(SCHEMA, *source), Scope("20250420")) == 1
    assert to_multiset(table.read()) == to_multiset(OTHER_PARTITION_ROWS + source)
    assert untouched_files < list_data_files(table)


@pytest.mark.parametrize("token", ["20250420", "2025-04-20"])
def test_refresh_by_date_preserves_and_counts_other_rows_in_partition(
    table, frame, token
):
    assert (
        table.refresh(frame("id int, cdate date", (7, DAY)), Scope(token, "cdate")) == 3
    )
    assert to_multiset(table.read()) == to_multiset(
        [*MISPARTITIONED_ROWS, *OTHER_PARTITION_ROWS, (7, DAY, "20250420")]
    )


def test_truncated_rows_do_not_reappear(either_table, frame):
    assert either_table.refresh(frame(SCHEMA), Scope("20250420")) == 0
    assert to_multiset(either_table.read()) == to_multiset(OTHER_PARTITION_ROWS)
    assert either_table.refresh(frame(SCHEMA)) == 0
    assert either_table.partitions() == []
    new_rows = [(9, None, p) for p in ("20250420", *OTHER_PARTITIONS)]
    either_table.write(frame(SCHEMA, *new_rows))
    assert to_multiset(either_table.read()) == to_multiset(new_rows)


def test_self_referencing_refresh_reads_original_target_rows(table):
    source_df = table.read(["20250420"]).selectExpr(
        "id", "cdate", "if(id = 1, p, 'moved') AS p"
    )
    table.refresh(source_df.distinct(), Scope("20250420"))
    moved_rows = [(2, None, "moved"), (3, NEXT, "moved")]
    assert to_multiset(table.read()) == to_multiset(
        [MATCHING_DAY_ROWS[0], *moved_rows, *OTHER_PARTITION_ROWS]
    )


def test_failed_or_invalid_loads_leave_table_unchanged(table, frame):
    failing_df = inject_failure(frame(SCHEMA, *STORED_ROWS), "id", 6)
    files = list_data_files(table)
    failure_cases = [
        ("planted", lambda: table.refresh(failing_df)),
        ("planted", lambda: table.refresh(failing_df, Scope("20250420"))),
        (
            "outside the partitions",
            lambda: table.overwrite(frame(SCHEMA, *STORED_ROWS), ["20250420"]),
        ),
        ("no partition", lambda: table.overwrite(frame(SCHEMA, *STORED_ROWS), [])),
        ("empty text", lambda: table.write(frame(SCHEMA, (1, None, "")))),
        (
            "empty text",
            lambda: table.refresh(frame(SCHEMA, (1, None, "")), Scope("20250420")),
        ),
        (
            "spells a day",
            lambda: table.refresh(frame(SCHEMA, (1, DAY, str(DAY))), Scope(str(DAY))),
        ),
        ("source has no column p", lambda: table.refresh(frame("id int", (1,)))),
        (
            "no column day",
            lambda: table.refresh(frame(SCHEMA), Scope("20250420", "day")),
        ),
    ]
    for error_pattern, load in failure_cases:
        with pytest.raises(Exception, match=error_pattern):
            load()
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)
    assert list_data_files(table) == files


def test_refresh_lists_only_target_partition_and_skips_staging(
    spark, table, frame, monkeypatch
):
    statements, sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda query: statements.append(query) or sql(query)
    )
    monkeypatch.delattr(ScratchDirectory, "stage")
    partition_df = table.read().filter("p = '20250420'").distinct()
    assert table.refresh(partition_df, Scope("20250420")) == 3
    listings = [query for query in statements if query.startswith("SHOW PARTITIONS")]
    assert len(listings) == 1 and listings[0].endswith("PARTITION (`p` = '20250420')")


def test_scope_validates_partition_tokens():
    invalid_args = [
        ("20250431", None),
        ("202504", "cdate"),
        ("1 OR 1", None),
        ("", None),
    ]
    for token, date_column in invalid_args:
        with pytest.raises(InvalidArgument):
            Scope(token, date_column)
    assert Scope("202504").partition == "202504"
    assert Scope("0001-01-01").partition == "00010101"


@pytest.mark.parametrize("token", ["20250420", "2025-04-20"])
@pytest.mark.parametrize(
    ("kind", "day", "other"),
    [
        ("string", "2025-04-20", "2025-04-21"),
        ("int", 20250420, 20250421),
        ("date", DAY, NEXT),
    ],
)
def test_date_partition_uses_declared_type_and_format(
    catalog, frame, token, kind, day, other
):
    schema = f"id int, p {kind}"
    table = catalog.table("lines", partition_by=["p"])
    table.write(frame(schema, (1, day), (2, other)))
    table.set_properties({DAY_FORMAT_PROPERTY: DASHED_DAYS})
    assert table.refresh(frame(schema, (3, day)), Scope(token)) == 1
    assert to_multiset(table.read()) == to_multiset([(3, day), (2, other)])


@pytest.mark.parametrize("others", [[], ["2025-04-20"], ["2025-04-20", "20250101"]])
def test_date_format_is_not_inferred_from_existing_partitions(catalog, frame, others):
    schema = "id int, p string"
    table = catalog.table("lines", partition_by=["p"])
    table.write(frame(schema, *enumerate(others)))
    for token in ("20250420", "2025-04-20"):
        assert table.refresh(frame("id int", (7,)), Scope(token)) == 1
    assert to_multiset(table.read()) == to_multiset(
        [*enumerate(others), (7, "20250420")]
    )
    table.set_properties({DAY_FORMAT_PROPERTY: "dd.MM.yyyy"})
    with pytest.raises(InvalidArgument, match="unknown tableferry.day_format"):
        table.refresh(frame(schema), Scope("20250420"))


def test_token_must_match_partition_column_type(catalog, frame):
    schema = "id int, p int"
    table = catalog.table("lines", partition_by=["p"])
    table.write(frame(schema, (1, 7), (2, 8)))
    with pytest.raises(InvalidArgument, match="'seven' names no int partition"):
        table.refresh(frame(schema), Scope("seven"))
    assert table.refresh(frame(schema), Scope("007")) == 0
    assert to_multiset(table.read()) == to_multiset([(2, 8)])


def test_refresh_covers_all_subpartitions_of_a_date(catalog, frame):
    schema = "id int, day date, hour int"
    table = catalog.table("hourly", partition_by=["day", "hour"])
    table.write(frame(schema, (1, DAY, 1), (2, DAY, 2), (3, DAY, None), (4, NEXT, 2)))
    assert table.refresh(frame(schema, (5, DAY, 1)), Scope("20250420")) == 1
    assert to_multiset(table.read()) == to_multiset([(5, DAY, 1), (4, NEXT, 2)])


@pytest.mark.parametrize("external", [False, True])
def test_refresh_preserves_unpartitioned_table_definition(
    catalog, frame, tmp_path, external
):
    location = f"LOCATION '{tmp_path}'" if external else ""
    catalog.query(
        "CREATE TABLE plain (id bigint COMMENT 'key') USING orc "
        f"COMMENT 'kept' {location} TBLPROPERTIES ('team' = 'sales')"
    )
    original_ddl = catalog.query("SHOW CREATE TABLE plain").collect()
    table = catalog.table("plain")
    table.write(frame("id int", (1,)))
    assert table.refresh(table.read().union(frame("id int", (2,)))) == 2
    assert catalog.query("SHOW CREATE TABLE plain").collect() == original_ddl
    with pytest.raises(SchemaMismatch, match="not partitioned"):
        table.refresh(table.read(), Scope("20250420"))


def test_add_columns_does_not_rewrite_data_files(table, frame):
    files = list_data_files(table)
    new_schema = frame("ID int, qty double").schema
    assert table.add_columns(new_schema) == ["qty"]
    assert table.add_columns(new_schema) == []
    assert to_multiset(table.read()) == to_multiset(
        (i, day, None, p) for i, day, p in STORED_ROWS
    )
    assert list_data_files(table) == files


def test_concurrent_overwrites_preserve_other_partitions_and_restore_session_config(
    spark, catalog, frame
):
    def load(index: int):
        table = catalog.table(f"lines_{index}", partition_by=["p"])
        table.write(frame(SCHEMA, *STORED_ROWS))
        table.overwrite(frame(SCHEMA, *MATCHING_DAY_ROWS), ["20250420"])
        return to_multiset(table.read())

    original_mode = spark.conf.get(OVERWRITE_MODE_KEY)
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(load, range(6)))
            == [to_multiset(MATCHING_DAY_ROWS + OTHER_PARTITION_ROWS)] * 6
        )
    assert spark.conf.get(OVERWRITE_MODE_KEY) == original_mode


@pytest.mark.parametrize(
    ("kind", "of_the_day", "later"),
    [
        ("timestamp_ntz", datetime(2025, 4, 20, 23, 59), datetime(2025, 4, 21)),
        ("string", "2025-04-20 10:00:00", "unknown"),
        ("int", 20250420, 20250421),
    ],
)
def test_refresh_by_date_covers_the_whole_day(catalog, frame, kind, of_the_day, later):
    schema = f"sold {kind}, p string"
    table = catalog.table("lines", partition_by=["p"])
    table.write(frame(schema, (of_the_day, "20250420"), (later, "20250420")))
    table.refresh(frame(schema), Scope("20250420", "sold"))
    assert to_multiset(table.read()) == to_multiset([(later, "20250420")])


@pytest.mark.parametrize(
    ("kind", "options", "complaint"),
    [
        (
            "int",
            "OPTIONS (partitionOverwriteMode 'STATIC')",
            "partitionOverwriteMode=static",
        ),
        ("double", "", "p:double cannot name partitions"),
    ],
)
def test_unsupported_partition_overwrite_preserves_data(
    catalog, frame, kind, options, complaint
):
    schema = f"id int, p {kind}"
    table = catalog.table("lines")
    catalog.query(
        f"CREATE TABLE lines ({schema}) USING parquet {options} PARTITIONED BY (p)"
    )
    table.write(frame(schema, (1, 1), (2, 2)))
    with pytest.raises(LoadError, match=complaint):
        table.overwrite(frame(schema, (3, 1)), [1])
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 2)])


def test_write_applies_column_defaults_and_rejects_incompatible_types(catalog, frame):
    catalog.query("CREATE TABLE plain (id int, origin int DEFAULT 7) USING parquet")
    table = catalog.table("plain")
    table.write(frame("id int", (1,)))
    table.write(frame("id int, ORIGIN int", (2, None)))
    with pytest.raises(SchemaMismatch, match="do not fit"):
        table.write(frame("id string", ("3",)))
    assert to_multiset(table.read()) == to_multiset([(1, 7), (2, None)])
