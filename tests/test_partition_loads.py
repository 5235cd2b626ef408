from __future__ import annotations

import re
from datetime import date, datetime
from os.path import getsize

import pytest
from pyspark.sql.functions import col

from tableferry import InvalidArgument, LoadError, VerificationFailed
from tableferry.loads.layers import Layer, refresh_layers
from tableferry.loads.ledgers import LoadWatermarks
from tableferry.loads.maintenance import (
    PartitionArchiver,
    RestorePoint,
    compact,
    get_partition_file_stats,
)
from tableferry.loads.partitions import (
    backfill,
    refresh_changed_partitions,
    repair_partitions,
)
from tableferry.loads.resume import ResumableCopy
from tableferry.loads.routing import FOLDER_COLUMN, FanOutWriter
from tableferry.scratch import to_local_path
from tableferry.stores.catalog import COMPACT_DAYS, DASHED_DAYS, DAY_FORMAT_PROPERTY
from tests.support import to_multiset, list_data_files, inject_failure, list_table_names

SCHEMA = "id int, p string"


@pytest.fixture
def table(catalog):
    return catalog.table("lines", partition_by=["p"])


def test_backfill_overwrites_only_partitions_in_date_range(table, frame):
    out_of_range_rows = [(1, "20250227"), (2, "20250230"), (3, "2025-03-01"), (4, None)]
    table.write(frame(SCHEMA, *out_of_range_rows, (5, "20250228"), (6, "20250301")))
    unchanged_files = list_data_files(table, [p for _, p in out_of_range_rows])
    source_df = frame(
        SCHEMA, (7, "20250227"), (8, "20250301"), (8, "20250301"), (9, "20250302")
    )
    start_date = date(2025, 2, 28)
    end_date = date(2025, 3, 2)
    assert backfill(table, source_df, start_date, end_date) == {
        start_date: 0,
        date(2025, 3, 1): 2,
        end_date: 1,
    }
    assert to_multiset(table.read()) == to_multiset(out_of_range_rows) + to_multiset(
        source_df.filter("id > 7")
    )
    assert unchanged_files < list_data_files(table)
    with pytest.raises(InvalidArgument):
        backfill(table, source_df, end_date, start_date)


@pytest.mark.parametrize(
    ("form", "own", "other"),
    [(COMPACT_DAYS, "20250301", "2025-03-01"), (DASHED_DAYS, "2025-03-01", "20250301")],
)
def test_backfill_rejects_mismatched_date_format(table, frame, form, own, other):
    source_df = frame(SCHEMA, (1, own))
    day = date(2025, 3, 1)
    table.create_if_missing(source_df.schema)
    table.set_properties({DAY_FORMAT_PROPERTY: form})
    assert [backfill(table, source_df, day, day) for _ in range(2)] == [{day: 1}] * 2
    with pytest.raises(Exception, match="spells a day"):
        backfill(table, frame(SCHEMA, (2, other)), day, day)
    assert to_multiset(table.read()) == to_multiset(source_df)


def test_watermark_advances_only_after_successful_load(catalog, table, frame):
    early_ts, watermark, late_ts = (
        datetime(2025, 3, 9, hour, 30) for hour in (1, 2, 3)
    )
    schema = "id int, arrived timestamp_ntz, p string"
    watermarks = LoadWatermarks(catalog.table("marks"))
    table.write(frame(schema, (0, early_ts, "a"), (0, early_ts, "b")))
    rows = [
        (1, early_ts, "a"),
        (2, early_ts, "b"),
        (3, watermark, "b"),
        (4, late_ts, None),
    ]
    source_df = frame(schema, *rows)
    with pytest.raises(Exception, match="planted"):
        refresh_changed_partitions(
            table,
            inject_failure(source_df, "id", 2),
            "arrived",
            watermarks,
            first_mark=watermark,
        )
    assert watermarks.latest(table.name) is None

    assert set(
        refresh_changed_partitions(
            table, source_df, "arrived", watermarks, first_mark=watermark
        )
    ) == {"b", None}
    assert to_multiset(table.read()) == to_multiset([(0, early_ts, "a"), *rows[1:]])
    assert watermarks.latest(table.name) == late_ts
    assert refresh_changed_partitions(
        table, source_df, "arrived", watermarks, first_mark=watermark
    ) == [None]


@pytest.mark.parametrize("kind", ["timestamp", "date"])
def test_watermark_does_not_skip_rows_with_timestamp_or_date_column(
    spark, catalog, table, kind
):
    def make_batch(time, partition):
        return spark.sql(
            f"SELECT CAST('2025-04-20 {time}' AS {kind}) AS at, '{partition}' AS p"
        )

    initial_df = make_batch("10:00", "a")
    watermarks = LoadWatermarks(catalog.table("marks"))
    table.create_if_missing(initial_df.schema)
    refresh_changed_partitions(table, initial_df, "at", watermarks)
    assert "b" in refresh_changed_partitions(
        table, initial_df.union(make_batch("10:01", "b")), "at", watermarks
    )


def test_repair_detects_mismatches_despite_equal_counts_and_sums(table, frame):
    table.write(
        frame(
            SCHEMA, (1, "same"), (1, "swapped"), (3, "swapped"), (1, "gone"), (1, None)
        )
    )
    source_df = frame(
        SCHEMA, (1, "same"), *[(2, "swapped")] * 2, (1, "new"), *[(1, None)] * 3
    )
    unchanged_files = list_data_files(table, ["same", "gone"])
    expected_reloaded = [
        ("swapped", "reloaded", 2),
        ("new", "reloaded", 0),
        (None, "reloaded", 1),
    ]
    expected_unchanged = [("same", "kept", 1), ("gone", "target_only", 1)]
    assert to_multiset(repair_partitions(table, source_df)) == to_multiset(
        expected_unchanged + expected_reloaded
    )
    assert to_multiset(table.read()) == to_multiset(source_df) + to_multiset(
        [(1, "gone")]
    )
    assert unchanged_files < list_data_files(table)
    assert repair_partitions(table, source_df).filter("action = 'reloaded'").isEmpty()


def test_archiver_never_deletes_unarchived_rows(catalog, table, frame):
    archive = catalog.table("archive", partition_by=["p"])
    archiver = PartitionArchiver(table, archive, lambda p: p < "c")
    table.write(frame(SCHEMA, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None)))
    with pytest.raises(VerificationFailed, match="in a, b"):
        archiver.clear()
    assert archiver.copy() == 3
    assert sorted(archiver.run()) == ["a", "b"]
    assert archiver.run() == []
    assert to_multiset(table.read()) == to_multiset([(3, "c"), (4, None)])
    assert to_multiset(archive.read()) == to_multiset([(1, "a"), (1, "a"), (2, "b")])


def test_archiver_handles_late_rows_and_continues_past_mismatched_partition(
    catalog, table, frame
):
    archive = catalog.table("archive", partition_by=["p"])
    archiver = PartitionArchiver(table, archive, lambda p: p < "c")
    table.write(frame(SCHEMA, (1, "a")))
    archiver.run()
    table.write(frame(SCHEMA, (1, "a"), (2, "b")))
    assert [archiver.copy() for _ in range(2)] == [2, 0]
    table.write(frame(SCHEMA, (3, "a")))
    archive.write(frame(SCHEMA, (9, "b")))
    with pytest.raises(VerificationFailed, match="in b$"):
        archiver.run()
    assert to_multiset(table.read()) == to_multiset([(2, "b")])
    assert to_multiset(archive.read(["a"])) == to_multiset(
        [(1, "a"), (1, "a"), (3, "a")]
    )


def test_restart_keeps_committed_batches_and_discards_uncommitted(
    catalog, table, frame
):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (4, None), (5, "c")]
    interrupted_copy = ResumableCopy(
        frame(SCHEMA, *rows, (6, "withdrawn")), table, catalog.table("ledger")
    )
    assert interrupted_copy.pending() == ["a", "b", "c", "withdrawn", None]
    interrupted_copy.write(["a", "withdrawn"])
    interrupted_copy.commit(["a"], run_no=1)
    table.write(frame(SCHEMA, (2, "b")))
    committed_files = list_data_files(table, ["a"])

    resumed_copy = ResumableCopy(
        frame(SCHEMA, *rows), catalog.table("lines"), catalog.table("ledger")
    )
    assert resumed_copy.run(2, batches_per_commit=2) == ["b", "c", None]
    assert resumed_copy.run(3) == []
    assert to_multiset(table.read()) == to_multiset(rows)
    assert list_data_files(table, ["a"]) == committed_files
    expected_commits = [("a", 2, 1), ("b", 2, 2), ("c", 1, 2), (None, 1, 2)]
    assert to_multiset(resumed_copy.ledger.read()) == to_multiset(expected_commits)


def test_restart_recognizes_non_string_batch_keys(catalog, frame):
    source_df = frame("id int, paid boolean", (1, True), (2, False))
    target = catalog.table("orders", partition_by=["paid"])
    resumable_copy = ResumableCopy(source_df, target, catalog.table("ledger"))
    assert [resumable_copy.run(run_no) for run_no in (1, 2)] == [[False, True], []]
    assert to_multiset(target.read()) == to_multiset(source_df)


def test_fan_out_writes_one_partition_per_destination(catalog, frame):
    regions = ["north/coast", "north%2Fcoast", "île 東", "..", "_hidden" + "long" * 99]
    writer = FanOutWriter(catalog.table("regional", partition_by=[FOLDER_COLUMN]))
    assert (
        writer.write(frame("id int, region string", *enumerate(regions)), col("region"))
        == 5
    )
    assert len(writer.table.partitions()) == 5
    assert all(
        re.fullmatch(r"\w{1,40}-[0-9a-f]{56}", p) for p in writer.table.partitions()
    )
    for row_id, region in enumerate(regions):
        assert to_multiset(writer.read(region)) == to_multiset(
            [(row_id, region, region)]
        )


def test_refresh_skips_downstream_layers_after_failure(catalog):
    layers = [
        Layer("detail", "SELECT id FROM range(4)"),
        Layer("daily", "SELECT sum(id) AS total FROM detail"),
    ]
    for _ in range(2):
        assert refresh_layers(catalog, layers) == {"detail": 4, "daily": 1}
    failing_layer = Layer(
        "detail", "SELECT if(id = 2, raise_error('planted'), id) AS id FROM range(9)"
    )
    with pytest.raises(Exception, match="planted"):
        refresh_layers(
            catalog, [failing_layer, layers[1], Layer("monthly", "SELECT * FROM daily")]
        )
    assert to_multiset(catalog.table("daily").read()) == to_multiset([(6,)])
    assert list_table_names(catalog) == {"detail", "daily"}


def test_compacts_only_fragmented_partitions(table, frame):
    batches = [[(1, "a"), (2, "whole"), (3, None)], [(1, "a")], [(4, None), (5, "a")]]
    for rows in batches:
        table.write(frame(SCHEMA, *rows))
    unchanged_files = list_data_files(table, ["whole"])
    small_files = list_data_files(table, ["a"])
    total_bytes = sum(getsize(to_local_path(file)) for file in small_files)
    assert to_multiset(
        get_partition_file_stats(table).filter("p = 'a'")
    ) == to_multiset([("a", 3, total_bytes)])
    assert compact(table, small_bytes=1) == []
    assert compact(table, min_files=3) == ["a"]
    assert compact(table) == [None]
    assert len(list_data_files(table)) == 3 and unchanged_files < list_data_files(table)
    assert to_multiset(table.read()) == to_multiset(
        row for rows in batches for row in rows
    )


def test_compaction_counts_files_per_leaf_partition(catalog, frame):
    schema = f"{SCHEMA}, hour int"
    table = catalog.table("hourly", partition_by=["p", "hour"])
    rows = [(1, "007", 1), (2, "007", 2), (3, "a/b %", None), (4, "a/b %", 2)]
    for batch in ([], rows):
        table.write(frame(schema, *batch))
        assert compact(table) == []
    files_before = list_data_files(table)
    table.write(frame(schema, *rows[::2]))
    assert [sorted(compact(table)) for _ in range(2)] == [["007", "a/b %"], []]
    assert len(files_before & list_data_files(table)) == 2
    assert to_multiset(table.read()) == to_multiset(rows + rows[::2])


def test_restore_point_rolls_back_only_saved_partitions(catalog, table, frame):
    table.write(frame(SCHEMA, (1, "a"), (2, None), (3, "other")))
    restore_point = RestorePoint(table, catalog.table("saved"))
    with pytest.raises(LoadError, match="no complete restore point"):
        restore_point.restore()
    assert restore_point.save(["a", None, "new"]) == 2
    table.overwrite(frame(SCHEMA, (4, "a"), (5, "new"), (6, "other")))
    assert RestorePoint(table, catalog.table("saved")).restore() == 2
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, None), (6, "other")])
