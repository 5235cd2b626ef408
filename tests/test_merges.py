from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tableferry import InvalidArgument, LoadError, RangedTable
from tableferry.loads.ledgers import AppliedLabels
from tableferry.loads.merge import (
    MergeResult,
    append_after_watermark,
    append_new_keys,
    apply_changes,
    mirror,
    delete_by_keys,
    upsert,
)
from tableferry.loads.totals import RunningTotals
from tableferry.loads.versions import VersionedTable
from tableferry.operators.changes import ChangeLog
from tableferry.scratch import to_local_path
from tests.support import to_multiset, list_data_files, inject_failure, list_table_names

VERSIONED_SCHEMA = "id int, version int, value string, p string"


def test_append_after_watermark_reads_watermark_from_target(store, frame):
    first_ts, second_ts = (datetime(2025, 3, 9, 2, 30, 0, micros) for micros in (1, 2))
    table = store.table("orders")
    schema = "id int, created timestamp_ntz"
    table.write(frame(schema, (0, None)))
    assert (
        append_after_watermark(
            table, frame(schema, (1, first_ts), (2, None)), "created"
        )
        == 1
    )
    source_df = frame(schema, (3, first_ts), (4, second_ts), (4, second_ts))
    assert [append_after_watermark(table, source_df, "created") for _ in range(2)] == [
        2,
        0,
    ]
    assert to_multiset(table.read().select("id")) == to_multiset(
        [(0,), (1,), (4,), (4,)]
    )


def test_watermark_is_exact_during_ambiguous_dst_hour(catalog, frame):
    source_df = frame("created timestamp", (datetime(2025, 11, 2, 5, 0, tzinfo=UTC),))
    assert [
        append_after_watermark(catalog.table("orders"), source_df, "created")
        for _ in range(2)
    ] == [1, 0]


@pytest.mark.parametrize("partition_by", [[], ["p"]])
def test_upsert_replaces_rows_only_with_strictly_newer_versions(
    catalog, frame, partition_by
):
    unchanged_rows = [(1, 5, "tie", "a"), (1, 4, "older", "b"), (2, None, "tie", "a")]
    unchanged_rows += [(3, 1, "alone", "a")]
    replaced_rows = [
        (4, None, "x", "a"),
        (5, 1, "x", "c"),
        (5, 1, "x", None),
        (None, 1, "x", "a"),
    ]
    upserted_rows = [
        (4, 0, None, "a"),
        (5, 2, "moved", "d"),
        (None, 2, "y", "a"),
        (6, None, "new", None),
    ]
    stale_rows = [(1, 5, "no", "a"), (2, None, "no", "a"), (5, 0, "no", "e")]
    updates_df = frame(VERSIONED_SCHEMA, *stale_rows, *upserted_rows * 2)
    table = catalog.table("rows", partition_by=partition_by)
    table.write(frame(VERSIONED_SCHEMA, *unchanged_rows, *replaced_rows))
    assert upsert(table, updates_df, ["id"], "version") == MergeResult(
        inserted=1, replaced=3
    )
    assert to_multiset(table.read()) == to_multiset(unchanged_rows + upserted_rows)
    files_before = list_data_files(table)
    assert upsert(table, updates_df, ["id"], "version") == MergeResult()
    assert list_data_files(table) == files_before


def test_upsert_rewrites_only_changed_partitions(catalog, frame):
    table = catalog.table("rows", partition_by=["p"])
    upsert(
        table,
        frame(VERSIONED_SCHEMA, (1, 1, "x", "left"), (2, 5, "x", "quiet")),
        ["id"],
        "version",
    )
    unchanged_files = list_data_files(table, ["quiet"])
    upsert(
        table,
        frame(VERSIONED_SCHEMA, (1, 2, "y", "entered"), (2, 4, "y", "quiet")),
        ["id"],
        "version",
    )
    assert sorted(table.partitions()) == ["entered", "quiet"]
    assert list_data_files(table, ["quiet"]) == unchanged_files


def test_upsert_casts_types_and_ignores_column_name_case(catalog, frame):
    table = catalog.table("rows", partition_by=["Day"])
    updated_at = datetime(2025, 4, 21, 10)
    table.write(frame("Id bigint, Version int, Day date", (1, 1, date(2025, 4, 20))))
    upsert(
        table,
        frame("id int, version int, day timestamp_ntz", (1, 2, updated_at)),
        ["id"],
        "version",
    )
    assert to_multiset(table.read()) == to_multiset([(1, 2, updated_at.date())])


def test_apply_changes_uses_latest_change_per_key(catalog, frame):
    table = catalog.table("rows")
    snapshot = ((n, "old", None) for n in range(3))
    table.write(frame("id int, value string, last_change_id int", *snapshot))
    changes_df = frame(
        "change_id int, id int, op string, value string",
        *[(3, 1, "I", None), (2, 1, "D", None), (5, 2, "D", None), (4, 2, "U", "x")]
        * 2,
        *[
            (6, 7, "U", "new"),
            (7, 8, "D", None),
            (8, 0, "d", None),
            (9, None, "I", "x"),
        ],
    )
    change_log = ChangeLog("id", ["value"])
    assert apply_changes(table, changes_df, change_log) == MergeResult(
        inserted=1, replaced=1, deleted=1
    )
    assert apply_changes(table, changes_df, change_log) == MergeResult()
    assert to_multiset(table.read()) == to_multiset(
        [(0, "old", None), (1, None, 3), (7, "new", 6)]
    )


def test_mirror_syncs_all_differences_and_skips_unchanged_partitions(catalog, frame):
    unchanged_row = (1, 1, None, "quiet")
    source_rows = [
        unchanged_row,
        (2, 1, "new", None),
        (3, 1, "doubled", "a"),
        (4, 1, "", "b"),
    ]
    table = catalog.table("rows", partition_by=["p"])
    table.write(
        frame(
            VERSIONED_SCHEMA,
            unchanged_row,
            *[source_rows[2]] * 2,
            (4, 1, None, "b"),
            (5, 1, "gone", "c"),
        )
    )
    unchanged_files = list_data_files(table, ["quiet"])
    assert mirror(table, frame(VERSIONED_SCHEMA, *source_rows), "id") == MergeResult(
        1, 2, 1
    )
    assert mirror(table, frame(VERSIONED_SCHEMA, *source_rows), "id") == MergeResult()
    assert to_multiset(table.read()) == to_multiset(source_rows)
    assert unchanged_files < list_data_files(table)


def test_merge_write_failure_leaves_table_unchanged(catalog, frame, monkeypatch):
    table = catalog.table("rows")
    existing_rows = [(n, 1, "old", None) for n in range(20)]
    table.write(frame(VERSIONED_SCHEMA, *existing_rows))
    overwrite = table.overwrite
    monkeypatch.setattr(
        table, "overwrite", lambda df, _: overwrite(inject_failure(df, "id", 19))
    )
    with pytest.raises(Exception, match="planted"):
        upsert(table, frame(VERSIONED_SCHEMA, (0, 2, "new", None)), ["id"], "version")
    assert to_multiset(table.read()) == to_multiset(existing_rows)
    assert list_table_names(catalog) == {"rows"}


def test_append_new_keys_deduplicates_by_key(catalog, frame):
    table = catalog.table("rows", partition_by=["p"])
    schema = "id int, p string"
    append_new_keys(table, frame(schema, (1, "a"), (1, "a"), (2, None)), ["id"])
    assert set(append_new_keys(table, frame(schema, (2, None), (3, "b")), ["id"])) == {
        None,
        "b",
    }
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, None), (3, "b")])


def test_delete_by_keys_preserves_null_keys_and_unaffected_partitions(catalog, frame):
    table = catalog.table("rows", partition_by=["p"])
    schema = "id int, p string"
    table.write(
        frame(schema, (1, "a"), (1, "a"), (1, None), (None, None), (2, "quiet"))
    )
    unchanged_files = list_data_files(table, ["quiet"])
    keys_df = frame("id int", (1,), (None,), (9,))
    assert [delete_by_keys(table, keys_df) for _ in range(2)] == [3, 0]
    assert to_multiset(table.read()) == to_multiset([(None, None), (2, "quiet")])
    assert unchanged_files < list_data_files(table)


class TestRangedTables:
    SCHEMA = "id bigint, version int"
    UNEVEN = [
        (None, 1),
        (-(2**63), 1),
        (2**63 - 1, 1),
        *((n**5, 1) for n in range(320)),
    ]

    @pytest.fixture
    def table(self, spark, catalog, frame):
        table = RangedTable(spark, catalog.table("rows").name, "id")
        table.write(frame(self.SCHEMA, *self.UNEVEN))
        return table

    def test_single_key_change_rewrites_one_balanced_range(self, table, frame):
        files_before = list_data_files(table)
        assert len(files_before) == 16
        assert (
            max(size for _, size in table.read().groupBy("key_range").count().collect())
            <= 23
        )
        assert upsert(
            table, frame(self.SCHEMA, (32, 2)), ["id"], "version"
        ) == MergeResult(replaced=1)
        assert len(files_before - list_data_files(table)) == 1
        assert mirror(
            table, frame(self.SCHEMA, *self.UNEVEN[:-1]), "id"
        ) == MergeResult(0, 1, 1)
        assert len(files_before - list_data_files(table)) == 2
        assert to_multiset(table.rows()) == to_multiset(self.UNEVEN[:-1])

    def test_failed_merge_leaves_ranges_unchanged(self, table, frame, monkeypatch):
        files_before = list_data_files(table)
        overwrite = table.overwrite
        monkeypatch.setattr(
            table,
            "overwrite",
            lambda df, ranges: overwrite(inject_failure(df, "id", 32), ranges),
        )
        with pytest.raises(Exception, match="planted"):
            upsert(table, frame(self.SCHEMA, (1, 2), (300**5, 2)), ["id"], "version")
        assert list_data_files(table) == files_before

    def test_splits_range_filled_by_increasing_keys(self, table, frame):
        new_rows = [(2**52 + n, 1) for n in range(320)]
        upsert(table, frame(self.SCHEMA, *new_rows), ["id"], "version")
        assert (
            max(size for _, size in table.read().groupBy("key_range").count().collect())
            <= 45
        )
        assert (
            upsert(
                table, frame(self.SCHEMA, *new_rows, *self.UNEVEN), ["id"], "version"
            )
            == MergeResult()
        )
        assert to_multiset(table.rows()) == to_multiset(self.UNEVEN + new_rows)

    def test_insert_into_large_table_prunes_unaffected_ranges(
        self, spark, catalog, frame
    ):
        table = RangedTable(
            spark, catalog.table("large").name, "id", range_rows=10, min_ranges=2
        )
        table.write(frame(self.SCHEMA, *((n, 1) for n in range(100))))
        # Deliberately corrupt the first range's file so that any job that reads it fails.
        (first_file,) = table.read().filter("id = 0").select(input_file_name()).first()
        Path(to_local_path(first_file)).write_bytes(b"not parquet")
        new_df = frame(self.SCHEMA, *((n, 1) for n in range(100, 130)))
        assert upsert(table, new_df, ["id"], "version") == MergeResult(inserted=30)
        # Nine ranges are unchanged, and the 41 rows with key >= 89 are split into five ranges.
        assert len(table.partitions()) == 9 + 5

    def test_rejects_non_integer_key(self, spark, catalog, frame):
        with pytest.raises(InvalidArgument, match="no whole number"):
            RangedTable(spark, catalog.table("named").name, "id").write(
                frame("id string")
            )

    def test_appends_versions_until_range_needs_compaction(self, table, frame):
        versioned_table = VersionedTable(table, "version", max_files=3)
        files_before = list_data_files(table)
        for version in (3, 2):
            versioned_table.add(frame(self.SCHEMA, (32, version)))
        assert files_before < list_data_files(table)
        versioned_table.add(frame(self.SCHEMA, (32, 3)))
        assert (
            len(files_before - list_data_files(table))
            == len(list_data_files(table) - files_before)
            == 1
        )
        assert to_multiset(versioned_table.read()) == to_multiset(
            (n, 3 if n == 32 else 1) for n, _ in self.UNEVEN
        )


class TestRunningTotals:
    SCHEMA = "p string, total bigint, top int"

    @pytest.fixture
    def totals(self, catalog):
        table = catalog.table("totals", partition_by=["p"])
        return RunningTotals(table, ["p"], {"total": F.sum, "top": F.max})

    def test_skips_resubmitted_load(self, catalog, totals, frame):
        def submit(label, *rows):
            labels = AppliedLabels(catalog.table("labels"))
            return totals.submit(frame(self.SCHEMA, *rows), label, labels)

        assert submit("march", ("a", 1, 9), (None, None, None), ("b", None, 1))
        assert submit("april", ("a", 2, 3), (None, 5, None))
        assert not submit("march", ("a", 1, 9))
        assert to_multiset(totals.read()) == to_multiset(
            [("a", 3, 9), (None, 5, None), ("b", None, 1)]
        )

    def test_partially_applied_load_can_be_retried(self, totals, frame):
        batch_df = frame(self.SCHEMA, ("a", 1, 1), ("b", 1, 1))
        totals.add(batch_df, "first")
        totals.add(batch_df.filter("p = 'a'"), "second")
        totals.add(batch_df, "second")
        assert to_multiset(totals.read()) == to_multiset([("a", 2, 1), ("b", 2, 1)])

    def test_unrecorded_load_blocks_new_loads_until_retried(
        self, catalog, totals, frame, monkeypatch
    ):
        batch_df = frame(self.SCHEMA, ("a", 1, 1))
        labels = AppliedLabels(catalog.table("labels"))
        with monkeypatch.context() as patch:
            patch.setattr(labels, "record", lambda *_: None)
            totals.submit(batch_df, "first", labels)
        with pytest.raises(LoadError, match="'first' .* is unfinished"):
            totals.submit(batch_df, "second", labels)
        for label in ("first", "second"):
            totals.submit(batch_df, label, labels)
        assert to_multiset(totals.read()) == to_multiset([("a", 2, 1)])
