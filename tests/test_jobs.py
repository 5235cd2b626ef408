"""Tests for the retail batch jobs, run against sample data and edge-case data."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from shutil import copytree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry.jobs import (
    audits,
    databases,
    drills,
    integrity,
    merges,
    migrations,
    profiling,
    refreshes,
    reporting,
    scheduling,
    tables,
)
from tests import json_model
from tests.support import assert_matches_sql, to_multiset, read_table_rows

REFERENCE_SQL = {
    databases.migrate_daily_sales: databases.DAILY_SALES_SQL,
    databases.migrate_nested_columns: databases.ITEM_BARCODES_SQL,
    databases.refresh_daily_sales_in_database: databases.REFRESHED_ITEM_SALES_SQL,
    databases.merge_orders_into_database: databases.ORDERS_MERGED_BY_KEY_SQL,
    databases.export_store_sales_to_sqlite: databases.STORE_SALES_SQL,
    databases.append_with_insert_rights: databases.ORDERS_AFTER_APPEND_SQL,
    integrity.migrate_related_tables: integrity.ROW_OUTCOMES_SQL,
    integrity.load_with_surrogate_keys: integrity.KEYED_FACTS_SQL,
    migrations.migrate_replace_table: migrations.ORDER_TOTALS_SQL,
    migrations.read_declared_schema: migrations.TYPED_STOCK_COUNTS_SQL,
    migrations.migrate_with_ancestors: migrations.ORDERS_WITH_ANCESTORS_SQL,
    migrations.transfer_metrics: migrations.TRANSFER_METRICS_SQL,
    migrations.transfer_through_text_files: migrations.ALL_ORDERS_SQL,
    migrations.fan_out_by_region: migrations.REGIONAL_TOTALS_SQL,
    migrations.validated_load_with_quarantine: migrations.ORDER_VIOLATIONS_SQL,
    refreshes.full_refresh: tables.WAREHOUSE_LINES_SQL,
    refreshes.partition_refresh_truncate: refreshes.AFTER_PARTITION_TRUNCATE_SQL,
    refreshes.partition_refresh_delete_by_date: refreshes.AFTER_DELETE_BY_DATE_SQL,
    refreshes.refresh_row_accounting: refreshes.ROW_ACCOUNTING_SQL,
    refreshes.partition_refresh_empty_source: refreshes.TOTALS_AFTER_WITHDRAWAL_SQL,
    refreshes.refresh_from_own_target: refreshes.AFTER_CLEANING_SQL,
    refreshes.backfill_date_range: refreshes.AFTER_BACKFILL_SQL,
    refreshes.refresh_with_added_columns: refreshes.AFTER_ADDED_COLUMNS_SQL,
    refreshes.refresh_late_partitions: refreshes.LATE_PARTITIONS_SQL,
    refreshes.repair_differing_partitions: refreshes.REPAIRED_PARTITIONS_SQL,
    refreshes.compact_partitions: refreshes.TOTALS_AFTER_COMPACTION_SQL,
    refreshes.undo_partition_refresh: refreshes.TOTALS_AROUND_ROLLBACK_SQL,
    reporting.refresh_wide_sales: reporting.WIDE_SALES_SQL,
    reporting.refresh_summary_layers: reporting.MONTHLY_SALES_SQL,
    reporting.refresh_month_to_date: reporting.MONTH_TO_DATE_SQL,
    merges.append_since_high_mark: merges.AFTER_WATERMARK_APPEND_SQL,
    merges.upsert_changed_orders: merges.MERGED_ORDERS_SQL,
    merges.apply_change_log: merges.CURRENT_ORDERS_SQL,
    merges.load_latest_line_versions: merges.LATEST_LINE_VERSIONS_SQL,
    merges.load_additive_totals: merges.STORE_TOTALS_SQL,
    merges.load_order_history: merges.ORDER_HISTORY_SQL,
    merges.derive_order_changes: merges.DERIVED_CHANGES_SQL,
    merges.resync_replica: merges.MIRRORED_ORDERS_SQL,
    merges.purge_deleted_orders: merges.LINES_OF_UNDELETED_ORDERS_SQL,
    drills.run_load_schedule: drills.SCHEDULE_OUTCOMES_SQL,
    drills.migrate_if_absent: drills.SAVE_MODE_OUTCOMES_SQL,
    drills.resume_stopped_migration: drills.COMMITTED_BATCHES_SQL,
    drills.archive_old_partitions: drills.ARCHIVED_PARTITIONS_SQL,
    audits.reconcile_partition_totals: audits.PARTITION_TOTALS_SQL,
    audits.reconcile_rows: audits.MISMATCHED_ORDERS_SQL,
    audits.reconcile_columns: audits.COLUMN_MISMATCHES_SQL,
    audits.missing_key_ranges: audits.MISSING_RANGES_SQL,
    audits.duplicate_target_keys: audits.DUPLICATE_LINES_SQL,
    audits.orphan_references: audits.ORPHANS_SQL,
    audits.order_totals_crosscheck: audits.UNBALANCED_ORDERS_SQL,
    profiling.profile_source_columns: profiling.ORDER_PROFILE_SQL,
    profiling.plan_batch_ranges: profiling.BATCH_RANGES_SQL,
    scheduling.resolve_job_connections: scheduling.JOB_CONNECTION_URLS_SQL,
    scheduling.run_outcome_summary: scheduling.RUN_OUTCOMES_SQL,
    scheduling.loads_to_rerun: scheduling.PENDING_LOADS_SQL,
    scheduling.overlapping_loads: scheduling.CONFLICTING_RUNS_SQL,
    scheduling.row_count_anomalies: scheduling.COUNT_ANOMALIES_SQL,
    scheduling.load_order_waves: scheduling.LOAD_WAVES_SQL,
    scheduling.downstream_reload_set: scheduling.RELOAD_SET_SQL,
    scheduling.cutover_groups: scheduling.CUTOVER_GROUPS_SQL,
    scheduling.peak_concurrent_loads: scheduling.PEAK_LOADS_SQL,
    scheduling.stale_loads: scheduling.STALE_LOADS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, folder, job):
    assert_matches_sql(job(spark, folder), REFERENCE_SQL[job], folder)


@pytest.mark.parametrize(
    "job",
    [
        refreshes.backfill_date_range,
        refreshes.refresh_from_own_target,
        refreshes.refresh_row_accounting,
        refreshes.undo_partition_refresh,
    ],
    ids=lambda job: job.__name__,
)
def test_refresh_preserves_partitions_with_different_date_format(
    spark, odd_tables, tmp_path, job
):
    folder = str(copytree(odd_tables, tmp_path / "dashed"))
    arrow_table = pq.read_table(path := tables.table_path(folder, "wh_order_items"))
    pq.write_table(
        arrow_table.drop("p").append_column(
            "p", arrow_table["cdate"].cast(pa.string())
        ),
        path,
    )
    assert_matches_sql(job(spark, folder), REFERENCE_SQL[job], folder)


def test_migrate_records(spark, folder):
    records = read_table_rows(folder, "raw_records")
    parsed = [(row.record_id, json_model.strict_object(row.payload)) for row in records]
    expected = [
        (key, *json_model.expected_sales_row(record))
        for key, record in parsed
        if record is not None
    ]
    assert to_multiset(migrations.migrate_records(spark, folder)) == to_multiset(
        expected
    )


def test_infer_record_schema(spark, folder):
    expected = json_model.expected_inferred_columns(
        read_table_rows(folder, "raw_records")
    )
    assert to_multiset(profiling.infer_record_schema(spark, folder)) == to_multiset(
        expected
    )


def test_propose_target_columns(spark, folder):
    proposals = profiling.propose_target_columns(spark, folder).collect()
    assert len({proposal[:2] for proposal in proposals}) == len(proposals) == 4 * 11
    orders = read_table_rows(folder, "source_orders")
    for _, name, column_type, nullable in proposals:
        values = [
            value for order in orders if (value := getattr(order, name)) is not None
        ]
        sizes = [int(size) for size in re.findall(r"\b[0-9]+", column_type)]
        assert nullable == (len(values) < len(orders))
        if "VARCHAR" in column_type and sizes:
            assert max(len(text.encode()) for text in values) <= sizes[0]
        elif "DECIMAL" in column_type:
            assert max(map(abs, values)) < 10 ** (sizes[0] - sizes[1])
        elif column_type == "INTEGER":
            assert max(map(abs, values)) < 2**31


def test_migrate_many_tables(spark, folder):
    report = {
        name: rest
        for name, *rest in migrations.migrate_many_tables(spark, folder).collect()
    }
    *failure, message = report.pop("no_such_table")
    assert failure == ["error", None, None, None, None] and "no_such_table" in message
    assert len(report) == 4
    for name, actual in report.items():
        rows = read_table_rows(folder, name)
        null_count = sum(value is None for row in rows for value in row)
        assert actual == [
            "success",
            len(rows),
            len(rows),
            len(rows[0]),
            null_count,
            None,
        ]


def test_import_entry_outcomes(spark, folder):
    day = date(2025, 4, 20)
    existing_rows = read_table_rows(folder, "wh_order_items")
    loaded_count = sum(
        line.cdate == day for line in read_table_rows(folder, "order_item_daily")
    )
    other_partition_rows = sum(line.p != "20250420" for line in existing_rows)
    retained_count = sum(
        line.p == "20250420" and line.cdate != day for line in existing_rows
    )
    report = drills.import_entry_outcomes(spark, folder).collect()
    assert all(call.message for call in report)
    assert [call[:4] for call in report] == [
        *((call_no, "error", None, len(existing_rows)) for call_no in (1, 2, 3, 4)),
        (
            5,
            "success",
            retained_count + loaded_count,
            other_partition_rows + retained_count + loaded_count,
        ),
        (6, "success", loaded_count, other_partition_rows + loaded_count),
        (7, "success", loaded_count, loaded_count),
    ]


def test_reconcile_fingerprints(spark, folder):
    rows_by_range = defaultdict(lambda: ([], []))
    for side, name in enumerate(("source_orders", "replica_orders")):
        for order in read_table_rows(folder, name):
            rows_by_range[order.order_id // 1000][side].append(order)
    actual = audits.reconcile_fingerprints(spark, folder).collect()
    assert to_multiset((*row[:3], row.agrees) for row in actual) == to_multiset(
        (
            range_id,
            len(source),
            len(replica),
            to_multiset(source) == to_multiset(replica),
        )
        for range_id, (source, replica) in rows_by_range.items()
    )
    for row in actual:
        assert (row.source_print == row.target_print) == row.agrees
        assert (row.source_print is None, row.target_print is None) == (
            not row[1],
            not row[2],
        )


def test_sampled_reconcile(spark, folder):
    orders = read_table_rows(folder, "source_orders")
    replicas_by_id = defaultdict(list)
    for order in read_table_rows(folder, "replica_orders"):
        replicas_by_id[order.order_id].append(order)
    expected_rate = sum(
        to_multiset([order]) != to_multiset(replicas_by_id[order.order_id])
        for order in orders
    ) / len(orders)
    ((total, sample_size, _, mismatch_rate),) = audits.sampled_reconcile(
        spark, folder
    ).collect()
    assert total == len(orders) and abs(sample_size - total / 10) <= 1.5 * total**0.5
    assert mismatch_rate == pytest.approx(expected_rate, abs=2 / sample_size**0.5)


def assert_is_quantile(value, probability, sorted_values):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(sorted_values) - 0.005
        <= probability
        <= upper_rank / len(sorted_values) + 0.005
    )


def test_approx_split_points(spark, folder):
    keys = sorted(order.order_id for order in read_table_rows(folder, "source_orders"))
    points = profiling.approx_split_points(spark, folder).collect()
    assert [point.split_no for point in points] == list(range(1, 16))
    assert {point.total_rows for point in points} == {len(keys)}
    for point in points:
        assert_is_quantile(point.upper_key, point.split_no / 16, keys)


def test_approx_arrival_lag(spark, folder):
    lags_by_store = defaultdict(list)
    for line in read_table_rows(folder, "order_item_daily"):
        if line.cdate:
            lag = line.etl_time - datetime.combine(line.cdate, time())
            lags_by_store[line.store_id].append(lag // timedelta(minutes=1))
    actual = profiling.approx_arrival_lag(spark, folder).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (store, len(lags)) for store, lags in lags_by_store.items()
    )
    for store, _, *estimates in actual:
        for estimate, probability in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, probability, sorted(lags_by_store[store]))


def test_approx_distinct_keys(spark, folder):
    groups = defaultdict(list)
    for line in read_table_rows(folder, "order_item_daily"):
        for group in (("day", line.cdate), ("all", None)):
            groups[group].append((line.line_id, line.order_id, line.item_id))
    actual = profiling.approx_distinct_keys(spark, folder).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*group, len(rows)) for group, rows in groups.items()
    )
    for level, day, _, *estimates in actual:
        exact_counts = [len(set(keys) - {None}) for keys in zip(*groups[level, day])]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_hot_keys(spark, folder):
    lines = read_table_rows(folder, "order_item_daily")
    key_columns = "store_id", "item_id", "order_id"
    exact_counts = Counter(
        (column, getattr(line, column)) for line in lines for column in key_columns
    )
    actual = profiling.approx_hot_keys(spark, folder).collect()
    assert {row[:2] for row in actual} >= {
        key for key, n in exact_counts.items() if n >= len(lines) / 100
    }
    for column, value, estimate, total in actual:
        assert total == len(lines) and exact_counts[column, value] >= total / 200
        assert estimate == pytest.approx(exact_counts[column, value], abs=total / 400)
