"""Compare streaming loads with brute-force results after out-of-order data, a crash and a replay."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from operator import attrgetter
from statistics import mean

import pytest
from pyspark.errors import StreamingQueryException

from tableferry.jobs import streams
from tableferry.jobs.tables import TABLE_SCHEMAS, WAREHOUSE_COLUMNS, read_table
from tableferry.streaming import StreamingLoad, read_deliveries
from tests import json_model
from tests.support import to_multiset, list_data_files, read_table_rows

MIDNIGHT = datetime(2025, 4, 1)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def play(spark, frame, catalog, odd_tables, tmp_path):
    """Return a runner that streams tables in two batches, replaying the second after a crash.

    The crash happens just after the sink has written the second batch.
    """

    def run(make_load, *names):
        def write_batch(batch_index):
            for name in names:
                rows = read_table_rows(odd_tables, name)
                random.Random(5).shuffle(rows)
                batch_df = frame(TABLE_SCHEMAS[name], *rows[batch_index::2])
                batch_df.write.mode("append").parquet(str(tmp_path / name))

        def write_then_fail(batch_df, label):
            load.sink(batch_df, label)
            raise OSError("planted")

        write_batch(0)
        sources = (
            read_deliveries(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
            for name in names
        )
        load = make_load(*sources, catalog=catalog)
        checkpoint = str(tmp_path / "progress")
        load.drain(checkpoint)
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="planted"):
            replace(load, sink=write_then_fail).drain(checkpoint)
        load.drain(checkpoint)

    return run


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_line_versions_are_appended_once(play, catalog, odd_tables):
    play(streams.append_line_versions, "order_item_daily")
    assert to_multiset(catalog.table("line_versions").read()) == to_multiset(
        (
            *attrgetter(*WAREHOUSE_COLUMNS)(line),
            line.cdate and str(line.cdate).replace("-", ""),
        )
        for line in set(read_table_rows(odd_tables, "order_item_daily"))
    )


def test_item_sales_count_every_line_once(play, catalog, odd_tables):
    play(streams.keep_item_sales, "order_item_daily")
    expected = []
    by_item = group_by_key(
        read_table_rows(odd_tables, "order_item_daily"), lambda line: line[2:5]
    )
    for key, lines in by_item.items():
        amounts = [line.hs_wq_amt for line in lines if line.hs_wq_amt is not None]
        expected.append((*key, sum(amounts) if amounts else None, len(lines)))
    sales_df = catalog.table("item_sales").read()
    totals_df = sales_df.select(
        "cdate", "store_id", "item_id", "hs_wq_amt", "row_count"
    )
    assert to_multiset(totals_df) == to_multiset(expected)


def test_late_changes_do_not_overwrite_newer_state(play, catalog, odd_tables):
    play(streams.replicate_orders, "order_changes")
    expected = {}
    for change in sorted(
        read_table_rows(odd_tables, "order_changes"), key=attrgetter("change_id")
    ):
        if change.order_id is not None and change.op in "IUD":
            values = (None,) * 3 if change.op == "D" else change[3:6]
            cdc_metadata = change.change_id, change.changed_at, change.op == "D"
            expected[change.order_id] = (*cdc_metadata, *values)
    replica_df = streams.get_order_replica(catalog).read()
    assert to_multiset(replica_df) == to_multiset(
        (order_id, *state) for order_id, state in expected.items()
    )


def test_each_record_is_routed_to_one_table_exactly_once(play, catalog, odd_tables):
    play(streams.screen_records, "raw_records")
    records = read_table_rows(odd_tables, "raw_records")
    reasons = {
        row: json_model.expected_quarantine_reason(row.payload) for row in records
    }
    complete_df, quarantined_df = (
        catalog.table(f"{name}_records").read().drop("period")
        for name in ("complete", "quarantined")
    )
    assert to_multiset(complete_df) == to_multiset(
        row for row, reason in reasons.items() if not reason
    )
    assert to_multiset(quarantined_df) == to_multiset(
        (*row, reason) for row, reason in reasons.items() if reason
    )


def test_open_differences_contain_only_unresolved_mismatches(play, catalog, odd_tables):
    names = "order_item_daily", "wh_order_items"
    play(streams.track_differences, *names)
    source, target = (
        Counter(
            (line.line_id, line.etl_time) for line in read_table_rows(odd_tables, name)
        )
        for name in names
    )
    assert to_multiset(
        catalog.table("open_differences").read().drop("period")
    ) == to_multiset(
        (*key, source[key], target[key])
        for key in source | target
        if source[key] != target[key]
    )


def test_hourly_lag_counts_each_change_once(play, catalog, odd_tables):
    play(streams.monitor_lag, "order_changes")
    lags_by_hour = defaultdict(list)
    for change in set(read_table_rows(odd_tables, "order_changes")):
        hour = change.changed_at.replace(minute=0, second=0, microsecond=0)
        lags_by_hour[hour].append(
            (change.arrived_at - change.changed_at) // timedelta(seconds=1)
        )
    assert to_multiset(catalog.table("hourly_lag").read().drop("day")) == to_multiset(
        (hour, len(lags), sum(lag > 300 for lag in lags), max(lags), mean(lags))
        for hour, lags in lags_by_hour.items()
    )


def test_late_failures_are_merged_into_incidents(spark, play, catalog, odd_tables):
    jobs_df = read_table(spark, odd_tables, "load_jobs")
    play(partial(streams.track_incidents, jobs=jobs_df), "load_runs")
    targets = {
        job.job_id: job.target_db for job in read_table_rows(odd_tables, "load_jobs")
    }
    all_runs = read_table_rows(odd_tables, "load_runs")
    failures = [run for run in all_runs if (run.out_line or "").startswith("error")]
    expected = []
    for target, runs in group_by_key(
        failures, lambda run: targets.get(run.job_id)
    ).items():
        sessions = []
        for run in sorted(runs, key=lambda run: run.started_at):
            if not sessions or run.started_at - sessions[-1][-1].started_at > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(run)
        expected += [
            (
                target,
                session[0].started_at,
                session[-1].started_at,
                len(session),
                len({run.job_id for run in session}),
            )
            for session in sessions
            if target is not None
        ]
    assert to_multiset(catalog.table("incidents").read().drop("period")) == to_multiset(
        expected
    )


def test_labels_are_unique_across_batches_and_streams(spark, tmp_path):
    spark.range(2, numPartitions=2).write.parquet(str(tmp_path / "incoming"))
    stream = read_deliveries(
        spark, str(tmp_path / "incoming"), "id bigint", max_files=1
    )
    labels = []
    for checkpoint in ("first", "first", "second"):
        StreamingLoad(stream, lambda _, label: labels.append(label)).drain(
            str(tmp_path / checkpoint)
        )
    assert len(labels) == len(set(labels)) == 4


def test_incidents_extend_and_merge_across_periods(frame, catalog):
    def make_failed_runs(*minutes):
        runs = ((1, MIDNIGHT + n * MINUTE, "error") for n in minutes)
        return frame("job_id bigint, started_at timestamp_ntz, out_line string", *runs)

    def process_batch(runs_df):
        jobs_df = frame("job_id bigint, target_db string", (1, "wh"))
        load = streams.track_incidents(runs_df, jobs_df, catalog, period="day")
        load.sink(load.stream, next(labels))
        incidents = catalog.table("incidents").read().orderBy("first_start").collect()
        return [
            ((row.first_start - MIDNIGHT) // MINUTE, row.failed_runs)
            for row in incidents
        ]

    labels = iter("abcd")
    three_days = range(0, 4320, 30)
    assert process_batch(make_failed_runs(-60, *three_days)) == [(-60, 1), (0, 144)]
    assert process_batch(make_failed_runs(4320, 9000)) == [
        (-60, 1),
        (0, 145),
        (9000, 1),
    ]
    files = list_data_files(catalog.table("incidents"))
    assert process_batch(make_failed_runs(9030)) == [(-60, 1), (0, 145), (9000, 2)]
    assert len(files - list_data_files(catalog.table("incidents"))) == 1
    assert process_batch(make_failed_runs(-30)) == [(-60, 147), (9000, 2)]


def test_new_batch_does_not_rewrite_existing_count_files(frame, catalog):
    def process_batch(label, source_ids, target_ids):
        schema = "line_id bigint, etl_time timestamp_ntz"
        dfs = (
            frame(schema, *((n, MIDNIGHT) for n in ids))
            for ids in (source_ids, target_ids)
        )
        load = streams.track_differences(*dfs, catalog)
        load.sink(load.stream, label)
        return list_data_files(catalog.table("open_differences_counts"))

    assert process_batch("a", [1, 2, 3], [3]) < process_batch("b", [3], [1])
    differences_df = catalog.table("open_differences").read().drop("etl_time", "period")
    assert to_multiset(differences_df) == to_multiset([(2, 1, 0), (3, 2, 1)])


def test_large_batch_is_written_by_multiple_tasks(spark, catalog, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    original_conf = spark.conf.getAll
    lines_df = spark.range(1_200_000).selectExpr(
        "id", "xxhash64(id) AS line_id", f"TIMESTAMP_NTZ '{MIDNIGHT}' AS etl_time"
    )
    load = streams.track_differences(lines_df, lines_df.filter("id < 1000"), catalog)
    load.sink(load.stream, "first")
    for table, total in (
        ("open_differences_counts", 1_200_000),
        ("open_differences", 1_199_000),
    ):
        rows_per_file_df = (
            catalog.table(table).read().groupBy("_metadata.file_path").count()
        )
        row_counts = [count for _, count in rows_per_file_df.collect()]
        assert sum(row_counts) == total and max(row_counts) < 800_000
    assert spark.conf.getAll == original_conf


def test_empty_first_batch_creates_empty_replica(frame, catalog):
    load = streams.replicate_orders(frame(TABLE_SCHEMAS["order_changes"]), catalog)
    load.sink(load.stream, "first")
    assert streams.get_order_replica(catalog).read().isEmpty()
