"""Test operators against brute-force implementations on small random inputs with a hot key."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, lit

from tableferry import SchemaMismatch
from tableferry.connections.dialects import POSTGRESQL
from tableferry.functions.numbers import floor_div
from tableferry.operators import reconcile, sketches
from tableferry.operators.changes import ChangeLog, build_state_history
from tableferry.operators.intervals import find_overlapping_pairs
from tableferry.operators.nesting import flatten_structs
from tableferry.operators.ordered import OrderedRows
from tableferry.operators.profile import profile_columns
from tableferry.plans.columns import propose_columns
from tableferry.plans.ranges import compute_batch_ranges, estimate_split_points
from tests.support import to_multiset

NAN = float("nan")


@pytest.fixture
def draw():
    return random.Random(11)


def test_floor_div_is_exact_at_bigint_bounds(frame):
    numbers = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]
    result_df = frame("n bigint", *zip(numbers)).select("n", floor_div(col("n"), 1000))
    assert to_multiset(result_df) == to_multiset((n, n // 1000) for n in numbers)


@pytest.mark.parametrize("key", [[], ["k"]])
@pytest.mark.parametrize("blocks", [None, 5, 40])
def test_blockwise_windows_match_native_windows(frame, draw, key, blocks):
    skewed_keys = [1] * 6 + [2, 3, None, None]
    rows = ((draw.choice(skewed_keys), t, draw.randint(-5, 9)) for t in range(90))
    df = frame("k int, t int, v int", *rows)

    def collect_preceding(window):
        return collect_list("v").over(window.rowsBetween(-3, -1))

    ordered_rows = OrderedRows.of(df, key, ["t"], blocks).look_back(
        "recent", 3, collect_preceding
    )
    native_window = Window.partitionBy(*key).orderBy("t")
    expected_df = df.select(
        "*", collect_preceding(native_window), F.sum("v").over(native_window)
    )
    assert to_multiset(
        ordered_rows.running_total("total", col("v")).rows
    ) == to_multiset(expected_df)


def test_running_total_carries_across_all_null_blocks(frame):
    df = frame("t int, v int", (0, 5), *((t, None) for t in range(1, 8)))
    totals = OrderedRows.of(df, [], ["t"], blocks=4).running_total("total", col("v"))
    assert to_multiset(totals.rows.select("total")) == to_multiset([(5,)] * 8)


@pytest.mark.parametrize("blocks", [None, 9])
def test_build_state_history(frame, draw, blocks):
    snapshot = [(1, "a"), (2, None), (9, "a")]
    changes = [
        (
            change_id,
            *map(draw.choice, ([1, 1, 1, 2, 3, None], "IUUUDH", ["a", "A", None])),
        )
        for change_id in range(-5, 200)
    ]
    periods = {key: [[1, value, None, None]] for key, value in snapshot} | {3: []}
    for change_id, key, op, value in changes:
        if key is None or op == "H":
            continue
        current = (
            periods[key][-1] if periods[key] and periods[key][-1][3] is None else None
        )
        if current and op != "D" and current[1] == value:
            continue
        if current:
            current[3] = change_id
        if op != "D":
            periods[key].append([len(periods[key]) + 1, value, change_id, None])

    changes_df = frame(
        "change_id bigint, id int, op string, v string", *draw.sample(changes * 2, 410)
    )
    snapshot_df = frame("id int, v string", *snapshot)
    history_df = build_state_history(
        snapshot_df, changes_df, ChangeLog("id", ["v"]), blocks=blocks
    )
    assert to_multiset(history_df) == to_multiset(
        (key, *period) for key, key_periods in periods.items() for period in key_periods
    )


def test_batch_ranges_never_split_a_key(frame, draw):
    keys = [7] * 100 + [None] * 5 + [draw.randint(-50, 50) ** 9 for _ in range(200)]
    sorted_keys = sorted(k for k in keys if k is not None)
    batches = defaultdict(list)
    for key in sorted_keys:
        batches[bisect_left(sorted_keys, key) // 20 + 1].append(key)
    expected = [
        (0, None, None, 5),
        *((n, batch[0], batch[-1], len(batch)) for n, batch in batches.items()),
    ]
    assert to_multiset(
        compute_batch_ranges(frame("k bigint", *zip(keys)), "k", 20, blocks=6)
    ) == to_multiset(expected)


def test_missing_ranges_span_block_boundaries(frame, draw):
    source_keys = sorted(draw.sample(range(-500, 500), 200))
    target_keys = draw.choices(source_keys[80:], k=120) + [
        k for k in range(-500, 500, 7) if k not in source_keys
    ]
    gaps = [
        list(group)
        for in_target, group in groupby(source_keys, key=target_keys.__contains__)
        if not in_target
    ]
    input_dfs = frame("k int", *zip(source_keys)), frame("k int", *zip(target_keys))
    missing_df = reconcile.find_missing_ranges(*input_dfs, "k", blocks=8)
    assert to_multiset(missing_df) == to_multiset(
        (gap[0], gap[-1], len(gap)) for gap in gaps
    )


def test_fingerprints_match_only_for_equal_multisets(frame):
    row_a, row_b = ("a", None, 1.0), ("b", "c", None)
    cases = {
        "order": ([row_a, row_b], [row_b, row_a], True),
        "nan": ([("a", None, NAN)], [("a", None, -NAN)], True),
        "zeros": ([("a", None, 0.0)], [("a", None, -0.0)], True),
        "pairs": ([row_a, row_a], [row_b, row_b], False),
        "doubled": ([row_a], [row_a, row_a], False),
        "moved": ([row_a], [(None, "a", 1.0)], False),
        "shifted": ([("ab", "c", None)], [("a", "bc", None)], False),
        "empty": ([row_a], [("a", "", 1.0)], False),
        "swapped": (
            [("a", "x", None), ("b", "y", None)],
            [("a", "y", None), ("b", "x", None)],
            False,
        ),
        None: ([], [row_a], False),
    }
    source_df, target_df = (
        frame(
            "g string, a string, b string, x double",
            *((group, *row) for group, case in cases.items() for row in case[side]),
        )
        for side in (0, 1)
    )
    comparison_df = reconcile.compare_fingerprints(source_df, target_df, col("g"))
    expected = {group: case[2] for group, case in cases.items()}
    assert dict(comparison_df.select("g", "agrees").collect()) == expected


def test_compare_keys_compares_values_across_types_and_nested_columns(frame):
    source_df = frame(
        "k int, n decimal(5,1), a array<int>",
        (1, Decimal(1), [1]),
        (2, None, [None, 1]),
    )
    target_df = frame(
        "a array<bigint>, n decimal(9,3), k bigint",
        ([1], Decimal(1), 1),
        ([1, None], None, 2),
    )
    comparison_df = reconcile.compare_keys(source_df, target_df, "k")
    assert to_multiset(comparison_df) == to_multiset(
        [(1, "right", 1, 1), (2, "changed", 1, 0)]
    )


def test_compare_keys_requires_all_rows_for_duplicate_source_keys(frame):
    source_df = frame(
        "k int, v string", *((key, value) for key in (1, 2, 3, 4) for value in "ab")
    )
    target_values = {1: "ba", 2: "aa", 3: "abb", 4: "ax"}
    target_df = frame(
        "k int, v string",
        *((key, v) for key, values in target_values.items() for v in values),
    )
    status_by_key = dict(
        reconcile.compare_keys(source_df, target_df, "k")
        .select("k", "verdict")
        .collect()
    )
    assert status_by_key == {1: "right", 2: "missing", 3: "repeated", 4: "changed"}


def test_estimates_mismatch_rate_from_sample(spark):
    source_df = spark.range(0, 200_000, 10).withColumn("v", lit(0))
    target_df = source_df.withColumn("v", (col("id") % 40 == 0).cast("int"))
    total, sample_size, mismatches, mismatch_rate = reconcile.estimate_mismatch_rate(
        source_df, target_df, "id"
    ).first()
    assert total == 20_000 and abs(sample_size - 2_000) <= 1.5 * total**0.5
    assert (
        mismatch_rate
        == mismatches / sample_size
        == pytest.approx(0.25, abs=2 / sample_size**0.5)
    )
    empty_input_result = reconcile.estimate_mismatch_rate(
        source_df.limit(0), target_df, "id"
    )
    assert to_multiset(empty_input_result) == to_multiset([(0, 0, 0, None)])


def test_finds_overlaps_between_intervals_of_widely_varying_lengths(frame, draw):
    starts = [draw.randint(-300, 300) for _ in range(150)]
    rows = [
        (n, draw.choice("aab"), s, s + 2 ** draw.randrange(9))
        for n, s in enumerate(starts)
    ]
    rows.append((-1, "a", -(2**58), 2**58))
    join_tags = array(lit(""))
    intervals_df = frame("id int, k string, start bigint, end bigint", *rows)
    pairs_df = find_overlapping_pairs(
        intervals_df, ["k"], listed_in=join_tags, looks_in=join_tags
    )
    assert to_multiset(pairs_df.select("a.id", "b.id")) == to_multiset(
        (a[0], b[0])
        for a, b in combinations(sorted(rows), 2)
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
    )


def test_isolated_intervals_are_pruned_before_join(spark, frame):
    rows = [(n, "a", n * 1000, n * 1000 + 2 ** (n % 9)) for n in range(1000)]
    join_tags = array(lit(""))
    intervals_df = frame(
        "id int, k string, start bigint, end bigint", *rows, (-1, "a", 4010, 5001)
    )
    pairs_df = find_overlapping_pairs(
        intervals_df, ["k"], listed_in=join_tags, looks_in=join_tags
    )
    assert to_multiset(pairs_df.select("a.id", "b.id")) == to_multiset(
        [(-1, 4), (-1, 5)]
    )
    assert spark.read.parquet(*pairs_df.inputFiles()).count() < 50


@pytest.mark.parametrize("key", [["k"], []])
def test_finds_sparse_overlaps_across_blocks_and_within_long_intervals(
    frame, draw, key
):
    lengths = [*(draw.randint(1, 15) for _ in range(600)), 300, 1024, 2500, 16_383]
    starts = [draw.randint(-20_000, 20_000) for _ in lengths]
    rows = [(n, draw.choice("aab"), s, s + lengths[n]) for n, s in enumerate(starts)]
    rows += [(-1, "b", -(2**40), -15_000), (-2, "b", 0, 16_384)]
    rows += [(-3, "c", 1020, 1024), (-4, "c", 1023, 1025), (-5, "c", 1024, 1030)]
    join_tags = array(lit(""))
    intervals_df = frame("id int, k string, start bigint, end bigint", *rows)
    pairs_df = find_overlapping_pairs(
        intervals_df, key, listed_in=join_tags, looks_in=join_tags
    )
    assert to_multiset(pairs_df.select("a.id", "b.id")) == to_multiset(
        (a[0], b[0])
        for a, b in combinations(sorted(rows), 2)
        if (not key or a[1] == b[1]) and a[2] < b[3] and b[2] < a[3]
    )
    empty_df = intervals_df.filter("id < -5")
    assert find_overlapping_pairs(
        empty_df, key, listed_in=join_tags, looks_in=join_tags
    ).isEmpty()


def test_profile_columns_handles_edge_case_values(frame):
    df = frame(
        "n bigint, d decimal(38,20), x double, s string, b binary, unset string",
        (-(2**63), Decimal("1e-20"), 0.0, "😀é", b"", None),
        (5, Decimal("-0.5"), -0.0, "", b"ab", None),
        (5, None, NAN, " ", None, None),
        (None, None, -NAN, None, None, None),
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [
            ("n", 1, 2, None, None, 19),
            ("d", 2, 2, None, None, 1),
            ("x", 0, 2, None, None, None),
            ("s", 1, 3, 2, 6, None),
            ("b", 2, 2, None, 2, None),
            ("unset", 4, 0, None, None, None),
        ]
    )


def test_proposed_column_types_include_headroom(frame):
    df = frame(
        "small bigint, large bigint, price decimal(18,2), code string, note string, unset string",
        (-9_999_999, 10_000_000, Decimal("-123.45"), "éééé!", "x" * 2001, None),
        (1, None, Decimal(0), "", None, None),
    )
    assert to_multiset(
        propose_columns(df, [POSTGRESQL]).drop("db_type")
    ) == to_multiset(
        [
            ("small", "INTEGER", False),
            ("large", "BIGINT", True),
            ("price", "DECIMAL(7,2)", False),
            ("code", "VARCHAR(64)", False),
            ("note", "TEXT", True),
            ("unset", "TEXT", True),
        ]
    )


def test_structs_are_flattened_at_any_depth(frame):
    nested_df = frame(
        "a struct<b: struct<c: int>, d: int>", ({"b": {"c": 1}, "d": 2},), (None,)
    )
    flat_df = flatten_structs(nested_df)
    assert (flat_df.columns, to_multiset(flat_df)) == (
        ["a_b_c", "a_d"],
        to_multiset([(1, 2), (None, None)]),
    )
    with pytest.raises(SchemaMismatch, match="a_b"):
        flatten_structs(frame("a struct<b: int>, a_b int"))


class TestSketches:
    def test_estimates_distinct_counts(self, spark):
        df = spark.range(90_000).selectExpr(
            "nullif(id % 2, 0) AS g", "id DIV 2 AS k", "bigint(NULL) AS z"
        )
        estimates = sketches.estimate_distinct_counts(
            df, "g", {"keys": "k", "none": "z"}
        ).collect()
        assert to_multiset((*row[:3], row.none) for row in estimates) == to_multiset(
            [(False, None, 45_000, 0), (False, 1, 45_000, 0), (True, None, 90_000, 0)]
        )
        assert [row["keys"] for row in estimates] == pytest.approx(
            [45_000] * 3, rel=0.05
        )
        empty_input_result = sketches.estimate_distinct_counts(
            df.limit(0), "g", {"keys": "k"}
        )
        assert to_multiset(empty_input_result) == to_multiset([(True, None, 0, 0)])

    def test_finds_frequent_values_in_high_cardinality_columns(self, spark):
        hot_keys_sql = (
            "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN NULL"
        )
        hot_keys_sql += " WHEN id % 300 = 5 THEN -2"
        df = spark.range(300_000).selectExpr(
            f"{hot_keys_sql} ELSE id END AS a", "id AS b"
        )
        frequent_values = sketches.find_frequent_values(df, ["a", "b"]).collect()
        assert {(row.column_name, row.total_rows) for row in frequent_values} == {
            ("a", 300_000)
        }
        counts = {row.key_value: row.approx_rows for row in frequent_values}
        assert counts == pytest.approx({-1: 100_000, None: 3_000}, abs=750)
        assert sketches.find_frequent_values(df.limit(0), ["a"]).isEmpty()

    @pytest.mark.parametrize("size", [0, 3, 100_000])
    def test_split_points_are_existing_keys_beyond_double_precision(self, spark, size):
        keys = [2**62 + n * n for n in range(size)]
        df = spark.range(size).selectExpr(f"{2**62} + id * id AS k")
        split_points = estimate_split_points(df, "k", 16).collect()
        assert [point.split_no for point in split_points] == (
            list(range(1, 16)) if size else []
        )
        for split_no, key, total in split_points:
            lower_rank = bisect_left(keys, key)
            upper_rank = bisect_right(keys, key)
            assert total == size and lower_rank < upper_rank
            assert (
                lower_rank / size - 0.005 <= split_no / 16 <= upper_rank / size + 0.005
            )
