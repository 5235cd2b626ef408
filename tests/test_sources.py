from __future__ import annotations

import random
import sqlite3
from contextlib import closing
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tableferry import InvalidArgument, SchemaMismatch, VerificationFailed
from tableferry.sources.declared import apply_schema
from tableferry.sources.load_files import export_load_files, read_load_files
from tableferry.sources.sqlite import read_sqlite, scan_sqlite
from tests.support import to_multiset, get_partition_sizes


def sqlite_file(path, columns, rows):
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute(f"CREATE TABLE counts ({', '.join(columns)})")
        conn.executemany(
            f"INSERT INTO counts VALUES ({', '.join('?' * len(columns))})", rows
        )


class TestSqlite:
    def test_partitioned_read_returns_all_rows_without_modifying_files(
        self, spark, tmp_path
    ):
        texts = ["007", " 1 ", "", None, "１２", "a\0b"]
        rows_by_file = {
            "big #1%.db": [(n**5 - 2**62, texts[n % 6]) for n in range(100)],
            "small.db": [(1, "x")],
            "empty.db": [],
        }
        for name, rows in rows_by_file.items():
            sqlite_file(tmp_path / name, ["id INTEGER PRIMARY KEY", "qty TEXT"], rows)
        original_bytes = {path: path.read_bytes() for path in tmp_path.iterdir()}
        df = read_sqlite(
            spark, str(tmp_path), "counts", file_column="f", slice_rows=25, batch_rows=7
        )
        assert to_multiset(df) == to_multiset(
            (*row, name) for name, rows in rows_by_file.items() for row in rows
        )
        assert df.rdd.getNumPartitions() > len(rows_by_file)
        assert {
            path: path.read_bytes() for path in tmp_path.iterdir()
        } == original_bytes

    def test_column_types_are_widened_across_files(self, spark, tmp_path):
        sqlite_file(tmp_path / "a.db", "abcde", [(1, 1, 1, b"\0", None)])
        sqlite_file(tmp_path / "b.db", "edcba", [(None, "x", "two", 2.5, 2**62)])
        df = read_sqlite(spark, f"{tmp_path}/*.db", "counts")
        types = [dtype for _, dtype in df.dtypes]
        assert types == ["bigint", "double", "string", "binary", "string"]
        assert to_multiset(df) == to_multiset(
            [(1, 1.0, "1", b"\0", None), (2**62, 2.5, "two", b"x", None)]
        )

    def test_without_rowid_table_is_read_in_full(self, spark, tmp_path):
        with closing(sqlite3.connect(tmp_path / "a.db")) as conn:
            conn.execute("CREATE TABLE counts (k PRIMARY KEY) WITHOUT ROWID")
            conn.executescript("INSERT INTO counts VALUES (1), (2)")
        assert to_multiset(
            read_sqlite(spark, str(tmp_path), "counts", slice_rows=1)
        ) == to_multiset([(1,), (2,)])

    def test_query_split_key_supports_nulls_duplicates_and_text(self, spark, tmp_path):
        rows = list(enumerate([None, "x", 2.5, *[7] * 20, *range(20)]))
        sqlite_file(tmp_path / "a.db", "nk", rows)
        query = "(SELECT * FROM counts)"
        df = scan_sqlite(spark, str(tmp_path), query, split_by="k", slice_rows=4)
        assert to_multiset(df.select("n")) == to_multiset((n,) for n, _ in rows)

    @pytest.mark.parametrize("hot", [7, None])
    def test_hot_key_is_split_across_partitions(self, spark, tmp_path, hot):
        rows = (
            [(hot, n - 100) for n in range(600)]
            + [(n, n) for n in range(200)]
            + [(hot, None)]
        )
        sqlite_file(tmp_path / "a.db", "kn", rows)
        split_options = {"split_by": "k", "spread_by": "n", "slice_rows": 100}
        df = scan_sqlite(
            spark, str(tmp_path), "(SELECT * FROM counts)", **split_options
        )
        assert to_multiset(df) == to_multiset(rows)
        assert max(get_partition_sizes(df)) <= 110

    def test_large_file_is_split_into_balanced_partitions(self, spark, tmp_path):
        rows = [*((n, n) for n in range(999)), (2**60, "text")]
        sqlite_file(tmp_path / "a.db", ["id INTEGER PRIMARY KEY", "qty"], rows)
        df = read_sqlite(spark, str(tmp_path), "counts", slice_rows=10)
        assert to_multiset(df) == to_multiset((n, str(qty)) for n, qty in rows)
        assert max(get_partition_sizes(df)) <= 2 * len(rows) / len(
            get_partition_sizes(df)
        )

    # The contents are deliberately not a valid database.
    @pytest.mark.parametrize("content", [b"not a database" * 20, b""])
    def test_unreadable_file_error_includes_filename(self, spark, tmp_path, content):
        sqlite_file(tmp_path / "good.db", "a", [(1,)])
        (tmp_path / "broken.db").write_bytes(content)
        with pytest.raises(
            Exception, match=r"cannot read the SQLite file .*broken\.db"
        ):
            read_sqlite(spark, str(tmp_path), "counts")

    def test_missing_files_or_mismatched_schemas_are_rejected(self, spark, tmp_path):
        with pytest.raises(InvalidArgument, match="no SQLite files"):
            read_sqlite(spark, str(tmp_path), "counts")
        sqlite_file(tmp_path / "a.db", "ab", [])
        sqlite_file(tmp_path / "b.db", "a", [])
        with pytest.raises(SchemaMismatch, match="only some files .* have b"):
            read_sqlite(spark, str(tmp_path), "counts")


class TestDeclaredSchema:
    @pytest.mark.parametrize(
        ("declared", "fitting", "misfits"),
        [
            (
                "bigint",
                {" +007 ": 7, "-" + "9" * 18: -int("9" * 18)},
                [
                    "",
                    " ",
                    "1" * 19,
                    "1.0",
                    "1e3",
                    "1,000",
                    "１２",
                    "\t1",
                    "1\n",
                    "3 kg",
                ],
            ),
            (
                "decimal(4,2)",
                {
                    "1.005": Decimal("1.01"),
                    "-1.005": Decimal("-1.01"),
                    "0" * 60 + "1." + "4" * 60: Decimal("1.44"),
                },
                ["99.995", "1.", ".5", "1e1", "NaN", "9" * 60],
            ),
            (
                "date",
                {"20240229": date(2024, 2, 29), " 0001-01-01": date(1, 1, 1)},
                [
                    "20250229",
                    "0000-01-01",
                    "2025-4-1",
                    "2025-0401",
                    "2025-04-01T00",
                    "1500-02-29",
                ],
            ),
        ],
    )
    def test_strings_are_cast_strictly(self, frame, declared, fitting, misfits):
        df = frame(
            "given string, V string", *((t, t) for t in [*fitting, *misfits, None])
        )
        typed_df = apply_schema(df, f"given string, v {declared}", misfit_column="bad")
        expected = [(text, value, 0) for text, value in fitting.items()] + [
            (None, None, 0)
        ]
        assert to_multiset(typed_df) == to_multiset(
            expected + [(text, None, 1) for text in misfits]
        )

    def test_schema_is_optional_and_must_reference_source_columns(self, frame):
        df = frame("a double", (1.25,), (1e30,))
        assert apply_schema(df) is df
        assert to_multiset(apply_schema(df, "a decimal(5,1)")) == to_multiset(
            [(Decimal("1.3"),), (None,)]
        )
        with pytest.raises(SchemaMismatch, match="no column b"):
            apply_schema(df, "a int, b int")


class TestLoadFiles:
    def test_arbitrary_strings_round_trip(self, spark, frame, tmp_path):
        tokens = [
            *"\\\\\\tnr0Nb\t\n\r\0\"', \x1f\x85é😀",
            "\N{BYTE ORDER MARK}",
            "NULL",
        ]
        rng = random.Random(1)
        texts = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(4000)]
        rows = [
            ("\N{BYTE ORDER MARK}x", None),
            *zip(texts, reversed(texts)),
            (None, "x" * 50_000),
        ]
        export_load_files(frame("a string, `b.c` string", *rows), str(tmp_path))
        assert to_multiset(read_load_files(spark, str(tmp_path))) == to_multiset(rows)

    def test_non_string_types_round_trip(self, spark, frame, tmp_path):
        schema = (
            "n bigint, x double, d decimal(38,18), b binary, t boolean, day date, "
            "wall timestamp_ntz, instant timestamp"
        )
        dst_ambiguous_time = datetime(2025, 11, 2, 5, 0, 0, 1, UTC)
        dates = (
            date(1, 1, 1),
            datetime(2025, 3, 9, 2, 30, 0, 999999),
            dst_ambiguous_time,
        )
        df = frame(
            schema,
            (-(2**63), 0.1 + 0.2, Decimal("1e-18"), b"\\N\n", True, *dates),
            *(
                (0, float(x), None, b"", False, *[None] * 3)
                for x in ("nan", "-inf", "5e-324")
            ),
            (None,) * 8,
        )
        assert export_load_files(df, str(tmp_path)).row_count == 5
        loaded_df = read_load_files(spark, str(tmp_path))
        assert (loaded_df.dtypes, to_multiset(loaded_df)) == (
            df.dtypes,
            to_multiset(df),
        )

    @pytest.mark.parametrize("rows", [[], [("",), ("",), (None,)]])
    def test_empty_input_and_empty_lines_round_trip(self, spark, frame, tmp_path, rows):
        export_load_files(frame("a string", *rows), str(tmp_path))
        assert to_multiset(read_load_files(spark, str(tmp_path))) == to_multiset(rows)

    # Each text is a deliberately corrupted version of the two exported rows.
    @pytest.mark.parametrize(
        ("text", "error", "complaint"),
        [
            ("1\ta\n", VerificationFailed, "holds 1 rows, but its manifest says 2"),
            ("1\ta\n2\n", Exception, "does not have 2 fields"),
            ("1\ta\nx\tb\n", Exception, "damaged value in the column n"),
        ],
    )
    def test_corrupt_files_are_rejected(
        self, spark, frame, tmp_path, text, error, complaint
    ):
        export_load_files(
            frame("n int, s string", (1, "a"), (2, "b")), str(tmp_path / "sent")
        )
        corrupt_dir = tmp_path / "arrived"
        (corrupt_dir / "data").mkdir(parents=True)
        (corrupt_dir / "data" / "part.txt").write_text(text)
        (corrupt_dir / "manifest").symlink_to(tmp_path / "sent" / "manifest")
        with pytest.raises(error, match=complaint):
            read_load_files(spark, str(corrupt_dir)).collect()
