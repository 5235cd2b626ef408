from __future__ import annotations

import json

import pytest

from tableferry.cli import main
from tests.support import to_multiset, list_data_files

LINES_SQL = "SELECT id, concat('2025042', id % 2) AS p FROM range(6)"


@pytest.fixture
def run(catalog, sqlite, tmp_path, capsys):
    """Run the CLI with connections ``wh`` and ``file``; return (exit code, last stdout line)."""
    connections_path = tmp_path / "connections.json"
    connections = {
        "wh": {"type": "hive", "database": catalog.connection.database},
        "file": {"type": "sqlite", "database": sqlite.path, "max_connections": 2},
    }
    connections_path.write_text(json.dumps(connections))

    def run_command(*args: str) -> tuple[int, str]:
        exit_code = main([*args, "--connections", str(connections_path)])
        return exit_code, capsys.readouterr().out.splitlines()[-1]

    return run_command


@pytest.fixture
def lines(run, catalog):
    create_args = "--query", LINES_SQL, "--table", "lines", "--partition-by", "p"
    assert run("migrate", "--to", "wh", *create_args) == (0, "success 6")
    return catalog.table("lines")


def test_import_reports_partition_row_count(run, lines):
    import_args = (
        "import",
        "--to",
        "wh",
        "--source",
        "SELECT 9 AS id",
        "--target",
        "lines",
    )
    assert run(*import_args, "--partition", "2025-04-20") == (0, "success 1")
    assert lines.count() == 4


def test_backfill_truncates_partitions_without_source_rows(run, lines):
    date_args = "--first", "2025-04-20", "--last", "2025-04-22"
    source = "SELECT 7 AS id, '20250422' AS p"
    assert run("backfill", "--source", source, "--target", lines.name, *date_args) == (
        0,
        "success 1",
    )
    assert to_multiset(lines.read()) == to_multiset([(7, "20250422")])


def test_reconcile_compares_copy_with_source(run, lines):
    conn_args = "--from", "wh", "--to", "file"
    reconcile_args = (
        "reconcile",
        *conn_args,
        "--source",
        "lines",
        "--target",
        "lines",
        "--key",
        "id",
    )
    assert run("copy", *conn_args, "absent", "lines") == (1, "success 6")
    assert run(*reconcile_args) == (0, "success 0")
    assert run("copy", *conn_args, "--mode", "append", "lines") == (0, "success 6")
    assert run(*reconcile_args) == (1, "error keys that differ in lines: 6")


def test_compact_reports_rewritten_partition_count(run, lines):
    append_args = "copy", "--from", "wh", "--to", "wh", "--mode", "append", "lines"
    assert run(*append_args) == (0, "success 6")
    assert run("compact", lines.name) == (0, "success 2")
    assert (lines.count(), len(list_data_files(lines))) == (12, 2)


def test_reports_can_be_written_to_a_directory(spark, run, lines, odd_tables, tmp_path):
    output_dir = str(tmp_path / "profile")
    assert run("profile", "--from", "wh", "lines", "--output", output_dir) == (
        0,
        "success 2",
    )
    profile_df = spark.read.parquet(output_dir).select("column_name", "distinct_count")
    assert to_multiset(profile_df) == to_multiset([("id", 6), ("p", 2)])
    assert run("job", "audits.reconcile_columns", "--data", odd_tables) == (
        0,
        "success 10",
    )


def test_invalid_arguments_print_an_error_line(run):
    unknown_conn_args = (
        "migrate",
        "--to",
        "other",
        "--query",
        LINES_SQL,
        "--table",
        "lines",
    )
    assert run("import", "--source", "SELECT 1") == (
        1,
        "error missing argument: target",
    )
    assert run(*unknown_conn_args) == (1, "error unknown connection 'other'")
    assert run("job", "audits.absent", "--data", "x") == (
        1,
        "error unknown job 'audits.absent'",
    )
    assert run("migrate")[1].startswith("error the following arguments are required")
