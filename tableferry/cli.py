"""The command line, for schedulers.

Every command ends with one outcome line for each load or report, ``success N`` or
``error MESSAGE``, and exits with 0 only if all succeeded. Passwords never go on the command line:
connections are named in a JSON file or in a registry table.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NoReturn

from pyspark.sql import SparkSession

from tableferry import commands
from tableferry.errors import InvalidArgument
from tableferry.loads.outcomes import Outcome
from tableferry.session import build_session
from tableferry.stores import Batching

_SAVE_MODES_HELP = "append, replace, fail or ignore"


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise InvalidArgument(message)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    ctx = None
    try:
        args = _build_parser().parse_args(argv)
        spark = SparkSession.getActiveSession() or build_session(
            f"tableferry {args.command}", hive=args.hive
        )
        ctx = commands.CommandContext(spark, args)
        outcomes = args.run(ctx)
    except Exception as error:
        outcomes = [Outcome.error(error, *(ctx.connections if ctx else ()))]
    print(*outcomes, sep="\n")
    return 0 if all(outcome.ok for outcome in outcomes) else 1


def _build_parser() -> argparse.ArgumentParser:
    common, source, target, report = (_ArgumentParser(add_help=False) for _ in range(4))
    common.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    registry = common.add_mutually_exclusive_group()
    registry.add_argument(
        "--connections", metavar="FILE", help="JSON object of named connections"
    )
    registry.add_argument(
        "--registry", metavar="TABLE", help="catalog table of named connections"
    )
    source.add_argument(
        "--from", dest="origin", metavar="NAME", help="default: the catalog"
    )
    source.add_argument("--batch-rows", type=int, default=Batching.rows, metavar="N")
    source.add_argument(
        "--split-by", metavar="COLUMN", help="read its ranges in parallel"
    )
    source.add_argument(
        "--spread-by", metavar="COLUMN", help="divides very frequent keys"
    )
    source.add_argument(
        "--direct", action="store_true", help="fill an empty table without staging"
    )
    source.add_argument(
        "--insert-only", action="store_true", help="append without other rights"
    )
    target.add_argument("--to", metavar="NAME", help="default: the catalog")
    report.add_argument(
        "--output", metavar="FOLDER", help="write all rows there, as Parquet"
    )

    parser = _ArgumentParser(prog="tableferry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., list[Outcome]], *parents: _ArgumentParser
    ) -> _ArgumentParser:
        command = subparsers.add_parser(
            name,
            parents=[common, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("import", commands.import_table, target)
    command.add_argument("--source", metavar="SQL", help="query over the catalog")
    command.add_argument("--target", metavar="TABLE", help="existing table to refresh")
    command.add_argument(
        "--partition", metavar="TOKEN", help="default: the whole table"
    )
    command.add_argument(
        "--date-column", metavar="COLUMN", help="clear only the token's day"
    )

    command = add_command("backfill", commands.backfill_days)
    command.add_argument(
        "--source", metavar="SQL", required=True, help="query over the catalog"
    )
    command.add_argument("--target", metavar="TABLE", required=True)
    command.add_argument(
        "--first", metavar="DAY", required=True, type=date.fromisoformat
    )
    command.add_argument(
        "--last", metavar="DAY", required=True, type=date.fromisoformat
    )

    command = add_command("migrate", commands.migrate_query, source, target)
    command.add_argument(
        "--query", metavar="SQL", required=True, help="in the source's own SQL"
    )
    command.add_argument("--table", required=True, help="table to write")
    command.add_argument("--mode", default="append", help=_SAVE_MODES_HELP)
    command.add_argument(
        "--schema", metavar="DDL", help="columns and types to read the result as"
    )
    command.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")

    command = add_command("copy", commands.copy_tables, source, target)
    command.add_argument("--mode", default="fail", help=_SAVE_MODES_HELP)
    command.add_argument("tables", nargs="+", metavar="TABLE")

    command = add_command(
        "reconcile", commands.reconcile_tables, source, target, report
    )
    command.add_argument("--source", metavar="TABLE", required=True)
    command.add_argument("--target", metavar="TABLE", required=True)
    command.add_argument(
        "--key", metavar="COLUMN", required=True, help="matches the rows"
    )

    add_command("profile", commands.profile_table, source, report).add_argument("table")
    add_command("compact", commands.compact_table).add_argument("table")

    command = add_command("job", commands.run_job, report)
    command.add_argument(
        "name", help="module and function, such as audits.reconcile_rows"
    )
    command.add_argument(
        "--data", metavar="FOLDER", required=True, help="holds the input tables"
    )
    return parser
