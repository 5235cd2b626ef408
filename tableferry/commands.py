"""Command handlers for :mod:`tableferry.cli`. Handler docstrings are used as CLI help text."""

from __future__ import annotations

import json
import pkgutil
from argparse import Namespace
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.connections import Connection, Registry, named_connection
from tableferry.errors import InvalidArgument, VerificationFailed
from tableferry.loads.imports import run_import
from tableferry.loads.maintenance import compact
from tableferry.loads.migrate import migrate, migrate_tables
from tableferry.loads.outcomes import Outcome
from tableferry.loads.partitions import backfill
from tableferry.operators.profile import profile_columns
from tableferry.operators.reconcile import compare_keys
from tableferry.scratch import ScratchDirectory, observe_row_count
from tableferry.stores import Batching, Catalog, Store, open_store


@dataclass
class CommandContext:
    """State of a command invocation: the session, parsed arguments and connections used so far."""

    spark: SparkSession
    arguments: Namespace
    connections: list[Connection] = field(default_factory=list)

    @property
    def registry(self) -> Registry:
        """The registry of named connections."""
        if self.arguments.registry:
            return self.spark.table(self.arguments.registry)
        if self.arguments.connections:
            return json.loads(Path(self.arguments.connections).read_text("utf-8"))
        return {}

    @property
    def batching(self) -> Batching:
        """The batching options for database reads and writes."""
        args = self.arguments
        return Batching(
            args.batch_rows,
            args.split_by,
            args.spread_by,
            direct=args.direct,
            insert_only=args.insert_only,
        )

    def store(self, name: str | None) -> Store:
        """The store of a named connection; without a name, the session's catalog."""
        if name is None:
            return Catalog(self.spark)
        self.connections.append(named_connection(self.registry, name))
        return open_store(self.spark, self.connections[-1])

    def read(self, connection_name: str | None, table: str) -> DataFrame:
        """Read a full table from a named connection."""
        return self.store(connection_name).table(table, batching=self.batching).read()

    def report(self, df: DataFrame) -> int:
        """Write ``df`` to ``--output`` if set, otherwise print a preview. Return the row count."""
        if self.arguments.output:
            df, observation = observe_row_count(df)
            df.write.parquet(self.arguments.output)
            return observation.get["count"]
        with ScratchDirectory(self.spark) as scratch:
            staged = scratch.stage(df)
            staged.rows.show()
        return staged.count


def import_table(ctx: CommandContext) -> list[Outcome]:
    """Clear a table or one partition, and load the result of a catalog query."""
    args = ctx.arguments
    outcome = run_import(
        ctx.spark,
        source=args.source,
        target=args.target,
        partition=args.partition,
        date_column=args.date_column,
        connection=args.to,
        registry=ctx.registry,
    )
    return [outcome]


def backfill_days(ctx: CommandContext) -> list[Outcome]:
    """Replace a range of a catalog table's daily partitions in one job."""
    args, catalog = ctx.arguments, Catalog(ctx.spark)
    target = catalog.table(args.target)
    source = catalog.query(args.source)
    row_counts = backfill(target, source, args.first, args.last)
    return [Outcome.success(sum(row_counts.values()))]


def migrate_query(ctx: CommandContext) -> list[Outcome]:
    """Run a query at one store and write its result to a table of another."""
    args = ctx.arguments
    result = migrate(
        ctx.spark,
        ctx.store(args.origin),
        ctx.store(args.to),
        args.query,
        args.table,
        mode=args.mode,
        batching=ctx.batching,
        schema=args.schema,
        partition_by=args.partition_by,
    )
    return [Outcome.success(result.rows)]


def copy_tables(ctx: CommandContext) -> list[Outcome]:
    """Copy whole tables under their own names; one that fails does not stop the rest."""
    args = ctx.arguments
    outcomes = migrate_tables(
        ctx.spark,
        ctx.store(args.origin),
        ctx.store(args.to),
        args.tables,
        mode=args.mode,
        batching=dict.fromkeys(args.tables, ctx.batching),
    )
    return list(outcomes.values())


def reconcile_tables(ctx: CommandContext) -> list[Outcome]:
    """Compare a table with its copy by key, and fail if any key differs."""
    args = ctx.arguments
    source_df = ctx.read(args.origin, args.source)
    comparison_df = compare_keys(source_df, ctx.read(args.to, args.target), args.key)
    if mismatch_count := ctx.report(comparison_df.filter(col("verdict") != "right")):
        raise VerificationFailed(f"keys that differ in {args.target}: {mismatch_count}")
    return [Outcome.success(0)]


def profile_table(ctx: CommandContext) -> list[Outcome]:
    """Measure the nulls, distinct values and sizes of a table's columns."""
    df = ctx.read(ctx.arguments.origin, ctx.arguments.table)
    return [Outcome.success(ctx.report(profile_columns(df)))]


def compact_table(ctx: CommandContext) -> list[Outcome]:
    """Merge the small files of a catalog table, and count the partitions that were rewritten."""
    return [
        Outcome.success(len(compact(Catalog(ctx.spark).table(ctx.arguments.table))))
    ]


def run_job(ctx: CommandContext) -> list[Outcome]:
    """Run one of the jobs of tableferry.jobs on a folder of tables."""
    try:
        job = pkgutil.resolve_name(f"tableferry.jobs.{ctx.arguments.name}")
    except (AttributeError, ImportError, ValueError) as error:
        raise InvalidArgument(f"unknown job {ctx.arguments.name!r}") from error
    return [Outcome.success(ctx.report(job(ctx.spark, ctx.arguments.data)))]
