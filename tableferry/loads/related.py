"""Migrate related tables while preserving referential integrity in the target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tableferry.errors import InvalidArgument
from tableferry.loads.routing import LoadCounts
from tableferry.names import column
from tableferry.operators.graph import find_descendants
from tableferry.operators.keys import join_lookup
from tableferry.scratch import ScratchDirectory
from tableferry.stores import Store

OUTCOME_COLUMN = "outcome"


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the ``parent`` table's key. ``label`` identifies it in outcomes."""

    column: str
    parent: str
    label: str


@dataclass(frozen=True)
class SourceTable:
    """A source table. Its ``key`` must be unique if any table, including itself, references it."""

    rows: DataFrame
    key: str
    foreign_keys: Sequence[ForeignKey] = ()


def migrate_related(
    tables: Mapping[str, SourceTable], target: Store
) -> dict[str, LoadCounts]:
    """Append each table's valid rows to ``<name>`` and quarantine the rest in ``<name>_held``.

    A quarantined row's ``outcome`` is ``unknown_<label>`` for its first foreign key with no parent
    in the source, or else ``held_<label>`` for the first with a quarantined parent. Null foreign
    keys are valid. Quarantine cascades to all descendants, but a cycle alone does not trigger it.
    Parents are written before their children, so a partial failure leaves no orphaned rows.
    """
    results, key_statuses = {}, {}
    with ScratchDirectory(target.spark) as scratch:
        for name in _sort_tables_by_dependency(tables):
            validated_df = _validate_foreign_keys(
                name, tables[name], key_statuses, scratch
            )
            is_quarantined = col(OUTCOME_COLUMN).isNotNull()
            key_statuses[name] = validated_df.select(
                column(tables[name].key), is_quarantined
            )
            quarantine_result = target.table(f"{name}_held").write(
                validated_df.filter(is_quarantined)
            )
            load_result = target.table(name).write(
                validated_df.filter(~is_quarantined).drop(OUTCOME_COLUMN)
            )
            results[name] = LoadCounts(load_result.rows, quarantine_result.rows)
    return results


def _sort_tables_by_dependency(tables: Mapping[str, SourceTable]) -> list[str]:
    dependencies = {
        name: [fk.parent for fk in table.foreign_keys] for name, table in tables.items()
    }
    if any(
        not tables.keys() >= set(parents) or parents.count(name) > 1
        for name, parents in dependencies.items()
    ):
        raise InvalidArgument(
            "a table may refer only to those that are moved, and once to itself"
        )
    try:
        graph = {name: set(parents) - {name} for name, parents in dependencies.items()}
        return list(TopologicalSorter(graph).static_order())
    except CycleError as error:
        raise InvalidArgument(
            f"these tables refer to each other: {error.args[1]}"
        ) from error


def _validate_foreign_keys(
    name: str,
    table: SourceTable,
    key_statuses: Mapping[str, DataFrame],
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add an outcome to each row, null if valid. ``key_statuses`` flags quarantined parent keys."""
    key_col = column(table.key)
    df = table.rows
    orphan_checks = []
    quarantine_checks = []
    for index, fk in enumerate(table.foreign_keys):
        self_keys_df = table.rows.select(key_col, lit(False))
        parents_df = key_statuses.get(fk.parent, self_keys_df).toDF(
            fk.column, f"_held_{index}"
        )
        df = join_lookup(df, parents_df, fk.column)
        is_parent_quarantined = col(parents_df.columns[1])
        is_orphan = column(fk.column).isNotNull() & is_parent_quarantined.isNull()
        orphan_checks.append(when(is_orphan, f"unknown_{fk.label}"))
        quarantine_checks.append(when(is_parent_quarantined, f"held_{fk.label}"))
    outcome = coalesce(
        *orphan_checks, *quarantine_checks, lit(None).cast("string")
    ).alias(OUTCOME_COLUMN)
    validated_df = scratch.stage(
        df.select(*map(column, table.rows.columns), outcome)
    ).rows
    for fk in (
        candidate for candidate in table.foreign_keys if candidate.parent == name
    ):
        edges_df = validated_df.select(key_col, column(fk.column)).toDF(
            "node", "parent"
        )
        invalid_df = validated_df.filter(col(OUTCOME_COLUMN).isNotNull()).select(
            key_col.alias("node")
        )
        descendants_df = find_descendants(edges_df, invalid_df).select(
            "node", lit(f"held_{fk.label}")
        )
        validated_df = join_lookup(
            validated_df, descendants_df.toDF(table.key, "_inherited"), table.key
        )
        validated_df = validated_df.withColumn(
            OUTCOME_COLUMN, coalesce(OUTCOME_COLUMN, "_inherited")
        ).drop("_inherited")
        validated_df = scratch.stage(validated_df).rows
    return validated_df
