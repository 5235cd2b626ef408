"""Dependency-ordered refreshes that continue after failures and skip completed loads on restart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql.functions import col

from tableferry.errors import InvalidArgument
from tableferry.frames import to_struct_type, from_tuples
from tableferry.loads.outcomes import Outcome
from tableferry.stores import Catalog, CatalogTable

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "run_no int, target_table string, status string, row_count bigint, message string"
)
_SKIPPED = Outcome("skipped", message="it succeeded in an earlier run")


@dataclass(frozen=True)
class ScheduledLoad:
    """A target table, the catalog query that fully refreshes it, and the query's input tables."""

    target: str
    query: str
    reads: Sequence[str] = ()


def run_schedule(
    catalog: Catalog, loads: Sequence[ScheduledLoad], ledger: CatalogTable, run_no: int
) -> dict[str, Outcome]:
    """Refresh the targets in dependency order and return the outcomes keyed by target.

    A load is ``skipped`` if ``ledger`` records an earlier success, and ``blocked`` if an upstream
    load failed or was blocked in this run. Otherwise it ends in ``success``, or in an ``error``
    that leaves its target unchanged. Each outcome is written to the ledger immediately, so use a
    new ledger for each schedule cycle.
    """
    sorted_loads = _sort_loads_by_dependency(loads)
    ledger.create_if_missing(to_struct_type(_LEDGER_SCHEMA))
    successes = (
        ledger.read()
        .filter(col("status") == "success")
        .select("target_table")
        .distinct()
    )
    completed = {target for (target,) in successes.collect()}
    outcomes = {}
    for load in sorted_loads:
        unmet_deps = [
            name for name in load.reads if name in outcomes and name not in completed
        ]
        if load.target in completed:
            outcome = _SKIPPED
        elif unmet_deps:
            outcome = Outcome("blocked", message=f"it reads {', '.join(unmet_deps)}")
        else:
            outcome = _refresh(catalog, load)
        if outcome.ok:
            completed.add(load.target)
        outcomes[load.target] = outcome
        entry = (run_no, load.target, outcome.status, outcome.rows, outcome.message)
        ledger.write(from_tuples(catalog.spark, [entry], _LEDGER_SCHEMA))
        logger.info("%s: %s", load.target, outcome)
    return outcomes


def _sort_loads_by_dependency(loads: Sequence[ScheduledLoad]) -> list[ScheduledLoad]:
    by_target = {load.target: load for load in loads}
    if len(by_target) < len(loads):
        raise InvalidArgument("two loads of the schedule have the same target")
    dependencies = {
        load.target: (by_target.keys() & load.reads) - {load.target} for load in loads
    }
    try:
        return [
            by_target[target]
            for target in TopologicalSorter(dependencies).static_order()
        ]
    except CycleError as error:
        raise InvalidArgument(
            f"these loads wait for each other: {error.args[1]}"
        ) from error


def _refresh(catalog: Catalog, load: ScheduledLoad) -> Outcome:
    try:
        df = catalog.query(load.query)
        table = catalog.table(load.target)
        return Outcome.success(
            table.refresh(df) if table.exists() else table.write(df).rows
        )
    except Exception as error:
        return Outcome.error(error, catalog.connection)
