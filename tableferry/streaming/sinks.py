"""Idempotent sinks: replaying a micro-batch has no effect.

Late rows must never be dropped, so no watermark could evict entries from Spark's state store.
These sinks use the target table as their state instead. Each micro-batch reads and rewrites only
the partitions that its rows belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from tableferry.loads.merge import append_new_keys
from tableferry.loads.totals import RunningTotals
from tableferry.loads.versions import VersionedTable
from tableferry.stores import CatalogTable
from tableferry.streaming.loads import Sink


def append_once(table: CatalogTable, key: Sequence[str]) -> Sink:
    """Return a sink that appends a row only the first time its key is seen."""
    return lambda df, _: append_new_keys(table.on(df.sparkSession), df, key)


def keep_latest(versioned_table: VersionedTable) -> Sink:
    """Return a sink that upserts the highest-version row per key, regardless of arrival order."""
    return lambda df, _: versioned_table.on(df.sparkSession).add(df)


def keep_totals(totals: RunningTotals) -> Sink:
    """Return a sink that adds each micro-batch to the running totals."""
    return lambda df, idempotency_key: totals.on(df.sparkSession).add(
        df, idempotency_key
    )
