"""Replicate a live database table using change data capture (CDC), without locks or downtime.

Splits read over separate connections each see the table at a different point in time. A row can
only differ between those reads if the change log has an entry for it in that interval. Replaying
the log from just before the first read to just after the last therefore produces a consistent
snapshot as of the end position.

This assumes that every change is logged in the transaction that makes it, with the full row
image, and that log positions increase in commit order.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tableferry.errors import LoadError
from tableferry.loads.merge import apply_changes
from tableferry.names import column
from tableferry.operators.changes import ChangeLog
from tableferry.operators.keys import get_latest_per_key
from tableferry.scratch import ScratchDirectory
from tableferry.stores import Batching, CatalogTable, Database, SaveMode

VERSION_COLUMN = "last_change_id"

_LOG_POSITION_PROPERTY = "tableferry.log_position"


@dataclass(frozen=True)
class CdcReplica:
    """A consistent replica of ``table``, whose changes ``database`` logs in ``log_table``.

    The target contains the log's key and value columns plus ``last_change_id``. Log positions are
    integers, or None for an empty log.
    """

    database: Database
    table: str
    log_table: str
    log: ChangeLog
    target: CatalogTable
    batching: Batching = Batching()

    def snapshot(self) -> int | None:
        """Overwrite the target with a new snapshot and return the snapshot's log position."""
        log = self.log
        read_batching = replace(
            self.batching, split_by=self.batching.split_by or log.key
        )
        data_cols = [column(name) for name in (log.key, *log.values)]
        start = self._log_end()
        with ScratchDirectory(self.target.spark) as scratch:
            # Stage before fetching the end position: a split re-read later could see newer changes.
            source_df = self.database.table(self.table, batching=read_batching).read()
            raw_snapshot_df = scratch.stage(source_df.select(*data_cols)).rows
            end = self._log_end()
            changes_df = log.effective(self._entries(scratch, start, end))
            latest_df = get_latest_per_key(changes_df, [log.key], log.position)
            upserts_df = latest_df.filter(~log.is_delete).select(
                *data_cols, column(log.position).alias(VERSION_COLUMN)
            )
            unchanged_df = raw_snapshot_df.join(latest_df, log.key, "left_anti")
            self.target.write(
                unchanged_df.unionByName(upserts_df, allowMissingColumns=True),
                SaveMode.REPLACE,
            )
        self.target.set_properties({_LOG_POSITION_PROPERTY: json.dumps(end)})
        return end

    def catch_up(self) -> int | None:
        """Apply the changes logged since the target's position and return the new position."""
        position_json = (
            self.target.properties().get(_LOG_POSITION_PROPERTY)
            if self.target.exists()
            else None
        )
        if position_json is None:
            raise LoadError(f"{self.target.name} holds no snapshot to bring up to date")
        position = json.loads(position_json)
        end = self._log_end()
        if end is None or (position is not None and end <= position):
            return position
        with ScratchDirectory(self.target.spark) as scratch:
            log_df = self._entries(scratch, position, end)
            apply_changes(self.target, log_df, self.log, version=VERSION_COLUMN)
        self.target.set_properties({_LOG_POSITION_PROPERTY: json.dumps(end)})
        return end

    def _entries(
        self, scratch: ScratchDirectory, start: int | None, end: int | None
    ) -> DataFrame:
        """Stage log entries in ``(start, end]`` so Spark, not the database, compares strings."""
        position_column = self._position_column()
        predicate = "1 = 0" if end is None else f"{position_column} <= {end}"
        if start is not None:
            predicate += f" AND {position_column} > {start}"
        read_batching = Batching(self.batching.rows, split_by=self.log.position)
        query = f"SELECT * FROM {self.log_table} WHERE {predicate}"
        return scratch.stage(self.database.query(query, read_batching)).rows

    def _log_end(self) -> int | None:
        query = f"SELECT MAX({self._position_column()}) FROM {self.log_table}"
        with self.database.statements() as database:
            return database.number(query)

    def _position_column(self) -> str:
        return self.database.table(self.log_table).quoted_column(self.log.position)
