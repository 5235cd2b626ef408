"""Resumable batch copy that can be interrupted at any point and restarted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tableferry.names import column
from tableferry.stores import CatalogTable
from tableferry.stores.metastore import partition_text


@dataclass(frozen=True)
class ResumableCopy:
    """Copies ``source`` to a dedicated, partitioned ``target``, with one batch per partition.

    A batch is committed once ``ledger`` records its ``batch`` value, ``row_count`` and run number
    (``committed_by``). Any other data in the target is treated as output of an interrupted run
    and dropped. These two tables are the only state shared between runs.
    """

    source: DataFrame
    target: CatalogTable
    ledger: CatalogTable

    def run(self, run_no: int, *, batches_per_commit: int = 64) -> list[Any]:
        """Copy all uncommitted batches and return their partition values.

        Batches are written in groups, with one job per group. Larger groups need fewer source
        scans; smaller groups lose less work if the run is interrupted.
        """
        pending = self.pending()
        committed = set(map(partition_text, self.committed()))
        self.target.drop_partitions(set(self.target.partitions()) - committed)
        for start in range(0, len(pending), batches_per_commit):
            batches = pending[start : start + batches_per_commit]
            self.write(batches)
            self.commit(batches, run_no)
        return pending

    def committed(self) -> set[Any]:
        """Return the batches recorded in the ledger."""
        if not self.ledger.exists():
            return set()
        return {batch for (batch,) in self.ledger.read().select("batch").collect()}

    def pending(self) -> list[Any]:
        """Return the uncommitted source batches in ascending order, nulls last."""
        self.target.create_if_missing(self.source.schema)
        pending_batches = set(self.target.partitions_of(self.source)) - self.committed()
        return sorted(pending_batches, key=lambda batch: (batch is None, batch))

    def write(self, batches: Sequence[Any]) -> None:
        """Write the batches to the target without committing them."""
        if batches:
            self.target.overwrite(
                self.source.filter(self.target.in_partitions(batches)), batches
            )

    def commit(self, batches: Sequence[Any], run_no: int) -> None:
        """Record the written batches in the ledger."""
        batch_col = column(self.target.partition_column).alias("batch")
        by_batch = self.target.read(batches).groupBy(batch_col)
        self.ledger.write(
            by_batch.agg(
                count(lit(1)).alias("row_count"), lit(run_no).alias("committed_by")
            )
        )
