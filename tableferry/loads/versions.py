"""Keyed merge-on-read tables for frequent, small upserts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.operators.keys import get_latest_per_key
from tableferry.stores import RangedTable


@dataclass(frozen=True)
class VersionedTable:
    """Exposes the row with the highest ``version`` for each key in ``table``.

    Loads are append-only and idempotent, regardless of key distribution. Once a key range has
    more than ``max_files`` files, it is compacted to remove superseded rows. Rows with the same
    key and version must be exact duplicates.
    """

    table: RangedTable
    version: str
    max_files: int = 16

    def on(self, spark: SparkSession) -> VersionedTable:
        """Return a copy bound to the given Spark session."""
        return replace(self, table=self.table.on(spark))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.table.rows())

    def add(self, df: DataFrame) -> None:
        """Upsert ``df``, creating the table on the first load."""
        table = self.table
        table.write(self._latest(df))
        file_counts = table.files().groupBy(table.partition_column).count()
        if fragmented := table.partitions_of(
            file_counts.filter(col("count") > self.max_files)
        ):
            table.overwrite(self._latest(table.read(fragmented)), fragmented)
            table.rebalance(fragmented)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, [self.table.key], self.version)
