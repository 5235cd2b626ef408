"""Maintenance of partitioned tables: archiving, compaction and load rollback.

These operations must not run while another job is writing to the same partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tableferry.errors import LoadError, SchemaMismatch, VerificationFailed
from tableferry.frames import from_tuples
from tableferry.functions.digests import digest_aggregates, row_digest
from tableferry.names import column
from tableferry.operators.keys import join_null_safe
from tableferry.stores import CatalogTable, SaveMode

_SAVED_PARTITIONS_PROPERTY = "tableferry.saved_partitions"

# A row count followed by the two sums of the row digests.
_Checksum = tuple[int, int, int]
_EMPTY_CHECKSUM = (0, 0, 0)


@dataclass(frozen=True)
class PartitionArchiver:
    """Moves expired partitions from a live table to its archive.

    A partition is dropped only after verifying that the archive contains exactly its rows, plus
    any archived by previous runs. The table ``<archive>_moves`` stores the checksums from those
    runs, so late-arriving rows are appended to their archived partition. Progress is derived from
    the tables themselves, so an interrupted run is safe to retry.

    Attributes:
        expired: builds the expiry predicate from the partition column.
    """

    live: CatalogTable
    archive: CatalogTable
    expired: Callable[[Column], Column]

    def run(self) -> list[Any]:
        """Copy, verify and drop the expired partitions, and return their values."""
        self.copy()
        return self.clear()

    def copy(self) -> int:
        """Append expired rows that are missing from the archive and return the number written."""
        expected, copied = self._progress()
        pending = [value for value in expected if copied[value] == _EMPTY_CHECKSUM]
        missing_df = self.live.read(pending)
        if incomplete := [
            value
            for value in expected
            if copied[value] not in (_EMPTY_CHECKSUM, expected[value])
        ]:
            archived_df = self.live.conform(self.archive.read(incomplete))
            missing_df = missing_df.union(
                self.live.read(incomplete).exceptAll(archived_df)
            )
        return self.archive.write(missing_df).rows if pending or incomplete else 0

    def clear(self) -> list[Any]:
        """Drop expired partitions whose checksums match the archive and return their values.

        Mismatched partitions are kept and reported in an error after the others are dropped.
        """
        expected, copied = self._progress()
        if verified := [
            value for value in expected if copied[value] == expected[value]
        ]:
            # Drop before recording, so a crash between the steps cannot lose or duplicate rows.
            self.live.drop_partitions(verified)
            move_records = ((value, *expected[value]) for value in verified)
            self._moves.write(
                from_tuples(self.live.spark, move_records, self._moves.schema)
            )
        if mismatched := sorted(str(value) for value in expected.keys() - verified):
            raise VerificationFailed(
                f"{self.archive.name} differs from {self.live.name} in {', '.join(mismatched)}"
            )
        return verified

    @property
    def _moves(self) -> CatalogTable:
        return CatalogTable(self.archive.spark, f"{self.archive.name}_moves")

    def _progress(self) -> tuple[dict[Any, _Checksum], dict[Any, _Checksum]]:
        """Return expired partitions' live checksums and archive checksums net of previous moves."""
        partition_col = column(self.live.partition_column)
        aggregates = digest_aggregates(row_digest(self.live.schema))

        def compute_checksums(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(partition_col)
                .agg(*aggregates.values())
                .toDF("moved", *aggregates)
            )

        def collect_checksums(checksums_df: DataFrame) -> dict[Any, _Checksum]:
            return {
                value: tuple(map(int, checksum))
                for value, *checksum in checksums_df.collect()
            }

        live_checksums_df = compute_checksums(
            self.live.read().filter(self.expired(partition_col))
        )
        self.archive.create_if_missing(self.live.schema)
        self._moves.create_if_missing(live_checksums_df.schema)
        expected = collect_checksums(live_checksums_df)
        negated_moves_df = self._moves.read().select(
            "moved", *(-col(name) for name in aggregates)
        )
        net_df = (
            compute_checksums(self.archive.read(expected))
            .union(negated_moves_df)
            .groupBy("moved")
            .sum(*aggregates)
        )
        return expected, dict.fromkeys(expected, _EMPTY_CHECKSUM) | collect_checksums(
            net_df
        )


@dataclass(frozen=True)
class RestorePoint:
    """Backs up partitions of ``table`` to the table ``saved`` so a load can be rolled back."""

    table: CatalogTable
    saved: CatalogTable

    def save(self, partitions: Collection[Any]) -> int:
        """Back up the partitions that a load is about to change and return their row count.

        The partitions do not have to exist yet. Any previous backup is overwritten.
        """
        write_result = self.saved.write(self.table.read(partitions), SaveMode.REPLACE)
        self.saved.set_properties(
            {_SAVED_PARTITIONS_PROPERTY: json.dumps(list(partitions), default=str)}
        )
        return write_result.rows

    def restore(self) -> int:
        """Restore the saved partitions, leaving all other partitions unchanged."""
        partitions_json = (
            self.saved.properties().get(_SAVED_PARTITIONS_PROPERTY)
            if self.saved.exists()
            else None
        )
        if partitions_json is None:
            raise LoadError(f"{self.saved.name} holds no complete restore point")
        partitions = json.loads(partitions_json)
        return self.table.overwrite(self.saved.read(), partitions) if partitions else 0


def get_partition_file_stats(table: CatalogTable) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each leaf partition."""
    if not table.partition_column:
        raise SchemaMismatch(f"the table {table.name} is not partitioned")
    files_by_partition = table.files().groupBy(*map(column, table.partition_columns))
    return files_by_partition.agg(
        count(lit(1)).alias("files"), F.sum("file_bytes").alias("bytes")
    )


def compact(
    table: CatalogTable, *, min_files: int = 2, small_bytes: int = 16 << 20
) -> list[Any]:
    """Compact the small files left by appends and return the affected partitions.

    A leaf partition is rewritten if it has at least ``min_files`` files and their average size is
    below ``small_bytes``. Output file size is controlled by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    is_fragmented = (col("files") >= min_files) & (
        col("bytes") < col("files") * small_bytes
    )
    fragmented_df = get_partition_file_stats(table).filter(is_fragmented)
    if partitions := table.partitions_of(fragmented_df):
        partition_columns = table.partition_columns
        table.overwrite_leaves(
            join_null_safe(
                table.read(partitions), fragmented_df, partition_columns, "left_semi"
            )
        )
    return partitions
