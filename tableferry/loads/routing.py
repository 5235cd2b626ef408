"""Loads that route each source row to exactly one of several destinations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, left, lit, regexp_replace, sha2, when

from tableferry.frames import Schema
from tableferry.names import column
from tableferry.operators.constraints import REASONS_COLUMN
from tableferry.scratch import ScratchDirectory
from tableferry.sources.records import UNREADABLE, parse_records
from tableferry.stores import CatalogTable, Table

DESTINATION_COLUMN = "destination"
FOLDER_COLUMN = "folder"

# Maximum length of the destination prefix in a folder name. Folder names are limited to 255 bytes.
_MAX_SLUG_LENGTH = 40


@dataclass(frozen=True)
class LoadCounts:
    """Number of rows written to the target and quarantine tables."""

    loaded: int
    quarantined: int


def load_with_quarantine(
    df: DataFrame, target: Table, quarantine: Table, *, reasons: str = REASONS_COLUMN
) -> LoadCounts:
    """Append rows with null ``reasons`` to the target and quarantine the rest.

    All rows are validated once, before either table is modified.
    """
    with ScratchDirectory(df.sparkSession) as scratch:
        staged_df = scratch.stage(df).rows
        is_valid = column(reasons).isNull()
        quarantine_result = quarantine.write(staged_df.filter(~is_valid))
        target_result = target.write(staged_df.filter(is_valid).drop(reasons))
    return LoadCounts(target_result.rows, quarantine_result.rows)


def load_records(
    df: DataFrame,
    schema: Schema,
    target: Table,
    quarantine: Table,
    *,
    payload: str = "payload",
    keep: Sequence[str] = (),
) -> LoadCounts:
    """Append parsed JSON payloads to a typed table and quarantine malformed ones unchanged.

    The ``keep`` columns are passed through to both tables. Each payload is parsed once.
    """
    is_malformed = col(UNREADABLE)
    raw_columns = [*keep, payload]
    parsed_df = parse_records(df, schema, payload=payload, keep=raw_columns)
    pruned_df = parsed_df.withColumn(payload, when(is_malformed, column(payload)))
    with ScratchDirectory(df.sparkSession) as scratch:
        staged_df = scratch.stage(pruned_df).rows
        quarantine_result = quarantine.write(
            staged_df.filter(is_malformed).select(*map(column, raw_columns))
        )
        target_result = target.write(
            staged_df.filter(~is_malformed).drop(payload, UNREADABLE)
        )
    return LoadCounts(target_result.rows, quarantine_result.rows)


@dataclass(frozen=True)
class FanOutWriter:
    """Writes one folder per destination in a single pass over the source.

    ``table`` is partitioned by ``folder``, which consists of a sanitized prefix of the
    destination name followed by a hash of the full name.
    """

    table: CatalogTable

    def write(self, df: DataFrame, destination: Column) -> int:
        """Append each row to its destination's partition and return the row count."""
        routed_df = df.withColumn(DESTINATION_COLUMN, destination)
        return self.table.write(
            routed_df.withColumn(FOLDER_COLUMN, _folder(col(DESTINATION_COLUMN)))
        ).rows

    def read(self, destination: str | None = None) -> DataFrame:
        """Read only the partition for ``destination``, or all partitions if it is omitted."""
        df = self.table.read()
        if destination is not None:
            df = df.filter(col(FOLDER_COLUMN) == _folder(lit(destination)))
        return df.drop(FOLDER_COLUMN)


def _folder(destination: Column) -> Column:
    slug = left(
        regexp_replace(destination, "[^0-9A-Za-z]+", "_"), lit(_MAX_SLUG_LENGTH)
    )
    return concat(slug, lit("-"), sha2(destination, 224))
