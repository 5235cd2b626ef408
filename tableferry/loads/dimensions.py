"""Dimension tables that map source ids to stable surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tableferry.frames import union_by_name
from tableferry.names import column
from tableferry.operators.keys import join_null_safe
from tableferry.operators.ordered import OrderedRows
from tableferry.stores import CatalogTable, SaveMode

PLACEHOLDER_COLUMN = "is_placeholder"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per ``source_id`` and an immutable surrogate ``key``.

    Keys are contiguous from 1, with 0 reserved for the null id. Rows are numbered in parallel
    blocks, which avoids a single-task bottleneck for large dimensions.
    """

    table: CatalogTable
    source_id: str
    key: str

    def create(self, members_df: DataFrame) -> None:
        """Create the table from rows with unique source ids, assigning keys in ascending id order."""
        null_member_df = self.table.spark.range(1).toDF(self.key)
        keyed_df = self._numbered(
            members_df.filter(column(self.source_id).isNotNull()), after=0
        )
        dimension_df = union_by_name([keyed_df, null_member_df]).withColumn(
            PLACEHOLDER_COLUMN, lit(False)
        )
        self.table.write(dimension_df, SaveMode.FAIL)

    def extend(self, facts_df: DataFrame) -> int:
        """Insert a placeholder for each new source id in ``facts_df`` and return the number inserted."""
        dimension_df = self.table.read()
        ids_df = facts_df.select(column(self.source_id)).distinct()
        (max_key,) = dimension_df.agg(F.max(column(self.key))).first()
        new_members_df = self._numbered(
            join_null_safe(ids_df, dimension_df, [self.source_id], "left_anti"), max_key
        )
        return self.table.write(
            new_members_df.withColumn(PLACEHOLDER_COLUMN, lit(True))
        ).rows

    def keyed(self, facts_df: DataFrame) -> DataFrame:
        """Replace source ids with surrogate keys. Call :meth:`extend` with the same facts first."""
        lookup_df = self.table.read().select(column(self.source_id), column(self.key))
        return join_null_safe(facts_df, lookup_df, [self.source_id], "left").drop(
            self.source_id
        )

    def _numbered(self, df: DataFrame, after: int) -> DataFrame:
        numbered = OrderedRows.of(df, [], [self.source_id]).running_total(
            self.key, lit(1)
        )
        return numbered.rows.withColumn(self.key, column(self.key) + after)
