"""Window calculations that stay parallel for hot keys and globally ordered tables.

A standard window sends all rows of a key to one task. This module range-partitions rows into
blocks of similar size, regardless of key boundaries. Windows run within each block, and a few
rows per block carry over the state needed from preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tableferry.names import column
from tableferry.operators.keys import join_null_safe
from tableferry.scratch import ScratchDirectory

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted by the ``order`` columns within each ``key``.

    ``order`` must be unique within a key. An empty ``key`` orders all rows globally.
    """

    _blocked: DataFrame
    _key: Sequence[str]
    _order: Sequence[str]
    _block_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        blocks: int | None = None,
    ) -> OrderedRows:
        """Range-partition ``df`` into blocks; Spark chooses how many unless ``blocks`` is given.

        Range boundaries come from a random sample, so the result is materialized: downstream
        steps and retried tasks must all see the same partitioning.
        """
        sort_cols = [column(name) for name in (*key, *order)]
        partitioned = df.repartitionByRange(*([blocks] if blocks else []), *sort_cols)
        staged = ScratchDirectory(df.sparkSession).stage(
            partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id()),
            used=collect_set(_BLOCK_COLUMN),
        )
        block_ids = sorted(staged.metrics["used"])
        blocks_df = staged.rows
        if block_ids != list(range(len(block_ids))):
            dense_id = array_position(lit(block_ids), col(_BLOCK_COLUMN)) - 1
            blocks_df = blocks_df.withColumn(_BLOCK_COLUMN, dense_id.cast("int"))
        return cls(blocks_df, tuple(key), tuple(order), len(block_ids))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding the internal block ID."""
        return self._blocked.drop(_BLOCK_COLUMN)

    def look_back(
        self, name: str, max_lag: int, window_fn: Callable[[WindowSpec], Column]
    ) -> OrderedRows:
        """Add a column from a window function that reads at most ``max_lag`` preceding rows."""
        df = self._blocked.withColumn("_lent", lit(False))
        if self._block_count > 1:
            # No block is empty, so a block's last rows affect at most the next ``max_lag`` blocks.
            next_blocks = explode(
                sequence(col(_BLOCK_COLUMN) + 1, col(_BLOCK_COLUMN) + max_lag)
            )
            boundary_rows = self._last_rows(max_lag).withColumn(
                _BLOCK_COLUMN, next_blocks
            )
            df = df.unionByName(boundary_rows.withColumn("_lent", lit(True)))
        windowed = df.withColumn(name, window_fn(self._window))
        return replace(self, _blocked=windowed.filter(~col("_lent")).drop("_lent"))

    def running_total(self, name: str, value: Column) -> OrderedRows:
        """Add the cumulative sum of the integer ``value`` per key, including the current row.

        Nulls are treated as zero.
        """
        value = zeroifnull(value)
        running_frame = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = self._blocked.withColumn(name, F.sum(value).over(running_frame))
        if self._block_count > 1:
            # Safe to broadcast: one row per block, so it scales with tasks, not rows or keys.
            offsets = broadcast(self._carried_totals(value))
            totals = join_null_safe(
                totals, offsets, [_BLOCK_COLUMN, *self._key], "left"
            )
            totals = totals.withColumn(name, col(name) + coalesce("_carried", lit(0)))
        return replace(self, _blocked=totals.drop("_carried"))

    @property
    def _window(self) -> WindowSpec:
        block_window = Window.partitionBy(_BLOCK_COLUMN, *map(column, self._key))
        return block_window.orderBy(*map(column, self._order))

    def _last_rows(self, count: int) -> DataFrame:
        desc_order = [column(name).desc() for name in (*self._key, *self._order)]
        reverse_rank = row_number().over(
            Window.partitionBy(_BLOCK_COLUMN).orderBy(*desc_order)
        )
        ranked = self._blocked.withColumn("_from_end", reverse_rank)
        return ranked.filter(col("_from_end") <= count).drop("_from_end")

    def _carried_totals(self, value: Column) -> DataFrame:
        """Return each block's offset: the running total of the previous block's last key."""
        key_struct = struct(lit(0).alias("_all"), *map(column, self._key))
        last_key_totals = (
            self._blocked.groupBy(_BLOCK_COLUMN, *map(column, self._key))
            .agg(F.sum(value).alias("total"))
            .groupBy(_BLOCK_COLUMN)
            .agg(F.max(struct(key_struct.alias("sequence"), "total")).alias("last"))
        )
        cross_block_window = Window.partitionBy("last.sequence").orderBy(_BLOCK_COLUMN)
        return last_key_totals.select(
            F.sum("last.total").over(cross_block_window).alias("_carried"),
            *(col("last.sequence")[name].alias(name) for name in self._key),
            (col(_BLOCK_COLUMN) + 1).alias(_BLOCK_COLUMN),
        )
