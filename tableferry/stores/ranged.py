"""Catalog tables range-partitioned by key, so that a merge rewrites only affected partitions."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import IntegralType, LongType, StructType

from tableferry.errors import InvalidArgument
from tableferry.names import column
from tableferry.stores.catalog import CatalogTable
from tableferry.stores.metastore import Partitions

KEY_RANGE_COLUMN = "key_range"

_MIN_KEY = -(2**63)
# A range is split once it exceeds this multiple of its target size.
_SPLIT_THRESHOLD_FACTOR = 3
# Once the range count exceeds this multiple of min_ranges, the target size is always range_rows.
_PLENTY = 4
# Number of key quantiles to compute, which caps the ranges produced by one split. Spark computes
# quantiles as doubles, so keys that share their 53 most significant bits stay in the same range.
_NUM_QUANTILES = 1024


class RangedTable(CatalogTable):
    """A table range-partitioned on an integer ``key``, with boundaries derived from its data.

    The ``key_range`` partition column is populated on every write. It holds each range's inclusive
    lower bound, so the partition list is the only state needed. Null keys go to the first range.
    The target size of a range is ``range_rows`` rows, or fewer while the table is too small to
    fill ``min_ranges`` ranges of that size.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: str,
        *,
        range_rows: int = 5_000_000,
        min_ranges: int = 16,
    ):
        super().__init__(spark, name, [KEY_RANGE_COLUMN])
        self.key = key
        self._range_rows = range_rows
        self._min_ranges = min_ranges
        self._first_starts: set[int] = set()

    def rows(self) -> DataFrame:
        """Read the table without the ``key_range`` column."""
        return self.read().drop(KEY_RANGE_COLUMN)

    def is_placed_by(self, key: Sequence[str]) -> bool:
        return self.key in key

    def conform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        lower_bounds = map(int, self.partitions() or self._first_starts)
        return super().conform(self._ranged(df, lower_bounds), keep)

    def rebalance(self, changed_ranges: Partitions = None) -> list[int]:
        """Split oversized ranges and return the lower bounds of those that were split.

        Monotonically increasing keys all land in the last range. Once a table has enough ranges,
        the target size no longer depends on the table size, so only ``changed_ranges`` are scanned.
        """
        has_fixed_target = len(self.partitions()) > _PLENTY * self._min_ranges
        sizes = dict(
            self.read(changed_ranges if has_fixed_target else None)
            .groupBy(KEY_RANGE_COLUMN)
            .count()
            .collect()
        )
        target_size = (
            self._range_rows
            if has_fixed_target
            else self._due_size(sum(sizes.values()))
        )
        oversized = [
            start
            for start, size in sizes.items()
            if size > _SPLIT_THRESHOLD_FACTOR * target_size
        ]
        if not oversized:
            return []
        range_quantiles = (
            self.read(oversized)
            .groupBy(KEY_RANGE_COLUMN)
            .agg(self._quantiles)
            .collect()
        )
        split_points = {
            start: _choose_split_points(keys, sizes[start] / target_size)
            for start, keys in range_quantiles
        }
        if splittable := [start for start in oversized if split_points[start]]:
            lower_bounds = [
                *sizes,
                *(point for points in split_points.values() for point in points),
            ]
            self._insert(
                self._ranged(self.read(splittable), lower_bounds), overwrite=True
            )
        return splittable

    def _create_from(self, df: DataFrame) -> int:
        if not isinstance(df.select(column(self.key)).schema[0].dataType, IntegralType):
            raise InvalidArgument(
                f"cannot cut {self.key} into ranges: it is no whole number"
            )
        # This scans only the key column. If the source changes afterwards, the ranges are still
        # valid, just less balanced.
        row_count, quantiles = df.agg(F.count(lit(1)), self._quantiles).first()
        self._first_starts = _choose_split_points(
            quantiles, row_count / self._due_size(row_count)
        )
        return super()._create_from(df)

    def _declaration(self, schema: StructType) -> str:
        data_fields = [field for field in schema if field.name != KEY_RANGE_COLUMN]
        return super()._declaration(
            StructType(data_fields).add(KEY_RANGE_COLUMN, LongType())
        )

    def _due_size(self, row_count: int) -> int:
        return min(self._range_rows, max(math.ceil(row_count / self._min_ranges), 1))

    @property
    def _quantiles(self) -> Column:
        fractions = ", ".join(
            f"{step / _NUM_QUANTILES}D" for step in range(_NUM_QUANTILES)
        )
        return percentile_approx(
            column(self.key).cast("bigint"), expr(f"array({fractions})")
        )

    def _ranged(self, df: DataFrame, lower_bounds: Iterable[int]) -> DataFrame:
        """Set ``key_range`` to the greatest bound at or below each key, using binary search."""
        lower_bounds = sorted({_MIN_KEY, *lower_bounds})
        bounds_array = from_json(lit(json.dumps(lower_bounds)), "array<bigint>")
        strides = lit(
            [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds_array, index + stride) <= column(self.key), index + stride
            ).otherwise(index)

        return df.withColumn(
            KEY_RANGE_COLUMN, get(bounds_array, aggregate(strides, lit(0), advance))
        )


def _choose_split_points(
    quantiles: Sequence[int] | None, num_ranges: float
) -> set[int]:
    """Choose split points for about ``num_ranges`` ranges, always excluding the minimum key."""
    if not quantiles:
        return set()
    count = min(math.ceil(num_ranges), len(quantiles))
    return {quantiles[i * len(quantiles) // count] for i in range(count)} - {
        quantiles[0]
    }
