"""Array-based helpers for per-row calculations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    get,
    shiftright,
    sort_array,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return transform(array(value), lambda x: func(x))[0]


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null values, or null if there are none."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower_idx = shiftright(size - 1, 1)
        upper_idx = shiftright(size, 1)
        return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2

    return let(sort_array(array_compact(values)), compute_median)
