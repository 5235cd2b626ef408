"""SQL predicates that partition a database relation into slices, one per read task.

The slices of a plan never overlap and together cover every possible key, including null. Estimated
or stale bounds can therefore cause skew, but never data loss.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import InvalidArgument

Bound = int | float | Decimal | date | datetime
# Takes a divisor and returns the SQL expression for the remainder of an integer column.
RemainderSqlBuilder = Callable[[int], str]

_SLICEABLE_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def sql_literal(value: Bound, jdbc_escapes: bool = True) -> str:
    """Format a SQL literal, using either JDBC escapes or standard SQL for dates and timestamps."""
    if isinstance(value, datetime):
        return f"{{ts '{value}'}}" if jdbc_escapes else f"TIMESTAMP '{value}'"
    if isinstance(value, date):
        return f"{{d '{value}'}}" if jdbc_escapes else f"DATE '{value}'"
    return format(value, "f") if isinstance(value, Decimal) else str(value)


def is_sliceable(key: StructField) -> bool:
    """Return whether a column's type supports range partitioning."""
    return isinstance(key.dataType, _SLICEABLE_TYPES)


def require_sliceable(key: StructField, spread: StructField | None = None) -> None:
    """Raise unless ``key`` supports range partitioning and ``spread``, if given, is integral."""
    if not is_sliceable(key):
        raise InvalidArgument(
            f"cannot split by {key.name}: it is no number, date or timestamp"
        )
    if spread is None or isinstance(spread.dataType, IntegralType):
        return
    if not isinstance(spread.dataType, DecimalType) or spread.dataType.scale:
        raise InvalidArgument(f"cannot spread by {spread.name}: it is no whole number")


def sql_remainder(column: str, divisor: int, jdbc_escapes: bool = True) -> str:
    """Build SQL for a column's non-negative remainder. ``jdbc_escapes`` makes it portable."""
    mod_sql = f"MOD(COALESCE({column}, 0), {divisor})"
    return f"ABS({{fn {mod_sql}}})" if jdbc_escapes else f"ABS({mod_sql})"


def count_non_null_slices(num_slices: int, non_null_rows: int, total_rows: int) -> int:
    """Return how many of ``num_slices`` to allocate to non-null keys. The rest go to null keys."""
    return max(round(num_slices * non_null_rows / total_rows), 1)


def conditions(
    key: str,
    bounds: Iterable[str],
    null_slices: int = 0,
    spread: RemainderSqlBuilder | None = None,
) -> list[str]:
    """Build one predicate per upper bound, one above the last, and ``null_slices`` for null keys.

    ``bounds`` are SQL literals in ascending order. A hot key appears among them several times; if
    ``spread`` is given, it splits that key's range into one slice per occurrence. When null keys
    have no slice of their own, they are included in the first slice.
    """
    range_predicates = []
    lower_predicate = f"{key} IS NOT NULL"
    for bound, occurrences in Counter(bounds).items():
        range_predicates += _split_by_remainder(
            f"{lower_predicate} AND {key} <= {bound}", occurrences, spread
        )
        lower_predicate = f"{key} > {bound}"
    first, *rest = [*range_predicates, lower_predicate]
    if null_slices:
        return [
            *_split_by_remainder(f"{key} IS NULL", null_slices, spread),
            first,
            *rest,
        ]
    return [f"({first} OR {key} IS NULL)", *rest]


def _split_by_remainder(
    predicate: str, num_slices: int, spread: RemainderSqlBuilder | None
) -> list[str]:
    if num_slices < 2 or spread is None:
        return [predicate]
    return [
        f"{predicate} AND {spread(num_slices)} = {remainder}"
        for remainder in range(num_slices)
    ]
