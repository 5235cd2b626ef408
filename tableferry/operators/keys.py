"""Key-based operators: deduplication by latest version, null-safe joins and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tableferry.names import column


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return one row per key, keeping the highest version. Null versions sort first.

    Uses an aggregation instead of a window: partial aggregation reduces each key to one row per
    task before the shuffle, so keys with many versions do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*map(column, value_cols)), struct(column(version_col)))
    grouped = df.groupBy(*map(column, key)).agg(latest.alias("_latest"))
    return grouped.select(
        *(column(c) if c in key else col("_latest")[c].alias(c) for c in df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on key columns with matching names."""
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(key)}
    conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per ``key``, allowing skew join optimization.

    Adaptive query execution splits skewed partitions only if both join sides come directly from
    a shuffle. A side that was just grouped by the key would reuse its partitioning, sending all
    rows of a hot key to one task. Joining through :func:`join_null_safe` forces a separate shuffle
    of that smaller side. Null keys never match.
    """
    has_key = column(key).isNotNull()
    if how in ("inner", "left_semi"):
        df = df.filter(has_key)
    return join_null_safe(df, table.filter(has_key), [key], how)
