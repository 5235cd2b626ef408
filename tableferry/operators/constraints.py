"""Validate the constraints a target will enforce: unique keys, foreign keys and row-level rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    nullif,
    struct,
    when,
)

from tableferry.frames import union_by_name
from tableferry.names import column
from tableferry.operators.keys import join_lookup

REASONS_COLUMN = "reasons"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key in which ``child[child_column]`` references ``parent[parent_column]``."""

    child: DataFrame
    child_column: str
    parent: DataFrame
    parent_column: str


def find_orphan_keys(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Find non-null foreign key values that are missing from the parent table.

    Returns the foreign key's name as ``link``, each ``missing_id`` and its child ``row_count``.
    Child rows are aggregated by value before the join, so hot keys cannot skew it.
    """

    def find_orphans(name: str, fk: ForeignKey) -> DataFrame:
        child_keys = fk.child.select(column(fk.child_column).alias("missing_id"))
        parent_keys = fk.parent.select(column(fk.parent_column).alias("missing_id"))
        return (
            child_keys.filter(col("missing_id").isNotNull())
            .groupBy("missing_id")
            .agg(count(lit(1)).alias("row_count"))
            .join(parent_keys, "missing_id", "left_anti")
            .select(lit(name).alias("link"), "missing_id", "row_count")
        )

    return union_by_name(find_orphans(name, fk) for name, fk in foreign_keys.items())


def find_duplicate_keys(
    df: DataFrame, key: str, *, partition: str, loaded_at: str
) -> DataFrame:
    """Find keys that occur more than once in a table.

    ``versions`` counts a key's distinct rows, ignoring the partition column. ``kind`` is
    ``repeat`` if there is one version, e.g. after a duplicate load, and ``conflict`` otherwise.
    """
    duplicates = (
        df.groupBy(column(key)).agg(count(lit(1)).alias("_rows")).filter("_rows > 1")
    )
    payload = struct(
        *(column(name) for name in df.columns if name not in (key, partition))
    )
    # Count by key first, so that only the few duplicated keys need a full row comparison.
    summary = (
        join_lookup(df, duplicates, key, "left_semi")
        .groupBy(column(key))
        .agg(
            count(lit(1)).alias("row_count"),
            count_distinct(payload).alias("versions"),
            count_distinct(struct(column(partition))).alias("partition_count"),
            F.max(column(loaded_at)).alias(f"last_{loaded_at}"),
        )
    )
    kind = when(col("versions") == 1, "repeat").otherwise("conflict").alias("kind")
    return summary.select(
        column(key),
        "row_count",
        "versions",
        "partition_count",
        kind,
        column(f"last_{loaded_at}"),
    )


def with_parent_exists_flag(fk: ForeignKey, flag_col: str) -> DataFrame:
    """Return the child rows with a boolean column indicating whether the parent key exists."""
    parent_keys = fk.parent.select(
        column(fk.parent_column).alias(fk.child_column)
    ).distinct()
    flagged = join_lookup(
        fk.child, parent_keys.withColumn(flag_col, lit(True)), fk.child_column
    )
    return flagged.withColumn(flag_col, column(flag_col).isNotNull())


def with_violation_reasons(
    df: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Add ``reasons``, the comma-separated names of the violation conditions each row meets.

    The column is null for valid rows. A condition that evaluates to null is not a violation.
    """
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )
    return df.withColumn(REASONS_COLUMN, nullif(reasons, lit("")))
