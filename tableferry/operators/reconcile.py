"""Reconcile a source with its target, from cheap totals down to individual keys and columns.

All comparisons are null-safe, treat NaN as equal to NaN, match strings and binary exactly, and
count every duplicate row. Most union and aggregate both sides instead of joining them, so hot keys
are partially aggregated before the shuffle and null keys are grouped like any other value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tableferry.errors import InvalidArgument
from tableferry.functions.digests import fingerprint, row_digest
from tableferry.functions.numbers import money_sum_or_zero
from tableferry.names import column, resolve_columns
from tableferry.operators.ordered import OrderedRows

_IN_SOURCE_COLUMN = "_in_source"


def compare_totals(
    source: DataFrame, target: DataFrame, by: str, amount: str
) -> DataFrame:
    """Compare source and target row counts and total amounts, grouped by ``by``.

    ``verdict`` is the first match among ``missing``, ``extra``, ``rows_differ``,
    ``amount_differs`` and ``equal``.
    """
    in_source = col(_IN_SOURCE_COLUMN)
    totals = (
        _union_source_and_target(source, target, column(by), column(amount))
        .groupBy(column(by))
        .agg(
            *_count_rows_by_side(),
            money_sum_or_zero(when(in_source, column(amount))).alias("source_amt"),
            money_sum_or_zero(when(~in_source, column(amount))).alias("target_amt"),
        )
    )
    verdict = (
        when(col("target_rows") == 0, "missing")
        .when(col("source_rows") == 0, "extra")
        .when(col("source_rows") != col("target_rows"), "rows_differ")
        .when(col("source_amt") != col("target_amt"), "amount_differs")
        .otherwise("equal")
    )
    return totals.withColumn("verdict", verdict)


def compare_fingerprints(
    source: DataFrame, target: DataFrame, group_by: Column
) -> DataFrame:
    """Check whether both sides contain the same multiset of rows in each ``group_by`` group.

    Returns the group, each side's row count and fingerprint over the source's columns, and
    ``agrees``. Only partial sums are shuffled, never full rows.
    """
    digests = _compute_row_digests(source, target, group_by)
    in_source = col(_IN_SOURCE_COLUMN)
    digest = col("_digest")
    fingerprints = digests.groupBy(column(digests.columns[0])).agg(
        *_count_rows_by_side(),
        fingerprint(when(in_source, digest)).alias("source_print"),
        fingerprint(when(~in_source, digest)).alias("target_print"),
    )
    return fingerprints.withColumn(
        "agrees", col("source_print").eqNullSafe(col("target_print"))
    )


def compare_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the reconciliation status of every key in the source or target.

    ``target_rows`` counts the key's target rows, and ``equal_rows`` those that match a source row.
    ``verdict`` is the first match among ``extra`` (not in the source), ``changed`` (a target row
    differs), ``missing`` (a source row is not in the target), ``repeated`` and ``right``.
    """
    digest_counts = (
        _compute_row_digests(source, target, column(key))
        .groupBy(column(key), "_digest.low", "_digest.high")
        .agg(*_count_rows_by_side())
    )
    equal_rows = when(col("source_rows") > 0, col("target_rows")).otherwise(0)
    key_counts = digest_counts.groupBy(column(key)).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("target_rows").alias("target_rows"),
        F.sum(equal_rows).alias("equal_rows"),
        bool_or(col("target_rows") < col("source_rows")).alias("_lacking"),
    )
    verdict = (
        when(col("source_rows") == 0, "extra")
        .when(col("equal_rows") < col("target_rows"), "changed")
        .when(col("_lacking"), "missing")
        .when(col("target_rows") > col("source_rows"), "repeated")
        .otherwise("right")
    )
    return key_counts.select(
        column(key), verdict.alias("verdict"), "target_rows", "equal_rows"
    )


def estimate_mismatch_rate(
    source: DataFrame, target: DataFrame, key: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the fraction of source rows that do not have exactly one matching target row.

    Samples by key hash before any shuffle, so both sides select the same keys on every run.
    Returns ``source_rows``, ``sampled_rows``, ``wrong_rows`` and ``wrong_share``.
    """
    if not 0 < fraction <= 1:
        raise InvalidArgument(
            f"the sampled fraction must lie in (0, 1], not {fraction}"
        )
    in_sample = shiftrightunsigned(xxhash64(column(key)), 11) < int(fraction * 2**53)
    source, target = _align_schemas(source, target)
    verdicts = compare_keys(source.filter(in_sample), target.filter(in_sample), key)
    sampled = verdicts.filter(col("verdict") != "extra").select("verdict")
    source_count = source.agg(count(lit(1)).alias("source_rows"))
    mismatch_count = count_if(col("verdict") != "right")
    return sampled.unionByName(source_count, allowMissingColumns=True).agg(
        F.sum("source_rows").alias("source_rows"),
        count("verdict").alias("sampled_rows"),
        mismatch_count.alias("wrong_rows"),
        try_divide(mismatch_count, count("verdict")).alias("wrong_share"),
    )


def compare_columns(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Count mismatches per column across source and target rows joined on ``key``.

    ``key`` must be unique in the source. Counts the pairs ``compared`` and the values ``lost``
    (became null), ``gained`` (became non-null) and ``altered``; ``first_<key>`` is the smallest
    key with a mismatch.
    """
    source, target = _align_schemas(source, target)
    value_cols = [name for name in source.columns if name != key]
    values = struct(*map(column, value_cols))
    joined = source.select(column(key), values.alias("_was")).join(
        target.select(column(key), values.alias("_is")), key
    )

    def build_diff_stats(name: str) -> Column:
        source_value = col("_was")[name]
        target_value = col("_is")[name]
        return struct(
            lit(name).alias("column_name"),
            count(lit(1)).alias("compared"),
            count_if(source_value.isNotNull() & target_value.isNull()).alias("lost"),
            count_if(source_value.isNull() & target_value.isNotNull()).alias("gained"),
            count_if(source_value != target_value).alias("altered"),
            F.min(when(~source_value.eqNullSafe(target_value), column(key))).alias(
                f"first_{key}"
            ),
        )

    return joined.agg(
        array(*map(build_diff_stats, value_cols)).alias("columns")
    ).select(inline("columns"))


def find_missing_ranges(
    source: DataFrame, target: DataFrame, key: str, *, blocks: int | None = None
) -> DataFrame:
    """Find the fewest key ranges that cover exactly those source keys missing from the target.

    Returns ``first_<key>``, ``last_<key>`` and ``missing_rows``.
    """
    source_keys = (
        _union_source_and_target(source, target, column(key))
        .groupBy(column(key))
        .agg(*_count_rows_by_side())
        .filter(col("source_rows") > 0)
    )
    in_target = col("target_rows") > 0
    # Gaps and islands: missing keys with the same running count of matched keys form one range.
    with_range_ids = OrderedRows.of(source_keys, [], [key], blocks).running_total(
        "_range", in_target.cast("int")
    )
    return (
        with_range_ids.rows.filter(~in_target)
        .groupBy("_range")
        .agg(
            F.min(column(key)).alias(f"first_{key}"),
            F.max(column(key)).alias(f"last_{key}"),
            F.sum("source_rows").alias("missing_rows"),
        )
        .drop("_range")
    )


def _union_source_and_target(
    source: DataFrame, target: DataFrame, *columns: Column
) -> DataFrame:
    """Union ``columns`` from both sides, flagging source rows for :func:`_count_rows_by_side`."""
    return source.select(*columns, lit(True).alias(_IN_SOURCE_COLUMN)).union(
        target.select(*columns, lit(False).alias(_IN_SOURCE_COLUMN))
    )


def _count_rows_by_side() -> tuple[Column, Column]:
    """Build ``source_rows`` and ``target_rows`` counts over :func:`_union_source_and_target`."""
    in_source = col(_IN_SOURCE_COLUMN)
    return count_if(in_source).alias("source_rows"), count_if(~in_source).alias(
        "target_rows"
    )


def _compute_row_digests(
    source: DataFrame, target: DataFrame, group_by: Column
) -> DataFrame:
    source, target = _align_schemas(source, target)
    return _union_source_and_target(
        source, target, group_by, row_digest(source.schema).alias("_digest")
    )


def _align_schemas(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Select the source's columns on both sides, widened to common types so that hashes match."""
    resolve_columns(source.columns, target.columns, "the copy")
    common_schema = source.union(target.select(*map(column, source.columns))).schema
    widened = [
        column(field.name).cast(field.dataType).alias(field.name)
        for field in common_schema
    ]
    return source.select(*widened), target.select(*widened)
