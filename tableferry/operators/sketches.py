"""Approximate statistics from mergeable sketches: one scan, shuffle size independent of row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tableferry.names import column

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_counts(
    df: DataFrame, group_col: str, keys: Mapping[str, str]
) -> DataFrame:
    """Estimate non-null distinct counts for several columns, per group and overall.

    ``keys`` maps output names to columns. The grand total row has ``overall`` set and a null
    ``group_col``; it is computed by merging the per-group sketches. ``row_count`` is exact.
    """
    sketches = df.groupBy(column(group_col)).agg(
        count(lit(1)).alias("row_count"),
        *(
            hll_sketch_agg(column(key), _HLL_BITS).alias(name)
            for name, key in keys.items()
        ),
    )
    # Ensure a grand total row even for an empty table, which has no groups.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("overall")
    )
    return (
        sketches.withColumn("overall", explode(lit([False, True])))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("overall", when(~col("overall"), column(group_col)).alias(group_col))
        .agg(
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in keys
            ),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find each column's values, including null, with a relative frequency of at least ``share``.

    All ``columns`` must have the same type. Less frequent values may also appear, but none below
    ``share / 2``. The error in ``approx_rows`` is at most ``share / 4`` of the total row count.
    """
    # A frequent-items sketch that tracks n values has an error below 3.5 / n of the row count.
    max_tracked = math.ceil(3.5 / (share / 8))
    k = math.ceil(2 / share)

    def build_top_k(name: str) -> Column:
        top_k = call_function("approx_top_k", column(name), lit(k), lit(max_tracked))
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    summary = df.agg(
        array(*map(build_top_k, columns)).alias("columns"),
        count(lit(1)).alias("total_rows"),
    )
    return (
        summary.select(inline("columns"), "total_rows")
        .select(
            "column_name", inline("top").alias("key_value", "approx_rows"), "total_rows"
        )
        .filter(col("approx_rows") >= 0.75 * share * col("total_rows"))
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    """Estimate a named quantile for each probability per group, with an exact ``row_count``."""
    estimates = percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    grouped = df.groupBy(column(group_col)).agg(
        count(lit(1)).alias("row_count"), estimates.alias("_quantiles")
    )
    quantile_cols = (
        col("_quantiles")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return grouped.select(column(group_col), "row_count", *quantile_cols)
