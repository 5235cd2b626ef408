"""Key ranges that divide a table into batches or into slices for parallel reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
)

from tableferry.errors import InvalidArgument
from tableferry.functions.numbers import floor_div
from tableferry.names import column
from tableferry.operators.ordered import OrderedRows

# A KLL sketch of this size has a rank error of about 0.04%.
_SKETCH_SIZE = 8_192


def compute_batch_ranges(
    df: DataFrame, key: str, batch_rows: int = 10_000, *, blocks: int | None = None
) -> DataFrame:
    """Compute exact key ranges of about ``batch_rows`` rows each, without splitting any key.

    Each key is assigned to the batch that would contain its first row, so batch numbers have gaps
    after a heavily skewed key. Null keys form batch 0. Returns ``batch_no``, ``low_key``,
    ``high_key`` and ``row_count``.
    """
    if batch_rows < 1:
        raise InvalidArgument(f"a batch needs at least one row, not {batch_rows}")
    key_counts = df.groupBy(column(key).alias("key")).agg(count(lit(1)).alias("rows"))
    has_key = col("key").isNotNull()
    running_totals = OrderedRows.of(key_counts, [], ["key"], blocks).running_total(
        "through", when(has_key, col("rows")).otherwise(0)
    )
    batch_no = when(
        has_key, floor_div(col("through") - col("rows"), batch_rows) + 1
    ).otherwise(0)
    return running_totals.rows.groupBy(batch_no.alias("batch_no")).agg(
        F.min("key").alias("low_key"),
        F.max("key").alias("high_key"),
        F.sum("rows").alias("row_count"),
    )


def estimate_split_points(df: DataFrame, key: str, num_slices: int) -> DataFrame:
    """Estimate, in a single scan, the keys that split a table into roughly equal slices.

    ``key`` is an integer column. The sketch preserves all 64 bits, so each ``upper_key`` exists in
    the table. Returns a 1-based ``split_no``, ``upper_key`` and the exact ``total_rows``. The
    result is empty if the table has no non-null keys.
    """
    if num_slices < 2:
        raise InvalidArgument(f"splitting needs at least two slices, not {num_slices}")
    summary = df.agg(
        kll_sketch_agg_bigint(column(key), _SKETCH_SIZE).alias("sketch"),
        count(column(key)).alias("keys"),
        count(lit(1)).alias("total_rows"),
    )
    probabilities = lit([i / num_slices for i in range(1, num_slices)])
    bounds = when(
        col("keys") > 0, kll_sketch_get_quantile_bigint("sketch", probabilities)
    )
    return summary.select(
        posexplode(bounds).alias("index", "upper_key"), "total_rows"
    ).select((col("index") + 1).alias("split_no"), "upper_key", "total_rows")
