"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length


def sample_bottom_k(
    df: DataFrame, k: int, hash_col: Column, *tiebreak_cols: str
) -> DataFrame:
    """Return the ``k`` rows with the smallest 64-bit ``hash_col``, then ``tiebreak_cols``.

    A plain top-k sends ``k`` rows from every partition to one task, whose input grows with the
    table. To avoid that, a first pass counts hashes by bit length, and only the bit lengths needed
    to fill the sample are sorted: about ``2 * k`` rows, regardless of the number of partitions.
    """
    bit_length = length(F.bin(hash_col.bitwiseXOR(-(2**63))))
    histogram = df.groupBy(bit_length).count().collect()
    cumulative_count = 0
    cutoff = 0
    for cutoff, count in sorted(histogram):
        cumulative_count += count
        if cumulative_count >= k:
            break
    return df.filter(bit_length <= cutoff).orderBy(hash_col, *tiebreak_cols).limit(k)
