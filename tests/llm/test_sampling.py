from __future__ import annotations

import pytest
from pyspark.sql.functions import col, xxhash64

from tableferry.llm.sampling import sample_bottom_k
from tests.llm.support import get_executed_plan


@pytest.mark.parametrize(
    ("count", "size"), [(0, 5), (3, 5), (20_000, 1), (20_000, 300)]
)
def test_sample_matches_sort_and_limit_with_hot_key(spark, count, size):
    df = spark.range(count).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    key_hash = xxhash64("key")
    assert sample_bottom_k(df, size, key_hash, "id").collect() == df.orderBy(
        key_hash, "id"
    ).take(size)


def test_filters_by_magnitude_before_sorting(spark):
    sample_df = sample_bottom_k(spark.range(100_000), 300, col("id") + -(2**63))
    assert [row.id for row in sample_df.collect()] == list(range(300))
    assert f"<= {(300).bit_length()})" in get_executed_plan(sample_df)
