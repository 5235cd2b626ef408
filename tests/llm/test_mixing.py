from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tableferry.llm.mixing import (
    MixtureLevel,
    Mixture,
    compute_leaf_budgets,
    sample_mixture,
)
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_preserved_columns,
    prose,
    with_colliding_columns,
)
from tests.support import to_multiset

LEVELS = [MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}), MixtureLevel("source")]
SUPPLY = {("en", "a"): 100, ("en", "b"): 1_000, ("de", "a"): 5_000, ("xx", "a"): 9_000}


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        (400, [150, 150, 100, 0]),
        (2_000, [200, 1_300, 500, 0]),
        (4_000, [200, 2_000, 1_800, 0]),
        (99_000, [200, 2_000, 10_000, 0]),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_before_parent(
    frame, tokens, budgets
):
    sizes_df = frame("path array<string>, tokens bigint", *SUPPLY.items())
    actual_df = compute_leaf_budgets(sizes_df, Mixture(LEVELS, tokens, max_epochs=2))
    assert to_multiset(actual_df) == to_multiset(zip(SUPPLY, SUPPLY.values(), budgets))


def test_each_leaf_samples_full_epochs_then_a_seeded_partial_epoch(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'scarce', 'hot') AS source", "id % 7 + 1 AS n"
    )
    mixture = Mixture([MixtureLevel("source")], tokens=6_000, max_epochs=3, seed=5)
    expected = []
    for source in ("scarce", "hot"):
        source_df = docs_df.filter(col("source") == source)
        remaining_tokens = 3_000
        for epoch in range(3):
            for doc in source_df.orderBy(
                expr(f"xxhash64(5, {epoch}L, doc_id)")
            ).collect():
                expected += [(doc.doc_id, epoch)] * (2 * remaining_tokens > doc.n)
                remaining_tokens -= doc.n
    sampled_df = sample_mixture(docs_df.repartition(5), mixture, col("n"))
    assert to_multiset(sampled_df.select("doc_id", "epoch")) == to_multiset(expected)
    totals = sampled_df.groupBy("source").sum("n").collect()
    assert dict(totals) == pytest.approx({"scarce": 3_000, "hot": 3_000}, abs=4)


def test_handles_edge_case_rows(frame):
    schema = "doc_id bigint, text string, lang string, source string, epoch string"
    rows = [
        (n, text, None, None, "old")
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)])
    ]
    rows += [(None, "no id", "en", None, None), *[(20, "a b", "en", "", None)] * 2]
    zero_weight_row = (30, "never", "xx", "a", None)
    mixture = Mixture(LEVELS, share=9, max_epochs=2)
    sampled_df = sample_mixture(
        with_colliding_columns(frame(schema, *rows, zero_weight_row)), mixture
    )
    actual_df = sampled_df.select("doc_id", "text", "lang", "source", "epoch")
    assert to_multiset(actual_df) == to_multiset(
        (*row[:4], epoch) for row in rows for epoch in (0, 1)
    )
    assert get_preserved_columns(sampled_df) == set(COLLIDING_COLUMNS)
    assert sample_mixture(frame(schema), mixture).collect() == []


def test_rows_with_same_id_are_sampled_together(frame):
    rows = [(n // 2, "a b c", "web") for n in range(40)]
    docs_df = frame("doc_id bigint, text string, source string", *rows)
    sampled_df = sample_mixture(docs_df, Mixture([MixtureLevel("source")], share=0.52))
    assert (
        list(Counter(row.doc_id for row in sampled_df.collect()).values()) == [2] * 11
    )
