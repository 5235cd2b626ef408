from __future__ import annotations

import re
from itertools import combinations

import pytest

from tableferry.llm.batches import build_join_tiles
from tableferry.llm.chosen_path import ChosenPath
from tableferry.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    COLLIDING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    get_preserved_columns,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import to_multiset


def shingles(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        (s for s in shingle_sets if s[0] is not None and s[1]), 2
    ):
        if cluster_ids[left_id] != cluster_ids[right_id] and 4 * len(
            left & right
        ) >= 3 * len(left | right):
            low, high = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return to_multiset(
        (doc_id, len(s), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, s in shingle_sets
    )


def test_clustering_is_transitive_with_inclusive_threshold(frame):
    tokens = [f"w{n}" for n in range(400)]
    boundary_cases = [tokens[:104], tokens[:79], tokens[200:304], tokens[200:278]]
    sliding_windows = [words(prose(1, 400))[i : i + 100] for i in range(300, -1, -10)]
    rows = list(enumerate(map(" ".join, boundary_cases + sliding_windows)))
    actual_df = cluster_near_duplicates(frame(DOCS_SCHEMA, *rows))
    assert to_multiset(actual_df) == brute_force(rows)
    assert {row.doc_id for row in actual_df.filter("kept").collect()} == {0, 2, 3, 4}


def test_handles_edge_case_rows(frame):
    long_text = prose(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "A\tB\n",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 50, 1),
    ]
    rows = [(n - 3, text) for n, text in enumerate(texts)]
    rows += [(None, "one"), (None, "one"), rows[4], rows[-1], (2**63 - 1, "a b")]
    docs_df = with_colliding_columns(frame(DOCS_SCHEMA, *rows))
    expected = brute_force(rows)
    assert to_multiset(cluster_near_duplicates(docs_df)) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [(None,), *(row[:1] for row in expected if row[3])]
    )
    assert get_preserved_columns(deduped_df) == set(COLLIDING_COLUMNS)


def test_splitting_large_groups_preserves_clusters(frame):
    base_text = prose(3, 150)
    boilerplate = prose(4, 60)
    texts = [replace_random_words(base_text, n % 9, n) for n in range(300)]
    outlier = replace_random_words(base_text, 7, 1_000)
    texts += [outlier, replace_random_words(outlier, 1, 1_001)]
    texts += [
        f"{boilerplate} {prose(n // 2, 20 + n // 2)} end{n}" for n in range(20, 220)
    ]
    rows = [(len(texts) - n, text) for n, text in enumerate(texts)]
    docs_df = frame(DOCS_SCHEMA, *rows).repartition(5)
    actual_df = cluster_near_duplicates(
        docs_df, ChosenPath(leaf_size=24), block_shingles=6_000
    )
    assert to_multiset(actual_df) == brute_force(rows)


def test_detects_pairs_exactly_at_similarity_threshold(frame):
    token_lists = [[f"w{n}x{i}" for i in range(44)] for n in range(1_000)]
    texts = [" ".join(tokens[:length]) for tokens in token_lists for length in (44, 34)]
    assert (
        cluster_near_duplicates(frame(DOCS_SCHEMA, *enumerate(texts)))
        .filter("NOT kept")
        .count()
        >= 999
    )


def test_empty_input_returns_no_rows(frame):
    assert cluster_near_duplicates(frame(DOCS_SCHEMA)).count() == 0


def test_higher_recall_requires_more_trees():
    low_recall = ChosenPath(recall=0.9)
    high_recall = ChosenPath(recall=0.9999)
    assert (
        low_recall.trees < high_recall.trees
        and low_recall.min_agreement > high_recall.min_agreement
    )
    with pytest.raises(ValueError):
        ChosenPath(threshold=0)


def test_join_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    members_df = spark.range(600).selectExpr(
        "id", "if(id < 500, 0, id) AS group", "1 AS weight"
    )
    tiles_df = build_join_tiles(
        members_df.filter("id % 5 = 0"), members_df, block=10, stretch=4
    )
    probes_df, candidates_df = (
        tiles_df.filter(predicate).drop("is_probe")
        for predicate in ("is_probe", "NOT is_probe")
    )
    pairs = to_multiset(
        probes_df.join(candidates_df.toDF("tile", "other"), "tile").drop("tile")
    )
    assert len(pairs) == pairs.total() == 100 * 500 + 20
    assert max(size for _, size in tiles_df.groupBy("tile").count().collect()) < 120
