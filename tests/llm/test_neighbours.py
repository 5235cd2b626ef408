from __future__ import annotations

import numpy as np
import pytest

from tableferry.llm.forest import ProjectionForest
from tableferry.llm.neighbours import (
    NeighbourIndex,
    find_exact_neighbours,
    compute_recall,
)
from tests.llm.support import with_colliding_columns
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def clustered(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    return centroids[rng.integers(40, size=count)] + 0.2 * rng.normal(size=(count, 16))


def shapeless(count):
    return np.random.default_rng(1).normal(size=(count, 48))


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("draw", [clustered, shapeless])
def test_recall_against_brute_force(frame, draw):
    matrix = draw(3_000)
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    similarities = normalize_rows(matrix) @ normalize_rows(matrix).T
    exact_df = find_exact_neighbours(vectors_df, queries_df, block=100)
    assert to_multiset(exact_df.drop("score")) == to_multiset(
        (query_id, rank, neighbour_id)
        for query_id in range(0, 3_000, 25)
        for rank, neighbour_id in enumerate(
            np.argsort(-similarities[query_id])[1:6], start=1
        )
    )
    index = NeighbourIndex.build(vectors_df, sample_size=1_000, leaf_size=32)
    actual_df = index.search(queries_df, block=60)
    assert to_multiset(index.entries.selectExpr("id", "size(leaves)")) == to_multiset(
        (n, 4) for n in range(3_000)
    )
    assert compute_recall(actual_df, exact_df) >= 0.9
    scores = actual_df.select("query_id", "vec_id", "score").collect()
    assert len(scores) == 120 * 5
    assert all(
        abs(similarities[query_id, neighbour_id] - score) < 1e-14
        for query_id, neighbour_id, score in scores
    )


@pytest.mark.parametrize("block", [70, 10_000])
def test_search_returns_exact_top_k_within_probed_leaves(frame, block):
    matrix = normalize_rows(shapeless(1_200))
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(matrix.tolist()))
    index = NeighbourIndex.build(vectors_df, recall=0.3, leaf_size=16)
    leaf_ids = index.forest.leaves_of(matrix)
    expected = []
    for query_id, vector in enumerate(matrix):
        is_candidate = np.isin(
            leaf_ids, index.forest.visits(vector, index.probes, 5)
        ).any(axis=1)
        neighbour_ids = np.argsort(np.where(is_candidate, -(matrix @ vector), np.inf))[
            1:6
        ]
        expected += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(neighbour_ids, start=1)
        ]
    assert to_multiset(
        index.search(vectors_df, block=block).drop("score")
    ) == to_multiset(expected)


def test_regions_are_balanced_contiguous_ranges_of_first_tree_leaves():
    sample = normalize_rows(shapeless(4_000))
    forest = ProjectionForest.grow(sample, trees=3, leaf_size=32, seed=0)
    regions = forest.regions(8)
    assert (np.diff(regions) >= 0).all()
    assert (
        np.abs(np.bincount(regions[forest.leaves_of(sample)[:, 0]]) - 500).max() <= 32
    )


def test_search_starts_at_query_leaves_and_needs_few_probes_on_clustered_data():
    sample = normalize_rows(clustered(4_000))
    forest = ProjectionForest.grow(sample, trees=4, leaf_size=32, seed=0)
    probe_order = list(forest.search(sample[0]))
    assert sorted(probe_order) == list(range(len(forest.leaf_sizes)))
    assert set(probe_order[:4]) == set(forest.leaves_of(sample[:1])[0])
    assert forest.probes_for(sample, k=5, recall=0.95) < 0.05 * len(probe_order)


def test_ties_between_duplicate_vectors_are_broken_by_id(frame):
    matrix = clustered(900)
    matrix[::3] = matrix[0]
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(matrix.tolist()))
    actual_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (6, 600)"), block=40
    )
    assert to_multiset(actual_df.drop("score")) == to_multiset(
        (query_id, rank, neighbour_id)
        for query_id, neighbour_ids in ((6, [0, 3, 9, 12, 15]), (600, [0, 3, 6, 9, 12]))
        for rank, neighbour_id in enumerate(neighbour_ids, start=1)
    )


def test_search_deduplicates_neighbours_by_id(frame):
    rows = [(1, [1.0, step / 1e3]) for step in range(50)] + [
        (n, [1.0, n / 1e1]) for n in (2, 3, 4)
    ]
    actual_df = NeighbourIndex.build(frame(VECTORS_SCHEMA, *rows)).search(
        frame(VECTORS_SCHEMA, (2, [1.0, 0.0])), k=2
    )
    assert to_multiset(actual_df.drop("score")) == to_multiset([(2, 1, 1), (2, 2, 3)])


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1e300, 0.0]),
        (11, [3.0]),
    ]
    rows += [(12, [0.0, 1e-300, 0.0]), (13, [-1.0, 0.0]), (13, [-1.0, 0.0])]
    vectors_df = with_colliding_columns(frame(VECTORS_SCHEMA, *rows))
    actual_df = NeighbourIndex.build(vectors_df).search(vectors_df)
    assert actual_df.count() == 4 * 3
    expected = [(10, 1, 11, 1.0), (10, 2, 12, 0.0), (10, 3, 13, -1.0)]
    assert to_multiset(actual_df.filter("query_id = 10")) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(frame, rows):
    index = NeighbourIndex.build(frame(VECTORS_SCHEMA, *rows))
    assert index.search(frame(VECTORS_SCHEMA, (0, [1.0, 2.0]))).collect() == []
