"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The forest's splits are fitted on a bounded sample, then every vector is assigned to one leaf per
tree. A query traverses all trees with a single priority queue (:mod:`.forest`), and the vectors in
the leaves it visits are ranked by exact cosine similarity.

Each vector is stored once, regardless of the number of trees. Vectors are partitioned by region, a
range of adjacent leaves in the first tree. A query is routed once to each region that contains a
vector from one of its leaves. Oversized regions are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    get,
    isnull,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from tableferry.errors import InvalidArgument
from tableferry.llm.batches import map_group_batches, build_join_tiles
from tableferry.llm.forest import ProjectionForest
from tableferry.llm.ragged import (
    matrix_to_binary_column,
    lengths_to_offsets,
    to_list_column,
    find_run_offsets,
    expand_indices,
)
from tableferry.llm.sampling import sample_bottom_k
from tableferry.scratch import materialize

# Matrix products only select candidates. Their position-dependent rounding error is far below this.
_ROUNDING_TOLERANCE = 1e-12
# Caps the leaf-region mask at this many bytes per leaf. Beyond the cap, regions grow instead.
_MAX_REGIONS = 1024
# Number of queries scored at a time within a tile.
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NeighbourIndex:
    """A vector index backed by a random-projection forest.

    Input tables need an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
    Both indexed rows and queries are skipped if the id or vector is null, or if the vector is zero
    or has a null or non-finite component. Shorter vectors are zero-padded. Rows that share an id
    count as one, with their best score. Empty input returns no rows.

    Attributes:
        probes: the number of leaves that a query visits.
        entries: each ``id`` and ``vector`` with its ``leaves``, one per tree.
    """

    forest: ProjectionForest
    probes: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        k: int = 5,
        recall: float = 0.98,
        num_trees: int = 4,
        leaf_size: int = 64,
        sample_size: int = 8_192,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Index all ``vectors``, tuned to the target ``recall`` for the k nearest neighbours.

        At most ``sample_size`` vectors, sampled by hash, are collected to fit the splits and
        estimate how many leaves to probe for that recall. A leaf holds up to ``leaf_size`` sampled
        vectors, so a larger sample gives a finer index.
        """
        if min(k, num_trees, leaf_size, sample_size) < 1 or not 0 < recall <= 1:
            raise InvalidArgument(
                "the sizes of an index must be positive, and its recall a share"
            )
        valid_vectors = _select_valid_vectors(vectors)
        sample_df = sample_bottom_k(
            valid_vectors, sample_size, xxhash64(lit(seed), "id"), "vector"
        )
        sample = _l2_normalize(
            _to_scaled_matrix(sample_df.toArrow()["vector"].combine_chunks())
        )
        forest = ProjectionForest.grow(sample, num_trees, leaf_size, seed)
        entries = materialize(
            _assign_leaves(valid_vectors, forest, ProjectionForest.leaves_of)
        )
        return cls(forest, forest.probes_for(sample, k, recall), entries)

    def search(self, queries: DataFrame, k: int = 5, block: int = 8_192) -> DataFrame:
        """Find each query's k nearest neighbours (all, if fewer exist), excluding its own id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in
        double precision. Ties go to the smaller id. A tile has about ``block`` rows from each side;
        this does not affect the result.
        """
        if min(k, block) < 1:
            raise InvalidArgument(
                "a search needs a neighbour to find, and a block a row"
            )
        num_regions = min(math.ceil(self.entries.count() / block), _MAX_REGIONS)
        leaf_to_region = lit(self.forest.regions(num_regions).tolist())
        members = self.entries.withColumn(
            "group", get(leaf_to_region, col("leaves")[0])
        )
        region_mask = _build_leaf_region_mask(
            members, len(self.forest.leaf_sizes), num_regions
        )

        def find_regions(leaves: pa.Array) -> pa.Array:
            return _to_list_array(
                [
                    np.flatnonzero(region_mask[leaf_ids.values].any(axis=0))
                    for leaf_ids in leaves
                ]
            )

        query_leaves = _assign_leaves(
            _select_valid_vectors(queries),
            self.forest,
            partial(_find_probe_leaves, probes=self.probes, k=k),
        )
        routed = query_leaves.withColumn(
            "group", arrow_udf(find_regions, "array<int>")("leaves")
        )
        probes = materialize(routed).withColumn("group", explode("group"))
        return _rank_neighbours(probes, members, k, block)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 8_192
) -> DataFrame:
    """Compute by brute force the exact result that :meth:`NeighbourIndex.search` approximates."""
    single_leaf_cols = {"leaves": lit([0]), "group": lit(0)}
    sides = (
        materialize(_select_valid_vectors(side).withColumns(single_leaf_cols))
        for side in (queries, vectors)
    )
    return _rank_neighbours(*sides, k, block)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector`` from the valid rows. Relies on NaN sorting above infinity."""
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & ~exists("vector", isnull)
    )
    vectors = df.select(col("vec_id").cast("bigint"), "embedding").toDF("id", "vector")
    return vectors.where(
        col("id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _assign_leaves(
    df: DataFrame,
    forest: ProjectionForest,
    leaf_fn: Callable[[ProjectionForest, np.ndarray], Sequence[Sequence[int]]],
) -> DataFrame:
    """Add a ``leaves`` column by applying ``leaf_fn`` to the L2-normalised vectors."""

    def compute_leaves(vectors: pa.Array) -> pa.Array:
        dim = forest.normals.shape[1]
        return _to_list_array(
            leaf_fn(forest, _l2_normalize(_to_scaled_matrix(vectors, dim))[:, :dim])
        )

    return df.withColumn("leaves", arrow_udf(compute_leaves, "array<int>")("vector"))


def _find_probe_leaves(
    forest: ProjectionForest, queries: np.ndarray, probes: int, k: int
) -> list[list[int]]:
    return [forest.visits(query, probes, k) for query in queries]


def _to_list_array(sequences: Sequence[Sequence[int]]) -> pa.Array:
    flat = np.concatenate([[], *sequences]).astype(np.int32)
    return to_list_column(flat, lengths_to_offsets(list(map(len, sequences))))


def _build_leaf_region_mask(
    members: DataFrame, num_leaves: int, num_regions: int
) -> np.ndarray:
    """Build a boolean matrix marking the (leaf, region) pairs that share a vector."""
    leaf_regions = members.select(explode("leaves").alias("leaf"), "group")
    mask = np.zeros((num_leaves, num_regions), bool)
    for leaf, region_ids in (
        leaf_regions.distinct().groupBy("leaf").agg(collect_list("group")).collect()
    ):
        mask[leaf, region_ids] = True
    return mask


def _rank_neighbours(
    probes: DataFrame, members: DataFrame, k: int, block: int
) -> DataFrame:
    """Join probes to members on ``group`` and keep each query's top k across all tiles."""
    tiles = build_join_tiles(
        *(side.withColumn("weight", lit(1)) for side in (probes, members)), block
    )
    schema = "query_id bigint, vec_id bigint, score double"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        map_group_batches(tiles, "tile", partial(_rerank, k=k), schema)
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _rerank(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Score each query against the vectors in its leaves, tile by tile, and keep its top k."""
    batch = batch.sort_by([("tile", "ascending"), ("id", "ascending")])
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
        tile = batch[start:end]
        is_query = np.asarray(tile["is_probe"])
        if not is_query.all():
            queries = tile.filter(is_query)
            members = _limit_duplicate_vectors(tile.filter(~is_query), k + 1)
            for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
                candidates.append(
                    _score_candidates(
                        queries[offset : offset + _QUERY_BATCH_SIZE], members, k
                    )
                )
    query_ids, vec_ids, scores = map(np.concatenate, zip(*candidates))
    pairs = pd.DataFrame({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
    top_k = (
        pairs[pairs["query_id"] != pairs["vec_id"]]
        .sort_values(["score", "vec_id"], ascending=[False, True])
        .drop_duplicates(["query_id", "vec_id"])
        .groupby("query_id")
        .head(k)
    )
    return pa.RecordBatch.from_pandas(top_k, preserve_index=False)


def _limit_duplicate_vectors(members: pa.RecordBatch, limit: int) -> pa.RecordBatch:
    """Keep the first ``limit`` ids per vector. Duplicates tie, so later ids cannot outrank them."""
    vector_codes = (
        matrix_to_binary_column(_to_scaled_matrix(members["vector"]))
        .dictionary_encode()
        .indices
    )
    pdf = pd.DataFrame({"id": members["id"], "vector": vector_codes}).drop_duplicates()
    return members.take(pdf.groupby("vector").head(limit).index.to_numpy())


def _score_candidates(
    queries: pa.RecordBatch, members: pa.RecordBatch, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query id, vector id and exact cosine similarity of each top-k candidate pair."""
    ids = members["id"].to_numpy()
    all_vectors = pa.concat_arrays([queries["vector"], members["vector"]])
    query_vectors, member_vectors = np.split(
        _to_scaled_matrix(all_vectors), [len(queries)]
    )
    # Enough rows to cover k ids besides the query's own, even if they include the most frequent ids.
    num_candidates = 1 + np.sort(np.unique(ids, return_counts=True)[1])[-k:].sum()
    member_leaves = members["leaves"].flatten().to_numpy().reshape(len(members), -1)
    query_idx, member_idx = _select_candidates(
        _l2_normalize(query_vectors),
        queries["leaves"],
        _l2_normalize(member_vectors),
        member_leaves,
        num_candidates,
    )
    norms = (
        np.linalg.norm(query_vectors, axis=1)[query_idx]
        * np.linalg.norm(member_vectors, axis=1)[member_idx]
    )
    scores = (query_vectors[query_idx] * member_vectors[member_idx]).sum(axis=1) / norms
    return queries["id"].to_numpy()[query_idx], ids[member_idx], scores


def _select_candidates(
    queries: np.ndarray,
    query_leaves: pa.ListArray,
    members: np.ndarray,
    member_leaves: np.ndarray,
    top_n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs covering each query's ``top_n`` matches in its leaves and possible ties.

    ``member_leaves`` holds each member's leaf in each tree. The leaves of one tree are disjoint, so
    the top scores of any tree are a lower bound for those of the whole forest.
    """
    probe_to_query, _ = expand_indices(query_leaves.value_lengths().to_numpy())
    probes_by_leaf = _group_indices_by_value(query_leaves.flatten().to_numpy())
    thresholds = np.full(len(queries), -np.inf)
    candidates = [(np.empty(0, int),) * 3]
    for tree_leaves in member_leaves.T:
        top_scores = np.full((len(queries), top_n), -np.inf)
        members_by_leaf = _group_indices_by_value(tree_leaves)
        for leaf in probes_by_leaf.keys() & members_by_leaf.keys():
            leaf_queries = probe_to_query[probes_by_leaf[leaf]]
            leaf_members = members_by_leaf[leaf]
            scores = queries[leaf_queries] @ members[leaf_members].T
            top_scores[leaf_queries] = np.partition(
                np.hstack([top_scores[leaf_queries], scores]), -top_n
            )[:, -top_n:]
            thresholds[leaf_queries] = np.maximum(
                thresholds[leaf_queries],
                top_scores[leaf_queries, 0] - _ROUNDING_TOLERANCE,
            )
            rows, cols = np.nonzero(scores >= thresholds[leaf_queries, None])
            candidates.append(
                (leaf_queries[rows], leaf_members[cols], scores[rows, cols])
            )
    query_idx, member_idx, scores = map(np.concatenate, zip(*candidates))
    meets_threshold = scores >= thresholds[query_idx]
    return query_idx[meets_threshold], member_idx[meets_threshold]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs."""
    return pd.Series(values).groupby(values).indices


def _to_scaled_matrix(vectors: pa.ListArray, min_dim: int = 1) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squaring cannot overflow.

    The scaling is exact, so cosine similarities are bitwise identical.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
