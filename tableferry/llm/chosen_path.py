"""Candidate generation for the Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set
is represented by its MinHash tokens. A tree node samples a few token positions and has one child
per distinct token at each of them. Nodes sample 1/threshold positions on average, so two sets at
the threshold share one child in expectation, while dissimilar sets are quickly separated. Splitting
stops at small nodes, which are compared pairwise, and at dense nodes, which are emitted as a single
candidate group because splitting would only replicate their rows. Enough independent trees are
built to reach the target recall.

All trees are built together, one level per Spark pass, and no task holds more than a small node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, explode, lit, xxhash64

from tableferry.frames import union_by_name
from tableferry.llm.batches import map_group_batches
from tableferry.llm.ragged import (
    get_bytes_and_offsets,
    find_run_offsets,
    expand_indices,
)
from tableferry.llm.words import mix_bits
from tableferry.operators.keys import join_lookup
from tableferry.scratch import ScratchDirectory

# Number of MinHash tokens per set. The signature stores one byte per token.
SIGNATURE_LENGTH = 128
# The recall guarantee holds for pairs that reach a leaf by this depth. The first level partitions
# unrelated sets by 32-bit token and each later level splits 256 ways, enough for any corpus.
_DESIGN_DEPTH = 4
# Approximate number of sets sampled from a large node to estimate its density.
_DENSITY_SAMPLE_SIZE = 48


@dataclass(frozen=True)
class ChosenPath:
    """Parameters and per-batch operations of the Chosen Path trees.

    Attributes:
        threshold: minimum Jaccard similarity of the pairs to find.
        recall: probability of finding a pair exactly at the threshold. Determines the number of
            trees and the signature match cutoff. More similar pairs have higher recall.
        leaf_size: maximum number of sets in a node that is compared pairwise.
    """

    threshold: float = 0.75
    recall: float = 0.9999
    leaf_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size >= 2
        ):
            raise ValueError(
                f"threshold and recall are shares, and leaves hold 2 or more: {self}"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed to use at most half of the false-negative budget."""
        fractional_part, integer_part = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(_DESIGN_DEPTH):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**integer_part * (
                1 - fractional_part + fractional_part * branch_miss_prob
            )
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def min_agreement(self) -> int:
        """Matching tokens a candidate pair needs. Uses the other half of the false-negative budget."""
        p = self.threshold
        binomial_pmf = (
            math.comb(SIGNATURE_LENGTH, k) * p**k * (1 - p) ** (SIGNATURE_LENGTH - k)
            for k in range(SIGNATURE_LENGTH)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(binomial_pmf))

    def first_nodes(self, tokens: np.ndarray) -> np.ndarray:
        """Return the first-level node ids across all trees for each row of tokens.

        Positions are sampled without replacement, since reusing one would find no new pairs.
        """
        rng = np.random.default_rng([self.seed, 1])
        positions = rng.permutation(SIGNATURE_LENGTH)[
            : math.ceil(self.trees / self.threshold)
        ]
        branch_salts = rng.integers(2**63, size=len(positions), dtype=np.uint64)
        return mix_bits(branch_salts + tokens[:, positions]).view(np.int64)

    def next_nodes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Assign each set to child nodes, using its current ``node`` id as the random seed."""
        node_hashes = mix_bits(batch["node"].to_numpy())
        row_idx, branch_idx = expand_indices(
            (1 / self.threshold + node_hashes / 2.0**64).astype(np.int64)
        )
        branch_salts = mix_bits(node_hashes[row_idx] + branch_idx.astype(np.uint64))
        children = mix_bits(
            branch_salts
            + _read_signatures(batch)[row_idx, branch_salts % SIGNATURE_LENGTH]
        ).view(np.int64)
        return pa.record_batch(
            {"node": children, "doc_id": batch["doc_id"].take(row_idx)}
        )

    def dense_nodes(self, samples: pa.RecordBatch) -> pa.RecordBatch:
        """Return the nodes whose sampled sets have a mean similarity of at least ``threshold**2``.

        If two sets match with probability s, each branch retains about sqrt(s) of a node's rows. At
        or above the cutoff, its 1/threshold branches therefore leave no fewer rows in large nodes.
        """
        signatures = _read_signatures(samples)
        nodes = samples["node"].to_numpy()

        def is_dense(node_sigs: np.ndarray) -> bool:
            similarity_sum = (
                node_sigs[:, None] == node_sigs
            ).sum() / SIGNATURE_LENGTH - len(node_sigs)
            return len(node_sigs) > 1 and similarity_sum >= self.threshold**2 * len(
                node_sigs
            ) * (len(node_sigs) - 1)

        dense_ids = [
            nodes[start]
            for start, end in pairwise(find_run_offsets(nodes))
            if is_dense(signatures[start:end])
        ]
        return pa.record_batch({"node": pa.array(dense_ids, pa.int64())})

    def compare(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Compare signatures pairwise within each ``node`` and cluster the candidate pairs.

        Returns the members of non-singleton clusters, with the cluster's minimum id as ``anchor``.
        The comparison is vectorised across nodes by matching each row against a later row at an
        increasing offset.
        """
        signatures = _read_signatures(leaves)
        doc_ids = leaves["doc_id"].to_numpy()
        node_sizes = np.diff(find_run_offsets(leaves["node"].to_numpy()))
        min_matches = self.min_agreement
        node_idx, position = expand_indices(node_sizes)
        n_following = node_sizes[node_idx] - position - 1
        cluster_ids = np.arange(len(doc_ids))
        rows = np.flatnonzero(n_following)
        for offset in range(1, node_sizes.max()):
            rows = rows[n_following[rows] >= offset]
            unmerged = rows[cluster_ids[rows] != cluster_ids[rows + offset]]
            matches = signatures.take(unmerged, axis=0) == signatures.take(
                unmerged + offset, axis=0
            )
            candidates = unmerged[
                matches.view(np.uint8).sum(axis=1, dtype=np.uint8) >= min_matches
            ]
            _union_clusters(cluster_ids, candidates, candidates + offset)
        min_doc_ids = doc_ids.copy()
        np.minimum.at(min_doc_ids, cluster_ids, doc_ids)
        clustered = pa.record_batch(
            {"anchor": min_doc_ids[cluster_ids], "doc_id": doc_ids}
        )
        return clustered.filter(np.bincount(cluster_ids)[cluster_ids] > 1)


def find_candidate_groups(
    sets_df: DataFrame, search: ChosenPath, scratch: ScratchDirectory
) -> DataFrame:
    """Return groups of potentially similar sets as distinct (``anchor``, ``doc_id``) rows.

    ``sets_df`` has one row per ``doc_id``, with its ``signature`` and first-level ``nodes``. Every
    pair found by the trees shares a group. Emitting groups instead of pairs keeps the output size
    linear, and keying them by minimum member id merges groups found by multiple trees.
    """
    signatures_df = sets_df.select("doc_id", "signature")
    members_df = sets_df.select(explode("nodes").alias("node"), "doc_id")
    is_large = col("size") > search.leaf_size
    is_sampled = (
        xxhash64("node", "doc_id") % ceil(col("size") / _DENSITY_SAMPLE_SIZE) == 0
    )
    leaf_dfs, dense_group_dfs = [], []
    while True:
        node_stats_df = members_df.groupBy("node").agg(
            count(lit(1)).alias("size"),
            F.min("doc_id").alias("anchor"),
            F.max("doc_id").alias("last"),
        )
        multi_doc_nodes_df = node_stats_df.filter(col("anchor") < col("last")).drop(
            "last"
        )
        assignments_df = join_lookup(
            members_df, multi_doc_nodes_df, "node", "inner"
        ).join(signatures_df, "doc_id")
        level = scratch.stage(assignments_df, large=count_if(is_large))
        leaf_dfs.append(
            level.rows.filter(~is_large).select("node", "doc_id", "signature")
        )
        if not level.metrics["large"]:
            break
        large_df = level.rows.filter(is_large)
        dense_df = map_group_batches(
            large_df.filter(is_sampled), "node", search.dense_nodes, "node bigint"
        )
        dense_df = scratch.stage(dense_df).rows
        dense_group_dfs.append(
            large_df.join(dense_df, "node", "left_semi").select("anchor", "doc_id")
        )
        members_df = large_df.join(dense_df, "node", "left_anti").mapInArrow(
            lambda batches: map(search.next_nodes, batches),
            "node bigint, doc_id bigint",
        )
        members_df = scratch.stage(members_df).rows
    clusters_df = map_group_batches(
        union_by_name(leaf_dfs), "node", search.compare, "anchor bigint, doc_id bigint"
    )
    return union_by_name([clusters_df, *dense_group_dfs]).distinct()


def compute_signatures(tokens: np.ndarray) -> np.ndarray:
    """Hash each token to one byte. Distinct tokens collide with probability 1/256."""
    return mix_bits(tokens).astype(np.uint8)


def _read_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return get_bytes_and_offsets(batch["signature"])[0].reshape(-1, SIGNATURE_LENGTH)


def _union_clusters(
    cluster_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Merge the clusters of each row pair in place. A cluster's id is its lowest row index."""
    while (cluster_ids[left] != cluster_ids[right]).any():
        roots = np.sort([cluster_ids[left], cluster_ids[right]], axis=0)
        np.minimum.at(cluster_ids, roots[1], roots[0])
        while (cluster_ids != cluster_ids[cluster_ids]).any():
            cluster_ids[:] = cluster_ids[cluster_ids]
