"""A random projection forest over unit vectors, searched with a shared priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tableferry.llm.ragged import lengths_to_offsets

# Number of sample vectors used as queries to calibrate the probe count.
_TRIAL_QUERIES = 300


@dataclass(frozen=True)
class ProjectionForest:
    """Trees whose internal nodes are hyperplanes. Stores only the splits, not the vectors.

    Attributes:
        roots: root node of each tree. Here and in ``children``, a negative value n encodes leaf
            ``~n``; leaf ids are unique across the forest.
        normals, offsets: hyperplane of each internal node.
        children: lower and upper child of each internal node.
        leaf_sizes: number of sample vectors in each leaf.
    """

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: list[tuple[int, int]]
    leaf_sizes: list[int]

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> ProjectionForest:
        """Split the sample recursively until each node fits ``leaf_size`` or has only duplicates.

        Each hyperplane passes through the node's centroid. Its normal is a random combination of
        the centred vectors, which favours high-variance directions.
        """
        rng = np.random.default_rng(seed)
        normals = []
        offsets = []
        children = []
        leaf_sizes = []

        def build_subtree(points: np.ndarray) -> int:
            if len(points) <= leaf_size or np.ptp(points, axis=0).max() < 1e-6:
                leaf_sizes.append(len(points))
                return ~(len(leaf_sizes) - 1)
            centroid = points.mean(axis=0)
            normal = rng.standard_normal(len(points)) @ (points - centroid)
            normal /= np.linalg.norm(normal)
            is_above = points @ normal > centroid @ normal
            children.append(
                (build_subtree(points[~is_above]), build_subtree(points[is_above]))
            )
            normals.append(normal)
            offsets.append(centroid @ normal)
            return len(children) - 1

        roots = [build_subtree(sample) for _ in range(trees)]
        normal_matrix = np.reshape(normals, (len(normals), sample.shape[1]))
        return cls(roots, normal_matrix, np.array(offsets), children, leaf_sizes)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector, with one column per tree."""
        children = np.reshape(self.children, (-1, 2))
        nodes = np.tile(self.roots, (len(vectors), 1))
        for tree_nodes in nodes.T:
            while len(rows := np.flatnonzero(tree_nodes >= 0)):
                projections = np.einsum(
                    "ij,ij->i", vectors[rows], self.normals[tree_nodes[rows]]
                )
                tree_nodes[rows] = children[
                    tree_nodes[rows],
                    (projections > self.offsets[tree_nodes[rows]]).astype(int),
                ]
        return ~nodes

    def regions(self, n_regions: int) -> np.ndarray:
        """Assign the first tree's leaves to ``n_regions`` contiguous ranges of roughly equal size.

        Leaves are numbered depth-first, so each range consists of a few complete subtrees.
        """
        leaf_offsets = lengths_to_offsets(self.leaf_sizes)
        sample_size = max(leaf_offsets[-1] // len(self.roots), 1)
        return leaf_offsets[leaf_offsets < sample_size] * n_regions // sample_size

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        The trees share one priority queue. A branch's priority is the sum of squared distances from
        the query to the hyperplanes separating it from that branch, so the smallest margins in any
        tree are explored first.
        """
        margins = (self.normals @ query - self.offsets).tolist()
        queue = sorted((0.0, root) for root in self.roots)
        while queue:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin, (lower, upper) = margins[node], self.children[node]
                node, far_child = (upper, lower) if margin > 0 else (lower, upper)
                heapq.heappush(queue, (distance + margin * margin, far_child))
            yield ~node

    def visits(self, query: np.ndarray, probes: int, k: int) -> list[int]:
        """Return the top ``probes`` leaves, adding more until they total over k vectors per tree."""
        leaves, n_candidates = [], 0
        for leaf in self.search(query):
            leaves.append(leaf)
            n_candidates += self.leaf_sizes[leaf]
            if len(leaves) >= probes and n_candidates > k * len(self.roots):
                break
        return leaves

    def probes_for(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate the number of leaves to probe to reach the target recall@k.

        Recall is measured against brute-force search within the sample. The estimate is
        conservative, because neighbours in the full dataset are closer and easier to find.
        """
        sample_leaves = self.leaves_of(sample)
        probe_counts = [1]
        for query_idx, query in enumerate(sample[:_TRIAL_QUERIES]):
            nearest = np.argpartition(-(sample @ query), min(k, len(sample) - 1))[
                : k + 1
            ]
            leaf_ranks = np.argsort(list(self.search(query))) + 1
            probe_counts.extend(
                leaf_ranks[sample_leaves[nearest[nearest != query_idx]]].min(axis=1)
            )
        return max(
            int(np.quantile(probe_counts, recall, method="higher")), len(self.roots)
        )
