"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text in one pass. Documents with identical shingle sets are linked immediately and
   only one representative is searched, so a text with a billion copies costs the search one row.
2. Generate candidate groups with chosen-path trees over MinHash tokens (:mod:`.chosen_path`).
3. Shuffle the candidate texts into bounded-size tiles and compare their full shingle sets. Each
   tile emits one edge per member instead of all pairs.
4. Compute the clusters as the connected components of those edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tableferry.errors import InvalidArgument
from tableferry.llm.batches import (
    select_id_and_text,
    map_group_batches,
    map_text_batches,
    build_join_tiles,
)
from tableferry.llm.chosen_path import (
    SIGNATURE_LENGTH,
    ChosenPath,
    find_candidate_groups,
    compute_signatures,
)
from tableferry.llm.ragged import (
    matrix_to_binary_column,
    to_list_column,
    find_run_offsets,
)
from tableferry.llm.shingles import ShingleSets
from tableferry.operators.graph import connected_components
from tableferry.operators.keys import join_lookup
from tableferry.scratch import ScratchDirectory, materialize

# Approximate maximum number of documents per block, however short they are.
_BLOCK_DOCUMENTS = 200
# Maximum factor by which the block weight grows for a very large group.
_STRETCH = 8
# Total weight of a group's sampled probes, as a fraction of a block.
_PROBE_FRACTION = 1 / 16

_SKETCH_SCHEMA = """
    doc_id bigint, n_shingles bigint, fingerprint binary, signature binary, nodes array<bigint>
"""


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    *,
    shingle_words: int = 5,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents are linked if the similarity of their shingle sets, after ASCII lowercasing, is
    at least the search threshold. ``component_id`` is the smallest id in a document's connected
    component, and the document with that id is kept. Links are never based on estimated similarity.
    A task compares at most about 16 times ``block_shingles`` shingles at once.

    Texts are never truncated, and a text with fewer than ``shingle_words`` words has one shingle.
    Null or blank texts have no shingles and are never linked. Rows with a null id are not linked
    either: they are kept, with a null component. Rows that share an id count as one document, and
    all of them are returned. Other columns are ignored, and empty input returns no rows.
    """
    if min(shingle_words, block_shingles) < 1:
        raise InvalidArgument("a shingle needs a word, and a block a shingle")
    texts = select_id_and_text(docs)
    shingler = _Shingler(search, shingle_words)
    with ScratchDirectory(docs.sparkSession) as scratch:
        sketches = scratch.stage(
            map_text_batches(texts, shingler.sketch, _SKETCH_SCHEMA)
        ).rows
        unique_sketches, duplicate_edges = _deduplicate_sketches(sketches, scratch)
        weight = greatest("n_shingles", lit(block_shingles // _BLOCK_DOCUMENTS))
        weights = unique_sketches.select("doc_id", weight.alias("weight"))
        members = find_candidate_groups(unique_sketches, search, scratch).join(
            weights, "doc_id"
        )
        members = members.withColumnsRenamed({"anchor": "group", "doc_id": "id"})
        members = scratch.stage(members).rows
        # This is the second and final scan of the corpus.
        candidate_texts = texts.join(
            members, col("doc_id") == col("id"), "left_semi"
        ).distinct()
        verifier = _CandidateVerifier(
            scratch.stage(candidate_texts).rows, shingler, block_shingles, scratch
        )
        components = verifier.components(members, duplicate_edges)
        return materialize(
            sketches.join(
                components.toDF("doc_id", "component"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
                col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    counts = cluster_near_duplicates(docs, search).groupBy("doc_id", "kept").count()
    is_repeated = col("kept") & (col("count") > 1)
    duplicate_ids = ScratchDirectory(docs.sparkSession).stage(
        counts.filter(is_repeated | ~col("kept")), repeated=count_if(is_repeated)
    )
    join_condition = docs["doc_id"] == duplicate_ids.rows["doc_id"]
    unique_docs = docs.join(duplicate_ids.rows, join_condition, "left_anti")
    if not duplicate_ids.metrics["repeated"]:
        return unique_docs
    repeated_docs = docs.join(
        duplicate_ids.rows.filter(is_repeated), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _deduplicate_sketches(
    sketches: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct non-empty shingle set, and edges to it from its duplicates."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "signature", "nodes")
    )
    representatives = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count(lit(1)).alias("copies"), *sketch_aggs
    )
    unique_sketches = scratch.stage(representatives).rows
    duplicated = unique_sketches.filter(col("copies") > 1).select(
        "fingerprint", col("doc_id").alias("first")
    )
    return unique_sketches, join_lookup(
        valid_sketches, duplicated, "fingerprint", "inner"
    ).select("doc_id", "first")


@dataclass(frozen=True)
class _Shingler:
    """Sketches and compares batches of texts on the executors."""

    search: ChosenPath
    width: int

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets.of(batch["text"], self.width)
        tokens = shingle_sets.min_hashes(SIGNATURE_LENGTH, self.search.seed)
        nodes = self.search.first_nodes(tokens)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "fingerprint": matrix_to_binary_column(shingle_sets.fingerprints()),
                "signature": matrix_to_binary_column(compute_signatures(tokens)),
                "nodes": to_list_column(
                    nodes.ravel(), np.arange(len(nodes) + 1) * nodes.shape[1]
                ),
            }
        )

    def link(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Link each document to the smallest id in its cluster within the same ``tile``."""
        batch = batch.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
        threshold = Fraction(self.search.threshold).limit_denominator(10**6)
        shingle_sets = ShingleSets.of(batch["text"], self.width)
        roots = np.arange(len(batch))
        for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
            roots[start:end] = start + shingle_sets[start:end].classes(threshold)
        ids = batch["doc_id"].to_numpy()
        return pa.record_batch({"doc_id": ids, "first": ids[roots]}).filter(
            ids != ids[roots]
        )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies which members of each candidate group are connected, for groups of any size.

    A group that fits in one block is verified in a single tile. In a larger group, every block is
    first compared with the same small sample of probes, which merges most of the group into one
    component at linear cost. Only the members outside that component are then compared with every
    block, so no edge that affects connectivity is missed.
    """

    texts: DataFrame
    shingler: _Shingler
    block: int
    scratch: ScratchDirectory

    def components(self, members: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Return the connected components of ``known_edges`` and the edges within each ``group``."""
        large_groups = self.scratch.stage(
            members.groupBy("group")
            .agg(F.sum("weight").alias("total"))
            .filter(col("total") > self.block)
        )
        large_group_members = join_lookup(members, large_groups.rows, "group", "inner")
        sample_modulus = ceil(col("total") / (self.block * _PROBE_FRACTION))
        sampled = large_group_members.filter(
            xxhash64("group", "id") % sample_modulus == 0
        ).drop("total")
        probes = members.filter(col("id") == col("group")).unionByName(sampled)
        components = connected_components(
            known_edges.union(self._links(probes, members))
        )
        if not large_groups.count:
            return components
        is_unmerged = col("component") != col("group")
        regrouped = self.scratch.stage(
            _regroup_by_component(large_group_members, components),
            left=count_if(is_unmerged),
        )
        if not regrouped.metrics["left"]:
            return components
        edges = self._links(regrouped.rows.filter(is_unmerged), regrouped.rows)
        return connected_components(components.union(edges))

    def _links(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        tiles = build_join_tiles(probes, members, self.block, _STRETCH)
        tiled_texts = self.texts.join(
            tiles.selectExpr("tile", "id AS doc_id").distinct(), "doc_id"
        )
        return map_group_batches(
            tiled_texts, "tile", self.shingler.link, "doc_id bigint, first bigint"
        )


def _regroup_by_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's ``component`` and relabel each group with its largest component.

    This merges groups when several trees find the same duplicates under different anchors.
    """
    labelled = members.join(
        components.toDF("id", "component"), "id", "left"
    ).withColumn("component", coalesce("component", "id"))
    largest_components = (
        labelled.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    regrouped = join_lookup(labelled, largest_components, "group").withColumn(
        "group", col("largest")
    )
    return regrouped.select("group", "id", "weight", "component").distinct()
