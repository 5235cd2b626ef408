"""A quality classifier that labels each line of a document as good or bad.

A conditional random field (CRF) classifies each line from its own features and its neighbours'
features and labels, so short lines rely mostly on context. A document's score is the expected
fraction of its characters that are in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from tableferry.llm.batches import (
    select_id_and_text,
    map_text_batches,
    slice_by_text_size,
)
from tableferry.llm.crf import LinearChainCRF
from tableferry.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    add_context_features,
)
from tableferry.llm.ragged import (
    to_binary_column,
    lengths_to_offsets,
    to_list_column,
    expand_indices,
    segment_sums,
)

# Maximum lines per training chain. Scoring treats the whole document as a single chain.
MAX_CHAIN_LINES = 64


@dataclass(frozen=True)
class QualityClassifier:
    """A line-level CRF with a fallback score for blank texts."""

    field: LinearChainCRF
    blank_score: float

    def score(self, text: Column) -> Column:
        """Score each text's quality from 0 to 1. Null or blank text gets ``blank_score``.

        Texts are never truncated, and the score depends only on the text: identical texts get
        identical scores regardless of their ids or other columns.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._scores(texts[chunk]) for chunk in slice_by_text_size(texts)]
                )
            )

        return arrow_udf(score_batch, "double")(text.cast("string"))

    def line_scores(self, text: Column) -> Column:
        """Return the probability that each non-blank line is good."""

        def score_batch(texts: pa.Array) -> pa.Array:
            results = (
                self._marginals(texts[chunk]) for chunk in slice_by_text_size(texts)
            )
            return pa.concat_arrays(
                [to_list_column(probs, lines.bounds) for lines, probs in results]
            )

        return arrow_udf(score_batch, "array<double>")(text.cast("string"))

    def _marginals(self, texts: pa.Array) -> tuple[LineFeatures, np.ndarray]:
        lines = LineFeatures.of(texts)
        features = add_context_features(lines.features, lines.bounds)
        return lines, self.field.marginals(features, lines.bounds)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        lines, probs = self._marginals(texts)
        total_chars = segment_sums(lines.lengths, lines.bounds)
        good_fraction = segment_sums(probs * lines.lengths, lines.bounds) / np.maximum(
            total_chars, 1
        )
        return np.where(
            total_chars > 0, np.minimum(good_fraction, 1.0), self.blank_score
        )


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    sample_size: int = 5_000,
    penalty: float = 10.0,
    seed: int = 0,
) -> QualityClassifier:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels_df``.

    Lines inherit their document's label. Up to ``sample_size`` labelled documents are sampled by
    hash, and up to ``sample_size`` of their chains are collected to the driver for fitting. Each
    chain is at most 4 KB, regardless of the corpus.

    Null ids, other label values and ids with conflicting labels are skipped; duplicate documents
    are not deduplicated. The blank score is the fraction of labelled blank texts that are good,
    smoothed with one bad example. With no training data, such as an empty table, all non-blank
    texts score 0.5.
    """
    texts_df = select_id_and_text(docs_df)
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(avg("quality").alias("good"))
        .filter(col("good").isin(0, 1))
        .join(texts_df, "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(sample_size)
    )
    schema = "doc_id bigint, chain bigint, good double, features binary"
    chains = (
        map_text_batches(
            texts_df.join(broadcast(sampled_labels_df), "doc_id"),
            _build_training_chains,
            schema,
        )
        .orderBy("chain", sample_key, "features")
        .limit(sample_size)
        .collect()
    )
    flat_features = np.frombuffer(
        b"".join(chain.features for chain in chains), np.float32
    )
    lengths = np.array(
        [len(chain.features) // (4 * FEATURE_COUNT) for chain in chains], int
    )
    chain_labels = np.array([chain.good for chain in chains])
    offsets = lengths_to_offsets(lengths)
    features = add_context_features(
        flat_features.reshape(-1, FEATURE_COUNT).astype(float), offsets
    )
    crf = LinearChainCRF.fit(
        features, offsets, np.repeat(chain_labels, lengths), penalty
    )
    blank_labels = chain_labels[lengths == 0]
    return QualityClassifier(crf, float(blank_labels.sum() / (len(blank_labels) + 1)))


def _build_training_chains(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Extract features from labelled texts, one row per chain. Blank texts yield one empty chain."""
    lines = LineFeatures.of(batch["text"])
    line_counts = np.diff(lines.bounds)
    row_idx, chain_idx = expand_indices(
        np.maximum(-(-line_counts // MAX_CHAIN_LINES), 1)
    )
    lengths = np.minimum(
        line_counts[row_idx] - chain_idx * MAX_CHAIN_LINES, MAX_CHAIN_LINES
    )
    features = lines.features.astype(np.float32).ravel()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "chain": chain_idx,
            "good": batch["good"].take(row_idx),
            "features": to_binary_column(
                features, lengths_to_offsets(lengths) * FEATURE_COUNT
            ),
        }
    )
