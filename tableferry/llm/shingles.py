"""Shingle sets for a batch of texts: fingerprints, MinHash signatures and exact Jaccard clustering."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.batches import slice_by_text_size
from tableferry.llm.ragged import lengths_to_offsets, expand_indices, segment_sums
from tableferry.llm.words import WordSpans, mix_bits, rabin_karp


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build shingles of ``shingle_size`` consecutive words from ASCII-lowercased texts.

        A text with fewer words produces a single shingle, and a text with no words produces none.
        """
        hashes, sizes = zip(
            *(
                _hash_shingles(texts[chunk], shingle_size)
                for chunk in slice_by_text_size(texts)
            )
        )
        return cls(np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, texts: slice) -> ShingleSets:
        offsets = self.bounds[texts.start : texts.stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def fingerprints(self) -> np.ndarray:
        """Return a pair of hashes per set, used to detect identical sets."""
        return np.column_stack(
            [segment_sums(h, self.bounds) for h in (self.hashes, mix_bits(self.hashes))]
        )

    def min_hashes(self, num_perm: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature of ``num_perm`` 32-bit values, all 0 for an empty set."""
        multipliers = (
            np.random.default_rng(seed).integers(2**32, size=num_perm, dtype=np.uint32)
            | 1
        )
        hashes = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        signatures = np.zeros((len(self.sizes), num_perm), np.uint32)
        for i, multiplier in enumerate(multipliers):
            signatures[non_empty, i] = np.minimum.reduceat(
                hashes * multiplier, self.bounds[non_empty]
            )
        return signatures

    def classes(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest set index in its connected component.

        Two sets share an edge if their Jaccard similarity is at least ``threshold``. Each iteration
        compares one set with all others, until every set is either visited or in the largest
        component. Every edge then has a visited endpoint or lies inside that component, so many
        near-duplicates of one text need only a few iterations. Comparisons use only the shingles
        on which a set deviates from the majority, since only those can distinguish two sets.
        """
        sizes = self.sizes
        labels = np.arange(len(self.sizes))
        numer, denom = threshold.as_integer_ratio()
        set_ids, shingle_ids = self._deviations()
        deviation_counts = np.bincount(set_ids, minlength=len(sizes))
        shingle_freqs = np.bincount(shingle_ids)
        shingles_by_set = shingle_ids[np.argsort(set_ids, kind="stable")]
        set_offsets = lengths_to_offsets(deviation_counts)
        sets_by_shingle = set_ids[np.argsort(shingle_ids)]
        shingle_offsets = lengths_to_offsets(shingle_freqs)
        unvisited = sizes > 0
        while len(
            pending := np.flatnonzero(
                unvisited & (labels != np.bincount(labels).argmax())
            )
        ):
            current = pending[0]
            current_shingles = shingles_by_set[
                set_offsets[current] : set_offsets[current + 1]
            ]
            shingle_idx, positions = expand_indices(shingle_freqs[current_shingles])
            matching_sets = sets_by_shingle[
                shingle_offsets[current_shingles][shingle_idx] + positions
            ]
            sym_diff_sizes = (
                deviation_counts
                + deviation_counts[current]
                - 2 * np.bincount(matching_sets, minlength=len(sizes))
            )
            neighbor_labels = labels[
                sym_diff_sizes * (denom + numer)
                <= (sizes + sizes[current]) * (denom - numer)
            ]
            if len(neighbor_labels) > 1:
                labels[np.isin(labels, neighbor_labels)] = neighbor_labels.min()
            unvisited[current] = False
        return labels

    def _deviations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return set and shingle ids where a set has a minority shingle or lacks a majority one."""
        shingle_ids, _ = pd.factorize(self.hashes)
        set_ids = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        is_majority = 2 * np.bincount(shingle_ids) > len(self.sizes)
        majority_ids = np.flatnonzero(is_majority)
        in_majority = is_majority[shingle_ids]
        is_missing = np.ones((len(self.sizes), len(majority_ids)), bool)
        is_missing[
            set_ids[in_majority],
            (np.cumsum(is_majority, dtype=np.int32) - 1)[shingle_ids][in_majority],
        ] = False
        incomplete_set_ids, missing_idx = np.nonzero(is_missing)
        return np.append(set_ids[~in_majority], incomplete_set_ids), np.append(
            shingle_ids[~in_majority], majority_ids[missing_idx]
        )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their count per text."""
    words = WordSpans.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx, positions = expand_indices(counts)
    starts = words.bounds[text_idx] + positions
    hashes = mix_bits(rabin_karp(words.hashes(), starts, starts + widths[text_idx]))
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first], segment_sums(is_first, offsets, np.int64)
