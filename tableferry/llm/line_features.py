"""Line-level feature extraction for text batches. No feature is tied to a word or language."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tableferry.llm.ragged import expand_indices, segment_sums
from tableferry.llm.words import WordSpans, mix_bits, rabin_karp

# Each character class yields one feature: its fraction of the line.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
# Smoothing terms added to ratio denominators, since ratios are noisy on short lines.
_EXTRA_WORDS, _EXTRA_BYTES = 2, 12

FEATURE_COUNT = len(_CHAR_CLASSES) + 9


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts.

    Attributes:
        features: one row of ``FEATURE_COUNT`` values per line.
        lengths: number of characters in each line's words.
        bounds: line offsets delimiting each text.
    """

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        words = WordSpans.of(texts)
        data = words.data
        line_starts = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        word_offsets = np.union1d(words.bounds, line_starts)
        byte_offsets = np.append(words.starts, len(data))[word_offsets]
        line_offsets = np.searchsorted(word_offsets, words.bounds)
        n_words = np.diff(word_offsets)
        n_bytes = segment_sums(words.ends - words.starts, word_offsets)

        def word_ratio(mask: np.ndarray) -> np.ndarray:
            return segment_sums(mask, word_offsets, np.int32) / (n_words + _EXTRA_WORDS)

        def byte_ratio(mask: np.ndarray) -> np.ndarray:
            return segment_sums(mask, byte_offsets, np.int32) / (n_bytes + _EXTRA_BYTES)

        char_classes = _build_char_class_table(*_CHAR_CLASSES)[data]
        word_hashes = words.hashes()
        word_keys = word_hashes + np.repeat(mix_bits(np.arange(len(n_words))), n_words)
        line_keys = rabin_karp(word_hashes, word_offsets[:-1], word_offsets[1:])
        line_keys += mix_bits(expand_indices(np.diff(line_offsets))[0])
        _, inverse_idx, line_counts = np.unique(
            line_keys, return_inverse=True, return_counts=True
        )
        features = [
            np.ones(len(n_words)),
            np.log(n_words) - 3,
            np.log((n_bytes + _EXTRA_BYTES) / (n_words + _EXTRA_WORDS) / 6),
            *(
                byte_ratio(char_classes == class_idx + 1)
                for class_idx in range(len(_CHAR_CLASSES))
            ),
            word_ratio(_build_char_class_table(string.punctuation)[data[words.starts]]),
            word_ratio(pd.Index(word_keys).duplicated()),
            word_ratio(np.diff(word_keys, prepend=np.uint64(0)) == 0),
            np.log(line_counts[inverse_idx]),
            _build_char_class_table(string.ascii_lowercase)[data[byte_offsets[:-1]]],
            _build_char_class_table(".!?")[data[words.ends[word_offsets[1:] - 1] - 1]],
        ]
        continuation_bytes = segment_sums(data >> 6 == 0b10, byte_offsets, np.int32)
        return cls(
            np.column_stack(features), n_bytes - continuation_bytes, line_offsets
        )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next line in the same text to each line.

    Missing neighbours are zero-padded, so their bias feature marks the start and end of a text.
    """
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    has_lines = np.diff(offsets) > 0
    prev_features[offsets[:-1][has_lines]] = 0
    next_features[offsets[1:][has_lines] - 1] = 0
    return np.hstack([features, prev_features, next_features])


def _build_char_class_table(*char_classes: str) -> np.ndarray:
    """Build a lookup table from byte value to 1-based character class id, or 0 if unclassified."""
    table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(char_classes, 1):
        table[list(characters.encode())] = class_id
    return table
