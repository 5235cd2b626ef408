"""Vectorized word splitting and hashing of words and word windows for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tableferry.llm.ragged import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_indices,
    segment_sums,
)

# The increment and the two multipliers of the SplitMix64 generator. All are odd.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, FIRST_MIXER), (27, SECOND_MIXER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2^64, of each ``values[start:end]``. ``base`` must be odd.

    Each hash is the difference of two prefix sums, divided by the power of the base at its start.
    Like a rolling hash, this takes constant time per span, but it can be vectorized.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * compute_powers(base), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 2**64)
    )[starts]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as UTF-8 byte ranges. A null text has no words.

    Attributes:
        data: the concatenated bytes of all texts.
        text_bounds: per-text offsets into ``data``.
        starts, ends: each word's byte range in ``data``.
        bounds: per-text offsets into ``starts`` and ``ends``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_word_byte = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_indices(chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        remaining_bytes = lengths[word_idx] - 8 * chunk_idx
        chunks = (
            uint64_view[self.starts[word_idx] + 8 * chunk_idx]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        chunks += remaining_bytes.astype(np.uint64) * np.uint64(GOLDEN)
        return segment_sums(mix_bits(chunks), lengths_to_offsets(chunk_counts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window within a text."""
        text_idx, positions = expand_indices(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.bounds[text_idx] + positions
