"""Ragged arrays: variable-length sequences stored as one flat array plus ``offsets``.

Sequence i is ``values[offsets[i]:offsets[i + 1]]``. Arrow uses the same layout for lists and
strings, so tasks can process a whole batch without creating a Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and position within it."""
    sequence_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_idx,
        np.arange(len(sequence_idx)) - lengths_to_offsets(lengths)[sequence_idx],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each sequence, returning 0 for empty ones. The last offset must equal ``len(values)``."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each sequence."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each matrix row."""
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
