"""Cross-document substring deduplication using Rabin-Karp hashes of sliding word windows.

A corpus has nearly as many windows as words, so one Spark row per window would be many times larger
than the corpus. Windows are instead shuffled in packed blocks (:mod:`.parcels`), at about nine
bytes per window:

1. Each task hashes every window in a batch, keeps the earliest document per hash, and partitions
   these candidates into buckets. Even a very common passage is a candidate only once per batch.
2. Each bucket reduces its blocks in the same way. Windows eliminated in either step are duplicates
   to be removed from their documents.
3. The duplicate hashes are joined back to their documents, where the matching windows are located,
   merged into maximal intervals and removed.

The bucket comes from a second, independent hash, and the bucket count scales with the corpus. A
window can therefore collide with only about a million others, which keeps its collision probability
below 1e-13 at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, struct

from tableferry.errors import InvalidArgument
from tableferry.llm.batches import (
    select_id_and_text,
    map_text_batches,
    slice_by_text_size,
)
from tableferry.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from tableferry.llm.ragged import (
    to_binary_column,
    lengths_to_offsets,
    to_list_column,
    find_run_offsets,
    segment_sums,
)
from tableferry.llm.words import FIRST_MIXER, WordSpans, mix_bits, rabin_karp
from tableferry.names import quoted
from tableferry.scratch import materialize

_WINDOW_DTYPE = np.dtype([("hash", "<i8"), ("doc_id", "<i8")])
# Shuffle block types: candidates for the first occurrence, and confirmed duplicates.
_CONTENDING, _LOST = 0, 1
_RESULT_FIELDS = ("text", "n_words", "n_removed", "removed")
_RESULT_TYPE = """
    text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    *,
    bucket_bytes: int = 6 << 20,
    fan_out: int = 8_192,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    A window is ``window_words`` consecutive words of one text, matched exactly except for the
    whitespace between them. Matching runs against the original input, so the first occurrence of a
    passage is kept, as are repeats within one document. ``bucket_bytes`` is the amount of input
    text per bucket, and each shuffle reaches ``fan_out`` times as many buckets as the previous one.

    Returns every row with its other columns, plus:

    - ``text``: the text without the removed passages and their trailing whitespace.
    - ``n_words``, ``n_removed``: the original and removed word counts.
    - ``removed``: the maximal intervals of removed words, as ``start`` and ``end`` (exclusive).

    A null text stays null and has no words. Texts shorter than a window and rows with a null id
    are excluded from matching. Rows that share an id are not deduplicated against each other.
    Long texts are not truncated. Existing columns with these four names are replaced, and empty
    input returns no rows.
    """
    if min(window_words, bucket_bytes) < 1 or fan_out < 2:
        raise InvalidArgument(
            "a window needs a word, a bucket a byte, and a shuffle two ways"
        )

    def remove_passages(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        results = [
            _remove_windows(texts[chunk], duplicate_hashes[chunk], window_words)
            for chunk in slice_by_text_size(texts)
        ]
        return pa.concat_arrays(results)

    duplicates_df = materialize(
        _find_duplicate_windows(
            select_id_and_text(docs), window_words, bucket_bytes, fan_out
        )
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    remove_passages_udf = arrow_udf(remove_passages, _RESULT_TYPE).asNondeterministic()
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _RESULT_FIELDS
    ]
    joined_df = docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left"
    ).select(
        struct(*(docs[quoted(name)] for name in passthrough_cols)).alias("row"),
        remove_passages_udf(docs["text"].cast("string"), duplicates_df["hashes"]).alias(
            "result"
        ),
    )
    return joined_df.select("row.*", "result.*")


def _find_duplicate_windows(
    docs: DataFrame, window_words: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return the sorted ``hashes`` of windows found in an earlier document, per affected ``doc_id``."""
    docs = docs.dropna()
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    num_buckets = math.ceil((total_bytes or 1) / bucket_bytes)
    shuffler = RecordShuffler(
        _WINDOW_DTYPE,
        max(num_buckets, docs.sparkSession.sparkContext.defaultParallelism),
        fan_out,
    )

    def pack_duplicates(duplicates: np.ndarray) -> pa.RecordBatch:
        return shuffler.pack(duplicates, duplicates["doc_id"], _LOST)

    def partition_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans.of(batch["text"])
        text_idx, starts = words.windows(window_words)
        hashes = words.hashes()
        windows = np.empty(len(starts), _WINDOW_DTYPE)
        windows["hash"] = rabin_karp(hashes, starts, starts + window_words).view(
            np.int64
        )
        windows["doc_id"] = batch["doc_id"].to_numpy()[text_idx]
        first_idx, duplicates = _split_first_and_duplicates(windows)
        partition_keys = rabin_karp(
            hashes, starts[first_idx], starts[first_idx] + window_words, FIRST_MIXER
        )
        return pa.concat_batches(
            [
                shuffler.pack(windows[first_idx], partition_keys, _CONTENDING),
                pack_duplicates(duplicates),
            ]
        )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = np.empty(0, _WINDOW_DTYPE)
        for batch in batches:
            windows = np.concatenate([candidates, shuffler.unpack(batch, _CONTENDING)])
            first_idx, duplicates = _split_first_and_duplicates(windows)
            candidates = windows[first_idx]
            yield pack_duplicates(
                np.concatenate([duplicates, shuffler.unpack(batch, _LOST)])
            )

    def group_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _group_by_document(shuffler.unpack(batch, _LOST) for batch in batches)

    window_blocks_df = shuffler.deliver(
        map_text_batches(docs, partition_windows, SHUFFLE_BLOCK_SCHEMA)
    )
    duplicate_blocks_df = shuffler.deliver(
        window_blocks_df.groupBy("bucket").applyInArrow(
            reduce_bucket, SHUFFLE_BLOCK_SCHEMA
        )
    )
    return duplicate_blocks_df.groupBy("bucket").applyInArrow(
        group_duplicates, "doc_id long, hashes array<long>"
    )


def _split_first_and_duplicates(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one window index per hash from its earliest document, and all later documents' windows."""
    codes, unique_hashes = pd.factorize(windows["hash"])
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, windows["doc_id"])
    is_duplicate = windows["doc_id"] > min_doc_ids[codes]
    first_idx = np.empty(len(unique_hashes), np.int64)
    first_idx[codes[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return first_idx, windows[is_duplicate]


def _group_by_document(batches: Iterable[np.ndarray]) -> pa.RecordBatch:
    windows = np.empty(0, _WINDOW_DTYPE)
    for batch in batches:
        windows = np.concatenate([windows, batch])
        windows = windows[np.lexsort((windows["hash"], windows["doc_id"]))]
        windows = windows[find_run_offsets(windows)[:-1]]
    offsets = find_run_offsets(windows["doc_id"])
    hashes = to_list_column(np.ascontiguousarray(windows["hash"]), offsets)
    return pa.record_batch(
        {"doc_id": windows["doc_id"][offsets[:-1]], "hashes": hashes}
    )


def _remove_windows(
    texts: pa.Array, duplicate_hashes: pa.ListArray, window_words: int
) -> pa.StructArray:
    """Remove duplicate windows, returning the remaining text, word counts and removed intervals."""
    words = WordSpans.of(texts)
    text_idx, starts, ends = _find_duplicate_intervals(
        words, duplicate_hashes, window_words
    )
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    text_ends = words.text_bounds[text_idx + 1]
    byte_ranges = np.column_stack(
        [words.starts[starts], np.minimum(next_word_starts, text_ends)]
    )
    segment_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(words.data))
    output_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    interval_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    output_offsets = (
        words.text_bounds - lengths_to_offsets(segment_lengths[1::2])[interval_offsets]
    )
    spans = [starts - words.bounds[text_idx], ends - words.bounds[text_idx]]
    fields = [
        pc.if_else(
            texts.is_valid(),
            to_binary_column(output_bytes, output_offsets).view(pa.string()),
            None,
        ),
        words.counts,
        segment_sums(ends - starts, interval_offsets),
        to_list_column(
            pa.StructArray.from_arrays(spans, ["start", "end"]), interval_offsets
        ),
    ]
    return pa.StructArray.from_arrays(fields, _RESULT_FIELDS)


def _find_duplicate_intervals(
    words: WordSpans, duplicate_hashes: pa.ListArray, window_words: int
) -> tuple[np.ndarray, ...]:
    """Merge duplicate windows into maximal word intervals; return their text indices, starts and ends."""
    text_idx, starts = words.windows(window_words)
    hashes = rabin_karp(words.hashes(), starts, starts + window_words).view(np.int64)
    offsets = np.searchsorted(text_idx, np.arange(len(duplicate_hashes) + 1))
    is_duplicate = np.zeros(len(text_idx), bool)
    for row in np.flatnonzero(duplicate_hashes.is_valid()):
        row_slice = slice(offsets[row], offsets[row + 1])
        targets = duplicate_hashes[row].values.to_numpy()
        is_duplicate[row_slice] = (
            targets.take(np.searchsorted(targets, hashes[row_slice]), mode="clip")
            == hashes[row_slice]
        )
    text_idx = text_idx[is_duplicate]
    starts = starts[is_duplicate]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window_words) | (np.diff(text_idx) != 0)
    return (
        text_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window_words,
    )
