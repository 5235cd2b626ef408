"""Shuffle large numbers of small records into numbered buckets without a Spark row per record.

A task serialises each batch of records into one block per destination. With the bucket count that
a large corpus needs, this would degrade to one block per record. Instead, a task writes to a
bounded number of bucket ranges, and later stages split each range further: every extra shuffle
multiplies the number of reachable buckets by the fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.ragged import (
    to_binary_column,
    get_bytes_and_offsets,
    find_run_offsets,
)
from tableferry.llm.words import mix_bits

# ``bucket`` is the start of a bucket range, and ``onward`` holds each record's offset from it.
SHUFFLE_BLOCK_SCHEMA = "bucket bigint, kind tinyint, records binary, onward binary"


@dataclass(frozen=True)
class RecordShuffler:
    """Hash-partitions records of dtype ``record`` into ``buckets`` buckets.

    A batch of records becomes at most ``fan_out`` blocks. Each is tagged with a ``kind``, a small
    integer whose meaning is defined by the caller.
    """

    record: np.dtype
    buckets: int
    fan_out: int

    def pack(self, records: np.ndarray, keys: np.ndarray, kind: int) -> pa.RecordBatch:
        """Serialise records into blocks, routing equal integer ``keys`` to the same bucket."""
        return self._parcels(
            records, mix_bits(keys) % np.uint64(self.buckets), kind, self._spans[0]
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and split packed blocks until each holds records for a single ``bucket``.

        Each stage processes one batch at a time, so a skewed range can be split across many tasks.
        """
        for span, next_span in pairwise(self._spans):
            split_fn = partial(self._relay, span=span, narrower=next_span)
            rebalanced = blocks.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            blocks = rebalanced.mapInArrow(partial(map, split_fn), SHUFFLE_BLOCK_SCHEMA)
        return blocks

    def unpack(self, blocks: pa.RecordBatch, kind: int) -> np.ndarray:
        """Deserialise the records from blocks of the given ``kind``."""
        payloads = blocks["records"].filter(blocks["kind"].to_numpy() == kind)
        buffers = [np.frombuffer(payload.as_buffer(), np.uint8) for payload in payloads]
        record_bytes = [
            buffer.reshape(self.record.itemsize, -1).T.ravel() for buffer in buffers
        ]
        return np.concatenate([np.empty(0, np.uint8), *record_bytes]).view(self.record)

    @property
    def _spans(self) -> list[int]:
        """The number of buckets per block at each shuffle stage, ending with 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _relay(
        self, blocks: pa.RecordBatch, span: int, narrower: int
    ) -> pa.RecordBatch:
        kinds = blocks["kind"].to_numpy()

        def split_blocks(kind: int) -> pa.RecordBatch:
            selected = blocks.filter(kinds == kind)
            offset_dtype = np.min_scalar_type(span)
            bucket_offsets, block_offsets = get_bytes_and_offsets(selected["onward"])
            base_buckets = np.repeat(
                selected["bucket"].to_numpy(),
                np.diff(block_offsets) // offset_dtype.itemsize,
            )
            bucket_ids = base_buckets.astype(np.uint64) + bucket_offsets.view(
                offset_dtype
            )
            return self._parcels(
                self.unpack(selected, kind), bucket_ids, kind, narrower
            )

        return pa.concat_batches(list(map(split_blocks, np.unique(kinds))))

    def _parcels(
        self, records: np.ndarray, bucket_ids: np.ndarray, kind: int, span: int
    ) -> pa.RecordBatch:
        """Build one block for each non-empty range of ``span`` buckets.

        Blocks are byte-transposed: the first byte of every record, then the second, and so on. The
        high bytes of similar numbers then form long runs, which compress well in the shuffle.
        """
        bucket_ids = bucket_ids.astype(np.min_scalar_type(self.buckets))
        order = np.argsort(bucket_ids // span, kind="stable")
        range_ids, bucket_offsets = np.divmod(bucket_ids[order], span)
        block_offsets = find_run_offsets(range_ids)
        record_bytes = records[order].view(np.uint8).reshape(-1, self.record.itemsize)
        payloads = (
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise(block_offsets)
        )
        offset_column = to_binary_column(
            bucket_offsets.astype(np.min_scalar_type(span)), block_offsets
        )
        return pa.record_batch(
            {
                "bucket": range_ids[block_offsets[:-1]].astype(np.int64) * span,
                "kind": np.full(len(offset_column), kind, np.int8),
                "records": pa.array(payloads, pa.binary()),
                "onward": (
                    offset_column
                    if span > 1
                    else pa.nulls(len(offset_column), pa.binary())
                ),
            }
        )
