"""Pack tokenised documents into fixed-capacity sequences with sum-of-squares bin packing.

A document is split only if it is longer than a sequence. The algorithm is from Csirik et al., "On
the Sum-of-Squares Algorithm for Bin Packing" (2006): it keeps the gaps (remaining capacities) of
the open sequences as varied as possible, so that a later chunk is likely to fill one exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tableferry.errors import InvalidArgument
from tableferry.llm.batches import select_id_and_text, map_text_batches
from tableferry.llm.ragged import to_binary_column, lengths_to_offsets, expand_indices
from tableferry.llm.tokens import Encoder
from tableferry.scratch import ScratchDirectory


class SumOfSquaresPacker:
    """Online bin packer that places each chunk to minimise the sum of N(g)^2 over all gaps g.

    N(g) is the number of open sequences with g tokens free. Ties go to the tightest fit.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int32)
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk of ``length`` tokens and return its 0-based sequence index and offset."""
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence = self._opened
            self._opened += 1
        else:
            sequence = self._with_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the lowest-cost gap of at least ``length``. Full capacity means a new sequence."""
        gap_counts = self._counts[length:]
        cost_delta = 2 * self._counts[: len(gap_counts) + 1] + 1
        cost_delta[0] = 0
        cost_delta[:-1] += np.where(gap_counts, 1 - 2 * gap_counts, 2**30)
        return length + int(cost_delta.argmin())


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one chunk containing
    only ``eos_id``, and long texts are never truncated. Each row is chunked independently, whether
    its id is null, duplicated or unique. Other columns are ignored, and empty input returns no
    rows. Executors do not need access to ``tokenizer_file``.
    """
    if capacity < 1:
        raise InvalidArgument(f"a sequence needs room for a token, not {capacity}")
    # The definition grows with the vocabulary. A broadcast value persists across tasks in each
    # Python worker, so the encoder stored in it and its word cache are reused too.
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = tokenizer_bc.value.setdefault(
            "encoder", Encoder(tokenizer_bc.value["definition"])
        )
        ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        row_idx, chunk_idx = expand_indices(-(-doc_lengths // capacity))
        chunk_lengths = np.minimum(
            doc_lengths[row_idx] - chunk_idx * capacity, capacity
        )
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": chunk_lengths,
                "ids": to_binary_column(
                    ids_with_eos, lengths_to_offsets(chunk_lengths)
                ),
            }
        )

    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(texts, chunk_batch, schema)


def pack(chunks: DataFrame, capacity: int, pool_size: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    Chunks are hash-partitioned into pools of about ``pool_size``, regardless of input size. Each
    pool is streamed through its task and packed independently, longest chunks first. The result
    does not depend on the input partitioning. Sequence ids are unique but not consecutive.

    Chunks of equal length are ordered by id. Other columns are preserved, but any existing
    ``sequence_id`` and ``offset`` are replaced. Duplicate rows are placed separately, chunks with
    a null or zero length get a null placement, and empty input returns no rows. Raises
    ``InvalidArgument`` if a chunk is longer than ``capacity``.
    """
    length = zeroifnull("length")
    staged = ScratchDirectory(chunks.sparkSession).stage(
        chunks.drop("sequence_id", "offset"), longest=F.max(length)
    )
    if (staged.metrics["longest"] or 0) > capacity:
        raise InvalidArgument(f"a piece has more than {capacity} tokens")
    num_pools = max(math.ceil(staged.count / pool_size), 1)
    # A task packs its pools sequentially, so a large corpus needs no shuffle partition per pool.
    num_partitions = min(
        num_pools, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            placements = np.empty((len(batch), 2), np.int64)
            pool_ids = batch["pool"].to_numpy()
            for row_idx, (pool, length) in enumerate(
                zip(pool_ids, batch["length"].to_pylist())
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = SumOfSquaresPacker(capacity)
                placements[row_idx] = packer.place(length)
            ids = placements[:, 0] * num_pools + pool_ids
            offsets = placements[:, 1]
            yield pa.record_batch(
                {"piece": batch["piece"], "sequence_id": ids, "offset": offsets}
            )

    pool = pmod(xxhash64("doc_id", "piece", "length"), lit(num_pools))
    schema = StructType().add("piece", staged.rows.schema.toNullable())
    return (
        staged.rows.filter(length > 0)
        .select(pool.alias("pool"), "length", struct("*").alias("piece"))
        .repartition(num_partitions, "pool")
        .sortWithinPartitions("pool", desc("length"), "piece.doc_id", "piece.piece")
        .mapInArrow(
            pack_partition, schema.add("sequence_id", "long").add("offset", "long")
        )
        .select("piece.*", "sequence_id", "offset")
        .unionByName(
            staged.rows.filter("length IS NULL OR length <= 0"),
            allowMissingColumns=True,
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
