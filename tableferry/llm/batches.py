"""Helpers for passing Spark rows to NumPy code in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tableferry.llm.ragged import lengths_to_offsets, find_run_offsets
from tableferry.scratch import materialize

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

# Word-level processing uses roughly 20 times as much memory as the input text.
SLICE_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_text_size(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``size`` bytes each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(start, end) for start, end in pairwise(find_run_offsets(starts // size))
    ] or [slice(0)]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that operators expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string")).toDF(
        "doc_id", "text"
    )


def map_text_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to batches with about ``SLICE_BYTES`` bytes in their ``text`` column.

    Spark keeps several off-heap copies of each batch, so its 64 MB default only suits short rows.
    If the session has no explicit batch size limit, this sets it to twice ``SLICE_BYTES``.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_size(batch["text"]):
                yield func(batch[row_slice])

    return df.mapInArrow(process_partition, schema)


def map_group_batches(
    df: DataFrame, key: str, func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, this avoids the overhead of one call per group when there are many
    small groups. The caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
            if last_group_start:
                yield func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(func, pending)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def build_join_tiles(
    probes: DataFrame, members: DataFrame, block: int, stretch: int = 1
) -> DataFrame:
    """Split each group's cross join of probes and members into tiles of bounded weight.

    Both inputs have the columns ``group``, ``id`` and a positive ``weight``. Each side of a group
    is hash-partitioned into blocks with a total weight of about ``block``. A tile pairs one block
    from each side, so a skewed group is spread over many tasks. Before a side exceeds ``stretch``
    blocks, its blocks grow up to ``stretch * block`` to reduce row replication. Returns the
    replicated rows of both sides, with ``tile`` and ``is_probe`` replacing ``group`` and
    ``weight``.
    """
    is_probe = col("is_probe")

    def choose_by_side(probe_value: Column | str, member_value: Column | str) -> Column:
        return when(is_probe, probe_value).otherwise(member_value)

    def count_blocks(side_filter: Column) -> Column:
        base_count = F.sum(when(side_filter, col("weight")).otherwise(0)) / block
        return ceil(least(base_count, greatest(base_count / stretch, lit(stretch))))

    combined = probes.withColumn("is_probe", lit(True))
    combined = combined.unionByName(members.withColumn("is_probe", lit(False)))
    grid_shapes = combined.groupBy("group").agg(
        count_blocks(is_probe).alias("height"), count_blocks(~is_probe).alias("width")
    )
    height, width, own_block, other_block = map(
        col, ("height", "width", "own", "other")
    )
    # Materialize so that Spark knows the size and can broadcast a small result to avoid a shuffle.
    grid_shapes = materialize(grid_shapes.filter(height * width > 0))
    replicated = (
        combined.join(grid_shapes, "group")
        .withColumn("own", pmod(xxhash64("id"), choose_by_side(height, width)))
        .withColumn(
            "other", explode(sequence(lit(0), choose_by_side(width, height) - 1))
        )
    )
    tile = xxhash64(
        "group",
        choose_by_side(own_block, other_block),
        choose_by_side(other_block, own_block),
    )
    return replicated.select(
        tile.alias("tile"), *combined.drop("group", "weight").columns
    )
