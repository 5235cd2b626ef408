"""An interval overlap join that avoids a Cartesian product within each join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    getbit,
    greatest,
    lead,
    least,
    length,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tableferry.scratch import ScratchDirectory, materialize

# Cell width grows by a factor of 2**_GRID_STEP from one grid to the next.
_GRID_STEP = 2
_COARSEST_GRID = 62
# Each sweep-line block spans 2**_BLOCK_STEP cells of the median interval's grid.
_BLOCK_STEP = 6
# Intervals at least 2**_LONG_INTERVAL_STEP blocks long are not replicated to each block.
_LONG_INTERVAL_STEP = 4


def find_overlapping_pairs(
    intervals: DataFrame, key: Sequence[str], *, listed_in: Column, looks_in: Column
) -> DataFrame:
    """Return each pair of rows with the same ``key`` and overlapping intervals exactly once.

    ``intervals`` has a unique ``id`` and integer bounds ``start < end``. Returns the key, and these
    three columns of both rows as the structs ``a`` and ``b``; ``a`` has the smaller id.

    ``listed_in`` and ``looks_in`` are string arrays naming the join buckets (the ``lane`` column)
    that a row is indexed in and probes, respectively. Two rows are compared only if one probes a
    bucket that the other is indexed in. That relation must be symmetric, and each pair must match
    on at most one bucket.

    The time axis is binned into grids of increasing cell width. An interval is indexed in the
    finest grid whose cells are at least its length, where it spans at most two cells, and probes
    that grid and the coarser ones. Rows are therefore compared only if their distance is within a
    small multiple of the longer interval's length, however much the lengths differ.

    Binning replicates each row several times. A sweep-line prefilter, which needs about one copy
    per row, first drops intervals with no overlap and determines which grids the rest must probe.
    """
    grid_level = _compute_grid_level()
    with ScratchDirectory(intervals.sparkSession) as scratch:
        # The collected set is small: at most one grid for every two bits of interval length.
        staged = scratch.stage(
            intervals,
            grids=collect_set(grid_level),
            median=percentile_approx(grid_level, 0.5, 100),
        )
        block_level = min((staged.metrics["median"] or 0) + _BLOCK_STEP, _COARSEST_GRID)
        candidates = materialize(
            _find_overlap_candidates(staged.rows, key, block_level, scratch)
        )
    grids = lit(staged.metrics["grids"]).cast("array<int>")
    probe_grids = F.filter(grids, lambda level: getbit("_partner_grids", level) == 1)

    def explode_to_cells(name: str, buckets: Column, grid_levels: Column) -> DataFrame:
        interval = struct("id", "start", "end").alias(name)
        cells = sequence(
            _compute_grid_cell(col(name)["start"]),
            _compute_grid_cell(col(name)["end"] - 1),
        )
        index_level = grid_level.alias("own")
        return (
            candidates.select(
                *key, interval, index_level, buckets.alias("lane"), "_partner_grids"
            )
            .withColumn("grid", explode(grid_levels))
            .filter(col("grid") >= col("own"))
            .withColumn("cell", explode(cells))
            .withColumn("lane", explode("lane"))
        )

    index_df = explode_to_cells("listed", listed_in, array("own")).drop("own")
    probe_df = explode_to_cells("looking", looks_in, probe_grids)
    indexed, probe = col("listed"), col("looking")
    overlaps = (indexed["start"] < probe["end"]) & (probe["start"] < indexed["end"])
    # Deduplicate: keep a pair only in its overlap's first cell, and same-grid pairs in one order.
    is_first_cell = _compute_grid_cell(
        greatest(indexed["start"], probe["start"])
    ) == col("cell")
    is_canonical_pair = (col("own") < col("grid")) | (probe["id"] < indexed["id"])
    # Force a sort-merge join: the optimizer's size estimate ignores the exploded rows, so it would
    # broadcast far more data than it expects.
    pairs = probe_df.join(
        index_df.hint("merge"), [*key, "lane", "grid", "cell"]
    ).filter(overlaps & is_first_cell & is_canonical_pair)
    in_id_order = indexed["id"] < probe["id"]
    return pairs.select(
        *key,
        when(in_id_order, indexed).otherwise(probe).alias("a"),
        when(in_id_order, probe).otherwise(indexed).alias("b"),
    )


def _find_overlap_candidates(
    df: DataFrame, key: Sequence[str], block_level: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return rows that may overlap another, with a ``_partner_grids`` bitmask of grids to probe.

    A key's intervals are sorted within each time block they span, which spreads a hot key across
    tasks. An interval contained in one block finds all its overlaps there, except those with long
    intervals, whose grids are probed by every row of the key. An interval that crosses a block
    boundary probes every grid.
    """
    start, end = col("start"), col("end")
    first_block = shiftright(start, block_level)
    last_block = shiftright(end - 1, block_level)
    is_long = _compute_grid_level() > block_level + _LONG_INTERVAL_STEP
    grid_mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), _compute_grid_level())
    )
    long_masks = scratch.stage(
        df.filter(is_long).groupBy(*key).agg(grid_mask.alias("_vast_grids"))
    )

    window = Window.partitionBy(*key, "_block").orderBy(start)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    block_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overlaps = (F.max(end).over(preceding_frame) > start) | (
        lead(start).over(window) < end
    )
    local_mask = (
        when(first_block < last_block, ~0)
        .when(overlaps, grid_mask.over(block_frame))
        .otherwise(0)
    )
    return (
        df.join(long_masks.rows, list(key) or None, "left")
        .withColumn(
            "_block",
            explode(
                sequence(first_block, when(is_long, first_block).otherwise(last_block))
            ),
        )
        .withColumn(
            "_partner_grids", local_mask.bitwiseOR(zeroifnull(col("_vast_grids")))
        )
        .filter((col("_block") == first_block) & (col("_partner_grids") != 0))
        .drop("_block", "_vast_grids")
    )


def _compute_grid_level() -> Column:
    bit_length = length(F.bin(col("end") - col("start")))
    return least(
        (ceil(bit_length / _GRID_STEP) * _GRID_STEP).cast("int"), lit(_COARSEST_GRID)
    )


def _compute_grid_cell(point: Column) -> Column:
    return call_function("shiftright", point, col("grid"))
