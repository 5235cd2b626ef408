"""Change data capture (CDC) operators for keyed tables, with changes ordered by log position."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tableferry.frames import union_by_name
from tableferry.names import column
from tableferry.operators.keys import join_null_safe
from tableferry.operators.ordered import OrderedRows
from tableferry.operators.reconcile import compare_keys
from tableferry.scratch import materialize

INSERT, UPDATE, DELETE = "I", "U", "D"


@dataclass(frozen=True)
class ChangeLog:
    """Column mapping for a change log. Entries with the same position are duplicates.

    Attributes:
        key: identifies the changed row.
        values: the row's state after an insert or update.
        position: orders a row's changes; timestamps and arrival order are not reliable.
        op: ``I``, ``U`` or ``D``. Any other value, such as a heartbeat, is a no-op.
    """

    key: str
    values: Sequence[str]
    position: str = "change_id"
    op: str = "op"

    @property
    def is_delete(self) -> Column:
        """Whether an entry deletes its row."""
        return column(self.op) == DELETE

    def effective(self, entries: DataFrame) -> DataFrame:
        """Return the inserts, updates and deletes that have a non-null key."""
        is_change = column(self.op).isin(INSERT, UPDATE, DELETE)
        return entries.filter(column(self.key).isNotNull() & is_change)


def build_state_history(
    snapshot: DataFrame,
    entries: DataFrame,
    log: ChangeLog,
    *,
    blocks: int | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and validity period.

    Returns the key, a 1-based ``version_no``, the values, and the log positions that bound the
    period as ``from_<position>`` and ``to_<position>``. The start is null for the snapshot state,
    and the end is null for the current state. No-op changes, including duplicates, do not start
    a new period.
    """
    key = column(log.key).alias("key")
    state = struct(*map(column, log.values))
    changes = log.effective(entries).select(
        key,
        column(log.position).alias("position"),
        when(~log.is_delete, state).alias("state"),
    )
    initial_states = snapshot.select(key, state.alias("state"))
    # Most rows never change. They have a single period, so they can skip the sort.
    changed_keys = changes.select("key").distinct()
    unchanged_df = initial_states.join(changed_keys, "key", "left_anti").withColumn(
        "version_no", lit(1)
    )
    events = union_by_name(
        [changes.distinct(), initial_states.join(changed_keys, "key", "left_semi")]
    )
    return union_by_name(
        [_build_validity_periods(events, blocks), unchanged_df]
    ).select(
        col("key").alias(log.key),
        "version_no",
        "state.*",
        col("start").alias(f"from_{log.position}"),
        col("end").alias(f"to_{log.position}"),
    )


def _build_validity_periods(events: DataFrame, blocks: int | None) -> DataFrame:
    """Build validity periods from changes to each key's ``state`` (null while the row is absent).

    Each change emits the ``start`` of the new period and the ``end`` of the previous one. The two
    boundaries of a period are then merged by version number.
    """
    current_state = col("state")
    previous_state = col("before")
    is_changed = ~current_state.eqNullSafe(previous_state)
    is_start = is_changed & current_state.isNotNull()
    is_end = is_changed & previous_state.isNotNull()
    versioned_events = (
        OrderedRows.of(events, ["key"], ["position"], blocks)
        .look_back("before", 1, lambda window: lag("state").over(window))
        .running_total("begun", is_start.cast("int"))
        .rows
    )

    def build_boundary(
        version: Column, state: Column, start: Column, end: Column
    ) -> Column:
        fields = {
            "version_no": version.cast("int"),
            "state": state,
            "start": start,
            "end": end,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    null = lit(None)
    version_no = col("begun")
    position = col("position")
    boundaries = array(
        when(is_start, build_boundary(version_no, current_state, position, null)),
        when(
            is_end,
            build_boundary(
                version_no - is_start.cast("int"), previous_state, null, position
            ),
        ),
    )
    return (
        versioned_events.select("key", inline(boundaries))
        .filter(col("version_no").isNotNull())
        .groupBy("key", "version_no", "state")
        .agg(F.max("start").alias("start"), F.max("end").alias("end"))
    )


def derive_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, *, op: str = "op"
) -> DataFrame:
    """Diff two snapshots to derive change records for a source without a change log.

    ``key`` must be unique in ``new_df``. Returns the columns of ``new_df`` plus ``op``, with one
    row per changed key: ``I`` and ``U`` have the new values, and ``D`` has only the key. Duplicate
    keys in ``old_df`` count as changed. Only keys and row hashes are compared; values are then
    fetched for the changed keys.
    """
    diff_status = col("verdict")
    operation = (
        when(diff_status == "missing", INSERT)
        .when(diff_status == "extra", DELETE)
        .otherwise(UPDATE)
    )
    diff_df = compare_keys(new_df, old_df, key).filter(diff_status != "right")
    changed_keys = materialize(diff_df.select(column(key), operation.alias(op)))
    is_delete = column(op) == DELETE
    return union_by_name(
        [
            join_null_safe(new_df, changed_keys.filter(~is_delete), [key], "inner"),
            changed_keys.filter(is_delete),
        ]
    )


def find_deleted_or_unknown_keys(
    df: DataFrame, snapshot: DataFrame, entries: DataFrame, log: ChangeLog
) -> DataFrame:
    """Return keys in ``df`` whose latest change is a delete or that are in neither snapshot nor log.

    All three inputs are unioned into one aggregation, so hot keys are reduced before the shuffle.
    """
    key = column(log.key)
    change = struct(column(log.position), log.is_delete.alias("deleted"))
    tagged_dfs = [
        df.filter(key.isNotNull()).select(key, lit(True).alias("_wanted")),
        snapshot.select(key, lit(True).alias("_existed")),
        log.effective(entries).select(key, change.alias("_change")),
    ]
    is_absent = coalesce(F.max("_change")["deleted"], count("_existed") == 0)
    flagged_keys = (
        union_by_name(tagged_dfs)
        .groupBy(key)
        .agg((F.max("_wanted") & is_absent).alias("_vanished"))
    )
    return flagged_keys.filter("_vanished").select(key)
