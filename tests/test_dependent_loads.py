"""Tests for loading multiple tables with dependencies between them."""

from __future__ import annotations

import pytest

from tableferry import InvalidArgument
from tableferry.loads.dimensions import Dimension
from tableferry.loads.related import ForeignKey, SourceTable, migrate_related
from tableferry.loads.routing import LoadCounts
from tableferry.loads.schedule import ScheduledLoad, run_schedule
from tests.support import to_multiset, list_data_files


def test_restarted_schedule_skips_completed_loads(catalog, frame):
    def run(run_no):
        outcomes = run_schedule(catalog, loads, catalog.table("ledger"), run_no)
        return [outcomes[load.target].status for load in loads]

    loads = [
        ScheduledLoad("third", "SELECT * FROM second", ["second", "third"]),
        ScheduledLoad("second", "SELECT * FROM first", ["first"]),
        ScheduledLoad("first", "SELECT * FROM late", ["late"]),
        ScheduledLoad("apart", "SELECT 1 AS id"),
    ]
    assert run(1) == ["blocked", "blocked", "error", "success"]
    files_before = list_data_files(catalog.table("apart"))
    catalog.table("late").write(frame("id int", (7,)))
    assert run(2) == ["success", "success", "success", "skipped"]
    assert to_multiset(catalog.table("third").read()) == to_multiset([(7,)])
    assert list_data_files(catalog.table("apart")) == files_before
    assert (
        "late"
        in catalog.table("ledger").read().filter("status = 'error'").first().message
    )


def test_rejects_circular_dependencies(catalog):
    loads = [
        ScheduledLoad("a", "SELECT 1", ["b"]),
        ScheduledLoad("b", "SELECT 1", ["a"]),
    ]
    with pytest.raises(InvalidArgument, match="wait for each other"):
        run_schedule(catalog, loads, catalog.table("ledger"), 1)


def test_quarantine_cascades_to_descendants_and_allows_valid_cycles(catalog, frame):
    orphan_chain = [(n, n - 1) for n in range(1, 21)]
    valid_rows = [(30, 31), (31, 30), (32, 32), (33, None)]
    schema = "id int, order_id int"
    foreign_keys = [ForeignKey("order_id", "orders", "order")]
    tables = {
        "lines": SourceTable(
            frame(schema, (1, 20), (2, 0), (3, 30)), "id", foreign_keys
        ),
        "orders": SourceTable(
            frame(schema, *orphan_chain, *valid_rows), "id", foreign_keys
        ),
    }
    assert migrate_related(tables, catalog) == {
        "orders": LoadCounts(4, 20),
        "lines": LoadCounts(1, 2),
    }
    assert to_multiset(catalog.table("orders").read()) == to_multiset(valid_rows)
    quarantined_rows = [(1, 20, "held_order"), (2, 0, "unknown_order")]
    assert to_multiset(catalog.table("lines_held").read()) == to_multiset(
        quarantined_rows
    )
    with pytest.raises(InvalidArgument, match="only to those that are moved"):
        migrate_related({"lines": tables["lines"]}, catalog)


def test_surrogate_keys_are_stable_and_contiguous(catalog, frame):
    item_dim = Dimension(catalog.table("items"), "id", "key")
    item_dim.create(frame("id int, name string", (50, "b"), (20, "a")))
    facts_df = frame("id int", (70,), (10,), (10,), (50,), (None,))
    assert [item_dim.extend(facts_df) for _ in range(2)] == [2, 0]
    assert to_multiset(item_dim.keyed(facts_df)) == to_multiset(zip([4, 3, 3, 2, 0]))
    assert to_multiset(
        item_dim.table.read().filter("is_placeholder").select("id")
    ) == to_multiset([(10,), (70,)])
