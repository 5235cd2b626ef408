from __future__ import annotations

import pytest

from tableferry import Batching, LoadError
from tableferry.loads.live import CdcReplica
from tableferry.operators.changes import ChangeLog
from tableferry.scratch import materialize
from tableferry.stores import Database, JdbcDatabase
from tests.support import to_multiset


class ConcurrentlyUpdatedDatabase(JdbcDatabase):
    """Simulate concurrent writes by updating a ten-account table after each half is read."""

    def __init__(self, database: Database):
        super().__init__(database.spark, database.connection)
        self.balances, self.position = {}, 0
        with self.statements() as sql:
            sql.execute("CREATE TABLE accounts (id INT, balance INT)")
            sql.execute(
                "CREATE TABLE journal (change_id INT, op CHAR(1), id INT, balance INT)"
            )
        self.change(dict.fromkeys(range(10), 100))

    def change(self, balances: dict[int, int | None]) -> None:
        with self.transaction() as sql:
            for account_id, balance in balances.items():
                self.position += 1
                sql.execute(f"DELETE FROM accounts WHERE id = {account_id}")
                if balance is not None:
                    sql.execute(
                        f"INSERT INTO accounts VALUES ({account_id}, {balance})"
                    )
                log_entry = (
                    f"'D', {account_id}, NULL"
                    if balance is None
                    else f"'U', {account_id}, {balance}"
                )
                sql.execute(
                    f"INSERT INTO journal VALUES ({self.position}, {log_entry})"
                )
        self.balances = {
            k: v for k, v in (self.balances | balances).items() if v is not None
        }

    def scan(self, relation: str, batching: Batching):
        df = super().scan(relation, batching)
        if relation != "accounts":
            return df
        first_half_df = materialize(df.filter("id < 5"))
        self.change({1: 50, 8: 150, 2: None, 9: 200, -1: 0})
        second_half_df = materialize(df.filter("id >= 5"))
        self.change({8: 100, 3: 150, 7: None})
        return first_half_df.union(second_half_df)


def test_replica_takes_consistent_snapshot_and_catches_up(database, catalog):
    source = ConcurrentlyUpdatedDatabase(database)
    target = catalog.table("accounts")
    change_log = ChangeLog("id", ["balance"])
    replica = CdcReplica(source, "accounts", "journal", change_log, target, Batching(3))
    with pytest.raises(LoadError, match="no snapshot"):
        replica.catch_up()

    assert replica.snapshot() == source.position == 18
    assert to_multiset(target.read().select("id", "balance")) == to_multiset(
        source.balances.items()
    )

    source.change({2: 1, 8: None, 4: 7})
    assert replica.catch_up() == replica.catch_up() == 21
    assert to_multiset(target.read().select("id", "balance")) == to_multiset(
        source.balances.items()
    )
