"""Running-total tables that apply each load exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableferry.errors import LoadError
from tableferry.loads.ledgers import AppliedLabels
from tableferry.names import column
from tableferry.operators.keys import join_null_safe
from tableferry.stores import CatalogTable, Partitions

_LAST_LOAD_COLUMN = "last_load"
_PENDING_LOAD_PROPERTY = "tableferry.open_load"


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table with one row per group, updated incrementally by each load.

    The ``last_load`` column holds the label of the load that wrote each row. The label is stored
    in the same file as the totals, so a load interrupted at any point can be retried without
    double counting.

    Attributes:
        table: created by the first load if missing. Any partition column must be in ``key``.
        combine: maps each measure to an aggregate that can be applied incrementally, such as
            ``F.sum`` or ``F.max``. To count rows, sum a measure set to 1.
    """

    table: CatalogTable
    key: Sequence[str]
    combine: Mapping[str, Callable[[Column], Column]]

    def on(self, spark: SparkSession) -> RunningTotals:
        """Return a copy bound to the given Spark session."""
        return replace(self, table=self.table.on(spark))

    def create_if_missing(self, df: DataFrame) -> None:
        """Create an empty totals table if none exists, deriving its schema from ``df``."""
        if not self.table.exists():
            self.table.create_if_missing(self._totals(df, label="").schema)

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Return the group keys and their totals."""
        return self._narrowed(self.table.read(partitions))

    def add(self, df: DataFrame, label: str) -> Partitions:
        """Merge a load into the totals, rewriting only the affected partitions, and return them.

        ``df`` is evaluated twice and must be deterministic. Replaying the *latest* load is
        idempotent, which is sufficient for streaming. Use :meth:`submit` if earlier loads may
        also be replayed.
        """
        self.create_if_missing(df)
        df, partitions = self._narrowed(df), self.table.partitions_of(df)
        if partitions == []:
            return partitions
        if self._last_begun(default=label) == label and self._shows(label):
            df = join_null_safe(df, self._written_by(label), self.key, "left_anti")
        self.table.set_properties({_PENDING_LOAD_PROPERTY: label})
        self.table.overwrite(
            self._totals(self.read(partitions).union(df), label), partitions
        )
        return partitions

    def submit(self, df: DataFrame, label: str, applied: AppliedLabels) -> bool:
        """Merge a load unless its label was already applied; return whether it was merged.

        A load interrupted after merging but before recording its label must be retried first.
        Any other load would overwrite the ``last_load`` markers that make the retry idempotent.
        """
        name = self.table.name
        if applied.contains(name, label):
            return False
        self.create_if_missing(df)
        previous_label = self._last_begun(default=label)
        if (
            previous_label != label
            and not applied.contains(name, previous_label)
            and self._shows(previous_label)
        ):
            raise LoadError(
                f"the load {previous_label!r} into {name} is unfinished; repeat it first"
            )
        self.add(df, label)
        applied.record(name, label)
        return True

    def _last_begun(self, default: str) -> str:
        return self.table.properties().get(_PENDING_LOAD_PROPERTY, default)

    def _written_by(self, label: str) -> DataFrame:
        return self.table.read().filter(col(_LAST_LOAD_COLUMN) == label)

    def _shows(self, label: str) -> bool:
        return not self._written_by(label).isEmpty()

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return df.select(*map(column, [*self.key, *self.combine]))

    def _totals(self, df: DataFrame, label: str) -> DataFrame:
        measures = (
            agg_func(column(name)).alias(name)
            for name, agg_func in self.combine.items()
        )
        return df.groupBy(*map(column, self.key)).agg(
            *measures, lit(label).alias(_LAST_LOAD_COLUMN)
        )
