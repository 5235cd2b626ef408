"""Control tables that persist load progress across application runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableferry.frames import from_tuples
from tableferry.stores import CatalogTable


class LoadWatermarks:
    """Tracks each target's high watermark: the latest arrival time loaded."""

    def __init__(self, table: CatalogTable):
        self._table = table

    def latest(self, target: str) -> datetime | None:
        """Return the target's watermark, or None if it has never been loaded."""
        if not self._table.exists():
            return None
        return (
            self._table.read()
            .filter(col("target") == target)
            .agg(F.max("mark"))
            .first()[0]
        )

    def record(self, target: str, watermark: datetime) -> None:
        """Record that the target has been loaded up to ``watermark``."""
        schema = "target string, mark timestamp_ntz"
        self._table.write(from_tuples(self._table.spark, [(target, watermark)], schema))


class AppliedLabels:
    """Tracks the labels of the loads already applied to each target."""

    def __init__(self, table: CatalogTable):
        self._table = table

    def contains(self, target: str, label: str) -> bool:
        """Return whether the load with this label has been applied to the target."""
        if not self._table.exists():
            return False
        condition = (col("target") == target) & (col("label") == label)
        return not self._table.read().filter(condition).isEmpty()

    def record(self, target: str, label: str) -> None:
        """Record that the load with this label has been applied to the target."""
        schema = "target string, label string"
        self._table.write(from_tuples(self._table.spark, [(target, label)], schema))
