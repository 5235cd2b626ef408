"""Layered pipelines in which each table is rebuilt from its upstream tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from tableferry.loads.outcomes import logging_errors
from tableferry.stores import Catalog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layer:
    """A table and the catalog query used to fully refresh it."""

    table: str
    query: str
    partition_by: Sequence[str] = ()


def refresh_layers(catalog: Catalog, layers: Iterable[Layer]) -> dict[str, int]:
    """Refresh the layers in order, creating missing tables, and return each table's row count.

    Raises on the first failure. The failed layer and all later layers keep their existing data,
    so no layer is built from a partially loaded table.
    """
    row_counts = {}
    for layer in layers:
        with logging_errors(f"refreshing the layer {layer.table}"):
            df = catalog.query(layer.query)
            table = catalog.table(layer.table, partition_by=layer.partition_by)
            table.create_if_missing(df.schema)
            row_counts[layer.table] = table.refresh(df)
        logger.info("refreshed %s: %d rows", table.name, row_counts[layer.table])
    return row_counts
