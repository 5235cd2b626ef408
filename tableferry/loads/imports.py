"""Scheduler entry point for refreshing warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tableferry.connections import Connection, Registry, named_connection
from tableferry.errors import InvalidArgument
from tableferry.loads.outcomes import Outcome
from tableferry.stores import Catalog, Scope, StoreSpec, open_store

logger = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    partition: str | None = None,
    *,
    date_column: str | None = None,
    connection: StoreSpec | None = None,
) -> int:
    """Overwrite a table or one of its partitions with the result of a catalog query.

    The arguments, the target and all source rows are validated before anything is deleted. An
    empty source leaves the cleared scope empty. Source rows for other partitions are appended.

    Args:
        source: a Spark SQL query. If it reads the target, it sees the data from before the refresh.
        target: the name of an existing table.
        partition: the token of the partition to clear. If omitted, the whole table is cleared.
        date_column: clear only the partition's rows where this column falls on the date given by
            the partition token.
        connection: the target store. Defaults to the session catalog.

    Returns:
        The row count of the partition, or of the table if none was given, after the refresh.
    """
    missing_args = [
        name
        for name, value in (("source", source), ("target", target))
        if not _is_non_blank(value)
    ]
    if missing_args:
        raise InvalidArgument(f"missing argument: {', '.join(missing_args)}")
    scope = None if partition is None else Scope(partition, date_column)
    table = open_store(
        spark, Catalog(spark) if connection is None else connection
    ).table(target)
    row_count = table.refresh(Catalog(spark).query(source), scope)
    logger.info(
        "refreshed %s: %d rows in %s", table.name, row_count, partition or "all"
    )
    return row_count


def run_import(
    spark: SparkSession,
    *,
    source: str | None = None,
    target: str | None = None,
    partition: str | None = None,
    date_column: str | None = None,
    connection: StoreSpec | str | None = None,
    registry: Registry | None = None,
) -> Outcome:
    """Run :func:`refresh` and return an :class:`Outcome` instead of raising on failure.

    ``connection`` is either a store spec or the name of a connection in ``registry``.
    """
    used_connections: list[Connection] = []
    try:
        if isinstance(connection, str):
            connection = named_connection(
                {} if registry is None else registry, connection
            )
        if connection is not None:
            connection = open_store(spark, connection)
            used_connections.append(connection.connection)
        row_count = refresh(
            spark,
            source,
            target,
            partition,
            date_column=date_column,
            connection=connection,
        )
    except Exception as error:
        outcome = Outcome.error(error, *used_connections)
        logger.error("import into %s failed: %s", target, outcome.message)
        return outcome
    return Outcome.success(row_count)


def _is_non_blank(text: str | None) -> bool:
    return bool(text and text.strip())
