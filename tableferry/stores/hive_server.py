"""Read-only query access to a remote Hive server, addressed by host and port."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from tableferry.connections import Connection
from tableferry.connections.dialects import HIVE_SERVER
from tableferry.errors import InvalidArgument
from tableferry.stores.jdbc import JdbcDatabase


class HiveServer(JdbcDatabase):
    """Runs HiveQL queries on the server, never falling back to the Spark session's catalog.

    Spark double-quotes column names, so the server must support standard quoted identifiers
    (Hive 4 and later). The JDBC URL enables them, and older servers reject the connection.
    This has not been tested against a live server.
    """

    def __init__(self, spark: SparkSession, connection: Connection):
        database = connection.database or "default"
        super().__init__(
            spark, replace(connection, dialect=HIVE_SERVER, database=database)
        )

    def require_writable(self) -> None:
        raise InvalidArgument(
            "a Hive server takes no bulk loads; run the load in a session on its metastore, "
            "with a hive connection that has no host"
        )
