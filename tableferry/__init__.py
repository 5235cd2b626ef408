"""Table migration, warehouse refresh and load auditing on Apache Spark."""

from tableferry.connections import Connection, Dialect, register_dialect
from tableferry.errors import (
    InvalidArgument,
    LoadError,
    MissingTable,
    PartialLoad,
    SchemaMismatch,
    StatementFailed,
    TableExists,
    VerificationFailed,
)
from tableferry.loads.imports import refresh, run_import
from tableferry.loads.migrate import migrate, migrate_tables, read_query, write_table
from tableferry.loads.outcomes import Outcome
from tableferry.session import build_session, local_session
from tableferry.stores import (
    Batching,
    CatalogTable,
    RangedTable,
    SaveMode,
    Scope,
    open_store,
)

__all__ = [
    "Batching",
    "CatalogTable",
    "Connection",
    "Dialect",
    "InvalidArgument",
    "LoadError",
    "MissingTable",
    "Outcome",
    "PartialLoad",
    "RangedTable",
    "SaveMode",
    "SchemaMismatch",
    "Scope",
    "StatementFailed",
    "TableExists",
    "VerificationFailed",
    "build_session",
    "local_session",
    "migrate",
    "migrate_tables",
    "open_store",
    "read_query",
    "refresh",
    "register_dialect",
    "run_import",
    "write_table",
]
