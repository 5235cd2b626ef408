"""Database dialects, connection settings and the registry of named connections."""

from tableferry.connections.connection import Connection, embedded_database
from tableferry.connections.dialects import (
    Dialect,
    StoreKind,
    find_dialect,
    register_dialect,
)
from tableferry.connections.registry import Registry, named_connection, resolve_targets

__all__ = [
    "Connection",
    "Dialect",
    "Registry",
    "StoreKind",
    "embedded_database",
    "find_dialect",
    "named_connection",
    "register_dialect",
    "resolve_targets",
]
