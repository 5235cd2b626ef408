"""Connection settings. Credentials are passed as properties, never embedded in the URL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from string import Formatter
from typing import Any

from tableferry.connections.dialects import (
    EMBEDDED_DERBY,
    ORACLE,
    ORACLE_BY_SID,
    Dialect,
    find_dialect,
)
from tableferry.errors import InvalidArgument

_NUMERIC_SETTINGS = ("port", "load_port", "max_connections")
_TEXT_SETTINGS = ("host", "database", "user", "password")


@dataclass(frozen=True)
class Connection:
    """Connection settings for a database, catalog, SQLite file or warehouse.

    Attributes:
        load_port: the warehouse's HTTP port for bulk loads.
        max_connections: the maximum number of concurrent tasks reading or writing a database.
        properties: additional JDBC or connector options, passed through unchanged.
    """

    dialect: Dialect
    host: str | None = None
    port: int | None = None
    database: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    load_port: int | None = None
    max_connections: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, config: Connection | Mapping[str, Any]) -> Connection:
        """Return a connection as is, or build one from a mapping of ``type`` and any attributes.

        For Oracle, ``database`` is the service name; pass ``sid`` instead to connect by SID.
        Empty strings are treated as unset.
        """
        if isinstance(config, Connection):
            return config
        settings = {
            key: value for key, value in config.items() if value not in (None, "")
        }
        dialect = find_dialect(settings.pop("type", None))
        if dialect is ORACLE and "sid" in settings:
            dialect, settings["database"] = ORACLE_BY_SID, settings.pop("sid")
        unknown = settings.keys() - {attribute.name for attribute in fields(cls)[1:]}
        if unknown:
            raise InvalidArgument(
                f"unknown connection settings: {', '.join(sorted(unknown))}"
            )
        for key in settings.keys() & _NUMERIC_SETTINGS:
            if not str(settings[key]).isdecimal() or int(settings[key]) < 1:
                raise InvalidArgument(
                    f"{key} must be a positive number, not {settings[key]!r}"
                )
            settings[key] = int(settings[key])
        settings |= {
            key: str(settings[key]) for key in settings.keys() & _TEXT_SETTINGS
        }
        return cls(dialect, **settings)

    @property
    def address(self) -> str:
        """The JDBC URL or other address, without credentials."""
        host = self.host or self.dialect.default_host
        port = self.port or self.dialect.default_port
        url_fields = {
            "host": host,
            "server": f"{host}:{port}" if host and port else host,
            "load_port": self.load_port,
            "database": self.database,
        }
        template = self.dialect.address
        required = (name for _, name, _, _ in Formatter().parse(template) if name)
        if missing := [name for name in required if not url_fields[name]]:
            raise InvalidArgument(
                f"the {self.dialect.name} connection lacks {', '.join(missing)}"
            )
        return template.format_map(url_fields)

    @property
    def names_server(self) -> bool:
        """Whether a host or port is set explicitly."""
        return bool(self.host or self.port)

    @property
    def credentials(self) -> dict[str, str]:
        """The ``user`` and ``password`` properties, omitting any that are unset."""
        settings = {"user": self.user, "password": self.password}
        return {key: value for key, value in settings.items() if value is not None}

    def redact(self, text: str) -> str:
        """Mask every occurrence of the password in ``text``."""
        return text.replace(self.password, "***") if self.password else text


def embedded_database(location: str) -> Connection:
    """Return a connection to an embedded Derby database, for testing loads without a server.

    ``location`` is a directory or ``memory:<name>``. The database runs in a single JVM and opens
    no port, so only tasks in a local session can access it.
    """
    return Connection(EMBEDDED_DERBY, database=location, max_connections=4)
