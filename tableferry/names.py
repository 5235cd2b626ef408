"""Table and column names: validation, quoting and matching."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

from tableferry.errors import InvalidArgument, SchemaMismatch

_IDENTIFIER = r"\w[\w$#]*"
_TABLE_NAME = re.compile(rf"{_IDENTIFIER}(\.{_IDENTIFIER}){{0,2}}")


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is an unquoted, optionally qualified name safe to embed in SQL."""
    if not isinstance(name, str) or not _TABLE_NAME.fullmatch(name):
        raise InvalidArgument(f"not a valid table name: {name!r}")
    return name


def quoted(name: str, mark: str = "`") -> str:
    """Quote a single identifier, using Spark SQL backticks by default."""
    return mark + name.replace(mark, mark * 2) + mark


def column(name: str) -> Column:
    """Return the column with this exact name. Unlike in ``F.col``, dots are treated literally."""
    return col(quoted(name))


def require_distinct_columns(names: Iterable[str]) -> None:
    """Raise ``SchemaMismatch`` on duplicate column names, ignoring case."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaMismatch(f"repeated column names: {', '.join(duplicates)}")


def resolve_columns(
    requested: Iterable[str], available: Iterable[str], owner: str
) -> list[str]:
    """Resolve requested columns to their names in ``owner``, ignoring case; raise if missing."""
    requested = list(requested)
    require_distinct_columns(requested)
    canonical_names = {name.lower(): name for name in available}
    missing = [name for name in requested if name.lower() not in canonical_names]
    if missing:
        raise SchemaMismatch(f"{owner} has no column {', '.join(missing)}")
    return [canonical_names[name.lower()] for name in requested]
