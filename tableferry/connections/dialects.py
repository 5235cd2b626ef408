"""Declarative database dialect definitions. Use :func:`register_dialect` to add a dialect."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql.types import DataType, DecimalType, VarcharType

from tableferry.errors import InvalidArgument, SchemaMismatch

# Standard SQL type for each Spark atomic type, keyed by ``typeName``.
_STANDARD_TYPES = {
    "boolean": "BOOLEAN",
    "byte": "SMALLINT",
    "short": "SMALLINT",
    "integer": "INTEGER",
    "long": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "decimal": "DECIMAL",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "varchar": "VARCHAR",
    "string": "CLOB",
    "binary": "BLOB",
}


class StoreKind(Enum):
    """How Spark connects to a data store."""

    JDBC = "jdbc"
    CATALOG = "catalog"
    SQLITE = "sqlite"
    WAREHOUSE = "warehouse"


@dataclass(frozen=True)
class Dialect:
    """Connection defaults, SQL syntax and type mappings for one database type.

    Attributes:
        address: URL template with the placeholders ``{server}`` (the host, plus ``:port`` if set),
            ``{host}``, ``{load_port}`` and ``{database}``.
        jdbc_class: the JDBC driver class name.
        jdbc_properties: JDBC properties applied to every connection of this dialect.
        quote: the identifier quote character.
        upper_case: whether the database folds unquoted identifiers to upper case.
        rename: statement that renames ``{table}`` to ``{new}``, or to the unqualified ``{bare}``.
        clone: statement that creates an empty ``{new}`` with the ``{columns}`` of ``{table}``.
            If None, staging tables use the DataFrame's column types instead of the target's.
        count: the count function that supports results larger than 32 bits.
        row_number: expression that assigns row numbers in arbitrary order.
        numbering: query that returns each ``{key}`` of ``{relation}`` as ``k``, with its row number
            ``n`` in ascending key order.
        jdbc_escapes: whether the JDBC driver supports escape syntax such as ``{d '2025-04-20'}``.
        types: overrides for the standard SQL column types, keyed by Spark's ``typeName``.
        max_precision: the maximum precision of a decimal column.
        keeps_wall_clock: whether Spark reads and writes timezone-naive timestamps unchanged.
            If false, Spark shifts them by the JVM's time zone offset.
    """

    name: str
    address: str
    kind: StoreKind = StoreKind.JDBC
    default_host: str | None = None
    default_port: int | None = None
    jdbc_class: str | None = None
    jdbc_properties: Mapping[str, str] = field(default_factory=dict)
    quote: str = '"'
    upper_case: bool = False
    rename: str = "ALTER TABLE {table} RENAME TO {bare}"
    clone: str | None = (
        "CREATE TABLE {new} AS SELECT {columns} FROM {table} WHERE 1 = 0"
    )
    count: str = "COUNT"
    row_number: str = "ROW_NUMBER() OVER ()"
    numbering: str = (
        "SELECT {key} k, ROW_NUMBER() OVER (ORDER BY {key}) n FROM {relation}"
    )
    jdbc_escapes: bool = True
    types: Mapping[str, str] = field(default_factory=dict)
    max_precision: int = 38
    keeps_wall_clock: bool = False

    def type_name(self, spark_type: str) -> str:
        """Return the SQL type name for a Spark type name, without length or precision."""
        name = self.types.get(spark_type) or _STANDARD_TYPES.get(spark_type)
        if name is None:
            raise SchemaMismatch(f"{self.name} has no column type for {spark_type}")
        return name

    def column_type(self, data_type: DataType) -> str:
        """Return the SQL column type that stores ``data_type`` values losslessly.

        Spark's default mappings would drop microseconds in MySQL and SQL Server, and in Oracle
        round doubles to four decimal places and reject strings over 255 bytes. Decimal precision
        is capped at ``max_precision``; loads reject any value that needs more digits.
        """
        name = self.type_name(data_type.typeName())
        if isinstance(data_type, DecimalType):
            return f"{name}({min(data_type.precision, self.max_precision)},{data_type.scale})"
        return (
            f"{name}({data_type.length})"
            if isinstance(data_type, VarcharType)
            else name
        )


# URL formats, default ports, JDBC driver classes and types follow the vendor documentation.
MYSQL = Dialect(
    "mysql",
    "jdbc:mysql://{server}/{database}",
    jdbc_class="com.mysql.cj.jdbc.Driver",
    # Without these, the JDBC driver buffers entire result sets and sends batches row by row.
    jdbc_properties={"useCursorFetch": "true", "rewriteBatchedStatements": "true"},
    quote="`",
    rename="RENAME TABLE {table} TO {new}",
    types={
        "float": "FLOAT",
        "timestamp": "DATETIME(6)",
        "timestamp_ntz": "DATETIME(6)",
        "string": "LONGTEXT",
        "binary": "LONGBLOB",
    },
)
POSTGRESQL = Dialect(
    "postgresql",
    "jdbc:postgresql://{server}/{database}",
    jdbc_class="org.postgresql.Driver",
    jdbc_properties={"reWriteBatchedInserts": "true"},
    types={"timestamp": "TIMESTAMPTZ", "string": "TEXT", "binary": "BYTEA"},
    keeps_wall_clock=True,
)
SQL_SERVER = Dialect(
    "mssql",
    "jdbc:sqlserver://{server};databaseName={database}",
    jdbc_class="com.microsoft.sqlserver.jdbc.SQLServerDriver",
    rename="EXEC sp_rename '{table}', '{bare}'",
    # The UNION ALL prevents the new table from inheriting the IDENTITY property.
    clone=(
        "SELECT {columns} INTO {new} FROM {table} WHERE 1 = 0 "
        "UNION ALL SELECT {columns} FROM {table} WHERE 1 = 0"
    ),
    count="COUNT_BIG",
    row_number="ROW_NUMBER() OVER (ORDER BY (SELECT NULL))",
    types={
        "boolean": "BIT",
        "timestamp": "DATETIME2(6)",
        "timestamp_ntz": "DATETIME2(6)",
        "varchar": "NVARCHAR",
        "string": "NVARCHAR(MAX)",
        "binary": "VARBINARY(MAX)",
    },
)
ORACLE = Dialect(
    "oracle",
    "jdbc:oracle:thin:@//{server}/{database}",
    default_port=1521,
    jdbc_class="oracle.jdbc.OracleDriver",
    upper_case=True,
    row_number="ROWNUM",
    types={
        "boolean": "NUMBER(1)",
        "long": "NUMBER(19)",
        "float": "BINARY_FLOAT",
        "double": "BINARY_DOUBLE",
        "varchar": "VARCHAR2",
    },
)
ORACLE_BY_SID = replace(ORACLE, address="jdbc:oracle:thin:@{server}:{database}")
HIVE = Dialect(
    "hive",
    "hive://{server}/{database}",
    StoreKind.CATALOG,
    default_host="localhost",
    default_port=10000,
)
HIVE_SERVER = replace(
    HIVE,
    address=(
        "jdbc:hive2://{server}/{database}"
        "?hive.support.quoted.identifiers=standard;hive.resultset.use.unique.column.names=false"
    ),
    kind=StoreKind.JDBC,
    jdbc_class="org.apache.hive.jdbc.HiveDriver",
    jdbc_escapes=False,
)
# Use backticks: SQLite treats an unknown double-quoted column name as a string literal.
SQLITE = Dialect("sqlite", "sqlite:///{database}", StoreKind.SQLITE, quote="`")
WAREHOUSE = Dialect("warehouse", "{host}:{load_port}", StoreKind.WAREHOUSE)
EMBEDDED_DERBY = Dialect(
    "derby",
    "jdbc:derby:{database};create=true",
    jdbc_class="org.apache.derby.iapi.jdbc.AutoloadedDriver",
    # Disable predicate pushdown because Derby cannot compare CLOB columns.
    jdbc_properties={"pushDownPredicate": "false"},
    upper_case=True,
    rename="RENAME TABLE {table} TO {bare}",
    clone=None,
    numbering="SELECT k, ROW_NUMBER() OVER () n FROM (SELECT {key} k FROM {relation} ORDER BY 1) o",
    max_precision=31,
)

_registered = {
    dialect.name: dialect
    for dialect in (MYSQL, POSTGRESQL, SQL_SERVER, ORACLE, HIVE, SQLITE, WAREHOUSE)
}


def register_dialect(dialect: Dialect) -> None:
    """Register a dialect, replacing any existing dialect with the same name."""
    _registered[dialect.name.lower()] = dialect


def get_registered_dialects() -> list[Dialect]:
    """Return all registered dialects."""
    return list(_registered.values())


def find_dialect(name: str | None) -> Dialect:
    """Look up a dialect by case-insensitive name."""
    dialect = _registered.get((name or "").lower())
    if dialect is None:
        supported = ", ".join(sorted(_registered))
        raise InvalidArgument(
            f"unsupported database type {name!r}; known types: {supported}"
        )
    return dialect
