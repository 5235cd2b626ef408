"""File-based tables of the session's catalog, be it a Hive metastore or Spark's own.

Such tables take no ``DELETE`` or ``UPDATE``, so every change is an append or the replacement of
whole partitions. New files become visible only when their job commits: a failed task or a lost
executor leaves the table as it was.
"""

from __future__ import annotations

import copy
import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any, Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_if,
    expr,
    lit,
    nullif,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tableferry.connections import Connection
from tableferry.connections.dialects import HIVE
from tableferry.errors import InvalidArgument, SchemaMismatch
from tableferry.frames import to_struct_type, from_tuples, is_provably_empty
from tableferry.functions.times import extract_date
from tableferry.names import column, resolve_columns, quoted
from tableferry.scratch import ScratchDirectory, observe_row_count
from tableferry.session import uses_hive
from tableferry.settings import dynamic_partition_overwrite
from tableferry.stores.base import Batching, Scope, Store, Table
from tableferry.stores.metastore import (
    PARTITION_COLUMN_TYPES,
    NULL_PARTITION,
    TableDefinition,
    LeafPartition,
    Partitions,
    describe_table,
    drop_leaf_partitions,
    list_leaf_partitions,
    partition_text,
    quote_string_literal,
)

# The table property that sets the date format of string partitions, and its supported values.
DAY_FORMAT_PROPERTY = "tableferry.day_format"
COMPACT_DAYS = "yyyyMMdd"
DASHED_DAYS = "yyyy-MM-dd"

# The maximum number of partition values that a load may collect to the driver.
MAX_PARTITIONS = 1_000_000

# The schema of Spark's binaryFile data source.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_current_database_lock = threading.Lock()


class Catalog(Store):
    """The session's catalog. Queries are Spark SQL.

    The session decides which metastore is meant, so a connection that names a server is refused.
    Its ``database`` is the home of unqualified table names.
    """

    def __init__(self, spark: SparkSession, connection: Connection = Connection(HIVE)):
        if connection.names_server:
            raise InvalidArgument(
                "a connection with a host or port is not the session's catalog"
            )
        super().__init__(spark, connection)

    def query(self, sql: str, batching: Batching = Batching()) -> DataFrame:
        catalog = self.spark.catalog
        with _current_database_lock:
            previous_database = catalog.currentDatabase()
            if self.connection.database in (None, previous_database):
                return self.spark.sql(sql)
            catalog.setCurrentDatabase(self.connection.database)
            try:
                return self.spark.sql(sql)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def table(
        self,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        batching: Batching = Batching(),
    ) -> CatalogTable:
        if self.connection.database and "." not in name:
            name = f"{self.connection.database}.{name}"
        return CatalogTable(self.spark, name, partition_by)


class CatalogTable(Table):
    """A catalog table. New tables are created as Parquet, partitioned by ``partition_by``."""

    def __init__(
        self, spark: SparkSession, name: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, name)
        self._partition_by = list(partition_by)
        self._known: TableDefinition | None = None

    def on(self, spark: SparkSession) -> Self:
        """Return this table bound to another session, such as that of a streaming query."""
        return self._like(spark, self.name)

    # Schema and metadata

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._sql_name)

    @property
    def schema(self) -> StructType:
        """The table schema, with partition columns last."""
        return self._definition.schema

    @property
    def partition_column(self) -> str | None:
        """The first partition column, whose values identify partitions; None if unpartitioned."""
        return next(iter(self._definition.partition_columns), None)

    @property
    def partition_columns(self) -> list[str]:
        """The names of all partition columns."""
        return self._definition.partition_columns

    def is_placed_by(self, key: Sequence[str]) -> bool:
        """Return whether rows with the same ``key`` always belong to the same partition."""
        return self.partition_column in key

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._redefine(f"CREATE TABLE IF NOT EXISTS {self._declaration(schema)}")

    def add_columns(self, schema: StructType) -> list[str]:
        """Add the columns in ``schema`` that are missing from the table, and return their names.

        No files are rewritten: the new columns are null for existing rows.
        """
        existing_columns = {name.lower() for name in self.read().columns}
        new_columns = StructType(
            [
                StructField(f.name, f.dataType)
                for f in schema
                if f.name.lower() not in existing_columns
            ]
        )
        if new_columns.fields:
            self._redefine(
                f"ALTER TABLE {self._sql_name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        return new_columns.names

    def properties(self) -> dict[str, str]:
        """Reload and return the table properties, including the table comment."""
        self._known = None
        return self._definition.properties

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        if properties:
            assignments = (
                f"{quote_string_literal(k)} = {quote_string_literal(v)}"
                for k, v in properties.items()
            )
            self._redefine(
                f"ALTER TABLE {self._sql_name} SET TBLPROPERTIES ({', '.join(assignments)})"
            )

    def conform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Conform ``df`` to the table schema, matching columns by name.

        Missing columns get their default value, or null. Columns that are not in the table are
        rejected unless listed in ``keep``.
        """
        source_columns = (name for name in df.columns if name not in keep)
        matched_columns = resolve_columns(
            source_columns, self.schema.names, f"the table {self.name}"
        )
        resolve_columns(self._definition.partition_columns, df.columns, "the source")
        for field in self.schema:
            if field.name not in matched_columns and (
                default := field.metadata.get("CURRENT_DEFAULT")
            ):
                df = df.withColumn(field.name, expr(default))
        target_schema = StructType([*self.schema, *(df.schema[name] for name in keep)])
        try:
            return df.to(target_schema.toNullable())
        except AnalysisException as error:
            raise SchemaMismatch(f"the rows do not fit {self.name}: {error}") from error

    # Reading

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current data in the given partitions, or in the whole table."""
        self.spark.catalog.refreshTable(self._sql_name)
        df = self.spark.table(self._sql_name)
        if self._known and self._known.schema != df.schema:
            self._known = None
        if partitions is not None:
            df = df.filter(self.in_partitions(partitions))
        return self._with_true_nulls(df) if uses_hive(self.spark) else df

    def count(self, scope: Scope | None = None) -> int:
        return self.read(scope and [self.partition_named(scope)]).count()

    def partitions(self) -> list[str | None]:
        """List the top-level partition values in the catalog as strings, without reading data."""
        return list(dict.fromkeys(leaf[0] for leaf in self._leaves()))

    def files(self) -> DataFrame:
        """Return the partition columns and ``file_bytes`` of each file in the table directory.

        Uses only the file listing; no files are opened.
        """
        partition_columns = self.partition_columns
        schema = StructType(
            [
                *to_struct_type(_BINARY_FILE_SCHEMA),
                *(self.schema[name] for name in partition_columns),
            ]
        )
        files_df = self.spark.read.load(
            unquote(self._definition.location), "binaryFile", schema
        )
        if not files_df.inputFiles():
            # With no partition directories to discover, the source rejects the partition columns.
            files_df = from_tuples(self.spark, [], schema)
        return files_df.select(
            *map(column, partition_columns), F.col("length").alias("file_bytes")
        )

    def partitions_of(self, df: DataFrame) -> list[Any] | None:
        """Return the distinct partition values in ``df``, or None (no job) if unpartitioned."""
        if not self.partition_column:
            return None
        partition_rows = (
            df.select(column(self.partition_column)).distinct().take(MAX_PARTITIONS + 1)
        )
        if len(partition_rows) > MAX_PARTITIONS:
            raise InvalidArgument(
                f"the rows would fill over {MAX_PARTITIONS} partitions"
            )
        return [value for (value,) in partition_rows]

    def partition_named(self, scope: Scope) -> Any:
        """Convert the scope's token to a value of the first partition column."""
        data_type = self._partition_field.dataType
        if scope.day:
            return next(iter(self.daily_partitions([scope.day])))
        if isinstance(data_type, StringType):
            return scope.token
        if isinstance(data_type, IntegralType) and re.fullmatch(
            "-?[0-9]+", scope.token
        ):
            return int(scope.token)
        type_name = data_type.simpleString()
        raise InvalidArgument(
            f"{scope.token!r} names no {type_name} partition of {self.name}"
        )

    def daily_partitions(self, days: Sequence[date]) -> dict[Any, date]:
        """Return a mapping from top-level partition value to date for the given days.

        String values use ``yyyyMMdd`` unless the table property ``tableferry.day_format`` is
        ``yyyy-MM-dd``. The format is never inferred from existing data.
        """
        match self._partition_field.dataType:
            case DateType():
                return {day: day for day in days}
            case IntegralType():
                return {int(_format_day_tokens(day)[COMPACT_DAYS]): day for day in days}
            case StringType():
                day_format = self._definition.properties.get(
                    DAY_FORMAT_PROPERTY, COMPACT_DAYS
                )
                if day_format not in (COMPACT_DAYS, DASHED_DAYS):
                    raise InvalidArgument(
                        f"{self.name} has the unknown {DAY_FORMAT_PROPERTY} {day_format!r}"
                    )
                return {_format_day_tokens(day)[day_format]: day for day in days}
        raise SchemaMismatch(f"the partitions of {self.name} cannot stand for days")

    def misspelt_days(self, days: Sequence[date]) -> list[str]:
        """Return the tokens for ``days`` in the date format that the table does not use."""
        if not isinstance(self._partition_field.dataType, StringType):
            return []
        valid_partitions = self.daily_partitions(days)
        return [
            token
            for day in days
            for token in _format_day_tokens(day).values()
            if token not in valid_partitions
        ]

    def refusing_misspelt(self, df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Add a check that fails the load if a partition value for ``days`` has the wrong format.

        Such a row would fall outside the partition being overwritten, and be lost or duplicated.
        """
        if not (invalid_tokens := self.misspelt_days(days)):
            return df
        name = self.partition_column
        format_error = raise_error(
            f"the source spells a day unlike {self.name}; see {DAY_FORMAT_PROPERTY}"
        )
        validated_column = when(
            self.in_partitions(invalid_tokens), format_error
        ).otherwise(column(name))
        return df.withColumn(name, validated_column)

    def in_partitions(self, partitions: Collection[Any]) -> Column:
        """Build a predicate that selects the given partitions and supports partition pruning."""
        field = self._partition_field
        quoted_values = [
            quote_string_literal(partition_text(value))
            for value in partitions
            if value is not None
        ]
        literals = (
            f"CAST({value} AS {field.dataType.simpleString()})"
            for value in quoted_values
        )
        predicates = (
            [f"{quoted(field.name)} IN ({', '.join(literals)})"]
            if quoted_values
            else []
        )
        if None in partitions:
            predicates.append(f"{quoted(field.name)} IS NULL")
        return expr(" OR ".join(predicates) or "false")

    def cleared_by(self, scope: Scope) -> Column:
        """Build a predicate for the rows that a refresh deletes from the scope's partition."""
        if not scope.date_column:
            return lit(True)
        (name,) = resolve_columns(
            [scope.date_column], self.schema.names, f"the table {self.name}"
        )
        day = extract_date(column(name), self.schema[name].dataType)
        return day.eqNullSafe(lit(str(scope.day)).cast("date"))

    def _with_true_nulls(self, df: DataFrame) -> DataFrame:
        """Restore null partition values, which Hive readers return as the directory name."""
        catalog_columns = self.spark.catalog.listColumns(self._sql_name)
        column_names = (
            col.name
            for col in catalog_columns
            if col.isPartition and col.dataType == "string"
        )
        null_marker = lit(NULL_PARTITION)
        return df.withColumns(
            {name: nullif(column(name), null_marker) for name in column_names}
        )

    # Writing

    def overwrite(self, df: DataFrame, partitions: Partitions = None) -> int:
        """Overwrite the given partitions, or the whole table, with ``df``.

        A listed partition that receives no rows is left empty. Files in other partitions are not
        modified, and a row that belongs to one of them fails the load. An empty partition list is
        rejected. ``df`` may read from this table. Returns the number of rows written.
        """
        df = self.conform(df)
        if partitions is None and not self.partition_column:
            return self._overwrite_unpartitioned(df)
        if partitions is not None and not partitions:
            raise InvalidArgument(
                f"no partition of {self.name} is named to take the rows"
            )
        existing_leaves = self._leaves(partitions)
        row_count, written_leaves = self._insert(df, overwrite=True, only=partitions)
        drop_leaf_partitions(
            self.spark,
            self._sql_name,
            [leaf for leaf in existing_leaves if leaf not in written_leaves],
        )
        return row_count

    def overwrite_leaves(self, df: DataFrame) -> int:
        """Overwrite only the leaf partitions present in ``df``."""
        return self._insert(self.conform(df), overwrite=True)[0]

    def drop_partitions(self, partitions: Collection[Any]) -> None:
        """Drop the given partitions and their rows."""
        drop_leaf_partitions(self.spark, self._sql_name, self._leaves(partitions))

    def _create_from(self, df: DataFrame) -> int:
        # Fails if a concurrent load has just created the table, which must not be dropped below.
        self._redefine(f"CREATE TABLE {self._declaration(df.schema)}")
        try:
            return self._append(df)
        except Exception:
            self._redefine(f"DROP TABLE {self._sql_name}")
            raise

    def _append(self, df: DataFrame) -> int:
        return self._insert(self.conform(df), overwrite=False)[0]

    def _replace(self, df: DataFrame) -> int:
        with self._successor() as staging_table:
            return staging_table._create_from(df)

    def _refresh(self, df: DataFrame, scope: Scope | None) -> None:
        if scope is None:
            self.overwrite(df)
            return
        partition_value = self.partition_named(scope)
        field = self._partition_field
        retained_df = self.read([partition_value]).filter(~self.cleared_by(scope))
        partition_literal = lit(partition_text(partition_value)).cast(field.dataType)
        if field.name.lower() not in map(str.lower, df.columns):
            df = df.withColumn(field.name, partition_literal)
        df = self.conform(df)
        in_partition = column(field.name).eqNullSafe(partition_literal)
        outside_partition = ~in_partition
        if is_provably_empty(df.filter(outside_partition)):
            # All rows belong to the target partition, so write them in a single pass.
            self.overwrite(df.unionByName(retained_df), [partition_value])
            return
        # Validate every row during staging, before anything is deleted.
        df = self._checked(self.refusing_misspelt(df, [scope.day] if scope.day else []))
        with ScratchDirectory(self.spark) as scratch:
            staged = scratch.stage(df, strays=count_if(outside_partition))
            self.overwrite(
                staged.rows.filter(in_partition).unionByName(retained_df),
                [partition_value],
            )
            # Other partitions are only appended to. This is the only non-idempotent step, so it
            # runs last: a refresh that fails before this point is safe to retry.
            if staged.metrics["strays"]:
                self._append(staged.rows.filter(outside_partition))

    def _insert(
        self, df: DataFrame, *, overwrite: bool, only: Partitions = None
    ) -> tuple[int, set[LeafPartition]]:
        """Write a conformed DataFrame; return the row count and any overwritten leaf partitions."""
        partition_columns = self._definition.partition_columns
        metrics = {}
        if partition_columns:
            if overwrite and self._definition.overwrites_whole:
                raise InvalidArgument(
                    f"{self.name} has the option partitionOverwriteMode=static"
                )
            df = self._checked(df, only)
            if only is None or len(only) > 1 or len(partition_columns) > 1:
                # Rebalance to avoid small files and to split partitions that are too large for
                # one task. A single-partition write needs no shuffle for either.
                df = df.hint("rebalance", *map(column, partition_columns))
            if overwrite:
                string_columns = (
                    column(name).cast("string").alias(name)
                    for name in partition_columns
                )
                metrics["filled"] = collect_set(struct(*string_columns))
        df, observation = observe_row_count(df, **metrics)
        with dynamic_partition_overwrite(df.sparkSession):
            df.write.insertInto(self._sql_name, overwrite=overwrite)
        observed_metrics = observation.get
        return observed_metrics["count"], set(
            map(tuple, observed_metrics.get("filled", ()))
        )

    def _checked(self, df: DataFrame, only: Partitions = None) -> DataFrame:
        """Add checks that fail the write if a row would be written to the wrong partition."""
        partition_columns = self.partition_columns
        return df.withColumns(
            {name: self._checked_value(name, only) for name in partition_columns}
        )

    def _checked_value(self, name: str, only: Partitions) -> Column:
        value = column(name)
        if isinstance(self.schema[name].dataType, StringType):
            message = (
                f"the partition column {name} cannot keep empty text apart from null"
            )
            value = when(value == "", raise_error(message)).otherwise(value)
        if only is not None and name == self.partition_column:
            message = f"a row lies outside the partitions of {self.name} that are being replaced"
            value = when(self.in_partitions(only), value).otherwise(
                raise_error(message)
            )
        return value

    def _overwrite_unpartitioned(self, df: DataFrame) -> int:
        """Overwrite via staging, since Spark would truncate the table before running the query.

        A managed table is swapped by renaming. An external table must keep its location, so it
        is rewritten from the staged copy.
        """
        definition = self._definition
        if not definition.managed:
            with ScratchDirectory(self.spark) as scratch:
                return self._insert(scratch.stage(df).rows, overwrite=True)[0]
        with self._successor() as staging_table:
            self.spark.sql(
                f"CREATE TABLE {staging_table._sql_name} LIKE {self._sql_name}"
            )
            staging_table.set_properties(self.properties())
            staging_table._known = definition
            return staging_table._append(df)

    @contextmanager
    def _successor(self) -> Iterator[CatalogTable]:
        """Yield a staging table to create and populate; swap it in if the block succeeds."""
        suffix = uuid.uuid4().hex[:12]
        staging_table = self._like(self.spark, f"{self.name}_new_{suffix}")
        backup_table = CatalogTable(self.spark, f"{self.name}_old_{suffix}")
        try:
            yield staging_table
            self._rename_to(backup_table)
            try:
                staging_table._rename_to(self)
            except Exception:
                backup_table._rename_to(self)
                raise
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table._sql_name}")
            raise
        self.spark.sql(f"DROP TABLE {backup_table._sql_name}")

    def _rename_to(self, target: CatalogTable) -> None:
        self._redefine(f"ALTER TABLE {self._sql_name} RENAME TO {target._sql_name}")

    def _like(self, spark: SparkSession, name: str) -> Self:
        """Return a table object with the same layout and the given session and name."""
        table = copy.copy(self)
        table.spark, table.name, table._known = spark, name, None
        return table

    def _leaves(self, partitions: Partitions = None) -> list[LeafPartition]:
        return list_leaf_partitions(
            self.spark, self._sql_name, self.partition_column, partitions
        )

    @property
    def _sql_name(self) -> str:
        return ".".join(map(quoted, self.name.split(".")))

    @property
    def _partition_field(self) -> StructField:
        if not self.partition_column:
            raise SchemaMismatch(f"the table {self.name} is not partitioned")
        field = self.schema[self.partition_column]
        if not isinstance(field.dataType, PARTITION_COLUMN_TYPES):
            raise SchemaMismatch(
                f"{field.simpleString()} cannot name partitions of {self.name}"
            )
        return field

    @property
    def _definition(self) -> TableDefinition:
        if self._known is None:
            self._known = describe_table(self.spark, self._sql_name)
        return self._known

    def _declaration(self, schema: StructType) -> str:
        columns = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        ddl = f"{self._sql_name} ({columns.toDDL()}) USING parquet"
        if self._partition_by:
            ddl += f" PARTITIONED BY ({', '.join(map(quoted, self._partition_by))})"
        return ddl

    def _redefine(self, statement: str) -> None:
        self._known = None
        self.spark.sql(statement)


def _format_day_tokens(day: date) -> dict[str, str]:
    return {COMPACT_DAYS: str(day).replace("-", ""), DASHED_DAYS: str(day)}
