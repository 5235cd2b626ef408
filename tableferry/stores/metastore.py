"""Helpers for table and partition metadata in the catalog. None of them scan table data."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from tableferry.names import quoted

# Values of a table's first partition column. A None element selects the null partition;
# None instead of a collection selects the whole table.
Partitions = Collection[Any] | None
# A lowest-level partition: the values of all partition columns, as strings.
LeafPartition = tuple[str | None, ...]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Types allowed for partition columns, because Python and the catalog format them the same way.
PARTITION_COLUMN_TYPES = (StringType, IntegralType, DateType, BooleanType)

# Maximum number of partitions to look up individually. Above this, one full listing is cheaper.
_SMALL_PARTITION_COUNT = 8
# Hive treats a requested value as a pattern, so only values without special characters are safe.
_PLAIN_VALUE_PATTERN = re.compile("[0-9A-Za-z-]+")


@dataclass(frozen=True)
class TableDefinition:
    """A table's catalog metadata.

    Attributes:
        managed: whether dropping the table or a partition also deletes its data files.
        overwrites_whole: whether the table's options force static partition overwrite mode, in
            which any overwrite removes all partitions.
    """

    schema: StructType
    partition_columns: list[str]
    location: str | None
    managed: bool
    overwrites_whole: bool
    properties: dict[str, str]


def describe_table(spark: SparkSession, table: str) -> TableDefinition:
    """Return the definition of an existing table, with its comment included in the properties."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()[0][0]
    )
    comment = {"comment": metadata["comment"]} if "comment" in metadata else {}
    options = {
        k.lower(): v.lower() for k, v in metadata.get("storage_properties", {}).items()
    }
    return TableDefinition(
        schema=spark.table(table).schema,
        partition_columns=metadata.get("partition_columns", []),
        location=metadata.get("location"),
        managed=metadata.get("type") == "MANAGED",
        overwrites_whole=options.get("partitionoverwritemode") == "static",
        properties=metadata.get("table_properties", {}) | comment,
    )


def list_leaf_partitions(
    spark: SparkSession, table: str, first_column: str, partitions: Partitions = None
) -> list[LeafPartition]:
    """List the leaf partitions under ``partitions``, which are values of ``first_column``."""
    requested = None if partitions is None else set(map(partition_text, partitions))
    clauses = [""]
    is_small_request = (
        requested is not None and len(requested) <= _SMALL_PARTITION_COUNT
    )
    if is_small_request and all(
        _PLAIN_VALUE_PATTERN.fullmatch(value or "") for value in requested
    ):
        clauses = [
            f" PARTITION ({quoted(first_column)} = '{value}')" for value in requested
        ]
    leaves = []
    for clause in clauses:
        for (path,) in spark.sql(f"SHOW PARTITIONS {table}{clause}").collect():
            values = [segment.partition("=")[2] for segment in path.split("/")]
            leaves.append(
                tuple(None if v == NULL_PARTITION else unquote(v) for v in values)
            )
    return [leaf for leaf in leaves if requested is None or leaf[0] in requested]


def drop_leaf_partitions(
    spark: SparkSession, table: str, leaves: Sequence[LeafPartition]
) -> None:
    """Drop the given leaf partitions and delete their data."""
    if not leaves:
        return
    definition = describe_table(spark, table)
    names, specs = definition.partition_columns, []
    for leaf in leaves:
        pairs = (
            f"{quoted(name)} = {quote_string_literal(value)}"
            for name, value in zip(names, leaf)
        )
        specs.append(f"PARTITION ({', '.join(pairs)})")
    if not definition.managed:
        # Dropping an external table's partition leaves its files in place, so the old rows would
        # reappear on the next write to that partition.
        nulls = ", ".join(["NULL"] * (len(definition.schema) - len(names)))
        for spec in specs:
            spark.sql(f"INSERT OVERWRITE {table} {spec} SELECT {nulls} LIMIT 0")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def partition_text(value: Any) -> str | None:
    """Format a partition value as it appears in the catalog."""
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def quote_string_literal(text: str | None) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
