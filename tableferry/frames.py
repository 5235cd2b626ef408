"""Helpers for creating, combining and inspecting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tableferry.errors import SchemaMismatch

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string such as ``"id bigint, day date"``, or return a ``StructType`` as is."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a DataFrame from an Arrow table, preserving timezone-naive timestamps."""
    table = pa.table(
        list(map(_to_spark_compatible, table.column_names, table.columns)),
        table.column_names,
    )
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def from_tuples(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small collection of tuples, such as load outcomes."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, storing each one's keyword in the ``label`` column."""
    return union_by_name(df.withColumn(label, lit(name)) for name, df in dfs.items())


def is_provably_empty(df: DataFrame) -> bool:
    """Return whether the optimized plan guarantees zero rows, without scanning any data."""
    max_rows = df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isDefined() and max_rows.get() == 0


def fits_single_partition(df: DataFrame) -> bool:
    """Return whether the plan's size estimate is within ``spark.sql.files.maxPartitionBytes``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.filesMaxPartitionBytes()


def _to_spark_compatible(name: str, values: pa.ChunkedArray) -> pa.ChunkedArray:
    """Cast an Arrow column to the closest type Spark supports, rejecting lossy casts."""
    arrow_type = values.type
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_compatible(name, values.cast(arrow_type.value_type))
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        arrow_type = pa.timestamp("us", arrow_type.tz)
    elif pa.types.is_unsigned_integer(arrow_type):
        arrow_type = pa.int64()
    elif pa.types.is_null(arrow_type):
        arrow_type = pa.string()
    try:
        return values.cast(arrow_type)
    except pa.ArrowInvalid as error:
        raise SchemaMismatch(
            f"the column {name} has values that {arrow_type} cannot hold"
        ) from error
