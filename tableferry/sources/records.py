"""Semi-structured records with varying keys, from a JSON column or a list of dictionaries."""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    posexplode_outer,
    when,
)

from tableferry.errors import InvalidArgument, SchemaMismatch
from tableferry.frames import Schema, to_struct_type, from_arrow
from tableferry.functions import json_objects
from tableferry.names import column
from tableferry.sources.declared import count_non_null_columns

UNREADABLE = "unreadable"

_MEMBERS_COLUMN = "_members"
_JSON_VALUE_TYPES = ("string", "nested", "boolean", "bigint", "double")


def parse_records(
    df: DataFrame,
    schema: Schema,
    *,
    payload: str = "payload",
    keep: Sequence[str] = (),
    misfit_column: str | None = None,
) -> DataFrame:
    """Parse each payload's top-level keys into the declared columns, one row per input row.

    Key matching is exact and case-sensitive. Extra keys are ignored, and a duplicate key uses its
    last value. A missing key or a value that cannot be cast becomes null. The result also includes
    the ``keep`` columns and an ``unreadable`` flag for payloads that are not strict JSON objects.

    Args:
        misfit_column: name of an added column that counts the failed casts in each row.
    """
    entries = col(_MEMBERS_COLUMN)
    target_schema = to_struct_type(schema)
    cast_columns = (
        json_objects.cast_value(column(field.name), field.dataType).alias(field.name)
        for field in target_schema
    )
    raw_columns = (
        json_objects.lookup_value(entries, name).alias(name)
        for name in target_schema.names
    )
    passthrough_columns = [column(name) for name in keep]
    raw_df = _with_parsed_payload(df, payload).select(
        *passthrough_columns, *raw_columns, entries.isNull().alias(UNREADABLE)
    )
    if misfit_column is None:
        return raw_df.select(*passthrough_columns, *cast_columns, UNREADABLE)
    non_null_count = count_non_null_columns(target_schema.names)
    typed_df = raw_df.select(
        *passthrough_columns,
        *cast_columns,
        UNREADABLE,
        non_null_count.alias(misfit_column),
    )
    return typed_df.withColumn(misfit_column, column(misfit_column) - non_null_count)


def check_required_keys(
    df: DataFrame, required_keys: Sequence[str], *, payload: str = "payload"
) -> DataFrame:
    """Add a ``reason`` column, which is null for records that have all required keys.

    Otherwise it is ``unreadable``, or ``missing_<key>`` for the first key that is absent or null.
    """
    entries = col(_MEMBERS_COLUMN)
    reason = when(entries.isNull(), UNREADABLE)
    for key in required_keys:
        reason = reason.when(
            json_objects.lookup_value(entries, key).isNull(), f"missing_{key}"
        )
    return (
        _with_parsed_payload(df, payload)
        .withColumn("reason", reason)
        .drop(_MEMBERS_COLUMN)
    )


def infer_columns(
    df: DataFrame, *, record_id: str, received: str, payload: str = "payload"
) -> DataFrame:
    """Infer a column for every top-level key in the valid payloads.

    Returns ``key_name``, ``column_type``, the number of records in which the key is ``present``,
    its ``null_count`` and when it was ``first_seen``. Redelivered records are counted once.
    Payloads are reduced to their keys and value types before any shuffle.
    """
    entry = col("entry")
    value_type = json_objects.infer_value_type(json_objects.entry_value(entry))
    type_bits = create_map(
        *(lit(v) for i, name in enumerate(_JSON_VALUE_TYPES) for v in (name, 1 << i))
    )
    radix = 1 << len(_JSON_VALUE_TYPES)
    # Pack position and type into one integer so that max() finds a duplicate key's last type.
    position_and_type = col("position").cast("bigint") * radix + coalesce(
        type_bits[value_type], lit(0)
    )
    occurrences = (
        df.select(
            record_id,
            received,
            posexplode_outer(json_objects.parse_entries(column(payload))).alias(
                "position", "entry"
            ),
        )
        .filter(col("position").isNotNull())
        .groupBy(record_id, json_objects.entry_key(entry).alias("key_name"))
        .agg(
            (F.max(position_and_type) % radix).alias("kind"),
            F.min(received).alias("received"),
        )
    )
    return occurrences.groupBy("key_name").agg(
        _infer_column_type(bit_or("kind")).alias("column_type"),
        count(lit(1)).alias("present"),
        count_if(col("kind") == 0).alias("null_count"),
        F.min("received").alias("first_seen"),
    )


def from_records(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    schema: Schema | None = None,
    *,
    misfit_column: str | None = None,
) -> DataFrame:
    """Create a DataFrame from dictionaries. Missing keys become null.

    With a schema, values are cast as in :func:`parse_records`. Without one, the columns are the
    keys in order of first appearance, with types inferred from the Python values.
    """
    records = list(records)
    if schema is not None:
        payloads = pa.table({"payload": pa.array(map(_to_json, records), pa.string())})
        parsed_df = parse_records(
            from_arrow(spark, payloads), schema, misfit_column=misfit_column
        )
        return parsed_df.drop(UNREADABLE)
    keys = dict.fromkeys(key for record in records for key in record)
    if not keys:
        raise InvalidArgument("records without any key need a schema")
    return from_arrow(
        spark, pa.table({key: _to_arrow_array(records, key) for key in keys})
    )


def _with_parsed_payload(df: DataFrame, payload: str) -> DataFrame:
    """Parse each payload once. The explode stops the optimizer inlining this into later filters."""
    return df.withColumn(
        _MEMBERS_COLUMN, explode(array(json_objects.parse_entries(column(payload))))
    )


def _infer_column_type(type_mask: Column) -> Column:
    """Return the common type of a key's values, given a bitmask of the observed types."""
    type_bits = {name: 1 << i for i, name in enumerate(_JSON_VALUE_TYPES)}
    return (
        when(type_mask == 0, "unknown")
        .when(type_mask.bitwiseAND(type_bits["nested"]) != 0, "nested")
        .when(type_mask == type_bits["boolean"], "boolean")
        .when(type_mask == type_bits["bigint"], "bigint")
        .when(
            type_mask.isin(
                type_bits["double"], type_bits["double"] | type_bits["bigint"]
            ),
            "double",
        )
        .otherwise("string")
    )


def _to_json(record: Mapping[str, Any]) -> str:
    def to_json_scalar(value: Any) -> Any:
        if isinstance(value, (bytes, bytearray)):
            return base64.b64encode(value).decode()
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return None if isinstance(value, (Mapping, list, tuple, set)) else value

    return json.dumps(
        {str(key): to_json_scalar(value) for key, value in record.items()}, default=str
    )


def _to_arrow_array(records: list[Mapping[str, Any]], key: str) -> pa.Array:
    try:
        return pa.array([record.get(key) for record in records])
    except (pa.ArrowException, OverflowError) as error:
        raise SchemaMismatch(
            f"the values of {key} have no common type; declare one"
        ) from error
