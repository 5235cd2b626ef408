"""Delimited load files, for transferring a table between systems with no direct connection.

The files are UTF-8 with one row per line and tab-separated fields. Null is ``\\N``; backslash, tab,
line feed, carriage return and NUL are escaped with a backslash, as bulk loaders expect; binary
values are hex-encoded. Because a line break always ends a row, the files are splittable and can be
read in parallel at any size, unlike quoted CSV.

An export directory contains the files under ``data`` and a ``manifest``, written last, with the
column names, their types and the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    raise_error,
    replace,
    size,
    split,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from tableferry.errors import VerificationFailed
from tableferry.frames import from_tuples
from tableferry.functions.text import to_lossless_string
from tableferry.names import column, require_distinct_columns
from tableferry.operators.nesting import require_flat_schema
from tableferry.scratch import observe_row_count

_SEPARATOR = "\t"
_NULL_MARKER = r"\N"
# Characters to escape in addition to the backslash. Readers strip a byte order mark at the start
# of a file, so it must never be the first character.
_BOM = "\N{BYTE ORDER MARK}"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0", _BOM: "\\" + _BOM}
_MANIFEST_SCHEMA = "columns array<struct<name: string, type: string>>, row_count bigint"


@dataclass(frozen=True)
class Manifest:
    """The expected schema and row count of an export."""

    schema: StructType
    row_count: int


def export_load_files(df: DataFrame, export_dir: str) -> Manifest:
    """Write ``df`` and its manifest to a directory that does not already contain an export."""
    require_distinct_columns(df.columns)
    require_flat_schema(df.schema, "a load file")
    lines, observation = observe_row_count(
        df.select(concat_ws(_SEPARATOR, *map(_encode_field, df.schema)))
    )
    lines.write.text(f"{export_dir}/data", lineSep="\n")
    manifest = Manifest(df.schema, observation.get["count"])
    columns = [(field.name, field.dataType.simpleString()) for field in manifest.schema]
    manifest_df = from_tuples(
        df.sparkSession, [(columns, manifest.row_count)], _MANIFEST_SCHEMA
    )
    manifest_df.write.json(f"{export_dir}/manifest")
    return manifest


def read_manifest(spark: SparkSession, export_dir: str) -> Manifest:
    """Read the manifest of an export."""
    manifest_row = spark.read.json(
        f"{export_dir}/manifest", _MANIFEST_SCHEMA, mode="FAILFAST"
    ).first()
    if manifest_row is None:
        raise VerificationFailed(f"the manifest of {export_dir} is empty")
    fields = [
        StructField(name, DataType.fromDDL(ddl))
        for name, ddl in manifest_row["columns"]
    ]
    return Manifest(StructType(fields), manifest_row["row_count"])


def read_load_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export using the schema in its manifest.

    Raises immediately if the row count does not match the manifest. A row with the wrong number of
    fields, or a field that cannot be decoded, fails the job that reads it.
    """
    manifest = read_manifest(spark, export_dir)
    lines = spark.read.text(f"{export_dir}/data", lineSep="\n")
    if (actual_count := lines.count()) != manifest.row_count:
        raise VerificationFailed(
            f"{export_dir} holds {actual_count} rows, but its manifest says {manifest.row_count}"
        )
    fields = col("fields")
    num_fields = len(manifest.schema)
    validated_fields = when(size(fields) == num_fields, fields).otherwise(
        raise_error(f"a row of {export_dir} does not have {num_fields} fields")
    )
    return (
        lines.select(split("value", _SEPARATOR).alias("fields"))
        .select(validated_fields.alias("fields"))
        .select(
            *(
                _decode_field(fields[i], field)
                for i, field in enumerate(manifest.schema)
            )
        )
    )


def _encode_field(field: StructField) -> Column:
    value = column(field.name)
    match field.dataType:
        case StringType():
            text = replace(value, lit("\\"), lit("\\\\"))
            for character, escape in _ESCAPES.items():
                text = replace(text, lit(character), lit(escape))
        case BinaryType():
            text = F.hex(value)
        case _:
            text = to_lossless_string(value, field.dataType)
    return coalesce(text, lit(_NULL_MARKER))


def _decode_field(text: Column, field: StructField) -> Column:
    match field.dataType:
        case StringType():
            value = when(text.contains("\\"), _unescape(text)).otherwise(text)
        case BinaryType():
            value = unhex(text)
        case _:
            value = text.try_cast(field.dataType)
    decode_error = raise_error(
        f"a load file has a damaged value in the column {field.name}"
    )
    return when(text != _NULL_MARKER, coalesce(value, decode_error)).alias(field.name)


def _unescape(text: Column) -> Column:
    """Decode escape sequences. An escaped backslash must not start another escape, so backslashes
    and tabs use tab-prefixed placeholders until the end. Encoded fields never contain raw tabs.
    """
    replacements = {
        "\\\\": "\tb",
        **{escape: character for character, escape in _ESCAPES.items()},
    }
    replacements |= {r"\t": "\tt", "\tb": "\\", "\tt": "\t"}
    for escape, replacement in replacements.items():
        text = replace(text, lit(escape), lit(replacement))
    return text
