"""Row digests for comparing data without shuffling full rows.

Digests are 128-bit non-cryptographic hashes: they detect accidental changes, not tampering.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tableferry.names import column

_DIGEST_HALVES = ("low", "high")
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_digest(fields: Iterable[StructField]) -> Column:
    """Hash the given columns. Null equals null, NaN equals NaN and -0.0 equals 0.0."""
    inputs = []
    for field in fields:
        value = column(field.name)
        if isinstance(field.dataType, MapType):
            value = sort_array(map_entries(value))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = to_json(value, _LOSSLESS_JSON_OPTIONS)
        # xxhash64 skips nulls; without the null flag, (x, null) and (null, x) would collide.
        inputs += [value.isNull(), value]
    return struct(
        *(xxhash64(lit(half), *inputs).alias(half) for half in _DIGEST_HALVES)
    )


def digest_aggregates(digest: Column) -> dict[str, Column]:
    """Return aggregates that identify a multiset of rows: the count and a sum per digest half.

    Digests are summed rather than XORed, so pairs of duplicate rows do not cancel out and the
    sums of two multisets add up to those of their union.
    """
    sums = {half: F.sum(digest[half].cast("decimal(28,0)")) for half in _DIGEST_HALVES}
    return {"rows": count(digest), **sums}


def fingerprint(digest: Column) -> Column:
    """Aggregate row digests into an order-independent checksum string; null for empty input."""
    aggregates = digest_aggregates(digest)
    return when(aggregates["rows"] > 0, sha2(concat_ws(":", *aggregates.values()), 256))
