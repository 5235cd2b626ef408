"""Parsers for the outcome line printed by an import: ``success N`` or ``error MESSAGE``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

# Also accept the misspelling "sucess" from legacy importers, whose output is still in the run log.
_SUCCESS_LINE = r"\A(?:success|sucess) ([0-9]{1,12})\z"


def parse_row_count(line: Column) -> Column:
    """Extract the row count from a well-formed success line; null for any other output."""
    return regexp_extract(line, _SUCCESS_LINE, 1).try_cast("bigint")


def reports_error(line: Column) -> Column:
    """Return whether the run reported an error; false for malformed or missing output."""
    return coalesce(line.startswith("error"), lit(False))
