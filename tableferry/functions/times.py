"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_dt_interval,
    replace,
    substring_index,
    trunc,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tableferry.errors import InvalidArgument
from tableferry.functions.text import parse_date

MICROS_PER_SECOND = 1_000_000


def wall_clock(value: str | date | datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (
        seconds_between(wall_clock("1970-01-01"), timestamp) * MICROS_PER_SECOND
    ).cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which depends on the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    hours = floor(seconds_between(midnight, timestamp) / 3600).cast("int")
    return midnight + make_dt_interval(hours=hours)


def start_of_period(timestamp: Column, period: str) -> Column:
    """Return the start date of the ``day``, ``week`` or ``month`` containing ``timestamp``."""
    if period not in ("day", "week", "month"):
        raise InvalidArgument(f"unknown period {period!r}; use day, week or month")
    date_col = timestamp.cast("date")
    return date_col if period == "day" else trunc(date_col, period)


def extract_date(value: Column, data_type: DataType) -> Column:
    """Extract the date from a date, a timestamp or their string forms; otherwise return null."""
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("date")
    return parse_date(substring_index(value.cast("string"), " ", 1))


def format_partition_date(date_col: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` partition value, preserving nulls."""
    return replace(date_col.cast("date").cast("string"), lit("-"), lit(""))


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise InvalidArgument(f"the last day {end} lies before the first day {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
