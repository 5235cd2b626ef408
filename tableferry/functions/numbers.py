"""Exact arithmetic and checks for non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnan, lit

MONEY_TOTAL_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def is_non_finite(value: Column) -> Column:
    """Return whether a floating-point value is NaN or infinite."""
    return isnan(value) | (F.abs(value) == float("inf"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    quotient = call_function("div", dividend, lit(divisor))
    return quotient - (dividend % divisor < 0).cast("bigint")
