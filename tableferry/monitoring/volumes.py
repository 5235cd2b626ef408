"""Daily row count forecasts, used as expected values in post-load checks.

Each job's log row count is modeled as level + trend + weekly seasonality. The seasonal pattern is
shared by all jobs and scaled by a per-job amplitude. Failed and duplicate loads leave outliers in
the history, so every component is estimated with medians.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expm1,
    get,
    greatest,
    least,
    lit,
    log1p,
    median,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tableferry.functions.arrays import array_median, let
from tableferry.functions.outcomes import parse_row_count
from tableferry.monitoring.outcomes import get_daily_runs, get_latest_attempts

_DAYS_PER_WEEK = 7
# Maximum plausible magnitudes of the daily trend and the seasonal amplitude.
_MAX_TREND = 0.1
_MAX_SWING = 3.0
# Minimum difference between two weekday effects needed to estimate a job's seasonal amplitude.
_MIN_CONTRAST = 0.1


def get_daily_counts(runs: DataFrame) -> DataFrame:
    """Return ``loaded_rows`` from the latest successful run per job and ``partition_date``."""
    successful_runs = get_daily_runs(runs).filter(
        parse_row_count(col("out_line")).isNotNull()
    )
    counts = get_latest_attempts(successful_runs, "job_id", "partition_date")
    return counts.select("job_id", "partition_date", "loaded_rows")


def forecast_counts(
    counts: DataFrame,
    start_date: date,
    *,
    days: int = _DAYS_PER_WEEK,
    min_history: int = _DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast ``predicted_rows`` per job and ``partition_date`` over a horizon of ``days``.

    The forecast begins at ``start_date`` and uses only earlier counts. Jobs with fewer than
    ``min_history`` observations are excluded. ``counts`` has one row per job and day, so the date
    range bounds the size of each job's history.
    """
    point = struct(
        datediff("partition_date", lit(start_date)).alias("day"),
        log1p("loaded_rows").alias("y"),
    )
    histories = (
        counts.filter(col("partition_date") < lit(start_date))
        .groupBy("job_id")
        .agg(sort_array(collect_list(point)).alias("points"))
        .filter(size("points") >= min_history)
        .withColumn(
            "trend",
            _clamp(
                array_median(_compute_weekly_slopes()), -_MAX_TREND, _MAX_TREND, 0.0
            ),
        )
    )
    seasonality = lit(_estimate_weekly_seasonality(histories))

    def get_weekday_effect(day: Column) -> Column:
        return seasonality[pmod(day, lit(_DAYS_PER_WEEK))]

    def estimate_amplitude(point: Column, earlier_point: Column) -> Column:
        contrast = get_weekday_effect(point["day"]) - get_weekday_effect(
            earlier_point["day"]
        )
        delta = _detrend(point) - _detrend(earlier_point)
        return when(F.abs(contrast) >= _MIN_CONTRAST, delta / contrast)

    def compute_time_effect(day: Column) -> Column:
        return col("trend") * day + col("swing") * get_weekday_effect(day)

    amplitudes = transform(
        "points", lambda point, i: estimate_amplitude(point, get("points", i - 3))
    )
    levels = transform(
        "points", lambda point: point["y"] - compute_time_effect(point["day"])
    )
    day = col("day")
    return (
        histories.withColumn(
            "swing", _clamp(array_median(amplitudes), -_MAX_SWING, _MAX_SWING, 1.0)
        )
        .withColumn("level", array_median(levels))
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "job_id",
            date_add(lit(start_date), day).alias("partition_date"),
            greatest(expm1(col("level") + compute_time_effect(day)), lit(0.0)).alias(
                "predicted_rows"
            ),
        )
    )


def _compute_weekly_slopes() -> Column:
    """Compute the per-day slope between consecutive observations on the same weekday."""
    keyed_points = transform(
        "points",
        lambda p: struct(
            pmod(p["day"], lit(_DAYS_PER_WEEK)).alias("weekday"), p.alias("p")
        ),
    )

    def compute_slopes(by_weekday: Column) -> Column:
        def compute_slope(current: Column, index: Column) -> Column:
            previous = get(by_weekday, index - 1)
            dy, dx = (current["p"][name] - previous["p"][name] for name in ("y", "day"))
            return when(current["weekday"] == previous["weekday"], dy / dx)

        return transform(by_weekday, compute_slope)

    return let(sort_array(keyed_points), compute_slopes)


def _estimate_weekly_seasonality(histories: DataFrame) -> list[float]:
    """Return the median deviation of detrended values from their job's median, per weekday.

    Weekdays are indexed relative to the forecast start date.
    """
    detrended = transform("points", _detrend)
    points_df = histories.select(
        "points", "trend", array_median(detrended).alias("middle")
    ).select(explode("points").alias("point"), "trend", "middle")
    # Three decimals are precise enough and keep the exact median's frequency table small.
    deviation = F.round(_detrend(col("point")) - col("middle"), 3)
    weekday = pmod("point.day", lit(_DAYS_PER_WEEK))
    medians = dict(points_df.groupBy(weekday).agg(median(deviation)).collect())
    return [medians.get(day, 0.0) for day in range(_DAYS_PER_WEEK)]


def _detrend(point: Column) -> Column:
    return point["y"] - col("trend") * point["day"]


def _clamp(value: Column, low: float, high: float, default: float) -> Column:
    return least(greatest(coalesce(value, lit(default)), lit(low)), lit(high))
