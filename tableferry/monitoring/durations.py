"""Regression model of load duration, used to plan load windows.

Log duration is a polynomial in log size and log executor count, plus per-target and per-job
offsets. A single pass aggregates the runs into sufficient statistics per job. Their totals form the
normal equations, which are the only part solved on the driver. The offsets remain a DataFrame
because they grow with the number of jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    when,
    zeroifnull,
)

from tableferry.functions.outcomes import parse_row_count
from tableferry.functions.times import seconds_between
from tableferry.operators.keys import join_lookup
from tableferry.scratch import ScratchDirectory, materialize

# Shrink each offset as if its group had this many additional runs with zero residual.
_PRIOR_RUNS = 3
_RIDGE_PENALTY = 1e-3
_LOG_CLAMP_MARGIN = math.log(10)
# Quantize values to multiples of 1 / _GRID, a power of two. Sums of their products are then exact
# and independent of the order in which tasks aggregate them.
_GRID = 1024


def get_run_durations(runs: DataFrame) -> DataFrame:
    """Return successful runs with a positive duration, including their ``size`` and ``seconds``."""
    duration = seconds_between(F.col("started_at"), F.col("finished_at"))
    return (
        runs.filter(F.col("finished_at") > F.col("started_at"))
        .select(
            "run_id",
            "job_id",
            "executors",
            "started_at",
            parse_row_count(F.col("out_line")).alias("size"),
            duration.cast("double").alias("seconds"),
        )
        .filter(F.col("size").isNotNull())
    )


@dataclass(frozen=True)
class DurationModel:
    """Predicts run duration in seconds from ``size``, ``executors`` and ``job_id``.

    Runs with a null executor count or an unseen job still get a prediction. Predictions are
    clamped to within a factor of ten of the range of training durations.
    """

    weights: list[float]
    offsets: DataFrame | None
    log_bounds: tuple[float, float]

    @classmethod
    def fit(cls, training_df: DataFrame, jobs: DataFrame) -> DurationModel:
        """Fit the model on runs labeled with ``seconds``, using each job's ``target_db``."""
        variables = [*_build_features(), log("seconds")]
        index_pairs = list(zip(*np.triu_indices(len(variables))))
        job_stats = _sum_cross_products_by_job(training_df, variables, index_pairs)
        with ScratchDirectory(training_df.sparkSession) as scratch:
            staged = scratch.stage(
                job_stats.join(jobs.select("job_id", "target_db"), "job_id", "full"),
                totals=expr(
                    f"array({', '.join(f'sum(sums[{n}])' for n in range(len(index_pairs)))})"
                ),
                shortest=F.min("shortest"),
                longest=F.max("longest"),
            )
            min_seconds = staged.metrics["shortest"]
            max_seconds = staged.metrics["longest"]
            if min_seconds is None:
                return cls([], None, (0.0, 0.0))
            weights = _fit_ridge_weights(staged.metrics["totals"], len(variables))
            offsets = materialize(_compute_job_offsets(staged.rows, weights))
        return cls(
            weights,
            offsets,
            (
                math.log(min_seconds) - _LOG_CLAMP_MARGIN,
                math.log(max_seconds) + _LOG_CLAMP_MARGIN,
            ),
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is null only if there was no training data."""
        if self.offsets is None:
            return runs.withColumn("predicted_seconds", lit(None).cast("double"))
        fitted = sum(
            weight * feature for weight, feature in zip(self.weights, _build_features())
        )
        lower_bound, upper_bound = map(lit, self.log_bounds)
        clamped = least(
            greatest(fitted + zeroifnull("offset"), lower_bound), upper_bound
        )
        runs_with_offsets = runs.join(self.offsets, "job_id", "left")
        return runs_with_offsets.withColumn("predicted_seconds", exp(clamped)).drop(
            "offset"
        )


def _build_features() -> list[Column]:
    """Build cubic features to fit both startup-bound small loads and throughput-bound large ones."""
    log_executors = when(F.col("executors") > 0, log("executors"))
    is_missing = log_executors.isNull().cast("double")
    log_executors = coalesce(log_executors, lit(0.0))
    load = (log1p("size") - log_executors) / 10 - 1
    return [
        lit(1.0),
        load,
        load**2,
        load**3,
        log_executors,
        log_executors * load,
        is_missing,
        is_missing * load,
    ]


def _sum_cross_products_by_job(
    runs: DataFrame, variables: list[Column], index_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Compute each job's ``sums`` of pairwise products and its minimum and maximum duration."""
    quantized = (
        (rint(col * _GRID) / _GRID).alias(f"v{i}") for i, col in enumerate(variables)
    )
    sums = expr(f"array({', '.join(f'sum(v{i} * v{j})' for i, j in index_pairs)})")
    by_job = runs.select("job_id", "seconds", *quantized).groupBy("job_id")
    return by_job.agg(
        sums.alias("sums"),
        F.min("seconds").alias("shortest"),
        F.max("seconds").alias("longest"),
    )


def _fit_ridge_weights(upper_triangle: list[float], num_variables: int) -> list[float]:
    """Ridge-regress the last variable on the others. The first is the unpenalized intercept."""
    upper_indices = np.triu_indices(num_variables)
    gram = np.zeros((num_variables, num_variables))
    gram[upper_indices] = gram.T[upper_indices] = upper_triangle
    penalty = _RIDGE_PENALTY * np.diag([0.0] + [1.0] * (num_variables - 2))
    return np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1]).round(6).tolist()


def _compute_job_offsets(jobs: DataFrame, weights: list[float]) -> DataFrame:
    """Compute each job's ``offset`` from the model residuals.

    The offset is the target's shrunken mean residual plus the shrunken mean of the job's
    remaining residuals.
    """
    # The leading entries are products with the intercept, so they equal each variable's sum.
    fitted = sum(weight * F.col("sums")[i] for i, weight in enumerate(weights))
    residuals = jobs.select(
        "job_id",
        "target_db",
        zeroifnull(F.col("sums")[0]).alias("runs"),
        # Cast to decimal so that the sum does not depend on aggregation order.
        zeroifnull(F.col("sums")[len(weights)] - fitted)
        .cast("decimal(28,9)")
        .alias("error"),
    )
    target_offsets_df = residuals.groupBy("target_db").agg(
        (F.sum("error") / (F.sum("runs") + _PRIOR_RUNS)).alias("shared")
    )
    target_offset = zeroifnull("shared")
    job_offset = (F.col("error") - F.col("runs") * target_offset) / (
        F.col("runs") + _PRIOR_RUNS
    )
    return join_lookup(residuals, target_offsets_df, "target_db").select(
        "job_id", (target_offset + job_offset).alias("offset")
    )
