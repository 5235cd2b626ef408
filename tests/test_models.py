"""Test duration and volume models for held-out accuracy and behaviour with limited history."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from statistics import mean, median

import pytest

from tableferry.jobs import scheduling
from tableferry.monitoring.durations import DurationModel
from tableferry.monitoring.volumes import forecast_counts
from tests.support import to_multiset, data_folder, connect_duckdb

RUNS_SCHEMA = "job_id bigint, size bigint, executors int, seconds double"
JOBS_SCHEMA = "job_id bigint, target_db string"
COUNTS_SCHEMA = "job_id bigint, partition_date date, loaded_rows bigint"
START = date(2025, 4, 23)
SUCCESSFUL_RUNS_SQL = (
    "FROM load_runs WHERE regexp_full_match(out_line, 'succ?ess [0-9]{1,12}')"
)


def test_predict_load_duration(spark):
    data_dir = data_folder("sf0.01")
    with connect_duckdb(data_dir) as conn:
        durations = conn.sql(
            "SELECT started_at < '2025-04-24', run_id, epoch(finished_at - started_at) "
            f"{SUCCESSFUL_RUNS_SQL} AND finished_at > started_at"
        ).fetchall()
    baseline = median(seconds for is_train, _, seconds in durations if is_train)
    predictions = scheduling.predict_load_duration(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        row[1:] for row in durations if not row[0]
    )
    error = mean(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    )
    assert error <= 0.3 * mean(
        abs(math.log(baseline / actual)) for _, actual, _ in predictions
    )


def test_duration_model_generalizes_and_ignores_partitioning(frame):
    rng = random.Random(3)

    def generate_run(job_id):
        size = int(10 ** rng.uniform(3, 8))
        executors = 2 ** rng.randrange(6)
        return (
            job_id,
            size,
            executors,
            (20 + size / executors / 1000) * (1 + job_id % 2),
        )

    # Half of the jobs have no run history, so the model only knows their target database.
    jobs_df = frame(
        JOBS_SCHEMA, *((job_id, "ab"[job_id % 2]) for job_id in range(40)), (99, "new")
    )
    train_df = frame(
        RUNS_SCHEMA, *(generate_run(rng.randrange(20)) for _ in range(600))
    )
    unseen_runs = [(None, 0, None, None), (99, 10**12 - 1, 0, None), (100, 5, 1, None)]
    test_df = frame(
        RUNS_SCHEMA,
        *(generate_run(rng.randrange(40)) for _ in range(100)),
        *unseen_runs,
    )
    predictions = DurationModel.fit(train_df, jobs_df).predict(test_df).collect()
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    assert (
        mean(
            abs(math.log(r.predicted_seconds / r.seconds))
            for r in predictions
            if r.seconds
        )
        < 0.15
    )
    assert to_multiset(
        DurationModel.fit(train_df.repartition(5), jobs_df).predict(test_df)
    ) == to_multiset(predictions)


@pytest.mark.parametrize(
    ("history", "estimate"),
    [([], None), ([(1, 500, 2, 60.0)], pytest.approx(60, rel=0.01))],
)
def test_duration_model_handles_minimal_history(frame, history, estimate):
    model = DurationModel.fit(
        frame(RUNS_SCHEMA, *history), frame(JOBS_SCHEMA, (1, "a"), (2, "b"))
    )
    prediction = model.predict(frame(RUNS_SCHEMA, (2, 9, None, None))).first()
    assert prediction.predicted_seconds == estimate


def test_forecast_loaded_rows(spark):
    data_dir = data_folder("sf0.01")
    with connect_duckdb(data_dir) as conn:
        daily_counts = conn.sql(
            "SELECT job_id, try_strptime(replace(partition_token, '-', ''), '%Y%m%d')::DATE AS d, "
            "arg_max(split_part(out_line, ' ', 2)::BIGINT, (started_at, run_id)) "
            f"{SUCCESSFUL_RUNS_SQL} AND job_id IS NOT NULL AND d IS NOT NULL GROUP BY ALL"
        ).fetchall()
    actual_counts = {(job_id, day): count for job_id, day, count in daily_counts}
    history = {job_id: [] for job_id, _ in actual_counts}
    for job_id, day, count in daily_counts:
        history[job_id] += [count] * (day < START)
    forecast_dates = [START + timedelta(n) for n in range(7)]

    forecasts = scheduling.forecast_loaded_rows(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in forecasts) == to_multiset(
        (job_id, day, actual_counts.get((job_id, day)))
        for job_id in history
        if len(history[job_id]) >= 7
        for day in forecast_dates
    )
    scored = [
        (job_id, actual, predicted)
        for job_id, _, actual, predicted in forecasts
        if actual
    ]
    error = median(abs(predicted / actual - 1) for _, actual, predicted in scored)
    assert error <= 0.5 * median(
        abs(median(history[job_id]) / actual - 1) for job_id, actual, _ in scored
    )


def test_forecast_captures_trend_and_weekly_seasonality_despite_outliers(frame):
    def compute_true_count(job_id, day):
        return 10 ** (3 + job_id) * 1.01**day * (1 + job_id / 2 if day % 7 >= 5 else 1)

    outliers = {(1, -3): 0, (2, -9): 10**11, (3, 0): 1}
    rows = [
        (
            job_id,
            START + timedelta(day),
            outliers.get((job_id, day), round(compute_true_count(job_id, day))),
        )
        for job_id in (1, 2, 3)
        for day in range(-28, 1)
    ]
    rows += [(4, START - timedelta(n * 400), 0) for n in range(1, 8)]
    rows += [(5, START - timedelta(n), 5) for n in range(1, 7)]
    forecasts = forecast_counts(frame(COUNTS_SCHEMA, *rows), START).collect()
    expected = {
        (job_id, day): compute_true_count(job_id, day) * (job_id < 4)
        for job_id in (1, 2, 3, 4)
        for day in range(7)
    }
    predicted = {
        (job_id, (day - START).days): count for job_id, day, count in forecasts
    }
    assert predicted == pytest.approx(expected, rel=0.02)
