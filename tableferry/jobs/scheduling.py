"""Jobs that analyse scheduled loads and their run history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.connections import resolve_targets
from tableferry.functions.times import wall_clock
from tableferry.jobs.tables import read_table, read_tables
from tableferry.monitoring import outcomes
from tableferry.monitoring.clashes import find_conflicting_runs
from tableferry.monitoring.concurrency import compute_peak_concurrency
from tableferry.monitoring.durations import DurationModel, get_run_durations
from tableferry.monitoring.freshness import find_stale_jobs
from tableferry.monitoring.volumes import get_daily_counts, forecast_counts
from tableferry.plans import dependencies
from tableferry.scratch import materialize

_RUNS_SQL = """
SELECT *,
    CASE WHEN regexp_full_match(out_line, 'succ?ess [0-9]{1,12}')
        THEN split_part(out_line, ' ', 2)::BIGINT END AS loaded_rows,
    CASE WHEN regexp_full_match(partition_token, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND partition_token >= '0001'
        THEN try_strptime(replace(partition_token, '-', ''), '%Y%m%d')::DATE END AS partition_date
FROM load_runs
"""

_JOB_DEPENDENCIES_SQL = """
SELECT DISTINCT writer.job_id AS feeder, reader.job_id AS fed
FROM load_jobs writer JOIN (SELECT job_id, unnest(source_tables) AS name FROM load_jobs) reader
ON reader.name = writer.target_table AND reader.job_id <> writer.job_id
"""


def _read_runs_and_jobs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "load_runs", "load_jobs")


def resolve_job_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scheduled load's arguments and resolve its target connection to an address.

    This catches misconfigured loads before they are due to run, without opening connections or
    reading passwords.
    """
    jobs = read_table(spark, data_dir, "load_jobs")
    return resolve_targets(jobs, read_table(spark, data_dir, "conn_registry"))


JOB_CONNECTION_URLS_SQL = """
WITH pieces AS (
    SELECT conn_name, lower(db_type) AS kind, nullif(conn_server, '') AS h, conn_port AS p,
        h || coalesce(':' || p, '') AS hp, nullif(db_name, '') AS d, nullif(conn_httpport, '') AS w
    FROM conn_registry
), resolved AS (
    SELECT job_id,
        CASE kind
            WHEN 'mysql' THEN 'jdbc:mysql://' || hp || '/' || d
            WHEN 'postgresql' THEN 'jdbc:postgresql://' || hp || '/' || d
            WHEN 'mssql' THEN 'jdbc:sqlserver://' || hp || ';databaseName=' || d
            WHEN 'oracle' THEN 'jdbc:oracle:thin:@//' || h || ':' || coalesce(p, 1521) || '/' || d
            WHEN 'hive'
                THEN 'hive://' || coalesce(h, 'localhost') || ':' || coalesce(p, 10000) || '/' || d
            WHEN 'sqlite' THEN 'sqlite:///' || d
            WHEN 'warehouse' THEN h || ':' || w
        END AS found,
        CASE
            WHEN (source_sql <> '' AND target_table <> '' AND target_db <> '') IS NOT TRUE
                THEN 'missing_argument'
            WHEN conn_name IS NULL THEN 'unknown_connection'
            WHEN coalesce(kind, '') NOT IN
                ('mysql', 'postgresql', 'mssql', 'oracle', 'hive', 'sqlite', 'warehouse')
                THEN 'unsupported_type'
            WHEN found IS NULL THEN 'incomplete' ELSE 'ok'
        END AS status
    FROM load_jobs LEFT JOIN pieces ON conn_name = target_db
)
SELECT job_id, status, CASE WHEN status = 'ok' THEN found END AS address FROM resolved
"""


def run_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs with a success, error or unclear outcome, by day and target connection.

    The scheduler only records a run's output line. Runs that were killed or have malformed output
    are counted separately because they may have left the target partially loaded.
    """
    return outcomes.summarize_daily_runs(*_read_runs_and_jobs(spark, data_dir))


RUN_OUTCOMES_SQL = f"""
SELECT started_at::DATE AS run_date, target_db, count(*) AS runs, count(loaded_rows) AS successes,
    count(*) FILTER (starts_with(out_line, 'error')) AS errors,
    runs - successes - errors AS unclear,
    coalesce(sum(loaded_rows), 0)::BIGINT AS reported_rows
FROM ({_RUNS_SQL}) LEFT JOIN load_jobs USING (job_id) GROUP BY run_date, target_db
"""


def loads_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily partitions due in April 2025 that never ran or whose latest attempt failed.

    An earlier success does not count, because a later failed attempt may have cleared the
    partition.
    """
    runs, jobs = _read_runs_and_jobs(spark, data_dir)
    return outcomes.find_pending_backfills(
        runs, jobs, date(2025, 3, 31), date(2025, 4, 29)
    )


PENDING_LOADS_SQL = f"""
WITH last AS (
    SELECT *, count(*) OVER (PARTITION BY job_id, partition_date) AS tries
    FROM ({_RUNS_SQL}) SEMI JOIN load_jobs USING (job_id) WHERE partition_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_id, partition_date ORDER BY started_at DESC, run_id DESC) = 1
), owed AS (
    SELECT job_id, DATE '2025-03-31' + unnest(range(30))::INT AS partition_date
    FROM (SELECT DISTINCT job_id FROM last)
)
SELECT job_id, partition_date, if(run_id IS NULL, 'never_ran', 'failed') AS reason,
    coalesce(tries, 0) AS attempts, run_id AS last_run_id
FROM owed LEFT JOIN last USING (job_id, partition_date) WHERE loaded_rows IS NULL
"""


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs that refreshed the same data concurrently.

    One run can delete or duplicate the rows the other has just loaded while both still report
    success.
    """
    return find_conflicting_runs(*_read_runs_and_jobs(spark, data_dir))


CONFLICTING_RUNS_SQL = """
WITH runs AS (
    SELECT run_id, target_table, replace(partition_token, '-', '') AS token,
        epoch_us(started_at) AS t0, epoch_us(finished_at) AS t1
    FROM load_runs JOIN load_jobs USING (job_id) WHERE finished_at > started_at
)
SELECT a.run_id AS run_a, b.run_id AS run_b, target_table,
    (least(a.t1, b.t1) - greatest(a.t0, b.t0)) // 1000000 AS overlap_seconds
FROM runs a JOIN runs b USING (target_table)
WHERE a.run_id < b.run_id AND a.t0 < b.t1 AND b.t0 < a.t1 AND (a.token = b.token) IS NOT FALSE
"""


def peak_concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs and executors for each target connection.

    A target's connection limit must accommodate these peaks.
    """
    return compute_peak_concurrency(*_read_runs_and_jobs(spark, data_dir))


PEAK_LOADS_SQL = """
WITH runs AS (
    SELECT target_db, started_at, finished_at, greatest(executors, 0) AS size
    FROM load_runs JOIN load_jobs USING (job_id) WHERE finished_at > started_at
), levels AS (
    SELECT target_db, moment, count(*) AS n, sum(size) AS workers
    FROM (SELECT DISTINCT target_db, started_at AS moment FROM runs) JOIN runs USING (target_db)
    WHERE started_at <= moment AND moment < finished_at GROUP BY ALL
)
SELECT target_db, max(n) AS peak_runs, first(moment ORDER BY n DESC, moment) AS peak_at,
    max(workers)::BIGINT AS peak_executors
FROM levels GROUP BY target_db
"""


def stale_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loads that have not succeeded since one of their source tables was last loaded.

    Their targets are stale even if no error was reported.
    """
    return find_stale_jobs(*_read_runs_and_jobs(spark, data_dir))


STALE_LOADS_SQL = f"""
WITH successes AS (
    SELECT * FROM ({_RUNS_SQL}) JOIN load_jobs USING (job_id) WHERE loaded_rows IS NOT NULL
), reads AS (
    SELECT job_id, target_table AS own, unnest(source_tables) AS name,
        (SELECT max(started_at) FROM successes s WHERE s.job_id = j.job_id) AS last_read_at
    FROM load_jobs j
)
SELECT reads.job_id, last_read_at, count(DISTINCT name) AS newer_inputs,
    max(finished_at) AS newest_input_at
FROM reads JOIN successes ON target_table = name
WHERE name IS DISTINCT FROM own AND finished_at > coalesce(last_read_at, '-infinity')
GROUP BY ALL
"""


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful runs that loaded under half or over twice the job's median row count.

    The median covers the previous seven successful runs. A load still succeeds when its source is
    incomplete or duplicated, so the row count is the only sign of the problem.
    """
    return outcomes.detect_row_count_anomalies(read_table(spark, data_dir, "load_runs"))


COUNT_ANOMALIES_SQL = f"""
WITH recent AS (
    SELECT run_id, job_id, loaded_rows, list_sort(list(loaded_rows) OVER (
        PARTITION BY job_id ORDER BY started_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )) AS counts
    FROM ({_RUNS_SQL}) WHERE job_id IS NOT NULL AND loaded_rows IS NOT NULL
)
SELECT run_id, job_id, loaded_rows, counts[4] AS usual_rows,
    if(loaded_rows < usual_rows, 'low', 'high') AS kind
FROM recent WHERE len(counts) = 7 AND (2 * loaded_rows < counts[4] OR loaded_rows > 2 * counts[4])
"""


def load_order_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort loads topologically into parallel waves and flag those blocked by a dependency cycle.

    Each load is scheduled after all loads that write its source tables.
    """
    return dependencies.assign_execution_waves(read_table(spark, data_dir, "load_jobs"))


# A path longer than the number of jobs must contain a cycle.
LOAD_WAVES_SQL = f"""
WITH RECURSIVE feeds AS ({_JOB_DEPENDENCIES_SQL}), walks AS (
    SELECT job_id, 1 AS depth FROM load_jobs
    UNION
    SELECT fed, depth + 1 FROM walks JOIN feeds ON feeder = job_id
    WHERE depth <= (SELECT count(*) FROM load_jobs)
), longest AS (
    SELECT job_id, max(depth) AS deepest, deepest > (SELECT count(*) FROM load_jobs) AS blocked
    FROM walks GROUP BY job_id
)
SELECT job_id, (SELECT count(*) FROM feeds WHERE fed = job_id) AS feeder_count,
    CASE WHEN NOT blocked THEN deepest END AS wave, blocked
FROM longest
"""


def downstream_reload_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loads to rerun: those whose latest run failed and everything downstream of them.

    A load that read a failed load's target is invalid even if it succeeded. Each row includes the
    nearest failed job and the number of hops to it.
    """
    runs, jobs = _read_runs_and_jobs(spark, data_dir)
    return dependencies.find_downstream_jobs(jobs, outcomes.find_failed_jobs(runs))


RELOAD_SET_SQL = f"""
WITH RECURSIVE feeds AS ({_JOB_DEPENDENCIES_SQL}), last AS (
    SELECT * FROM ({_RUNS_SQL}) SEMI JOIN load_jobs USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) = 1
), walks AS (
    SELECT job_id, 0 AS hops, job_id AS cause_job_id FROM last WHERE loaded_rows IS NULL
    UNION
    SELECT fed, hops + 1, cause_job_id FROM walks JOIN feeds ON feeder = job_id
    WHERE hops < (SELECT count(*) FROM load_jobs)
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY hops, cause_job_id) = 1
"""


def cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the loads into groups that can be migrated to a new system independently.

    This ensures that no table is written in one system and used in the other.
    """
    return dependencies.find_independent_groups(
        read_table(spark, data_dir, "load_jobs")
    )


CUTOVER_GROUPS_SQL = f"""
WITH RECURSIVE feeds AS ({_JOB_DEPENDENCIES_SQL}), links(a, b) AS (
    SELECT feeder, fed FROM feeds UNION ALL SELECT fed, feeder FROM feeds
    UNION ALL SELECT x.job_id, y.job_id FROM load_jobs x JOIN load_jobs y USING (target_table)
), reached AS (
    SELECT job_id, job_id AS origin FROM load_jobs
    UNION SELECT b, origin FROM reached JOIN links ON a = job_id WHERE origin < b
)
SELECT job_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY job_id
"""


def predict_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on the runs before 24 April 2025 and predict the remaining runs.

    The predictions help to plan load windows. Each row includes the run's actual duration, which
    is held out from training.
    """
    runs, jobs = _read_runs_and_jobs(spark, data_dir)
    df = get_run_durations(runs)
    is_train = col("started_at") < wall_clock(date(2025, 4, 24))
    predictions = DurationModel.fit(df.filter(is_train), jobs).predict(
        df.filter(~is_train)
    )
    return predictions.select(
        "run_id", col("seconds").alias("actual_seconds"), "predicted_seconds"
    )


def forecast_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily job's forecast and actual row counts for the week from 23 April 2025.

    A post-load check can compare its row count with the forecast, which accounts for trend and
    day-of-week seasonality.
    """
    counts = materialize(get_daily_counts(read_table(spark, data_dir, "load_runs")))
    forecast = forecast_counts(counts, date(2025, 4, 23))
    return forecast.join(counts, ["job_id", "partition_date"], "left").select(
        "job_id",
        "partition_date",
        col("loaded_rows").alias("actual_rows"),
        "predicted_rows",
    )
