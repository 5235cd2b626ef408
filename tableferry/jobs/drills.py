"""Recovery drills that simulate rejected, interrupted and restarted loads and report the result."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tableferry.errors import TableExists
from tableferry.frames import from_tuples, union_with_label, union_by_name
from tableferry.functions.numbers import money_sum, money_sum_or_zero
from tableferry.functions.text import full_match, parse_date
from tableferry.jobs.databases import build_item_sales_query
from tableferry.jobs.refreshes import prepare_lines_query
from tableferry.jobs.tables import SALES_DAY, SALES_DAY_PARTITION, line_totals
from tableferry.jobs.workspace import Workspace
from tableferry.loads.imports import run_import
from tableferry.loads.maintenance import PartitionArchiver
from tableferry.loads.resume import ResumableCopy
from tableferry.loads.schedule import ScheduledLoad, run_schedule
from tableferry.operators.keys import join_null_safe


def import_entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the import entry point with four invalid argument sets, then once per refresh mode.

    Reports each call's outcome and the target's total row count after it.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse()
    valid_kwargs = {
        "source": prepare_lines_query(workspace, f"cdate = DATE '{SALES_DAY}'"),
        "target": target.name,
        "partition": SALES_DAY_PARTITION,
        "connection": workspace.catalog.connection,
        "registry": workspace.read("conn_registry"),
    }
    scenarios = [
        {"target": None},
        {"source": f"SELECT * FROM {workspace.table('no_such_table').name}"},
        {"partition": "20250431"},
        {"connection": workspace.unique("no_such_connection")},
        {"date_column": "cdate"},
        {},
        {"partition": None},
    ]
    report = []
    for call_no, overrides in enumerate(scenarios, start=1):
        outcome = run_import(spark, **valid_kwargs | overrides)
        report.append(
            (call_no, outcome.status, outcome.rows, target.count(), str(outcome))
        )
    schema = "call_no int, status string, loaded_rows bigint, target_rows bigint, message string"
    return from_tuples(spark, report, schema)


def migrate_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders to missing, empty and populated tables in ``fail`` and ``ignore`` save modes.

    These modes prevent a one-off load from running twice. Reports each write's ``outcome`` and
    the target's resulting row count and total amount.
    """
    workspace = Workspace(spark, data_dir)
    orders, replica = (
        workspace.read(name).select("order_id", "total_amt")
        for name in ("source_orders", "replica_orders")
    )

    outcomes, target_dfs = [], []
    for mode, state in product(("fail", "ignore"), ("missing", "empty", "filled")):
        target = workspace.table(f"orders_{mode}_{state}")
        if state == "empty":
            target.create_if_missing(replica.schema)
        elif state == "filled":
            target.write(replica)
        try:
            outcome = "skipped" if target.write(orders, mode).skipped else "written"
        except TableExists:
            outcome = "error"
        outcomes.append((target.name, mode, state, outcome))
        target_dfs.append(target.read().withColumn("name", lit(target.name)))

    schema = "name string, save_mode string, target_state string, outcome string"
    measures = count(lit(1)).alias("target_rows"), money_sum("total_amt").alias(
        "target_amt"
    )
    totals = union_by_name(target_dfs).groupBy("name").agg(*measures)
    report = from_tuples(spark, outcomes, schema).join(totals, "name", "left")
    return report.fillna({"target_rows": 0}).drop("name")


SAVE_MODE_OUTCOMES_SQL = """
WITH states AS (
    SELECT 'missing' AS target_state, count(*) AS n, sum(total_amt) AS amount FROM source_orders
    UNION ALL SELECT 'empty', 0, NULL
    UNION ALL SELECT 'filled', count(*), sum(total_amt) FROM replica_orders
)
SELECT save_mode, target_state,
    CASE WHEN target_state = 'missing' THEN 'written' WHEN save_mode = 'fail' THEN 'error'
        ELSE 'skipped' END AS outcome,
    n AS target_rows, amount::DECIMAL(28,2) AS target_amt
FROM (SELECT *, unnest(['fail', 'ignore']) AS save_mode FROM states)
"""


def resume_stopped_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy order lines by day, simulate a crash in the first batch after March, and restart twice.

    Reports each day's target totals and the run that committed it.
    """
    workspace = Workspace(spark, data_dir)
    lines = workspace.read("order_item_daily")

    def create_copy_job() -> ResumableCopy:
        return ResumableCopy(
            lines, workspace.table("lines", ["cdate"]), workspace.table("ledger")
        )

    copy_job = create_copy_job()
    pending_days = copy_job.pending()
    completed_days = [
        day for day in pending_days if day is not None and day < date(2025, 4, 1)
    ]
    copy_job.write(pending_days[: len(completed_days) + 1])
    copy_job.commit(completed_days, run_no=1)
    for run_no in (2, 3):
        create_copy_job().run(run_no)

    daily_totals = copy_job.target.read().groupBy("cdate").agg(*line_totals())
    commits = copy_job.ledger.read().select(col("batch").alias("cdate"), "committed_by")
    return join_null_safe(daily_totals, commits, ["cdate"], "left")


COMMITTED_BATCHES_SQL = """
SELECT cdate, count(*) AS row_count, sum(hs_wq_amt)::DECIMAL(28,2) AS amount,
    if(cdate < DATE '2025-04-01', 1, 2) AS committed_by
FROM order_item_daily GROUP BY cdate
"""


def archive_old_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive partitions dated before 2025-03-15, simulating a crash between copy and delete.

    Reports the resulting per-partition totals of the live and archive tables.
    """
    workspace = Workspace(spark, data_dir)
    live = workspace.warehouse()
    archive = workspace.table("archived_lines", ["p"])
    archiver = PartitionArchiver(
        live,
        archive,
        lambda p: full_match(p, "[0-9]{8}") & (parse_date(p) < date(2025, 3, 15)),
    )
    archiver.copy()
    archiver.run()
    all_lines = union_with_label("place", live=live.read(), archive=archive.read())
    return all_lines.groupBy("place", "p").agg(*line_totals())


ARCHIVED_PARTITIONS_SQL = """
SELECT if(p ~ '^[0-9]{8}$' AND p >= '0001' AND try_strptime(p, '%Y%m%d') < DATE '2025-03-15',
        'archive', 'live') AS place,
    p, count(*) AS row_count, sum(hs_wq_amt)::DECIMAL(28,2) AS amount
FROM wh_order_items GROUP BY ALL
"""


def run_load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a DAG of four refreshes, first without the store dimension and then with it.

    The first run completes the loads whose inputs are available, and the second runs only the rest.
    Reports each load's ``status`` and target totals after each run.
    """
    workspace = Workspace(spark, data_dir)
    regional_sales_query = """
        SELECT cdate, region_name, sum(hs_wq_amt) AS hs_wq_amt
        FROM daily LEFT JOIN stores USING (store_id)
        GROUP BY cdate, region_name
    """
    loads = [
        ScheduledLoad("regional", regional_sales_query, ["daily", "stores"]),
        ScheduledLoad("daily", build_item_sales_query("lines"), ["lines"]),
        ScheduledLoad("stores", "SELECT * FROM store_dim", ["store_dim"]),
        ScheduledLoad("lines", "SELECT * FROM order_item_daily", ["order_item_daily"]),
    ]
    empty_df = from_tuples(spark, [], "hs_wq_amt decimal(18,2)")
    report = []
    for run_no, source_table in enumerate(("order_item_daily", "store_dim"), start=1):
        workspace.register(source_table)
        outcomes = run_schedule(
            workspace.catalog, loads, workspace.table("ledger"), run_no
        )
        for name, outcome in outcomes.items():
            target = workspace.table(name)
            target_df = (
                union_by_name([empty_df, target.read()])
                if target.exists()
                else empty_df
            )
            totals = target_df.agg(
                count(lit(1)), money_sum_or_zero("hs_wq_amt")
            ).first()
            report.append((run_no, name, outcome.status, *totals))
    return from_tuples(
        spark,
        report,
        "run_no int, target_table string, status string, target_rows bigint, amount decimal(28,2)",
    )


SCHEDULE_OUTCOMES_SQL = """
WITH sizes(target_table, first_status, n, amount) AS (
    SELECT 'lines', 'success', count(*), sum(hs_wq_amt) FROM order_item_daily
    UNION ALL SELECT 'stores', 'error', count(*), 0 FROM store_dim
    UNION ALL SELECT 'daily', 'success', count(DISTINCT (cdate, store_id, item_id)), sum(hs_wq_amt)
    FROM order_item_daily
    UNION ALL SELECT 'regional', 'blocked', count(DISTINCT (cdate, region_name)), sum(hs_wq_amt)
    FROM order_item_daily LEFT JOIN store_dim USING (store_id)
), runs AS (SELECT *, unnest([1, 2]) AS run_no FROM sizes)
SELECT run_no, target_table,
    CASE WHEN run_no = 1 THEN first_status WHEN first_status = 'success' THEN 'skipped'
        ELSE 'success' END AS status,
    if(status IN ('error', 'blocked'), 0, n) AS target_rows,
    if(status IN ('error', 'blocked'), 0, coalesce(runs.amount, 0))::DECIMAL(28,2) AS amount
FROM runs
"""
