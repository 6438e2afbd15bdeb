"""Entry points for the daily job's run modes and the alert mart it populates."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.common import (
    LOAD_DAY,
    MID_MONTH,
    REPORT_DAY,
    open_warehouse,
    initialize_warehouse,
    build_screening,
)
from cardwatch.rules.holders import read_holders
from cardwatch.sources.export import export_alerts, read_export
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import Delivery, FeedSource, FeedTables
from cardwatch.sources.scratch import materialize, resolve_output_folder
from cardwatch.warehouse.daily import DailyJob, RunStopped
from cardwatch.warehouse.ledger import Ledger
from cardwatch.warehouse.maintenance import (
    compute_control_totals,
    merge_corrections,
    repair_terminal_history,
)
from cardwatch.warehouse.mart import append_report, backfill_alerts, restate_report
from cardwatch.warehouse.schedule import DEFAULT_PLAN_DAYS, LoadPlan, get_planned_days
from cardwatch.warehouse.store import Warehouse


def _build_daily_job(
    extract: Extract, warehouse: Warehouse, source: FeedSource | None = None
) -> DailyJob:
    return DailyJob(warehouse, source or FeedTables(extract), read_holders(extract))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    day: date | None = LOAD_DAY,
    out_dir: str | None = None,
    source: FeedSource | None = None,
) -> DataFrame:
    """Load one business date into the warehouse, run the fraud report, then export and return the mart.

    If `day` is None, load yesterday. Feeds are read from the extract's tables unless `source` specifies an inbox.
    """
    extract = Extract(spark, data_dir)
    job = _build_daily_job(extract, initialize_warehouse(extract, out_dir), source)
    job.run(day)
    return job.warehouse.mart.read()


def daily_run_cold_start(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = DEFAULT_PLAN_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Bootstrap an empty warehouse by running its first business dates; return the mart."""
    job = _build_daily_job(Extract(spark, data_dir), open_warehouse(spark, out_dir))
    job.catch_up(days)
    return job.warehouse.mart.read()


def daily_run_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every unfinished date of the load plan in order, even if feeds are missing; return the mart."""
    extract = Extract(spark, data_dir)
    job = _build_daily_job(extract, initialize_warehouse(extract, out_dir))
    job.catch_up(get_planned_days(extract["load_plan"]))
    return job.warehouse.mart.read()


def daily_run_restart(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY, out_dir: str | None = None
) -> DataFrame:
    """Simulate recovery with two interrupted runs and a complete one; return the warehouse's control totals.

    The warehouse folder is the only state shared by the three runs.
    """
    extract = Extract(spark, data_dir)
    path = resolve_output_folder(spark, out_dir).path
    for stop_after in ("transactions", "mart", None):
        with suppress(RunStopped):
            _build_daily_job(extract, initialize_warehouse(extract, path)).run(
                day, stop_after=stop_after
            )
    return compute_control_totals(open_warehouse(spark, path))


def late_alert_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the load plan, then rescreen its full date range; backfill and return the alerts that the runs missed."""
    extract = Extract(spark, data_dir)
    job = _build_daily_job(extract, initialize_warehouse(extract, out_dir))
    days = get_planned_days(extract["load_plan"])
    if not days:
        return job.warehouse.mart.read().filter("false")
    shared_inputs = job.shared_inputs(days[0])
    job.catch_up(days, shared_inputs)
    return backfill_alerts(
        job.warehouse, shared_inputs.holders, days[0], recent=shared_inputs.recent
    )


def fraud_report(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Screen the stored operations from `day` on with all rules, write the alerts to the mart and return it."""
    return mart_accumulate(spark, data_dir, [day], out_dir)


def mart_accumulate(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (MID_MONTH, REPORT_DAY),
    out_dir: str | None = None,
) -> DataFrame:
    """Append the reports for `days` to the mart in the given order, skipping existing alerts."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    holders = materialize(read_holders(extract))
    for day in days:
        append_report(warehouse, holders, day)
    return warehouse.mart.read()


def mart_export(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the report, export the full mart as text sorted by event time, and read the export back."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    append_report(warehouse, materialize(read_holders(extract)), day)
    return read_export(export_alerts(warehouse.mart.read(), warehouse.exports))


def mart_restatement(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the report, merge corrections and repair terminal history, then restate the report; return the diff."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    holders = materialize(read_holders(extract))
    if not warehouse.mart.version():
        append_report(warehouse, holders, day)
    merge_corrections(warehouse, Delivery(extract["transaction_feed"]))
    repair_terminal_history(warehouse)
    return restate_report(warehouse, holders, day)


def suppressed_alerts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the alerts suppressed by an earlier stage, along with the rule that took precedence."""
    return build_screening(Extract(spark, data_dir), day).suppressed()


def feed_intake_ledger(
    spark: SparkSession,
    data_dir: str,
    passes_until: Sequence[date] = (DEFAULT_PLAN_DAYS[-1], date.max),
    out_dir: str | None = None,
) -> DataFrame:
    """Archive the planned files in one pass per cutoff date; return the ledger of processed and missing files."""
    extract = Extract(spark, data_dir)
    ledger = Ledger(open_warehouse(spark, out_dir))
    days = get_planned_days(extract["load_plan"])
    for cutoff in passes_until:
        ledger.take(FeedTables(extract), [day for day in days if day <= cutoff])
    return ledger.table.read()


def load_plan_rotation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Advance the cyclic load plan by one run and return it, flagging the next date to process."""
    plan = LoadPlan(open_warehouse(spark, out_dir))
    plan.table.create(Extract(spark, data_dir).path("load_plan"))
    plan.advance()
    return plan.describe()
