"""Entry points for loading, reading, auditing and repairing the SCD Type 2 terminal history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics.data_audits import find_history_issues
from cardwatch.analytics.geography import count_terminals_by_day
from cardwatch.plans.common import LOAD_DAY, MID_MONTH, REPORT_DAY, initialize_warehouse
from cardwatch.rules.places import get_active_terminals, with_terminal
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import TERMINALS, Delivery, FeedTables
from cardwatch.warehouse.loads import store_terminals
from cardwatch.warehouse.maintenance import repair_terminal_history
from cardwatch.warehouse.terminals import compute_snapshot_churn, diff_snapshot


def load_terminals(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY, out_dir: str | None = None
) -> DataFrame:
    """Merge the terminal snapshot for `day` into the history, and return the full history."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    store_terminals(warehouse, Delivery(FeedTables(extract).read(TERMINALS, [day])))
    return warehouse.terminals.read()


def terminals_after_load(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY, out_dir: str | None = None
) -> DataFrame:
    """Merge the terminal snapshot for `day`, and return the active terminals after the merge."""
    return get_active_terminals(load_terminals(spark, data_dir, day, out_dir), day)


def load_terminals_legacy(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY, out_dir: str | None = None
) -> DataFrame:
    """Merge the snapshot for `day` with legacy warehouse logic to reconcile a migration; return the full history."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    store_terminals(
        warehouse, Delivery(FeedTables(extract).read(TERMINALS, [day])), legacy=True
    )
    return warehouse.terminals.read()


def terminal_history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all pending terminal snapshots, oldest first, and return the full history."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    store_terminals(warehouse, Delivery(extract["terminal_feed"]))
    return warehouse.terminals.read()


def terminal_cut_diff(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Preview the inserts, updates and deletes from the snapshot for `day`, plus changes the load would miss."""
    extract = Extract(spark, data_dir)
    snapshot = FeedTables(extract).read(TERMINALS, [day])
    differences = diff_snapshot(extract["terminal_history"], snapshot, day)
    return differences.filter("false") if snapshot.isEmpty() else differences


def terminal_feed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terminals each pending snapshot would upsert and delete, to catch truncated files before loading."""
    extract = Extract(spark, data_dir)
    delivery = Delivery(extract["terminal_feed"])
    return compute_snapshot_churn(
        extract["terminal_history"], delivery.rows, delivery.days
    )


def terminals_as_of(
    spark: SparkSession, data_dir: str, day: date = MID_MONTH
) -> DataFrame:
    """Return the active terminals and their attributes as of `day`."""
    return get_active_terminals(Extract(spark, data_dir)["terminal_history"], day)


def transactions_with_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with their terminal's type, city and address as of the transaction date."""
    extract = Extract(spark, data_dir)
    return with_terminal(extract["fact_transactions"], extract["terminal_history"])


def terminal_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals whose history has overlaps, gaps or inverted date ranges, which cause incorrect city alerts."""
    return find_history_issues(Extract(spark, data_dir)["terminal_history"])


def terminal_history_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the history with non-overlapping versions. The unrepaired history remains readable."""
    warehouse = initialize_warehouse(Extract(spark, data_dir), out_dir)
    repair_terminal_history(warehouse)
    return warehouse.terminals.read()


def terminal_fleet_by_day(
    spark: SparkSession, data_dir: str, month: date = REPORT_DAY
) -> DataFrame:
    """Count the active, added and removed terminals per city for each day of `month`."""
    return count_terminals_by_day(Extract(spark, data_dir)["terminal_history"], month)
