"""Standalone transaction and blacklist loads, feed data quality checks, and fact table maintenance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.analytics import feed_audits
from cardwatch.plans.common import open_warehouse, initialize_warehouse
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import FEEDS, TRANSACTIONS, Delivery, Inbox, with_file_name
from cardwatch.sources.table import Table
from cardwatch.warehouse.loads import (
    stage_transactions,
    store_blacklist,
    store_transactions,
)
from cardwatch.warehouse.maintenance import deduplicate_transactions, merge_corrections


def loaded_rows(table: Table) -> DataFrame:
    """Return the fact table rows loaded from feed files, excluding the initial seed rows."""
    return table.read(opening_rows=False).filter(F.col("feed_date").isNotNull())


def load_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new operations from all transaction files to the fact table, and return them."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    store_transactions(warehouse, Delivery(extract["transaction_feed"]))
    return loaded_rows(warehouse.transactions)


def load_blacklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new passports from all blacklist files to the blacklist, and return them."""
    extract = Extract(spark, data_dir)
    warehouse = initialize_warehouse(extract, out_dir)
    store_blacklist(warehouse, Delivery(extract["blacklist_feed"]))
    return loaded_rows(warehouse.blacklist)


def scan_transaction_files(inbox: Inbox, out_dir: str | None = None) -> DataFrame:
    """Parse all transaction files in an inbox into the typed staging table, and return it with the file names."""
    staging = stage_transactions(
        open_warehouse(inbox.folder.spark, out_dir), inbox.everything(TRANSACTIONS)
    )
    staged_rows = with_file_name(staging.read(), TRANSACTIONS)
    return staged_rows.select(*staged_rows.drop("feed_date").columns, "feed_date")


def transaction_feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the transaction feed into a typed staging table and a quarantine table; return the quarantined rows."""
    warehouse = open_warehouse(spark, out_dir)
    stage_transactions(
        warehouse, Delivery(Extract(spark, data_dir)["transaction_feed"])
    )
    return warehouse.quarantine(TRANSACTIONS).read().drop("file_name")


def feed_length_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check every file against the declared string length limits, and copy overlong rows to a side table."""
    extract = Extract(spark, data_dir)
    overlong_rows = reduce(
        DataFrame.union,
        [feed_audits.find_overlong_rows(feed, extract[feed.name]) for feed in FEEDS],
    )
    open_warehouse(spark, out_dir).side_table(
        "overlong_rows", feed_audits.OVERLONG_ROW_SCHEMA
    ).replace(overlong_rows)
    return reduce(
        DataFrame.union,
        [feed_audits.build_length_report(feed, extract[feed.name]) for feed in FEEDS],
    )


def transaction_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per transaction file, counting every row as invalid, already loaded or appended."""
    extract = Extract(spark, data_dir)
    return feed_audits.compute_control_totals(
        extract["transaction_feed"], extract["fact_transactions"]
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations redelivered with different values, which the insert-only load silently drops."""
    extract = Extract(spark, data_dir)
    return feed_audits.find_conflicting_redeliveries(
        extract["transaction_feed"], extract["fact_transactions"]
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late- and early-arriving operations; the daily rules skip those older than their lookback window."""
    extract = Extract(spark, data_dir)
    return feed_audits.compute_arrival_delays(
        extract["transaction_feed"], extract["fact_transactions"]
    )


def blacklist_cumulative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports that are dropped from the cumulative blacklist, change entry date or arrive backdated."""
    return feed_audits.find_blacklist_discontinuities(
        Extract(spark, data_dir)["blacklist_feed"]
    )


def fact_deduplication(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table in place; return one row per operation with its original row count."""
    return deduplicate_transactions(
        initialize_warehouse(Extract(spark, data_dir), out_dir)
    )


def transaction_corrections_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the transaction feed into the fact table; return each id's latest feed record and its merge action."""
    extract = Extract(spark, data_dir)
    return merge_corrections(
        initialize_warehouse(extract, out_dir), Delivery(extract["transaction_feed"])
    )
