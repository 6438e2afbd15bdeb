"""Idempotent loads of raw feed rows into the warehouse.

Each load accepts any number of files. It labels its commit with their business dates and parts, and skips
files that are already committed, so it can be retried or resumed without creating duplicates,
even for rows without a key. A date with no rows is a no-op.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import run_concurrently
from cardwatch.sources.feeds import (
    BLACKLIST,
    TRANSACTIONS,
    Delivery,
    Feed,
    with_file_name,
)
from cardwatch.sources.table import Table
from cardwatch.warehouse.cleaning import validate_blacklist, validate_transactions
from cardwatch.warehouse.inserts import filter_new_rows
from cardwatch.warehouse.key_index import KeyIndex
from cardwatch.warehouse.store import Warehouse
from cardwatch.warehouse.terminals import merge_snapshots, merge_snapshots_legacy

log = logging.getLogger(__name__)

FEED_VALIDATORS = {TRANSACTIONS: validate_transactions, BLACKLIST: validate_blacklist}


class StaleSnapshotError(ValueError):
    """Raised when a terminal snapshot is no newer than one already applied; merging it would corrupt the history."""


def get_pending_days(table: Table, delivery: Delivery) -> list[date]:
    """Return the dates of the files not yet loaded into the table, in order."""
    labels = table.labels()
    if loaded_labels := sorted(labels.intersection(map(delivery.label, delivery.days))):
        log.info(
            "%s has the files of %s already; passing over them",
            table.folder.path,
            ", ".join(loaded_labels),
        )
    return [day for day in delivery.days if delivery.label(day) not in labels]


def _get_commit_labels(delivery: Delivery, days: Collection[date]) -> set[str]:
    return {*map(str, days), *map(delivery.label, days)}


def append_files(
    table: Table, rows: DataFrame, delivery: Delivery, unique_key: str | None = None
) -> None:
    """Append the rows of files not yet loaded. If `unique_key` is given, append only rows with new keys."""
    if pending_days := get_pending_days(table, delivery):
        new_rows = rows.filter(F.col("feed_date").isin(pending_days))
        if unique_key:
            new_rows = filter_new_rows(
                new_rows, table.read(), unique_key, KeyIndex(table, unique_key)
            )
        table.append(new_rows, *_get_commit_labels(delivery, pending_days))


def _validate_and_load(
    warehouse: Warehouse,
    feed: Feed,
    delivery: Delivery,
    table: Table,
    unique_key: str | None = None,
) -> None:
    if not delivery.days:
        return
    validated = FEED_VALIDATORS[feed](delivery.rows)
    run_concurrently(
        warehouse.spark,
        lambda: append_files(
            warehouse.quarantine(feed), with_file_name(validated.bad(), feed), delivery
        ),
        lambda: append_files(table, validated.good(), delivery, unique_key),
    )


def stage_transactions(warehouse: Warehouse, delivery: Delivery) -> Table:
    """Write all valid, typed rows to the staging table and quarantine the rest. Return the staging table."""
    staging_table = warehouse.side_table(
        "staged_transactions", warehouse.transactions.schema
    )
    _validate_and_load(warehouse, TRANSACTIONS, delivery, staging_table)
    return staging_table


def store_transactions(warehouse: Warehouse, delivery: Delivery) -> None:
    """Append transactions with new ids and quarantine malformed rows."""
    _validate_and_load(
        warehouse, TRANSACTIONS, delivery, warehouse.transactions, "trans_id"
    )


def store_blacklist(warehouse: Warehouse, delivery: Delivery) -> None:
    """Append new passports and quarantine malformed rows. Existing entries are never updated or deleted."""
    _validate_and_load(
        warehouse, BLACKLIST, delivery, warehouse.blacklist, "passport_num"
    )


def store_terminals(
    warehouse: Warehouse, delivery: Delivery, legacy: bool = False
) -> None:
    """Merge the full terminal snapshots in date order and publish the resulting history in one commit.

    `legacy` reproduces the bugs of the legacy warehouse, for parallel runs during a migration.
    """
    table = warehouse.terminals
    merge_fn = merge_snapshots_legacy if legacy else merge_snapshots
    if pending_days := get_pending_days(table, delivery):
        if str(pending_days[0]) <= (
            last_applied_day := max(table.labels(), default="").split(".")[0]
        ):
            raise StaleSnapshotError(
                f"the terminal list of {pending_days[0]} is no newer than the applied one of {last_applied_day}"
            )
        table.replace(
            merge_fn(table.read(), delivery.rows, pending_days),
            *_get_commit_labels(delivery, pending_days),
        )
