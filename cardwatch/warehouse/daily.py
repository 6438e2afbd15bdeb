"""The daily job: load a business date's feeds, report fraud, export the mart."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame

from cardwatch.rules.report import DEFAULT_SETTINGS, RuleSettings
from cardwatch.session import run_concurrently
from cardwatch.sources.export import export_alerts
from cardwatch.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, FeedSource
from cardwatch.sources.scratch import materialize, scratch_scope
from cardwatch.warehouse.ledger import Ledger
from cardwatch.warehouse.loads import (
    StaleSnapshotError,
    store_blacklist,
    store_terminals,
    store_transactions,
)
from cardwatch.warehouse.mart import append_report
from cardwatch.warehouse.recent import RecentRowsSnapshot, snapshot_recent_rows
from cardwatch.warehouse.store import Warehouse

log = logging.getLogger(__name__)

StopPoint = Literal["transactions", "mart"]


class RunStopped(Exception):
    """The run was stopped on request before its files were marked processed."""


def yesterday() -> date:
    return date.today() - timedelta(days=1)


@dataclass(frozen=True)
class SharedInputs:
    """Inputs computed once for a series of reports: the cardholders and the stored operations in its date range."""

    holders: DataFrame
    recent: RecentRowsSnapshot


@dataclass(frozen=True)
class DailyJob:
    """The daily job for a warehouse, a feed source and the current cardholders.

    Every step commits atomically and checks the warehouse to see whether it has already run. After
    any failure, rerunning the date completes it without losing or duplicating rows. Rerunning a
    completed date loads newly arrived files and any new operations in resent transaction files.
    A terminal snapshot superseded by a newer one is rejected.
    """

    warehouse: Warehouse
    source: FeedSource
    holders: DataFrame
    settings: RuleSettings = DEFAULT_SETTINGS
    legacy_terminals: bool = False

    def run(self, day: date | None = None, stop_after: StopPoint | None = None) -> None:
        """Process one business date, yesterday by default. `stop_after` aborts the run early to test recovery."""
        self._run(day or yesterday(), lambda: materialize(self.holders), stop_after)

    def catch_up(
        self, days: Iterable[date], shared: SharedInputs | None = None
    ) -> list[date]:
        """Backfill the unfinished dates in `days` in chronological order and return them.

        The runs share one materialized copy of the cardholders and one scan of the stored operations to check.
        To reuse these for later reports on the same date range, build them first and pass them as `shared`.
        """
        pending_days = sorted(set(days) - Ledger(self.warehouse).finished_days())
        if pending_days:
            with scratch_scope(self.warehouse.spark):
                if shared is None and len(pending_days) > 1:
                    shared = self.shared_inputs(pending_days[0])
                holders, recent = (
                    (shared.holders, shared.recent)
                    if shared
                    else (materialize(self.holders), None)
                )
                for day in pending_days:
                    self._run(day, lambda: holders, recent=recent)
        return pending_days

    def shared_inputs(self, start_date: date) -> SharedInputs:
        """Materialize the inputs for reports from `start_date` onwards."""
        recent = snapshot_recent_rows(
            self.warehouse.create().transactions,
            self.settings.first_day_needed(start_date),
        )
        return SharedInputs(materialize(self.holders), recent)

    def _run(
        self,
        day: date,
        prepare_holders: Callable[[], DataFrame],
        stop_after: StopPoint | None = None,
        recent: RecentRowsSnapshot | None = None,
    ) -> None:
        def stop_if_requested(step: StopPoint) -> None:
            if step == stop_after:
                raise RunStopped(f"{day}: stopped after the {step}")

        def load_transactions() -> None:
            for files in [run_inputs.files[TRANSACTIONS], *run_inputs.resent]:
                store_transactions(warehouse, files)
            stop_if_requested("transactions")

        def load_terminals() -> None:
            try:
                store_terminals(
                    warehouse, run_inputs.files[TERMINALS], self.legacy_terminals
                )
            except StaleSnapshotError as exc:
                log.warning("%s; carrying on without it", exc)
                run_inputs.refused.add(TERMINALS)

        log.info("running business date %s", day)
        warehouse = self.warehouse.create()
        with scratch_scope(warehouse.spark), Ledger(warehouse).running(
            self.source, day
        ) as run_inputs:
            holders, *_ = run_concurrently(
                warehouse.spark,
                prepare_holders,
                load_transactions,
                lambda: store_blacklist(warehouse, run_inputs.files[BLACKLIST]),
                load_terminals,
            )
            append_report(
                warehouse, holders, day, self.settings, copy_recent=True, recent=recent
            )
            stop_if_requested("mart")
            export_alerts(warehouse.mart.read(), warehouse.exports)
