"""Exactly-once ingestion of daily files, with tracking of missing files."""

import logging
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from cardwatch.operators.tasks import dealt_out
from cardwatch.schemas import DAY, INT, LONG, TEXT, build_schema
from cardwatch.session import run_concurrently
from cardwatch.sources.feeds import FEEDS, TRANSACTIONS, Delivery, Feed, FeedSource
from cardwatch.sources.literals import create_local_df
from cardwatch.warehouse.store import Warehouse

log = logging.getLogger(__name__)

LEDGER = build_schema(
    file_name=TEXT, feed_date=DAY, status=TEXT, row_count=LONG, taken_in_pass=INT
)
FINISHED_PREFIX = "finished_"


@dataclass
class IngestionBatch:
    """The raw rows of one ingestion pass: each feed's `files`, plus transaction files `resent` with different content.

    The caller adds a feed to `refused` if its files can't be applied.
    """

    files: dict[Feed, Delivery]
    resent: list[Delivery] = field(default_factory=list)
    refused: set[Feed] = field(default_factory=set)


class Ledger:
    """Ingestion log with one row per expected file (three per business date), small enough to collect.

    A processed file has been archived. Only a finished date is guaranteed to be loaded and reported as well.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.side_table("ledger", LEDGER)

    def finished_days(self) -> set[date]:
        """Return the business dates whose daily run has completed."""
        finished_labels = [
            label for label in self.table.labels() if label.startswith(FINISHED_PREFIX)
        ]
        return {
            date.fromisoformat(label.removeprefix(FINISHED_PREFIX))
            for label in finished_labels
        }

    def take(self, source: FeedSource, days: Collection[date]) -> None:
        """Archive and record the unprocessed files for `days`. A later daily run loads them from the archive."""
        with self._taking(source, days):
            pass

    @contextmanager
    def running(self, source: FeedSource, day: date) -> Iterator[IngestionBatch]:
        """Yield all files for `day` to a daily run, and mark the date as finished on success."""
        already_archived = str(day) in self.warehouse.archive(TRANSACTIONS).labels()
        with self._taking(
            source, [day], f"{FINISHED_PREFIX}{day}"
        ) as batch, ExitStack() as stack:
            if already_archived:
                batch.resent = stack.enter_context(
                    self._resending(source, day, batch.files[TRANSACTIONS])
                )
            yield batch

    @contextmanager
    def _taking(
        self, source: FeedSource, days: Collection[date], *labels: str
    ) -> Iterator[IngestionBatch]:
        """Run one ingestion pass: stage the unarchived files for `days` and yield them with the archived ones.

        On success, the staged rows are committed to the archive before the files are recorded in the
        ledger. On failure, the staged rows are discarded and the files remain unprocessed.
        """
        entries = {entry.file_name: entry for entry in self.table.read().collect()}
        processed_files = {
            name for name, entry in entries.items() if entry.status != "missing"
        }
        pass_number = self.table.version() + 1

        with ExitStack() as stack:

            def stage_feed(feed: Feed) -> Delivery:
                return stack.enter_context(self._archiving(source, feed, days))

            deliveries = run_concurrently(
                self.warehouse.spark, *[partial(stage_feed, feed) for feed in FEEDS]
            )
            batch = IngestionBatch(dict(zip(FEEDS, deliveries, strict=True)))
            for feed, delivery in batch.files.items():
                for day in days:
                    name = feed.file_name(day)
                    if day not in delivery.row_counts:
                        log.warning("%s is missing; carrying on without it", name)
                        entries[name] = (name, day, "missing", 0, None)
                    elif name not in processed_files:
                        entries[name] = (
                            name,
                            day,
                            "processed",
                            delivery.row_counts[day],
                            pass_number,
                        )
            yield batch
            for name in [
                feed.file_name(day)
                for feed in batch.refused
                for day in batch.files[feed].days
            ]:
                entries[name] = (*entries[name][:2], "refused", *entries[name][3:])
            for day, row_count in [
                item
                for delivery in batch.resent
                for item in delivery.row_counts.items()
            ]:
                name = TRANSACTIONS.file_name(day)
                entries[name] = (name, day, "processed", row_count, pass_number)

        self.table.replace(
            create_local_df(self.warehouse.spark, entries.values(), LEDGER),
            f"pass_{pass_number}",
            *labels,
        )

    @contextmanager
    def _archiving(
        self, source: FeedSource, feed: Feed, days: Collection[date]
    ) -> Iterator[Delivery]:
        archive = self.warehouse.archive(feed)
        labels = archive.labels()
        unarchived_days = [day for day in days if str(day) not in labels]
        with archive.draft(dealt_out(source.read(feed, unarchived_days))) as draft:
            rows = draft.read()
            if archived_days := [day for day in days if day not in unarchived_days]:
                rows = rows.union(
                    archive.read().filter(F.col("feed_date").isin(archived_days))
                )
            delivery = Delivery(rows)
            new_days = [day for day in delivery.days if day in unarchived_days]
            yield delivery
            if new_days:
                draft.publish(*map(str, new_days))

    @contextmanager
    def _resending(
        self, source: FeedSource, day: date, archived: Delivery
    ) -> Iterator[list[Delivery]]:
        """Yield the transaction file for `day` as an additional part, unless its content was already ingested."""
        archive = self.warehouse.archive(TRANSACTIONS)
        with archive.draft(dealt_out(source.read(TRANSACTIONS, [day]))) as draft:
            incoming = Delivery(draft.read(), part=Delivery(draft.read()).digest)
            is_new = (
                incoming.days
                and incoming.part != archived.digest
                and incoming.label(day) not in archive.labels()
            )
            yield [incoming] if is_new else []
            if is_new:
                draft.publish(incoming.label(day))
