"""Warehouse table definitions and directory layout."""

from pyspark.sql.types import StructType

from cardwatch.schemas import (
    DAY,
    BLACKLIST_ENTRY,
    MART,
    OPERATION,
    TERMINAL_VERSION,
    TEXT,
    build_schema,
)
from cardwatch.sources.extract import Extract
from cardwatch.sources.feeds import Feed
from cardwatch.sources.files import Location
from cardwatch.sources.table import Table


class Warehouse:
    """The four main tables and their auxiliary tables. All state is stored under `folder`, not in this object.

    Transactions and blacklist entries carry the `feed_date` of their source file; it is null for initial-load rows.
    """

    def __init__(self, folder: Location):
        self.folder, self.spark = folder, folder.spark
        self.transactions = Table(
            folder / "transactions",
            build_schema(OPERATION, feed_date=DAY),
            dated_by="trans_date",
        )
        self.blacklist = Table(
            folder / "blacklist", build_schema(BLACKLIST_ENTRY, feed_date=DAY)
        )
        self.terminals = Table(folder / "terminals", TERMINAL_VERSION)
        self.mart = Table(folder / "mart", MART, dated_by="event_dt")
        self.exports = folder / "exports"

    def create(self, opening: Extract | None = None) -> "Warehouse":
        """Create any missing main tables, either empty or with an initial load from the `opening` extract."""
        self.transactions.create(opening and opening.path("fact_transactions"))
        self.blacklist.create(opening and opening.path("passport_blacklist"))
        self.terminals.create(opening and opening.path("terminal_history"))
        self.mart.create()
        return self

    def side_table(self, name: str, schema: StructType) -> Table:
        return Table(self.folder / name, schema)

    def archive(self, feed: Feed) -> Table:
        """Return the table of raw rows from the feed's processed files."""
        return self.side_table(f"archive/{feed.name}", feed.schema)

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of the feed's rejected raw rows, with their source file and rejection reason."""
        return self.side_table(
            f"quarantine/{feed.name}",
            build_schema(feed.schema, reason=TEXT, file_name=TEXT),
        )
