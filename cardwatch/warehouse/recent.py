"""A snapshot of recent transactions that lets multiple reports share one scan of the fact table.

Initial-load rows aren't partitioned, and Spark can't push TIMESTAMP_NTZ predicates down to Parquet.
Every scan for recent rows therefore reads the entire initial load, however few rows match.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import day_of
from cardwatch.sources.scratch import materialize
from cardwatch.sources.table import Table


@dataclass(frozen=True)
class RecentRowsSnapshot:
    """A materialized `copy` of a table `version` from `first_day` onwards. Valid while later writes are append-only."""

    table: Table
    first_day: date
    version: int
    copy: DataFrame

    def since(self, day: date) -> DataFrame:
        """Return the table's current rows from `day` onwards."""
        if day < self.first_day:
            raise ValueError(f"the copy begins on {self.first_day}, after {day}")
        day_filter = F.col("day") >= day
        appended_rows = self.table.written_between(
            self.version, self.table.version(), day_filter
        )
        return appended_rows.unionByName(self.copy.filter(day_filter).drop("day"))


def snapshot_recent_rows(table: Table, first_day: date) -> RecentRowsSnapshot:
    """Materialize a date-partitioned table's rows from `first_day` onwards, with a `day` column for data skipping."""
    version = table.version()
    rows = table.read(days=F.col("day") >= first_day, version=version)
    return RecentRowsSnapshot(
        table,
        first_day,
        version,
        materialize(rows.withColumn("day", day_of(table.dated_by))),
    )
