"""Definitions of the three daily feeds and their sources: raw tables or an inbox directory."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.schemas import EXTRACT_SCHEMAS, TEXT, build_schema
from cardwatch.sources.extract import Extract
from cardwatch.sources.files import Location
from cardwatch.sources.literals import create_empty_df
from cardwatch.sources.scratch import materialize
from cardwatch.sources.workbook import read_workbooks

# Format of the business date in file names, in Python and Spark syntax.
FILE_DATE_FORMAT = "%d%m%Y"
SPARK_FILE_DATE_FORMAT = "ddMMyyyy"

FIELD_COUNT_ERROR_PREFIX = "wrong number of fields: "

# CSV options for the transaction files.
TEXT_FILE_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Feed:
    """A daily feed, defined by its raw table name and file naming convention."""

    name: str
    file_prefix: str
    file_suffix: str
    time_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The raw schema: string fields in file order, followed by `feed_date`."""
        return EXTRACT_SCHEMAS[self.name]

    @property
    def fields(self) -> list[str]:
        return self.schema.names[:-1]

    def file_name(self, day: date) -> str:
        return f"{self.file_prefix}{day:{FILE_DATE_FORMAT}}{self.file_suffix}"

    def day_in(self, file_name: str) -> date | None:
        """Parse the business date from a file name, or return None if the name doesn't match this feed."""
        try:
            day = datetime.strptime(
                file_name, self.file_prefix + FILE_DATE_FORMAT + self.file_suffix
            ).date()
        except ValueError:
            return None
        return day if self.file_name(day) == file_name else None


TRANSACTIONS = Feed("transaction_feed", "transactions_", ".txt")
BLACKLIST = Feed(
    "blacklist_feed", "passport_blacklist_", ".xlsx", time_columns=("entry_date",)
)
TERMINALS = Feed("terminal_feed", "terminals_", ".xlsx")
FEEDS = (TRANSACTIONS, BLACKLIST, TERMINALS)


@dataclass(frozen=True)
class Delivery:
    """A batch of raw `rows` from any number of files of one feed. Empty files are treated as missing.

    If set, `part` identifies a partial delivery; otherwise the files hold the complete data for their dates.
    """

    rows: DataFrame
    part: str | None = None

    def label(self, day: date) -> str:
        """Return the marker recording that a table has loaded this delivery's file for `day`."""
        return f"{day}.{self.part}" if self.part else str(day)

    @cached_property
    def digest(self) -> str:
        """An order-independent checksum of the rows. Collisions are possible but very unlikely."""
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
        return "{}_{}".format(*self.rows.agg(F.count("*"), F.sum(row_hash)).first())

    @cached_property
    def row_counts(self) -> dict[date, int]:
        return dict(self.rows.groupBy("feed_date").count().collect())

    @property
    def days(self) -> list[date]:
        return sorted(self.row_counts)


class FeedSource(Protocol):
    def read(self, feed: Feed, days: Collection[date]) -> DataFrame:
        """Read the raw rows for `days` using the feed's schema. Missing files yield no rows."""


class FeedTables:
    """Reads feeds that have been landed as raw tables in an extract."""

    def __init__(self, extract: Extract):
        self.extract = extract

    def read(self, feed: Feed, days: Collection[date]) -> DataFrame:
        return self.extract[feed.name].filter(F.col("feed_date").isin(list(days)))


class Inbox:
    """A landing directory of daily files. A large file may arrive as a same-named directory of part files.

    Text files are split across tasks. Set `line_breaks` if quoted values may contain line breaks;
    each part is then read by a single task. Fields are mapped by position. A line with the wrong field count
    is stored whole in `trans_date`, prefixed with `FIELD_COUNT_ERROR_PREFIX`, so that the load quarantines it.
    """

    def __init__(self, folder: Location, line_breaks: bool = False):
        self.folder = folder
        self.line_breaks = line_breaks

    def days(self, feed: Feed) -> set[date]:
        """Return the business dates for which the feed has a file."""
        return {
            day
            for name in self.folder.find(f"{feed.file_prefix}*")
            if (day := feed.day_in(name))
        }

    def everything(self, feed: Feed) -> Delivery:
        """Read all of the feed's files as a single delivery."""
        return Delivery(self.read(feed, self.days(feed)))

    def read(self, feed: Feed, days: Collection[date]) -> DataFrame:
        spark = self.folder.spark
        paths = [
            (self.folder / feed.file_name(day)).path
            for day in sorted(self.days(feed).intersection(days))
        ]
        if not paths:
            return create_empty_df(spark, feed.schema)
        if feed.file_suffix == ".xlsx":
            df = read_workbooks(
                spark.read.format("binaryFile").load(paths),
                feed.fields,
                feed.time_columns,
            )
            # Materialize because parsing workbooks is slow and a load reads the rows several times.
            df = materialize(df)
        else:
            df = self._read_text(feed, paths)
        path_pattern = rf".*/{re.escape(feed.file_prefix)}([0-9]{{8}}){re.escape(feed.file_suffix)}"
        return df.select(
            *feed.fields,
            F.to_date(
                F.regexp_extract("path", path_pattern, 1), SPARK_FILE_DATE_FORMAT
            ).alias("feed_date"),
        )

    def _read_text(self, feed: Feed, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            build_schema(**dict.fromkeys([*feed.fields, "line"], TEXT))
        )
        df = reader.csv(
            paths,
            multiLine=self.line_breaks,
            columnNameOfCorruptRecord="line",
            **TEXT_FILE_OPTIONS,
        )
        # Materialize to prevent column pruning: Spark checks the field count only when it parses every column.
        df = materialize(df.withColumn("path", F.col("_metadata.file_path")))
        valid_fields = {
            name: F.when(F.col("line").isNull(), F.col(name)) for name in feed.fields
        }
        return df.withColumns(
            valid_fields
            | {
                "trans_date": F.coalesce(
                    F.concat(F.lit(FIELD_COUNT_ERROR_PREFIX), "line"), "trans_date"
                )
            }
        )


def format_file_date(date_col: str) -> Column:
    """Format a business date column as it appears in file names."""
    return F.date_format(date_col, SPARK_FILE_DATE_FORMAT)


def with_file_name(df: DataFrame, feed: Feed) -> DataFrame:
    """Add each row's source `file_name`, derived from its `feed_date`."""
    return df.withColumn(
        "file_name",
        F.concat(
            F.lit(feed.file_prefix),
            format_file_date("feed_date"),
            F.lit(feed.file_suffix),
        ),
    )
