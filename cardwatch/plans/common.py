"""Default dates and helpers for setting up fraud screening and the warehouse from an extract."""

from datetime import date

from pyspark.sql import SparkSession

from cardwatch.rules.holders import read_holders
from cardwatch.rules.report import Screening
from cardwatch.sources.extract import Extract
from cardwatch.sources.scratch import resolve_output_folder
from cardwatch.warehouse.store import Warehouse

# Reports screen the stored operations from this day on.
REPORT_DAY = date(2021, 2, 1)
MID_MONTH = date(2021, 2, 15)
# Models are trained on data before this day and evaluated on the rest.
HOLDOUT_DAY = date(2021, 2, 22)
# The first business date not yet loaded into the stored tables.
LOAD_DAY = date(2021, 3, 1)


def build_screening(extract: Extract, day: date) -> Screening:
    """Build a `Screening` that applies the fraud rules to the extract's stored tables."""
    tables = [
        extract[name]
        for name in ("fact_transactions", "terminal_history", "passport_blacklist")
    ]
    return Screening(*tables, read_holders(extract), day)


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Open the warehouse in `out_dir` without creating any tables."""
    return Warehouse(resolve_output_folder(spark, out_dir))


def initialize_warehouse(extract: Extract, out_dir: str | None) -> Warehouse:
    """Open the warehouse in `out_dir`, creating any missing tables and seeding them from the extract."""
    return open_warehouse(extract.spark, out_dir).create(opening=extract)
