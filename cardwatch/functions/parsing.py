"""Strict parsers for raw feed text. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.text import null_if_empty

# The only date, timestamp and amount formats accepted from the feeds.
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DAY_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = r"[+-]?[0-9]+(?:[.,][0-9]+)?"
# The time suffix that spreadsheets append to dates.
TIME_SUFFIX_PATTERN = r"(?s)\s.{8}\z"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.when(_matches_pattern(text, DAY_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in YYYY-MM-DD HH:MM:SS format."""
    return F.when(
        _matches_pattern(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point, rounding half away from zero to two decimal places."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(
        _matches_pattern(text, AMOUNT_PATTERN), normalized.try_cast("decimal(38,2)")
    )


def strip_time_suffix(text: Column) -> Column:
    """Remove a trailing time from a date string, returning null if the result is empty."""
    return null_if_empty(F.regexp_replace(text, TIME_SUFFIX_PATTERN, ""))
