"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Midnight on the earliest valid date, so offsets from the epoch are never negative.
EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
SECOND = timedelta(seconds=1)


def midnight(day: date, minus: timedelta = timedelta()) -> Column:
    """Return the timestamp at the start of `day`, optionally shifted back by `minus`."""
    return F.expr(f"TIMESTAMP_NTZ '{datetime(day.year, day.month, day.day) - minus}'")


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.expr(f"CAST({timestamp_col} AS DATE)")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed from one timestamp to a later one, rounded down."""
    return F.expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def within(duration: timedelta, start_col: str, end_col: str) -> Column:
    """Return whether the time elapsed from `start_col` to `end_col` is at most `duration`."""
    return F.expr(
        f"{end_col} - {start_col} <= INTERVAL {duration_to_microseconds(duration)} MICROSECONDS"
    )


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since `EPOCH`, for exact window range frames."""
    return F.expr(f"({timestamp_col} - {EPOCH}) DIV INTERVAL 1 MICROSECOND")


def duration_to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds, for use with `to_microseconds`."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counting from `EPOCH` (a midnight)."""
    return F.expr(f"({timestamp_col} - {EPOCH}) DIV {_bucket_interval(width)}")


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return F.expr(EPOCH) + F.expr(_bucket_interval(width)) * bucket


def _bucket_interval(width: timedelta) -> str:
    if width < SECOND:
        raise ValueError(f"a time window must last at least a second, not {width}")
    return f"INTERVAL {duration_to_microseconds(width)} MICROSECONDS"
