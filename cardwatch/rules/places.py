"""Locate operations with a point-in-time join to the terminal version active on the operation date.

A corrupt history can have overlapping active versions of a terminal. `locate_operations` then returns
every city, as the fraud rule requires, while `with_city` picks one, as the statistics require.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import day_of
from cardwatch.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    skew_join,
)
from cardwatch.operators.timelines import (
    count_overlaps,
    is_effective_on,
    resolve_version_overlaps,
    merge_intervals,
)
from cardwatch.schemas import TERMINAL_FILE
from cardwatch.sources.scratch import materialize

VALIDITY_COLUMNS = ["effective_from", "effective_to"]


def is_active_version() -> Column:
    """Return whether a terminal version is active rather than soft-deleted."""
    return F.col("deleted_flg") == 0


def get_active_terminals(history: DataFrame, day: date) -> DataFrame:
    """Return the terminals in service on `day`, one row per active version."""
    return history.filter(is_active_version() & is_effective_on(F.lit(day))).select(
        *TERMINAL_FILE.names
    )


def with_terminal(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Join each operation to every active version of its terminal, dropping unmatched operations."""
    return _join_terminal_versions(operations, _active_versions(history), "inner").drop(
        "deleted_flg", "effective_to"
    )


def with_city(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Add a single `terminal_city` to each operation from the latest matching version, or null if unmatched."""
    resolved_versions = resolve_version_overlaps(
        _active_versions(history), "terminal", ["terminal_city"]
    )
    return _join_terminal_versions(operations, resolved_versions, "left").drop(
        *VALIDITY_COLUMNS
    )


def with_city_count(operations: DataFrame, history: DataFrame) -> DataFrame:
    """Add `cities`, the number of distinct non-null cities for each operation's terminal, or 0 if there are none."""
    city_counts = count_overlaps(_city_intervals(history), "terminal", "cities")
    return (
        _join_terminal_versions(operations, city_counts, "left")
        .drop(*VALIDITY_COLUMNS)
        .fillna({"cities": 0})
    )


@dataclass(frozen=True)
class TerminalLocations:
    """Validity intervals per terminal and city (`spans`), and the hot terminal keys that would skew a join."""

    spans: DataFrame
    hot_terminals: Sequence[int]


def get_terminal_locations(
    operations: DataFrame, history: DataFrame
) -> TerminalLocations:
    """Build the lookup for `locate_operations`, reusable for any subset of `operations`."""
    intervals = _city_intervals(history)
    if not fits_broadcast(intervals):
        # Materialize even for few operations, or the join would share task memory with the history's window functions.
        intervals = materialize(intervals)
    return TerminalLocations(
        intervals, find_hot_keys(operations, intervals, ["terminal"])
    )


def locate_operations(operations: DataFrame, locations: TerminalLocations) -> DataFrame:
    """Return one row per operation and non-null `city` of its terminal."""
    return _join_terminal_versions(
        operations, locations.spans, "inner", locations.hot_terminals
    ).drop(*VALIDITY_COLUMNS)


def with_cities(
    df: DataFrame, history: DataFrame, time: str = "trans_date", how: str = "inner"
) -> DataFrame:
    """Join cities like `locate_operations`, for derived rows with a `terminal`, such as hits or daily totals."""
    return skew_join(
        df,
        _city_intervals(history),
        ["terminal"],
        how,
        where=is_effective_on(day_of(time)),
    ).drop(*VALIDITY_COLUMNS)


def _active_versions(history: DataFrame) -> DataFrame:
    return history.filter(is_active_version()).withColumnRenamed(
        "terminal_id", "terminal"
    )


def _city_intervals(history: DataFrame) -> DataFrame:
    versions_with_city = (
        _active_versions(history)
        .withColumnRenamed("terminal_city", "city")
        .dropna(subset=["terminal", "city"])
    )
    return merge_intervals(versions_with_city, ["terminal", "city"])


def _join_terminal_versions(
    operations: DataFrame,
    versions: DataFrame,
    how: str,
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    is_effective = is_effective_on(day_of("trans_date"))
    return lookup_join(
        operations,
        versions,
        ["terminal"],
        how,
        where=is_effective,
        salt_by="trans_date",
        hot=hot_keys,
    )
