"""Convert an entity's overlapping `effective_from` to `effective_to` intervals into disjoint ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_effective_on(day: Column) -> Column:
    """Return whether a version is effective on `day`. Both bounds are inclusive."""
    return day.between(F.col("effective_from"), F.col("effective_to"))


def merge_intervals(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent date intervals for each key."""
    start = F.col("effective_from")
    end = F.col("effective_to")
    start_window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions.filter(start <= end)
        .groupBy(*keys, start)
        .agg(F.max(end).alias("effective_to"))
        .withColumn("after_gap", start > F.date_add(prev_max_end, 1))
        .withColumn("run", F.count_if("after_gap").over(start_window))
        .groupBy(*keys, "run")
        .agg(F.min(start).alias("effective_from"), F.max(end).alias("effective_to"))
        .drop("run")
    )


def count_overlaps(intervals: DataFrame, key: str, count_col: str) -> DataFrame:
    """Split each key's intervals into disjoint segments and count the intervals covering each segment."""
    start_event = F.struct(F.col("effective_from").alias("day"), F.lit(1).alias("step"))
    end_event = F.struct(
        F.date_add("effective_to", 1).alias("day"), F.lit(-1).alias("step")
    )
    day_window = Window.partitionBy(key).orderBy("day")
    return (
        intervals.select(key, F.inline(F.array(start_event, end_event)))
        .groupBy(key, "day")
        .agg(F.sum("step").alias("step"))
        .select(
            key,
            F.col("day").alias("effective_from"),
            F.date_sub(F.lead("day").over(day_window), 1).alias("effective_to"),
            F.sum("step").over(day_window).alias(count_col),
        )
        .filter(F.col(count_col) > 0)
    )


def resolve_version_overlaps(
    versions: DataFrame, key: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return disjoint versions per key, merging adjacent versions with equal state and preserving gaps.

    Where versions overlap, the latest `effective_from` takes precedence, then the greatest `state_cols` values.
    """
    valid_versions = versions.filter(
        F.col(key).isNotNull() & (F.col("effective_from") <= F.col("effective_to"))
    )
    candidates = valid_versions.withColumn(
        "claim", F.struct("effective_from", F.struct(*state_cols).alias("state"))
    )
    day_window = Window.partitionBy(key).orderBy("day")
    return (
        _resolve_winning_versions(candidates, key)
        .select(key, "day", "claim.state")
        .withColumn(
            "continues", F.col("state").eqNullSafe(F.lag("state").over(day_window))
        )
        .filter(~F.col("continues"))
        .withColumn("effective_to", F.date_sub(F.lead("day").over(day_window), 1))
        .filter(F.col("state").isNotNull())
        .select(key, "state.*", F.col("day").alias("effective_from"), "effective_to")
    )


def _resolve_winning_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the maximum effective `claim`, or null if there is none, at each interval boundary `day`.

    Joining days to versions would be quadratic in a long history, so this works like an interval
    tree. Level n splits the calendar into blocks of 2**n days. At the highest bit in which its start and
    its end differ, a version covers a suffix of an even block and a prefix of the next, odd block. A
    running maximum, forwards through even blocks and backwards through odd ones, therefore propagates
    `claim` from both endpoints to all days between them. A key has at most two rows per day and level.
    """
    start = F.col("effective_from")
    end = F.date_add("effective_to", 1)
    version_level = F.length(F.bin(_day_number(start).bitwiseXOR(_day_number(end)))) - 1
    endpoints = (
        versions.withColumn("day", F.explode(F.array(start, end)))
        .groupBy(key, "day", version_level.alias("own_level"))
        .agg(F.max("claim").alias("claim"))
    )

    # Replicate each day across all levels used by its key, keeping `claim` only at its version's level.
    day_window = Window.partitionBy(key).orderBy("day")
    key_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    all_levels = F.collect_set("own_level").over(key_window)
    levels = F.when(
        F.lag("day").over(day_window) == F.col("day"), F.array("own_level")
    ).otherwise(all_levels)
    endpoints_by_level = (
        endpoints.withColumn("levels", levels)
        .withColumn("level", F.explode("levels"))
        .withColumn(
            "claim", F.when(F.col("level") == F.col("own_level"), F.col("claim"))
        )
    )

    day_num = _day_number(F.col("day"))
    block = F.call_function("shiftright", day_num, F.col("level"))
    is_even_block = block % 2 == 0
    block_window = Window.partitionBy(key, "level", block).orderBy(
        F.when(is_even_block, day_num).otherwise(-day_num)
    )
    running_max = F.max("claim").over(
        block_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        endpoints_by_level.withColumn(
            "claim", F.greatest(running_max, F.when(is_even_block, F.col("claim")))
        )
        .groupBy(key, "day")
        .agg(F.max("claim").alias("claim"))
    )


def _day_number(day: Column) -> Column:
    """Map dates to consecutive non-negative integers."""
    return F.unix_date(day) + 2**31
