"""Trailing time windows that avoid self-joins and partitioning by key alone."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwatch.functions.times import (
    to_microseconds,
    duration_to_microseconds,
    time_bucket,
)
from cardwatch.operators.sieve import prefilter_by_keys

SLICE, OWN, TICK = "_slice", "_own", "_tick"


class Lookback:
    """Trailing windows partitioned by key and time slice, with a maximum lookback of `reach`.

    Each slice includes copies of the rows up to `reach` before it, so a hot key is split across many
    tasks with exact results. Call `spread`, add columns using the window methods, then call `gather`.
    The slice width is `reach * reaches`: wider slices replicate fewer rows but reduce parallelism.

    Only expanding frames are used. Spark recomputes a sliding frame for every row, which is
    quadratic on a hot key.
    """

    def __init__(
        self, keys: Sequence[str], time: str, reach: timedelta, reaches: int = 4
    ):
        self.keys = list(keys)
        self.time = time
        self.reach = reach
        self.width = reach * reaches

    def slice_at(self, time_micros: Column) -> Column:
        """Return the ID of the key's slice containing `time_micros`, a value from `to_microseconds`.

        The ID is a hash, unique among the slices of one key. It is a much faster leading sort key
        than card numbers, which share common prefixes.
        """
        return F.xxhash64(
            *self.keys, time_micros - time_micros % duration_to_microseconds(self.width)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to its slice, replicating it to the next slice if it is within `reach` of it."""
        in_overlap = F.col(TICK) % duration_to_microseconds(
            self.width
        ) >= duration_to_microseconds(self.width - self.reach)
        ownership_flags = F.when(
            in_overlap, F.array(F.lit(True), F.lit(False))
        ).otherwise(F.array(F.lit(True)))
        return (
            df.withColumn(TICK, to_microseconds(self.time))
            .withColumn(OWN, F.explode(ownership_flags))
            .withColumn(
                SLICE,
                self.slice_at(
                    F.col(TICK)
                    + F.when(F.col(OWN), 0).otherwise(
                        duration_to_microseconds(self.width)
                    )
                ),
            )
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop the replicated rows and helper columns added by `spread`."""
        return df.filter(OWN).drop(SLICE, OWN, TICK)

    def ordered(self, *extra_keys: str) -> WindowSpec:
        """Return a time-ordered window over each slice, further partitioned by any `extra_keys`."""
        return Window.partitionBy(SLICE, *self.keys, *extra_keys).orderBy(TICK)

    def so_far(self, *extra_keys: str) -> WindowSpec:
        """Return a window from the start of the slice to the current row's timestamp, including ties."""
        return self.ordered(*extra_keys).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def older_than(self, duration: timedelta, *extra_keys: str) -> WindowSpec:
        """Return a window over the slice's rows that are more than `duration` before the current row."""
        if duration > self.reach:
            raise ValueError(
                f"cannot look back {duration} with a reach of {self.reach}"
            )
        return self.ordered(*extra_keys).rangeBetween(
            Window.unboundedPreceding, -duration_to_microseconds(duration) - 1
        )

    def sum(
        self, column: str | Column, duration: timedelta, *extra_keys: str
    ) -> Column:
        """Return the rolling sum over the last `duration`, both bounds inclusive. `column` must not contain nulls."""
        expired_sum = F.sum(column).over(self.older_than(duration, *extra_keys))
        return F.sum(column).over(self.so_far(*extra_keys)) - F.coalesce(
            expired_sum, F.lit(0)
        )

    def max(self, column: str) -> Column:
        """Return the rolling maximum over the last `reach`, both bounds inclusive.

        The slice width must equal `reach`. The lookback is then a prefix of the current slice plus a
        suffix of the replicated one, and each part is an expanding frame.
        """
        if self.width != self.reach:
            raise ValueError("a trailing maximum needs slices that are one reach wide")
        reverse_window = Window.partitionBy(SLICE, *self.keys).orderBy(
            (F.col(TICK) % duration_to_microseconds(self.width)).desc()
        )
        return F.greatest(
            F.max(F.when(F.col(OWN), F.col(column))).over(self.so_far()),
            F.max(F.when(~F.col(OWN), F.col(column))).over(reverse_window),
        )


def filter_near_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    reach: timedelta,
    at_least: int = 1,
) -> DataFrame:
    """Prefilter `df` to rows close in time to `events`, ahead of a more expensive exact check.

    Keeps every row with `at_least` events for its key within `reach` before or after it. Filtering
    applies to whole time buckets of that width, so if two retained rows are within `reach` of each
    other, all rows between them are retained too.
    """
    bucket = time_bucket(time, reach)
    required_cols = [*keys, time]
    prev_bucket, current_bucket, next_bucket = [
        F.xxhash64(*keys, bucket + offset) for offset in (-1, 0, 1)
    ]
    candidate_buckets = (
        events.dropna(subset=required_cols)
        .select(
            F.explode(F.array(prev_bucket, current_bucket, next_bucket)).alias("_block")
        )
        .groupBy("_block")
        .count()
        .filter(F.col("count") >= at_least)
        .drop("count")
    )
    return prefilter_by_keys(
        df.dropna(subset=required_cols).withColumn("_block", current_bucket),
        candidate_buckets,
    ).drop("_block")
