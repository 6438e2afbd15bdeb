"""Sessionization of events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.times import time_bucket
from cardwatch.operators.tasks import repartition_by_row_count


def merge_sessions(
    intervals: DataFrame,
    key: str,
    max_gap: timedelta,
    measures: Sequence[Column],
    row_count: int | None = None,
) -> DataFrame:
    """Merge each key's intervals (`first_dt` to `last_dt`) that are at most `max_gap` apart into sessions.

    An interval is a single event or an existing session, so sessions can be extended incrementally.
    `measures` must be aggregates that can be reapplied to their own output, such as `sum(n) as n`.
    Sessions are numbered from 1 per key in `session_no`.

    Intervals starting in the same time bucket of width `max_gap` always share a session. They are
    pre-aggregated, so the window sees at most one row per key and bucket. The partition count is based
    on the number of intervals; pass it as `row_count`, if known, to avoid an extra scan.
    """
    agg_exprs = [
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        *measures,
    ]
    window = Window.partitionBy(key).orderBy("first_dt")
    gap = F.col("first_dt") - F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = intervals.groupBy(
        key, time_bucket("first_dt", max_gap).alias("_block")
    ).agg(*agg_exprs)
    return (
        repartition_by_row_count(
            buckets, [key], intervals.count() if row_count is None else row_count
        )
        .withColumn("_opens", F.coalesce(gap > F.lit(max_gap), F.lit(True)))
        .withColumn("session_no", F.count_if("_opens").over(window))
        .groupBy(key, "session_no")
        .agg(*agg_exprs)
    )
