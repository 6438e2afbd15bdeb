"""Run streaming queries that store their state and results in tables.

Late rows must never be dropped, so no watermark could evict entries from Spark's state store.
The jobs instead keep their state in Parquet tables partitioned by event day, and each micro-batch
reads only the days and keys it affects. Writes are labelled with the batch ID for idempotency: a
batch replayed after a failure completes the missing writes and skips the committed ones.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import day_of
from cardwatch.sources.files import Location
from cardwatch.sources.scratch import scratch_scope


class Detector(Protocol):
    """Incrementally maintains a result in `folder`, one micro-batch at a time."""

    folder: Location

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the result. Replaying a batch is a no-op."""

    def result(self) -> DataFrame:
        """Return the result for all batches processed so far."""


def run_stream(
    stream_df: DataFrame,
    folder: Location,
    process_batch: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
) -> None:
    """Call `process_batch` on each micro-batch of `stream_df`, resuming from the checkpoint in `folder`.

    Return once the available input is processed or, if `every` is set, keep running at that trigger interval.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(folder.spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", (folder / "progress").path
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_detector(
    stream_df: DataFrame, detector: Detector, every: timedelta | None = None
) -> DataFrame:
    """Run `detector` on `stream_df` using `run_stream` and return its result."""
    run_stream(stream_df, detector.folder, detector.take_batch, every)
    return detector.result()


def batch_label(batch_id: int) -> str:
    return f"batch_{batch_id}"


def nearby_days_filter(
    df: DataFrame, time_col: str, window: timedelta = timedelta()
) -> Column:
    """Build a filter for the `day` partitions within `window` of any row. Only distinct days are collected."""
    margin_days = -(-window).days
    days = df.select(F.unix_date(day_of(time_col))).dropna().distinct().collect()
    return F.unix_date("day").isin(
        sorted(
            {
                day + offset
                for (day,) in days
                for offset in range(-margin_days, margin_days + 1)
            }
        )
    )
