"""Exact grouped median that never collects a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.joins import skew_join

BUCKET_WIDTH = 4096


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the median of the integer `value_col` per group, using the lower middle value for even counts.

    A coarse histogram locates the bucket containing the median rank, then a histogram of only that
    bucket finds the exact value.
    """
    bucketed = df.select(
        *keys, value_col, F.floor(F.col(value_col) / BUCKET_WIDTH).alias("bucket")
    )
    median_rank = F.floor((F.sum("count").over(Window.partitionBy(*keys)) + 1) / 2)
    coarse_histogram = (
        bucketed.groupBy(*keys, "bucket").count().withColumn("rank", median_rank)
    )
    median_bucket = _bin_at_rank(coarse_histogram, keys, "bucket")
    fine_histogram = (
        skew_join(bucketed, median_bucket, [*keys, "bucket"])
        .groupBy(*keys, "rank", value_col)
        .count()
    )
    return _bin_at_rank(fine_histogram, keys, value_col).drop("rank")


def _bin_at_rank(histogram: DataFrame, keys: Sequence[str], bin_col: str) -> DataFrame:
    """Return the bin containing `rank` for each group, with `rank` made relative to the start of that bin."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(bin_col)
    ) - F.col("count")
    return (
        histogram.withColumn("rank", F.col("rank") - preceding_count)
        .filter(F.col("rank").between(1, F.col("count")))
        .drop("count")
    )
