"""Exact `lag` and `lead` without sorting all of a key's rows in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    fields: Sequence[str],
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add a struct column per entry in `offsets` with the `fields` of the row at that offset, or null if none.

    An offset of -1 is the key's previous row in `order_by` order, and 1 is the next. `bucket` must split
    that order into contiguous ranges, such as one per minute. Neighbours are first resolved within each
    bucket. Only the boundary rows are then shuffled to a per-key partition, whose size is bounded by
    the number of buckets regardless of how many rows the key has.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    payload = F.struct(*fields)
    row_exists = F.lit(True)

    bucket_window = Window.partitionBy("_cell", *keys).orderBy(*order_by)
    is_interior = F.lag(row_exists, max_offset).over(bucket_window) & F.lead(
        row_exists, max_offset
    ).over(bucket_window)
    bucketed = df.withColumn("_cell", bucket).withColumns(
        {
            "_enclosing_cell": F.when(is_interior, F.col("_cell")),
            **{
                name: F.lead(payload, offset).over(bucket_window)
                for name, offset in offsets.items()
            },
        }
    )

    # The hash only speeds up the sort.
    boundary_window = Window.partitionBy(
        F.xxhash64(*keys, "_enclosing_cell"), *keys, "_enclosing_cell"
    ).orderBy(*order_by)
    return bucketed.withColumns(
        {
            name: F.coalesce(name, F.lead(payload, offset).over(boundary_window))
            for name, offset in offsets.items()
        }
    ).drop("_cell", "_enclosing_cell")
