"""Frequent-item (heavy hitter) detection in a single scan with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single task merges all partial sketches, so cap the partition count for scans of many files.
MAX_SUMMARIES = 10_000


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return frequent non-null values as `item`, with their estimated `count` and the exact `total`.

    Every value with at least `min_share` of the total is returned. The frequent-items sketch never
    underestimates, and is sized to overestimate by less than 0.3 times that share.
    """
    max_items = math.ceil(1 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(2 * max_items), F.lit(10 * max_items)
    )
    return (
        df.select(column)
        .dropna()
        .coalesce(MAX_SUMMARIES)
        .agg(sketch.alias("items"), F.count("*").alias("total"))
        .select(F.inline("items"), "total")
        .filter(F.col("count") / F.col("total") >= min_share)
    )
