"""Repartitioning helpers for cases where shuffle or file size is a poor estimate of task cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `row_count`, an upper bound on the rows in `df`.

    Adaptive query execution sizes partitions by compressed bytes, regardless of what a task builds from them.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys)


def dealt_out(df: DataFrame) -> DataFrame:
    """Rebalance rows evenly across the available cores, unless the input is small.

    A day's rows are stored in one or two files. Copying them as is would limit later scans to one or two tasks.
    """
    return df.hint("rebalance", *df.columns)
