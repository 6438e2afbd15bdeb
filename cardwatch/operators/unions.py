"""Helpers for unioning DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_union(
    dfs: Mapping[str, DataFrame], label_col: str, columns: Sequence[str]
) -> DataFrame:
    """Union `columns` from all DataFrames, prepending a `label_col` column with each row's source name."""
    return reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias(label_col), *columns) for name, df in dfs.items()],
    )
