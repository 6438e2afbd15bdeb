"""Skew-tolerant equi-joins.

None of them forces a broadcast: Spark broadcasts a side only when its size is under the session's
`spark.sql.autoBroadcastJoinThreshold`, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.frequent import frequent_values
from cardwatch.sources.scratch import materialize

# Keys with at least this share of the rows are salted. Adaptive query execution (AQE) handles milder skew.
HOT_KEY_MIN_SHARE = 0.01
MIN_SALTS = 64


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys` and an optional `where` condition so that AQE can split any skewed partition.

    `how` is inner, left, left_semi or left_anti. Pass the potentially skewed side as `left`.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Aggregating by the join key just before or after a
    plain join silently disables this. Adding a redundant comparison of key hashes gives the join its
    own partitioning without changing the result.
    """
    if mismatched := [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]:
        raise TypeError(
            f"equal keys of different types hash differently; cast {', '.join(mismatched)} first"
        )
    key_aliases = {key: f"_right_{key}" for key in keys}
    eq_op = "<=>" if nulls_match else "="
    same_hash = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    condition = F.expr(
        " AND ".join(
            [
                same_hash,
                *[f"{key} {eq_op} {alias}" for key, alias in key_aliases.items()],
            ]
        )
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop(*key_aliases.values()) if how in ("inner", "left") else joined


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
    salt_by: str | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join a large `df` to a smaller, derived `lookup_df` with `skew_join`, shuffling `df` only if necessary.

    Spark overestimates the size of derived data and starts shuffling both sides before it has runtime
    statistics, so `lookup_df` is materialized first. If it is still too large to broadcast, an extra
    scan of `df` finds the hot keys, which are salted using the `salt_by` column. Omit `salt_by` if `df`
    is expensive to compute or the keys already include a time column. To skip the scan, pass the result
    of `find_hot_keys` for `df`, or for a superset of it, as `hot`.
    """
    return salted_join(
        df,
        materialize_for_size_stats(lookup_df, df),
        keys,
        how,
        where,
        nulls_match,
        salt_by,
        hot,
    )


def materialize_for_size_stats(lookup_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize `lookup_df` unless it is already a file scan or either side is small enough to broadcast."""
    return (
        materialize(lookup_df)
        if _both_large(df, lookup_df) and not _is_file_scan(lookup_df)
        else lookup_df
    )


def find_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[int]:
    """Return hashes of the join keys in `df` that need salting. Skips the scan if either side can be broadcast."""
    if not _both_large(df, lookup_df):
        return []
    hashes = df.select(F.xxhash64(*keys).alias("key"))
    return [
        row.item for row in frequent_values(hashes, "key", HOT_KEY_MIN_SHARE).collect()
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    nulls_match: bool,
    salt_by: str | None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run a `skew_join`, salting hot keys if a `salt_by` column is given and neither side can be broadcast."""
    if salt_by and _both_large(df, lookup_df):
        df, lookup_df = _salt_hot_keys(
            df,
            lookup_df,
            keys,
            salt_by,
            find_hot_keys(df, lookup_df, keys) if hot is None else hot,
        )
        return skew_join(df, lookup_df, [*keys, "_salt"], how, where, nulls_match).drop(
            "_salt"
        )
    return skew_join(df, lookup_df, keys, how, where, nulls_match)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
    salt_by: str | None = None,
) -> DataFrame:
    """Return the rows of `left` whose `keys` appear in `right`, which is expected to be the smaller side."""
    return lookup_join(
        left,
        right.select(*keys).distinct(),
        keys,
        "left_semi",
        nulls_match=nulls_match,
        salt_by=salt_by,
    )


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of `left` whose `keys` do not appear in `right`."""
    return skew_join(
        left, right.select(*keys).distinct(), keys, "left_anti", nulls_match=nulls_match
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check the planner's size estimate against the broadcast threshold. PySpark has no public API for this."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= max(
        df.sparkSession._jconf.autoBroadcastJoinThreshold(), 0
    )


def _both_large(df: DataFrame, lookup_df: DataFrame) -> bool:
    return not fits_broadcast(df) and not fits_broadcast(lookup_df)


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is a plain file scan, whose size is known to the planner."""
    return (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
        and bool(df.inputFiles())
    )


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    hot: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across salt values and replicate its lookup rows for every salt."""
    num_salts = max(
        MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salts_per_key = F.when(F.xxhash64(*keys).isin(list(hot)), num_salts).otherwise(1)
    return (
        df.withColumn("_salt", F.pmod(F.hash(salt_by), salts_per_key)),
        lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        ),
    )
