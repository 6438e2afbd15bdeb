"""Selective joins that prefilter the large side and shuffle only the rows that might match.

If the lookup side is too large to broadcast, a Bloom filter of its keys is broadcast instead to filter
rows before the shuffle. Above `MAX_BLOOM_KEYS`, all rows go through the regular join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.bloom import (
    required_blocks,
    build_bloom_filter,
    probe_bloom_filter,
)
from cardwatch.operators.joins import (
    fits_broadcast,
    salted_join,
    skew_join,
    materialize_for_size_stats,
)
from cardwatch.sources.scratch import materialize

# A Bloom filter for this many keys takes 150 MB, the largest size worth broadcasting.
MAX_BLOOM_KEYS = 100_000_000


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
    salt_by: str | None = None,
) -> DataFrame:
    """Return the same result as `lookup_join`, optimized for when few rows of `df` match `lookup_df`."""
    lookup_df = materialize_for_size_stats(lookup_df, df)
    if (
        not _needs_bloom_filter(df, lookup_df)
        or (num_keys := lookup_df.count()) > MAX_BLOOM_KEYS
    ):
        return salted_join(df, lookup_df, keys, how, where, nulls_match, salt_by)
    candidates, unmatched = _split_by_bloom_filter(df, lookup_df, keys, num_keys)
    if salt_by:
        # Materialize so that hot key detection and the join do not each scan and probe the full input.
        candidates = materialize(candidates)
    joined = salted_join(candidates, lookup_df, keys, how, where, nulls_match, salt_by)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose keys appear in `keys_df`, possibly with a few false positives.

    Rows with the same key are kept or dropped together. Rows with a null key are dropped.
    """
    keys_df = materialize_for_size_stats(keys_df, df)
    if (
        not _needs_bloom_filter(df, keys_df)
        or (num_keys := keys_df.count()) > MAX_BLOOM_KEYS
    ):
        return skew_join(df, keys_df, keys_df.columns, "left_semi")
    return _split_by_bloom_filter(
        df.dropna(subset=keys_df.columns), keys_df, keys_df.columns, num_keys
    )[0]


def _needs_bloom_filter(df: DataFrame, lookup_df: DataFrame) -> bool:
    return not fits_broadcast(df) and not fits_broadcast(lookup_df)


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that might match `lookup_df` and rows that cannot, using a filter sized for `num_keys`."""
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    blocks = required_blocks(num_keys)
    bloom = F.broadcast(
        materialize(
            build_bloom_filter(lookup_df.select(key_hash), "_key_hash", blocks=blocks)
        )
    )
    probed = probe_bloom_filter(
        df.select("*", key_hash), "_key_hash", bloom, "_possible", blocks
    )
    return probed.filter("_possible").select(*df.columns), probed.filter(
        "NOT _possible"
    ).select(*df.columns)
