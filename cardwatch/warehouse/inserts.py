"""Insert-only loading: keep the first delivery of each key and skip later ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.bloom import (
    required_blocks,
    build_bloom_filter,
    probe_bloom_filter,
)
from cardwatch.operators.joins import fits_broadcast, lookup_join, skew_join
from cardwatch.sources.scratch import materialize
from cardwatch.warehouse.key_index import KeyIndex

# A Bloom filter for this many keys takes 150 MB, the largest size worth broadcasting.
MAX_FILTERED_KEYS = 100_000_000


def flag_existing_keys(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key: str,
    index: KeyIndex | None = None,
) -> DataFrame:
    """Add a `known` flag for rows whose key is already stored or appears in a file with an earlier `feed_date`.

    For known rows, `kept_from` is the date of that earlier file, or null if the key is stored.
    Null keys and duplicates confined to one file are never flagged. All files are handled in one pass:
    conflicts are detected from the keys alone, and incoming rows are joined only to the few conflicting keys.
    An `index` of stored keys doesn't affect the result; it avoids shuffling the full history for very large loads.
    """
    incoming_keys = incoming_df.select(key, "feed_date").filter(F.col(key).isNotNull())
    if not fits_broadcast(incoming_keys):
        incoming_keys = materialize(incoming_keys)
    conflicting_keys = (
        incoming_keys.unionByName(
            _prefilter_stored_keys(stored_df.select(key), incoming_keys, key, index),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(
            F.bool_or(F.col("feed_date").isNull()).alias("stored"),
            F.min("feed_date").alias("first_file"),
            F.max("feed_date").alias("last_file"),
        )
        .filter("first_file < last_file OR (stored AND first_file IS NOT NULL)")
    )
    return lookup_join(incoming_df, conflicting_keys, [key], "left").select(
        *incoming_df.columns,
        F.expr("coalesce(stored OR feed_date > first_file, false) AS known"),
        F.expr("if(stored, NULL, first_file) AS kept_from"),
    )


def filter_new_rows(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key: str,
    index: KeyIndex | None = None,
) -> DataFrame:
    """Return the incoming rows that an insert-only load should append."""
    return (
        flag_existing_keys(incoming_df, stored_df, key, index)
        .filter(~F.col("known"))
        .select(*incoming_df.columns)
    )


def _prefilter_stored_keys(
    stored_keys: DataFrame,
    incoming_keys: DataFrame,
    key: str,
    index: KeyIndex | None = None,
) -> DataFrame:
    """Drop most stored keys that are absent from `incoming_keys` to avoid shuffling the full history.

    Keys are filtered at scan time: by a semi join if the incoming keys can be broadcast, or else by a
    much smaller Bloom filter. Above `MAX_FILTERED_KEYS`, the incoming keys are shuffled to the buckets
    of `index` instead; without an index, all non-null stored keys are returned.
    """
    if fits_broadcast(incoming_keys):
        return skew_join(stored_keys, incoming_keys, [key], "left_semi")
    if (key_count := incoming_keys.count()) <= MAX_FILTERED_KEYS:
        num_blocks = required_blocks(key_count)
        bloom_filter = F.broadcast(
            materialize(build_bloom_filter(incoming_keys, key, blocks=num_blocks))
        )
        stored_keys = (
            probe_bloom_filter(stored_keys, key, bloom_filter, "claimed", num_blocks)
            .filter("claimed")
            .select(key)
        )
    elif index:
        stored_keys = index.stored_among(incoming_keys)
    return stored_keys.dropna()
