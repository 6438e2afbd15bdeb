"""A distributed Bloom filter stored as a DataFrame, so its size is not limited by one machine's memory.

This is a split-block filter (Putze, Sanders and Singler, 2007): each value hashes to one block (row)
and sets one bit in each of that block's eight 64-bit words.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import skew_join
from cardwatch.schemas import LONG, build_schema

WORD_COLUMNS = [f"word_{index}" for index in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)
BITS_PER_VALUE = 12
BLOOM_FILTER_SCHEMA = build_schema(
    block=LONG, blocks=LONG, **dict.fromkeys(WORD_COLUMNS, LONG)
)


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks))


def _bit_mask(column: str, word: str) -> Column:
    position = F.pmod(F.xxhash64(F.lit(word), column), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def required_blocks(num_values: int, bits_per_value: int = BITS_PER_VALUE) -> int:
    """Return the block count for `num_values`. Twelve bits per value give a false positive rate of about 0.4%."""
    return max(1, math.ceil(num_values * bits_per_value / BLOCK_BITS))


def build_bloom_filter(
    df: DataFrame,
    column: str,
    bits_per_value: int = BITS_PER_VALUE,
    blocks: int | None = None,
) -> DataFrame:
    """Build a Bloom filter from a column's non-null values. Runs a count to size it unless `blocks` is given."""
    values = df.select(column).dropna()
    blocks = blocks or required_blocks(values.count(), bits_per_value)
    return (
        values.groupBy(_block(column, blocks).alias("block"))
        .agg(*[F.bit_or(_bit_mask(column, word)).alias(word) for word in WORD_COLUMNS])
        .select("block", F.lit(blocks).cast("long").alias("blocks"), *WORD_COLUMNS)
    )


def probe_bloom_filter(
    df: DataFrame,
    column: str,
    bloom: DataFrame,
    output_col: str,
    blocks: int | None = None,
) -> DataFrame:
    """Add a boolean `output_col` that is false only if the value of `column` is definitely not in the filter.

    `blocks` must match the block count the filter was built with. If omitted, it is read from the filter.
    """
    if blocks is None:
        first_row = bloom.select("blocks").first()
        blocks = first_row.blocks if first_row else 1
    all_bits_set = reduce(
        and_,
        [F.col(word).bitwiseAND(_bit_mask(column, word)) != 0 for word in WORD_COLUMNS],
    )
    words = bloom.select(F.col("block").alias("_filter_block"), *WORD_COLUMNS)
    joined = skew_join(
        df.withColumn("_filter_block", _block(column, blocks)),
        words,
        ["_filter_block"],
        "left",
    )
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )
