"""Bloom filters of bounded size, in built-in functions only, that let most rows bypass a shuffle.

A value picks one block, and in each of the block's four lanes one of fifteen slots. A block is one
64-bit word, so a probe is one lookup in a broadcast table. That table never has more than
`max_blocks` rows: a larger filter is folded onto itself, which adds false alarms and loses nothing.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.sources.scratch import materialize

LANES, SLOTS = 4, 15
# Four values in a block give about 1% false alarms.
VALUES_PER_BLOCK = 4
MAX_BLOCKS = 1 << 22
MAX_COUNTER_VALUE = (1 << LANES) - 1
SLOT_LOW_BITS_MASK = sum(1 << LANES * slot for slot in range(SLOTS))


@dataclass(frozen=True)
class BloomPrefilter:
    """A filter on the values of `column`, as the table of its non-empty blocks."""

    column: str
    blocks: int
    table: DataFrame

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add `maybe`, which is false only where the value is certainly not in the filter."""
        mask = _bit_mask(self.column)
        probed = rows.withColumn("_block", _block(self.column, self.blocks)).join(
            F.broadcast(self.table), "_block", "left"
        )
        return probed.select(
            *rows.columns,
            F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe")
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """The rows whose value may be in the filter."""
        return self.flag(rows).filter("maybe").drop("maybe")

    def failing(self, rows: DataFrame) -> DataFrame:
        """The rows whose value is certainly not in the filter."""
        return self.flag(rows).filter(~F.col("maybe")).drop("maybe")


def build_membership_filter(
    rows: DataFrame, column: str, max_blocks: int = MAX_BLOCKS
) -> BloomPrefilter:
    """A screen that every value of `column` passes. Only used blocks are stored, so few values cost little."""
    return _merge_filter_blocks(
        rows.select(_block(column, max_blocks), _bit_mask(column)), column, max_blocks
    )


def build_duplicate_filter(
    rows: DataFrame, column: str, max_blocks: int = MAX_BLOCKS
) -> BloomPrefilter:
    """A screen that every value passes that `column` holds more than once.

    It comes from a counting Bloom filter (Fan, Cao, Almeida and Broder, 2000) with a four-bit counter
    per slot. A lane's counters share one integer, so each task sums up a filter of its own and only
    those are merged. The slots that reach two make up the screen. A block with enough rows to
    overflow a counter lets everything pass.
    """
    blocks = rows.count() // VALUES_PER_BLOCK + 1
    kept_blocks = min(blocks, max_blocks)
    blocks += -blocks % kept_blocks
    counters = [F.try_sum(_slot_bit(column, lane)) for lane in range(LANES)]
    repeats = [
        F.shiftleft(_counters_above_one(counter), lane)
        for lane, counter in enumerate(counters)
    ]
    bits = F.when(F.count("*") > MAX_COUNTER_VALUE, -1).when(
        F.least(*repeats) > 0, reduce(Column.bitwiseOR, repeats)
    )
    return _merge_filter_blocks(
        rows.groupBy(_block(column, blocks)).agg(bits.alias("bits")).dropna(),
        column,
        kept_blocks,
    )


def _merge_filter_blocks(words: DataFrame, column: str, blocks: int) -> BloomPrefilter:
    by_block = words.toDF("block", "bits").groupBy(
        (F.col("block") % blocks).alias("_block")
    )
    return BloomPrefilter(
        column, blocks, materialize(by_block.agg(F.bit_or("bits").alias("_bits")))
    )


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).alias("block")


def _slot_bit(column: str, lane: int) -> Column:
    slot = F.pmod(F.xxhash64(F.lit(lane), column), F.lit(SLOTS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), LANES * slot)


def _bit_mask(column: str) -> Column:
    return reduce(
        Column.bitwiseOR,
        [F.shiftleft(_slot_bit(column, lane), lane) for lane in range(LANES)],
    )


def _counters_above_one(counters: Column) -> Column:
    higher_bits = reduce(
        Column.bitwiseOR, [F.shiftright(counters, bit) for bit in range(1, LANES)]
    )
    return higher_bits.bitwiseAND(SLOT_LOW_BITS_MASK)
