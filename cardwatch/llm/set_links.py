"""Exact verification of links within near-duplicate candidate groups of any size.

A task compares all pairs of full sets in one block and returns a spanning forest, so there are
fewer links than members. A large group is split into blocks, with a few pivots replicated to all of them.
In each block, the component with a majority of the pivots is its core. Any two cores share a pivot, so they
are connected, and even a group of a billion near-duplicates is verified in linear time. Only the members
outside the cores (flagged `searching`) must still be compared with their whole group, block by block.
If there are many, `set_bounds` first prunes those that cannot gain a link.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import from_blobs, offsets_to_segment_ids, segment_sums
from cardwatch.llm.set_bounds import prune_candidates
from cardwatch.llm.shingle_sets import label_by_sets
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize

NUM_PIVOTS = 16
SHINGLES_PER_BLOCK = 500_000
# Replicating a group to this many blocks of `searching` members costs about as much as pruning its candidates.
FEW_BLOCKS = 24

LABELLED_SCHEMA = (
    "group long, blocks long, set_id long, size long, root long, core boolean"
)


def verify_candidate_links(
    groups: DataFrame, sets: DataFrame, percent: int, block_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same components as all within-group links of at least `percent` similarity.

    `groups` has `group`, `set_id` and `size`, and `sets` has the `shingles` of each `set_id`.
    """
    labelled = materialize(
        _compare(_assign_blocks_with_pivots(groups, block_size), sets, percent)
    )
    links = _build_spanning_forest(labelled)
    multi_block = labelled.filter(F.col("blocks") > 1)
    if multi_block.filter(~F.col("core")).isEmpty():
        return links

    members = multi_block.groupBy("group", "set_id", "size").agg(
        (~F.max("core")).alias("searching")
    )
    groups_to_prune = (
        members.filter("searching")
        .groupBy("group")
        .count()
        .filter(F.col("count") > FEW_BLOCKS * block_size)
    )
    if not groups_to_prune.isEmpty():
        pruned_members = prune_candidates(
            skew_join(members, groups_to_prune, ["group"], "left_semi"),
            sets,
            links,
            percent,
        )
        members = materialize(
            skew_join(members, groups_to_prune, ["group"], "left_anti").unionByName(
                pruned_members
            )
        )
    return links.union(
        _build_spanning_forest(
            _compare(_assign_block_pairs(members, block_size), sets, percent)
        )
    )


def _build_spanning_forest(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("set_id") != F.col("root")).select(
        F.col("set_id").alias("a"), F.col("root").alias("b")
    )


def _required_block_count(block_size: int, condition: Column) -> Column:
    """Return the block count for rows matching `condition`. Long texts add blocks, capped so pivots don't dominate."""
    num_members = F.count_if(condition)
    num_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
    blocks_by_length = F.least(
        F.ceil(num_shingles / SHINGLES_PER_BLOCK), F.ceil(num_members / NUM_PIVOTS)
    )
    return F.greatest(F.ceil(num_members / block_size), blocks_by_length)


def _hash_bucket(choices: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(choices), "group", "set_id"), choices)


def _assign_blocks_with_pivots(groups: DataFrame, block_size: int) -> DataFrame:
    group_sizes = groups.groupBy("group").agg(
        F.count("*").alias("members"),
        _required_block_count(block_size, F.lit(True)).alias("blocks"),
    )
    block_ids = F.when(
        F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(_hash_bucket("blocks")))
    return (
        skew_join(groups, group_sizes, ["group"])
        .withColumn("pivot", _hash_bucket("members") < NUM_PIVOTS)
        .withColumn("places", block_ids)
    )


def _assign_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Assign a grouping key to each block pair that includes a `searching` block. Those blocks are numbered first."""
    is_searching = F.col("searching")
    block_counts = members.groupBy("group").agg(
        _required_block_count(block_size, is_searching).alias("active"),
        _required_block_count(block_size, ~is_searching).alias("passive"),
    )
    block_id = F.col("own")
    num_blocks = F.col("blocks")
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_searching, num_blocks).otherwise(F.col("active")) - 1
    )
    pair_keys = F.transform(
        paired_block_ids,
        lambda other_id: F.least(block_id, other_id) * num_blocks
        + F.greatest(block_id, other_id),
    )
    return (
        skew_join(members, block_counts.filter(F.col("active") > 0), ["group"])
        .withColumn("blocks", F.col("active") + F.col("passive"))
        .withColumn(
            "own",
            F.when(is_searching, _hash_bucket("active")).otherwise(
                F.col("active") + _hash_bucket("passive")
            ),
        )
        .withColumn("places", pair_keys)
        .withColumn("pivot", F.lit(False))
    )


def _compare(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Replicate each member's set to every key in `places`, and label it with its component's `root` per key."""
    return (
        members.join(sets, "set_id")
        .withColumn("place", F.explode("places"))
        .groupBy("group", "blocks", "place")
        .agg(
            F.sort_array(F.collect_list(F.struct("set_id", "pivot", "shingles"))).alias(
                "sets"
            )
        )
        .mapInArrow(lambda batches: _label_blocks(batches, percent), LABELLED_SCHEMA)
    )


def _label_blocks(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch["sets"].flatten()
        block_offsets = batch["sets"].offsets.to_numpy()
        shingles, set_offsets = from_blobs(sets.field("shingles"), np.uint64)
        labels = np.empty(len(sets), np.int64)
        for start, stop in pairwise(block_offsets):
            offsets = set_offsets[start : stop + 1]
            labels[start:stop] = start + label_by_sets(
                shingles[offsets[0] : offsets[-1]], offsets - offsets[0], percent
            )

        block_indices = offsets_to_segment_ids(block_offsets)
        is_pivot = sets.field("pivot").to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "group": batch["group"].take(block_indices),
                "blocks": batch["blocks"].take(block_indices),
                "set_id": sets.field("set_id"),
                "size": np.diff(set_offsets),
                "root": sets.field("set_id").take(labels),
                "core": 2 * np.bincount(labels, is_pivot)[labels]
                > segment_sums(is_pivot, block_offsets)[block_indices],
            }
        )
