"""Candidate pruning for large groups, using size bounds instead of pairwise comparisons.

Pages that share a template are too similar to be separated by node splitting, but not similar enough to be linked.
A missing link joins two components, so its overlap consists of shingles that occur in multiple components.
Counting those takes linear time, and gives each set an upper bound on the size of any set it could match.
The smaller set of a linked pair needs a bound of at least its own size, which rules out templated pages.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import from_blobs, offsets_to_segment_ids
from cardwatch.operators.graph import connected_components
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize


def prune_candidates(
    members: DataFrame, sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return the `members` that may still link to another component of `links`, with fewer flagged `searching`.

    `members` has `group`, `set_id`, `size` and `searching`, and every missing link has a `searching` endpoint.
    The result preserves this schema and invariant.
    """
    size = F.col("size")
    max_match_size = F.col("room")
    max_match_size_expr = (
        F.call_function("div", (100 + percent) * F.col("shared"), F.lit(percent)) - size
    )
    shared_counts = _count_shared_shingles(
        skew_join(sets, members, ["set_id"], "left_semi"), links
    )
    member_bounds = materialize(
        members.join(shared_counts, "set_id").withColumn("room", max_match_size_expr)
    )

    may_be_smaller = max_match_size >= size
    group_bounds = member_bounds.groupBy("group").agg(
        F.min(F.when(may_be_smaller, size)).alias("least_size"),
        F.max(F.when(may_be_smaller, max_match_size)).alias("most_room"),
        (F.count_if(may_be_smaller) < F.count_if("searching")).alias("are_fewer"),
    )
    is_searching = F.when(F.col("are_fewer"), may_be_smaller).otherwise(
        F.col("searching")
    )
    return (
        skew_join(member_bounds, group_bounds, ["group"])
        .filter((max_match_size >= F.col("least_size")) & (size <= F.col("most_room")))
        .select("group", "set_id", "size", is_searching.alias("searching"))
    )


def _count_shared_shingles(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Count the shingles of each `set_id` that are `shared` with another component, omitting sets with none."""
    components = connected_components(links).withColumnRenamed("node", "set_id")
    labelled_sets = skew_join(sets, components, ["set_id"], "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    exploded = materialize(labelled_sets).mapInArrow(
        _explode_shingles, "set_id long, component long, shingle long"
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("in_several")
    )
    shared_shingles = materialize(shingle_flags.filter("in_several").select("shingle"))
    return (
        skew_join(exploded, shared_shingles, ["shingle"], "left_semi")
        .groupBy("set_id")
        .agg(F.count("*").alias("shared"))
    )


def _explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, offsets = from_blobs(batch["shingles"], np.int64)
        yield batch.select(["set_id", "component"]).take(
            offsets_to_segment_ids(offsets)
        ).append_column("shingle", pa.array(shingles))
