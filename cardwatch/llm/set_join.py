"""Cluster text spans by the Jaccard similarity of their shingle sets, without materializing candidate pairs.

1. Compute a MinHash sketch for every span, and deduplicate identical sets.
2. The caller assigns the sets to initial nodes, using Chosen Path hashing or LSH banding.
3. Split oversized nodes with Chosen Path hashing (Christiani, Pagh and Sivertsen, 2018) until they are
   small, unless they are dense: their members are so similar that splitting would not separate them.
4. Compare all pairs of sketches in each leaf node. Each resulting component, and each dense node,
   is a candidate group, which `set_links` verifies on the full sets.
5. Compute the connected components of the verified links.

Only steps 2 to 4 can miss a link, with the small probability that `SimilarityConfig.recall` allows. There
are no false positives, barring a collision between the 64-bit hashes of two shingles or two sets.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import from_blobs, segment_sums, slice_text_batches, to_blobs
from cardwatch.llm.documents import (
    DOCUMENT_KEY,
    configure_small_batches,
    select_key_and_text,
)
from cardwatch.llm.screens import build_membership_filter
from cardwatch.llm.set_links import verify_candidate_links
from cardwatch.llm.shingle_sets import (
    TOKEN_DTYPE,
    Spans,
    label_by_sketches,
    compute_minhashes,
    build_shingle_sets,
)
from cardwatch.llm.steps import run_step
from cardwatch.operators.graph import connected_components
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize

# The number of branches per node, and the number of MinHash tokens hashed into each branch's key.
BRANCHES, BRANCH_TOKENS = 4, 3
# A node is dense when its sampled similarity reaches this fraction of the threshold. Splitting then costs more than it saves.
DENSE_SHARE, DENSITY_SAMPLE = 0.8, 64
# Sketches still match when their similarity is up to this many standard deviations below the threshold.
SKETCH_MARGIN = 4.5
TOKEN_BYTES = np.dtype(TOKEN_DTYPE).itemsize

SKETCHED_SPANS_SCHEMA = "doc_id long, text_hash long, start long, length long, set_id long, size long, sketch binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets with a Jaccard similarity of at least `percent` are linked; `recall` applies to pairs at that threshold.

    The other settings bound the work per task: sketches have `tokens` tokens, nodes of up to `leaf_size`
    sets are compared exhaustively, and full sets are compared in blocks of about `block_size`.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.999
    tokens: int = 128
    leaf_size: int = 1024
    block_size: int = 256

    def __post_init__(self):
        if (
            not 0 < self.recall < 1
            or self.percent > 100
            or BRANCHES * self.threshold**BRANCH_TOKENS < 1.05
        ):
            raise ValueError(
                "recall must lie between 0 and 1, and percent from 65 to 100"
            )

    @property
    def threshold(self) -> float:
        return self.percent / 100

    @property
    def survival(self) -> float:
        """The probability that two sets at the threshold still share a node after any number of splits."""
        probability = 1.0
        for _ in range(1000):
            probability = (
                1 - (1 - probability * self.threshold**BRANCH_TOKENS) ** BRANCHES
            )
        return probability

    @property
    def agreeing_tokens(self) -> int:
        std_dev = math.sqrt(self.tokens * self.threshold * (1 - self.threshold))
        return math.floor(self.tokens * self.threshold - SKETCH_MARGIN * std_dev)

    def tries_for(self, probability: float) -> int:
        """Return how many independent trials reach the target recall, given each trial's success `probability`."""
        return (
            1
            if probability >= 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-probability))
        )


def cluster_spans(
    documents: DataFrame,
    extract_spans: Callable[[pa.Array], Spans],
    assign_initial_nodes: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return `DOCUMENT_KEY`, `start`, `length`, set `size` and `cluster` for each span from `extract_spans`.

    `assign_initial_nodes` takes the distinct sets with their `sketch`, and returns one row per set and assigned `node`.
    Spans without words share one cluster, which contains no other spans.
    """
    texts = configure_small_batches(select_key_and_text(documents))
    spans = materialize(
        texts.mapInArrow(
            lambda batches: _sketch_spans(batches, extract_spans, similarity),
            SKETCHED_SPANS_SCHEMA,
        )
    )

    def find_candidates() -> DataFrame:
        non_empty = spans.filter(F.col("size") > 0).select("set_id", "size", "sketch")
        sketches = materialize(non_empty.dropDuplicates(["set_id"]))
        return _find_candidate_groups(
            assign_initial_nodes(sketches), sketches, similarity
        )

    def find_links() -> DataFrame:
        groups = run_step(texts.sparkSession, find_candidates)
        candidate_filter = build_membership_filter(groups, "set_id")
        candidate_texts = (
            build_membership_filter(candidate_filter.passing(spans), "text_hash")
            .passing(texts)
            .select("text")
        )
        sets = candidate_texts.mapInArrow(
            lambda batches: _extract_shingle_sets(batches, extract_spans, similarity),
            "set_id long, shingles binary",
        )
        sets = materialize(candidate_filter.passing(sets).dropDuplicates(["set_id"]))
        return verify_candidate_links(
            groups, sets, similarity.percent, similarity.block_size
        )

    components = connected_components(
        run_step(texts.sparkSession, find_links)
    ).withColumnRenamed("node", "set_id")
    return skew_join(spans, components, ["set_id"], "left").select(
        *DOCUMENT_KEY,
        "start",
        "length",
        "size",
        F.coalesce("component", "set_id").alias("cluster")
    )


def split_nodes(members: DataFrame) -> DataFrame:
    """Assign the members of each `node` to its children. The hash of the current path selects the next token."""
    paths = members.withColumn("branch", F.explode(F.lit(list(range(BRANCHES)))))
    paths = paths.withColumn("node", F.xxhash64("node", "branch")).drop("branch")
    for _ in range(BRANCH_TOKENS):
        token_index = F.pmod("node", F.floor(F.length("sketch") / TOKEN_BYTES)).cast(
            "int"
        )
        token = F.substring("sketch", token_index * TOKEN_BYTES + 1, TOKEN_BYTES)
        paths = paths.withColumn("node", F.xxhash64("node", token))
    return paths


def _find_candidate_groups(
    assignments: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `set_id` and `size` of each member of each candidate `group`.

    A group is identified by its minimum `set_id`. The same candidates co-occur in many nodes, and this
    deduplicates most of those groups, so that a full set is fetched only a few times.
    """
    is_leaf = F.col("members") <= similarity.leaf_size
    leaves, dense_groups = [], []
    while True:
        members = materialize(_drop_singleton_nodes(assignments, sketches))
        leaves.append(members.filter(is_leaf))
        oversized = members.filter(~is_leaf)
        if oversized.isEmpty():
            break
        dense_nodes = materialize(_find_dense_nodes(oversized, similarity))
        dense_groups.append(
            skew_join(oversized, dense_nodes, ["node"], "left_semi").select(
                "group", "set_id", "size"
            )
        )
        assignments = split_nodes(
            skew_join(oversized, dense_nodes, ["node"], "left_anti")
        )
        sketches = oversized.select(*sketches.columns).dropDuplicates(["set_id"])

    leaf_groups = _collect_node_members(reduce(DataFrame.union, leaves)).mapInArrow(
        lambda batches: _compare_leaves(batches, similarity),
        "group long, set_id long, size long",
    )
    return reduce(DataFrame.union, dense_groups, leaf_groups).distinct()


def _drop_singleton_nodes(assignments: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the members of nodes with at least two sets. Most sets are singletons, so sketches are joined last."""
    assignments = assignments.select("node", "set_id")
    nodes = assignments.groupBy("node").agg(
        F.count("*").alias("members"), F.min("set_id").alias("group")
    )
    return skew_join(
        skew_join(assignments, nodes.filter(F.col("members") > 1), ["node"]),
        sketches,
        ["set_id"],
    )


def _collect_node_members(members: DataFrame) -> DataFrame:
    return members.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("set_id", "size", "sketch"))).alias("sets")
    )


def _find_dense_nodes(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def filter_dense_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches, offsets = _build_sketch_matrix(batch, similarity)
            next_indices = np.arange(1, len(sketches) + 1)
            next_indices[offsets[1:] - 1] = offsets[:-1]
            mean_similarity = segment_sums(
                (sketches == sketches[next_indices]).mean(axis=1), offsets
            ) / np.diff(offsets)
            yield batch.select(["node"]).filter(
                mean_similarity >= DENSE_SHARE * similarity.threshold
            )

    sample = members.filter(
        F.pmod(F.xxhash64("node", "set_id"), "members") < DENSITY_SAMPLE
    )
    return _collect_node_members(sample).mapInArrow(filter_dense_nodes, "node long")


def _build_sketch_matrix(
    nodes: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    tokens, _ = from_blobs(nodes["sets"].flatten().field("sketch"), TOKEN_DTYPE)
    return tokens.reshape(-1, similarity.tokens), nodes["sets"].offsets.to_numpy()


def _compare_leaves(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch["sets"].flatten()
        labels = label_by_sketches(
            *_build_sketch_matrix(batch, similarity), similarity.agreeing_tokens
        )
        set_ids = sets.field("set_id")
        members = pa.record_batch(
            {
                "group": set_ids.take(labels),
                "set_id": set_ids,
                "size": sets.field("size"),
            }
        )
        yield members.filter(np.bincount(labels)[labels] > 1)


def _sketch_spans(
    batches: Iterable[pa.RecordBatch],
    extract_spans: Callable[[pa.Array], Spans],
    similarity: SimilarityConfig,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        spans = extract_spans(batch["text"])
        sets = build_shingle_sets(spans, similarity.shingle_words)
        sketches = compute_minhashes(sets, similarity.tokens)
        yield pa.record_batch(
            {
                **{name: batch[name].take(spans.row) for name in DOCUMENT_KEY},
                "start": spans.start - spans.offsets[spans.row],
                "length": spans.length,
                "set_id": sets.ids,
                "size": np.diff(sets.offsets),
                "sketch": to_blobs(
                    sketches, np.arange(len(sketches) + 1) * similarity.tokens
                ),
            }
        )


def _extract_shingle_sets(
    batches: Iterable[pa.RecordBatch],
    extract_spans: Callable[[pa.Array], Spans],
    similarity: SimilarityConfig,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = build_shingle_sets(
            extract_spans(batch["text"]), similarity.shingle_words
        )
        yield pa.record_batch(
            {"set_id": sets.ids, "shingles": to_blobs(sets.shingles, sets.offsets)}
        )
