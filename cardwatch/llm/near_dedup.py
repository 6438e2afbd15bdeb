"""Detect near-duplicate documents with a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Every document starts at the root of several independent trees. Each node splits on MinHash tokens
selected by its path, so similar documents tend to stay together until the node is small enough for
all-pairs comparison. `set_join` implements the splitting and comparison; the number of trees is
derived from the target recall.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.documents import DOCUMENT_KEY, deduplicate_by_group
from cardwatch.llm.set_join import SimilarityConfig, split_nodes, cluster_spans
from cardwatch.llm.shingle_sets import Spans
from cardwatch.llm.steps import run_step
from cardwatch.llm.words import hash_words
from cardwatch.operators.joins import skew_join

DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `component_size` for each row.

    Each document is represented by its set of word shingles, with A-Z lowercased; a document shorter than
    one shingle uses its whole text as its only shingle. Documents are linked when their full sets meet the
    similarity threshold. `component_id` is the smallest ID in the connected component, and that row is kept.

    A null, empty or blank text has no shingles and forms its own component. A null ID is the smallest only
    if all IDs in the component are null. Rows that tie for the smallest ID are all marked as kept. Other
    columns are ignored, and empty input returns no rows.
    """
    return _find_duplicate_components(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all columns and only one row per tie."""
    return deduplicate_by_group(
        documents,
        _find_duplicate_components(documents, similarity).filter(
            F.col("component_size") > 1
        ),
    )


def _find_duplicate_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def split_roots(sketches: DataFrame) -> DataFrame:
        roots = list(range(similarity.tries_for(similarity.survival)))
        return split_nodes(sketches.withColumn("node", F.explode(F.lit(roots))))

    def build_components() -> DataFrame:
        group_key = F.when(F.col("size") > 0, F.col("cluster")).otherwise(
            F.xxhash64(*DOCUMENT_KEY)
        )
        members = cluster_spans(
            documents, _build_document_spans, split_roots, similarity
        ).select(
            *DOCUMENT_KEY, F.col("size").alias("n_shingles"), group_key.alias("group")
        )
        components = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
        return skew_join(members, components, ["group"]).withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    return run_step(documents.sparkSession, build_components)


def _build_document_spans(texts: pa.Array) -> Spans:
    words, offsets = hash_words(texts)
    return Spans(words, offsets, np.arange(len(texts)), offsets[:-1], np.diff(offsets))
