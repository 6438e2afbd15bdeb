"""Exact deduplication by two-pass Bloom filtering, in built-in functions only.

The texts are hashed once. A first pass over the hashes builds a filter of those that may repeat.
In the second, only rows that pass it are shuffled and grouped; all others are unique and go
straight to the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    deduplicate_by_group,
)
from cardwatch.llm.screens import MAX_BLOCKS, build_duplicate_filter
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize

# Every run of ASCII white space but a lone space, which needs no replacing.
IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    documents: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Per row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, the digest of the normalised text.

    Texts are equal when they are identical after each run of ASCII white space has become one space.
    Null and empty texts are equal. The smallest id of a group stays, and a null id only if the group has
    no other. Rows that tie for it all count in `group_size` and are all marked as kept. Other columns are
    ignored, and an empty table gives no rows. `max_blocks` bounds the filter and never changes the result.
    """
    return _group_duplicates(documents, max_blocks).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """The rows that `find_copies` keeps, with all their columns, and only one of any that tie."""
    copies = _group_duplicates(documents, max_blocks).filter(F.col("group_size") > 1)
    return deduplicate_by_group(
        documents, copies.withColumn("group", F.xxhash64("digest"))
    )


def _group_duplicates(documents: DataFrame, max_blocks: int) -> DataFrame:
    digest = F.unhex(
        F.sha2(F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )
    hashes = materialize(
        select_key_and_text(documents).select(*DOCUMENT_KEY, digest.alias("digest"))
    )
    screen = build_duplicate_filter(hashes, "digest", max_blocks)

    suspects = screen.passing(hashes)
    groups = suspects.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique = screen.failing(hashes).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    rows = skew_join(suspects, groups, ["digest"]).unionByName(unique)
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
