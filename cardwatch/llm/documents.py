"""Input conventions for document tables and helpers for applying operator results to them.

A document has an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Rows are identified by ID and text together, and null IDs sort last
  when selecting the smallest ID.
- Reports return one row per input row, including duplicates. Empty input returns no rows.
- Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.screens import build_membership_filter
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize

DOCUMENT_KEY = ["doc_id", "text_hash"]
# Spark's defaults are tuned for narrow rows. Full documents can use hundreds of megabytes per task, mostly off-heap.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_key_and_text(documents_df: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`, replacing null text with an empty string."""
    return documents_df.select(*key_columns(), text_or_empty())


def configure_small_batches(df: DataFrame) -> DataFrame:
    """Apply any `SMALL_BATCH_CONFIG` settings not already set on the session, and return `df` unchanged."""
    for setting, value in SMALL_BATCH_CONFIG.items():
        if df.sparkSession.conf.get(setting, None) is None:
            df.sparkSession.conf.set(setting, value)
    return df


def join_annotations(
    documents_df: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join sparse annotations on `DOCUMENT_KEY`, using a Bloom filter to avoid shuffling unmatched documents.

    Return the documents that definitely have no annotation, and the remaining candidates with the annotation
    columns, which are null for false positives. In both, the `row` struct holds the original document columns.
    """
    annotations_df = materialize(annotations_df)
    keyed_df = documents_df.select(F.struct("*").alias("row"), *key_columns())
    bloom = build_membership_filter(annotations_df, "text_hash")
    return bloom.failing(keyed_df), skew_join(
        bloom.passing(keyed_df), annotations_df, DOCUMENT_KEY, "left", nulls_match=True
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `DOCUMENT_KEY` is not in `excluded_df`."""
    unmatched_df, joined_df = join_annotations(
        documents_df,
        excluded_df.select(*DOCUMENT_KEY, F.lit(True).alias("dropped")).distinct(),
    )
    return unmatched_df.select("row.*").union(
        joined_df.filter(F.col("dropped").isNull()).select("row.*")
    )


def deduplicate_by_group(documents_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, plus all ungrouped documents.

    `members_df` contains `DOCUMENT_KEY`, an integer `group` and a `kept` flag for every row in a group of
    two or more. If several kept rows have the same group and ID, an arbitrary one is retained.
    """
    unmatched_df, joined_df = join_annotations(
        documents_df, members_df.select(*DOCUMENT_KEY, "group", "kept").distinct()
    )
    retained_df = joined_df.filter(F.coalesce("kept", F.lit(True))).withColumn(
        "group", F.coalesce("group", "text_hash")
    )
    return unmatched_df.select("row.*").union(
        retained_df.dropDuplicates(["doc_id", "group"]).select("row.*")
    )
