"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables, and processes the full output of the previous stage. Filter stages return the retained
rows with all their columns. See `cardwatch.llm.documents` for how edge-case rows are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.decontamination import drop_contaminated
from cardwatch.llm.exact_dedup import drop_exact_duplicates
from cardwatch.llm.near_dedup import drop_near_duplicates
from cardwatch.llm.packing import pack_pieces
from cardwatch.llm.quality import drop_low_quality
from cardwatch.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    labelled_quality_model,
    read_table,
)
from cardwatch.llm.steps import run_step


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that a model trained on the labelled data classifies as junk or toxic."""
    return drop_low_quality(docs, labelled_quality_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
