"""Queries that run the operators with their production settings on a directory of Parquet tables.

The tables are `documents` (`doc_id`, `text`), `benchmark` (`item_id`, `text`) and `labels`
(`doc_id`, and `quality` and `toxic` as 0 or 1).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import find_contamination
from cardwatch.llm.exact_dedup import find_exact_duplicates
from cardwatch.llm.language_model import score_documents, train_language_model
from cardwatch.llm.near_dedup import find_near_duplicates
from cardwatch.llm.packing import tokenize_into_pieces, pack_pieces
from cardwatch.llm.passage_dedup import remove_repeated_passages
from cardwatch.llm.quality import QualityModel, grade_documents, train_quality_model
from cardwatch.llm.token_counts import count_tokens

TOKEN_COUNT_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
TOXIC, JUNK, CLEAN = GRADES = range(3)
FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = TOKEN_COUNT_VOCABULARY
) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model trained on 90% of the corpus; the rest is flagged `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~_is_held_out()))
    train_tokens = (
        F.lit(model.smoothing.train_tokens).cast("long").alias("train_tokens")
    )
    return score_documents(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, and a digest of the matched item ids."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether deduplication keeps the document."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probability of being clean."""
    return grade_documents(
        read_table(spark, data_dir, "documents"),
        labelled_quality_model(spark, data_dir),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str = PACKING_VOCABULARY
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = tokenize_with_checksums(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, and whether deduplication keeps the document."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and count the affected words per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    has_repeats = (F.col("n_repeated") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "n_repeated", "n_removed", "kept_in", "text"
    )


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map labels to grades. Toxic text ranks lowest regardless of quality; inconclusive labels map to null."""
    non_toxic_grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, CLEAN
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def labelled_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    ratings = ratings_from_labels(read_table(spark, data_dir, "labels"))
    return train_quality_model(
        read_table(spark, data_dir, "documents"), ratings, len(GRADES)
    )


def tokenize_with_checksums(
    documents: DataFrame, vocabulary: str = PACKING_VOCABULARY
) -> DataFrame:
    return tokenize_into_pieces(
        documents, vocabulary, END_ID, SEQUENCE_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )
