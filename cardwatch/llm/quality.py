"""A quality classifier: cumulative-link regression (McCullagh, 1980) on ordinal ratings.

A linear model over hashed text features scores each document, and ordered thresholds map the scores
to grades: P(grade > g) = sigmoid(score - threshold[g]). The features are the relative frequencies of a
text's words, word prefixes, word-final characters and consecutive repeated words.
"""

import logging
import string
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_text_batches,
    to_blobs,
)
from cardwatch.llm.documents import (
    configure_small_batches,
    select_key_and_text,
    text_or_empty,
)
from cardwatch.llm.ordinal import fit_cumulative_logit, sigmoid
from cardwatch.llm.sparse import CELL_DTYPE, SparseRows
from cardwatch.llm.words import split_words
from cardwatch.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

NUM_BUCKETS = 1 << 22
REPETITION_BUCKET = 0
PREFIX_LENGTHS = 4, 5, 7
# A feature's value grows linearly up to about one occurrence per this many words, and logarithmically beyond.
SATURATION_WORDS = 200
# Feature selection thresholds: a bucket's minimum document frequency, and its minimum z-score for at least one grade.
MIN_EXAMPLES, MIN_EVIDENCE = 3, 3.0

GRADING_SCHEMA = "struct<expected_grade: double, tail_probability: double>"


@dataclass(frozen=True)
class QualityModel:
    """The `weights` of the selected hash `buckets`, and the `thresholds` between adjacent grades, starting at grade 0."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_examples: int = 20_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the model to `ratings` (`doc_id`, `grade` from 0 to `grades` - 1, higher is better).

    At most `max_examples` rated documents are used, sampled by a hash of their id. Every bucket significantly
    associated with a grade gets a weight, with no cap on their number. The sparse design matrix is stored in
    a temporary file, so that long texts use disk space rather than memory.

    Ratings with a null id or an invalid grade are ignored. Duplicate ids are resolved to the lowest grade and
    the lexicographically smallest text. With no training examples, the model gives every text the top grade.
    """
    with scratch_scope(documents.sparkSession):
        examples = materialize(
            _sample_training_examples(documents, ratings, grades, max_examples)
        )
        if examples.isEmpty():
            log.warning("no document is rated, so the quality model accepts everything")
            return QualityModel(
                np.empty(0, np.int64), np.empty(0), np.full(grades - 1, -np.inf)
            )
        buckets, scales = _select_feature_buckets(examples, grades)
        with tempfile.TemporaryFile() as file:
            features, labels = _build_design_matrix(examples, buckets, scales, file)
            weights, thresholds = fit_cumulative_logit(
                features, labels, grades, penalty
            )
    return QualityModel(buckets, weights * scales, thresholds)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and `kept` for each row.

    `tail_probability` is P(grade >= `min_grade`), where `min_grade` defaults to the top grade. A document is kept
    when this is at least `min_probability`. A null, empty or blank text has grade 0 with probability 1. Rows are
    graded independently, regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    return _add_grades(documents, model, min_grade, min_probability).select(
        "row.doc_id", "grading.*", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `grade_documents` keeps, with all their columns. Requires no shuffle."""
    return (
        _add_grades(documents, model, min_grade, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _add_grades(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int | None,
    min_probability: float,
) -> DataFrame:
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie from 1 to {len(model.thresholds)}")

    def predict_grades(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bucket_to_column = _map_buckets_to_columns(model.buckets)
        for texts in batches:
            features, word_counts = _extract_features(texts, bucket_to_column)
            tail_probs = (
                sigmoid((features @ model.weights)[:, None] - model.thresholds)
                * (word_counts > 0)[:, None]
            )
            fields = pa.array(tail_probs.sum(axis=1)), pa.array(
                tail_probs[:, min_grade - 1]
            )
            yield pa.StructArray.from_arrays(
                fields, ["expected_grade", "tail_probability"]
            )

    grading = F.arrow_udf(predict_grades, GRADING_SCHEMA)(text_or_empty())
    graded = configure_small_batches(documents).select(
        F.struct("*").alias("row"), grading.alias("grading")
    )
    return graded.withColumn(
        "kept", F.col("grading.tail_probability") >= min_probability
    )


def _sample_training_examples(
    documents: DataFrame, ratings: DataFrame, grades: int, limit: int
) -> DataFrame:
    texts = configure_small_batches(select_key_and_text(documents))
    rated = (
        ratings.filter(F.col("grade").between(0, grades - 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("grade").cast("long").alias("grade"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled = materialize(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
    )


def _select_feature_buckets(
    examples: DataFrame, grades: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that correlate with any grade under a score test, and their feature scales.

    The scales are inverse document frequencies, which keep common words from dominating rare ones.
    They are normalized to preserve the sum of squared feature values.
    """

    def compute_bucket_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows, buckets, word_counts = _extract_feature_occurrences(batch["text"])
            cell_keys, counts = np.unique(
                rows * NUM_BUCKETS + buckets, return_counts=True
            )
            values, labels = (
                _log_term_frequency(counts, word_counts[cell_keys // NUM_BUCKETS]),
                batch["grade"].to_numpy()[cell_keys // NUM_BUCKETS],
            )
            buckets, inverse, doc_freqs = np.unique(
                cell_keys % NUM_BUCKETS, return_inverse=True, return_counts=True
            )
            grade_sums = {
                name: np.bincount(inverse, values * (labels == grade))
                for grade, name in enumerate(grade_sum_cols)
            }
            stats = {
                "bucket": buckets,
                "holders": doc_freqs,
                "squares": np.bincount(inverse, values**2),
                **grade_sums,
            }
            yield pa.record_batch(
                stats, schema=pa.schema([(name, pa.float64()) for name in stats])
            )

    grade_sum_cols = [f"sum_{grade}" for grade in range(grades)]
    stat_cols = ["holders", "squares", *grade_sum_cols]
    bucket_stats = materialize(
        examples.mapInArrow(
            compute_bucket_stats,
            ", ".join(f"{name} double" for name in ["bucket", *stat_cols]),
        )
        .groupBy(F.col("bucket").cast("long").alias("bucket"))
        .agg(*[F.sum(name).alias(name) for name in stat_cols])
        .filter(F.col("holders") >= MIN_EXAMPLES)
    )
    grade_counts = examples.agg(
        *[F.count_if(F.col("grade") == grade) for grade in range(grades)]
    ).first()
    total_sum = sum(map(F.col, grade_sum_cols))
    num_examples = sum(grade_counts)
    is_significant = F.lit(False)
    for name, prior in zip(
        grade_sum_cols, np.divide(grade_counts, num_examples).tolist(), strict=True
    ):
        variance = (
            prior * (1 - prior) * (F.col("squares") - total_sum**2 / num_examples)
        )
        z_score = F.when(
            variance > 1e-9, (F.col(name) - prior * total_sum) / F.sqrt(variance)
        )
        is_significant |= z_score >= MIN_EVIDENCE
    selected = (
        bucket_stats.filter(is_significant)
        .select("bucket", "holders", "squares")
        .toArrow()
        .sort_by("bucket")
    )
    buckets, doc_freqs, sum_squares = (column.to_numpy() for column in selected.columns)
    scales = np.log1p(num_examples / doc_freqs)
    return buckets, (
        scales / np.sqrt(np.average(scales**2, weights=sum_squares))
        if len(buckets)
        else scales
    )


def _build_design_matrix(
    examples: DataFrame, buckets: np.ndarray, scales: np.ndarray, file: BinaryIO
) -> tuple[SparseRows, np.ndarray]:
    """Stream the examples' scaled features into `file`, and return the memory-mapped matrix and the grades."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_column = _map_buckets_to_columns(buckets)
        for batch in batches:
            features, _ = _extract_features(batch["text"], bucket_to_column)
            features.cells["value"] *= scales[features.cells["column"]]
            yield batch.drop_columns("text").append_column(
                "cells", to_blobs(features.cells, features.offsets)
            )

    vectors = materialize(
        examples.mapInArrow(vectorize, "doc_id long, grade long, cells binary")
    )
    row_lengths, labels = [], []
    for row in vectors.orderBy("doc_id").toLocalIterator(prefetchPartitions=True):
        row_lengths.append(file.write(row.cells) // CELL_DTYPE.itemsize)
        labels.append(row.grade)
    file.flush()
    cells = (
        np.asarray(np.memmap(file, CELL_DTYPE, "r"))
        if any(row_lengths)
        else np.empty(0, CELL_DTYPE)
    )
    return SparseRows(cells, lengths_to_offsets(row_lengths), len(buckets)), np.array(
        labels
    )


def _extract_feature_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each feature occurrence, and the word count of each text."""
    words, offsets = split_words(texts)
    encoded = pc.dictionary_encode(words)
    word_ids = encoded.indices.to_numpy()
    rows = offsets_to_segment_ids(offsets)
    normalized = pc.ascii_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
    prefixes = [
        pc.utf8_slice_codeunits(normalized, 0, length) for length in PREFIX_LENGTHS
    ]
    feature_groups = [
        normalized,
        *prefixes,
        pc.utf8_slice_codeunits(encoded.dictionary, -1),
    ]
    buckets = [
        (mix64(hash_strings(terms) + salt) % NUM_BUCKETS).astype(np.int32)[word_ids]
        for salt, terms in enumerate(feature_groups)
    ]
    repetition_rows = rows[1:][
        (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])
    ]
    return (
        np.concatenate([*[rows] * len(feature_groups), repetition_rows]),
        np.concatenate(
            [*buckets, np.full(len(repetition_rows), REPETITION_BUCKET, np.int32)]
        ),
        np.diff(offsets),
    )


def _log_term_frequency(term_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.log1p(SATURATION_WORDS * term_counts / np.maximum(word_counts, 1))


def _map_buckets_to_columns(buckets: np.ndarray) -> np.ndarray:
    """Return a lookup array mapping each hash bucket to its index in `buckets`, or -1 if absent."""
    bucket_to_column = np.full(NUM_BUCKETS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    return bucket_to_column


def _extract_features(
    texts: pa.Array, bucket_to_column: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse feature matrix with one row per text, and the word count of each text."""
    cell_chunks = []
    row_length_chunks = []
    word_count_chunks = []
    for batch in slice_text_batches([pa.record_batch({"text": texts})]):
        rows, buckets, word_counts = _extract_feature_occurrences(batch["text"])
        columns = bucket_to_column[buckets]
        selected = np.flatnonzero(columns >= 0)
        cell_keys, counts = np.unique(
            rows[selected] * NUM_BUCKETS + columns[selected], return_counts=True
        )
        rows = cell_keys // NUM_BUCKETS
        cells = np.empty(len(cell_keys), CELL_DTYPE)
        cells["column"], cells["value"] = cell_keys % NUM_BUCKETS, _log_term_frequency(
            counts, word_counts[rows]
        )
        cell_chunks.append(cells)
        row_length_chunks.append(np.bincount(rows, minlength=len(batch)))
        word_count_chunks.append(word_counts)
    features = SparseRows(
        np.concatenate(cell_chunks),
        lengths_to_offsets(np.concatenate(row_length_chunks)),
        int(bucket_to_column.max()) + 1,
    )
    return features, np.concatenate(word_count_chunks)
