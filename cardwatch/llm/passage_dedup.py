"""Deduplicate passages across documents using MinHash LSH banding of paragraphs.

Paragraphs whose sketches match on a full band are candidates. `set_join` verifies their exact Jaccard
similarity and clusters the matches transitively, regardless of paragraph length. Runs of adjacent
paragraphs match if they have the same clusters in the same order. A run that meets the minimum passage
length is kept only in its first document, while an isolated short duplicate line is kept everywhere.

Paragraph matching misses quotations that are embedded in a paragraph or wrapped differently. To catch
these, every sliding window ("stretch" in column names) of the minimum passage length also gets a single-row
band: its minimum shingle selects a span covering most of the window, and identical spans form a cluster.
Colliding windows are then compared in full, which gives the exact word boundaries of each duplicate.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    slice_text_batches,
    to_blobs,
)
from cardwatch.llm.documents import (
    DOCUMENT_KEY,
    configure_small_batches,
    join_annotations,
    select_key_and_text,
)
from cardwatch.llm.screens import build_membership_filter
from cardwatch.llm.set_join import TOKEN_BYTES, SimilarityConfig, cluster_spans
from cardwatch.llm.shingle_sets import Spans
from cardwatch.llm.steps import run_step
from cardwatch.llm.words import hash_shingles, hash_words
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize

WORD_PATTERN = re.compile(r"([^\x20\x09-\x0D]+)")
REVISION_SCHEMA = "struct<text: string, n_repeated: long, n_removed: long>"
SPANS_SCHEMA = "doc_id long, text_hash long, start long, length long, cluster long"
HASH_BYTES = 8


@dataclass(frozen=True)
class PassageRule:
    """Settings for passage matching.

    A passage is a run of similar paragraphs (lines) or any verbatim repeat, at least `min_words` long.
    The verbatim search shuffles about one in every `slack` words. A larger `slack` gives the same result,
    but its shorter spans collide more often.
    """

    min_words: int = 50
    slack: int = 9
    similarity: SimilarityConfig = field(
        default_factory=lambda: SimilarityConfig(recall=0.995, tokens=64)
    )

    def __post_init__(self):
        if self.slack < 1 or self.window_shingles < 1:
            raise ValueError(
                "slack must be at least 1, and min_words must hold that many shingles"
            )

    @property
    def window_shingles(self) -> int:
        return (
            (self.min_words - self.similarity.shingle_words + 1)
            // self.slack
            * self.slack
        )

    @property
    def span_words(self) -> int:
        return self.window_shingles - self.slack + self.similarity.shingle_words


DEFAULT_RULE = PassageRule()


def tune_bands(similarity: SimilarityConfig) -> tuple[int, int]:
    """Return the number of bands and rows per band that meet the target recall with the fewest false positives."""
    for rows_per_band in range(similarity.tokens, 0, -1):
        num_bands = similarity.tries_for(similarity.threshold**rows_per_band)
        if num_bands * rows_per_band <= similarity.tokens:
            return num_bands, rows_per_band
    raise ValueError(
        f"{similarity.tokens} tokens are too few for a recall of {similarity.recall}"
    )


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = DEFAULT_RULE
) -> DataFrame:
    """Remove passages from `text` that appear in an earlier document, preserving all rows and columns.

    Adds three columns, replacing any with the same name: `n_repeated`, the number of words in passages shared
    with other documents; `n_removed`, the number of those words removed; and `kept_in`, the IDs of the
    documents that retain the removed passages. Words are compared with A-Z lowercased.

    The document with the smallest ID keeps a passage, and null IDs sort last. Repeats under the same ID are
    ignored, whether within one text or across duplicate rows. Texts with nothing to remove, including null and
    empty ones, are returned unchanged, and a text may become empty. Empty input returns no rows.
    """
    unannotated, annotated = join_annotations(
        documents, _find_repeated_passages(configure_small_batches(documents), rule)
    )
    passages = F.coalesce("passages", F.array())
    keep_ids = F.transform(
        F.filter(passages, lambda passage: passage.removed),
        lambda passage: passage.keep_id,
    )
    unchanged = F.struct("row.text", F.lit(0), F.lit(0)).cast(REVISION_SCHEMA)
    revised = F.arrow_udf(_revise_texts, REVISION_SCHEMA)("row.text", passages)
    return _apply_revision(unannotated, unchanged, F.array().cast("array<long>")).union(
        _apply_revision(annotated, revised, F.sort_array(F.array_distinct(keep_ids)))
    )


def _find_repeated_passages(documents: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the `DOCUMENT_KEY` and shared `passages` of each document that overlaps with another."""
    num_bands, rows_per_band = tune_bands(rule.similarity)

    def find_lsh_candidates(sketches: DataFrame) -> DataFrame:
        band_bytes = rows_per_band * TOKEN_BYTES
        band_keys = [
            F.xxhash64(
                F.lit(band), F.substring("sketch", band * band_bytes + 1, band_bytes)
            )
            for band in range(num_bands)
        ]
        bucketed = sketches.withColumn("node", F.explode(F.array(*band_keys)))
        return build_membership_filter(
            bucketed.groupBy("node").count().filter("count > 1"), "node"
        ).passing(bucketed)

    def find_similar_runs() -> DataFrame:
        spans = materialize(
            cluster_spans(
                documents, _split_paragraphs, find_lsh_candidates, rule.similarity
            )
        )
        clusters = _find_shared_clusters(spans, F.min("length").alias("shortest"))
        candidates = build_membership_filter(clusters, "cluster").passing(spans)
        runs = materialize(
            _find_paragraph_runs(skew_join(candidates, clusters, ["cluster"]), rule)
        )
        return skew_join(runs, _find_shared_clusters(runs), ["cluster"]).select(
            *DOCUMENT_KEY, "start", "length", "keep_id"
        )

    spark = documents.sparkSession
    verbatim_repeats = run_step(
        spark, lambda: _find_verbatim_repeats(select_key_and_text(documents), rule)
    )
    spans = verbatim_repeats.union(run_step(spark, find_similar_runs))
    is_removed = ~F.col("doc_id").eqNullSafe(F.col("keep_id"))
    passage = F.struct("start", "length", "keep_id", is_removed.alias("removed"))
    return spans.groupBy(*DOCUMENT_KEY).agg(F.collect_set(passage).alias("passages"))


def _first_and_last_doc_aggs() -> list[Column]:
    sort_key = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))
    return [F.min(sort_key).alias("keep_id"), F.max(sort_key).alias("last_id")]


def _find_shared_clusters(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each `cluster` found in multiple documents, with the smallest ID as `keep_id` and any `extra_aggs`."""
    return materialize(
        spans.groupBy("cluster")
        .agg(*_first_and_last_doc_aggs(), *extra_aggs)
        .filter("keep_id < last_id")
        .drop("last_id")
    )


def _find_verbatim_repeats(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return passages that exactly cover the windows shared across documents, with the smallest ID as `keep_id`.

    Spans selected by the same windows collapse into one `variant`, regardless of the number of copies. Inside
    a repeat each cluster has a single variant, so only the windows near its boundaries are shuffled individually.
    """
    spans = run_step(texts.sparkSession, lambda: _find_candidate_spans(texts, rule))
    variants = materialize(
        spans.groupBy("cluster", "variant", "stretches").agg(
            *_first_and_last_doc_aggs()
        )
    )
    multi_variant_clusters = variants.groupBy("cluster").count().filter("count > 1")
    single_variant_windows = _explode_variant_windows(
        skew_join(variants, multi_variant_clusters, ["cluster"], "left_anti"), rule
    )
    multi_variant_windows = _explode_variant_windows(
        skew_join(variants, multi_variant_clusters, ["cluster"], "left_semi"), rule
    )
    doc_id_ranges = multi_variant_windows.groupBy("stretch").agg(
        F.min("keep_id").alias("keep_id"), F.max("last_id").alias("last_id")
    )
    extents = (
        single_variant_windows.unionByName(
            skew_join(
                multi_variant_windows.drop("keep_id", "last_id"),
                doc_id_ranges,
                ["stretch"],
            )
        )
        .filter("keep_id < last_id")
        .groupBy("variant", "keep_id")
        .agg(
            F.max("lead").alias("lead"),
            (F.max("lead") - F.min("lead") + rule.min_words).alias("length"),
        )
    )
    start = (F.col("start") - F.col("lead")).alias("start")
    return skew_join(spans, materialize(extents), ["variant"]).select(
        *DOCUMENT_KEY, start, "length", "keep_id"
    )


def _find_candidate_spans(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return spans that may occur in multiple documents. Only their texts are rescanned to compute `stretches`."""
    spans = materialize(_select_minimizer_spans(texts, rule).drop("start"))
    shared_cluster_filter = build_membership_filter(
        _find_shared_clusters(spans), "cluster"
    )
    candidate_texts = build_membership_filter(
        shared_cluster_filter.passing(spans), "text_hash"
    ).passing(texts)
    spans_with_windows = _select_minimizer_spans(
        candidate_texts, rule, with_stretches=True
    )
    return shared_cluster_filter.passing(spans_with_windows).withColumn(
        "variant", F.xxhash64("stretches")
    )


def _explode_variant_windows(variants: DataFrame, rule: PassageRule) -> DataFrame:
    """Explode each variant into one row per window (`stretch`), which starts `lead` words before the span."""
    return (
        variants.withColumn("lead", F.explode(F.lit(list(range(rule.slack)))))
        .withColumn(
            "stretch",
            F.substring("stretches", F.col("lead") * HASH_BYTES + 1, HASH_BYTES),
        )
        .filter(F.col("stretch") != F.lit(bytes(HASH_BYTES)))
        .select("variant", "lead", "stretch", "keep_id", "last_id")
    )


def _split_paragraphs(texts: pa.Array) -> Spans:
    lines = pc.split_pattern(texts, "\n")
    words, starts = hash_words(lines.flatten())
    line_offsets = lines.offsets.to_numpy()
    lengths = np.diff(starts)
    non_empty = lengths > 0
    return Spans(
        words,
        starts[line_offsets],
        offsets_to_segment_ids(line_offsets)[non_empty],
        starts[:-1][non_empty],
        lengths[non_empty],
    )


def _find_paragraph_runs(paragraphs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return runs of adjacent `paragraphs` with at least `min_words`. A run's `cluster` hashes their clusters in order.

    A run is skipped if it is still long enough after dropping its first paragraph, and also after dropping its
    last, since those two shorter runs cover it. This check uses each cluster's `shortest` member, so that all
    documents skip the same runs even where words were inserted or deleted.
    """

    def generate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, row_ids = batch["lines"].flatten(), offsets_to_segment_ids(
                batch["lines"].offsets.to_numpy()
            )
            start, length, cluster, shortest = (
                lines.field(name).to_numpy() for name in fields
            )
            end = start + length
            has_next = np.append(
                (row_ids[1:] == row_ids[:-1]) & (start[1:] == end[:-1]), False
            )
            first = last = np.arange(len(lines))
            hashes = np.zeros(len(lines), np.uint64)
            min_lengths = np.zeros(len(lines), np.int64)
            while len(first):
                hashes = mix64(hashes * GOLDEN_GAMMA + cluster[last].view(np.uint64))
                min_lengths = min_lengths + shortest[last]
                run_lengths = end[last] - start[first]
                is_redundant = (
                    min_lengths - np.maximum(shortest[first], shortest[last])
                    >= rule.min_words
                )
                runs = {
                    **{name: batch[name].take(row_ids[first]) for name in DOCUMENT_KEY},
                    "start": start[first],
                    "length": run_lengths,
                    "cluster": hashes.view(np.int64),
                }
                yield pa.record_batch(runs).filter(
                    (run_lengths >= rule.min_words) & ~is_redundant
                )
                can_extend = has_next[last] & (
                    min_lengths - shortest[first] < rule.min_words
                )
                first, last, hashes, min_lengths = (
                    first[can_extend],
                    last[can_extend] + 1,
                    hashes[can_extend],
                    min_lengths[can_extend],
                )

    fields = "start", "length", "cluster", "shortest"
    sorted_lines = F.sort_array(F.collect_set(F.struct(*fields)))
    return (
        paragraphs.groupBy(*DOCUMENT_KEY)
        .agg(sorted_lines.alias("lines"))
        .mapInArrow(generate_runs, SPANS_SCHEMA)
    )


def _select_minimizer_spans(
    documents: DataFrame, rule: PassageRule, with_stretches: bool = False
) -> DataFrame:
    """Select a span for each window based only on its words. Adjacent windows usually select the same span.

    Uses the mod-minimizer (Groot Koerkamp and Pibiri, 2024): the position of the minimum shingle, modulo `slack`.
    For each lead offset, `stretches` holds the hash of the window that selected the span from there, or zero.
    """

    def select_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slice_text_batches(batches):
            words, offsets = hash_words(texts["text"])
            window_starts = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - rule.min_words + 1, 0)
            )
            min_positions = _sliding_argmin(
                hash_shingles(words, rule.similarity.shingle_words),
                rule.window_shingles,
            )
            leads = (min_positions[window_starts] - window_starts) % rule.slack
            span_starts = np.flatnonzero(np.bincount(window_starts + leads))
            row_ids = np.searchsorted(offsets, span_starts, "right") - 1
            spans = {
                **{name: texts[name].take(row_ids) for name in DOCUMENT_KEY},
                "start": span_starts - offsets[row_ids],
                "cluster": hash_shingles(words, rule.span_words, span_starts).view(
                    np.int64
                ),
            }
            if with_stretches:
                window_hashes = np.zeros((len(span_starts), rule.slack), np.uint64)
                span_indices = np.searchsorted(span_starts, window_starts + leads)
                window_hashes[span_indices, leads] = hash_shingles(
                    words, rule.min_words
                )[window_starts]
                spans["stretches"] = to_blobs(
                    window_hashes, np.arange(len(span_starts) + 1) * rule.slack
                )
            yield pa.record_batch(spans)

    schema = "doc_id long, text_hash long, start long, cluster long"
    return documents.mapInArrow(
        select_spans, f"{schema}, stretches binary" if with_stretches else schema
    )


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's minimum, comparing only the high 32 bits. Ties go to the first index."""
    packed = (values >> 32 << 32) | np.arange(len(values), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed = np.minimum(packed[:-step], packed[step:])
        current_size += step
    return packed.astype(np.uint32).astype(np.int64)


def _apply_revision(df: DataFrame, revision: Column, kept_in: Column) -> DataFrame:
    row = F.col("row")
    for name in ("text", "n_repeated", "n_removed"):
        row = row.withField(name, F.col("revision")[name])
    return (
        df.withColumn("revision", revision)
        .select(row.withField("kept_in", kept_in).alias("row"))
        .select("row.*")
    )


def _revise_texts(texts: pa.Array, passages: pa.Array) -> pa.Array:
    spans = passages.flatten()
    offsets = passages.offsets.to_numpy()
    start, length, is_removed = (
        np.asarray(spans.field(name)) for name in ("start", "length", "removed")
    )
    revised = []
    repeated_counts = []
    removed_counts = []
    for text, first, stop in zip(
        texts.to_pylist(), offsets[:-1], offsets[1:], strict=True
    ):
        indices = first + np.argsort(start[first:stop])
        removed_ranges = _merge_spans(
            start[indices[is_removed[indices]]], length[indices[is_removed[indices]]]
        )
        revised.append(
            _remove_word_ranges(text, removed_ranges) if removed_ranges else text
        )
        repeated_counts.append(
            sum(
                end - begin
                for begin, end in _merge_spans(start[indices], length[indices])
            )
        )
        removed_counts.append(sum(end - begin for begin, end in removed_ranges))
    columns = (
        pa.array(revised, pa.string()),
        pa.array(repeated_counts, pa.int64()),
        pa.array(removed_counts, pa.int64()),
    )
    return pa.StructArray.from_arrays(columns, ["text", "n_repeated", "n_removed"])


def _merge_spans(starts: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
    """Merge overlapping or adjacent spans into `[begin, end]` pairs. The input must be sorted by start."""
    merged = []
    for begin, end in zip(starts.tolist(), (starts + lengths).tolist(), strict=True):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return merged


def _remove_word_ranges(text: str, ranges: list[list[int]]) -> str:
    """Remove ranges of words, keeping the whitespace from whichever side of each range has more line breaks."""
    parts = WORD_PATTERN.split(text)
    for begin, end in reversed(ranges):
        before, after = parts[2 * begin], parts[2 * end]
        if begin == 0 or 2 * end == len(parts) - 1:
            separator = after if begin else before
        else:
            separator = max(
                before, after, key=lambda whitespace: whitespace.count("\n")
            )
        parts[2 * begin : 2 * end + 1] = [separator]
    return "".join(parts)
