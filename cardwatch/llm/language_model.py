"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are the words of a text, with A-Z lowercased, plus one end-of-sequence (EOS) token. Unigrams are counted
exactly, keyed by their 64-bit hashes. Higher-order n-grams go into the filter, at about two bytes each.
Nothing is pruned, so the model grows with the corpus; it is stored as a table of bounded-size shards.

A model within the size limit is broadcast, so scoring needs no shuffle. A larger model stays
distributed, and lookup keys are shuffled to its shards instead. Both strategies give the same scores.

The probability of token w given context h, where h' is h without its first token, is

    P(w | h) = (c(h w) + m P(w | h')) / (c(h) + m),   m = backoff * sqrt(c(h) + 1)
    P(w) = (c(w) + 0.1) / (N + 0.1 (V + 1))

This is Witten-Bell smoothing, with the number of a context's successors estimated from its count.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    from_blobs,
    find_in_sorted,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    slice_text_batches,
    to_blobs,
)
from cardwatch.llm.count_filter import COUNT_BY_LEVEL, build_filter, probe_filters
from cardwatch.llm.documents import (
    DOCUMENT_KEY,
    configure_small_batches,
    select_key_and_text,
)
from cardwatch.llm.steps import run_step
from cardwatch.llm.words import hash_words
from cardwatch.operators.joins import skew_join

EOS_TOKEN = np.uint64(1)
PSEUDO_COUNT = 0.1
SHARD_TEXT_BYTES, MIN_SHARDS = 4 << 20, 64
SLICES_PER_COUNT = 24
MAX_BROADCAST_BYTES = 256 << 20

SHARD_PART_DTYPES = {"tokens": np.uint64, "counts": np.int64, "filter": np.uint64}
PARTIAL_COUNTS_SCHEMA = "shard long, single boolean, keys binary, counts binary"
SHARD_SCHEMA = "shard long, tokens binary, counts binary, filter binary, total long"
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Takes a unigram flag and sorted distinct keys. Returns exact counts for unigrams, otherwise quantized count levels.
CountLookup = Callable[[bool, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting counts to probabilities: N is `train_tokens` and V is `vocabulary`."""

    order: int
    backoff: float
    train_tokens: int
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    """Sharded n-gram model. `table` has one row per non-empty shard: sorted `tokens`, `counts` and a `filter`."""

    table: DataFrame
    shards: int
    size_bytes: int
    smoothing: Smoothing


def train_language_model(
    documents: DataFrame, order: int = 2, backoff: float = 20.0
) -> LanguageModel:
    """Train a model by counting all n-grams of up to `order` tokens across the documents.

    A null or empty text counts as one EOS token, and duplicate rows are counted each time. IDs and other
    columns are ignored. Empty input produces a model with an empty vocabulary.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = configure_small_batches(select_key_and_text(documents)).select("text")
    num_shards = max(
        MIN_SHARDS, math.ceil(_count_text_bytes(texts) * (order - 1) / SHARD_TEXT_BYTES)
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _compute_partial_counts(batches, order, num_shards),
        PARTIAL_COUNTS_SCHEMA,
    )
    table = run_step(
        texts.sparkSession,
        lambda: partial_counts.groupBy("shard").applyInArrow(
            _build_shard, SHARD_SCHEMA
        ),
    )
    train_tokens, token_bytes, size_bytes = table.agg(
        F.sum("total"),
        F.sum(F.length("tokens")),
        F.sum(sum(map(F.length, SHARD_PART_DTYPES))),
    ).first()
    smoothing = Smoothing(order, backoff, train_tokens or 0, (token_bytes or 0) // 8)
    return LanguageModel(table.drop("total"), num_shards, size_bytes or 0, smoothing)


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and the log10 probabilities `base_score` and `score` for each row.

    `base_score` uses P(w) and `score` uses P(w | h). A null or empty text counts as one EOS token. Rows are
    scored independently, regardless of ID. Other columns are ignored, and empty input returns no rows.
    If the model's vocabulary is empty, all scores are 0.
    """
    score_fn = (
        _score_by_broadcast
        if model.size_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(configure_small_batches(select_key_and_text(documents)), model)


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and per-text token offsets.

    Row n - 1 holds the key of the n-gram ending at each token. Texts are left-padded with EOS tokens.
    """
    words, offsets = hash_words(texts)
    tokens = np.insert(words, offsets[1:], EOS_TOKEN)
    offsets = offsets + np.arange(len(offsets))
    keys, padding = [tokens], np.array([EOS_TOKEN])
    for _ in range(order - 1):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = padding
        keys.append(mix64(contexts * GOLDEN_GAMMA + tokens))
        padding = mix64(padding * GOLDEN_GAMMA + EOS_TOKEN)
    return np.stack(keys), offsets


def _get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so that sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def _partition_by_shard(
    single: bool, num_shards: int, keys: np.ndarray, **value_columns: np.ndarray
) -> pa.RecordBatch:
    """Group sorted keys and their associated values into one row per shard."""
    shard_ids = _get_shard_ids(keys, num_shards)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
    blobs = {
        name: to_blobs(values, offsets)
        for name, values in {"keys": keys, **value_columns}.items()
    }
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "single": np.full(len(offsets) - 1, single),
            **blobs,
        }
    )


def _compute_partial_counts(
    batches: Iterable[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    for slices in batched(slice_text_batches(batches), SLICES_PER_COUNT):
        ngrams = np.hstack([_ngrams(texts["text"], order)[0] for texts in slices])
        for single, keys in ((True, ngrams[0]), (False, ngrams[1:])):
            keys, counts = np.unique(keys, return_counts=True)
            yield _partition_by_shard(
                single, num_shards, keys, counts=counts.astype(np.uint32)
            )


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = dict.fromkeys(
        (True, False), (np.empty(0, np.uint64), np.empty(0, np.int64))
    )
    for batch in batches:
        for single, (keys, counts) in totals.items():
            rows = batch.filter(
                batch["single"].to_numpy(zero_copy_only=False) == single
            )
            keys, inverse = np.unique(
                np.append(keys, from_blobs(rows["keys"], np.uint64)[0]),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse, np.append(counts, from_blobs(rows["counts"], np.uint32)[0])
            )
            totals[single] = keys, counts.astype(np.int64)
    parts = zip(
        SHARD_PART_DTYPES, (*totals[True], build_filter(*totals[False])), strict=True
    )
    blobs = {name: [values.tobytes()] for name, values in parts}
    yield pa.record_batch(
        {"shard": [key[0]], **blobs, "total": [totals[True][1].sum()]}
    )


def _look_up_keys(
    single: bool, keys: np.ndarray, segment_ids: np.ndarray, parts: dict
) -> np.ndarray:
    """Run a `CountLookup` against the values and offsets in `parts`. `segment_ids` gives each key's segment."""
    if not single:
        return probe_filters(*parts["filter"], segment_ids, keys)
    index = find_in_sorted(parts["tokens"][0], keys)
    counts = np.zeros(len(keys), np.int64)
    counts[index >= 0] = parts["counts"][0][index[index >= 0]]
    return counts


def _score_batch(
    texts: pa.RecordBatch, smoothing: Smoothing, lookup: CountLookup
) -> pa.RecordBatch:
    def lookup_with_dedup(single: bool, keys: np.ndarray) -> np.ndarray:
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        return lookup(single, distinct_keys)[inverse].reshape(keys.shape)

    ngrams, offsets = _ngrams(texts["text"], smoothing.order)
    token_counts = lookup_with_dedup(True, ngrams[0])
    unigram_probs = (token_counts + PSEUDO_COUNT) / (
        smoothing.train_tokens + PSEUDO_COUNT * (smoothing.vocabulary + 1)
    )

    probs, counts = unigram_probs, token_counts
    for estimated_counts in COUNT_BY_LEVEL[lookup_with_dedup(False, ngrams[1:])]:
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = token_counts[-1]
        # An n-gram cannot be more frequent than its prefix or suffix. Capping it corrects many filter errors.
        counts = np.minimum(estimated_counts, np.minimum(counts, context_counts))
        backoff_weight = smoothing.backoff * np.sqrt(context_counts + 1)
        probs = (counts + backoff_weight * probs) / (context_counts + backoff_weight)

    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(token_counts > 0, offsets),
            "base_score": segment_sums(np.log10(unigram_probs), offsets),
            "score": segment_sums(np.log10(probs), offsets),
        }
    )


def _score_by_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(_collect_model(model))
    num_shards = model.shards
    smoothing = model.smoothing

    def lookup(single: bool, keys: np.ndarray) -> np.ndarray:
        return _look_up_keys(
            single, keys, _get_shard_ids(keys, num_shards), broadcast_model.value
        )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_batch(batch, smoothing, lookup)
            for batch in slice_text_batches(batches)
        )

    return texts.mapInArrow(score_batches, SCORES_SCHEMA)


def _collect_model(model: LanguageModel) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Collect each part's values and shard offsets, streaming rows to avoid a second copy on the driver."""
    lengths = {
        name: np.full(model.shards, int(name == "filter")) for name in SHARD_PART_DTYPES
    }
    for row in model.table.select(
        "shard", *[F.length(name).alias(name) for name in SHARD_PART_DTYPES]
    ).collect():
        for name in SHARD_PART_DTYPES:
            lengths[name][row.shard] = row[name] // 8
    parts = {
        name: (np.zeros(lengths[name].sum(), dtype), lengths_to_offsets(lengths[name]))
        for name, dtype in SHARD_PART_DTYPES.items()
    }
    for row in model.table.toLocalIterator(prefetchPartitions=True):
        for name, (values, offsets) in parts.items():
            values[offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
                row[name], values.dtype
            )
    return parts


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling each chunk's distinct keys to their shards, which return results in key order.

    A task holds a whole chunk in memory, so rows are deduplicated first and their scores are joined back.
    """
    num_shards = model.shards
    smoothing = model.smoothing

    def build_requests(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        ngrams, _ = _ngrams(chunk["text"].combine_chunks(), smoothing.order)
        batches = [
            _partition_by_shard(True, num_shards, np.unique(ngrams[0])),
            _partition_by_shard(False, num_shards, np.unique(ngrams[1:])),
        ]
        requests = pa.Table.from_batches(batches)
        return requests.append_column("chunk", pa.repeat(key[0], len(requests)))

    def lookup_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        parts = {
            name: from_blobs(shard[name], dtype)
            for name, dtype in SHARD_PART_DTYPES.items()
        }
        keys, offsets = from_blobs(requests["keys"], np.uint64)
        results = np.zeros(len(keys), np.int64)
        is_unigram = requests["single"].to_numpy()[offsets_to_segment_ids(offsets)]
        for single in (True, False) if len(shard) else ():
            mask = is_unigram == single
            results[mask] = _look_up_keys(
                single, keys[mask], np.zeros(mask.sum(), np.int64), parts
            )
        return requests.drop_columns("keys").append_column(
            "answers", to_blobs(results, offsets)
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup(single: bool, _: np.ndarray) -> np.ndarray:
            matching_responses = responses.filter(
                responses["single"].to_numpy() == single
            )
            return from_blobs(matching_responses.sort_by("shard")["answers"], np.int64)[
                0
            ]

        scores = pa.table(
            _score_batch(chunk.combine_chunks().to_batches()[0], smoothing, lookup)
        )
        return scores.append_column("text_hash", chunk["text_hash"])

    distinct_texts = run_step(
        texts.sparkSession, lambda: texts.dropDuplicates(DOCUMENT_KEY)
    )
    num_chunks = _count_text_bytes(distinct_texts) // (16 * SLICE_BYTES) + 1
    chunks = distinct_texts.withColumn(
        "chunk", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_chunks))
    ).groupBy("chunk")
    requests = chunks.applyInArrow(
        build_requests, "shard long, single boolean, keys binary, chunk long"
    )
    cogrouped = requests.groupBy("shard").cogroup(model.table.groupBy("shard"))
    responses = cogrouped.applyInArrow(
        lookup_in_shard, "shard long, single boolean, chunk long, answers binary"
    )
    scored = chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        score_chunk, f"{SCORES_SCHEMA}, text_hash long"
    )
    return skew_join(
        texts.select(*DOCUMENT_KEY), scored, DOCUMENT_KEY, "left", nulls_match=True
    ).drop("text_hash")
