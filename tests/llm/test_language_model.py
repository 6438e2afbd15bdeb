import math
import zlib
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import language_model
from cardwatch.llm.count_filter import COUNT_BY_LEVEL, build_filter, probe_filters
from cardwatch.llm.language_model import score_documents, train_language_model
from cardwatch.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset


def build_exact_scorer(texts, order):
    """Return a reference scorer backed by a dictionary of n-gram counts, and the training token count.

    None is the document boundary token.
    """

    def extract_ngrams(text):
        tokens = [None] * (order - 1) + split_words(text) + [None]
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    counts = Counter(
        ngram[-size:]
        for text in texts
        for ngram in extract_ngrams(text)
        for size in range(1, order + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_stored_count(ngram):
        if len(ngram) == 1:
            return counts[ngram]
        return min(
            COUNT_BY_LEVEL[counts[ngram].bit_length()],
            get_stored_count(ngram[1:]),
            get_context_count(ngram[:-1]),
        )

    def get_context_count(ngram):
        return len(texts) if ngram[-1] is None else get_stored_count(ngram)

    def score_text(text):
        n_known = base_score = score = 0
        for ngram in extract_ngrams(text):
            probability = (counts[ngram[-1:]] + 0.1) / smoothed_total
            n_known = n_known + (ngram[-1:] in counts)
            base_score = base_score + math.log10(probability)
            for size in range(2, order + 1):
                context_count = get_context_count(ngram[-size:-1])
                prior_weight = 20 * math.sqrt(context_count + 1)
                probability = (
                    get_stored_count(ngram[-size:]) + prior_weight * probability
                ) / (context_count + prior_weight)
            score += math.log10(probability)
        return len(extract_ngrams(text)), n_known, base_score, score

    return score_text, sum(unigram_counts)


def assert_close(actual, expected):
    """Assert that rows match, with a looser score tolerance as filter false positives can alter token probabilities."""
    actual = np.array(sorted(actual))
    expected = np.array(sorted(expected))
    assert actual[:, :-1] == pytest.approx(expected[:, :-1], rel=1e-9)
    assert (
        np.abs(actual[:, -1] - expected[:, -1]).sum() < 0.005 * -expected[:, -1].sum()
    )


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, data_root
):
    texts = dict(read_sample_rows(data_root / "sf0.001"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    score_text, train_tokens = build_exact_scorer(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    scores_df = language_model_scores(spark, data_root / "sf0.001")
    rows = scores_df.collect()
    assert_close(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in rows
        ],
        [(doc_id, *score_text(text)) for doc_id, text in texts.items()],
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
    assert "Exchange" not in get_executed_plan(scores_df)


def test_scores_match_with_and_without_broadcast(spark):
    train_rows = [
        *[(seed, generate_text(seed, 200, vocabulary=12)) for seed in range(40)],
        *EDGE_CASE_ROWS,
    ]
    rows = [
        *train_rows,
        (100, generate_text(100, 300, vocabulary=20)),
        (101, "never seen"),
    ]
    model = train_language_model(create_documents_df(spark, train_rows), order=3)
    broadcast_scores = score_documents(
        create_documents_df(spark, rows), model
    ).collect()
    assert to_multiset(
        score_documents(create_documents_df(spark, rows), model, max_broadcast_bytes=0)
    ) == to_multiset(broadcast_scores)
    score_text, _ = build_exact_scorer([text for _, text in train_rows], 3)
    assert_close(
        [(row[0] or 0, *row[1:]) for row in broadcast_scores],
        [(doc_id or 0, *score_text(text)) for doc_id, text in rows],
    )


def test_duplicate_rows_are_scored_once_and_preserved_in_output(spark, monkeypatch):
    distinct_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (None, generate_text(1, 30)),
        (None, None),
    ]
    documents_df = create_documents_df(spark, distinct_rows * 100)
    num_distinct = len(distinct_rows)
    model = train_language_model(documents_df)
    expected = to_multiset(score_documents(documents_df, model))
    original_ngrams = language_model._ngrams

    def extract_ngrams_with_batch_limit(texts, order):
        if len(texts) > num_distinct:
            raise MemoryError(f"one task holds {len(texts)} texts")
        return original_ngrams(texts, order)

    monkeypatch.setattr(language_model, "_ngrams", extract_ngrams_with_batch_limit)
    assert (
        to_multiset(score_documents(documents_df, model, max_broadcast_bytes=0))
        == expected
    )
    assert list(expected.values()) == [100] * num_distinct


@pytest.mark.parametrize("max_broadcast_bytes", [0, -1])
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, max_broadcast_bytes):
    model = train_language_model(create_documents_df(spark, []))
    scores_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), model, max_broadcast_bytes
    )
    assert to_multiset(scores_df) == to_multiset([(1, 3, 0, 0.0, 0.0)])
    assert score_documents(
        create_documents_df(spark, []), model, max_broadcast_bytes
    ).isEmpty()


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 200_000, np.uint64)
    counts = rng.zipf(2, 100_000)
    filter_words = build_filter(keys[:100_000], counts)
    levels = probe_filters(
        filter_words, np.array([0, len(filter_words)]), np.zeros(len(keys), int), keys
    )
    exact_levels = np.array(
        [int(count).bit_length() for count in counts] + [0] * 100_000
    )
    assert (levels >= exact_levels).all()
    assert (levels > exact_levels).mean() < 0.015
