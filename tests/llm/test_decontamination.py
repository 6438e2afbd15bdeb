import re

import pytest

from cardwatch.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    create_df,
    append_colliding_values,
    with_colliding_columns,
)
from tests.support import to_multiset

LONG_ITEM = generate_text(1, 30)
OVERLAP_NGRAM = " ".join(LONG_ITEM.split()[:13])
BENCHMARK_ITEMS = [
    (2, LONG_ITEM),
    (10, f"{OVERLAP_NGRAM} and a tail"),
    (3, "Only three words"),
    (3, "Only three words"),
    (4, generate_text(4, 10)),
    (5, None),
    (6, " ,.! "),
    (None, "nameless item"),
    (7, "la " * 20),
    (8, "École"),
    *[(100 + seed, generate_text(seed, 9 + seed, vocabulary=2)) for seed in range(12)],
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, LONG_ITEM.upper().replace(" ", ",\n")),
    (2, f"{OVERLAP_NGRAM} {generate_text(20, 247)}"),
    (3, f"{generate_text(21, 248)} {OVERLAP_NGRAM}"),
    (4, " ".join(LONG_ITEM.split()[:12])),
    (5, " ".join(reversed(LONG_ITEM.split()))),
    (6, "only_three-WORDS; only three"),
    (6, "only_three-WORDS; only three"),
    (6, "a nameless item"),
    (None, f"a {generate_text(4, 10)} b {generate_text(4, 9)}"),
    (8, "la " * 500),
    *[(100 + seed, generate_text(500 + seed, 400, vocabulary=2)) for seed in range(20)],
]


def compute_expected_contamination(doc_id, text):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )

    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in [
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ]:
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        tuple(sorted(hit_positions)),
        len(hit_positions),
        tuple(sorted(matched_item_ids - {None})),
        is_contaminated,
    )


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_colliding_columns(create_df(spark, items, "item_id long, text string"))


@pytest.mark.parametrize("shingle_words", [8, 2])
def test_contamination_matches_brute_force_ngram_search(
    spark, no_broadcast, shingle_words
):
    report_df = find_contamination(
        create_documents_df(spark, ROWS),
        create_benchmark_df(spark),
        OverlapRule(shingle_words=shingle_words),
    )
    actual = [
        [tuple(value) if isinstance(value, list) else value for value in row]
        for row in report_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        compute_expected_contamination(*row) for row in ROWS
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    retained_rows = to_multiset(
        drop_contaminated(create_documents_df(spark, ROWS), create_benchmark_df(spark))
    )
    assert retained_rows == to_multiset(
        append_colliding_values(
            row for row in ROWS if not compute_expected_contamination(*row)[-1]
        )
    )
    assert {2, 3} & {row[0] for row in retained_rows} == {3}


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    report_df = find_contamination(
        create_documents_df(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert [tuple(row) for row in report_df.collect()] == [(1, 2, [], 0, [], False)]
