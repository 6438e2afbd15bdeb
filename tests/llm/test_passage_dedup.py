import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.passage_dedup import (
    DEFAULT_RULE,
    PassageRule,
    remove_repeated_passages,
    tune_bands,
)
from cardwatch.llm.queries import repeated_passages
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    mutate_text,
    find_connected_components,
    create_documents_df,
    generate_text,
    read_sample_rows,
    compute_shingles,
    split_words,
)
from tests.support import to_multiset

PARAGRAPH = generate_text(1, 90)
QUOTE = generate_text(2, 50)
# Changing two words leaves no long exact match, so only LSH banding can match this to PARAGRAPH.
NEAR_DUPLICATE_PARAGRAPH = " ".join(
    "other" if position in (30, 60) else word
    for position, word in enumerate(PARAGRAPH.split())
)
ROWS = [
    (1, f"first line\n{PARAGRAPH}\nlast line"),
    (2, f"before it\n{NEAR_DUPLICATE_PARAGRAPH}\n\nafter it"),
    (3, PARAGRAPH.upper()),
    (None, f"{PARAGRAPH}\nrest"),
    (4, mutate_text(PARAGRAPH, 25, 4)),
    (5, f"{generate_text(5, 80)}\n{generate_text(5, 80)}"),
    (5, f"{generate_text(5, 80)}\n{generate_text(5, 80)}"),
    *[
        (doc_id, f"{generate_text(doc_id, 70)}\n{generate_text(3, 30)}")
        for doc_id in (6, 7)
    ],
    *[
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)} {QUOTE} {generate_text(1000 + doc_id, 80)}",
        )
        for doc_id in range(100, 160)
    ],
    (160, QUOTE.replace(" ", "\n")),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def revised(spark):
    return remove_repeated_passages(
        create_documents_df(spark, ROWS).withColumn("n_removed", F.lit("stale"))
    ).collect()


def test_keeps_near_duplicate_paragraphs_only_in_first_document(revised):
    affected_rows = [row for row in revised if row.n_repeated == 90]
    assert {
        row.doc_id: (row.text, row.n_repeated, row.n_removed, row.kept_in)
        for row in affected_rows
    } == {
        1: (ROWS[0][1], 90, 0, []),
        2: ("before it\n\nafter it", 90, 90, [1]),
        3: ("", 90, 90, [1]),
        None: ("rest", 90, 90, [1]),
    }


def test_removes_repeated_quote_at_any_offset_and_preserves_surrounding_text(revised):
    rows_by_id = {row.doc_id: row for row in revised}
    assert rows_by_id[100].n_removed == 0 and QUOTE in rows_by_id[100].text
    for doc_id in range(101, 161):
        assert rows_by_id[doc_id].n_removed == 50 and rows_by_id[doc_id].kept_in == [
            100
        ]
    for doc_id in range(101, 160):
        assert rows_by_id[doc_id].text.startswith(generate_text(doc_id, doc_id))
        assert rows_by_id[doc_id].text.endswith(generate_text(1000 + doc_id, 80))


@pytest.mark.parametrize("slack", [9, 20])
def test_removes_overlapping_excerpts_at_exact_word_boundaries(spark, slack):
    rng = random.Random(slack)
    source_words = generate_text(7, 900).lower().split()
    words_by_id, ids_by_ngram = {}, defaultdict(set)
    for doc_id in range(40):
        words = words_by_id[doc_id] = [f"opening{doc_id}"] * rng.randrange(3)
        for start in rng.sample(range(800), 2):
            words += source_words[start : start + rng.choice([41, 49, 50, 51, 58, 100])]
        for start in range(len(words) - 49):
            ids_by_ngram[tuple(words[start : start + 50])].add(doc_id)

    expected = []
    for doc_id, words in words_by_id.items():
        repeated_positions, removed_positions, canonical_ids = set(), set(), set()
        for start in range(len(words) - 49):
            ids = ids_by_ngram[tuple(words[start : start + 50])]
            if len(ids) > 1:
                repeated_positions.update(range(start, start + 50))
            if min(ids) < doc_id:
                removed_positions.update(range(start, start + 50))
                canonical_ids.add(min(ids))
        remaining_text = "\n".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                remaining_text,
                len(repeated_positions),
                len(removed_positions),
                sorted(canonical_ids),
            )
        )

    documents_df = create_documents_df(
        spark, [(doc_id, "\n".join(words)) for doc_id, words in words_by_id.items()]
    )
    result_df = remove_repeated_passages(documents_df, PassageRule(slack=slack))
    assert (
        sorted(
            result_df.select(
                "doc_id", "text", "n_repeated", "n_removed", "kept_in"
            ).collect()
        )
        == expected
    )
    assert any(len(canonical_ids) > 1 for *_, canonical_ids in expected)


def test_removes_near_duplicate_passage_of_short_paragraphs_and_keeps_isolated_lines(
    spark,
):
    # Replace the last word of each synthetic paragraph so that no 50-word span matches exactly.
    lines = [generate_text(seed, 24) for seed in range(20, 24)]
    edited_lines = [f"{line.rpartition(' ')[0]} other" for line in lines]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n\n".join(["before it", *edited_lines, "after it"])),
        (3, "\n".join([*lines[:2], "a line of its own", *lines[2:]])),
        (4, "\n".join(reversed(lines))),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, [*rows, rows[1]]))
    assert sorted(
        result_df.select(
            "doc_id", "text", "n_repeated", "n_removed", "kept_in"
        ).collect()
    ) == [
        (*rows[0], 96, 0, []),
        *[(2, "before it\n\nafter it", 96, 96, [1])] * 2,
        (*rows[2], 0, 0, []),
        (*rows[3], 0, 0, []),
    ]


def test_removes_entire_passage_when_paragraph_lengths_differ(spark):
    # With one extra word per synthetic paragraph, the near-duplicates reach 50 words a paragraph earlier.
    paragraph_lengths = [[24, 24, 24], [12, 49, 12], [60, 12], [25, 25], [24, 25]]
    rows, expected = [], []
    for doc_id, lengths in enumerate(paragraph_lengths):
        lines = [
            generate_text(10 * doc_id + position, length)
            for position, length in enumerate(lengths)
        ]
        rows += [
            (doc_id, "\n".join(lines)),
            (100 + doc_id, "\n".join(f"{line} more" for line in lines)),
        ]
        n_repeated, n_removed = (
            (sum(lengths), sum(lengths) + len(lines)) if sum(lengths) >= 50 else (0, 0)
        )
        expected += [(doc_id, n_repeated, 0), (100 + doc_id, n_removed, n_removed)]
    result_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert to_multiset(
        result_df.select("doc_id", "n_repeated", "n_removed")
    ) == to_multiset(expected)


def test_rows_without_repeated_passages_are_unchanged(revised):
    unaffected_rows = [(row.doc_id, row.text) for row in revised if not row.n_repeated]
    assert to_multiset(unaffected_rows) == to_multiset([*ROWS[4:9], *EDGE_CASE_ROWS])
    assert all(row[name] == name for row in revised for name in COLLIDING_COLUMNS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_tune_bands_maximizes_rows_per_band_at_target_recall():
    num_bands, rows_per_band = tune_bands(DEFAULT_RULE.similarity)
    assert (num_bands, rows_per_band) == (14, 4)
    assert 1 - (1 - 0.75**rows_per_band) ** num_bands >= 0.995


def test_removes_all_long_repeats_from_sample_and_keeps_short_ones(spark, data_root):
    rows = read_sample_rows(data_root / "sf0.01")

    def find_non_canonical_ids(key_id_pairs):
        ids_by_key = defaultdict(set)
        for key, doc_id in key_id_pairs:
            ids_by_key[key].add(doc_id)
        return {doc_id for ids in ids_by_key.values() for doc_id in ids - {min(ids)}}

    def find_ngram_duplicate_ids(ngram_size):
        tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
        return find_non_canonical_ids(
            (hash(words[start : start + ngram_size]), doc_id)
            for doc_id, words in tokenized_docs
            for start in range(len(words) - ngram_size + 1)
        )

    lines = [
        (doc_id, split_words(line))
        for doc_id, text in rows
        for line in text.split("\n")
    ]
    ids, sets = zip(
        *[
            (doc_id, compute_shingles(words))
            for doc_id, words in lines
            if len(words) >= 50
        ],
        strict=True,
    )
    near_duplicate_ids = find_non_canonical_ids(
        zip(find_connected_components(sets), ids, strict=True)
    )
    modified_ids = {
        row.doc_id
        for row in repeated_passages(spark, data_root / "sf0.01")
        .filter("n_removed > 0")
        .collect()
    }
    assert (
        near_duplicate_ids
        and modified_ids == near_duplicate_ids | find_ngram_duplicate_ids(50)
    )
