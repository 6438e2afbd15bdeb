from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.llm import set_links
from cardwatch.llm.arrays import lengths_to_offsets
from cardwatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from cardwatch.llm.queries import near_duplicates
from cardwatch.llm.set_bounds import prune_candidates
from cardwatch.llm.set_join import SimilarityConfig
from cardwatch.llm.set_links import verify_candidate_links
from cardwatch.llm.shingle_sets import label_by_sets, merge_labels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    mutate_text,
    find_connected_components,
    create_documents_df,
    generate_text,
    create_df,
    read_sample_rows,
    compute_shingles,
    min_non_null_id,
    append_colliding_values,
    split_words,
)
from tests.support import to_multiset


def compute_expected_clusters(rows):
    sets = [compute_shingles(split_words(text)) for _, text in rows]
    labels = find_connected_components(sets)
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label].append(doc_id)
    return [
        (
            doc_id,
            len(shingles),
            min_non_null_id(ids_by_label[label]),
            doc_id == min_non_null_id(ids_by_label[label]),
            len(ids_by_label[label]),
        )
        for (doc_id, _), shingles, label in zip(rows, sets, labels, strict=True)
    ]


def create_candidate_group(spark, sets):
    group_rows = [(0, set_id, len(shingles)) for set_id, shingles in enumerate(sets)]
    set_rows = [
        (set_id, np.array(sorted(shingles)).tobytes())
        for set_id, shingles in enumerate(sets)
    ]
    group_df = create_df(spark, group_rows, "group long, set_id long, size long")
    return group_df, create_df(spark, set_rows, "set_id long, shingles binary")


def test_sample_components_match_all_pairs_reference(spark, data_root):
    assert to_multiset(near_duplicates(spark, data_root / "sf0.01")) == to_multiset(
        compute_expected_clusters(read_sample_rows(data_root / "sf0.01"))
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    # Texts of 79 and 104 words have 75 and 100 shingles.
    texts = [
        generate_text(seed, length)
        for seed in range(400)
        for length in (79 - seed % 2, 104)
    ]
    chain_words = generate_text(1000, 600).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)]
    texts += ["Four words in all", "four WORDS\nin all", "four words in", "É", "é"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = to_multiset(find_near_duplicates(create_documents_df(spark, rows)))
    assert actual == to_multiset(compute_expected_clusters(rows))
    assert (1, 100, 0, False, 2) in actual and (3, 100, 3, True, 1) in actual


@pytest.mark.parametrize(
    "few_blocks", [set_links.FEW_BLOCKS, 0], ids=["searched whole", "narrowed"]
)
def test_oversized_nodes_and_large_groups_preserve_links(
    spark, no_broadcast, monkeypatch, few_blocks
):
    monkeypatch.setattr(set_links, "FEW_BLOCKS", few_blocks)
    template = generate_text(1, 150)
    passage = generate_text(2, 60)
    texts = [mutate_text(template, 1 + seed % 5, seed) for seed in range(200)] + [
        mutate_text(template, 1, 0)
    ] * 100
    texts += [
        f"{generate_text(100 + seed // 2, 5 + seed // 2 % 70 + seed % 2)} {passage}"
        for seed in range(300)
    ]
    rows = list(enumerate(texts))
    assert to_multiset(
        find_near_duplicates(
            create_documents_df(spark, rows),
            SimilarityConfig(leaf_size=40, block_size=24),
        )
    ) == to_multiset(compute_expected_clusters(rows))


def test_large_near_duplicate_group_yields_about_one_link_per_member(spark):
    set_rows = [
        (set_id, np.append(np.arange(100), 1000 + set_id).tobytes())
        for set_id in range(3000)
    ]
    group_df = create_df(
        spark,
        [(0, set_id, 101) for set_id in range(3000)],
        "group long, set_id long, size long",
    )
    links = np.array(
        verify_candidate_links(
            group_df,
            create_df(spark, set_rows, "set_id long, shingles binary"),
            75,
            256,
        ).collect()
    )
    assert len(links) < 3300
    assert not merge_labels(np.arange(3000), *links.T).any()


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    template = frozenset(range(90))
    sets = [
        template | set(range(100 * page, 100 * page + 16 + page % 20))
        for page in range(1, 1001)
    ]
    sets += [sets[19] | {-1}, template]
    shuffled_set_counts = []
    original_compare = set_links._compare

    def compare_spy(members_df, *args):
        shuffled_set_counts.append(members_df.agg(F.sum(F.size("places"))).first()[0])
        return original_compare(members_df, *args)

    monkeypatch.setattr(set_links, "_compare", compare_spy)
    links = np.array(
        verify_candidate_links(*create_candidate_group(spark, sets), 75, 32).collect()
    )
    assert merge_labels(
        np.arange(len(sets)), *links.T
    ).tolist() == find_connected_components(sets)
    assert shuffled_set_counts[-1] < 2 * len(sets)


def test_pruning_keeps_both_candidates_at_similarity_threshold(spark):
    pages = [
        {*range(90), *range(-100 * page - num_unique, -100 * page)}
        for page, num_unique in enumerate([15, 15, 16, 40])
    ]
    group_df, sets_df = create_candidate_group(spark, pages)
    pruned_df = prune_candidates(
        group_df.withColumn("searching", F.lit(True)),
        sets_df,
        create_df(spark, [], "a long, b long"),
        75,
    )
    assert to_multiset(pruned_df) == to_multiset([(0, 0, 105, True), (0, 1, 105, True)])


def test_dedup_keeps_one_row_per_component_and_all_empty_texts(spark):
    text = generate_text(1, 200)
    expected = [(1, text), (5, None), (6, ""), (None, generate_text(2, 200))]
    rows = [
        *expected,
        (1, text),
        (2, mutate_text(text, 1, 1)),
        (None, mutate_text(text, 2, 2)),
    ]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(append_colliding_values(expected))


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_rejects_unsupported_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=50)


@settings(deadline=None)
@given(st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=12))
def test_block_labels_match_all_pairs_reference(sets):
    shingles = np.array(
        [value for shingle_set in sets for value in sorted(shingle_set)], np.uint64
    )
    assert label_by_sets(
        shingles, lengths_to_offsets([len(shingle_set) for shingle_set in sets]), 75
    ).tolist() == find_connected_components(sets)
