import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cardwatch.llm.screens import (
    MAX_BLOCKS,
    build_duplicate_filter,
    build_membership_filter,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    min_non_null_id,
    append_colliding_values,
)
from tests.support import to_multiset

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (doc_id, "hot\ttext" if doc_id % 2 else "hot \r\n text")
        for doc_id in range(100, 400)
    ],
    *[(doc_id, f"pair {doc_id // 2}") for doc_id in range(400, 500)],
    *[(doc_id, f"single {doc_id}") for doc_id in range(500, 900)],
    (1, " hot text"),
    (2, "Hot text"),
    (3, "hot\u00a0text"),
    (None, "hot\x0btext"),
]


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 3])
def test_duplicates_match_reference_grouping_regardless_of_filter_size(
    spark, no_broadcast, max_blocks
):
    ids_by_hash = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_hash[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    expected = [
        (doc_id, min_non_null_id(ids), len(ids), doc_id == min_non_null_id(ids), digest)
        for digest, ids in ids_by_hash.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(create_documents_df(spark, ROWS), max_blocks)
    assert to_multiset(result_df) == to_multiset(expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a  b"),
        (1, "a  b"),
        (2, "a b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
        (1, "d"),
    ]
    assert to_multiset(
        drop_exact_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(
        append_colliding_values([(1, "a  b"), (None, "c"), (3, None), (1, "d")])
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_duplicate_filter_passes_all_duplicates_with_few_false_positives(spark):
    values_df = spark.range(40_000).selectExpr("if(id < 600, floor(sqrt(id)), id) AS v")
    candidates_df = build_duplicate_filter(values_df, "v").passing(values_df)
    assert candidates_df.where(F.col("v").between(1, 599)).count() == 599
    assert candidates_df.count() < 600 + 0.02 * 40_000


def test_size_capped_membership_filter_has_no_false_negatives(spark):
    values_df = spark.range(5000)
    assert (
        build_membership_filter(values_df, "id", max_blocks=100)
        .failing(values_df)
        .isEmpty()
    )
