from itertools import batched, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm.ordinal import fit_cumulative_logit
from cardwatch.llm.quality import drop_low_quality, grade_documents, train_quality_model
from cardwatch.llm.queries import CLEAN, JUNK, TOXIC, ratings_from_labels, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    create_df,
    append_colliding_values,
    with_colliding_columns,
)
from tests.support import to_multiset


def create_ratings_df(spark, rows):
    return with_colliding_columns(create_df(spark, rows, "doc_id long, grade int"))


def test_model_classifies_holdout_documents(spark, data_root):
    docs_df = read_table(spark, data_root / "sf0.1", "documents")
    ratings_df = ratings_from_labels(read_table(spark, data_root / "sf0.1", "labels"))
    is_holdout = F.col("doc_id") % 4 == 1
    model = train_quality_model(docs_df, ratings_df.filter(~is_holdout), grades=3)
    by_grade = (
        grade_documents(docs_df.filter(is_holdout), model)
        .join(ratings_df, "doc_id")
        .groupBy("grade")
    )
    means_df = by_grade.agg(F.avg(F.col("kept").cast("int")), F.avg("expected_grade"))
    means_by_grade = {grade: means for grade, *means in means_df.collect()}
    assert (
        means_by_grade[CLEAN][0] > 0.99
        and means_by_grade[JUNK][0] < 0.05
        and means_by_grade[TOXIC][0] < 0.05
    )
    assert [
        means_by_grade[grade][1] for grade in (TOXIC, JUNK, CLEAN)
    ] == pytest.approx([0, 1, 2], abs=0.2)


def test_model_learns_large_low_quality_vocabulary(spark):
    # Synthetic words with distinct prefixes. The first 200 signal low quality; half of those are rarer than the rest.
    words = ["".join(letters) + "o" for letters in product("abcdefghij", repeat=4)]
    texts = [" ".join(batch) for batch in batched(words, 10)]
    bad_texts = (texts[:10] + texts[:20]) * 6
    good_texts = texts[20:]
    docs_df = create_documents_df(spark, list(enumerate(bad_texts + good_texts)))
    ratings = [
        (doc_id, int(doc_id >= len(bad_texts)))
        for doc_id in range(len(bad_texts + good_texts))
    ]
    model = train_quality_model(docs_df, create_ratings_df(spark, ratings), grades=2)
    assert to_multiset(drop_low_quality(docs_df, model).select("text")) == to_multiset(
        [(text,) for text in good_texts]
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    labels = np.searchsorted(
        [-1, 0.5, 2], features @ [1.5, -1, 0] + rng.logistic(size=len(features))
    )
    weights, thresholds = fit_cumulative_logit(features, labels, grades=4, penalty=0.01)
    assert [*weights, *thresholds] == pytest.approx([1.5, -1, 0, -1, 0.5, 2], abs=0.08)


def test_unobserved_grades_have_zero_probability():
    _, thresholds = fit_cumulative_logit(
        np.zeros((4, 0)), np.array([1, 1, 3, 3]), grades=5, penalty=1
    )
    assert thresholds.tolist() == [-np.inf, 0, 0, np.inf]


def test_handles_edge_case_documents_and_ratings(spark):
    good_rows = [(seed, generate_text(seed, 60)) for seed in range(60)]
    bad_rows = [
        (seed, f"{generate_text(seed, 60)} spam spam") for seed in range(60, 90)
    ]
    ratings = [
        *[(doc_id, 1) for doc_id, _ in good_rows + bad_rows[:5] + EDGE_CASE_ROWS],
        *[(doc_id, 0) for doc_id, _ in bad_rows],
    ]
    ratings += [(1, None), (2, -1), (3, 7), (777, 0)]
    docs_df = create_documents_df(spark, good_rows + bad_rows + EDGE_CASE_ROWS)
    model = train_quality_model(
        docs_df, create_ratings_df(spark, ratings), grades=2, max_examples=80
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert to_multiset(filtered_df) == to_multiset(
        append_colliding_values(
            good_rows + [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
        )
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert grade_documents(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("rated", [[], [(2, 2)]])
def test_keeps_all_non_blank_documents_when_trained_without_negative_examples(
    spark, rated
):
    docs_df = create_documents_df(spark, [(1, "anything"), (2, None)])
    model = train_quality_model(docs_df, create_ratings_df(spark, rated), grades=3)
    assert to_multiset(grade_documents(docs_df, model)) == to_multiset(
        [(1, 2.0, 1.0, True), (2, 0.0, 0.0, False)]
    )


def test_labels_map_to_grades_only_when_unambiguous(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    ratings_df = ratings_from_labels(
        create_df(spark, labels, "doc_id long, quality int, toxic int")
    )
    assert dict(ratings_df.collect()) == {
        1: CLEAN,
        2: JUNK,
        3: TOXIC,
        4: TOXIC,
        5: None,
        6: None,
    }
