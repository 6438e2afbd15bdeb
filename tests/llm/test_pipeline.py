import duckdb
import pytest

import corpus_pipeline
from cardwatch.llm import queries, queries_sql
from cardwatch.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    mutate_text,
    create_documents_df,
    generate_text,
    create_df,
    append_colliding_values,
)
from tests.support import to_multiset

BENCHMARK_QUESTION = generate_text(999, 40)
CLEAN_ROWS = [(seed, generate_text(seed, 120)) for seed in range(40)]
BLANK_ROWS = [row for row in EDGE_CASE_ROWS if not (row[1] or "").strip()]
# Rows each filter stage is expected to remove, in pipeline order.
REMOVED_ROWS_BY_STAGE = [
    [
        *[
            (seed, f"{generate_text(seed, 120)} spam spam spam")
            for seed in range(40, 60)
        ],
        *BLANK_ROWS,
    ],
    [(60, CLEAN_ROWS[0][1].replace(" ", "\n")), EDGE_CASE_ROWS[5]],
    [(61, mutate_text(CLEAN_ROWS[1][1], 1, 61))],
    [(62, f"{generate_text(62, 200)} {BENCHMARK_QUESTION}")],
]
ROWS = [
    *CLEAN_ROWS,
    *EDGE_CASE_ROWS,
    *[
        row
        for rows in REMOVED_ROWS_BY_STAGE
        for row in rows
        if row not in EDGE_CASE_ROWS
    ],
]


def write_corpus(spark, corpus_dir, rows):
    labels = [(seed, int(seed < 40), 0) for seed in range(60)]
    create_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, ROWS)
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    expected = to_multiset(append_colliding_values(ROWS))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (stage_name, stage), removed_rows in zip(
        filter_stages, REMOVED_ROWS_BY_STAGE, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected = expected - to_multiset(append_colliding_values(removed_rows))
        assert to_multiset(docs_df) == expected, stage_name
    assert to_multiset(
        pack_stage(spark, docs_df, corpus_dir).filter("piece = 0").select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed_df.isEmpty() and {"ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["copies", "contamination"],
)
def test_queries_match_reference_sql(spark, data_root, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_root}/sf0.01/{table_name}.parquet'"
            )
        expected = connection.sql(sql)
        actual_df = query(spark, data_root / "sf0.01")
        assert actual_df.columns == list(expected.columns)
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())
