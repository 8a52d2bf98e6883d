"""Test the pipeline stages in order on synthetic documents with injected defects."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ingestlib.workspace import materialize, create_small_df
from tests.compare import rows
from tests.llm.corpus import create_documents_df, edge_case_documents, prose
from tests.llm.test_tokens import BYTES, expected_token_bytes

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_QUESTION = prose(1000, 14)
COOKIE_NOTICE = "This site uses cookies."


@pytest.fixture
def tables(spark, tmp_path) -> str:
    create_small_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def create_corpus_df(spark, documents):
    records = [
        (doc_id, text, None, doc_id and f"site {doc_id}", text and len(text) or None)
        for doc_id, text in documents
    ]
    return create_documents_df(
        spark, [(*row[:3], row[3] or None, row[4]) for row in records], SCHEMA
    )


def test_each_stage_removes_expected_content(spark, tables):
    clean_texts = {doc_id: prose(doc_id, 150) for doc_id in range(1, 13)}
    duplicate_text = prose(20, 300)
    documents = [
        (doc_id, f"{text}\n{COOKIE_NOTICE}") for doc_id, text in clean_texts.items()
    ]
    documents += [(doc_id, duplicate_text) for doc_id in range(20, 35)]
    documents += [
        (40, "too short"),
        (41, None),
        (50, clean_texts[1].title()),
        (60, f"{prose(60, 90)} {BENCHMARK_QUESTION}"),
    ]
    create_corpus_df(spark, documents).write.parquet(f"{tables}/documents.parquet")

    documents_df, dropped_ids = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df, _ = materialize(stage(spark, documents_df, tables))
        assert output_df.dtypes == create_small_df(spark, [], SCHEMA).dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in rows(
                    documents_df.select("doc_id").subtract(output_df.select("doc_id"))
                )
            ]
        )
        documents_df = output_df
    assert dropped_ids == [[40, 41], [], [*range(21, 35), 50], [60]]

    expected_documents = sorted((clean_texts | {20: duplicate_text}).items())
    assert rows(documents_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_documents
    ]
    packed_df = corpus_pipeline.run(spark, tables)
    assert rows(packed_df, "doc_id", "ids") == [
        (doc_id, expected_token_bytes(BYTES, text, 1))
        for doc_id, text in expected_documents
    ]


@pytest.mark.parametrize(
    ("stage", "null_texts", "repeats"),
    [
        ("quality_rules", 0, 2),
        ("line_dedup", 2, 2),
        ("simhash_near_dedup", 1, 1),
        ("benchmark_decontamination", 2, 2),
    ],
)
def test_stage_handles_edge_case_rows(spark, tables, stage, null_texts, repeats):
    output_df = dict(corpus_pipeline.STAGES)[stage](
        spark, create_corpus_df(spark, edge_case_documents()), tables
    )
    assert output_df.columns == corpus_pipeline.COLUMNS
    assert rows(
        output_df, "count_if(text IS NULL)", f"count_if(text = '{prose(500, 40)}')"
    ) == [(null_texts, repeats)]


def test_packing_handles_edge_case_rows(spark, tables):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, create_corpus_df(spark, edge_case_documents()), tables
    )
    assert pieces_df.filter("start = 0").count() == len(edge_case_documents())


def test_cli_handles_empty_table(spark, tables):
    create_corpus_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    corpus_pipeline.main([tables, f"{tables}/packed"])
    assert (
        spark.read.parquet(f"{tables}/packed").select("sequence_id", "ids").collect()
        == []
    )
