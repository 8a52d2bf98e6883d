"""Tests for learning block lists from labeled documents. All texts and toxic words are synthetic."""

from __future__ import annotations

import pytest

from ingestlib.llm.block_list import learn_blocked_words
from ingestlib.llm.quality_ledger import drop_low_quality, write_ledger
from tests.compare import rows
from tests.llm.corpus import create_documents_df, edge_case_documents, prose

TOXIC_WORDS = ["blörk", "éfrum", "snarp", "zwog"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_toxic(doc_id: int) -> bool:
    return doc_id % 9 == 0


def make_text(doc_id: int) -> str:
    first, second = (
        TOXIC_WORDS[(doc_id + offset) % len(TOXIC_WORDS)] for offset in range(2)
    )
    return (
        f"{first.title()}, {prose(doc_id, 60)} «{second}»!"
        if is_toxic(doc_id)
        else prose(doc_id, 60)
    )


def corpus(doc_ids: range) -> tuple[list[tuple], list[tuple]]:
    return [(doc_id, make_text(doc_id)) for doc_id in doc_ids], [
        (doc_id, int(is_toxic(doc_id))) for doc_id in doc_ids
    ]


def run_learn_blocked_words(spark, documents, labels, **options) -> list[str]:
    return learn_blocked_words(
        create_documents_df(spark, documents),
        create_documents_df(spark, labels, LABELS_SCHEMA),
        **options,
    )


def test_learned_block_list_filters_held_out_documents(spark):
    words = run_learn_blocked_words(spark, *corpus(range(1000, 1400)))
    assert set(words[: len(TOXIC_WORDS)]) == set(TOXIC_WORDS)
    held_out, labels = corpus(range(2000, 2200))
    filtered_df = drop_low_quality(
        create_documents_df(spark, held_out), blocked_words=words
    )
    assert rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, toxic in labels if not toxic
    ]


def test_ignores_duplicates_long_texts_and_conflicting_labels(spark):
    documents, labels = corpus(range(1000, 1400))
    duplicates = [(doc_id, "one copied rant") for doc_id in range(3000, 3010)]
    long_docs = [
        (doc_id, f"{'wio ' * 2000} {doc_id} aside") for doc_id in range(3010, 3015)
    ]
    ambiguous_docs = [(doc_id, f"{doc_id} doubtful") for doc_id in range(3020, 3030)]
    labels += [(doc_id, 1) for doc_id, _ in duplicates + long_docs + ambiguous_docs] + [
        (doc_id, 0) for doc_id, _ in ambiguous_docs
    ]
    labels += [(doc_id, 0) for doc_id, _ in edge_case_documents()] + [
        (None, 1),
        (1000, None),
    ]
    words = set(
        run_learn_blocked_words(
            spark,
            documents + duplicates + long_docs + ambiguous_docs + edge_case_documents(),
            labels * 2,
        )
    )
    assert words >= set(TOXIC_WORDS) and words.isdisjoint(
        {"", "rant", "aside", "doubtful"}
    )


def test_respects_sample_and_block_list_size_limits(spark):
    documents, labels = corpus(range(1000, 1400))
    assert run_learn_blocked_words(spark, documents, labels, max_labelled=10) == []
    assert (
        run_learn_blocked_words(spark, documents, labels, most_words=2)
        == run_learn_blocked_words(spark, documents, labels)[:2]
    )


@pytest.mark.parametrize("verdicts", [(), (0,), (1,)])
def test_returns_empty_list_without_both_label_classes(spark, verdicts):
    documents, labels = corpus(range(100))
    assert (
        run_learn_blocked_words(
            spark, documents, [label for label in labels if label[1] in verdicts]
        )
        == []
    )


def test_large_block_list_matches_whole_words_case_insensitively(spark):
    blocked_words = ["ÉFRUM", "...", *(f"word{i}" for i in range(100_000))]
    documents_df = create_documents_df(
        spark, [(1, "Éfrum! “éfrum” éfrums ... (Word99999) sword1"), (2, None)]
    )
    assert rows(
        write_ledger(documents_df, blocked_words=blocked_words),
        "doc_id",
        "n_blocked_words",
    ) == [(1, 3), (2, 0)]


def test_word_counts_tolerate_invalid_utf8(spark):
    # The text deliberately contains invalid UTF-8 bytes.
    malformed_df = spark.sql(
        "SELECT 1 AS doc_id, string(concat(X'C3', binary(' Idiot! '), X'FFFE')) AS text"
    )
    assert rows(write_ledger(malformed_df), "n_words", "n_blocked_words") == [(3, 1)]
