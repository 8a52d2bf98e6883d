"""Test the phrase index against a brute-force search for every n-gram at every position."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ingestlib.llm import phrase_index, queries
from ingestlib.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    summarize_contamination,
)
from ingestlib.llm.phrase_index import PhraseIndex
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    edge_case_documents,
    prose,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_report(
    documents: list[tuple], items: list[tuple], ngram_size: int = 10, slop: int = 0
) -> list[tuple]:
    ngrams_by_first_word = defaultdict(list)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngrams_by_first_word[words[start]].append(
                (item_id, words[start : start + ngram_size])
            )
    report = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in documents):
        hit_positions, matched_item_ids = set(), set()
        for start, first_word in enumerate(words):
            for item_id, ngram in ngrams_by_first_word[first_word]:
                candidates = enumerate(words[start : start + len(ngram) + slop], start)
                positions = [
                    next(
                        (position for position, word in candidates if word == target),
                        None,
                    )
                    for target in ngram
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_item_ids - {None})),
                bool(hit_positions),
            )
        )
    return sort_nulls_first(report)


def test_edge_case_documents_and_items(spark):
    passage = " ".join(prose(0, 60_000).split()[-25:])
    items = [
        (2, passage.upper()),
        (10, passage),
        (10, passage),
        (10, "SAME id"),
        (None, prose(9, 12)),
        (3, "?!"),
    ]
    items += enumerate(EDGE_CASE_TEXTS, 100)
    report_df = measure_contamination(
        create_documents_df(spark, edge_case_documents()),
        create_documents_df(spark, items, ITEMS_SCHEMA),
    )
    assert rows(report_df, *REPORT_COLUMNS) == expected_report(
        edge_case_documents(), items
    )


@pytest.mark.parametrize(("size", "slop"), [(1, 0), (5, 0), (5, 2)])
def test_finds_all_matches_with_small_segments_blocks_and_batches(
    spark, tmp_path, monkeypatch, size, slop
):
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 64)
    rng = random.Random(size + slop)
    documents = [
        (doc_id, " ".join(rng.choices("aaabbcd", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    items = [
        (item_id, ",".join(rng.choices("ABCDE", k=rng.randrange(2, 14))))
        for item_id in range(12)
    ]
    index = PhraseIndex.build(
        create_documents_df(spark, documents),
        str(tmp_path / "index"),
        segment_bytes=300,
    )
    spans_df = index.search(
        create_documents_df(spark, items, ITEMS_SCHEMA), size, slop, block_bytes=400
    )
    assert rows(
        summarize_contamination(index, spans_df), *REPORT_COLUMNS
    ) == expected_report(documents, items, size, slop)


def test_persisted_index_returns_match_spans(spark, tmp_path):
    texts = [
        "so one two three four, and one two three",
        "one and two three",
        "one two",
        "three",
    ]
    adjacent_docs_df = (
        create_documents_df(spark, enumerate(texts, 1))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    PhraseIndex.build(adjacent_docs_df, str(tmp_path / "index"))
    index = PhraseIndex(spark, str(tmp_path / "index"))
    items_df = create_documents_df(spark, [(7, "One two three four")], ITEMS_SCHEMA)
    exact_matches = [(1, "7", 1, 5), (1, "7", 6, 9)]
    assert rows(index.search(items_df, 3).drop("key")) == exact_matches
    assert rows(index.search(items_df, 3, slop=1).drop("key")) == [
        *exact_matches,
        (2, "7", 0, 4),
    ]


@pytest.mark.parametrize("most_broadcast_keys", [0, 100])
def test_drops_only_contaminated_rows_when_ids_are_duplicated(
    spark, monkeypatch, most_broadcast_keys
):
    monkeypatch.setattr(
        "ingestlib.llm.documents.MOST_BROADCAST_KEYS", most_broadcast_keys
    )
    documents_df = create_documents_df(
        spark,
        [(1, "the answer is here"), (1, "clean"), (None, "The answer!"), (None, None)],
    )
    clean_df = drop_contaminated(
        documents_df, create_documents_df(spark, [(0, "the answer")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns and rows(
        clean_df, "doc_id", "text"
    ) == [(None, None), (1, "clean")]


def test_empty_tables(spark):
    records, empty = [(1, "a b"), (2, None)], []
    for documents, items in [
        (records, empty),
        (empty, records),
        (records[1:], records),
        (records, records[1:]),
    ]:
        report_df = measure_contamination(
            create_documents_df(spark, documents),
            create_documents_df(spark, items, ITEMS_SCHEMA),
        )
        assert rows(report_df, *REPORT_COLUMNS) == expected_report(documents, items)


def test_sample_documents(spark, medium_tables):
    documents = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    report = expected_report(
        documents, read_sample_rows(medium_tables, "benchmark", "item_id", "text")
    )
    expected = [
        (
            *row,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *row, ids, contaminated in report
    ]
    assert rows(
        queries.benchmark_contamination(spark, medium_tables)
    ) == expected and any(row[-1] for row in expected)
