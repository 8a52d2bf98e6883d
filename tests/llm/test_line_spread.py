"""Test cross-site boilerplate removal against exact distinct site counts."""

from __future__ import annotations

from collections import defaultdict

from ingestlib.llm import queries
from ingestlib.llm.line_spread import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import create_documents_df, edge_case_documents, read_sample_rows

SCHEMA = "doc_id bigint, source string, text string"
RESULT_COLUMNS = ["doc_id", "source", "text", "n_lines", "n_removed"]
WHITESPACE = " \t\r\v\f"


def expected_rows(documents: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, site, text in documents:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(WHITESPACE):
                sites_by_line[line.strip(WHITESPACE)].add(site)
    result = []
    for doc_id, site, text in documents:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE)]) < min_sites
        ]
        result.append(
            (
                doc_id,
                site,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_nulls_first(result)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    documents = [
        (1, "a", "Accept cookies\nfirst\n\nOur motto\nAccept cookies"),
        (2, "b", "  Accept cookies\r\n\nsecond\nOur motto"),
        (3, "", "Accept cookies"),
        (4, None, "Our motto\n\nAccept cookies"),
        *[(5, "a", "Our motto")] * 20,
    ]
    actual = rows(
        remove_boilerplate(create_documents_df(spark, documents, SCHEMA), min_sites=3),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual[:5] == [
        (1, "first\n\nOur motto", 2),
        (2, "\nsecond\nOur motto", 1),
        (3, "", 1),
        (4, "Our motto\n", 1),
        (5, "Our motto", 0),
    ]


def test_edge_case_documents(spark):
    long_text = "\n".join(f"line {i % 20_000}" for i in range(50_000))
    documents = [
        (doc_id, f"site {i % 3}", text)
        for i, (doc_id, text) in enumerate(edge_case_documents())
    ]
    documents += [
        (700, "x", long_text),
        (700, "y", long_text[:90_000]),
        (None, None, "line 5\nown"),
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, documents, SCHEMA), min_sites=2
    )
    assert rows(cleaned_df, *RESULT_COLUMNS) == expected_rows(documents, 2)
    assert rows(cleaned_df.select("key", "removed").distinct()) == [("extra", "extra")]


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [3, 40, *range(190, 211), 1500]
    documents = [
        (site, f"s{site}", "\n".join(f"on {n}" for n in site_counts if site < n))
        for site in range(1500)
    ]
    documents_df = create_documents_df(spark, documents, SCHEMA)
    assert rows(
        remove_boilerplate(documents_df, min_sites=200, sketch_bits=7), *RESULT_COLUMNS
    ) == expected_rows(documents, 200)
    (is_exact, estimate), *exact_counts = rows(
        find_boilerplate_lines(hash_lines(documents_df), 200, 7), "exact", "n_sites"
    )
    assert (
        exact_counts == [(True, n) for n in range(200, 211)]
        and not is_exact
        and 1000 < estimate < 2000
    )


def test_fully_duplicated_documents_can_be_preserved(spark):
    documents_df = create_documents_df(
        spark,
        [(1, "a", "story\n\nend"), (2, "b", "story\n\nend"), (3, "c", "own\nend")],
        SCHEMA,
    )
    actual = rows(
        remove_boilerplate(documents_df, min_sites=2, spare_whole_copies=True),
        "doc_id",
        "text",
        "n_removed",
    )
    assert actual == [(1, "story\n\nend", 0), (2, "story\n\nend", 0), (3, "own", 1)]


def test_empty_table(spark):
    assert remove_boilerplate(create_documents_df(spark, [], SCHEMA)).collect() == []


def test_sample_documents(spark, medium_tables):
    expected = expected_rows(
        read_sample_rows(medium_tables, "documents", "doc_id", "source", "text"), 10
    )
    assert rows(queries.documents_without_boilerplate(spark, medium_tables)) == expected
    assert any(n_removed for *_, n_removed in expected)
