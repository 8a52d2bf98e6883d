"""Test queries against their reference DuckDB SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from ingestlib.llm import expected_sql, queries
from ingestlib.workspace import create_small_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import edge_case_documents, prose

SQL_BY_QUERY = {
    queries.benchmark_contamination: expected_sql.BENCHMARK_CONTAMINATION,
    queries.documents_without_boilerplate: expected_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
    queries.archived_pages: expected_sql.ARCHIVED_PAGES,
}


def write_tables(spark, folder, documents: list[tuple], items: list[tuple]) -> str:
    for table_name, records, schema in [
        ("documents", documents, "doc_id bigint, source string, text string"),
        ("pages", documents, "page_id bigint, url string, html string"),
        ("benchmark", items, "item_id bigint, text string"),
    ]:
        create_small_df(spark, records, schema).write.parquet(
            f"{folder}/{table_name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory) -> str:
    documents = [(doc_id, None, text) for doc_id, text in edge_case_documents()]
    documents += [
        (600 + site, f"site {site}", "line two\n" + "nine sites" * (site > 0))
        for site in range(10)
    ]
    items = [
        (9, prose(3, 30)),
        (10, prose(3, 12).upper()),
        (10, "Two, spaces"),
        (None, "byte"),
        (11, None),
        (12, "?"),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("odd"), documents, items)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, folder), folder, SQL_BY_QUERY[query])
