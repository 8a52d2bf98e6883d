"""Test operator execution: the physical plan of every step and recovery from task failures."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from ingestlib.llm import queries, task_files
from tests.compare import rows

NATIVE_QUERIES = [
    queries.documents_with_surrogates,
    queries.documents_without_boilerplate,
]
PYTHON_UDF_QUERIES = [
    queries.page_main_texts,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.token_file_contents,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.archived_pages,
    queries.near_duplicate_components,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_plans_have_no_cross_joins_or_unexpected_python_operators(
    spark, small_tables, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_tables).explain()
    forbidden_pattern = "Cartesian|NestedLoop|EvalPython" + (
        "|InArrow|InPandas|ExistingRDD" if query in NATIVE_QUERIES else ""
    )
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.findall(forbidden_pattern, plans)


@pytest.mark.parametrize("lost", ["while writing", "after writing"])
@pytest.mark.parametrize("query", [queries.token_file_contents, queries.archived_pages])
def test_output_files_are_correct_after_task_retry(
    spark, small_tables, tmp_path, monkeypatch, query, lost
):
    original_create = task_files.create
    failure_marker = tmp_path / "losses"

    def fail_first_attempt(phase: str) -> None:
        if phase == lost and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("The executor is gone.")

    @contextmanager
    def flaky_create(folder: str, name: str):
        with original_create(folder, name) as stream:
            yield stream
            fail_first_attempt("while writing")
        fail_first_attempt("after writing")

    expected = rows(query(spark, small_tables))
    monkeypatch.setattr(task_files, "create", flaky_create)
    assert (
        rows(query(spark, small_tables, output=str(tmp_path / "output"))) == expected
        and failure_marker.exists()
    )
