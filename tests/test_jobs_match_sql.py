"""Compare each job with its DuckDB reference query on sample, malformed and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from ingestlib.jobs import JOBS, PACKAGES
from ingestlib.sources.schemas import LANDING_SCHEMAS
from tests.compare import assert_matches_sql
from tests.landings import Landing, damaged, read_landed_rows

SQL_BY_JOB = {
    name: sql
    for package in PACKAGES
    for name, sql in import_module(f"{package.__name__}.expected_sql").BY_JOB.items()
}
CASES = [
    (dataset, job_name) for dataset in ("sample", "odd", "empty") for job_name in JOBS
]


@pytest.fixture(scope="module")
def outcomes(
    request, spark, small_tables, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since jobs on small tables spend most of their time waiting."""
    malformed_landing = Landing(tmp_path_factory.mktemp("odd"))
    empty_landing = Landing(tmp_path_factory.mktemp("empty"))
    for table in LANDING_SCHEMAS:
        malformed_landing.add(
            table,
            damaged(table, read_landed_rows(small_tables, table), seed=1, share=0.1),
        )
        empty_landing.add(table)
    landing_paths = {
        "sample": small_tables,
        "odd": malformed_landing.path,
        "empty": empty_landing.path,
    }

    def check_job(dataset: str, job_name: str) -> None:
        result_df = JOBS[job_name](spark, landing_paths[dataset])
        if job_name in SQL_BY_JOB:
            assert_matches_sql(result_df, landing_paths[dataset], SQL_BY_JOB[job_name])
        else:
            assert result_df.collect() or dataset == "empty"

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(check_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(outcomes, case):
    if case in [("empty", "places_matrix_fan_out"), ("empty", "matrix_spec_run")]:
        with pytest.raises(ValueError, match="matrix is empty"):
            outcomes[case].result()
    else:
        outcomes[case].result()
