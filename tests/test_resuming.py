"""Stateful jobs produce the same result regardless of input batching, including after a crash."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ingestlib import Table, Warehouse
from ingestlib.jobs import JOBS
from tests.compare import assert_matches_sql
from tests.landings import Landing, read_landed_rows
from tests.test_jobs_match_sql import SQL_BY_JOB

# Jobs that must not depend on arrival order get their newer rows first.
ORDER_INDEPENDENT_JOBS = {
    "tickets_sync_latest": "ticket_feed",
    "tickets_sync_history": "ticket_feed",
    "ticket_backlog_stream": "ticket_feed",
    "ticket_comments_sync": "ticket_events",
    "crm_sync_with_deletes": "crm_records",
    "crm_sync_history": "crm_records",
    "usage_events_sync": "usage_lines",
    "payments_event_catch_up": "catalogue_pages",
    "geocode_sync": "geocode_responses",
    "route_matrix_append": "route_responses",
    "issues_sync_history": "api_pages",
    **dict.fromkeys(
        ("issues_sync", "profiles_sync", "charges_sync", "invoice_lines_sync"),
        "api_pages",
    ),
    **dict.fromkeys(
        ("commits_append_sync", "desk_paged_sync", "payments_all_objects_sync"),
        "api_pages",
    ),
    **dict.fromkeys(
        ("collaborators_snapshot_sync", "repository_matrix_fan_out", "next_cursors"),
        "api_pages",
    ),
}
ORDER_DEPENDENT_JOBS = {
    "commits_append_once": "api_pages",
    "reviews_child_sync": "api_pages",
    "source_plugin_stream_read": "crm_records",
    "places_snapshot_sync": "place_snapshots",
    "places_snapshot_history": "place_snapshots",
    "cohort_members_sync": "cohort_members",
}


@pytest.fixture(scope="module")
def outcomes(
    request, spark, small_tables, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run each job on half its input, then on all of it with a crash after the first commit, then resume it."""
    remaining_commits_by_root: dict[str, list[bool]] = {}
    original_publish = Table._publish

    def publish_with_crash(table: Table, commit) -> None:
        remaining = next(
            (
                remaining
                for root, remaining in list(remaining_commits_by_root.items())
                if table.path.startswith(root)
            ),
            None,
        )
        if remaining is None or (remaining and remaining.pop()):
            original_publish(table, commit)
        if remaining is not None:
            raise ConnectionError("crashed")

    def assert_job_resumes(name: str, work_dir) -> None:
        table = ORDER_INDEPENDENT_JOBS.get(name) or ORDER_DEPENDENT_JOBS[name]
        halves = _split_in_half(read_landed_rows(small_tables, table))
        first_batch, second_batch = (
            reversed(halves) if name in ORDER_INDEPENDENT_JOBS else halves
        )
        landing = Landing(work_dir / "landing")
        warehouse = Warehouse(spark, str(work_dir / "tables"), rows_per_bucket=50)
        landing.add(table, first_batch)
        JOBS[name](spark, landing.path, warehouse)
        landing.add(table, second_batch)
        remaining_commits_by_root[warehouse.root] = [True]
        with pytest.raises(Exception, match="crashed"):
            JOBS[name](spark, landing.path, warehouse)
        del remaining_commits_by_root[warehouse.root]
        assert_matches_sql(
            JOBS[name](spark, landing.path, warehouse), landing.path, SQL_BY_JOB[name]
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
        patch.setattr(Table, "_publish", publish_with_crash)
        patch.setattr("ingestlib.sinks.table.PENDING_SHARE", 100)
        yield {
            name: pool.submit(assert_job_resumes, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", [*ORDER_INDEPENDENT_JOBS, *ORDER_DEPENDENT_JOBS])
def test_job_resumes(outcomes, name):
    outcomes[name].result()


def _split_in_half(records: list[dict]) -> tuple[list[dict], list[dict]]:
    order_col = "sync_no" if "sync_no" in records[0] else next(iter(records[0]))
    median = sorted(row[order_col] for row in records)[len(records) // 2]
    return [row for row in records if row[order_col] < median], [
        row for row in records if row[order_col] >= median
    ]
