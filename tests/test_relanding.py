"""Out-of-order, redelivered or modified input matches a single-batch load or raises. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ingestlib.jobs import JOBS, codehost, helpdesk, maps
from ingestlib.sources.landing import BATCH_BYTES_SETTING
from tests.compare import assert_matches_sql, rows
from tests.landings import page, place, read_landed_rows
from tests.test_jobs_match_sql import SQL_BY_JOB


def test_keeps_first_delivery_when_files_are_out_of_order(spark, landing, warehouse):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for page_id in (2, 1, 3):
        landing.add("api_pages", [page(page_id, "commits", [{"sha": "a"}])])
    assert rows(
        codehost.commits_append_once(session, landing.path, warehouse), "sha", "page_id"
    ) == [("a", 1)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("geocode_sync", "geocode_responses"),
        ("route_matrix_append", "route_responses"),
        ("commits_append_sync", "api_pages"),
        ("payments_all_objects_sync", "api_pages"),
    ],
)
def test_deduplicates_rows_redelivered_in_new_file(
    spark, small_tables, landing, warehouse, job, table
):
    landing.add(table, read_landed_rows(small_tables, table)[::2])
    JOBS[job](spark, landing.path, warehouse)
    landing.add(table, read_landed_rows(small_tables, table))
    assert_matches_sql(
        JOBS[job](spark, landing.path, warehouse), small_tables, SQL_BY_JOB[job]
    )


def test_rejects_single_file_modified_after_ingestion(
    spark, small_tables, tmp_path, warehouse
):
    feed = pq.read_table(Path(small_tables, "ticket_feed.parquet"))
    pq.write_table(feed[:20], tmp_path / "ticket_feed.parquet")
    counts = [
        helpdesk.tickets_sync_latest(spark, str(tmp_path), warehouse).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0
    pq.write_table(feed, tmp_path / "ticket_feed.parquet")
    with pytest.raises(ValueError, match="changed after it was read"):
        helpdesk.tickets_sync_latest(spark, str(tmp_path), warehouse)


def test_rejects_late_rows_for_applied_snapshot(spark, landing, warehouse):
    landing.add("place_snapshots", [place(1, 0, 0)])
    maps.places_snapshot_sync(spark, landing.path, warehouse)
    landing.add("place_snapshots", [place(2, 0, 0)])
    with pytest.raises(ValueError, match="Snapshot 1 has grown"):
        maps.places_snapshot_sync(spark, landing.path, warehouse)
    warehouse.table("places").reset()
    assert maps.places_snapshot_sync(spark, landing.path, warehouse).count() == 2


@pytest.mark.parametrize("trouble", ["empty input", "failed write"])
def test_gold_is_never_built_from_stale_silver(
    spark, small_tables, landing, warehouse, tmp_path, monkeypatch, trouble
):
    landing.add("route_responses", read_landed_rows(small_tables, "route_responses"))
    assert (
        maps.gold_layer_build(spark, landing.path, warehouse)
        .filter("status = 'ok'")
        .count()
        == 1
    )
    if trouble == "failed write":
        failing_builders = {
            "distance_matrix_flattened": lambda routes: routes.selectExpr(
                "int(raise_error('boom')) AS id"
            )
        }
        monkeypatch.setitem(
            maps.silver.SILVER_TABLES, maps.raw.routes, failing_builders
        )
    rerun_path = str(tmp_path / "nothing") if trouble == "empty input" else landing.path
    assert rows(
        maps.gold_layer_build(spark, rerun_path, warehouse).select("status").distinct()
    ) == [("skipped",)]
