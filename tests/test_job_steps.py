"""Tests for job options and side effects: quarantines, stored cursors and auxiliary tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from ingestlib.functions.geo import Landmark
from ingestlib.jobs import analytics, codehost, crm, helpdesk, ingestion, maps
from ingestlib.jobs.analytics.expected_sql import COHORT_OVERLAP
from ingestlib.jobs.ingestion.quality import quality_report
from ingestlib.jobs.maps.gold import build_gold
from ingestlib.operators.quality import TableExpectation
from ingestlib.plans.layers import build_tables
from ingestlib.plans.matrix import (
    BucketedDestinations,
    destination_name,
    with_common_options,
)
from ingestlib.sources.landing import BATCH_BYTES_SETTING, stream_table
from ingestlib.streaming.flows import process_available_batches
from ingestlib.workspace import create_small_df
from tests.compare import assert_matches_sql, rows
from tests.landings import damaged, page, read_landed_rows


def make_ticket(row_id: int, ticket_id: int, month_day: str) -> dict:
    return {
        "row_id": row_id,
        "ticket_id": ticket_id,
        "updated_at": f"2025-{month_day}T00:00:00Z",
    }


def test_sync_resumes_from_new_checkpoint_after_full_refresh(spark, landing, warehouse):
    landing.add("ticket_feed", [make_ticket(1, 1, "01-01"), make_ticket(2, 2, "03-05")])
    assert rows(
        helpdesk.tickets_full_refresh(spark, landing.path, warehouse), "ticket_id"
    ) == [(2,)]
    landing.add("ticket_feed", [make_ticket(3, 3, "03-06")])
    assert rows(
        helpdesk.tickets_sync_latest(spark, landing.path, warehouse), "ticket_id"
    ) == [(2,), (3,)]


def test_batch_bytes_setting_limits_micro_batch_size(spark, landing, warehouse):
    for row_id in range(3):
        landing.add("ticket_feed", [make_ticket(row_id, 1, f"01-0{3 - row_id}")])
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    assert helpdesk.tickets_sync_latest(session, landing.path, warehouse).count() == 1
    assert warehouse.table("tickets").progress == {"last_batch": 2}


def test_stream_restarts_after_worker_startup_timeout(spark, landing, warehouse):
    landing.add("ticket_feed", [make_ticket(1, 1, "01-01")])
    attempts = []

    def process_batch(batch_df, batch_id):
        attempts.append((batch_id, batch_df.count()))
        if len(attempts) == 1:
            raise TimeoutError("Python worker failed to connect back.")

    process_available_batches(
        stream_table(spark, landing.path, "ticket_feed"),
        warehouse.table("t").checkpoint,
        process_batch,
    )
    assert attempts == [(0, 1), (0, 1)]


def test_cursors_and_offsets_persist_between_runs(spark, landing, warehouse):
    landing.add(
        "ticket_feed",
        [
            make_ticket(1, 1, "01-01"),
            make_ticket(2, 2, "01-05"),
            make_ticket(3, 3, "01-05"),
        ],
    )
    assert rows(
        helpdesk.tickets_capped_batches(spark, landing.path, warehouse, page_size=2),
        "last_row_id",
    ) == [(2,), (3,)]
    assert helpdesk.tickets_capped_batches(spark, landing.path, warehouse).isEmpty()
    helpdesk.tickets_increment_read(spark, landing.path, warehouse)
    landing.add("ticket_feed", [make_ticket(4, 4, "01-05")])
    assert rows(
        helpdesk.tickets_capped_batches(spark, landing.path, warehouse),
        "row_count",
        "last_row_id",
    ) == [(1, 4)]
    incremental_df = helpdesk.tickets_increment_read(spark, landing.path, warehouse)
    assert rows(incremental_df, "row_id", "is_reread") == [
        (2, True),
        (3, True),
        (4, False),
    ]


def test_delete_checkpoints_are_unchanged_without_new_deletes(
    spark, small_tables, warehouse
):
    assert not crm.crm_delete_feed(spark, small_tables, warehouse).isEmpty()
    checkpoints = rows(warehouse.table("crm_delete_checkpoints").read())
    assert crm.crm_delete_feed(spark, small_tables, warehouse).isEmpty()
    assert rows(warehouse.table("crm_delete_checkpoints").read()) == checkpoints


def test_null_cursor_does_not_overwrite_stored_cursor(spark, landing, warehouse):
    stored_cursors = [("issues", "octo/cat", 9, "2025-01-01T00:00:00Z")]
    warehouse.replace(
        "cursors",
        create_small_df(
            spark,
            stored_cursors,
            "resource string, account string, record_count long, next_cursor string",
        ),
    )
    landing.add("api_pages", [page(1, "issues", [{"id": 1, "updated_at": "never"}])])
    assert rows(
        ingestion.next_cursors(spark, landing.path, warehouse), "next_cursor"
    ) == [(stored_cursors[0][3],)]


def test_invalid_pages_and_records_are_quarantined_and_counted(
    spark, landing, warehouse
):
    bodies = [[{"id": 1}, 7, None], "[{", {"message": "no list"}, []]
    pages = [page(page_id, "issues", body) for page_id, body in enumerate(bodies)]
    landing.add("api_pages", [*pages, page(9, "issues", "slow down", http_status=429)])
    assert ingestion.unpack_envelopes(spark, landing.path, warehouse).count() == 1
    expected_counts = [("failed_call", 1), ("not_an_object", 2), ("unreadable_page", 2)]
    assert rows(warehouse.table("api_record_rejects").read()) == expected_counts
    raw_records = [
        text
        for *_, text in rows(
            warehouse.table("api_records").quarantine.read(),
            "page_id",
            "position",
            "raw_record",
        )
    ]
    assert raw_records == ["7", "null", "[{", '{"message": "no list"}', "slow down"]


def test_rejected_rows_are_counted_once_across_runs(spark, landing, warehouse):
    for run, member in enumerate([None, "u", ""], 1):
        landing.add(
            "api_pages",
            [page(run, "commits", [{"sha": member}, *([] if member else [7])])],
        )
        landing.add(
            "cohort_members", [{"cohort_id": 1, "sync_no": run, "distinct_id": member}]
        )
        codehost.commits_append_sync(spark, landing.path, warehouse)
        analytics.cohort_members_sync(spark, landing.path, warehouse)
    expected = {
        "commit_deliveries": {"missing_key": 1, "not_an_object": 2},
        "cohort_memberships": {"no_member": 2},
    }
    for name, counts in expected.items():
        quarantine = warehouse.table(name).quarantine
        assert quarantine.progress[
            "reject_counts"
        ] == counts and quarantine.read().count() == sum(counts.values())


def test_empty_snapshot_deletes_rows_and_incomplete_snapshot_is_skipped(
    spark, landing, warehouse
):
    landing.add(
        "api_pages",
        [
            page(n, "collaborators", [{"id": 1}], account=name)
            for n, name in enumerate("ab")
        ],
    )
    codehost.collaborators_snapshot_sync(spark, landing.path, warehouse)
    incomplete_sync_page = page(
        3,
        "collaborators",
        [{"id": 2}],
        account="b",
        sync_id=2,
        link_header='<more>; rel="next"',
    )
    landing.add(
        "api_pages",
        [page(2, "collaborators", [], account="a", sync_id=2), incomplete_sync_page],
    )
    assert rows(
        codehost.collaborators_snapshot_sync(spark, landing.path, warehouse),
        "account",
        "id",
    ) == [("b", 1)]
    assert rows(warehouse.table("incomplete_collaborator_syncs").read()) == [("b", 2)]


def test_reviews_sync_filters_by_pull_number(spark, landing):
    reviews = [
        page(number, "reviews", [{"id": number}], parent_number=number)
        for number in (1, 2)
    ]
    landing.add(
        "api_pages", [*reviews, page(3, "pulls", [{"number": 1}, {"number": 2}])]
    )
    assert rows(
        codehost.reviews_child_sync(spark, landing.path, pull_number="2"), "review_id"
    ) == [(2,)]
    with pytest.raises(ValueError, match="integer"):
        codehost.reviews_child_sync(spark, landing.path, pull_number="2.5")


def test_destinations_are_read_independently_and_overwritten(spark, landing, warehouse):
    pull_request = {"id": 1, "state": "open", "updated_at": "2025-01-01T00:00:00Z"}
    landing.add(
        "api_pages",
        [
            page(1, "pulls", [pull_request]),
            page(2, "pulls", [{**pull_request, "state": "closed"}], account="A/B.c"),
        ],
    )
    for state, expected_counts in {"all": [1, 1], "closed": [0, 1]}.items():
        codehost.repository_matrix_fan_out(spark, landing.path, warehouse, state=state)
        destinations = BucketedDestinations(warehouse, "repository_pulls")
        assert [
            destinations.read(name).count()
            for name in ("pulls_octo_cat", "pulls_a_b_c")
        ] == expected_counts


def test_parameters_override_common_options_and_unknown_placeholders_are_preserved(
    spark,
):
    parameters_df = create_small_df(
        spark, [("São {kind}!", None), (None, "Bar")], "town string, kind string"
    )
    name_col = destination_name(lit("{town_slug}/{town}/{kind}/{x}"), ["town", "kind"])
    names_df = with_common_options(parameters_df, {"kind": "cafe"}).select(name_col)
    assert rows(names_df) == [
        ("s_o_kind/São {kind}!/cafe/{x}",),
        ("{town_slug}/{town}/Bar/{x}",),
    ]


def test_backfill_rerun_overwrites_only_reloaded_chunk(spark, small_tables, warehouse):
    analytics.usage_chunked_backfill(
        spark, small_tables, warehouse, starts={"march": "2025-03-18"}
    )
    table = warehouse.table("usage_backfill")
    initial_dirs = set(table.folders())
    initial_count = table.read().count()
    analytics.usage_chunked_backfill(
        spark, small_tables, warehouse, starts={"march": "2025-03-25"}
    )
    assert (
        len(initial_dirs),
        len(initial_dirs & set(table.folders())),
        table.read().count(),
    ) == (2, 1, initial_count)
    assert rows(table.read({"march-2025-03-25"}).select("chunk_start").distinct()) == [
        (date(2025, 3, 25),)
    ]


def test_cohort_overlap_is_independent_of_block_size(spark, landing):
    pairs = [
        (cohort, f"u{user}")
        for cohort in range(20)
        for user in range(1, 9)
        if cohort % user == 0
    ]
    members = [*pairs, *pairs[:9], (1, None), (2, None), (1, ""), (2, "")]
    landing.add(
        "cohort_members",
        [
            {"cohort_id": cohort, "sync_no": 1, "distinct_id": user}
            for cohort, user in members
        ],
    )
    overlaps_df = analytics.cohort_overlap(spark, landing.path, cohorts_per_block=3)
    assert_matches_sql(overlaps_df, landing.path, COHORT_OVERLAP)


def test_layers_skip_missing_and_empty_inputs(spark, small_tables, landing, warehouse):
    landing.add("route_responses", read_landed_rows(small_tables, "route_responses"))
    landing.add("place_snapshots")
    report_df = maps.gold_layer_build(spark, landing.path, warehouse, publish=True)
    assert rows(report_df.filter("status <> 'skipped'"), "table_name", "status") == [
        ("travel_analysis", "ok")
    ]
    assert (
        report_df.count() == 7
        and "processed_at" in warehouse.table("gold", "travel_analysis").read().columns
    )
    assert (
        spark.table("gold.travel_analysis").count()
        == spark.table("silver.distance_matrix_flattened").count()
        > 0
    )


def test_geocodes_without_parsed_addresses_get_typed_nulls(
    spark, small_tables, warehouse
):
    location = (
        maps.geocoder_flattened(spark, small_tables, warehouse)
        .filter("latitude + longitude IS NOT NULL")
        .first()
    )
    depot = Landmark("Depot", location.latitude, location.longitude)
    build_gold(spark, warehouse.schema("silver"), warehouse.schema("gold"), depot)
    enriched_df = warehouse.table("gold", "geocoder_enriched").read()
    assert rows(enriched_df, "typeof(max(city))", "max(city)", "min(distance_km)") == [
        ("string", None, 0.0)
    ]


def test_places_flattened_preserves_current_places_and_nested_values(
    spark, small_tables, landing
):
    landed_rows = damaged(
        "place_snapshots", read_landed_rows(small_tables, "place_snapshots"), seed=4
    )
    landing.add("place_snapshots", landed_rows)
    landed_rows.sort(key=lambda row: (row["sync_no"], row["row_id"]))
    latest_by_id = {
        row["place_id"]: row
        for row in landed_rows
        if row["sync_no"] == landed_rows[-1]["sync_no"]
    }
    field_paths = {
        "name": ("display_name", "text"),
        "latitude": ("location", "latitude"),
        "accepts_nfc": ("payment_options", "accepts_nfc"),
    }
    expected = [
        (key, *((row[outer] or {}).get(inner) for outer, inner in field_paths.values()))
        for key, row in latest_by_id.items()
    ]
    flattened_df = maps.places_flattened(spark, landing.path)
    assert repr(rows(flattened_df, "place_id", *field_paths)) == repr(
        sorted(expected)
    ) and "struct<" not in str(flattened_df.dtypes)


def test_layer_build_continues_after_table_failure(spark, warehouse):
    transforms = {
        "bad": lambda df: df.selectExpr("int(raise_error('boom')) AS id"),
        "good": lambda df: df,
    }
    assert build_tables(warehouse, spark.range(2), transforms) == [
        ("bad", "failed", 0),
        ("good", "ok", 2),
    ]


def test_quality_report_validates_schemas_and_handles_unreadable_tables(spark):
    spark.sql(
        "SELECT named_struct('id', 1L) AS nested, array(1) AS small"
    ).createOrReplaceTempView("checked")
    spark.range(1).createOrReplaceTempView("appended")
    expectations = [
        TableExpectation("checked", ["nested.id"], "nested.time"),
        TableExpectation("appended", mode="append"),
        TableExpectation("nowhere", ["id"], "id"),
    ]
    failures_df = quality_report(spark, spark.table, expectations).filter(
        "status <> 'PASSED'"
    )
    assert rows(failures_df, "table_name", "check_name", "status") == [
        ("checked", "cursor_declared", "FAILED"),
        ("checked", "integers_wide", "FAILED"),
        ("nowhere", "readable", "ERROR"),
    ]
