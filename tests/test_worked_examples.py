"""Check job outputs and auxiliary tables against hand-computed results for small synthetic inputs."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from ingestlib import Table
from ingestlib.jobs import analytics, codehost, crm, ingestion, maps, payments
from tests.compare import rows
from tests.landings import FETCHED_AT, geocode, page, place

SECONDS_PER_DAY = 86_400


def on(month_day: str) -> datetime:
    return datetime.fromisoformat(f"2025-{month_day}").replace(tzinfo=timezone.utc)


def make_payment_page(page_id: int, resource: str, *records: dict) -> dict:
    return page(
        page_id,
        resource,
        {"data": [{"created": 0, **record} for record in records]},
        source_name="payments",
    )


def make_event_lines(*events: tuple) -> list[dict]:
    request_fields = {
        "project_id": 1,
        "http_status": 200,
        "from_date": date(2025, 3, 25),
        "to_date": date(2025, 3, 31),
    }
    payloads = (
        {
            "event": name,
            "properties": {
                "$insert_id": f"e{index}",
                "distinct_id": user,
                "time": time,
            },
        }
        for index, (user, name, time) in enumerate(events)
    )
    return [
        {**request_fields, "line_id": index, "line": json.dumps(event)}
        for index, event in enumerate(payloads)
    ]


def make_contact(row_id: int, month_day: str, properties: dict, **overrides) -> dict:
    record = {
        "object_type": "contacts",
        "record_id": f"c{row_id}",
        "updated_at": f"2025-{month_day}T00:00:00Z",
    }
    return {
        "row_id": row_id,
        "fetched_at": on(month_day),
        "properties": json.dumps(properties),
        **record,
        **overrides,
    }


def test_funnel_uses_latest_start_and_requires_increasing_timestamps(spark, landing):
    view, cart, checkout, purchase = analytics.funnel.PURCHASE_STEPS
    restart_events = [
        (view, 0),
        (view, 20 * SECONDS_PER_DAY),
        (cart, 21 * SECONDS_PER_DAY),
        (view, 22 * SECONDS_PER_DAY),
        (checkout, 40 * SECONDS_PER_DAY),
    ]
    events_by_user = {
        "just in time": [*restart_events, (purchase, 50 * SECONDS_PER_DAY)],
        "a second late": [*restart_events, (purchase, 50 * SECONDS_PER_DAY + 1)],
        "same second": [(view, 5), (cart, 5), (checkout, 6)],
        "never viewed": [(cart, 1), ("Search", 2)],
        "": [(view, 1)],
    }
    landing.add(
        "usage_lines",
        make_event_lines(
            *(
                (user, *event)
                for user in events_by_user
                for event in events_by_user[user]
            )
        ),
    )
    actual = rows(
        analytics.usage_funnel(spark, landing.path),
        "step_no",
        "user_count",
        "conversion",
    )
    assert actual == [(1, 3, 1.0), (2, 2, 2 / 3), (3, 2, 2 / 3), (4, 1, 1 / 3)]


def test_review_times_exclude_self_reviews_and_post_merge_approvals(spark, landing):
    def make_timestamp(second: int) -> str:
        return f"2025-01-31T23:59:{second:02d}Z"

    def make_review_page(
        review_id: int, pull_number: int, login: str, second: int
    ) -> dict:
        payload = {
            "id": review_id,
            "state": "APPROVED",
            "user": {"login": login},
            "submitted_at": make_timestamp(second),
        }
        return page(review_id, "reviews", [payload], parent_number=pull_number)

    pull_fields = {
        "created_at": make_timestamp(10),
        "updated_at": make_timestamp(50),
        "user": {"login": "author"},
    }
    pulls = [
        {"id": n, "number": n, "merged_at": make_timestamp(second), **pull_fields}
        for n, second in [(1, 20), (2, 25), (3, 5)]
    ]
    reviews = [
        make_review_page(1, 1, "author", 11),
        make_review_page(2, 1, "other", 30),
        make_review_page(3, 2, "other", 25),
        make_review_page(4, 3, "x", 9),
    ]
    landing.add("api_pages", [page(9, "pulls", pulls), *reviews])
    actual = rows(codehost.pull_request_review_times(spark, landing.path))
    assert actual == [("octo/cat", date(2025, 1, 1), 3, 2, 2, 1, 17.5, 12.5)]


def test_redelivered_event_retracts_its_previous_state(spark, landing, warehouse):
    def make_event(event_id: str, payload) -> dict:
        return {
            "id": event_id,
            "created": int(FETCHED_AT.timestamp()),
            "data": {"object": payload},
        }

    changed_plan, unlisted_plan = (
        {"id": plan_id, "object": "plan", "deleted": True} for plan_id in "ab"
    )
    events = make_payment_page(
        2, "events", make_event("e1", changed_plan), make_event("e2", unlisted_plan)
    )
    landing.add("catalogue_pages", [make_payment_page(1, "plans", {"id": "a"}), events])
    actual = rows(
        payments.payments_event_catch_up(spark, landing.path, warehouse),
        "id",
        "event_id",
        "outcome",
    )
    assert actual == [("a", "e1", "changed"), ("b", "e2", "unlisted")]
    assert (
        json.loads(
            warehouse.table("payment_states")
            .read()
            .filter("id = 'a'")
            .first()
            .object_json
        )
        == changed_plan
    )

    landing.add(
        "catalogue_pages",
        [
            make_payment_page(
                3, "events", make_event("e1", "gone"), make_event("e2", {"id": "b"})
            )
        ],
    )
    actual = rows(
        payments.payments_event_catch_up(spark, landing.path, warehouse),
        "id",
        "event_id",
        "outcome",
    )
    assert actual == [("a", None, "same")]
    assert warehouse.table("payment_states").quarantine.progress["reject_counts"] == {
        "no_state": 2
    }


def test_scheduled_runs_publish_each_change_once(
    spark, landing, warehouse, monkeypatch
):
    def crash(*args) -> None:
        raise ConnectionError("crashed")

    landing.add("ticket_feed")
    versions = [("03-01", 1, False), ("03-28", 2, False), ("03-29", 2, True)]
    changes = [
        make_contact(n, day, {"v": v}, record_id="c", archived=archived)
        for n, (day, v, archived) in enumerate(versions)
    ]
    landing.add("crm_records", changes)
    run_ends = ["2025-03-28", "2025-03-29", None]
    ingestion.scheduled_runs_change_feed(
        spark, landing.path, warehouse, run_ends=run_ends[:1]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "upsert", crash)
        ingestion.scheduled_runs_change_feed(
            spark, landing.path, warehouse, run_ends=run_ends
        )
    assert rows(
        ingestion.scheduled_runs_change_feed(
            spark, landing.path, warehouse, run_ends=run_ends
        )
    ) == [
        (1, "crm", "contacts:c", "insert", []),
        (2, "crm", "contacts:c", "update", ["properties", "updated_at"]),
        (3, "crm", "contacts:c", "delete", []),
    ]
    (row_images,) = rows(
        warehouse.table("change_feed").read().filter("run_no = 2"),
        "old_values",
        "new_values",
    )
    assert [json.loads(image)["properties"] for image in row_images] == [
        '{"v": 1}',
        '{"v": 2}',
    ]


def test_source_report_validates_contracts_and_handles_missing_table(
    spark, landing, warehouse
):
    def make_contract(name: str, landing_table: str, primary_key: str) -> dict:
        name_fields = dict(
            zip(["source_name", "resource"], name.split(".")),
            table_name=name,
            landed_in=landing_table,
        )
        return {
            **name_fields,
            "ingestion_type": "cdc_with_deletes",
            "primary_keys": [primary_key],
            "cursor_field": "updated_at",
        }

    tables = [
        ("crm.contacts", "crm_records", "record_id"),
        ("code.issues", "api_pages", "user.uid"),
    ]
    landing.add(
        "source_tables",
        [make_contract(*table) for table in [*tables, ("x.y", "nowhere", "id")]],
    )
    deletes = [
        make_contact(n, "01-01", {}, archived=True, updated_at="", archived_at=ts)
        for n, ts in [(2, "x"), (3, None)]
    ]
    landing.add("crm_records", [make_contact(1, "01-01", {}), *deletes])
    landing.add(
        "api_pages",
        [
            page(
                1, "issues", [{"user": {"uid": 0}, "updated_at": 1}, {"user": "misfit"}]
            )
        ],
    )
    report_df = ingestion.source_contract_report(spark, landing.path, warehouse)
    assert rows(report_df.filter("table_name <> 'x.y'")) == [
        ("code.issues", "deletes", 0, 0, 0, "PASSED"),
        ("code.issues", "records", 2, 1, 1, "FAILED"),
        ("crm.contacts", "deletes", 2, 0, 1, "FAILED"),
        ("crm.contacts", "records", 1, 0, 0, "PASSED"),
    ]
    assert rows(report_df.filter("table_name = 'x.y'"), "status") == [("ERROR",)] * 2
    stored_df = (
        warehouse.table("source_report")
        .read()
        .filter("table_name = 'code.issues' AND feed = 'records'")
    )
    expected_problems = [
        "no column user.uid",
        "deletes are declared, but there is no feed of them",
    ]
    assert rows(stored_df, "misfit_count", "problems") == [(1, expected_problems)]


def test_scientific_notation_preserves_precision(spark, landing):
    landing.add(
        "crm_properties",
        [{"object_type": "contacts", "property_name": "n", "property_type": "number"}],
    )
    numbers = ["9007199254740993e0", f"2.{'9' * 50}", "-1.5E+1", '"1e2"']
    payloads = [
        f'{{"on": [true, false, 1], "note": "\\" 1e5,", "n": {number}}}'
        for number in numbers
    ]
    landing.add(
        "crm_records",
        [
            make_contact(n, "01-01", {}) | {"properties": text}
            for n, text in enumerate(payloads)
        ],
    )
    assert rows(
        crm.conform_numbers(spark, landing.path),
        "row_id",
        "long_value",
        "decimal_value",
    ) == [
        (0, 2**53 + 1, Decimal(2**53 + 1)),
        (1, 2, Decimal(3)),
        (2, -15, Decimal(-15)),
        (3, None, Decimal(100)),
    ]


def test_net_revenue_and_other_payment_method_details(spark, landing, warehouse):
    debit = {"payment_method_details": {"type": "debit", "debit": {"last4": "0000"}}}
    paid = {"status": "succeeded", "currency": "eur", "metadata": {"channel": "web"}}
    charges = [
        {"id": "a", "amount": 1000, **paid},
        {"id": "b", "amount": "500.9", **paid, **debit},
        {"id": "c"},
    ]
    refund = {"charge": "a", "amount": 300, "status": "succeeded"}
    refunds = [
        {"id": "r1", **refund},
        {"id": "r1", **refund},
        {"id": "r2", **refund, "status": "failed"},
    ]
    landing.add(
        "api_pages",
        [
            make_payment_page(1, "charges", *charges),
            make_payment_page(2, "refunds", *refunds),
        ],
    )
    revenue = rows(payments.payments_net_revenue(spark, landing.path))
    assert revenue == [("octo/cat", "eur", "web", date(1970, 1, 1), 2, 1500, 300, 1200)]
    payments.charges_sync(spark, landing.path, warehouse)
    stored_rows = rows(warehouse.table("charges").read(), "id", "other_method_details")
    assert stored_rows == [("a", None), ("b", '{"last4":"0000"}'), ("c", None)]


def test_incremental_read_returns_writes_unless_older_than_cursor(spark, landing):
    writes = [
        {
            "write_id": n,
            "written_at": on("02-10"),
            "email": f"{n}@example.org",
            "phone": "1",
        }
        for n in (1, 2)
    ]
    landing.add("contact_writes", writes)
    properties = [
        {"email": f"{n}@example.org", "phone": "1", "mobile": str(n)} for n in (1, 2)
    ]
    backdated = make_contact(3, "02-01", properties[1], fetched_at=on("02-12"))
    landing.add(
        "crm_records",
        [
            make_contact(1, "02-05", {}),
            make_contact(2, "02-11", properties[0]),
            backdated,
        ],
    )
    actual = rows(
        crm.increment_after_write(spark, landing.path),
        "write_id",
        "is_returned",
        "unix_seconds(cursor_at)",
    )
    assert actual == [
        (1, True, on("02-05").timestamp()),
        (2, False, on("02-05").timestamp()),
    ]
    assert crm.reconcile_contact_writes(spark, landing.path).isEmpty()
    column_mapping = {"email": "properties.email", "phone": "properties.mobile"}
    unmatched_df = crm.reconcile_contact_writes(
        spark, landing.path, columns=column_mapping
    )
    assert rows(unmatched_df, "write_id", "reason") == [(2, "differs")]


def test_typed_crm_tables_include_associations_and_catalogued_properties(
    spark, landing, warehouse
):
    property_types = {"age": "Number", "vip": "bool"}
    definitions = [
        {
            "object_type": "contacts",
            "property_name": name,
            "property_type": property_types[name],
        }
        for name in property_types
    ]
    landing.add("crm_properties", definitions)
    associations = '{"companies": {"results": [{"id": 7}]}}'
    landing.add(
        "crm_records",
        [
            make_contact(
                1,
                "01-01",
                {"age": "41.5", "vip": "no", "other": 1},
                associations=associations,
            )
        ],
    )
    crm.crm_discovered_schema_sync(spark, landing.path, warehouse)
    stored_df = warehouse.table("crm_objects", "contacts").read()
    assert rows(stored_df, "id", "companies", "properties") == [
        ("c1", ["7"], (41, False))
    ]
    assert {
        ("created_at", "string"),
        ("updated_at", "timestamp"),
        ("archived", "boolean"),
    } < set(stored_df.dtypes)


def test_counts_duplicate_place_keys_and_snapshot_changes(spark, landing, warehouse):
    first_snapshot = [
        place(1, 0, 0),
        place(2, 0, 0),
        place(3, 0, 0),
        place(4, 1, 1, place_id="p1"),
    ]
    second_snapshot = [
        place(5, 1, 1, place_id="p1"),
        place(6, 2, 2, place_id="p2"),
        place(7, 0, 0),
    ]
    landing.add(
        "place_snapshots",
        [*first_snapshot, *(row | {"sync_no": 2} for row in second_snapshot)],
    )
    maps.places_snapshot_sync(spark, landing.path, warehouse)
    maps.places_snapshot_diff(spark, landing.path, warehouse)
    assert rows(warehouse.table("places_repeated_keys").read()) == [(1, "p1", 2)]
    expected_counts = [
        (1, "insert", 3),
        *((2, change, 1) for change in ("delete", "insert", "same", "update")),
    ]
    assert rows(warehouse.table("place_change_counts").read()) == expected_counts


def test_quarantines_invalid_searches_and_reports_missing_geocodes(
    spark, landing, warehouse
):
    searches = [
        {"location_address": "Nowhere", "radius": 5},
        {"location_address": "Nowhere", "latitude": 1, "radius": 5},
        {"latitude": 1, "longitude": 1},
        {"text_query": "tea", "radius": 5},
        {"radius": 5},
    ]
    landing.add(
        "place_searches",
        [{"search_id": index, **search} for index, search in enumerate(searches)],
    )
    landing.add("place_snapshots")
    landing.add("geocode_responses")
    for job in (
        maps.places_nearby_search,
        maps.places_text_search,
        maps.places_matrix_fan_out,
    ):
        assert job(spark, landing.path, warehouse).isEmpty()
    expected_rejects = list(
        enumerate(
            [
                "address_and_coordinates",
                "no_radius",
                "text_and_nearby_options",
                "no_location",
            ],
            1,
        )
    )
    assert (
        rows(
            warehouse.table("nearby_results").quarantine.read(),
            "search_id",
            "reject_reason",
        )
        == expected_rejects
    )
    assert (
        rows(
            warehouse.table("text_results").quarantine.read(),
            "search_id",
            "reject_reason",
        )
        == expected_rejects[2:3]
    )
    assert rows(
        warehouse.table("unlocated_searches").read(), "search_id", "outcome"
    ) == [(0, "not_asked")]


def test_scores_sites_by_nearby_places_and_competitors(spark, landing):
    nearby_places = [
        place(1, 0.001, 0, primary_type="cafe"),
        place(2, 0, 0.001, rating=5),
        place(3, 0, 0, rating=2),
    ]
    landing.add(
        "place_snapshots",
        [*nearby_places, place(4, 0.01, 0, rating=5), place(5, 10, 10, rating=1.75)],
    )
    landing.add("geocode_responses", [geocode(1, "Busy"), geocode(2, "Quiet", 10, 10)])
    landing.add("route_responses")
    columns = (
        "site_rank",
        "geocode_id",
        "nearby_places",
        "rival_count",
        "attraction",
        "rivalry",
        "site_score",
    )
    expected = [(1, "g1", 2, 1, 2.0, 1.0, 1.0), (2, "g2", 1, 0, 0.5, 0.0, 0.5)]
    assert rows(maps.site_selection(spark, landing.path), *columns) == expected


def test_scores_places_by_weighted_rating_and_distance(spark, landing):
    attributes = {
        "rating": 4.5,
        "user_rating_count": 30,
        "takeout": True,
        "delivery": True,
    }
    landing.add(
        "place_snapshots",
        [place(1, 0, 0, **attributes), place(2, 0, 1, rating=5, user_rating_count=5)],
    )
    scored_df = maps.places_intelligence(
        spark, landing.path, landmark=maps.gold.Landmark("Origin", 0.0, 0.0)
    )
    columns = (
        "place_id",
        "weighted_rating",
        "rating_confidence",
        "distance_km",
        "service_score",
        "overall_score",
    )
    assert rows(scored_df, *columns) == [
        ("p1", 4.25, "medium", 0.0, 2, 42.5),
        ("p2", 4.0, "low", 111.19, 0, 3.3),
    ]


def test_stores_valid_lines_and_chunk_status(spark, landing, warehouse):
    valid, truncated, blank, failed = make_event_lines(*[("u", "Search", 1)] * 4)
    rate_limited_chunk = {
        "from_date": date(2025, 3, 18),
        "to_date": date(2025, 3, 24),
        "http_status": 429,
    }
    landing.add(
        "usage_lines",
        [
            valid,
            truncated | {"line": "{"},
            blank | {"line": " "},
            failed | rate_limited_chunk,
        ],
    )
    analytics.usage_line_rejects(spark, landing.path, warehouse)
    analytics.usage_resume_points(spark, landing.path, warehouse)
    assert rows(warehouse.table("usage_good_lines").read(), "line") == [
        (valid["line"],)
    ]
    chunks = rows(
        warehouse.table("usage_chunk_status").read(),
        "day(from_date)",
        "succeeded",
        "failed_calls",
    )
    assert chunks == [(18, False, 1), (25, True, 0)]


def test_reports_conformance_rate_and_sample_rows(
    spark, small_tables, landing, warehouse
):
    landing.add(
        "api_pages",
        [page(1, "issues", [*[{"id": 1, "number": 1}] * 3, {"id": "x"}, 7])],
    )
    codehost.conform_quarantine(spark, landing.path, warehouse)
    assert rows(warehouse.table("issue_conformance").read()) == [(4, 0.75)]
    ingestion.connector_quality_report(spark, small_tables, warehouse)
    report_df = warehouse.table("quality_report").read()
    samples = (
        report_df.filter("table_name = 'cohort_members' AND check_name = 'readable'")
        .first()
        .sample_rows
    )
    assert len(samples) == 3 and all(
        "cohort_id" in json.loads(sample) for sample in samples
    )
