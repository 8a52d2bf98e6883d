"""Test request building and conversion of mock responses to landed rows for tables not stored as API pages."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from ingestlib.jobs.ingestion import answers, listings
from ingestlib.sources.landing import read_table
from ingestlib.workspace import create_small_df
from tests.compare import rows
from tests.landings import page, read_landed_rows

# Per table: source, resource, record list key, metadata columns added on landing, and column-to-API-key overrides.
RESPONSE_CASES = {
    "ticket_feed": (
        "desk",
        "tickets",
        "tickets",
        {"row_id"},
        {"ticket_id": "id", "ticket_type": "type"},
    ),
    "ticket_events": (
        "desk",
        "ticket_events",
        "ticket_events",
        {"row_id"},
        {"event_id": "id"},
    ),
    "crm_records": (
        "crm",
        "deals",
        "results",
        {"row_id", "object_type"},
        {"record_id": "id"},
    ),
    "place_snapshots": (
        "maps",
        "places",
        "places",
        {"row_id", "sync_no"},
        {"place_id": "id"},
    ),
    "geocode_responses": ("maps", "geocoder", None, {"request_id", "address"}, {}),
    "route_responses": (
        "maps",
        "distance_matrix",
        None,
        {"request_id", "travel_mode"},
        {"matrix_rows": "rows"},
    ),
}


def with_account(df):
    return df.withColumns({"account": lit("a"), "base_url": lit("https://x.example")})


@pytest.mark.parametrize("table", RESPONSE_CASES)
def test_landed_rows_round_trip_through_api_responses(
    spark, small_tables, landing, table
):
    source_name, resource, list_key, metadata_columns, key_overrides = RESPONSE_CASES[
        table
    ]

    def to_api_key(name: str) -> str:
        key = (
            key_overrides.get(name, name)
            .replace("wheelchair_", "wheelchair_accessible_")
            .replace("maps_", "google_maps_")
        )
        return (
            re.sub("_(.)", lambda match: match[1].upper(), key)
            if resource in ("deals", "places")
            else key
        )

    def to_api_payload(value):
        if isinstance(value, dict):
            return {
                to_api_key(name): to_api_payload(child) for name, child in value.items()
            }
        return list(map(to_api_payload, value)) if isinstance(value, list) else value

    landed_rows = read_landed_rows(small_tables, table)
    records = [
        {
            name: value
            for name, value in row.items()
            if name not in {"fetched_at", *metadata_columns}
        }
        for row in landed_rows
    ]
    bodies = (
        [{list_key: to_api_payload(records)}] if list_key else to_api_payload(records)
    )
    landing.add(
        "api_pages",
        [
            page(n, resource, body, source_name=source_name)
            for n, body in enumerate(bodies)
        ],
    )
    converted_df = answers.ROW_CONVERTERS[table](
        read_table(spark, landing.path, "api_pages")
    )
    assert (
        converted_df.drop("page_id", "position").dtypes
        == read_table(spark, small_tables, table).dtypes[1:]
    )
    assert (
        converted_df.orderBy("page_id", "position")
        .select(*records[0])
        .toArrow()
        .to_pylist()
        == records
    )


def test_landing_responses_is_idempotent(spark, landing, warehouse):
    export_fields = {
        "source_name": "export",
        "request_url": "https://x/?project_id=7&from_date=2025-01-01&to_date=2025-01-07",
    }
    members = {"results": [{"$distinct_id": 5}]}
    pages = [
        page(1, "events", "{}\n[", **export_fields),
        page(2, "events", None, **export_fields, http_status=504),
    ]
    landing.add(
        "api_pages",
        [
            *pages,
            page(3, "cohort_members", members, source_name="people", parent_number=9),
        ],
    )
    for checkpoint_schema in ("kept", "lost"):
        answers.land_answers(spark, landing.path, warehouse.schema(checkpoint_schema))
    lines_df = (
        read_table(spark, landing.path, "usage_lines")
        .orderBy("line_id")
        .drop("line_id", "fetched_at", "from_date")
    )
    assert lines_df.collect() == [
        (7, date(2025, 1, 7), *response)
        for response in [(200, "{}"), (200, "["), (504, None)]
    ]
    assert rows(
        read_table(spark, landing.path, "cohort_members"), "cohort_id", "distinct_id"
    ) == [(9, "5")]


def test_exports_are_split_into_date_ranges_up_to_today(spark):
    projects_df = with_account(
        create_small_df(spark, [(7, None)], "project_id bigint, resume_date date")
    )
    assert rows(
        listings.build_export_listings(projects_df, "2025-03-31"), "next_url"
    ) == [
        (
            f"https://x.example/export?project_id=7&from_date=2025-03-{start_day}&to_date=2025-03-{end_day}",
        )
        for start_day, end_day in [(21, 27), (28, 31)]
    ]


def test_archived_objects_are_requested_only_for_types_with_deletes(spark):
    accounts_df = with_account(spark.sql("SELECT 'crm' AS source_name"))
    listings_df = listings.build_crm_listings(
        accounts_df, {"contacts": ["email", "phone"], "devices": ["serial"]}
    )
    assert rows(listings_df, "substring_index(next_url, '/', -1)") == [
        (
            "contacts?limit=100&archived=false&properties=email%2Cphone&associations=companies",
        ),
        (
            "contacts?limit=100&archived=true&properties=email%2Cphone&associations=companies",
        ),
        ("devices?limit=100&archived=false&properties=serial",),
    ]


def test_builds_maps_api_requests(spark, landing):
    nearby_search = {
        "latitude": 1.0,
        "longitude": 2.0,
        "radius": 3.0,
        "included_types": "cafe, bar,",
    }
    landing.add(
        "place_searches",
        [{"search_id": 1, "text_query": "tea"}, {"search_id": 2, **nearby_search}],
    )
    searches_df = listings.build_place_listings(
        with_account(read_table(spark, landing.path, "place_searches"))
    )
    circle = {"circle": {"center": {"latitude": 1.0, "longitude": 2.0}, "radius": 3.0}}
    assert [
        json.loads(body) for _, body in rows(searches_df, "parent_number", "next_body")
    ] == [
        {"textQuery": "tea"},
        {
            "locationRestriction": circle,
            "includedTypes": ["cafe", "bar"],
            "excludedTypes": [],
        },
    ]
    query_exprs = (
        "'A & B' AS address",
        "array('a', 'b') AS origins",
        "array('c') AS destinations",
        "NULL AS travel_mode",
    )
    duplicates_df = with_account(spark.range(2).selectExpr(*query_exprs))
    assert rows(
        listings.build_geocode_listings(duplicates_df).union(
            listings.build_route_listings(duplicates_df)
        ),
        "next_url",
    ) == [
        ("https://x.example/distancematrix/json?origins=a%7Cb&destinations=c",),
        ("https://x.example/geocode/json?address=A+%26+B",),
    ]
