"""Tests for API pagination, rate limiting, retries and resuming. Hosts and credentials are fake; nothing is sent."""

from __future__ import annotations

import base64
import io
import json
import urllib.error
from email.message import Message

import pytest
from pyspark.sql.functions import lit

from ingestlib.jobs.codehost import issues_sync
from ingestlib.jobs.ingestion import listings, live, next_cursors
from ingestlib.jobs.ingestion.catalogue import PAGED_TABLES
from ingestlib.sources import web_service
from ingestlib.sources.web_service import Request, Response, ServiceConfig
from ingestlib.workspace import create_small_df
from tests import fake_services
from tests.compare import rows
from tests.landings import page

URL = "https://service.example/items?page=0"
LISTING = {
    "account": "a",
    "next_url": URL,
    "next_body": None,
    "next_page_no": 1,
    "headers": [("X-Key", "made-up")],
}


@pytest.mark.parametrize(
    ("source_name", "more", "following", "last"),
    [
        (
            "payments",
            {"data": [{"id": "a"}, {"id": "b"}], "has_more": True},
            "page=0&starting_after=b",
            {"has_more": False},
        ),
        (
            "desk",
            {"next_page": "https://other.example/items?t=5"},
            "t=5",
            {"next_page": "/x", "end_of_stream": True},
        ),
        (
            "crm",
            {"paging": {"next": {"after": "9"}}},
            "page=0&after=9",
            {"results": []},
        ),
        (
            "people",
            {"results": [1], "page_size": 1, "session_id": "s"},
            "page=1&session_id=s",
            {"results": [], "page_size": 1},
        ),
    ],
)
def test_pagination_builds_next_request_on_same_host(
    source_name, more, following, last
):
    get_next_request = live.SERVICES[source_name].paging
    assert get_next_request(Request(URL), Response(200, json.dumps(more))) == Request(
        f"https://service.example/items?{following}"
    )
    assert get_next_request(Request(URL), Response(200, json.dumps(last))) is None


def test_page_token_is_added_to_post_body():
    next_request = live.SERVICES["maps"].paging(
        Request(URL, '{"textQuery": "tea"}'), Response(200, '{"nextPageToken": "t"}')
    )
    assert next_request == Request(URL, '{"textQuery": "tea", "pageToken": "t"}')


def test_requests_are_rate_limited_and_transient_failures_are_retried(monkeypatch):
    delays = []
    monkeypatch.setattr(web_service.time, "sleep", delays.append)
    monkeypatch.setattr(web_service.time, "monotonic", lambda: sum(delays))
    paginated_response = Response(
        200, "[]", '</items?page=2>; rel="next", </items?page=9>; rel="last"'
    )
    responses = iter(
        [
            Response(429, None, retry_after="30"),
            Response(502, None),
            Response(200, "[{"),
            paginated_response,
            Response(404, None),
        ]
    )
    service = ServiceConfig(
        web_service.by_link_header,
        requests_per_second=8,
        connections=4,
        send=lambda *_: next(responses),
    )
    calls = [
        (call.page_no, call.is_readable)
        for call in web_service.walk(service, LISTING, 10, {})
    ]
    assert calls == [(1, False), (1, False), (1, False), (1, True), (2, False)]
    assert delays == [0, 30, 2, 4, 0.5]


def test_pagination_stops_on_cyclic_links():
    def send(listing, request):
        return Response(
            200,
            "[]",
            f'</items?page={1 - web_service.page_number(request)}>; rel="next"',
        )

    calls = web_service.walk(
        ServiceConfig(web_service.by_link_header, 1e6, send=send), LISTING, 10, {}
    )
    assert [call.following is None for call in calls] == [False, True]


def test_incremental_listings_resume_from_cursors(spark, landing):
    ticket_page = page(
        1,
        "tickets",
        {"tickets": [{"updated_at": "1970-01-01T00:01:00Z"}]},
        source_name="desk",
    )
    landing.add(
        "api_pages",
        [
            ticket_page,
            page(2, "brands", {"brands": [{}]}, source_name="desk", page_no=4),
        ],
    )
    cursors_df = next_cursors(spark, landing.path, kinds=listings.CURSOR_KINDS)
    accounts_df = spark.sql(
        "SELECT 'desk' AS source_name, 'octo/cat' AS account, '' AS base_url"
    )
    listings_df = listings.build_table_listings(accounts_df, cursors_df).filter(
        "resource IN ('tickets', 'brands', 'groups')"
    )
    assert rows(listings_df, "next_url", "next_page_no") == [
        ("/brands.json?per_page=100&page=4", 4),
        ("/groups.json?per_page=100&page=1", 1),
        ("/incremental/tickets.json?per_page=100&start_time=60", 1),
    ]


def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch):
    headers, sent_requests = Message(), []
    headers["Retry-After"] = "3"
    errors = iter(
        [
            urllib.error.HTTPError(URL, 429, "", headers, io.BytesIO(b"slow")),
            TimeoutError(),
        ]
    )

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        raise next(errors)

    listing_with_api_key = {**LISTING, "parameters": [("key", "made-up")]}
    monkeypatch.setattr(web_service.urllib.request, "urlopen", fake_urlopen)
    assert web_service.send_over_http(LISTING, Request(URL)) == Response(
        429, "slow", None, "3"
    )
    assert (
        web_service.send_over_http(listing_with_api_key, Request(URL, "")).status
        == web_service.NO_RESPONSE
    )
    assert sent_requests[1].full_url == f"{URL}&key=made-up"
    assert [
        (request.get_method(), request.unredirected_hdrs) for request in sent_requests
    ] == [(method, {"X-key": "made-up"}) for method in ("GET", "POST")]


def test_basic_auth_header_has_no_line_breaks(spark):
    [(headers,)] = (
        spark.range(1)
        .select(live.basic_auth_headers(lit("made-up" * 20), lit("")))
        .collect()
    )
    assert headers == {
        "Authorization": "Basic " + base64.b64encode(b"made-up" * 20 + b":").decode()
    }


def test_pull_resumes_after_outage_and_feeds_downstream_sync(spark, landing):
    tokens = [
        ("octo/long", fake_services.TOKEN),
        ("octo/short", fake_services.TOKEN),
        ("octo/locked", "wrong"),
    ]
    accounts_df = create_small_df(spark, tokens, "account string, token string").select(
        "account",
        lit("code").alias("source_name"),
        lit("https://code.example").alias("base_url"),
        live.bearer_auth_headers("token"),
    )
    issue_tables = [table for table in PAGED_TABLES if table.name == "code.issues"]
    listings_df = listings.build_table_listings(accounts_df, tables=issue_tables)

    def run_pull(send) -> list[tuple]:
        service = live.SERVICES["code"]._replace(
            send=send, requests_per_second=1e6, first_wait_seconds=0
        )
        report_df = live.pull_listings(
            listings_df, accounts_df, landing.path, 1, {"code": service}
        )
        return rows(report_df, "account", "page_count", "failed_calls", "is_complete")

    expected_short_row = ("octo/short", 2, 1, True)
    assert run_pull(fake_services.code_host_with_outage) == [
        ("octo/locked", 0, 1, False),
        ("octo/long", 69, 6, False),
        expected_short_row,
    ]
    assert run_pull(fake_services.code_host) == [
        ("octo/locked", 0, 2, False),
        ("octo/long", 120, 6, True),
        expected_short_row,
    ]

    landed_pages = (
        spark.read.parquet(f"{landing.path}/api_pages.parquet")
        .orderBy("page_id")
        .collect()
    )
    assert len({row.page_id for row in landed_pages}) == len(
        landed_pages
    ) and fake_services.TOKEN not in str(landed_pages)
    assert [
        row.page_no
        for row in landed_pages
        if row.account == "octo/long" and row.is_readable
    ] == list(range(1, 121))
    assert issues_sync(spark, landing.path).count() == 122
    next_listings_df = listings.build_table_listings(
        accounts_df, next_cursors(spark, landing.path), issue_tables
    )
    assert rows(
        next_listings_df, "account", "url_decode(parse_url(next_url, 'QUERY', 'since'))"
    ) == [
        ("octo/locked", None),
        ("octo/long", "2025-01-01T11:55:00Z"),
        ("octo/short", "2025-01-01T11:55:00Z"),
    ]
