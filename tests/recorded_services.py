"""Run live ingestion offline by replaying the landed ``api_pages`` as API responses."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, md5

from ingestlib.jobs.ingestion.live import SERVICES, bearer_auth_headers
from ingestlib.operators.changes import deduplicate_by_key
from ingestlib.operators.joins import lookup_join
from ingestlib.sources.landing import read_table
from ingestlib.sources.pull import LISTING_KEY, PAGES_PER_WAVE, fetch_wave, pull
from ingestlib.sources.web_service import Listing, Request, Response, page_number
from ingestlib.workspace import new_folder


def replay(listing: Listing, request: Request) -> Response:
    """Consume the next recorded response for this URL, including errors. Return 404 when none remain."""
    if not listing["headers"]:
        return Response(401, None)
    for index, response in enumerate(listing["recorded"] or ()):
        if response["request_url"] == request.url:
            del listing["recorded"][index]
            return Response(
                response["http_status"], response["body"], response["link_header"]
            )
    return Response(404, None)


def numbered_while_more(request: Request, response: Response) -> Request | None:
    """Paginate by page number while ``has_more`` is true, matching the recorded payments API."""
    return (
        request.setting(page=page_number(request) + 1)
        if json.loads(response.body)["has_more"]
        else None
    )


def replay_recording(
    spark: SparkSession, recording_path: str, landing_path: str | None = None
) -> DataFrame:
    """Replay every recorded listing from its first request into a new landing zone."""
    services = {
        name: service._replace(
            send=replay,
            requests_per_second=100_000,
            connections=64,
            first_wait_seconds=0,
        )
        for name, service in SERVICES.items()
    }
    services["payments"] = services["payments"]._replace(paging=numbered_while_more)
    pages_df = read_table(spark, recording_path, "api_pages").filter(
        col("source_name").isin(*services)
    )
    listings_df = deduplicate_by_key(
        pages_df, LISTING_KEY, ["page_no", "page_id"], first=True
    ).selectExpr(
        *LISTING_KEY,
        "request_url AS next_url",
        "string(NULL) AS next_body",
        "page_no AS next_page_no",
    )

    def fetch(requests_df: DataFrame) -> DataFrame:
        wave_filter = f"page_no - next_page_no BETWEEN 0 AND {PAGES_PER_WAVE - 1}"
        responses_expr = "sort_array(collect_list(struct(page_id, request_url, http_status, body, link_header))) AS recorded"
        recorded_df = (
            lookup_join(pages_df, requests_df, LISTING_KEY, "inner")
            .filter(wave_filter)
            .groupBy(*LISTING_KEY)
            .agg(expr(responses_expr))
        )
        # Use dummy tokens, since the replay accepts any token.
        return fetch_wave(
            lookup_join(requests_df, recorded_df, LISTING_KEY).select(
                "*", bearer_auth_headers(md5("account"))
            ),
            services,
        )

    return pull(listings_df, landing_path or new_folder(spark, "landing"), fetch)
