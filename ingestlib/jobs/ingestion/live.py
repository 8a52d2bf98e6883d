"""Pull listings from the live services into the landing zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import base64, concat, create_map, lit, translate

from ingestlib.operators.joins import lookup_join
from ingestlib.sources import web_service
from ingestlib.sources.pull import fetch_wave, pull
from ingestlib.sources.web_service import ServiceConfig

# Pagination strategy and per-account rate limit for each service.
SERVICES = {
    "code": ServiceConfig(web_service.by_link_header, requests_per_second=5000 / 3600),
    "payments": ServiceConfig(web_service.by_last_id, requests_per_second=10),
    "desk": ServiceConfig(web_service.by_next_page, requests_per_second=200 / 60),
    "people": ServiceConfig(web_service.by_page_number, requests_per_second=3),
    "export": ServiceConfig(web_service.in_one_answer, requests_per_second=3),
    "crm": ServiceConfig(
        web_service.token_paginator("paging.next.after", "after"),
        requests_per_second=10,
    ),
    "maps": ServiceConfig(
        web_service.token_paginator("nextPageToken", "pageToken"),
        requests_per_second=50,
    ),
}

_ACCOUNT_KEY = ["source_name", "account"]


def bearer_auth_headers(token: Column | str) -> Column:
    """Build the ``headers`` column for bearer token authentication."""
    return create_map(lit("Authorization"), concat(lit("Bearer "), token)).alias(
        "headers"
    )


def basic_auth_headers(user: Column | str, password: Column | str) -> Column:
    """Build the ``headers`` column for HTTP Basic authentication. The password may be empty."""
    encoded = translate(
        base64(concat(user, lit(":"), password).cast("binary")), "\r\n", ""
    )
    return create_map(lit("Authorization"), concat(lit("Basic "), encoded)).alias(
        "headers"
    )


def pull_listings(
    listings: DataFrame,
    credentials: DataFrame,
    landing: str,
    sync_id: int,
    services: Mapping[str, ServiceConfig] = SERVICES,
) -> DataFrame:
    """Fetch every page of ``listings`` into ``api_pages`` and return a per-listing report.

    ``credentials`` holds a map of ``headers`` or URL ``parameters`` per ``source_name`` and ``account``.
    These are sent with requests but never written to the landing zone. Use a higher ``sync_id`` for
    each new pull, or the same one to resume an interrupted pull.
    """
    auth_columns = [
        name for name in ("headers", "parameters") if name in credentials.columns
    ]
    account_credentials = credentials.select(
        *_ACCOUNT_KEY, *auth_columns
    ).dropDuplicates(_ACCOUNT_KEY)

    def fetch(requests: DataFrame) -> DataFrame:
        return fetch_wave(
            lookup_join(requests, account_credentials, _ACCOUNT_KEY), services
        )

    return pull(
        listings.withColumn("sync_id", lit(sync_id).cast("bigint")), landing, fetch
    )
