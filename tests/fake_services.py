"""A fake code hosting API that uses a dummy token and needs no network access."""

from __future__ import annotations

import json

from ingestlib.sources.web_service import Listing, Request, Response, page_number

TOKEN = "made-up-token"
PAGE_COUNTS = {"octo/long": 120, "octo/short": 2}


def code_host(listing: Listing, request: Request) -> Response:
    """Return one issue per page. The first request for page 2 of each listing is rate limited."""
    page_no = page_number(request) or 1
    if dict(listing["headers"])["Authorization"] != f"Bearer {TOKEN}":
        return Response(401, None)
    if page_no == 2 and not listing.get("was_limited"):
        listing["was_limited"] = True
        return Response(429, None, retry_after="0")
    page_count = PAGE_COUNTS[listing["account"]]
    issue = {
        "id": 1000 * page_count + page_no,
        "number": page_no,
        "updated_at": "2025-01-01T12:00:00Z",
    }
    link_header = (
        f'<{request.setting(page=page_no + 1).url}>; rel="next"'
        if page_no < page_count
        else None
    )
    return Response(200, json.dumps([issue]), link_header)


def code_host_with_outage(listing: Listing, request: Request) -> Response:
    """Like ``code_host``, but page 70 always returns HTTP 503."""
    return (
        Response(503, None)
        if page_number(request) == 70
        else code_host(listing, request)
    )
