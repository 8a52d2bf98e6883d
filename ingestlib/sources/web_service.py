"""Per-task HTTP client for web services, with rate limiting, retries and pagination.

This module is serialized with the query and runs on the executors, so it imports nothing else from
the library.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.parse import parse_qsl, urlencode, urlsplit

NO_RESPONSE = 0
TIMEOUT_SECONDS = 60
MAX_WAIT_SECONDS = 900


class Request(NamedTuple):
    """A GET request to ``url``, or a POST request if there is a JSON ``body``."""

    url: str
    body: str | None = None

    def setting(self, **parameters: Any) -> Request:
        """Return a copy with the given parameters set in the body if there is one, otherwise in the URL."""
        if self.body:
            return self._replace(body=json.dumps(json.loads(self.body) | parameters))
        parts = urlsplit(self.url)
        other_params = [
            (name, value)
            for name, value in parse_qsl(parts.query, True)
            if name not in parameters
        ]
        return self._replace(
            url=parts._replace(
                query=urlencode([*other_params, *parameters.items()])
            ).geturl()
        )

    def following(self, link: str) -> Request:
        """Build the request for a response link, keeping the current host so credentials cannot leak to another."""
        target = urlsplit(link)
        return self._replace(
            url=urlsplit(self.url)
            ._replace(path=target.path, query=target.query)
            .geturl()
        )


class Response(NamedTuple):
    """An HTTP response. The status is ``NO_RESPONSE`` if the connection failed."""

    status: int
    body: str | None
    link_header: str | None = None
    retry_after: str | None = None


Listing = Mapping[str, Any]
Transport = Callable[[Listing, Request], Response]
Paginator = Callable[[Request, Response], Request | None]


def send_over_http(listing: Listing, request: Request) -> Response:
    """Send a request with the listing's secret ``headers`` and URL ``parameters``; neither is forwarded on redirect."""
    secrets = dict(listing.get("parameters") or ())
    url = Request(request.url).setting(**secrets).url if secrets else request.url
    payload = None if request.body is None else request.body.encode()
    http_request = urllib.request.Request(
        url, payload, dict.fromkeys(("Accept", "Content-Type"), "application/json")
    )
    for name, value in dict(listing.get("headers") or ()).items():
        http_request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(errors="replace")
            return Response(
                response.status,
                body,
                response.headers["Link"],
                response.headers["Retry-After"],
            )
    except (OSError, HTTPException) as error:
        return Response(NO_RESPONSE, type(error).__name__)


class ServiceConfig(NamedTuple):
    """A service's pagination, retry policy and per-account rate limit, which all ``connections`` share."""

    paging: Paginator
    requests_per_second: float
    connections: int = 4
    attempts: int = 5
    first_wait_seconds: float = 1.0
    send: Transport = send_over_http


class PageAttempt(NamedTuple):
    """One attempt to fetch a page. ``following`` is the next request, or the same request if the attempt failed."""

    page_no: int
    request: Request
    response: Response
    is_readable: bool
    following: Request | None


def walk(
    service: ServiceConfig, listing: Listing, pages: int, next_slots: dict[str, float]
) -> Iterator[PageAttempt]:
    """Fetch up to ``pages`` pages, starting at the listing's next request, and yield every attempt.

    Pagination stops at a page that fails permanently or links back to a visited page. ``next_slots``
    maps each account to the earliest time this connection may send its next request.
    """
    request = Request(listing["next_url"], listing["next_body"])
    account = listing["account"]
    visited = set()
    for page_no in range(listing["next_page_no"], listing["next_page_no"] + pages):
        visited.add(request)
        for attempt in range(service.attempts):
            time.sleep(max(next_slots.get(account, 0) - time.monotonic(), 0))
            next_slots[account] = (
                time.monotonic() + service.connections / service.requests_per_second
            )
            result = _fetch_page(service, listing, page_no, request)
            if result.is_readable and result.following in visited:
                result = result._replace(following=None)
            yield result
            if result.is_readable or not _is_retryable(result.response):
                break
            retry_after = result.response.retry_after or ""
            backoff_seconds = (
                int(retry_after)
                if retry_after.isdecimal()
                else service.first_wait_seconds * 2**attempt
            )
            next_slots[account] = max(
                next_slots[account],
                time.monotonic() + min(backoff_seconds, MAX_WAIT_SECONDS),
            )
        if not result.is_readable or result.following is None:
            return
        request = result.following


def in_one_answer(request: Request, response: Response) -> None:
    """Return no next request, for endpoints without pagination."""


def by_link_header(request: Request, response: Response) -> Request | None:
    """Paginate by following the ``rel="next"`` URL in the Link header."""
    json.loads(response.body)
    links = (part.partition(">") for part in (response.link_header or "").split("<"))
    return next(
        (
            request.following(url)
            for url, _, relation in links
            if 'rel="next"' in relation
        ),
        None,
    )


def by_next_page(request: Request, response: Response) -> Request | None:
    """Paginate by following the ``next_page`` URL in the body until ``end_of_stream`` is set."""
    body = json.loads(response.body)
    return (
        request.following(body["next_page"])
        if body["next_page"] and not body.get("end_of_stream")
        else None
    )


def by_last_id(request: Request, response: Response) -> Request | None:
    """Paginate using the last record's ID as the cursor while ``has_more`` is true."""
    body = json.loads(response.body)
    return (
        request.setting(starting_after=body["data"][-1]["id"])
        if body["has_more"]
        else None
    )


def by_page_number(request: Request, response: Response) -> Request | None:
    """Paginate by zero-based page number, reusing the first response's session, until a page is not full."""
    body = json.loads(response.body)
    if isinstance(body, list) or len(body["results"]) < max(body["page_size"], 1):
        return None
    session_params = (
        {"session_id": body["session_id"]} if body.get("session_id") else {}
    )
    return request.setting(page=page_number(request) + 1, **session_params)


def token_paginator(token_path: str, token_param: str) -> Paginator:
    """Build a paginator that reads a token from the body at the dotted ``token_path`` and sends it as ``token_param``."""

    def get_next_request(request: Request, response: Response) -> Request | None:
        token = json.loads(response.body)
        for key in token_path.split("."):
            token = (token or {}).get(key)
        return request.setting(**{token_param: token}) if token else None

    return get_next_request


def page_number(request: Request) -> int:
    """Return the request's ``page`` query parameter, or 0 if it is absent."""
    return int(dict(parse_qsl(urlsplit(request.url).query)).get("page", 0))


def _fetch_page(
    service: ServiceConfig, listing: Listing, page_no: int, request: Request
) -> PageAttempt:
    response = service.send(listing, request)
    if response.status != 200:
        return PageAttempt(page_no, request, response, False, request)
    try:
        next_request = service.paging(request, response)
    except (ValueError, LookupError, TypeError, AttributeError):
        return PageAttempt(page_no, request, response, False, request)
    return PageAttempt(page_no, request, response, True, next_request)


def _is_retryable(response: Response) -> bool:
    """Return whether a failure is transient: a truncated body, connection error, timeout, rate limit or server error."""
    return (
        response.status in (200, NO_RESPONSE, 408, 429)
        or response.status >= 500
        or bool(response.retry_after)
    )
