"""Ingesting from the replayed services reproduces the recorded API responses."""

from __future__ import annotations

from collections import Counter
from operator import itemgetter

import pytest


from ingestlib.sources.pull import LISTING_KEY
from tests.landings import damaged, read_landed_rows
from tests.recorded_services import replay_recording

get_listing_key = itemgetter(*LISTING_KEY)
get_response_fields = itemgetter(
    *LISTING_KEY, "page_no", "request_url", "http_status", "link_header", "body"
)


@pytest.mark.parametrize(("share", "least_found"), [(0, 0.95), (0.1, 0.7)])
def test_round_trip(spark, small_tables, landing, tmp_path, share, least_found):
    recorded = read_landed_rows(small_tables, "api_pages")
    recorded = (
        damaged("api_pages", recorded, seed=1, share=share) if share else recorded
    )
    landing.add("api_pages", recorded)
    report = replay_recording(spark, landing.path, str(tmp_path / "pulled")).collect()
    pulled = read_landed_rows(str(tmp_path / "pulled"), "api_pages")

    assert {get_listing_key(row) for row in report} == set(
        map(get_listing_key, recorded)
    )
    assert sum(row.page_count + row.failed_calls for row in report) == len(
        {row["page_id"] for row in pulled}
    )
    response_counts = Counter(
        get_response_fields(row) for row in pulled if row["http_status"] != 404
    )
    assert response_counts <= Counter(map(get_response_fields, recorded))
    # Pagination stops at a page with no readable response, so later pages are unreachable.
    assert len(response_counts) >= least_found * len(
        set(map(get_response_fields, recorded))
    )
