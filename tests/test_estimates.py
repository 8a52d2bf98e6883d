"""Test jobs that produce estimates against exact values or held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from ingestlib.jobs import analytics, helpdesk, maps
from ingestlib.jobs.maps.duration_model import read_observed_trips, predict
from ingestlib.operators.search import match_best_overlap, match_rarest_word
from ingestlib.workspace import create_small_df
from tests.compare import connect_duckdb, rows
from tests.landings import FETCHED_AT, damaged, geocode, read_landed_rows


def test_distinct_keys_are_estimated_within_five_percent(spark, medium_tables, landing):
    landing.add(
        "usage_lines",
        damaged("usage_lines", read_landed_rows(medium_tables, "usage_lines"), seed=1),
    )
    exact_counts = connect_duckdb(landing.path).sql(
        """SELECT project_id, count(*), count(DISTINCT p ->> '/$insert_id'),
               count(DISTINCT nullif(p ->> 'distinct_id', ''))
        FROM (SELECT project_id, try_cast(line AS JSON) -> 'properties' AS p FROM usage_lines)
        WHERE json_type(p, '/$insert_id') = 'VARCHAR' AND (p ->> '/$insert_id') <> ''
        GROUP BY ROLLUP (project_id) ORDER BY project_id NULLS FIRST"""
    )
    for actual, expected in zip(
        rows(analytics.usage_key_counts_approx(spark, landing.path)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_lag_quantiles_are_within_rank_error_tolerance(spark, landing):
    rng = random.Random(1)
    lags = sorted(int(rng.expovariate(1e-4)) - 100 for _ in range(30_000))
    timestamps = [
        f"{datetime.fromtimestamp(FETCHED_AT.timestamp() - lag, timezone.utc):%FT%TZ}"
        for lag in lags
    ]
    feed = [
        {"row_id": row_id, "ticket_id": 1, "updated_at": ts}
        for row_id, ts in enumerate([*timestamps, None, "x"])
    ]
    landing.add("ticket_feed", feed + feed[:5000])
    [(_, count, *quantiles, max_lag)] = rows(
        helpdesk.ticket_lag_quantiles_approx(spark, landing.path)
    )
    assert (count, max_lag) == (len(lags), lags[-1])
    for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
        assert lag in lags
        assert (
            bisect_left(lags, lag) - 0.002 * count
            <= probability * count
            <= bisect_right(lags, lag) + 0.002 * count + 1
        )


def test_duration_model_beats_median_baseline_on_holdout_routes(
    spark, medium_tables, warehouse, landing
):
    holdout = maps.route_duration_model(spark, medium_tables, warehouse).collect()
    train_df = read_observed_trips(spark, medium_tables).filter(
        "fetched_at < TIMESTAMP '2025-03-10T00:00:00Z'"
    )
    baseline = dict(
        train_df.groupBy("travel_mode").agg(F.median("actual_seconds")).collect()
    )
    error = median(
        abs(trip.predicted_seconds / trip.actual_seconds - 1) for trip in holdout
    )
    assert error <= min(
        0.15,
        median(
            abs(baseline[trip.travel_mode] / trip.actual_seconds - 1)
            for trip in holdout
        )
        / 2,
    )
    errors_df = (
        warehouse.table("route_duration_errors").read().filter("travel_mode IS NULL")
    )
    assert rows(errors_df, "route_count", "median_error") == [
        (len(holdout), pytest.approx(error, rel=0.05))
    ]

    model_df = warehouse.table("route_duration_model").read()
    cutoff = datetime(2025, 3, 10, tzinfo=timezone.utc)
    landing.add(
        "route_responses",
        [
            row
            for row in read_landed_rows(medium_tables, "route_responses")
            if row["fetched_at"] < cutoff
        ],
    )
    maps.route_duration_model(spark, landing.path, warehouse)
    param_exprs = ("travel_mode", "transform(by_band, effect -> round(effect, 9))")
    assert rows(warehouse.table("route_duration_model").read(), *param_exprs) == rows(
        model_df, *param_exprs
    )

    unseen_trips = [("airship", 1, FETCHED_AT), ("driving", 2**62, FETCHED_AT)]
    trips_df = create_small_df(
        spark,
        unseen_trips,
        "travel_mode string, distance_meters bigint, fetched_at timestamp",
    )
    assert all(
        0 < trip.predicted_seconds < math.inf
        for trip in predict(model_df, trips_df).collect()
    )


def test_duration_model_learns_rush_hour_despite_outliers(spark, landing):
    def compute_duration(metres: int, hour: int) -> int:
        return metres // (5 if hour == 8 else 10)

    def make_response(
        request_id: int, metres: int | None, duration: int | None
    ) -> dict:
        element = {
            "status": "OK",
            "distance": {"value": metres},
            "duration": {"value": duration},
        }
        fetched_at = datetime(
            2025,
            3,
            20 if request_id % 5 == 0 else 1,
            7 + request_id % 3,
            tzinfo=timezone.utc,
        )
        matrix = [{"elements": [element, None]}, None]
        return {
            "request_id": request_id,
            "fetched_at": fetched_at,
            "status": "OK",
            "matrix_rows": matrix,
        }

    distances = random.Random(1).choices(range(1000, 50_000), k=900)
    valid_responses = [
        make_response(index, metres, compute_duration(metres, 7 + index % 3))
        for index, metres in enumerate(distances)
    ]
    outliers = [
        (0, 5),
        (5, 0),
        (None, 5),
        (5, None),
        (-5, 5),
        (20_000, 2**62),
        (20_000, 1),
    ]
    landing.add(
        "route_responses",
        [
            *valid_responses,
            *(
                make_response(1001 + 5 * index, *trip)
                for index, trip in enumerate(outliers)
            ),
        ],
    )
    holdout = maps.route_duration_model(spark, landing.path).collect()
    assert (
        len(holdout) == 180
        and median(
            abs(trip.predicted_seconds / trip.actual_seconds - 1) for trip in holdout
        )
        < 0.05
    )


def test_misspelled_and_incomplete_addresses_are_resolved(
    spark, medium_tables, landing
):
    landing.add(
        "geocode_responses", read_landed_rows(medium_tables, "geocode_responses")
    )
    streets_df = maps.geocoder_flattened(spark, landing.path).filter(
        "array_contains(types, 'street_address')"
    )
    addresses = [
        address
        for (address,) in rows(
            streets_df.filter("latitude + longitude IS NOT NULL"), "formatted_address"
        )
    ]
    rng = random.Random(1)

    def corrupt_address(address: str) -> str:
        """Simulate user input by dropping the country, uppercasing and deleting one random letter."""
        text = address.rpartition(",")[0].upper()
        drop_index = rng.choice(
            [index for index, char in enumerate(text) if char.isalpha()]
        )
        return text[:drop_index] + text[drop_index + 1 :]

    queries = [*map(corrupt_address, addresses), "", "???", "xxxxxxxx"]
    landing.add(
        "place_searches",
        [
            {"search_id": index, "location_address": text}
            for index, text in enumerate(queries)
        ],
    )
    matches = [
        address
        for _, address in rows(
            maps.free_text_geocode(spark, landing.path),
            "search_id",
            "formatted_address",
        )
    ]
    assert matches[len(addresses) :] == [None] * 3
    assert (
        sum(actual == expected for actual, expected in zip(matches, addresses))
        >= 0.95 * len(addresses)
        > 50
    )


def test_address_matching_handles_extra_short_and_long_tokens(spark, landing):
    long_word = "Taumatawhakatangihangakoauauotamateaturipukaka"
    addresses = [
        "12 Maple Street, Springfield, Utopia",
        "12 Oak Street, Springfield, Utopia",
        "7 Harbour Lane, Farport",
    ]
    addresses += [
        "3 Maple Street, Springfield, Utopia",
        f"{long_word} Hill",
        "Lange Straße, Ulm",
        "Hill",
    ]
    queries = {
        "12 Maple Street, Apt 7, Springfield, Utopia": 0,
        "12 Oka Street": 1,
        "STRASSE": 5,
    }
    queries |= {f"{long_word[:-1]} Hill": 4, f"{long_word[1:]} Hill": 4}
    landing.add(
        "geocode_responses",
        [geocode(index, address) for index, address in enumerate(addresses)],
    )
    landing.add(
        "address_queries",
        [
            {"query_id": n, "address": text}
            for n, text in enumerate([*queries, None, " "])
        ],
    )
    actual = dict(
        rows(
            maps.typed_addresses_geocode(spark, landing.path),
            "address",
            "formatted_address",
        )
    )
    assert actual == {None: None, " ": None} | {
        text: addresses[index] for text, index in queries.items()
    }


def test_best_overlap_matches_brute_force_search(spark):
    rng = random.Random(1)
    token_lists = [
        sorted({f"w{int(60 ** rng.random())}" for _ in range(rng.randrange(1, 9))})
        for _ in range(300)
    ]
    documents = list(enumerate(token_lists[:150]))
    queries = {(*terms, "unknown") for terms in token_lists[150:]}
    matches_df = match_best_overlap(
        create_small_df(spark, zip(queries), "terms array<string>"),
        create_small_df(spark, documents, "id bigint, words array<string>"),
        ["id"],
        per_shard=20,
    )
    best = (
        (
            list(terms),
            min((-len({*terms} & {*words}), doc_id) for doc_id, words in documents),
        )
        for terms in queries
    )
    assert rows(matches_df, "terms", "id") == sorted(
        (terms, doc_id) for terms, (neg_overlap, doc_id) in best if neg_overlap
    )


def test_sharding_a_common_word_preserves_all_matches(spark):
    documents_df = spark.range(100).selectExpr(
        "id", "array('common', 'common', concat('w', id % 10)) AS words"
    )
    queries = [(["common"],), (["common", "w3"],), (["common", "unknown"],), ([],)]
    matches_df = match_rarest_word(
        create_small_df(spark, queries, "terms array<string>"),
        documents_df,
        per_shard=7,
    )
    assert rows(matches_df, "size(terms)", "id") == [(1, n) for n in range(100)] + [
        (2, n) for n in range(3, 100, 10)
    ]
