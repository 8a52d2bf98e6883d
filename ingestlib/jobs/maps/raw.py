"""Read nested place, geocode and route records from the raw API responses in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestlib.operators.changes import ChangeRule, latest
from ingestlib.operators.rejects import REJECT_REASON, accepted, flag_rejects
from ingestlib.operators.reshape import explode_outer_with_position, explode_matrix
from ingestlib.operators.snapshots import SnapshotRule, last_snapshot
from ingestlib.sources.landing import read_table

PLACE_SNAPSHOTS = SnapshotRule(
    ["place_id"], "sync_no", tie_breakers=["row_id"], ignored=["fetched_at"]
)
GEOCODE_CHANGES = ChangeRule(["place_id"], "request_id", ["precedence"])
ROUTE_KEY = ("request_id", "origin_index", "destination_index")

PLACE_LOCATION = ("location.latitude", "location.longitude")
GEOCODE_LOCATION = (
    "geometry.location.lat AS latitude",
    "geometry.location.lng AS longitude",
)


def current_places(spark: SparkSession, landing: str, *columns: str) -> DataFrame:
    """Return the deduplicated places from the latest snapshot.

    If SQL expressions are passed as ``columns``, select only ``place_id`` and those expressions.
    """
    places_df = last_snapshot(
        read_table(spark, landing, "place_snapshots"), PLACE_SNAPSHOTS
    )
    return places_df.selectExpr("place_id", *columns) if columns else places_df


def geocode_changes(responses: DataFrame) -> DataFrame:
    """Explode geocoder responses into one row per result.

    The first result in a response has the highest ``precedence``. Failed responses and results without
    a ``place_id`` are flagged as rejects. A response with no results is not treated as a failure.
    """
    projected_df = responses.selectExpr(
        "request_id", "address", "status", "if(status = 'OK', results, NULL) AS results"
    )
    results_df = (
        explode_outer_with_position(projected_df, "results", "result")
        .filter("position IS NOT NULL OR status NOT IN ('OK', 'ZERO_RESULTS')")
        .selectExpr(
            "request_id",
            "address AS asked_address",
            "status",
            "-position AS precedence",
            "result.*",
        )
    )
    return flag_rejects(
        results_df,
        {"failed_response": "status <> 'OK'", "missing_key": "place_id IS NULL"},
    )


def geocodes(spark: SparkSession, landing: str, *columns: str) -> DataFrame:
    """Return the latest geocode result for each place.

    If SQL expressions are passed as ``columns``, select only ``place_id`` and those expressions.
    """
    latest_df = latest(
        accepted(geocode_changes(read_table(spark, landing, "geocode_responses"))),
        GEOCODE_CHANGES,
    )
    return latest_df.selectExpr("place_id", *columns) if columns else latest_df


def route_elements(responses: DataFrame) -> DataFrame:
    """Explode distance matrices into one row per origin-destination pair, plus a reject row per failed response."""
    request_cols = ["request_id", "fetched_at", "travel_mode"]
    successful_df = responses.filter("status = 'OK'")
    elements_df = explode_matrix(
        successful_df,
        "matrix_rows",
        "elements",
        "origin_addresses",
        "destination_addresses",
        request_cols,
    )
    failed_df = responses.filter("status <> 'OK'").selectExpr(
        *request_cols, "status", f"'failed_response' AS {REJECT_REASON}"
    )
    return (
        elements_df.select("*", "cell.*")
        .drop("cell")
        .unionByName(failed_df, allowMissingColumns=True)
    )


def routes(spark: SparkSession, landing: str) -> DataFrame:
    """Return all elements of successful distance matrix responses, including those with no route."""
    return accepted(route_elements(read_table(spark, landing, "route_responses")))
