"""Sync jobs for the place, geocode and route tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ingestlib.jobs.maps import raw
from ingestlib.jobs.maps.raw import PLACE_SNAPSHOTS
from ingestlib.operators.reshape import flatten
from ingestlib.operators.snapshots import find_duplicate_keys, diff_snapshots
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table, stream_table
from ingestlib.streaming.flows import sync

_PLACE_FIELDS = (
    {"name": "display_name.text"},
    "business_status",
    "rating",
    "user_rating_count",
)


def places_snapshot_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply snapshots to ``places`` in order (SCD Type 1), starting from the first unprocessed one.

    Duplicate keys within a snapshot are reported in ``places_repeated_keys``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    snapshots = read_table(spark, landing, "place_snapshots")
    table = warehouse.table("places")
    warehouse.replace(
        "places_repeated_keys", find_duplicate_keys(snapshots, PLACE_SNAPSHOTS)
    )
    writers.apply_snapshots(
        table, snapshots, PLACE_SNAPSHOTS, keep_history=False, per_commit=1
    )
    return flatten(
        table.read(), "place_id", *_PLACE_FIELDS, {"changed_in_sync": "valid_from"}
    )


def places_snapshot_history(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply new snapshots to ``places_history`` (SCD Type 2). A place that reappears gets a new version."""
    table = resolve_warehouse(spark, warehouse).table("places_history")
    writers.apply_snapshots(
        table,
        read_table(spark, landing, "place_snapshots"),
        PLACE_SNAPSHOTS,
        keep_history=True,
    )
    return flatten(
        table.read(), "place_id", "valid_from", "valid_to", "is_current", *_PLACE_FIELDS
    )


def places_snapshot_diff(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each snapshot's per-place changes to ``place_changes`` and their counts to ``place_change_counts``."""
    warehouse = resolve_warehouse(spark, warehouse)
    diff = warehouse.replace(
        "place_changes",
        diff_snapshots(read_table(spark, landing, "place_snapshots"), PLACE_SNAPSHOTS),
    )
    warehouse.replace(
        "place_change_counts",
        diff.groupBy("sync_no", "change_type").agg(expr("count(*) AS places")),
    )
    return diff


def geocode_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each place's latest nested result into ``geocodes``, with a running count of its results."""
    results = raw.geocode_changes(stream_table(spark, landing, "geocode_responses"))
    changes = results.selectExpr("*", "1L AS result_count")
    writer = writers.upsert_latest(raw.GEOCODE_CHANGES, totals=["result_count"])
    geocodes = sync(
        changes,
        resolve_warehouse(spark, warehouse).table("geocodes"),
        writer,
        numbered_by="request_id",
    )
    result_cols = ("place_id", "request_id", "asked_address", "formatted_address")
    return geocodes.selectExpr(*result_cols, *raw.GEOCODE_LOCATION, "result_count")


def route_matrix_append(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append distance matrices to ``routes``, one row per origin-destination pair, and quarantine failed responses."""
    elements = raw.route_elements(stream_table(spark, landing, "route_responses"))
    routes = sync(
        elements,
        resolve_warehouse(spark, warehouse).table("routes"),
        writers.append,
        numbered_by="request_id",
    )
    metric_cols = {
        "distance_meters": "distance.value",
        "duration_seconds": "duration.value",
        "duration_in_traffic_seconds": "duration_in_traffic.value",
        "fare_value": "fare.value",
    }
    return flatten(
        routes,
        *raw.ROUTE_KEY,
        "origin_address",
        "destination_address",
        "status",
        metric_cols,
    )
