"""Route analytics derived from stored API responses, without additional paid requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ingestlib.functions.geo import distance_km, has_valid_coordinates
from ingestlib.jobs.maps.raw import GEOCODE_LOCATION, ROUTE_KEY, geocodes, routes
from ingestlib.operators.changes import deduplicate_by_key
from ingestlib.operators.graph import shortest_paths
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import top_n_per_key
from ingestlib.sources.landing import read_table
from ingestlib.workspace import materialize


def load_driving_legs(spark: SparkSession, landing: str) -> DataFrame:
    """Load one driving edge per ``source`` and ``target`` address, with the minimum duration in seconds as ``cost``."""
    return (
        _load_valid_routes(spark, landing)
        .filter("travel_mode = 'driving'")
        .groupBy(
            col("origin_address").alias("source"),
            col("destination_address").alias("target"),
        )
        .agg(F.min("duration.value").alias("cost"))
    )


def fastest_route_chains(spark: SparkSession, landing: str) -> DataFrame:
    """Compute shortest paths by driving time from the depot, the address with the most outgoing legs."""
    legs, _ = materialize(load_driving_legs(spark, landing))
    depot = (
        legs.groupBy(col("source").alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
    )
    return shortest_paths(legs, depot).selectExpr(
        "node AS address", "cost AS total_seconds", "hops AS leg_count"
    )


def quickest_destinations(
    spark: SparkSession, landing: str, *, count: int = 3
) -> DataFrame:
    """Return the ``count`` destinations with the shortest travel time for each origin and travel mode.

    If a pair was requested more than once, its latest valid route is used.
    """
    group_cols = ["travel_mode", "origin_address"]
    valid_routes = _load_valid_routes(spark, landing).withColumn(
        "duration_seconds", col("duration.value")
    )
    latest_routes = deduplicate_by_key(
        valid_routes, [*group_cols, "destination_address"], ROUTE_KEY
    )
    ranked = top_n_per_key(
        latest_routes,
        group_cols,
        ["duration_seconds", "destination_address"],
        count,
        "time_rank",
    )
    return ranked.select(
        *group_cols, "time_rank", "destination_address", "duration_seconds"
    )


def straight_line_matrix(spark: SparkSession, landing: str) -> DataFrame:
    """Compute straight-line distance, road distance and detour ratio for each request's origin-destination pairs.

    Coordinates are looked up once per list entry, before the join expands a request to at most 25 x 25 pairs.
    """
    geocoded = geocodes(spark, landing, "formatted_address", *GEOCODE_LOCATION).filter(
        has_valid_coordinates()
    )
    with_address = geocoded.filter("formatted_address IS NOT NULL")
    coordinates = deduplicate_by_key(
        with_address, ["formatted_address"], ["place_id"], first=True
    )
    coordinates = coordinates.selectExpr(
        "formatted_address AS address", "struct(latitude, longitude) AS spot"
    )
    responses = read_table(spark, landing, "route_responses").filter("status = 'OK'")

    def geocode_endpoints(side: str, *extra_cols: str) -> DataFrame:
        exploded = responses.selectExpr(
            "*", f"posexplode({side}_addresses) AS (index, address)"
        )
        endpoints = exploded.selectExpr(
            "request_id", f"bigint(index) AS {side}_index", "address", *extra_cols
        )
        return (
            lookup_join(endpoints, coordinates, ["address"])
            .withColumnRenamed("spot", side)
            .drop("address")
        )

    origins = geocode_endpoints(
        "origin", "get(matrix_rows, index).elements.distance.value AS road_meters"
    )
    direct_km = distance_km(
        "origin.latitude",
        "origin.longitude",
        "destination.latitude",
        "destination.longitude",
    )
    return (
        origins.join(geocode_endpoints("destination"), "request_id")
        .withColumns(
            {
                "straight_km": direct_km,
                "road_km": expr("get(road_meters, int(destination_index)) / 1000"),
            }
        )
        .selectExpr(
            *ROUTE_KEY,
            "straight_km",
            "road_km",
            "try_divide(road_km, straight_km) AS detour_ratio",
        )
    )


def _load_valid_routes(spark: SparkSession, landing: str) -> DataFrame:
    return (
        routes(spark, landing)
        .filter("status = 'OK' AND duration.value >= 0")
        .filter(
            "origin_address <> '' AND destination_address <> '' AND origin_address <> destination_address"
        )
        .fillna("driving", "travel_mode")
    )
