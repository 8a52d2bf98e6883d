"""Proximity jobs: nearest-neighbour search, competitor analysis and site selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, equal_null, expr, lit

from ingestlib.functions.geo import has_valid_coordinates
from ingestlib.functions.numbers import finite_or_null
from ingestlib.jobs.maps.raw import (
    GEOCODE_LOCATION,
    PLACE_LOCATION,
    current_places,
    geocodes,
)
from ingestlib.jobs.maps.reports import PRIOR_RATING
from ingestlib.jobs.maps.routing import load_driving_legs
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import top
from ingestlib.operators.spatial import top_k_within_radius, sum_within_radius

CATCHMENT_SECONDS = 900


def nearest_gas_stations(
    spark: SparkSession, landing: str, *, limit: int = 3, radius_km: float = 50
) -> DataFrame:
    """Return up to ``limit`` nearest gas stations within ``radius_km`` of each geocoded location."""
    places_df = current_places(
        spark,
        landing,
        *PLACE_LOCATION,
        "array_contains(types, 'gas_station') AS sells_fuel",
    )
    nearest_df = top_k_within_radius(
        geocodes(spark, landing, *GEOCODE_LOCATION).withColumnRenamed(
            "place_id", "geocode_id"
        ),
        places_df.filter("sells_fuel"),
        probe_id="geocode_id",
        point_id="place_id",
        radius_m=radius_km * 1000,
        most=limit,
    )
    return nearest_df.selectExpr(
        "geocode_id",
        "place_id AS station_id",
        "rank AS nearness_rank",
        "distance_m / 1000 AS distance_km",
    )


def reverse_geocode_places(
    spark: SparkSession, landing: str, *, radius_m: float = 1000
) -> DataFrame:
    """Return each current place with the nearest known street address within ``radius_m``, or NULLs if none."""
    places_df = current_places(spark, landing, *PLACE_LOCATION)
    is_street_expr = "array_contains(types, 'street_address') AS is_street"
    addresses_df = geocodes(
        spark, landing, "formatted_address", *GEOCODE_LOCATION, is_street_expr
    ).filter("is_street")
    nearest_df = top_k_within_radius(
        places_df,
        addresses_df.withColumnRenamed("place_id", "geocode_id"),
        probe_id="place_id",
        point_id="geocode_id",
        radius_m=radius_m,
        most=1,
    )
    matched_df = nearest_df.select(
        "place_id", "geocode_id", "formatted_address", "distance_m"
    )
    return places_df.select("place_id").join(matched_df, "place_id", "left")


def place_competition(
    spark: SparkSession, landing: str, *, radius_m: float = 500
) -> DataFrame:
    """Return each place's competitor count, average competitor rating and number of higher-rated competitors.

    Competitors are places of the same primary type within ``radius_m``. Places without valid
    coordinates or a primary type are excluded.
    """
    places_df = _load_rated_places(spark, landing).filter("primary_type IS NOT NULL")
    nearby_totals_df = sum_within_radius(
        places_df,
        places_df.withColumnRenamed("rating", "rival_rating"),
        probe_id="place_id",
        radius_m=radius_m,
        sums={
            "places": "1L",
            "rated": "bigint(rival_rating IS NOT NULL)",
            "ratings": "rival_rating",
        },
        above=("rival_rating", "rating"),
        on=["primary_type"],
    )
    # The self-join matches each place to itself, so subtract its own contribution.
    return nearby_totals_df.selectExpr(
        "place_id",
        "primary_type",
        "places - 1 AS rival_count",
        "try_divide(ratings - coalesce(rating, 0), rated - int(rating IS NOT NULL)) AS avg_rival_rating",
        "count_above AS better_rival_count",
    )


def site_selection(
    spark: SparkSession,
    landing: str,
    *,
    site_type: str = "cafe",
    radius_m: float = 1000,
    limit: int = 100,
) -> DataFrame:
    """Return the highest-scoring geocoded locations for a new place of ``site_type``.

    Each place within walking distance (``radius_m``) is weighted by its rating relative to
    ``PRIOR_RATING``. ``attraction`` sums the weights of places of other types, and ``rivalry``
    sums those of the same type. ``catchment`` is the number of addresses with a known drive time
    of at most 15 minutes. The score is attraction / (1 + rivalry) * (1 + ln(1 + catchment)).
    """
    sites_df = geocodes(
        spark, landing, "formatted_address", *GEOCODE_LOCATION
    ).withColumnRenamed("place_id", "geocode_id")
    places_df = _load_rated_places(spark, landing).withColumns(
        {
            "is_rival": equal_null("primary_type", lit(site_type)),
            "strength": expr(
                f"bigint(round(100 * least(greatest(coalesce(rating, {PRIOR_RATING}), 1), 5)))"
            ),
        }
    )
    sum_exprs = {
        "nearby_places": "bigint(NOT is_rival)",
        "rival_count": "bigint(is_rival)",
        "attraction": "if(is_rival, 0, strength)",
        "rivalry": "if(is_rival, strength, 0)",
    }
    normalized_cols = {
        name: col(name) / (100 * PRIOR_RATING) for name in ("attraction", "rivalry")
    }
    nearby_totals_df = sum_within_radius(
        sites_df, places_df, probe_id="geocode_id", radius_m=radius_m, sums=sum_exprs
    ).withColumns(normalized_cols)
    short_drives_df = load_driving_legs(spark, landing).filter(
        f"cost <= {CATCHMENT_SECONDS}"
    )
    catchments_df = short_drives_df.groupBy("target").agg(expr("count(*) AS catchment"))
    scored_df = (
        lookup_join(nearby_totals_df, catchments_df, {"formatted_address": "target"})
        .fillna(0, "catchment")
        .withColumn(
            "site_score",
            expr("round(attraction / (1 + rivalry) * (1 + ln(1 + catchment)), 4)"),
        )
    )
    return top(scored_df, [desc("site_score"), "geocode_id"], limit, "site_rank")


def _load_rated_places(spark: SparkSession, landing: str) -> DataFrame:
    places_df = current_places(
        spark, landing, "primary_type", "rating", *PLACE_LOCATION
    )
    return places_df.filter(has_valid_coordinates()).withColumn(
        "rating", finite_or_null(col("rating"))
    )
