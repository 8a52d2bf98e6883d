"""Scoring, ranking and summary reports for the flattened place, geocode and route tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit

from ingestlib.functions.geo import Landmark, distance_to_km
from ingestlib.functions.numbers import (
    bucketize,
    count_true,
    exact_mean,
    finite_or_null,
    rounded_ratio,
)
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import dense_ranks, top
from ingestlib.operators.reshape import flatten
from ingestlib.sources.schemas import PLACE_FLAG_GROUPS

HEADQUARTERS = Landmark("Headquarters", 52.5095, 13.4282)

# Bayesian average prior: each place is weighted as if it had PRIOR_REVIEWS extra reviews of PRIOR_RATING.
PRIOR_REVIEWS, PRIOR_RATING = 10, 3.5
SERVICES = ("takeout", "delivery", "dine_in", "reservable", "outdoor_seating")
LIST_LENGTH, MIN_REVIEWS = 50, 10

# Bucket labels keyed by exclusive upper bound, in reviews, kilometres and minutes respectively.
RATING_CONFIDENCE = {20: "low", 100: "medium"}
ROUTE_CATEGORIES = {5: "short", 20: "medium", 50: "long"}
DURATION_CATEGORIES = {10: "quick", 30: "moderate", 60: "long"}
LITRES_PER_KM, EUR_PER_LITRE = 0.08, 1.60


def score_places(flat_places: DataFrame, landmark: Landmark) -> DataFrame:
    """Return places with their distance from the landmark and rating, service, accessibility and overall scores."""
    column_aliases = {
        "address": "formatted_address",
        "place_type": "primary_type",
        "is_open_now": "currently_open",
        "review_count": "user_rating_count",
        "phone": "international_phone_number",
        "website": "website_uri",
    }
    base_cols = (
        "place_id",
        "name",
        "latitude",
        "longitude",
        "rating",
        "business_status",
        "price_level",
        "maps_uri",
    )
    accessibility_cols = PLACE_FLAG_GROUPS["accessibility_options"]
    review_count = expr("double(review_count)")
    score_cols = {
        "distance_km": F.round(distance_to_km(landmark), 2),
        "reference_location": lit(landmark.name),
        "weighted_rating": rounded_ratio(
            col("rating") * review_count + PRIOR_RATING * PRIOR_REVIEWS,
            review_count + PRIOR_REVIEWS,
            2,
        ),
        "rating_confidence": bucketize(
            expr("coalesce(review_count, 0)"), RATING_CONFIDENCE, "high"
        ),
        "service_score": count_true(SERVICES),
        "accessibility_score": count_true(accessibility_cols),
    }
    overall_score = rounded_ratio(
        expr("weighted_rating * 10"), expr("1 + distance_km * 0.1D"), 2
    )
    places = flatten(
        flat_places, *base_cols, column_aliases, *SERVICES, *accessibility_cols
    )
    return (
        places.withColumns(score_cols)
        .withColumn("overall_score", overall_score)
        .drop(*accessibility_cols)
    )


def rank_ratings(scored: DataFrame) -> DataFrame:
    """Return the dense ``rating_rank`` of each weighted rating, ranking the highest first."""
    return dense_ranks(scored, "weighted_rating", "rating_rank", descending=True)


def rank_places(scored: DataFrame) -> DataFrame:
    """Add global dense ranks by weighted rating and by distance. NULLs rank last."""
    with_rating_rank = lookup_join(scored, rank_ratings(scored), ["weighted_rating"])
    return lookup_join(
        with_rating_rank,
        dense_ranks(scored, "distance_km", "distance_rank"),
        ["distance_km"],
    )


def summarize_places(scored: DataFrame, landmark: Landmark) -> DataFrame:
    """Aggregate rating, distance and service metrics across all places into a single row."""
    return scored.agg(
        expr("count(*) AS total_places"),
        *_avg_columns("rating", "weighted_rating"),
        F.sum("review_count").alias("total_reviews"),
        *_avg_columns("distance_km"),
        F.min("distance_km").alias("min_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
        *_avg_columns("service_score", "accessibility_score", "overall_score"),
        count_if("is_open_now").alias("currently_open_count"),
        count_if("takeout").alias("offers_takeout_count"),
        count_if("delivery").alias("offers_delivery_count"),
        lit(landmark.name).alias("reference_location"),
    )


def summary_by_type(scored: DataFrame) -> DataFrame:
    """Aggregate rating, distance and service metrics by primary type, ordered by descending place count."""
    rating = finite_or_null(col("rating"))
    summary = scored.groupBy("place_type").agg(
        expr("count(*) AS place_count"),
        *_avg_columns("rating", "weighted_rating"),
        F.sum("review_count").alias("total_reviews"),
        *_avg_columns("distance_km", "service_score", "accessibility_score"),
        count_if("is_open_now").alias("currently_open"),
        F.round(F.min(rating), 2).alias("min_rating"),
        F.round(F.max(rating), 2).alias("max_rating"),
    )
    return summary.orderBy(desc("place_count"), "place_type")


def get_top_rated(scored: DataFrame, limit: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``limit`` places by weighted rating, numbered by ``list_position``."""
    return top(scored, [desc("weighted_rating"), "place_id"], limit, "list_position")


def best_reviewed(scored: DataFrame) -> DataFrame:
    """Apply ``get_top_rated`` to rated places with at least ``MIN_REVIEWS`` reviews."""
    return get_top_rated(
        scored.filter(f"review_count >= {MIN_REVIEWS} AND weighted_rating IS NOT NULL")
    )


def nearest(scored: DataFrame) -> DataFrame:
    """Return the places closest to the landmark, numbered by ``list_position``. NULL distances are excluded."""
    return top(
        scored.filter("distance_km IS NOT NULL"),
        ["distance_km", "place_id"],
        LIST_LENGTH,
        "list_position",
    )


def rated_routes(flat_routes: DataFrame) -> DataFrame:
    """Add average speed, traffic delay percentage, distance and duration categories, and fuel cost to routes."""
    seconds = "if(duration_seconds > 0, double(duration_seconds), NULL)"
    metric_cols = {
        "average_speed_kmh": expr(f"round(distance_km / ({seconds} / 3600), 1)"),
        "traffic_delay_percent": expr(
            f"round((duration_in_traffic_seconds - {seconds}) / {seconds} * 100, 1)"
        ),
        "route_category": bucketize(col("distance_km"), ROUTE_CATEGORIES, "very_long"),
        "duration_category": bucketize(
            col("duration_minutes"), DURATION_CATEGORIES, "very_long"
        ),
        "estimated_fuel_cost_eur": expr(
            f"round(distance_km * {LITRES_PER_KM}D * {EUR_PER_LITRE}D, 2)"
        ),
    }
    return flat_routes.withColumnRenamed("status", "route_status").withColumns(
        metric_cols
    )


def enrich_geocodes(
    flat_geocodes: DataFrame, parsed_addresses: DataFrame | None, landmark: Landmark
) -> DataFrame:
    """Add the distance from the landmark and parsed address columns (typed NULLs if unavailable) to geocodes."""
    address = {
        "street_address": "concat(coalesce(street_number_long, ''), ' ', coalesce(street_name_long, ''))",
        **{
            name: f"{name}_long"
            for name in ("city", "state_province", "country", "postal_code")
        },
    }
    df = flat_geocodes.withColumns(
        {
            "distance_km": F.round(distance_to_km(landmark), 2),
            "reference_location": lit(landmark.name),
        }
    )
    if parsed_addresses is None:
        address = dict.fromkeys(address, "string(NULL)")
    else:
        df = df.join(
            parsed_addresses.drop("formatted_address", "latitude", "longitude"),
            "place_id",
            "left",
        )
    geo_cols = (
        "latitude",
        "longitude",
        "location_type",
        "plus_code_global",
        "plus_code_compound",
    )
    return flatten(
        df,
        "place_id",
        "formatted_address",
        address,
        *geo_cols,
        "distance_km",
        "reference_location",
        "partial_match",
    )


def _avg_columns(*names: str) -> list[Column]:
    return [exact_mean(name).alias(f"avg_{name}") for name in names]
