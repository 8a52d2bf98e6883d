"""Estimate travel times without calling the routing API.

For each travel mode, log pace (pace in seconds per metre) is modelled as a mean plus a distance-band
effect, since long trips use faster roads, plus an hour-of-day effect to capture rush hours. The model
is fitted from a single aggregation of the routes and stored as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    first,
    get,
    lit,
    unix_seconds,
)

from ingestlib.functions.instants import timestamp_literal, utc_hour
from ingestlib.jobs.maps.raw import ROUTE_KEY, routes
from ingestlib.operators.joins import lookup_join
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse

# Distance grows by a factor of about 1.6 per band; the last band covers all distances of 36,000 km or more.
MAX_DISTANCE_BAND = 35
DISTANCE_BAND = f"int(least(round(2 * ln(distance_meters)), {MAX_DISTANCE_BAND}))"
# Shrink each hour effect towards zero, as if this many extra routes had been observed with no effect.
HOUR_PRIOR_ROUTES = 5
# Fallback of about 50 km/h, used when there is no training data.
DEFAULT_LOG_PACE = -2.6

# The mean of the quartiles is nearly as stable as the sample mean, but robust to outlier durations.
_QUARTILES = (
    "percentile_approx(ln(actual_seconds / distance_meters), array(0.25, 0.5, 0.75))"
)
_TYPICAL_LOG_PACE = f"({_QUARTILES}[0] + {_QUARTILES}[1] + {_QUARTILES}[2]) / 3"


def read_observed_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Read 'OK' routes with positive distance and ``actual_seconds``, using the duration in traffic if available."""
    trips_df = (
        routes(spark, landing)
        .filter("status = 'OK'")
        .selectExpr(
            *ROUTE_KEY,
            "coalesce(travel_mode, 'driving') AS travel_mode",
            "distance.value AS distance_meters",
            "coalesce(duration_in_traffic.value, duration.value) AS actual_seconds",
            "fetched_at",
        )
    )
    return trips_df.filter("distance_meters > 0 AND actual_seconds > 0")


def fit(trips_df: DataFrame) -> DataFrame:
    """Fit the model and return one row of ``by_band`` and ``by_hour`` effects per travel mode.

    An extra row with a NULL mode pools all trips and is the fallback for unseen modes. ``by_band`` lists
    the log pace of every distance band; bands without routes use the value of the nearest observed band.
    """
    trip_stats_df = (
        _with_features(trips_df)
        .groupBy("travel_mode", "band", "hour")
        .agg(
            expr("count(*) AS trips"), expr(f"count(*) * {_TYPICAL_LOG_PACE} AS total")
        )
        .withColumn("travel_mode", expr("explode(array(travel_mode, NULL))"))
    )

    def estimate_effect(
        feature: str, baseline_sql: str, prior_count: int = 0
    ) -> Column:
        window = Window.partitionBy("travel_mode", feature)
        return F.sum(expr(f"total - trips * {baseline_sql}")).over(window) / (
            F.sum("trips").over(window) + prior_count
        )

    effects_df = (
        trip_stats_df.repartition("travel_mode")
        .withColumn("band_effect", estimate_effect("band", "0"))
        .withColumn(
            "hour_effect", estimate_effect("hour", "band_effect", HOUR_PRIOR_ROUTES)
        )
        .withColumn("band_effect", estimate_effect("band", "hour_effect"))
        .groupBy("travel_mode")
        .agg(
            expr("collect_set(struct(band, band_effect)) AS seen"),
            expr("map_from_entries(collect_set(struct(hour, hour_effect))) AS by_hour"),
        )
    )
    nearest_effect_sql = "array_min(transform(seen, other -> struct(abs(other.band - wanted), other.band_effect))).band_effect"
    return effects_df.selectExpr(
        "travel_mode",
        f"transform(sequence(0, {MAX_DISTANCE_BAND}), wanted -> {nearest_effect_sql}) AS by_band",
        "by_hour",
    )


def predict(model_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` from ``travel_mode``, ``distance_meters`` and ``fetched_at`` (the departure time)."""
    pooled_band_effects = (
        model_df.filter("travel_mode IS NULL").agg(first("by_band")).scalar()
    )
    band_effect = coalesce(
        get(coalesce("by_band", pooled_band_effects), "band"), lit(DEFAULT_LOG_PACE)
    )
    predicted_seconds = col("distance_meters") * exp(
        band_effect + expr("coalesce(by_hour[hour], 0)")
    )
    return lookup_join(_with_features(trips_df), model_df, ["travel_mode"]).select(
        *trips_df.columns, predicted_seconds.alias("predicted_seconds")
    )


def route_duration_model(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    train_before: str = "2025-03-10",
) -> DataFrame:
    """Train on routes fetched before ``train_before`` and predict durations for the remaining routes.

    The model is saved as ``route_duration_model`` and its relative errors as ``route_duration_errors``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    trips_df = read_observed_trips(spark, landing)
    is_training = col("fetched_at") < timestamp_literal(train_before)
    model_df = warehouse.replace(
        "route_duration_model", fit(trips_df.filter(is_training))
    )
    predictions_df = predict(model_df, trips_df.filter(~is_training)).drop("fetched_at")
    relative_error_sql = "abs(predicted_seconds - actual_seconds) / actual_seconds"
    errors_df = predictions_df.rollup("travel_mode").agg(
        expr("count(*) AS route_count"),
        expr(f"percentile_approx({relative_error_sql}, 0.5) AS median_error"),
    )
    warehouse.replace("route_duration_errors", errors_df)
    return predictions_df


def _with_features(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumns(
        {"band": expr(DISTANCE_BAND), "hour": utc_hour(unix_seconds("fetched_at"))}
    )
