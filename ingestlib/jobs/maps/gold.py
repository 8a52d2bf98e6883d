"""Gold layer: seven reporting tables, built together from the silver layer or individually from the landing zone.

Written rows include a ``processed_at`` timestamp. Distances are measured from ``landmark``.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc

from ingestlib.functions.geo import Landmark
from ingestlib.jobs.maps import refine, reports
from ingestlib.jobs.maps.raw import ROUTE_KEY, current_places, geocodes, routes
from ingestlib.jobs.maps.reports import HEADQUARTERS
from ingestlib.jobs.maps.silver import SILVER, silver_layer_build
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import with_row_number
from ingestlib.plans.layers import (
    Derivations,
    TableBuildResult,
    build_tables,
    read_if_nonempty,
    create_build_report,
    publish_built_tables,
)
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.workspace import run_concurrently

GOLD = "gold"


def build_gold(
    spark: SparkSession,
    silver: Warehouse,
    gold: Warehouse,
    landmark: Landmark = HEADQUARTERS,
    stale_tables: Collection[str] = (),
) -> DataFrame:
    """Rebuild all ``gold`` tables from ``silver`` and return each table's status and row count.

    A table is marked 'skipped' if its input is missing, empty or listed in ``stale_tables``. The remaining
    tables are still built.
    """

    def read_silver_table(name: str) -> DataFrame | None:
        return (
            None if name in stale_tables else read_if_nonempty(silver.table(name).read)
        )

    def build_gold_tables(
        source_df: DataFrame | None, derivations: Derivations
    ) -> list[TableBuildResult]:
        timestamped_derivations = {
            name: lambda df, derive=derive: _with_processed_at(derive(df))
            for name, derive in derivations.items()
        }
        return build_tables(gold, source_df, timestamped_derivations)

    def build_place_tables() -> list[TableBuildResult]:
        base_derivations = {
            "places_intelligence": lambda flat_df: reports.rank_places(
                reports.score_places(flat_df, landmark)
            )
        }
        summary_derivations = {
            "location_summary": lambda scored_df: reports.summarize_places(
                scored_df, landmark
            ),
            "places_by_type": reports.summary_by_type,
            "top_rated_places": reports.best_reviewed,
            "nearest_places": reports.nearest,
        }
        [base_result] = build_gold_tables(
            read_silver_table("places_flattened"), base_derivations
        )
        return [
            base_result,
            *build_gold_tables(
                (
                    gold.table(base_result.table_name).read()
                    if base_result.status == "ok"
                    else None
                ),
                summary_derivations,
            ),
        ]

    def build_route_tables() -> list[TableBuildResult]:
        return build_gold_tables(
            read_silver_table("distance_matrix_flattened"),
            {"travel_analysis": reports.rated_routes},
        )

    def build_geocode_tables() -> list[TableBuildResult]:
        parsed_df = read_silver_table("geocoder_address_parsed")
        derivations = {
            "geocoder_enriched": lambda flat_df: reports.enrich_geocodes(
                flat_df, parsed_df, landmark
            )
        }
        return build_gold_tables(read_silver_table("geocoder_flattened"), derivations)

    build_results = run_concurrently(
        spark,
        lambda build_fn: build_fn(),
        [build_place_tables, build_route_tables, build_geocode_tables],
    )
    return create_build_report(spark, list(chain(*build_results)))


def gold_layer_build(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    landmark: Landmark = HEADQUARTERS,
    publish: bool = False,
) -> DataFrame:
    """Refresh the ``silver`` schema, then build the ``gold`` schema from it.

    Silver tables that this run skipped or failed to write may hold stale data and are not used as input.
    If ``publish`` is set, the tables of both layers are also registered as views in the session catalog.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    silver_report_df = silver_layer_build(spark, landing, warehouse, publish=publish)
    stale_tables = [
        row.table_name for row in silver_report_df.filter("status <> 'ok'").collect()
    ]
    gold_report_df = build_gold(
        spark, warehouse.schema(SILVER), warehouse.schema(GOLD), landmark, stale_tables
    )
    if publish:
        publish_built_tables(warehouse, GOLD, gold_report_df)
    return gold_report_df


def places_intelligence(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    landmark: Landmark = HEADQUARTERS,
) -> DataFrame:
    """Overwrite the table of scores and ranks for current places. It also stores address and contact columns."""
    gold_df = _replace(
        warehouse,
        "places_intelligence",
        reports.rank_places(_load_scored_places(spark, landing, landmark)),
    )
    place_cols = (
        "place_id",
        "name",
        "place_type",
        "is_open_now",
        "distance_km",
        "distance_rank",
    )
    rating_cols = (
        "rating",
        "review_count",
        "weighted_rating",
        "rating_confidence",
        "rating_rank",
    )
    return gold_df.select(
        *place_cols,
        *rating_cols,
        "service_score",
        "accessibility_score",
        "overall_score",
        "takeout",
        "delivery",
    )


def location_summary(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    landmark: Landmark = HEADQUARTERS,
) -> DataFrame:
    """Overwrite the single-row summary of all current places."""
    summary_df = reports.summarize_places(
        _load_scored_places(spark, landing, landmark), landmark
    )
    return _replace(warehouse, "location_summary", summary_df).drop(
        "reference_location"
    )


def places_by_type(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    landmark: Landmark = HEADQUARTERS,
) -> DataFrame:
    """Overwrite the summary of current places grouped by primary type."""
    return _replace(
        warehouse,
        "places_by_type",
        reports.summary_by_type(_load_scored_places(spark, landing, landmark)),
    )


def top_rated_places(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    landmark: Landmark = HEADQUARTERS,
) -> DataFrame:
    """Overwrite the table of the top 50 places by weighted rating among those with at least ten reviews."""
    gold_df = _replace(
        warehouse,
        "top_rated_places",
        reports.best_reviewed(_load_scored_places(spark, landing, landmark)),
    )
    rating_cols = ("rating", "review_count", "weighted_rating", "rating_confidence")
    return gold_df.select(
        "place_id", "list_position", "name", "place_type", *rating_cols, "distance_km"
    )


def nearest_places(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    landmark: Landmark = HEADQUARTERS,
) -> DataFrame:
    """Overwrite the table of the 50 places closest to the landmark."""
    gold_df = _replace(
        warehouse,
        "nearest_places",
        reports.nearest(_load_scored_places(spark, landing, landmark)),
    )
    rating_cols = ("rating", "review_count", "weighted_rating")
    return gold_df.select(
        "place_id",
        "list_position",
        "name",
        "place_type",
        "distance_km",
        *rating_cols,
        "is_open_now",
    )


def travel_analysis(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the table of route metrics and categories. It also stores addresses, display text and fares."""
    gold_df = _replace(
        warehouse,
        "travel_analysis",
        reports.rated_routes(refine.flat_routes(routes(spark, landing))),
    )
    metric_cols = (
        "distance_km",
        "duration_minutes",
        "traffic_delay_minutes",
        "average_speed_kmh",
        "traffic_delay_percent",
    )
    analysis_cols = ("route_category", "duration_category", "estimated_fuel_cost_eur")
    return gold_df.select(*ROUTE_KEY, "route_status", *metric_cols, *analysis_cols)


def geocoder_enriched(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    landmark: Landmark = HEADQUARTERS,
) -> DataFrame:
    """Overwrite the table of geocodes enriched with their parsed address and distance from the landmark."""
    geocodes_df = geocodes(spark, landing)
    enriched_df = reports.enrich_geocodes(
        refine.flat_geocodes(geocodes_df),
        refine.parsed_addresses(geocodes_df),
        landmark,
    )
    return _replace(warehouse, "geocoder_enriched", enriched_df)


def top_rated_within_5km(
    spark: SparkSession,
    landing: str,
    *,
    landmark: Landmark = HEADQUARTERS,
    radius_km: float = 5,
    limit: int = 10,
) -> DataFrame:
    """Return the top-rated places near the landmark, each with its rating rank among all current places."""
    scored_df = _load_scored_places(spark, landing, landmark)
    top_rated_df = reports.get_top_rated(
        scored_df.filter(col("distance_km") < radius_km), limit
    )
    ranked_df = lookup_join(
        reports.rank_ratings(scored_df), top_rated_df, ["weighted_rating"], "inner"
    )
    return ranked_df.select(
        "place_id",
        "list_position",
        "name",
        "distance_km",
        "weighted_rating",
        "rating_rank",
        "overall_score",
    )


def congested_routes(
    spark: SparkSession, landing: str, *, threshold_percent: float = 20
) -> DataFrame:
    """Return routes whose traffic delay exceeds ``threshold_percent``, ranked by delay in minutes, descending."""
    output_cols = (
        "origin_address",
        "destination_address",
        "traffic_delay_minutes",
        "traffic_delay_percent",
    )
    route_metrics_df = reports.rated_routes(refine.flat_routes(routes(spark, landing)))
    congested_df = route_metrics_df.filter(
        col("traffic_delay_percent") > threshold_percent
    ).select(*ROUTE_KEY, *output_cols)
    ranked_df = with_row_number(
        congested_df, [desc("traffic_delay_minutes"), *ROUTE_KEY], "list_position"
    )
    return ranked_df.select(*ROUTE_KEY, "list_position", *output_cols)


def _load_scored_places(
    spark: SparkSession, landing: str, landmark: Landmark
) -> DataFrame:
    return reports.score_places(
        refine.flat_places(current_places(spark, landing)), landmark
    )


def _with_processed_at(df: DataFrame) -> DataFrame:
    return df.withColumn("processed_at", current_timestamp())


def _replace(warehouse: Warehouse | None, table_name: str, df: DataFrame) -> DataFrame:
    return (
        resolve_warehouse(df.sparkSession, warehouse)
        .schema(GOLD)
        .replace(table_name, _with_processed_at(df))
        .drop("processed_at")
    )
