"""The silver layer: eight flattened tables, built together or individually.

Tables that explode an array keep one row of NULLs for a place or geocode with no elements.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from ingestlib.jobs.maps import refine
from ingestlib.jobs.maps.raw import current_places, geocodes, routes
from ingestlib.plans.layers import (
    TableBuildResult,
    build_tables,
    read_if_exists,
    read_if_nonempty,
    create_build_report,
    publish_built_tables,
)
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.workspace import cached, run_concurrently

SILVER = "silver"
SILVER_TABLES = {
    current_places: {
        "places_flattened": refine.flat_places,
        "places_address_components": refine.place_components,
        "places_types": refine.place_types,
        "places_opening_hours": refine.place_periods,
    },
    geocodes: {
        "geocoder_flattened": refine.flat_geocodes,
        "geocoder_address_components": refine.geocode_components,
        "geocoder_address_parsed": refine.parsed_addresses,
    },
    routes: {"distance_matrix_flattened": refine.flat_routes},
}


def silver_layer_build(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    publish: bool = False,
) -> DataFrame:
    """Rebuild all tables in the ``silver`` schema, creating it if needed, and report status and row counts.

    Each source is read once. A table is marked 'skipped' if its source is missing or empty, or 'failed'
    if it cannot be written; neither stops the other builds. ``publish`` also registers the built tables
    as views in the session catalog.
    """
    warehouse = resolve_warehouse(spark, warehouse)

    def build_from_source(
        reader: Callable[[SparkSession, str], DataFrame],
    ) -> list[TableBuildResult]:
        source_df = read_if_exists(lambda: reader(spark, landing))
        transforms = SILVER_TABLES[reader]
        with (
            cached(source_df)
            if source_df is not None and len(transforms) > 1
            else nullcontext()
        ):
            return build_tables(
                warehouse.schema(SILVER),
                read_if_nonempty(lambda: source_df),
                transforms,
            )

    report = create_build_report(
        spark, list(chain(*run_concurrently(spark, build_from_source, SILVER_TABLES)))
    )
    if publish:
        publish_built_tables(warehouse, SILVER, report)
    return report


def places_flattened(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of current places with all structs flattened."""
    return _build_table(spark, landing, warehouse, "places_flattened")


def places_address_components(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the address components table for current places."""
    return _build_table(spark, landing, warehouse, "places_address_components")


def places_types(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the types table for current places."""
    return _build_table(spark, landing, warehouse, "places_types")


def places_opening_hours(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the regular opening periods table for current places."""
    return _build_table(spark, landing, warehouse, "places_opening_hours")


def geocoder_flattened(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of geocodes with the geometry flattened."""
    return _build_table(spark, landing, warehouse, "geocoder_flattened")


def geocoder_address_components(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the address components table for geocodes."""
    return _build_table(spark, landing, warehouse, "geocoder_address_components")


def geocoder_address_parsed(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of geocodes with address components pivoted into columns by type."""
    return _build_table(spark, landing, warehouse, "geocoder_address_parsed")


def distance_matrix_flattened(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the table of routes with the distance, duration and fare structs flattened."""
    return _build_table(spark, landing, warehouse, "distance_matrix_flattened")


def _build_table(
    spark: SparkSession, landing: str, warehouse: Warehouse | None, name: str
) -> DataFrame:
    reader, transforms = next(
        (reader, tables) for reader, tables in SILVER_TABLES.items() if name in tables
    )
    return (
        resolve_warehouse(spark, warehouse)
        .schema(SILVER)
        .replace(name, transforms[name](reader(spark, landing)))
    )
