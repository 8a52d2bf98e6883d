"""Flatten nested places, geocodes and routes. All functions are row-level transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ingestlib.jobs.maps.raw import GEOCODE_LOCATION, PLACE_LOCATION, ROUTE_KEY
from ingestlib.operators.reshape import (
    explode_outer_with_position,
    flatten,
    pivot_by_tag,
)
from ingestlib.sources.schemas import PLACE_FLAG_GROUPS, PLACE_FLAGS

# Address component types to pivot, mapped to their output column prefixes.
ADDRESS_TAGS = {
    "street_number": "street_number",
    "route": "street_name",
    "locality": "city",
    "administrative_area_level_1": "state_province",
    "administrative_area_level_2": "county",
    "country": "country",
    "postal_code": "postal_code",
    "sublocality": "sublocality",
    "neighborhood": "neighborhood",
}

_PLACE_NAME = {"place_name": "display_name.text"}
_PLUS_CODES = {
    "plus_code_global": "plus_code.global_code",
    "plus_code_compound": "plus_code.compound_code",
}


def flat_places(places: DataFrame) -> DataFrame:
    """Flatten struct columns, keeping one row per place. Arrays of primitive values are left as is."""
    viewport_cols = {
        f"viewport_{corner}_{suffix}": f"viewport.{corner}.{coordinate}"
        for corner in ("low", "high")
        for suffix, coordinate in (("lat", "latitude"), ("lng", "longitude"))
    }
    text_cols = {
        "name": "display_name.text",
        "name_language_code": "display_name.language_code",
        "primary_type_display_name": "primary_type_display_name.text",
        "editorial_summary": "editorial_summary.text",
    }
    hours_cols = {
        "currently_open": "current_opening_hours.open_now",
        "regular_open_now": "regular_opening_hours.open_now",
        **{
            f"{prefix}_weekday_descriptions": f"{prefix}_opening_hours.weekday_descriptions"
            for prefix in ("current", "regular")
        },
    }
    metadata_cols = ("row_id", "fetched_at", "sync_no")
    passthrough_cols = [
        name
        for name, dtype in places.dtypes
        if "struct<" not in dtype and name not in (*metadata_cols, *PLACE_FLAGS)
    ]
    nested_flag_cols = (f"{group}.*" for group in PLACE_FLAG_GROUPS)
    return flatten(
        places,
        *passthrough_cols,
        text_cols,
        *PLACE_LOCATION,
        viewport_cols,
        _PLUS_CODES,
        hours_cols,
        *PLACE_FLAGS,
        *nested_flag_cols,
    )


def place_components(places: DataFrame) -> DataFrame:
    """Explode places into one row per address component."""
    components_df = explode_outer_with_position(
        places, "address_components", "component"
    )
    text_cols = ("component.long_text", "component.short_text")
    attribute_cols = ({"component_types": "component.types"}, "component.language_code")
    return flatten(
        components_df, "place_id", "position", _PLACE_NAME, *text_cols, *attribute_cols
    )


def place_types(places: DataFrame) -> DataFrame:
    """Explode places into one row per place type."""
    return flatten(
        explode_outer_with_position(places, "types", "place_type"),
        "place_id",
        _PLACE_NAME,
        "place_type",
    )


def place_periods(places: DataFrame) -> DataFrame:
    """Explode places into one row per regular opening period."""
    time_cols = {
        f"{boundary}_{unit}": f"period.{boundary}.{unit}"
        for boundary in ("open", "close")
        for unit in ("day", "hour", "minute")
    }
    return flatten(
        explode_outer_with_position(places, "regular_opening_hours.periods", "period"),
        "place_id",
        _PLACE_NAME,
        time_cols,
    )


def flat_geocodes(geocodes: DataFrame) -> DataFrame:
    """Flatten the four-level ``geometry`` struct, keeping one row per geocode."""
    corner_cols = {
        f"{box}_{abbreviation}_{coordinate}": f"geometry.{box}.{corner}.{coordinate}"
        for box in ("viewport", "bounds")
        for abbreviation, corner in (("ne", "northeast"), ("sw", "southwest"))
        for coordinate in ("lat", "lng")
    }
    passthrough_cols = ("place_id", "formatted_address", "types", "partial_match")
    geometry_cols = (*GEOCODE_LOCATION, "geometry.location_type", corner_cols)
    return flatten(
        geocodes, *passthrough_cols, *geometry_cols, _PLUS_CODES, "postcode_localities"
    )


def geocode_components(geocodes: DataFrame) -> DataFrame:
    """Explode geocodes into one row per address component."""
    components_df = explode_outer_with_position(
        geocodes, "address_components", "component"
    )
    component_cols = (
        "component.long_name",
        "component.short_name",
        {"component_types": "component.types"},
    )
    return flatten(
        components_df, "place_id", "position", "formatted_address", *component_cols
    )


def parsed_addresses(geocodes: DataFrame) -> DataFrame:
    """Pivot address components into long and short name columns, keeping one row per geocode.

    The first matching component is used for each type in ``ADDRESS_TAGS``.
    """
    pivoted_cols = pivot_by_tag(
        "address_components",
        "types",
        ADDRESS_TAGS,
        {"long_name": "long", "short_name": "short"},
    )
    return flatten(
        geocodes, "place_id", "formatted_address", *GEOCODE_LOCATION, pivoted_cols
    )


def flat_routes(routes: DataFrame) -> DataFrame:
    """Flatten each route's metrics and add distance in kilometres, durations in minutes and traffic delay."""
    metric_cols = {}
    for metric, unit in (
        ("distance", "meters"),
        ("duration", "seconds"),
        ("duration_in_traffic", "seconds"),
    ):
        metric_cols |= {
            f"{metric}_{unit}": f"{metric}.value",
            f"{metric}_text": f"{metric}.text",
        }
    fare_cols = {
        f"fare_{name}": f"fare.{name}" for name in ("currency", "value", "text")
    }
    derived_cols = {
        "distance_km": "distance.value / 1000",
        "duration_minutes": "duration.value / 60",
        "duration_in_traffic_minutes": "duration_in_traffic.value / 60",
        "traffic_delay_minutes": "(double(duration_in_traffic.value) - duration.value) / 60",
    }
    return flatten(
        routes,
        *ROUTE_KEY,
        "origin_address",
        "destination_address",
        "status",
        metric_cols,
        fare_cols,
        derived_cols,
    )
