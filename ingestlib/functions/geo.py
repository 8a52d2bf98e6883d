"""Great-circle distances."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

EARTH_RADIUS_KM = 6371.0


class Landmark(NamedTuple):
    """A named reference point for distance calculations."""

    name: str
    latitude: float
    longitude: float


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null and in range."""
    return expr(f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)")


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the haversine distance between two points, given as column names or SQL expressions."""
    lat_term = f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
    lon_term = f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    haversine = f"least({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}, 1D)"
    distance = expr(
        f"2 * atan2(sqrt({haversine}), sqrt(1 - {haversine})) * {EARTH_RADIUS_KM}D"
    )
    return when(
        has_valid_coordinates(lat1, lon1) & has_valid_coordinates(lat2, lon2), distance
    )


def distance_to_km(landmark: Landmark) -> Column:
    """Compute the distance from the ``latitude`` and ``longitude`` columns to a landmark."""
    return distance_km(
        "latitude", "longitude", f"{landmark.latitude!r}D", f"{landmark.longitude!r}D"
    )
