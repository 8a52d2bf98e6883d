"""Maps jobs: ingest, transform and search place snapshots, geocoder responses and distance matrices."""

from ingestlib.jobs.maps.duration_model import route_duration_model
from ingestlib.jobs.maps.gold import (
    congested_routes,
    geocoder_enriched,
    gold_layer_build,
    location_summary,
    nearest_places,
    places_by_type,
    places_intelligence,
    top_rated_places,
    top_rated_within_5km,
    travel_analysis,
)
from ingestlib.jobs.maps.proximity import (
    nearest_gas_stations,
    place_competition,
    reverse_geocode_places,
    site_selection,
)
from ingestlib.jobs.maps.routing import (
    fastest_route_chains,
    quickest_destinations,
    straight_line_matrix,
)
from ingestlib.jobs.maps.search import (
    free_text_geocode,
    places_matrix_fan_out,
    places_nearby_search,
    places_text_search,
    search_center_lookup,
    typed_addresses_geocode,
)
from ingestlib.jobs.maps.silver import (
    distance_matrix_flattened,
    geocoder_address_components,
    geocoder_address_parsed,
    geocoder_flattened,
    places_address_components,
    places_flattened,
    places_opening_hours,
    places_types,
    silver_layer_build,
)
from ingestlib.jobs.maps.sync import (
    geocode_sync,
    places_snapshot_diff,
    places_snapshot_history,
    places_snapshot_sync,
    route_matrix_append,
)

__all__ = [
    "congested_routes",
    "distance_matrix_flattened",
    "fastest_route_chains",
    "free_text_geocode",
    "geocode_sync",
    "geocoder_address_components",
    "geocoder_address_parsed",
    "geocoder_enriched",
    "geocoder_flattened",
    "gold_layer_build",
    "location_summary",
    "nearest_gas_stations",
    "nearest_places",
    "place_competition",
    "places_address_components",
    "places_by_type",
    "places_flattened",
    "places_intelligence",
    "places_matrix_fan_out",
    "places_nearby_search",
    "places_opening_hours",
    "places_snapshot_diff",
    "places_snapshot_history",
    "places_snapshot_sync",
    "places_text_search",
    "places_types",
    "quickest_destinations",
    "reverse_geocode_places",
    "route_duration_model",
    "route_matrix_append",
    "search_center_lookup",
    "silver_layer_build",
    "site_selection",
    "straight_line_matrix",
    "top_rated_places",
    "top_rated_within_5km",
    "travel_analysis",
    "typed_addresses_geocode",
]
