"""DuckDB reference queries that independently compute the expected results of the maps jobs for tests.

Proximity queries use brute-force joins, so they are only suitable for test-sized tables.
"""

from ingestlib.jobs.sql_snippets import first_row_per_key, round_half_up


def _distance_km_sql(point_a: str, point_b: str) -> str:
    """Return SQL for the haversine distance in km between two ``[latitude, longitude]`` lists."""
    lat_term, lng_term = (
        f"pow(sin((radians({point_b}[{i}]) - radians({point_a}[{i}])) / 2), 2)"
        for i in (1, 2)
    )
    haversine = f"({lat_term} + cos(radians({point_a}[1])) * cos(radians({point_b}[1])) * {lng_term})"
    return f"(2 * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine}))) * 6371)"


def _coordinates_sql(latitude: str, longitude: str) -> str:
    return f"CASE WHEN abs({latitude}) <= 90 AND abs({longitude}) <= 180 THEN [{latitude}, {longitude}] END"


def _posexplode_outer_sql(query: str, array_col: str) -> str:
    """Return SQL that explodes an array into ``position`` and ``e``, both NULL for a NULL or empty array."""
    return f"""
        SELECT *, {array_col}[position + 1] AS e
        FROM (SELECT *, unnest(if(len({array_col}) > 0, range(len({array_col})), [NULL])) AS position FROM ({query}))"""


def _mean_sql(column: str) -> str:
    value = f"try_cast({column}::VARCHAR AS DECIMAL(28, 16))"
    hundredths = f"(floor(abs(sum({value})) * 200)::BIGINT + count({value})) // (2 * count({value}))"
    return f"sign(sum({value})) * ({hundredths}) / 100 AS avg_{column}"


def _row_counts_sql(tables: dict[str, tuple[str, str]]) -> str:
    """Return SQL for a layer's build report, given each table's source and output queries."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, if(is_ready, 'ok', 'skipped') AS status,
                   if(is_ready, (SELECT count(*) FROM ({output_sql})), 0) AS row_count
            FROM (SELECT count(*) > 0 AS is_ready FROM ({source_sql}))"""
        for name, (source_sql, output_sql) in tables.items()
    )


_HEADQUARTERS = "[52.5095::DOUBLE, 13.4282::DOUBLE]"

_SNAPSHOTS = """
    SELECT sync_no, lag(sync_no) OVER (ORDER BY sync_no) AS preceding,
           lead(sync_no) OVER (ORDER BY sync_no) AS following
    FROM (SELECT DISTINCT sync_no FROM place_snapshots)"""
_LISTED_PLACES = f"""
    SELECT *, display_name.text AS name,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id, fetched_at, sync_no))))::VARCHAR AS content
    FROM place_snapshots {first_row_per_key("sync_no, place_id", "row_id DESC")}"""
_PLACES = f"""
    SELECT *, display_name.text AS name, {_coordinates_sql("location.latitude", "location.longitude")} AS spot
    FROM place_snapshots WHERE sync_no = (SELECT max(sync_no) FROM place_snapshots)
    {first_row_per_key("place_id", "row_id DESC")}"""
_GEOCODES = f"""
    SELECT request_id, address AS asked_address, result.*, result.geometry.location.lat AS latitude,
           result.geometry.location.lng AS longitude, {_coordinates_sql("latitude", "longitude")} AS spot,
           count(*) OVER (PARTITION BY result.place_id) AS result_count
    FROM (
        SELECT *, generate_subscripts(results, 1) AS place, unnest(results) AS result
        FROM geocode_responses WHERE status = 'OK'
    ) WHERE result.place_id IS NOT NULL {first_row_per_key("result.place_id", "request_id DESC, place")}"""
_ROUTES = """
    SELECT request_id, origin - 1 AS origin_index, destination - 1 AS destination_index,
           origin_addresses[origin] AS origin_address, destination_addresses[destination] AS destination_address,
           travel_mode, cell.*
    FROM (
        SELECT *, generate_subscripts(line.elements, 1) AS destination, unnest(line.elements) AS cell
        FROM (
            SELECT *, generate_subscripts(matrix_rows, 1) AS origin, unnest(matrix_rows) AS line
            FROM route_responses WHERE status = 'OK'
        )
    )"""
_ROUTE_KEY = "request_id, origin_index, destination_index"

PLACE_CHANGES = f"""
    WITH listed AS ({_LISTED_PLACES})
    SELECT sync_no, place_id,
           CASE WHEN before IS NULL THEN 'insert' WHEN content IS NULL THEN 'delete'
                WHEN content = before THEN 'same' ELSE 'update' END AS change_type,
           coalesce(list_sort([
               field FOR field IN json_keys(content) IF (content -> field)::VARCHAR <> (before -> field)::VARCHAR
           ]), []) AS changed_columns
    FROM listed FULL JOIN (
        SELECT following AS sync_no, place_id, content AS before
        FROM listed JOIN ({_SNAPSHOTS}) USING (sync_no) WHERE following IS NOT NULL
    ) USING (sync_no, place_id)"""

PLACE_HISTORY = f"""
    SELECT place_id, sync_no AS valid_from, valid_to, valid_to IS NULL AS is_current, name, business_status, rating,
           user_rating_count
    FROM (
        SELECT *, lead(sync_no) OVER (PARTITION BY place_id ORDER BY sync_no) AS valid_to
        FROM ({PLACE_CHANGES}) WHERE change_type <> 'same'
    ) JOIN ({_LISTED_PLACES}) USING (sync_no, place_id)"""

SYNCED_PLACES = f"""
    SELECT place_id, name, business_status, rating, user_rating_count, valid_from AS changed_in_sync
    FROM ({PLACE_HISTORY}) WHERE is_current"""

SYNCED_GEOCODES = f"""
    SELECT place_id, request_id, asked_address, formatted_address, latitude, longitude, result_count
    FROM ({_GEOCODES})"""

PLACES_ADDRESS_COMPONENTS = f"""
    SELECT place_id, position, name AS place_name, e.long_text, e.short_text, e.types AS component_types,
           e.language_code
    FROM ({_posexplode_outer_sql(_PLACES, "address_components")})"""

PLACES_TYPES = f"SELECT place_id, name AS place_name, e AS place_type FROM ({_posexplode_outer_sql(_PLACES, 'types')})"

PLACES_OPENING_HOURS = f"""
    SELECT place_id, name AS place_name, e.open.day AS open_day, e.open.hour AS open_hour,
           e.open.minute AS open_minute, e.close.day AS close_day, e.close.hour AS close_hour,
           e.close.minute AS close_minute
    FROM ({_posexplode_outer_sql(_PLACES, "regular_opening_hours.periods")})"""

GEOCODER_FLATTENED = f"""
    SELECT place_id, formatted_address, types, partial_match, latitude, longitude, geometry.location_type,
           geometry.viewport.northeast.lat AS viewport_ne_lat, geometry.viewport.northeast.lng AS viewport_ne_lng,
           geometry.viewport.southwest.lat AS viewport_sw_lat, geometry.viewport.southwest.lng AS viewport_sw_lng,
           geometry.bounds.northeast.lat AS bounds_ne_lat, geometry.bounds.northeast.lng AS bounds_ne_lng,
           geometry.bounds.southwest.lat AS bounds_sw_lat, geometry.bounds.southwest.lng AS bounds_sw_lng,
           plus_code.global_code AS plus_code_global, plus_code.compound_code AS plus_code_compound,
           postcode_localities
    FROM ({_GEOCODES})"""

GEOCODER_ADDRESS_COMPONENTS = f"""
    SELECT place_id, position, formatted_address, e.long_name, e.short_name, e.types AS component_types
    FROM ({_posexplode_outer_sql(_GEOCODES, "address_components")})"""

_ADDRESS_COMPONENT_COLUMNS = ", ".join(
    f"[c FOR c IN address_components IF list_contains(c.types, '{tag}')][1].{length}_name AS {prefix}_{length}"
    for prefix, tag in [
        ("street_number", "street_number"),
        ("street_name", "route"),
        ("city", "locality"),
        ("state_province", "administrative_area_level_1"),
        ("county", "administrative_area_level_2"),
        ("country", "country"),
        ("postal_code", "postal_code"),
        ("sublocality", "sublocality"),
        ("neighborhood", "neighborhood"),
    ]
    for length in ("long", "short")
)

GEOCODER_ADDRESS_PARSED = f"SELECT place_id, formatted_address, latitude, longitude, {_ADDRESS_COMPONENT_COLUMNS} FROM ({_GEOCODES})"

GEOCODER_ENRICHED = f"""
    SELECT place_id, g.formatted_address, concat(street_number_long, ' ', street_name_long) AS street_address,
           city_long AS city, state_province_long AS state_province, country_long AS country,
           postal_code_long AS postal_code, g.latitude, g.longitude, geometry.location_type,
           plus_code.global_code AS plus_code_global, plus_code.compound_code AS plus_code_compound,
           {round_half_up(_distance_km_sql("spot", _HEADQUARTERS), 2)} AS distance_km, 'Headquarters' AS reference_location, partial_match
    FROM ({_GEOCODES}) g JOIN ({GEOCODER_ADDRESS_PARSED}) USING (place_id)"""

DISTANCE_MATRIX_FLATTENED = f"""
    SELECT {_ROUTE_KEY}, origin_address, destination_address, status, distance.value AS distance_meters,
           distance.text AS distance_text, duration.value AS duration_seconds, duration.text AS duration_text,
           duration_in_traffic.value AS duration_in_traffic_seconds,
           duration_in_traffic.text AS duration_in_traffic_text, fare.currency AS fare_currency,
           fare.value AS fare_value, fare.text AS fare_text, distance_meters / 1000 AS distance_km,
           duration_seconds / 60 AS duration_minutes, duration_in_traffic_seconds / 60 AS duration_in_traffic_minutes,
           (duration_in_traffic_seconds - duration_seconds) / 60 AS traffic_delay_minutes
    FROM ({_ROUTES})"""

APPENDED_ROUTES = f"""
    SELECT {_ROUTE_KEY}, origin_address, destination_address, status, distance_meters, duration_seconds,
           duration_in_traffic_seconds, fare_value
    FROM ({DISTANCE_MATRIX_FLATTENED})"""

TRAVEL_ANALYSIS = f"""
    SELECT {_ROUTE_KEY}, status AS route_status, distance_km, duration_minutes, traffic_delay_minutes,
           {round_half_up("distance_km / (seconds / 3600)", 1)} AS average_speed_kmh,
           {round_half_up("((duration_in_traffic_seconds - seconds) / seconds) * 100", 1)} AS traffic_delay_percent,
           CASE WHEN distance_km < 5 THEN 'short' WHEN distance_km < 20 THEN 'medium'
                WHEN distance_km < 50 THEN 'long' ELSE 'very_long' END AS route_category,
           CASE WHEN duration_minutes < 10 THEN 'quick' WHEN duration_minutes < 30 THEN 'moderate'
                WHEN duration_minutes < 60 THEN 'long' ELSE 'very_long' END AS duration_category,
           {round_half_up("distance_km * 0.08::DOUBLE * 1.60::DOUBLE", 2)} AS estimated_fuel_cost_eur
    FROM (SELECT *, if(duration_seconds > 0, duration_seconds, NULL) AS seconds FROM ({DISTANCE_MATRIX_FLATTENED}))"""

CONGESTED_ROUTES = f"""
    SELECT {_ROUTE_KEY}, row_number() OVER (ORDER BY traffic_delay_minutes DESC, {_ROUTE_KEY}) AS list_position,
           origin_address, destination_address, traffic_delay_minutes, traffic_delay_percent
    FROM ({TRAVEL_ANALYSIS}) JOIN ({_ROUTES}) USING ({_ROUTE_KEY}) WHERE traffic_delay_percent > 20"""

PLACES_INTELLIGENCE = f"""
    SELECT place_id, name, primary_type AS place_type, current_opening_hours.open_now AS is_open_now, distance_km,
           dense_rank() OVER (ORDER BY distance_km NULLS LAST) AS distance_rank, rating,
           user_rating_count AS review_count, weighted_rating,
           CASE WHEN review_count >= 100 THEN 'high' WHEN review_count >= 20 THEN 'medium' ELSE 'low' END
               AS rating_confidence,
           dense_rank() OVER (ORDER BY weighted_rating DESC NULLS LAST) AS rating_rank,
           len([1 FOR offered IN [takeout, delivery, dine_in, reservable, outdoor_seating] IF offered])
               AS service_score,
           len([1 FOR offered IN [a.wheelchair_parking, a.wheelchair_entrance, a.wheelchair_restroom,
                                  a.wheelchair_seating] IF offered]) AS accessibility_score,
           {round_half_up("weighted_rating * 10 / (1 + distance_km * 0.1::DOUBLE)", 2)} AS overall_score, takeout, delivery
    FROM (
        SELECT *, accessibility_options AS a, {round_half_up(_distance_km_sql("spot", _HEADQUARTERS), 2)} AS distance_km,
               {round_half_up("(rating * user_rating_count + 35) / (user_rating_count::DOUBLE + 10)", 2)} AS weighted_rating
        FROM ({_PLACES})
    )"""

LOCATION_SUMMARY = f"""
    SELECT count(*) AS total_places, {_mean_sql("rating")}, {_mean_sql("weighted_rating")},
           sum(review_count)::BIGINT AS total_reviews, {_mean_sql("distance_km")}, min(distance_km) AS min_distance_km,
           max(distance_km) AS max_distance_km, {_mean_sql("service_score")}, {_mean_sql("accessibility_score")},
           {_mean_sql("overall_score")}, count(*) FILTER (is_open_now) AS currently_open_count,
           count(*) FILTER (takeout) AS offers_takeout_count, count(*) FILTER (delivery) AS offers_delivery_count
    FROM ({PLACES_INTELLIGENCE})"""

PLACES_BY_TYPE = f"""
    SELECT place_type, count(*) AS place_count, {_mean_sql("rating")}, {_mean_sql("weighted_rating")},
           sum(review_count)::BIGINT AS total_reviews, {_mean_sql("distance_km")}, {_mean_sql("service_score")},
           {_mean_sql("accessibility_score")}, count(*) FILTER (is_open_now) AS currently_open,
           min({round_half_up("rating", 2)}) AS min_rating, max({round_half_up("rating", 2)}) AS max_rating
    FROM ({PLACES_INTELLIGENCE}) GROUP BY place_type"""

TOP_RATED_PLACES = f"""
    SELECT place_id, row_number() OVER (ORDER BY weighted_rating DESC, place_id) AS list_position, name, place_type,
           rating, review_count, weighted_rating, rating_confidence, distance_km
    FROM ({PLACES_INTELLIGENCE}) WHERE review_count >= 10 AND weighted_rating IS NOT NULL QUALIFY list_position <= 50"""

NEAREST_PLACES = f"""
    SELECT place_id, row_number() OVER (ORDER BY distance_km, place_id) AS list_position, name, place_type,
           distance_km, rating, review_count, weighted_rating, is_open_now
    FROM ({PLACES_INTELLIGENCE}) WHERE distance_km IS NOT NULL QUALIFY list_position <= 50"""

TOP_RATED_WITHIN_5KM = f"""
    SELECT place_id, row_number() OVER (ORDER BY weighted_rating DESC NULLS LAST, place_id) AS list_position, name,
           distance_km, weighted_rating, rating_rank, overall_score
    FROM ({PLACES_INTELLIGENCE}) WHERE distance_km < 5 QUALIFY list_position <= 10"""

SILVER_ROW_COUNTS = _row_counts_sql(
    {
        "places_flattened": (_PLACES, _PLACES),
        "places_address_components": (_PLACES, PLACES_ADDRESS_COMPONENTS),
        "places_types": (_PLACES, PLACES_TYPES),
        "places_opening_hours": (_PLACES, PLACES_OPENING_HOURS),
        "geocoder_flattened": (_GEOCODES, GEOCODER_FLATTENED),
        "geocoder_address_components": (_GEOCODES, GEOCODER_ADDRESS_COMPONENTS),
        "geocoder_address_parsed": (_GEOCODES, GEOCODER_ADDRESS_PARSED),
        "distance_matrix_flattened": (_ROUTES, DISTANCE_MATRIX_FLATTENED),
    }
)

GOLD_ROW_COUNTS = _row_counts_sql(
    {
        "places_intelligence": (_PLACES, PLACES_INTELLIGENCE),
        "location_summary": (_PLACES, LOCATION_SUMMARY),
        "places_by_type": (_PLACES, PLACES_BY_TYPE),
        "top_rated_places": (_PLACES, TOP_RATED_PLACES),
        "nearest_places": (_PLACES, NEAREST_PLACES),
        "travel_analysis": (_ROUTES, TRAVEL_ANALYSIS),
        "geocoder_enriched": (_GEOCODES, GEOCODER_ENRICHED),
    }
)

_RESULT_LIMIT = "3 * if(max_result_count BETWEEN 1 AND 20, max_result_count, 20)"


def _nearby_results_sql(searches_sql: str) -> str:
    """Return SQL for the top-ranked nearby places per search. The input must have a ``centre`` column."""
    included, excluded = (
        f"[trim(entry) FOR entry IN string_split(coalesce({column}, ''), ',') IF trim(entry) <> '']"
        for column in ("included_types", "excluded_types")
    )
    return f"""
        SELECT search_id, place_id, row_number() OVER (
                   PARTITION BY search_id
                   ORDER BY if(upper(rank_preference) = 'DISTANCE', distance_m, -user_rating_count) NULLS LAST, place_id
               ) AS result_rank, distance_m
        FROM (
            SELECT *, {_distance_km_sql("centre", "spot")} * 1000 AS distance_m
            FROM (SELECT *, {included} AS included, {excluded} AS excluded FROM ({searches_sql})),
                 (SELECT place_id, spot, coalesce(types, []) AS types, user_rating_count FROM ({_PLACES}))
        )
        WHERE distance_m <= radius AND NOT isnan(radius)
          AND (len(included) = 0 OR list_has_any(types, included)) AND NOT list_has_any(types, excluded)
        QUALIFY result_rank <= {_RESULT_LIMIT}"""


NEARBY_RESULTS = _nearby_results_sql(f"""
    SELECT *, {_coordinates_sql("latitude", "longitude")} AS centre
    FROM place_searches WHERE location_address IS NULL AND text_query IS NULL""")

SEARCH_CENTRES = f"""
    SELECT search_id,
           CASE WHEN status IS NULL THEN 'not_asked'
                WHEN status <> 'OK' OR coalesce(len(results), 0) = 0 THEN 'no_results'
                WHEN point.lat IS NULL OR point.lng IS NULL THEN 'no_coordinates' ELSE 'found' END AS outcome,
           if(outcome = 'found', results[1].place_id, NULL) AS place_id,
           if(outcome = 'found', point.lat, NULL) AS latitude, if(outcome = 'found', point.lng, NULL) AS longitude
    FROM place_searches LEFT JOIN (
        SELECT *, results[1].geometry.location AS point FROM geocode_responses WHERE status IN ('OK', 'ZERO_RESULTS')
        {first_row_per_key("lower(trim(address, ' '))", "request_id DESC")}
    ) ON lower(trim(address, ' ')) = lower(trim(location_address, ' '))
    WHERE location_address IS NOT NULL"""


def _fill_template(template: str, column: str) -> str:
    slug = f"trim(regexp_replace(lower({column}), '[^a-z0-9]+', '_', 'g'), '_')"
    return f"coalesce(replace(replace({template}, '{{{column}_slug}}', {slug}), '{{{column}}}', {column}), {template})"


_ADDRESS_SEARCHES = f"""
    SELECT s.*, {_coordinates_sql("c.latitude", "c.longitude")} AS centre
    FROM place_searches s JOIN ({SEARCH_CENTRES}) c USING (search_id)
    WHERE s.latitude IS NULL AND s.longitude IS NULL AND text_query IS NULL"""

PLACES_BY_DESTINATION = f"""
    SELECT if(table_template <> '', {_fill_template(_fill_template("table_template", "location_address"), "included_types")},
              'places_' || search_id) AS destination,
           place_id, count(*) AS search_count, min(result_rank) AS best_rank
    FROM ({_nearby_results_sql(_ADDRESS_SEARCHES)}) JOIN place_searches USING (search_id) GROUP BY ALL"""


def _tokenize(text: str) -> str:
    return rf"[lower(word) FOR word IN regexp_extract_all({text}, '[\pL\pN]+')]"


TEXT_RESULTS = f"""
    SELECT search_id, place_id, len([1 FOR word IN words IF list_contains(terms, word)]) AS score,
           row_number() OVER (PARTITION BY search_id ORDER BY score DESC, user_rating_count DESC NULLS LAST, place_id)
               AS result_rank
    FROM (SELECT *, {_tokenize("text_query")} AS terms FROM place_searches WHERE radius IS NULL AND len(terms) > 0)
    JOIN (
        SELECT *, {_tokenize("concat_ws(' ', name, formatted_address, array_to_string(types, ' '))")} AS words
        FROM ({_PLACES})
    ) ON list_has_all(words, terms)
    WHERE (included_type IS NULL OR list_contains(types, included_type))
      AND (min_rating IS NULL OR (rating >= min_rating AND NOT isnan(rating)))
      AND (open_now IS NOT TRUE OR current_opening_hours.open_now)
    QUALIFY result_rank <= {_RESULT_LIMIT}"""

NEAREST_GAS_STATIONS = f"""
    SELECT g.place_id AS geocode_id, s.place_id AS station_id,
           row_number() OVER (PARTITION BY g.place_id ORDER BY {_distance_km_sql("g.spot", "s.spot")}, s.place_id) AS nearness_rank,
           {_distance_km_sql("g.spot", "s.spot")} AS distance_km
    FROM ({_GEOCODES}) g, ({_PLACES}) s
    WHERE list_contains(s.types, 'gas_station') AND distance_km <= 50 QUALIFY nearness_rank <= 3"""

NEAREST_STREET_ADDRESSES = f"""
    SELECT p.place_id, g.place_id AS geocode_id, g.formatted_address, {_distance_km_sql("p.spot", "g.spot")} * 1000 AS distance_m
    FROM ({_PLACES}) p
    LEFT JOIN (SELECT * FROM ({_GEOCODES}) WHERE list_contains(types, 'street_address')) g
      ON {_distance_km_sql("p.spot", "g.spot")} <= 1
    {first_row_per_key("p.place_id", "distance_m, g.place_id")}"""

PLACE_COMPETITION = f"""
    WITH rated AS (
        SELECT place_id, primary_type, spot, if(isfinite(rating), rating, NULL) AS rating
        FROM ({_PLACES}) WHERE spot IS NOT NULL AND primary_type IS NOT NULL
    )
    SELECT p.place_id, p.primary_type, count(r.place_id) AS rival_count, avg(r.rating) AS avg_rival_rating,
           count(*) FILTER (r.rating > p.rating) AS better_rival_count
    FROM rated p LEFT JOIN rated r
      ON r.primary_type = p.primary_type AND r.place_id <> p.place_id AND {_distance_km_sql("p.spot", "r.spot")} <= 0.5
    GROUP BY ALL"""

STRAIGHT_LINE_MATRIX = f"""
    WITH spots AS (
        SELECT formatted_address, arg_min(spot, place_id) AS spot FROM ({_GEOCODES}) WHERE spot IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT *, unnest(range(len(destination_addresses))) AS destination_index
        FROM (SELECT *, unnest(range(len(origin_addresses))) AS origin_index FROM route_responses WHERE status = 'OK')
    )
    SELECT {_ROUTE_KEY}, {_distance_km_sql("o.spot", "d.spot")} AS straight_km,
           matrix_rows[origin_index + 1].elements[destination_index + 1].distance.value / 1000 AS road_km,
           road_km / nullif(straight_km, 0) AS detour_ratio
    FROM pairs
    LEFT JOIN spots o ON o.formatted_address = origin_addresses[origin_index + 1]
    LEFT JOIN spots d ON d.formatted_address = destination_addresses[destination_index + 1]"""

DRIVING_LEGS = f"""
    SELECT origin_address AS source, destination_address AS target, min(duration.value) AS seconds FROM ({_ROUTES})
    WHERE coalesce(travel_mode, 'driving') = 'driving' AND status = 'OK' AND duration.value >= 0
      AND source <> '' AND target <> '' AND source <> target
    GROUP BY ALL"""

BEST_SITES = f"""
    WITH surroundings AS (
        SELECT g.place_id AS geocode_id, g.formatted_address, count(*) FILTER (NOT is_rival) AS nearby_places,
               count(*) FILTER (is_rival) AS rival_count, sum(if(is_rival, 0, strength))::DOUBLE / 3.5 AS attraction,
               sum(if(is_rival, strength, 0))::DOUBLE / 3.5 AS rivalry
        FROM ({_GEOCODES}) g JOIN (
            SELECT spot, primary_type IS NOT DISTINCT FROM 'cafe' AS is_rival,
                   least(greatest(if(isfinite(rating), rating, 3.5), 1), 5)::DECIMAL(3, 2) AS strength
            FROM ({_PLACES})
        ) p ON {_distance_km_sql("g.spot", "p.spot")} <= 1
        GROUP BY ALL
    ), scored AS (
        SELECT s.*, coalesce(drives, 0) AS catchment,
               {round_half_up("attraction / (1 + rivalry) * (1 + ln(1 + catchment))", 4)} AS site_score
        FROM surroundings s
        LEFT JOIN (SELECT target, count(*) AS drives FROM ({DRIVING_LEGS}) WHERE seconds <= 900 GROUP BY target)
          ON target = formatted_address
    )
    SELECT *, row_number() OVER (ORDER BY site_score DESC, geocode_id) AS site_rank
    FROM scored QUALIFY site_rank <= 100"""

QUICKEST_DESTINATIONS = f"""
    SELECT mode AS travel_mode, origin_address,
           row_number() OVER (PARTITION BY mode, origin_address ORDER BY seconds, destination_address) AS time_rank,
           destination_address, seconds AS duration_seconds
    FROM (
        SELECT *, coalesce(travel_mode, 'driving') AS mode, duration.value AS seconds FROM ({_ROUTES})
        WHERE status = 'OK' AND seconds >= 0 AND destination_address <> ''
          AND origin_address NOT IN ('', destination_address)
        {first_row_per_key("mode, origin_address, destination_address", f"row({_ROUTE_KEY}) DESC")}
    ) QUALIFY time_rank <= 3"""

BY_JOB = {
    "places_snapshot_diff": PLACE_CHANGES,
    "places_snapshot_history": PLACE_HISTORY,
    "places_snapshot_sync": SYNCED_PLACES,
    "geocode_sync": SYNCED_GEOCODES,
    "route_matrix_append": APPENDED_ROUTES,
    "places_address_components": PLACES_ADDRESS_COMPONENTS,
    "places_types": PLACES_TYPES,
    "places_opening_hours": PLACES_OPENING_HOURS,
    "geocoder_flattened": GEOCODER_FLATTENED,
    "geocoder_address_components": GEOCODER_ADDRESS_COMPONENTS,
    "geocoder_address_parsed": GEOCODER_ADDRESS_PARSED,
    "geocoder_enriched": GEOCODER_ENRICHED,
    "distance_matrix_flattened": DISTANCE_MATRIX_FLATTENED,
    "travel_analysis": TRAVEL_ANALYSIS,
    "congested_routes": CONGESTED_ROUTES,
    "places_intelligence": PLACES_INTELLIGENCE,
    "location_summary": LOCATION_SUMMARY,
    "places_by_type": PLACES_BY_TYPE,
    "top_rated_places": TOP_RATED_PLACES,
    "nearest_places": NEAREST_PLACES,
    "top_rated_within_5km": TOP_RATED_WITHIN_5KM,
    "silver_layer_build": SILVER_ROW_COUNTS,
    "gold_layer_build": GOLD_ROW_COUNTS,
    "places_nearby_search": NEARBY_RESULTS,
    "search_center_lookup": SEARCH_CENTRES,
    "places_matrix_fan_out": PLACES_BY_DESTINATION,
    "places_text_search": TEXT_RESULTS,
    "nearest_gas_stations": NEAREST_GAS_STATIONS,
    "reverse_geocode_places": NEAREST_STREET_ADDRESSES,
    "place_competition": PLACE_COMPETITION,
    "straight_line_matrix": STRAIGHT_LINE_MATRIX,
    "site_selection": BEST_SITES,
    "quickest_destinations": QUICKEST_DESTINATIONS,
}
