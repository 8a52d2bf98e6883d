"""Schemas of the landing zone tables, where connectors store raw API responses."""

_LOCALIZED_TEXT = "struct<text: string, language_code: string>"
_POINT = "struct<latitude: double, longitude: double>"
_WEEK_TIME = "struct<day: bigint, hour: bigint, minute: bigint>"
_OPENING_HOURS = f"""struct<open_now: boolean, periods: array<struct<open: {_WEEK_TIME}, close: {_WEEK_TIME}>>,
    weekday_descriptions: array<string>>"""
_PLUS_CODE = "struct<global_code: string, compound_code: string>"
_LAT_LNG = "struct<lat: double, lng: double>"
_BOUNDING_BOX = f"struct<northeast: {_LAT_LNG}, southwest: {_LAT_LNG}>"
_MEASURE = "struct<value: bigint, text: string>"

# Boolean place attributes: top-level columns, and fields nested in structs.
PLACE_FLAGS = """
    takeout delivery dine_in reservable serves_breakfast serves_lunch serves_dinner serves_brunch serves_beer
    serves_wine serves_vegetarian_food outdoor_seating live_music menu_for_children good_for_children allows_dogs
    good_for_groups good_for_watching_sports""".split()
PLACE_FLAG_GROUPS = {
    "accessibility_options": "wheelchair_parking wheelchair_entrance wheelchair_restroom wheelchair_seating".split(),
    "parking_options": """free_parking paid_parking free_street_parking paid_street_parking valet_parking
        free_garage_parking paid_garage_parking""".split(),
    "payment_options": "accepts_credit_cards accepts_debit_cards accepts_cash_only accepts_nfc".split(),
}


def _boolean_fields(names: list[str]) -> str:
    return ", ".join(f"{name} boolean" for name in names)


_FLAG_GROUPS = ", ".join(
    f"{group} struct<{_boolean_fields(flags)}>"
    for group, flags in PLACE_FLAG_GROUPS.items()
)

# The sequence column of each table, which numbers its rows in ingestion order.
SEQUENCE_COLUMNS = {
    "usage_lines": "line_id",
    **dict.fromkeys(("api_pages", "catalogue_pages"), "page_id"),
    "contact_writes": "write_id",
    **dict.fromkeys(
        ("ticket_feed", "ticket_events", "crm_records", "place_snapshots"), "row_id"
    ),
    **dict.fromkeys(("geocode_responses", "route_responses"), "request_id"),
}
# Help desk tables may contain duplicate rows with the same sequence number; in all other tables it is unique.
UNIQUE_SEQUENCE_COLUMNS = {
    table: column
    for table, column in SEQUENCE_COLUMNS.items()
    if not table.startswith("ticket_")
}

_PAGES_SCHEMA = """
    page_id bigint, fetched_at timestamp, source_name string, resource string, account string, parent_number bigint,
    sync_id bigint, page_no bigint, request_url string, http_status bigint, link_header string, body string"""

LANDING_SCHEMAS = {
    "usage_lines": """
        line_id bigint, fetched_at timestamp, project_id bigint, from_date date, to_date date, http_status bigint,
        line string""",
    "cohort_members": "cohort_id bigint, sync_no bigint, distinct_id string, generated_timestamp bigint",
    "ticket_feed": """
        row_id bigint, fetched_at timestamp, ticket_id bigint, organization_id bigint, requester_id bigint,
        assignee_id bigint, ticket_type string, status string, priority string, subject string, description string,
        tags array<string>, via struct<channel: string>, custom_fields array<struct<id: bigint, value: string>>,
        satisfaction_rating struct<score: string, comment: string>, created_at string, updated_at string""",
    "ticket_events": """
        row_id bigint, fetched_at timestamp, event_id bigint, ticket_id bigint, created_at string, updated_at string,
        child_events array<struct<id: bigint, event_type: string, author_id: bigint, body: string, public: boolean,
            status: string, created_at: string>>""",
    "crm_records": """
        row_id bigint, fetched_at timestamp, object_type string, record_id string, created_at string,
        updated_at string, archived boolean, archived_at string, properties string, associations string""",
    "crm_properties": "object_type string, property_name string, property_type string, caption string",
    "contact_writes": """
        write_id bigint, written_at timestamp, email string, firstname string, lastname string, phone string,
        jobtitle string, company string""",
    "api_pages": _PAGES_SCHEMA,
    "catalogue_pages": _PAGES_SCHEMA,
    "source_tables": """
        table_name string, source_name string, resource string, landed_in string, ingestion_type string,
        primary_keys array<string>, cursor_field string,
        properties array<struct<property_name: string, property_type: string, caption: string>>""",
    "address_queries": "query_id bigint, address string",
    "place_snapshots": f"""
        row_id bigint, fetched_at timestamp, sync_no bigint, place_id string, display_name {_LOCALIZED_TEXT},
        formatted_address string, short_formatted_address string, adr_format_address string,
        address_components array<struct<long_text: string, short_text: string, types: array<string>,
            language_code: string>>,
        location {_POINT}, viewport struct<low: {_POINT}, high: {_POINT}>, types array<string>, primary_type string,
        primary_type_display_name {_LOCALIZED_TEXT}, business_status string, price_level string, rating double,
        user_rating_count bigint, utc_offset_minutes bigint, current_opening_hours {_OPENING_HOURS},
        regular_opening_hours {_OPENING_HOURS}, editorial_summary {_LOCALIZED_TEXT}, maps_uri string, website_uri string,
        international_phone_number string, national_phone_number string, icon_mask_base_uri string,
        icon_background_color string, plus_code {_PLUS_CODE}, {_boolean_fields(PLACE_FLAGS)}, {_FLAG_GROUPS}""",
    "geocode_responses": f"""
        request_id bigint, fetched_at timestamp, address string, status string,
        results array<struct<place_id: string, formatted_address: string,
            address_components: array<struct<long_name: string, short_name: string, types: array<string>>>,
            geometry: struct<location: {_LAT_LNG}, location_type: string, viewport: {_BOUNDING_BOX}, bounds: {_BOUNDING_BOX}>,
            types: array<string>, partial_match: boolean, plus_code: {_PLUS_CODE},
            postcode_localities: array<string>>>""",
    "route_responses": f"""
        request_id bigint, fetched_at timestamp, travel_mode string, status string, origin_addresses array<string>,
        destination_addresses array<string>,
        matrix_rows array<struct<elements: array<struct<status: string, distance: {_MEASURE}, duration: {_MEASURE},
            duration_in_traffic: {_MEASURE}, fare: struct<currency: string, value: double, text: string>>>>>""",
    "place_searches": """
        search_id bigint, table_template string, location_address string, latitude double, longitude double,
        radius double, included_types string, excluded_types string, rank_preference string, text_query string,
        included_type string, min_rating double, open_now boolean, max_result_count bigint""",
}
