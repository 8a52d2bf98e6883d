"""DuckDB expressions shared by the ``expected_sql`` modules. Not used by any job."""

NUMERIC_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
OPTIONAL_MILLISECONDS = r"(\.\d{3})?"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp with time zone to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str, fraction_pattern: str = "") -> str:
    """Parse an ISO 8601 timestamp such as ``2025-01-31T09:30:00Z``; NULL if invalid."""
    is_valid = f"regexp_full_match({text}, '{DATE_PATTERN}T{TIME_PATTERN}{fraction_pattern}Z') AND NOT starts_with({text}, '0000')"
    return f"CASE WHEN {is_valid} THEN try_cast(rtrim({text}, 'Z') AS TIMESTAMP) END"


def kind(value: str) -> str:
    """Get the JSON type of a value; 'NULL' for both null and missing values."""
    return f"coalesce(json_type({value}), 'NULL')"


def json_string(value: str) -> str:
    """Extract a JSON string; NULL for other types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def json_integer(value: str) -> str:
    """Extract a JSON integer; NULL for other types."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast(({value}) ->> '$' AS BIGINT) END"


def json_boolean(value: str) -> str:
    """Extract a JSON boolean; NULL for other types."""
    return f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN (({value}) ->> '$') = 'true' END"


def json_id(value: str) -> str:
    """Extract a JSON string or number as text; NULL for other types."""
    return f"CASE WHEN json_type({value}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value}) ->> '$' END"


def json_list(value: str) -> str:
    """Extract the elements of a JSON array; NULL for other types."""
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def truncate_to_integer(value: str) -> str:
    """Truncate a number or numeric string toward zero; NULL for other values."""
    text = f"(({value}) ->> '$')"
    truncated = f"try_cast(trunc(try_cast({text} AS DECIMAL(38, 18))) AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match({text}, '{NUMERIC_PATTERN}') THEN {truncated} END"
    )


def is_integer_compatible(value: str) -> str:
    """Check whether a value is null, missing or convertible to an integer."""
    return f"({kind(value)} = 'NULL' OR {truncate_to_integer(value)} IS NOT NULL)"


def is_struct_compatible(value: str) -> str:
    """Check whether a value is null, missing or a non-empty object."""
    return f"({kind(value)} = 'NULL' OR ({kind(value)} = 'OBJECT' AND len(json_keys({value})) > 0))"


def page_records(
    condition: str, list_path: str = "'$'", pages_table: str = "api_pages"
) -> str:
    """Unnest the record list of each successful page into objects ``r`` with their ``position``."""
    elements = json_list(f"json_extract(try_cast(body AS JSON), {list_path})")
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (listed), generate_subscripts(listed, 1) - 1 AS position, unnest(listed) AS r
            FROM (SELECT * EXCLUDE (body), {elements} AS listed FROM {pages_table} WHERE http_status = 200 AND {condition})
        ) WHERE json_type(r) = 'OBJECT'"""


def slugify(text: str) -> str:
    """Normalize text for use in a destination name."""
    return f"trim(regexp_replace(lower({text}), '[^a-z0-9]+', '_', 'g'), '_')"


def first_row_per_key(keys: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def round_half_up(value: str, scale: int) -> str:
    """Round a double half away from zero using its shortest decimal representation; NULL if not finite."""
    return f"round(try_cast(({value})::VARCHAR AS DECIMAL(38, 20)), {scale})::DOUBLE"
