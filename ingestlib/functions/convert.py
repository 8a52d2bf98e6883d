"""Conversion rules that generate Spark SQL to cast JSON values to Spark types.

Rules yield NULL for values they cannot convert. They never raise and are independent of
ANSI mode and the session time zone. The ``to_*`` rules are the lenient defaults for their
types; the others are stricter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampType,
)

from ingestlib.functions.instants import DAY, TIME_OF_DAY, YEAR
from ingestlib.functions.json_values import Json
from ingestlib.functions.sql import sql_lambda, let, literal

ConversionRule = Callable[[Json], str]

# Strings parsed as false (case-insensitive). All other strings are parsed as true.
FALSE_STRINGS = ("false", "f", "no", "n", "0", "")

_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"

# Accepted date formats, as (regex, replacement) pairs that normalize to year-month-day.
DATE_FORMATS = (
    (rf"({YEAR})-(\d\d?)-(\d\d?)", "$1-$2-$3"),
    (rf"(\d\d?)/(\d\d?)/({YEAR})", "$3-$1-$2"),
    (rf"(\d\d?)-(\d\d?)-({YEAR})", "$3-$2-$1"),
    (rf"({YEAR})/(\d\d?)/(\d\d?)", "$1-$2-$3"),
    (rf"({DAY})[T ]{TIME_OF_DAY}(?:\.\d+)?{_ZONE}?", "$1"),
)

# Accepted timestamp formats, as (regex, replacement) pairs that normalize to ISO with an explicit time zone.
TIMESTAMP_FORMATS = (
    (rf"({DAY}[T ]{TIME_OF_DAY}(?:\.\d{{1,6}})?{_ZONE})", "$1"),
    (rf"({DAY}[T ]{TIME_OF_DAY}(?:\.\d{{1,6}})?)", "$1Z"),
    (rf"({DAY})", "$1T00:00:00Z"),
    (rf"({YEAR})/(\d\d)/(\d\d) ({TIME_OF_DAY})", "$1-$2-$3T$4Z"),
)

_NUMERIC = r" *+([+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?) *+"
# Matches zero or values that underflow any decimal. Replaced before casting, since rescaling 1e-999999999 would hang.
_ZERO_OR_UNDERFLOW = r"^[+-]?(?:[0.]++[eE].*|0*+\d{0,9000}+(?:\.\d*+)?[eE]-0*+\d{5,})"
# Matches digits after the 19th significant one. Zeroing them stops a scale-19 decimal rounding up to the next integer.
_EXCESS_DIGIT = r"(^[+-]?[0.]*+(?:\.?\d){19}\.?|(?!^)\G\.?)\d"
_BASE64 = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
_HEX = r"(?:\p{XDigit}{2})*+"
_BYTE_LIST = r"\[(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:,|(?=\])))*+\]"
_MIN_TIMESTAMP = "TIMESTAMP_LTZ '0001-01-01T00:00:00Z'"
_MAX_TIMESTAMP = "TIMESTAMP_LTZ '9999-12-31T23:59:59.999999Z'"


def only_string(value: Json) -> str:
    """Accept only JSON strings."""
    return f"if({value.is_string}, {value.text}, NULL)"


def only_integer(value: Json) -> str:
    """Accept only JSON numbers with no fraction or exponent."""
    return f"if({value.kind} = 'BIGINT', {value.read_as('bigint')}, NULL)"


def only_boolean(value: Json) -> str:
    """Accept only JSON booleans."""
    return f"if({value.kind} = 'BOOLEAN', {value.read_as('boolean')}, NULL)"


def only_identifier(value: Json) -> str:
    """Convert a JSON string or number to a string, since sources send IDs as either type."""
    return f"if({value.is_string} OR {value.is_number}, {value.text}, NULL)"


def exact_integer(value: Json) -> str:
    """Convert an integer or integer string to bigint without truncation."""
    return f"try_cast({value.text} AS bigint)"


def whole_number(value: Json) -> str:
    """Convert a number or numeric string to bigint, truncating toward zero."""
    return parse_integer_text(value.text)


def parse_integer_text(text: str) -> str:
    """Apply the ``whole_number`` conversion to a SQL string expression."""
    truncated = f"regexp_replace({_normalize_decimal_text(text)}, {literal(_EXCESS_DIGIT)}, r'$1\\0')"
    return f"try_cast(try_cast({truncated} AS decimal(38,19)) AS bigint)"


def to_text(value: Json) -> str:
    """Return strings unquoted and serialize other types as compact JSON."""
    return value.text


def to_json_text(value: Json) -> str:
    """Serialize any type as compact JSON, for free-form values that will be parsed downstream."""
    return value.json_text


def to_integer(value: Json, sql_type: str = "bigint") -> str:
    """Like ``whole_number``, but booleans map to 1 and 0, and strings with no decimal point must be plain digits."""
    number = f"if({value.text} RLIKE '^[^.eE]*+[eE]', int({only_boolean(value)}), {whole_number(value)})"
    return f"try_cast({number} AS {sql_type})"


def to_floating(value: Json, sql_type: str = "double") -> str:
    """Convert a number or numeric string to ``sql_type`` if it is in range; booleans map to 1 and 0."""
    number = f"try_cast({_extract_numeric(value.text)} AS {sql_type})"
    return f"if(abs({number}) < double('Infinity'), {number}, CAST({only_boolean(value)} AS {sql_type}))"


def to_decimal(value: Json, precision: int, scale: int) -> str:
    """Convert a number or numeric string to decimal, rounding its exact value half away from zero."""
    return f"try_cast({_normalize_decimal_text(value.text)} AS decimal({precision},{scale}))"


def to_boolean(value: Json) -> str:
    """Map false, zero, empty arrays and objects, and ``FALSE_STRINGS`` to false, and other values to true."""
    false_strings = ", ".join(map(literal, FALSE_STRINGS))
    falsy_values = "'false', '0', '0.0', '-0.0', '[]', '{}'"
    return f"if({value.is_string}, lower({value.text}) NOT IN ({false_strings}), {value.text} NOT IN ({falsy_values}))"


def to_date(value: Json) -> str:
    """Parse a string matching ``DATE_FORMATS``; timestamps keep their date part without time zone conversion."""
    return f"try_cast({_normalize_format(value, DATE_FORMATS)} AS date)"


def to_timestamp(value: Json) -> str:
    """Parse epoch seconds or a string matching ``TIMESTAMP_FORMATS``, limited to years 1 through 9999."""
    from_number = f"timestamp_micros(try_cast(floor({to_decimal(value, 30, 18)} * 1000000) AS bigint))"
    from_text = (
        f"try_cast({_normalize_format(value, TIMESTAMP_FORMATS)} AS timestamp_ltz)"
    )
    return let(
        f"if({value.is_string}, {from_text}, {from_number})",
        lambda ts: f"if({ts} >= {_MIN_TIMESTAMP} AND {ts} <= {_MAX_TIMESTAMP}, {ts}, NULL)",
    )


def detect_binary_encoding(value: Json) -> str:
    """Detect a value's encoding for ``to_binary``: 'base64', 'hex', 'list', 'utf8' or 'invalid'."""
    return f"""CASE
        WHEN {value.is_string} AND {_matches(value, _BASE64)} THEN 'base64'
        WHEN {value.is_string} AND {_matches(value, _HEX)} THEN 'hex'
        WHEN {value.kind} IN ('ARRAY<BIGINT>', 'ARRAY<VOID>') AND {_matches(value, _BYTE_LIST)} THEN 'list'
        WHEN {value.is_list} THEN 'invalid'
        WHEN {value.is_present} THEN 'utf8' END"""


def to_binary(value: Json) -> str:
    """Decode padded base64, hex or a byte array to binary; other non-array values are encoded as UTF-8."""
    byte_to_hex = sql_lambda(lambda byte: f"lpad(hex({byte}), 2, '0')")
    return f"""CASE {detect_binary_encoding(value)}
        WHEN 'base64' THEN unbase64({value.text})
        WHEN 'hex' THEN unhex({value.text})
        WHEN 'list' THEN unhex(array_join(transform({value.read_as("array<int>")}, {byte_to_hex}), ''))
        WHEN 'utf8' THEN CAST({value.text} AS binary) END"""


def get_default_rule(data_type: DataType) -> ConversionRule:
    """Return the default (lenient) conversion rule for a scalar type."""
    match data_type:
        case StringType():
            return to_text
        case IntegralType():
            return partial(to_integer, sql_type=data_type.simpleString())
        case FloatType() | DoubleType():
            return partial(to_floating, sql_type=data_type.simpleString())
        case DecimalType():
            return partial(
                to_decimal, precision=data_type.precision, scale=data_type.scale
            )
        case BooleanType():
            return to_boolean
        case DateType():
            return to_date
        case TimestampType():
            return to_timestamp
        case BinaryType():
            return to_binary
    raise TypeError(f"JSON values cannot be converted to {data_type.simpleString()}.")


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"^{pattern}\z")


def _matches(value: Json, pattern: str) -> str:
    return f"{value.text} RLIKE {_anchor_pattern(pattern)}"


def _extract_numeric(text: str) -> str:
    return f"regexp_extract({text}, {_anchor_pattern(_NUMERIC)})"


def _normalize_decimal_text(text: str) -> str:
    return (
        f"regexp_replace({_extract_numeric(text)}, {literal(_ZERO_OR_UNDERFLOW)}, '0')"
    )


def _normalize_format(value: Json, formats: tuple[tuple[str, str], ...]) -> str:
    branches = " ".join(
        f"WHEN {_matches(value, regex)} THEN regexp_replace({value.text}, {_anchor_pattern(regex)}, '{replacement}')"
        for regex, replacement in formats
    )
    return f"CASE {branches} END"
