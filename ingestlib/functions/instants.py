"""Cursor timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    rlike,
    timestamp_add,
    translate,
    trunc,
    when,
)

YEAR = r"(?!0000)\d{4}"
DAY = rf"{YEAR}-\d\d-\d\d"
TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Regexes for the UTC cursor timestamp formats that sources use.
ISO_SECONDS = rf"{DAY}T{TIME_OF_DAY}Z"
ISO_MILLISECONDS = rf"{DAY}T{TIME_OF_DAY}(?:\.\d{{3}})?Z"
ISO_LOOSE = rf"{DAY}(?: {TIME_OF_DAY}|T{TIME_OF_DAY}(?:\.\d{{1,6}})?Z?)"

SECONDS_PER_DAY = 86_400


def parse_utc_timestamp(text: Column | str, pattern: str = ISO_SECONDS) -> Column:
    """Parse a UTC timestamp that fully matches ``pattern``; truncated, padded or invalid input yields NULL."""
    with_zone = concat(btrim(text, lit("Z")), lit("Z"))
    return when(rlike(text, lit(rf"^{pattern}\z")), with_zone).try_cast("timestamp_ltz")


def timestamp_literal(iso_text: str) -> Column:
    """Build a timestamp literal from an ISO date or datetime, defaulting to UTC if it has no time zone."""
    dt = datetime.fromisoformat(iso_text)
    return lit(dt.replace(tzinfo=dt.tzinfo or timezone.utc).isoformat()).cast(
        "timestamp_ltz"
    )


def format_iso_timestamp(epoch_seconds: Column) -> Column:
    """Format epoch seconds as an ISO 8601 UTC string, e.g. ``2025-01-31T09:30:00Z``."""
    timestamp_ntz = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(translate(timestamp_ntz.cast("string"), " ", "T"), lit("Z"))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or NULL if out of range."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Truncate epoch seconds to the first day of the UTC month."""
    return trunc(utc_date(epoch_seconds), "month")


def utc_hour(epoch_seconds: Column) -> Column:
    """Extract the UTC hour (0-23) from epoch seconds."""
    return floor(pmod(epoch_seconds, SECONDS_PER_DAY) / 3600)
