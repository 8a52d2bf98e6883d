"""Explode landed API pages into one row per record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ingestlib.functions.json_values import Json
from ingestlib.functions.sql import literal
from ingestlib.functions.text import extract_next_link
from ingestlib.operators.conform import (
    DOCUMENT,
    PARSED,
    VIOLATIONS,
    RecordSchema,
    conform,
    parse_json,
)
from ingestlib.operators.rejects import RAW_RECORD, REJECT_REASON, flag_rejects

RECORD = Json(PARSED)
RECORD_JSON = f"to_json({PARSED})"
PAGE_ORDER = ("page_id", "position")
LISTING_COLUMNS = ("source_name", "resource", "account", "sync_id")


def root_array_envelope() -> str:
    """Return the envelope for a response body that is a top-level array of records."""
    return DOCUMENT.elements


def single_record_envelope() -> str:
    """Return the envelope for a response body that is a single record."""
    return f"if({DOCUMENT.is_object}, array({DOCUMENT.whole}), NULL)"


def fixed_key_envelope(key: str) -> str:
    """Return the envelope for a response body with its records under a fixed key."""
    return DOCUMENT[key].elements


def column_key_envelope(key_col: str) -> str:
    """Return the envelope for a response body with its records under the key given by the page's ``key_col``."""
    return DOCUMENT.named_by(key_col).elements


def conditional_envelope(
    column: str, envelopes: Mapping[str, str], default: str = "NULL"
) -> str:
    """Select an envelope by the value of a page column. By default, pages with unmapped values are unreadable."""
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {envelope}"
        for value, envelope in envelopes.items()
    )
    return f"CASE {column} {when_clauses} ELSE {default} END"


def explode_pages(
    pages_df: DataFrame, envelope: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record, with ``page_id``, ``passthrough_cols``, ``position`` and the parsed ``RECORD``.

    Invalid input is never dropped. Failed calls, bodies without the record array and non-object
    elements each produce a row that is flagged for quarantine and retains the raw text.
    """
    parsed_df = parse_pages(pages_df).selectExpr(
        "page_id", *passthrough_cols, "http_status", "body", f"{envelope} AS _records"
    )
    exploded_df = parsed_df.selectExpr(
        "page_id",
        *passthrough_cols,
        "CASE WHEN http_status <> 200 THEN 'failed_call' WHEN _records IS NULL THEN 'unreadable_page' END AS _fault",
        "if(_records IS NULL, body, NULL) AS _body",
        "_records",
    ).selectExpr(
        "*", f"posexplode(coalesce(_records, array(NULL))) AS (_position, {PARSED})"
    )
    return exploded_df.selectExpr(
        "page_id",
        *passthrough_cols,
        "if(_fault IS NULL, bigint(_position), NULL) AS position",
        f"coalesce(_fault, if({RECORD.is_object}, NULL, 'not_an_object')) AS {REJECT_REASON}",
        f"if({RECORD.is_object}, NULL, coalesce(_body, {RECORD_JSON})) AS {RAW_RECORD}",
        PARSED,
    )


def extract_typed_records(
    pages_df: DataFrame,
    envelope: str,
    schema: RecordSchema,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``explode_pages`` and conform each record to ``schema``, flagging records with violations as rejects."""
    records_df = conform(
        explode_pages(pages_df, envelope, passthrough_cols), RECORD, schema
    )
    if VIOLATIONS not in records_df.columns:
        return records_df
    return flag_rejects(
        records_df, {"schema_violation": f"size({VIOLATIONS}) > 0"}, RECORD_JSON
    )


def get_link_status(
    pages_df: DataFrame, is_readable: str = DOCUMENT.is_list
) -> DataFrame:
    """Return the fetch status of each ``url`` in a listing paginated with Link headers.

    The status columns are ``is_announced`` (a readable page has the URL as its next link),
    ``is_landed`` (it returned a readable page), ``is_first`` (it landed as page 1) and
    ``failed_attempts``. By default, a page is readable if its body is a top-level array.
    """
    parsed_df = parse_pages(pages_df).withColumn("_readable", expr(is_readable))
    urls_df = parsed_df.withColumn(
        "_next_url", when(col("_readable"), extract_next_link("link_header"))
    ).selectExpr(
        *LISTING_COLUMNS,
        "_readable",
        "page_no",
        "stack(2, request_url, true, _next_url, false) AS (url, _requested)",
    )
    return (
        urls_df.filter("url IS NOT NULL")
        .groupBy(*LISTING_COLUMNS, "url")
        .agg(
            expr("bool_or(NOT _requested) AS is_announced"),
            expr("bool_or(_requested AND _readable) AS is_landed"),
            expr("bool_or(_requested AND _readable AND page_no = 1) AS is_first"),
            expr("count_if(_requested AND NOT _readable) AS failed_attempts"),
        )
    )


def get_listing_status(
    pages_df: DataFrame, is_readable: str = DOCUMENT.is_list
) -> DataFrame:
    """Return one row per listing, with ``is_complete`` true if page 1 and all linked pages landed and are readable."""
    is_complete = (
        "bool_or(is_first) AND bool_and(is_landed OR NOT is_announced) AS is_complete"
    )
    return (
        get_link_status(pages_df, is_readable)
        .groupBy(*LISTING_COLUMNS)
        .agg(expr(is_complete))
    )


def get_latest_complete_listings(listings_df: DataFrame) -> DataFrame:
    """Return the latest complete listing per source, resource and account from ``get_listing_status`` output."""
    return (
        listings_df.filter("is_complete")
        .groupBy(*LISTING_COLUMNS[:-1])
        .agg(F.max("sync_id").alias("sync_id"))
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse the bodies of HTTP 200 responses for use in envelope expressions."""
    return parse_json(pages_df, "if(http_status = 200, body, NULL)")
