"""Process landed API pages from all services, regardless of response envelope."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, unix_seconds, when

from ingestlib.functions.convert import only_identifier, only_integer
from ingestlib.functions.instants import format_iso_timestamp, parse_utc_timestamp
from ingestlib.operators import envelopes
from ingestlib.operators.conform import PARSED, RecordSchema
from ingestlib.operators.cursors import next_cursor
from ingestlib.operators.envelopes import PAGE_ORDER, RECORD, RECORD_JSON
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import accepted, reject_counts
from ingestlib.operators.reshape import flatten
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.streaming.flows import load
from ingestlib.workspace import cached

# Location of the records array in each service's response body.
ENVELOPES = {
    "code": envelopes.root_array_envelope(),
    "payments": envelopes.fixed_key_envelope("data"),
    "desk": envelopes.column_key_envelope("resource"),
    "people": envelopes.fixed_key_envelope("results"),
}
ANY_ENVELOPE = envelopes.conditional_envelope("source_name", ENVELOPES)
RECORD_KEY = f"""CASE resource
    WHEN 'commits' THEN {only_identifier(RECORD["sha"])}
    WHEN 'profiles' THEN {only_identifier(RECORD["$distinct_id"])}
    ELSE {only_identifier(RECORD["id"])} END"""

CURSOR_KEY = ["resource", "account"]
# Resources that support incremental sync, grouped by cursor type.
CURSOR_KINDS = {
    "updated_with_lookback": ("issues", "pulls"),
    "authored": ("commits",),
    "created": ("customers", "charges", "refunds", "invoices"),
    "updated_seconds": ("users",),
    "last_page": ("articles",),
}
CURSOR_SCHEMA = RecordSchema(
    "updated_at string, created bigint, commit struct<author: struct<date: string>>",
    rules={"created": only_integer},
    checked=(),
)


def unpack_envelopes(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the records from all pages to ``api_records`` as JSON, tagged with resource and account.

    Failed or unparseable pages and non-object elements are quarantined and
    counted in ``api_record_rejects``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    metadata_columns = ("source_name", "resource", "account")
    records = envelopes.explode_pages(
        read_table(spark, landing, "api_pages"), ANY_ENVELOPE, metadata_columns
    )
    derived_columns = {
        "record_key": RECORD_KEY,
        "field_count": f"bigint(size({RECORD.keys}))",
        "record_json": RECORD_JSON,
    }
    table = warehouse.table("api_records")
    stored_records = load(
        flatten(records, "*", derived_columns).drop(PARSED), table, Table.overwrite
    )
    warehouse.replace("api_record_rejects", reject_counts(table.quarantine.read()))
    return stored_records.select(
        *PAGE_ORDER, *metadata_columns, "record_key", "field_count"
    )


def api_call_health(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize API call outcomes per service and resource, including pages recovered by a retry and pages lost.

    Lost pages mean that a sync ended early. Many rate-limited calls mean that the request rate should be lowered.
    """
    pages = envelopes.parse_pages(read_table(spark, landing, "api_pages"))
    attempts = (
        pages.withColumn("is_readable", expr(f"{ANY_ENVELOPE} IS NOT NULL"))
        .groupBy(*envelopes.LISTING_COLUMNS, "request_url")
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(is_readable) AS readable"),
            expr("count_if(http_status = 429) AS limited"),
        )
    )
    return attempts.groupBy("source_name", "resource").agg(
        F.sum("calls").alias("call_count"),
        expr("sum(calls - readable) AS failed_calls"),
        F.sum("limited").alias("rate_limited_calls"),
        expr("count_if(readable > 0 AND readable < calls) AS recovered_pages"),
        expr("count_if(readable = 0) AS lost_pages"),
    )


def next_cursors(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    kinds: Mapping[str, Sequence[str]] = CURSOR_KINDS,
) -> DataFrame:
    """Compute the next cursor per account and resource, in its service's format, and upsert it into ``cursors``.

    If the landed pages yield no cursor, the stored cursor is retained.
    """
    pages = read_table(spark, landing, "api_pages")
    records = accepted(
        envelopes.extract_typed_records(
            pages, ANY_ENVELOPE, CURSOR_SCHEMA, [*CURSOR_KEY, "page_no"]
        )
    )
    updated_epoch, authored_epoch = (
        unix_seconds(parse_utc_timestamp(path))
        for path in ("updated_at", "commit.author.date")
    )
    cursor_exprs = {
        "updated_with_lookback": format_iso_timestamp(next_cursor(updated_epoch)),
        "authored": format_iso_timestamp(F.max(authored_epoch)),
        "created": F.max("created"),
        "updated_seconds": F.max(updated_epoch),
        "last_page": F.max("page_no"),
    }
    cases = (
        when(col("resource").isin(*names), cursor_exprs[kind].cast("string"))
        for kind, names in kinds.items()
    )
    new_cursors = (
        records.unionByName(pages.select(CURSOR_KEY), allowMissingColumns=True)
        .groupBy(CURSOR_KEY)
        .agg(
            count("page_id").alias("record_count"),
            coalesce(*cases).alias("next_cursor"),
        )
    )
    table = resolve_warehouse(spark, warehouse).table("cursors")
    if table.exists():
        joined = lookup_join(
            new_cursors,
            table.read().selectExpr(*CURSOR_KEY, "next_cursor AS stored_cursor"),
            CURSOR_KEY,
        )
        new_cursors = joined.withColumn(
            "next_cursor", coalesce("next_cursor", "stored_cursor")
        ).drop("stored_cursor")
    with cached(new_cursors):
        table.replace_groups(new_cursors, new_cursors.select(CURSOR_KEY))
    return table.read()
