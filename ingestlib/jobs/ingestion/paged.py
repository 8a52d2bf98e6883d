"""Parse the catalogue's paged tables into typed rows using their declared schemas.

Values that do not match their field's type are kept in ``misfits``, and undeclared fields at any
nesting depth in ``other_fields``. The output schema never depends on what other data has landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from ingestlib.functions.convert import only_boolean, to_timestamp
from ingestlib.functions.instants import ISO_LOOSE, ISO_SECONDS, parse_utc_timestamp
from ingestlib.jobs.codehost.records import flatten_commit_fields
from ingestlib.jobs.ingestion.catalogue import CHANGED_AT, SCHEMA_VIOLATIONS, PagedTable
from ingestlib.jobs.ingestion.pages import ENVELOPES
from ingestlib.operators import envelopes
from ingestlib.operators.changes import flag_missing_keys
from ingestlib.operators.conform import (
    DOCUMENT,
    PARSED,
    VIOLATIONS,
    RecordSchema,
    conform,
    with_field,
)
from ingestlib.operators.envelopes import PAGE_ORDER, RECORD, RECORD_JSON
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import accepted
from ingestlib.operators.reshape import split_account

OTHER_FIELDS = "other_fields"
TABLE_NAME = "concat(source_name, '.', resource)"
SERVICE_ENVELOPE = envelopes.conditional_envelope(
    "source_name", {**ENVELOPES, "crm": ENVELOPES["people"]}
)

# Per-table fallbacks for responses that do not use their service's envelope.
_ENVELOPES_BY_TABLE = {
    "code.users": f"if({DOCUMENT['id'].is_present}, {envelopes.single_record_envelope()}, NULL)",
    **dict.fromkeys(
        ("people.cohorts", "example.my_table", "example.your_table"),
        envelopes.root_array_envelope(),
    ),
}
_ENVELOPE = f"coalesce({SERVICE_ENVELOPE}, {envelopes.conditional_envelope(TABLE_NAME, _ENVELOPES_BY_TABLE)})"
CRM_RECORD_SCHEMA = RecordSchema(
    """record_id string, created_at string, updated_at string, archived boolean, archived_at string,
    properties string, associations string""",
    rules={"archived": only_boolean},
    checked=(),
)


def filter_table_pages(pages: DataFrame, source_name: str, resource: str) -> DataFrame:
    """Return the pages that belong to one table."""
    return pages.filter(
        (col("source_name") == source_name) & (col("resource") == resource)
    )


def parse_page_records(
    pages: DataFrame, page_columns: Sequence[str] = (), envelope: str = _ENVELOPE
) -> DataFrame:
    """Explode pages into parsed records, adding ``table_name`` and passing through ``page_columns``."""
    tagged_pages = pages.withColumn("table_name", expr(TABLE_NAME))
    return envelopes.explode_pages(
        tagged_pages, envelope, ["table_name", *page_columns]
    )


def build_record_schema(table: PagedTable) -> RecordSchema:
    """Build the declared schema, appending an underscore to names that collide with ingestion metadata columns."""
    struct = StructType()
    for field in StructType.fromDDL(table.fields):
        struct = with_field(
            struct, field.name, field.dataType, ("account", *PAGE_ORDER)
        )
    return RecordSchema(struct)


def typed_rows(pages: DataFrame, table: PagedTable) -> DataFrame:
    """Return a table's typed records with their parent keys.

    Snapshot tables use only each account's latest complete listing. If the table has a cursor,
    ``changed_at`` holds its timestamp. Records with a missing key are flagged.
    """
    table_pages = filter_table_pages(pages, table.source_name, table.resource)
    if table.mode == "snapshot":
        complete_listings = envelopes.get_latest_complete_listings(
            envelopes.get_listing_status(table_pages, f"{_ENVELOPE} IS NOT NULL")
        )
        table_pages = lookup_join(
            table_pages, complete_listings, envelopes.LISTING_COLUMNS, "semi"
        )
    schema = build_record_schema(table)
    df = conform(
        parse_page_records(table_pages, ["account", "parent_number"]), RECORD, schema
    ).withColumnRenamed(VIOLATIONS, SCHEMA_VIOLATIONS)
    df = df.withColumns(
        {OTHER_FIELDS: expr(schema.undeclared(RECORD)), **_derived_columns(table)}
    )
    return flag_missing_keys(df, table.keys, RECORD_JSON).drop(
        PARSED, "table_name", "parent_number"
    )


def crm_records(pages: DataFrame) -> DataFrame:
    """Parse CRM pages into the ``crm_records`` format, with rows identified by page and position."""
    records = accepted(
        parse_page_records(pages.filter("source_name = 'crm'"), ["resource"])
    )
    return (
        conform(records, RECORD, CRM_RECORD_SCHEMA)
        .withColumnRenamed("resource", "object_type")
        .drop(PARSED, "table_name")
    )


def _derived_columns(table: PagedTable) -> dict[str, Column]:
    columns = {}
    if table.source_name == "code":
        columns |= split_account()
    if table.name == "code.reviews":
        columns["pull_number"] = col("parent_number")
    if table.name == "code.commits":
        columns |= flatten_commit_fields()
    if table.cursor:
        cursor = RECORD.at(table.cursor)
        timestamp_format = ISO_LOOSE if table.source_name == "people" else ISO_SECONDS
        is_epoch_seconds = table.source_name == "payments"
        columns[CHANGED_AT] = (
            expr(to_timestamp(cursor))
            if is_epoch_seconds
            else parse_utc_timestamp(expr(cursor.text), timestamp_format)
        )
    return columns
