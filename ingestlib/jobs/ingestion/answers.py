"""Convert API responses into rows for the landing tables that are not stored as raw pages.

Each row keeps its source ``page_id`` and ``position``, and is assigned its sequence number on write.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode_outer, split
from pyspark.sql.types import ArrayType, DataType, StructType

from ingestlib.functions.convert import only_identifier
from ingestlib.operators.conform import JSON_KEY, RecordSchema
from ingestlib.operators.envelopes import (
    PAGE_ORDER,
    RECORD,
    fixed_key_envelope,
    single_record_envelope,
    explode_pages,
)
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import with_row_number
from ingestlib.operators.rejects import accepted
from ingestlib.operators.reshape import flatten
from ingestlib.sinks.warehouse import Warehouse
from ingestlib.sources.landing import is_landed, stream_table, table_path
from ingestlib.sources.schemas import (
    SEQUENCE_COLUMNS,
    LANDING_SCHEMAS,
    PLACE_FLAG_GROUPS,
)
from ingestlib.streaming.flows import process_available_batches
from ingestlib.workspace import run_concurrently


def ticket_rows(pages: DataFrame) -> DataFrame:
    """Extract ``ticket_feed`` rows from the help desk's ticket pages."""
    records = _records(
        pages,
        "source_name = 'desk' AND resource = 'tickets'",
        fixed_key_envelope("tickets"),
    )
    return _to_landing_schema(
        records, "ticket_feed", {}, {"ticket_id": "id", "ticket_type": "type"}
    )


def ticket_event_rows(pages: DataFrame) -> DataFrame:
    """Extract ``ticket_events`` rows from the help desk's event pages."""
    records = _records(
        pages,
        "source_name = 'desk' AND resource = 'ticket_events'",
        fixed_key_envelope("ticket_events"),
    )
    return _to_landing_schema(records, "ticket_events", {}, {"event_id": "id"})


def crm_rows(pages: DataFrame) -> DataFrame:
    """Extract ``crm_records`` rows from CRM pages of any object type, including archived records."""
    records = _records(pages, "source_name = 'crm'", fixed_key_envelope("results"))
    return _to_landing_schema(
        records,
        "crm_records",
        {"object_type": "resource"},
        {"record_id": "id"},
        _to_camel_case,
    )


def place_rows(pages: DataFrame) -> DataFrame:
    """Extract ``place_snapshots`` rows from place search responses. Each sync is one snapshot."""
    records = _records(
        pages,
        "source_name = 'maps' AND resource = 'places'",
        fixed_key_envelope("places"),
    )
    field_mapping = {"place_id": "id", "maps_uri": "google_maps_uri"}
    field_mapping |= {
        flag: flag.replace("_", "_accessible_")
        for flag in PLACE_FLAG_GROUPS["accessibility_options"]
    }
    return _to_landing_schema(
        records,
        "place_snapshots",
        {"sync_no": "sync_id"},
        field_mapping,
        _to_camel_case,
    )


def geocode_rows(pages: DataFrame) -> DataFrame:
    """Extract ``geocode_responses`` rows, each with the requested address."""
    responses = _records(
        pages,
        "source_name = 'maps' AND resource = 'geocoder'",
        single_record_envelope(),
    )
    return _to_landing_schema(
        responses, "geocode_responses", {"address": _asked("address")}
    )


def route_rows(pages: DataFrame) -> DataFrame:
    """Extract ``route_responses`` rows, each with the requested travel mode."""
    responses = _records(
        pages,
        "source_name = 'maps' AND resource = 'distance_matrix'",
        single_record_envelope(),
    )
    return _to_landing_schema(
        responses,
        "route_responses",
        {"travel_mode": _asked("mode")},
        {"matrix_rows": "rows"},
    )


def member_rows(pages: DataFrame) -> DataFrame:
    """Extract ``cohort_members`` rows from cohort profile pages. Each sync is one snapshot."""
    records = _records(
        pages,
        "source_name = 'people' AND resource = 'cohort_members'",
        fixed_key_envelope("results"),
    )
    column_exprs = {
        "cohort_id": "parent_number",
        "sync_no": "sync_id",
        "distinct_id": only_identifier(RECORD["$distinct_id"]),
        "generated_timestamp": "unix_millis(fetched_at)",
    }
    return _to_landing_schema(records, "cohort_members", column_exprs)


def line_rows(pages: DataFrame) -> DataFrame:
    """Split event exports into ``usage_lines`` rows. For a failed request, the rows contain its error text."""
    exports = pages.filter("source_name = 'export'")
    lines = exports.select(
        "*", posexplode_outer(split("body", "\n")).alias("position", "line")
    )
    column_exprs = {
        name: _asked(name) for name in ("project_id", "from_date", "to_date")
    }
    return _to_landing_schema(
        lines,
        "usage_lines",
        {**column_exprs, "http_status": "http_status", "line": "line"},
    )


ROW_CONVERTERS = {
    "ticket_feed": ticket_rows,
    "ticket_events": ticket_event_rows,
    "crm_records": crm_rows,
    "place_snapshots": place_rows,
    "geocode_responses": geocode_rows,
    "route_responses": route_rows,
    "cohort_members": member_rows,
    "usage_lines": line_rows,
}


def land_answers(spark: SparkSession, landing: str, warehouse: Warehouse) -> None:
    """Append rows from newly fetched pages to their landing tables exactly once, even after a crash.

    Run this only after places and cohorts are fully fetched: records missing from a snapshot are treated as deleted.
    """

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda name: _append_new_rows(ROW_CONVERTERS[name](pages), landing, name),
            ROW_CONVERTERS,
        )

    process_available_batches(
        stream_table(spark, landing, "api_pages"),
        warehouse.table("landed_answers").checkpoint,
        process_batch,
    )


def _append_new_rows(rows: DataFrame, landing: str, name: str) -> None:
    spark = rows.sparkSession
    path = table_path(landing, name)
    sequence_col = SEQUENCE_COLUMNS.get(name)
    max_sequence = 0
    if rows.isEmpty():
        return
    if is_landed(spark, landing, name):
        existing_rows = spark.read.schema(
            f"{LANDING_SCHEMAS[name]}, page_id bigint, position bigint"
        ).parquet(path)
        recent_rows = existing_rows.filter(
            col("page_id") >= rows.agg(F.min("page_id")).first()[0]
        )
        rows = lookup_join(rows, recent_rows, PAGE_ORDER, "anti")
        max_sequence = (
            sequence_col and existing_rows.agg(F.max(sequence_col)).first()[0]
        )
    if sequence_col:
        rows = with_row_number(rows, PAGE_ORDER, sequence_col).withColumn(
            sequence_col, col(sequence_col) + (max_sequence or 0)
        )
    rows.write.parquet(path, mode="append")


def _records(pages: DataFrame, predicate: str, envelope: str) -> DataFrame:
    passthrough_columns = [
        "fetched_at",
        "resource",
        "parent_number",
        "sync_id",
        "request_url",
    ]
    return accepted(
        explode_pages(pages.filter(predicate), envelope, passthrough_columns)
    )


def _to_landing_schema(
    records: DataFrame,
    name: str,
    column_exprs: Mapping[str, str],
    field_mapping: Mapping[str, str] | None = None,
    format_key: Callable[[str], str] = str,
) -> DataFrame:
    """Project records onto a landing schema, using the SQL in ``column_exprs`` or else each column's JSON key."""
    columns = [
        field
        for field in StructType.fromDDL(LANDING_SCHEMAS[name])
        if field.name != SEQUENCE_COLUMNS.get(name)
    ]
    mapped_schema = _rename_fields(
        StructType(columns),
        lambda field_name: format_key(
            (field_mapping or {}).get(field_name, field_name)
        ),
    )
    values = RecordSchema(mapped_schema).values(RECORD)
    for column in columns:
        if expr := {"fetched_at": "fetched_at", **column_exprs}.get(column.name):
            values[column.name] = (
                f"try_cast({expr} AS {column.dataType.simpleString()})"
            )
    return flatten(records, values, "page_id", {"position": "bigint(position)"})


def _rename_fields(data_type: DataType, to_json_key: Callable[[str], str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields(data_type.elementType, to_json_key))
    if not isinstance(data_type, StructType):
        return data_type
    mapped_schema = StructType()
    for field in data_type:
        mapped_schema.add(
            field.name,
            _rename_fields(field.dataType, to_json_key),
            metadata={JSON_KEY: to_json_key(field.name)},
        )
    return mapped_schema


def _to_camel_case(name: str) -> str:
    return re.sub(r"_(.)", lambda match: match[1].upper(), name)


def _asked(parameter: str) -> str:
    return f"try_url_decode(try_parse_url(request_url, 'QUERY', '{parameter}'))"
