"""Validate each source table against its declared primary keys, cursor field, ingestion type and schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from ingestlib.functions.convert import only_boolean
from ingestlib.functions.json_values import Json
from ingestlib.functions.sql import identifier, let, literal, named_struct
from ingestlib.jobs.analytics.events import EVENT_KEY, INTEGER_KEYS, STANDARD_KEYS
from ingestlib.jobs.helpdesk.feeds import comment_changes
from ingestlib.jobs.ingestion import paged
from ingestlib.jobs.ingestion.catalogue_source import (
    PAGE_TABLES,
    crm_properties,
    read_declared_tables,
)
from ingestlib.jobs.ingestion.record_schemas import SCHEMAS_BY_SOURCE
from ingestlib.jobs.maps.raw import geocode_changes, route_elements
from ingestlib.operators.conform import DOCUMENT, RecordSchema, parse_json
from ingestlib.operators.envelopes import RECORD
from ingestlib.operators.quality import TableExpectation, check_schema, has_path
from ingestlib.operators.rejects import accepted
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.workspace import run_concurrently, create_small_df

# Extractors for landing tables whose rows do not map directly to records.
_RECORD_EXTRACTORS = {
    **dict.fromkeys(
        PAGE_TABLES,
        lambda pages: accepted(
            paged.parse_page_records(pages, envelope=paged.SERVICE_ENVELOPE)
        ),
    ),
    "crm_records": lambda records: parse_json(records, "properties"),
    "usage_lines": lambda lines: parse_json(lines, "line").filter(DOCUMENT.is_object),
    "ticket_events": lambda events: comment_changes(events).withColumn(
        "updated_at", col("updated_at_text")
    ),
    "geocode_responses": lambda responses: geocode_changes(responses).filter(
        "status = 'OK'"
    ),
    "route_responses": lambda responses: accepted(route_elements(responses)),
}
_EVENT_PROPERTIES = (
    f"`{key}`: {'bigint' if key in INTEGER_KEYS else 'string'}"
    for key in [EVENT_KEY, *STANDARD_KEYS]
)
_EVENT_SCHEMA = RecordSchema(
    f"event string, properties struct<{', '.join(_EVENT_PROPERTIES)}>"
)
_COUNT_COLUMNS = ("record_count", "missing_keys", "missing_cursors", "misfit_count")
_REPORT_SCHEMA = f"table_name string, feed string, {' bigint, '.join(_COUNT_COLUMNS)} bigint, status string, problems array<string>"


class _TableLayout(NamedTuple):
    """How to select and read a source table's records within its landing table.

    Every field except ``schema`` is a SQL expression or a function that returns one.
    """

    schema: StructType
    text_at: Callable[[str], str]
    belongs: str = "true"
    misfits: str = "array()"
    is_delete: str | None = None


def source_contract_report(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count records missing a primary key or cursor, per declared table and feed ('records' or 'deletes').

    Each landing table is read once, however many source tables it holds. If the read fails, those tables get
    the status 'ERROR'. The stored ``source_report`` also counts records that violate the declared schema and
    lists declaration errors in ``problems``: paths missing from the schema, or deletes declared without a feed.
    """
    declared_tables = read_declared_tables(spark, landing)
    property_schemas = crm_properties(spark, landing)

    def check_landing_table(landing_table: str) -> list[tuple]:
        tables = [
            table for table in declared_tables if table.landed_in == landing_table
        ]
        try:
            df = read_table(spark, landing, landing_table)
            return _run_checks(
                (
                    _RECORD_EXTRACTORS[landing_table](df)
                    if landing_table in _RECORD_EXTRACTORS
                    else df
                ),
                tables,
                property_schemas,
            )
        except (PySparkException, Py4JJavaError, OSError) as error:
            error_values = (*[None] * len(_COUNT_COLUMNS), "ERROR", [str(error)])
            return [
                (table.table_name, feed, *error_values)
                for table in tables
                for feed in _get_feed_names(table)
            ]

    results = run_concurrently(
        spark, check_landing_table, {table.landed_in for table in declared_tables}
    )
    report_df = resolve_warehouse(spark, warehouse).replace(
        "source_report", create_small_df(spark, chain(*results), _REPORT_SCHEMA)
    )
    return report_df.drop("misfit_count", "problems")


def _get_feed_names(table: Row) -> list[str]:
    return (
        ["records", "deletes"]
        if table.ingestion_type == "cdc_with_deletes"
        else ["records"]
    )


def _run_checks(
    records_df: DataFrame,
    tables: Sequence[Row],
    property_schemas: Mapping[str, StructType],
) -> list[tuple]:
    layouts = [
        _build_table_layout(
            table, records_df.schema, property_schemas.get(table.resource, StructType())
        )
        for table in tables
    ]
    flags_df = records_df.selectExpr(
        f"inline(array_compact(array({', '.join(map(_record_counts_sql, tables, layouts))})))"
    )
    counts_df = flags_df.groupBy("table_name", "feed").agg(
        *map(count_if, _COUNT_COLUMNS)
    )
    counts_by_feed = {row[:2]: row[2:] for row in counts_df.collect()}
    report_rows = []
    for table, layout in zip(tables, layouts):
        expectation = TableExpectation(
            table.table_name,
            table.primary_keys,
            table.cursor_field,
            table.ingestion_type,
        )
        problems = [
            problem
            for finding in check_schema(layout.schema, expectation)
            for problem in finding.problems
        ]
        if "deletes" in _get_feed_names(table) and layout.is_delete is None:
            problems.append("deletes are declared, but there is no feed of them")
        for feed in _get_feed_names(table):
            _, missing_keys, missing_cursors, _ = counts = counts_by_feed.get(
                (table.table_name, feed), [0] * len(_COUNT_COLUMNS)
            )
            status = "FAILED" if missing_keys or missing_cursors else "PASSED"
            report_rows.append((table.table_name, feed, *counts, status, problems))
    return report_rows


def _record_counts_sql(table: Row, layout: _TableLayout) -> str:
    """Build a SQL struct flagging which of a table's counts a record adds to; NULL for other tables' records."""

    def is_missing_sql(path: str | None) -> str:
        return f"coalesce({layout.text_at(path)}, '') = ''" if path else "true"

    is_delete = layout.is_delete or "false"
    ingestion_type = table.ingestion_type
    is_cursor_missing = f"if({is_delete}, {is_missing_sql('archived_at')} AND {is_missing_sql('updated_at')}, {is_missing_sql(table.cursor_field)})"
    struct_fields = {
        "table_name": literal(table.table_name),
        "feed": f"if({is_delete}, 'deletes', 'records')",
        "record_count": "true",
        "missing_keys": " OR ".join(
            [
                "false",
                *map(
                    is_missing_sql,
                    () if ingestion_type == "append" else table.primary_keys,
                ),
            ]
        ),
        "missing_cursors": (
            "false" if ingestion_type in ("append", "snapshot") else is_cursor_missing
        ),
        "misfit_count": f"size({layout.misfits}) > 0",
    }
    return f"if({layout.belongs}, {named_struct(struct_fields)}, NULL)"


def _build_table_layout(
    table: Row, input_schema: StructType, property_schema: StructType
) -> _TableLayout:
    def column_text_sql(path: str) -> str:
        return (
            f"string({'.'.join(map(identifier, path.split('.')))})"
            if has_path(input_schema, path)
            else "NULL"
        )

    def build_json_layout(record: Json, schema: RecordSchema) -> _TableLayout:
        return _TableLayout(
            schema.struct,
            lambda path: record.at(path).text,
            misfits=schema.violations(record),
        )

    if table.landed_in == "usage_lines":
        return build_json_layout(DOCUMENT, _EVENT_SCHEMA)
    if table.landed_in == "crm_records":
        violations = RecordSchema(property_schema).violations(DOCUMENT)
        return _TableLayout(
            input_schema,
            column_text_sql,
            f"object_type = {literal(table.resource)}",
            violations,
            "archived",
        )
    if table.landed_in not in PAGE_TABLES:
        return _TableLayout(input_schema, column_text_sql)

    table_filter = f"table_name = {literal(f'{table.source_name}.{table.resource}')}"
    if table.source_name != "crm":
        fields = SCHEMAS_BY_SOURCE.get(table.source_name, {}).get(
            table.resource, StructType()
        )
        return build_json_layout(RECORD, RecordSchema(fields))._replace(
            belongs=table_filter
        )
    properties_sql = f"try_parse_json({RECORD['properties'].text})"
    violations = let(
        properties_sql,
        lambda parsed: RecordSchema(property_schema).violations(Json(parsed)),
    )
    is_delete = only_boolean(RECORD["archived"])
    return build_json_layout(RECORD, paged.CRM_RECORD_SCHEMA)._replace(
        belongs=table_filter, misfits=violations, is_delete=is_delete
    )
