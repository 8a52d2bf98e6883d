"""Ingest the full catalogue and profile the fields observed in its API pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ingestlib.jobs.ingestion import paged
from ingestlib.jobs.ingestion.catalogue import FREE_FORM_KEYS
from ingestlib.jobs.ingestion.catalogue_source import PAGE_TABLES, catalogue_tables
from ingestlib.operators.discovery import profile_field_types
from ingestlib.operators.envelopes import RECORD
from ingestlib.operators.rejects import accepted
from ingestlib.plans.ingest import ingest_with_shared_streams
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_if_landed
from ingestlib.workspace import run_concurrently, create_small_df

_REPORT_SCHEMA = """table_name string, ingestion_type string, primary_keys array<string>, cursor_field string, status string,
    column_count bigint, row_count bigint"""


def full_catalogue_sync(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sync all catalogue tables, including custom CRM objects, into one schema per service.

    Each table matches what an ingestion spec for it would produce. Returns each table's mode, keys, cursor,
    and column and row counts. A table with no landed data still has its full schema and is reported as 'empty'.
    ``fields`` maps paged table names to additional fields, as DDL.
    """
    warehouse, tables = resolve_warehouse(spark, warehouse), catalogue_tables(
        spark, landing, fields
    )
    ingest_with_shared_streams(spark, landing, tables, warehouse)

    def summarize_table(name: str) -> tuple:
        info = tables[name].info
        df = warehouse.table(*name.split(".", 1)).read()
        row_count = df.count()
        return (
            name,
            info.mode,
            info.keys,
            info.cursor,
            "ok" if row_count else "empty",
            len(df.columns),
            row_count,
        )

    return create_small_df(
        spark, run_concurrently(spark, summarize_table, sorted(tables)), _REPORT_SCHEMA
    )


def api_field_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the fields observed in each paginated resource, counting their values by JSON type.

    A field with mixed types, such as a count that is sometimes a string, needs a lenient conversion rule.
    """
    pages = DataFrame.union(
        *(read_if_landed(spark, landing, name) for name in PAGE_TABLES)
    )
    return profile_field_types(
        accepted(paged.parse_page_records(pages)), RECORD, "table_name", FREE_FORM_KEYS
    ).selectExpr(
        "table_name", "array_join(path, '.', '[]') AS field_path", "kind", "value_count"
    )
