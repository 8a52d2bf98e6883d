"""Expose the full catalogue as a single source backed by the landing zone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from ingestlib.jobs.crm import feeds as crm
from ingestlib.jobs.crm.typed_tables import schemas_from_catalogue, parse_typed_objects
from ingestlib.jobs.ingestion import paged
from ingestlib.jobs.ingestion.catalogue import (
    CRM_TABLES,
    LANDED_TABLES,
    SCHEMA_VIOLATIONS,
    PAGED_TABLES,
    PagedTable,
)
from ingestlib.jobs.maps.search import SEARCH_OPTIONS, searched_places
from ingestlib.operators.conform import VIOLATIONS
from ingestlib.operators.envelopes import PAGE_ORDER
from ingestlib.sources.base import (
    LandedSource,
    LandedTable,
    Search,
    TableInfo,
    Transformation,
)
from ingestlib.sources.landing import read_if_landed

PAGE_TABLES = ("api_pages", "catalogue_pages")

_CRM_RECORDS = LandedTable(
    "crm_records",
    TableInfo.of(crm.CRM_CHANGE_RULE, with_deletes=True),
    crm.upserts,
    crm.deletes,
)
_REPOSITORY_OPTIONS = {"owner": "repository_owner", "repo": "repository_name"}
_PLACES_TABLE_INFO = TableInfo(
    ["place_id"],
    mode="snapshot",
    tie_breakers=["row_id"],
    ignored=["fetched_at", "sync_no"],
)


def build_catalogue_source(
    spark: SparkSession, landing: str, fields: Mapping[str, str] | None = None
) -> LandedSource:
    """Build a source exposing ``catalogue_tables`` (e.g. ``code.issues``) and three landing tables by their own names."""
    landing_tables = {
        "ticket_feed": LANDED_TABLES["desk.tickets"],
        "crm_records": _CRM_RECORDS,
        "place_snapshots": LANDED_TABLES["maps.places"],
    }
    return LandedSource(
        spark,
        landing,
        landing_tables,
        partial(catalogue_tables, spark, landing, fields),
    )


def catalogue_tables(
    spark: SparkSession, landing: str, fields: Mapping[str, str] | None = None
) -> dict[str, LandedTable]:
    """Return definitions for all standard tables and custom CRM object types, keyed by table name.

    Pages are read from the landing table named in ``source_tables``, defaulting to ``api_pages``. ``fields`` maps
    paged table names to additional fields, as DDL.
    """
    declared_tables = read_declared_tables(spark, landing)
    page_tables = {
        row.table_name: row.landed_in
        for row in declared_tables
        if row.landed_in in PAGE_TABLES
    }
    crm_modes = CRM_TABLES | {
        row.resource: row.ingestion_type
        for row in declared_tables
        if row.source_name == "crm"
    }
    crm_schemas = dict.fromkeys(crm_modes, StructType()) | crm_properties(
        spark, landing
    )
    search = Search(
        SEARCH_OPTIONS, _PLACES_TABLE_INFO, partial(searched_places, spark, landing)
    )

    tables = {
        **LANDED_TABLES,
        "maps.places": replace(LANDED_TABLES["maps.places"], search=search),
    }
    for table in PAGED_TABLES:
        extended_table = table._replace(more_fields=(fields or {}).get(table.name))
        tables[table.name] = _build_paged_table(
            extended_table, page_tables.get(table.name, "api_pages")
        )
    for object_type, schema in crm_schemas.items():
        name = f"crm.{object_type}"
        tables[name] = _build_crm_table(
            object_type,
            schema,
            crm_modes.get(object_type, "cdc"),
            page_tables.get(name),
        )
    return tables


def read_declared_tables(spark: SparkSession, landing: str) -> list[Row]:
    """Collect the table metadata written by the connectors: one row per table, or an empty list if there is none."""
    return read_if_landed(spark, landing, "source_tables").drop("properties").collect()


def crm_properties(spark: SparkSession, landing: str) -> dict[str, StructType]:
    """Return each object type's property schema, combining the CRM's catalogue with ``source_tables``."""
    crm_tables = read_if_landed(spark, landing, "source_tables").filter(
        "source_name = 'crm'"
    )
    declared_properties = crm_tables.select(
        col("resource").alias("object_type"), inline("properties")
    )
    all_properties = read_if_landed(spark, landing, "crm_properties").unionByName(
        declared_properties
    )
    return schemas_from_catalogue(all_properties.filter("property_name IS NOT NULL"))


def _build_paged_table(table: PagedTable, page_table: str) -> LandedTable:
    parameters = {"account": "account"} | (
        _REPOSITORY_OPTIONS if table.source_name == "code" else {}
    )
    if table.name == "code.reviews":
        parameters["pull_number"] = "pull_number"
    return LandedTable(
        page_table,
        table.info,
        partial(paged.typed_rows, table=table),
        parameters=parameters,
    )


def _build_crm_table(
    object_type: str, property_schema: StructType, mode: str, page_table: str | None
) -> LandedTable:
    def parse_changes(extract_changes: Transformation, raw_df: DataFrame) -> DataFrame:
        records = (
            paged.crm_records(paged.filter_table_pages(raw_df, "crm", object_type))
            if page_table
            else raw_df
        )
        return parse_typed_objects(
            extract_changes(records), object_type, property_schema
        ).withColumnRenamed(VIOLATIONS, SCHEMA_VIOLATIONS)

    info = replace(
        _CRM_RECORDS.info,
        mode=mode,
        tie_breakers=PAGE_ORDER if page_table else crm.CRM_CHANGE_RULE.tie_breakers,
    )
    return LandedTable(
        page_table or "crm_records",
        info,
        partial(parse_changes, crm.upserts),
        partial(parse_changes, crm.deletes),
    )
