"""Spec-driven ingestion of landing tables. A spec can reference any table in the catalogue."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ingestlib.jobs.ingestion.catalogue_source import build_catalogue_source
from ingestlib.jobs.ingestion.paged import filter_table_pages
from ingestlib.jobs.maps.search import SEARCH_OPTIONS, get_address_searches
from ingestlib.operators.reshape import split_account
from ingestlib.plans.ingest import ingest
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.base import DESTINATION
from ingestlib.sources.landing import read_table

_RECORD_KEYS = {
    "code.issues": "id",
    "code.reviews": "id",
    "maps.places": "place_id",
    "crm.devices": "record_id",
}


def _table(source_table: str, destination_table: str, **configuration: Any) -> dict:
    table = {
        "source_table": source_table,
        "destination_table": destination_table,
        "table_configuration": configuration,
    }
    return {"table": table}


STANDARD_SPEC = {
    "objects": [
        _table("ticket_feed", "tickets"),
        _table("ticket_feed", "tickets_history", scd_type="SCD_TYPE_2"),
        _table("ticket_feed", "tickets_log", scd_type="APPEND_ONLY"),
        _table(
            "ticket_feed",
            "last_ticket_per_requester",
            primary_keys=["requester_id"],
            sequence_by="fetched_at",
        ),
        _table("crm_records", "crm"),
        _table("place_snapshots", "places_history", scd_type="scd_type_2"),
    ]
}


def ingest_spec_run(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    spec: Mapping[str, Any] = STANDARD_SPEC,
    full_refresh: bool | Collection[str] = False,
) -> DataFrame:
    """Ingest the tables in ``spec`` (tickets, CRM objects and places by default) and report on each destination."""
    source = build_catalogue_source(spark, landing)
    return ingest(
        spark,
        spec,
        source,
        resolve_warehouse(spark, warehouse),
        full_refresh=full_refresh,
    )


def build_matrix_spec(spark: SparkSession, landing: str) -> dict[str, Any]:
    """Build a spec with one destination per repository, reviewed pull request and town search, plus CRM devices."""
    pages_df = read_table(spark, landing, "api_pages").filter("contains(account, '/')")
    owner, repo = split_account().values()
    repo_columns = [owner.alias("owner"), repo.alias("repo")]
    reviewed_pulls_df = filter_table_pages(pages_df, "code", "reviews").select(
        *repo_columns, col("parent_number").alias("pull_number")
    )
    searches_df = get_address_searches(read_table(spark, landing, "place_searches"))
    matrices = [
        {
            "source_table": "code.issues",
            "parameters": filter_table_pages(pages_df, "code", "issues")
            .select(repo_columns)
            .distinct(),
            "common_config": {
                "state": "all",
                "scd_type": "SCD_TYPE_2",
                "primary_keys": ["id"],
            },
            "destination": {"table_template": "{owner_slug}_{repo_slug}_issues"},
        },
        {
            "source_table": "code.reviews",
            "parameters": reviewed_pulls_df.dropna().distinct(),
            "destination": {
                "table_template": "{owner_slug}_{repo_slug}_reviews_{pull_number}"
            },
        },
        {
            "source_table": "maps.places",
            "parameters": searches_df.select(DESTINATION, *SEARCH_OPTIONS),
        },
    ]
    return {
        "objects": [
            *({"matrix": matrix} for matrix in matrices),
            _table("crm.devices", "devices"),
        ]
    }


def matrix_spec_run(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the spec from ``build_matrix_spec`` and count the stored rows per destination and record key."""
    warehouse = resolve_warehouse(spark, warehouse)

    def count_rows_by_key(
        table: str, source_table: str, ingestion_type: str
    ) -> DataFrame:
        df = warehouse.table(table).read()
        return df.groupBy(
            lit(source_table).alias("source_table"),
            (col(DESTINATION) if DESTINATION in df.columns else lit(table)).alias(
                DESTINATION
            ),
            col(_RECORD_KEYS[source_table]).cast("string").alias("record_key"),
            lit(ingestion_type).alias("ingestion_type"),
        ).agg(expr("count(*) AS row_count"))

    report_df = ingest_spec_run(
        spark, landing, warehouse, spec=build_matrix_spec(spark, landing)
    )
    return reduce(
        DataFrame.union, (count_rows_by_key(*row[:3]) for row in report_df.collect())
    )
