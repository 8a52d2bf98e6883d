"""Batch and streaming reads through a plug-in connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ingestlib.functions.instants import parse_utc_timestamp
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.base import Request
from ingestlib.sources.landed_connector import BATCH_ROWS, LandedFeedConnector
from ingestlib.sources.plugin import ConnectorSource
from ingestlib.streaming.flows import sync


def source_plugin_batch_read(
    spark: SparkSession,
    landing: str,
    *,
    start_date: str = "2025-02-01T00:00:00Z",
    status: str = "open, pending",
) -> DataFrame:
    """Read the tickets matching these options from a connector, dropping invalid and duplicate rows."""
    source = ConnectorSource(spark, LandedFeedConnector, {"landing": landing})
    tickets = source.read(
        Request("tickets", {"start_date": start_date, "status": status})
    )
    output_columns = (
        "row_id",
        "ticket_id",
        "status",
        "priority",
        "via.channel",
        "tags",
    )
    parsed_tickets = tickets.select(
        *output_columns, parse_utc_timestamp("updated_at").alias("updated_at")
    )
    return parsed_tickets.filter(
        "ticket_id IS NOT NULL AND updated_at IS NOT NULL"
    ).distinct()


def source_plugin_stream_read(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Stream deal upserts and deletes from a connector into the ``deal_changes`` log in bounded micro-batches."""
    source = ConnectorSource(spark, LandedFeedConnector, {"landing": landing})
    table = resolve_warehouse(spark, warehouse).table("deal_changes")

    def read_changes(change_type: str) -> DataFrame:
        options = {
            "progress_file": f"{table.checkpoint}-{change_type}.json",
            "batch_rows": str(batch_rows),
        }
        deals = source.stream(
            Request("deals", options), deletes=change_type == "delete"
        )
        return deals.select(
            "row_id",
            lit(change_type).alias("flow"),
            "record_id",
            col("updated_at").alias("cursor_text"),
        )

    return sync(
        read_changes("upsert").union(read_changes("delete")),
        table,
        writers.append,
        self_paced=True,
    )
