"""Sync CRM tables from change feeds containing upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ingestlib.functions.instants import (
    ISO_MILLISECONDS,
    timestamp_literal,
    parse_utc_timestamp,
)
from ingestlib.jobs.crm.feeds import CRM_CHANGE_RULE, OBJECT_KEY, read_change_feed
from ingestlib.operators.changes import ChangeRule
from ingestlib.operators.cursors import filter_by_cursor
from ingestlib.operators.joins import lookup_join
from ingestlib.sinks import writers
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.streaming.flows import load, sync


def crm_sync_with_deletes(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply upserts and deletes to the latest-state table ``crm``.

    Deletes are kept as tombstones, so an older upsert that arrives late does not restore a deleted object.
    """
    table = resolve_warehouse(spark, warehouse).table("crm")
    objects = sync(
        read_change_feed(spark, landing), table, writers.upsert_latest(CRM_CHANGE_RULE)
    )
    return objects.select(
        *OBJECT_KEY, "created_at", "updated_at", "properties", "associations"
    )


def crm_sync_history(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history in ``crm_history``. A delete closes the current version without adding a new one."""
    table = resolve_warehouse(spark, warehouse).table("crm_history")
    history = sync(
        read_change_feed(spark, landing), table, writers.upsert_history(CRM_CHANGE_RULE)
    )
    return history.select(
        *OBJECT_KEY,
        "valid_from",
        "valid_to",
        "is_current",
        "ended_by_delete",
        "properties",
    )


def crm_delete_feed(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    first_run_at: str = "2025-03-01",
) -> DataFrame:
    """Write deletes strictly newer than their object type's checkpoint to ``crm_deletes``, then advance the checkpoints.

    If the checkpoint table does not exist, it is initialized from the deletes fetched before ``first_run_at``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    deletes = (
        read_table(spark, landing, "crm_records")
        .filter("archived AND record_id IS NOT NULL")
        .select(
            "row_id",
            *OBJECT_KEY,
            parse_utc_timestamp("archived_at", ISO_MILLISECONDS).alias("updated_at"),
            "fetched_at",
        )
        .filter("updated_at IS NOT NULL")
    )
    checkpoints = warehouse.table("crm_delete_checkpoints")
    if not checkpoints.exists():
        _advance_checkpoints(
            checkpoints,
            deletes.filter(col("fetched_at") < timestamp_literal(first_run_at)),
        )
    deletes_with_checkpoint = lookup_join(
        deletes.drop("fetched_at"), checkpoints.read(), ["object_type"]
    )
    new_deletes = warehouse.replace(
        "crm_deletes",
        filter_by_cursor(
            deletes_with_checkpoint, "updated_at", col("checkpoint_at"), inclusive=False
        ),
    )
    _advance_checkpoints(checkpoints, new_deletes)
    return new_deletes


def _advance_checkpoints(checkpoints: Table, deletes: DataFrame) -> None:
    high_watermarks = deletes.groupBy("object_type").agg(
        F.max("updated_at").alias("checkpoint_at")
    )
    load(
        high_watermarks,
        checkpoints,
        writers.upsert_latest(ChangeRule(["object_type"], "checkpoint_at")),
    )
