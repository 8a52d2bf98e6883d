"""Ticket history and point-in-time queries. All avoid sorting a skewed ticket's versions in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, unix_seconds

from ingestlib.functions.instants import timestamp_literal, parse_utc_timestamp
from ingestlib.jobs.helpdesk.feeds import TICKET_CHANGE_RULE, read_valid_changes
from ingestlib.operators.changes import (
    as_of,
    compact_history,
    history,
    deduplicate_by_key,
)
from ingestlib.operators.ordered import RunningAggregate, as_of_join
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table

TRACKED_COLUMNS = ("status", "priority", "assignee_id")


def tickets_history_compacted(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write ticket history with a new row only when status, priority or assignee changes."""
    compacted = compact_history(
        read_valid_changes(spark, landing, *TRACKED_COLUMNS),
        TICKET_CHANGE_RULE,
        TRACKED_COLUMNS,
    )
    rows = compacted.select(
        "ticket_id", "valid_from", "valid_to", *TRACKED_COLUMNS, "version_count"
    )
    return resolve_warehouse(spark, warehouse).replace(
        "tickets_history_compacted", rows
    )


def tickets_as_of(
    spark: SparkSession,
    landing: str,
    *,
    moments: Sequence[str] = ("2025-02-01", "2025-03-01", "2025-04-01"),
) -> DataFrame:
    """Return every ticket's state as of each UTC timestamp in ``moments``, regardless of fetch time."""
    versions = history(
        read_valid_changes(spark, landing, *TRACKED_COLUMNS), TICKET_CHANGE_RULE
    )
    states = as_of(versions, [timestamp_literal(timestamp) for timestamp in moments])
    return states.select(
        "as_of", "ticket_id", "valid_from", "valid_to", *TRACKED_COLUMNS
    )


def ticket_events_point_in_time(spark: SparkSession, landing: str) -> DataFrame:
    """Deduplicate ticket events and join each to its ticket's state as of the event time."""
    raw_events = read_table(spark, landing, "ticket_events").select(
        "event_id", "row_id", "ticket_id", "created_at"
    )
    events = deduplicate_by_key(raw_events, ["event_id"], ["row_id"]).withColumn(
        "created_at", parse_utc_timestamp("created_at")
    )
    joined = as_of_join(
        events,
        read_valid_changes(spark, landing, *TRACKED_COLUMNS),
        keys=["ticket_id"],
        probe_time="created_at",
        fact_time="updated_at",
        name="version",
        running=RunningAggregate(
            "max",
            struct(col("updated_at").alias("valid_from"), "row_id", *TRACKED_COLUMNS),
            "until",
        ),
    )
    return joined.select(
        "event_id",
        "ticket_id",
        "created_at",
        *(f"version.{name}" for name in ("valid_from", *TRACKED_COLUMNS)),
    )


def ticket_time_in_status(
    spark: SparkSession, landing: str, *, until: str = "2025-04-01"
) -> DataFrame:
    """Compute the seconds each organization's tickets spent in each status before ``until``."""
    cutoff = timestamp_literal(until)
    changes = read_valid_changes(spark, landing, "organization_id", "status").filter(
        col("updated_at") < cutoff
    )
    duration_seconds = unix_seconds(coalesce("valid_to", cutoff)) - unix_seconds(
        "valid_from"
    )
    return (
        history(changes, TICKET_CHANGE_RULE)
        .groupBy("organization_id", "status", "ticket_id")
        .agg(F.sum(duration_seconds).alias("seconds"))
        .groupBy("organization_id", "status")
        .agg(
            expr("count(*) AS ticket_count"),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("max_ticket_seconds"),
        )
    )
