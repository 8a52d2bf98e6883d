"""Sync help desk tables from their feeds. Results are independent of batch boundaries, arrival order and replays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    isnull,
    lit,
    struct,
)

from ingestlib.functions.instants import timestamp_literal
from ingestlib.jobs.helpdesk import feeds
from ingestlib.operators.changes import latest
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import accepted
from ingestlib.plans import matrix
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import stream_table
from ingestlib.streaming.flows import (
    process_available_batches,
    empty_batch,
    sync,
    sync_by_value,
    write_batch_idempotently,
)
from ingestlib.workspace import create_small_df

TICKET_FIELDS = (
    "organization_id",
    "requester_id",
    "assignee_id",
    "status",
    "priority",
    "subject",
    "tags",
)
BACKLOG_GROUP = ("organization_id", "status")


def tickets_sync_latest(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    start_date: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Upsert each ticket's latest state into ``tickets`` (SCD Type 1), ignoring older versions that arrive late.

    ``start_date`` excludes changes before that time. ``full_refresh`` first drops the table's
    rows and progress. Rows without a ticket ID or a valid timestamp are quarantined.
    """
    changes = feeds.parse_ticket_changes(stream_table(spark, landing, "ticket_feed"))
    if start_date:
        changes = changes.filter(
            isnull("updated_at") | (col("updated_at") >= timestamp_literal(start_date))
        )
    table = resolve_warehouse(spark, warehouse).table("tickets")
    tickets = sync(
        changes,
        table,
        writers.upsert_latest(feeds.TICKET_CHANGE_RULE),
        full_refresh=full_refresh,
    )
    return tickets.select("ticket_id", *TICKET_FIELDS, "updated_at")


def tickets_full_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    start_date: str = "2025-03-01T00:00:00Z",
) -> DataFrame:
    """Sync ``tickets``, then drop its rows and progress and reload it from ``start_date``."""
    warehouse = resolve_warehouse(spark, warehouse)
    tickets_sync_latest(spark, landing, warehouse)
    return tickets_sync_latest(
        spark, landing, warehouse, start_date=start_date, full_refresh=True
    )


def tickets_sync_history(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert every ticket version with its validity interval into ``tickets_history`` (SCD Type 2)."""
    changes = feeds.parse_ticket_changes(stream_table(spark, landing, "ticket_feed"))
    table = resolve_warehouse(spark, warehouse).table("tickets_history")
    history = sync(changes, table, writers.upsert_history(feeds.TICKET_CHANGE_RULE))
    return history.select(
        "ticket_id", "valid_from", "valid_to", "is_current", *TICKET_FIELDS
    )


def tickets_start_date_fan_out(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    start_dates: Sequence[str] = ("2025-01-01", "2025-02-01", "2025-03-01"),
) -> DataFrame:
    """Write one ``tickets_since`` destination per start date, containing the tickets updated on or after it.

    The feed is deduplicated only once, regardless of the number of dates.
    """
    destination_name = matrix.destination_name(
        lit("tickets_since_{start_date_slug}"), ["start_date"]
    )
    dates = matrix.with_common_options(
        create_small_df(spark, zip(start_dates), "start_date string"), {}
    )
    cutoffs = array(
        *(
            struct(
                lit(date).alias("start_date"), timestamp_literal(date).alias("start")
            )
            for date in start_dates
        )
    )
    tickets = latest(
        feeds.read_valid_changes(spark, landing, *TICKET_FIELDS),
        feeds.TICKET_CHANGE_RULE,
    )
    matched_tickets = tickets.select("*", inline(array_distinct(cutoffs))).filter(
        "updated_at >= start"
    )
    destinations = matrix.BucketedDestinations(
        resolve_warehouse(spark, warehouse), "tickets_since"
    )
    destinations.replace(
        dates.select(destination_name),
        matched_tickets.select(
            destination_name, "ticket_id", *TICKET_FIELDS, "updated_at"
        ),
    )
    return destinations.read_all()


def ticket_comments_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each comment's latest version into ``ticket_comments``, so redactions overwrite the original text."""
    changes = feeds.comment_changes(stream_table(spark, landing, "ticket_events"))
    table = resolve_warehouse(spark, warehouse).table("ticket_comments")
    comments = sync(changes, table, writers.upsert_latest(feeds.COMMENT_CHANGE_RULE))
    return comments.select(
        "comment_id",
        "ticket_id",
        "created_at",
        "updated_at",
        "author_id",
        "body",
        "is_public",
    )


def desk_paged_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync one table per paginated resource in the ``desk`` schema; rereading a page only updates existing rows.

    The service declares no ingestion mode for these tables, so they are treated as change feeds.
    """
    changes = feeds.parse_paged_changes(stream_table(spark, landing, "api_pages"))
    desk_schema = resolve_warehouse(spark, warehouse).schema("desk")
    rows = sync_by_value(
        changes,
        "resource",
        "updated_at",
        desk_schema,
        writers.upsert_latest(feeds.PAGED_CHANGE_RULE),
    )
    return rows.select(
        "resource", "account", "id", "updated_at", "name", "email", "title", "vote_sum"
    )


def ticket_backlog_stream(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally maintain ticket counts per organization and status in ``ticket_backlog``.

    Each batch decrements its tickets' old groups and increments their new ones, so other tickets
    are never recounted. Counts are committed before ticket state, so a batch replayed after
    a failure between the two commits still reads the state it started from.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    state_table = warehouse.table("ticket_backlog_states")
    backlog_table = warehouse.table("ticket_backlog")
    changes = accepted(
        feeds.parse_ticket_changes(stream_table(spark, landing, "ticket_feed"))
    )
    changes = changes.select(
        "ticket_id", "updated_at", "row_id", *BACKLOG_GROUP, "assignee_id"
    )
    increment_counts = writers.increment_counts(
        BACKLOG_GROUP, ["ticket_count", "unassigned_count"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stored_states = state_table.read() if state_table.exists() else batch.limit(0)
        old_states = lookup_join(
            stored_states, batch.select("ticket_id").distinct(), ["ticket_id"], "semi"
        )
        new_states = latest(old_states.unionByName(batch), feeds.TICKET_CHANGE_RULE)
        write_batch_idempotently(
            backlog_table,
            _to_count_deltas(new_states, 1).unionByName(
                _to_count_deltas(old_states, -1)
            ),
            increment_counts,
            batch_id,
        )
        write_batch_idempotently(
            state_table,
            batch,
            writers.upsert_latest(feeds.TICKET_CHANGE_RULE),
            batch_id,
        )

    process_available_batches(changes, state_table.checkpoint, process_batch)
    if not backlog_table.exists():
        increment_counts(backlog_table, _to_count_deltas(empty_batch(changes), 1), {})
    return backlog_table.read()


def _to_count_deltas(states: DataFrame, sign: int) -> DataFrame:
    unassigned_expr = f"if(assignee_id IS NULL, {sign}L, 0L) AS unassigned_count"
    return states.selectExpr(
        *BACKLOG_GROUP, f"{sign}L AS ticket_count", unassigned_expr
    )
