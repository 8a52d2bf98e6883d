"""Parse the help desk's landing tables into change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ingestlib.functions.convert import only_integer
from ingestlib.functions.instants import parse_utc_timestamp
from ingestlib.operators.changes import ChangeRule, flag_unusable
from ingestlib.operators.conform import PARSED, RecordSchema
from ingestlib.operators.envelopes import (
    PAGE_ORDER,
    RECORD_JSON,
    column_key_envelope,
    extract_typed_records,
)
from ingestlib.operators.reshape import extract_children
from ingestlib.sources.landing import read_table

TICKET_CHANGE_RULE = ChangeRule(["ticket_id"], "updated_at", ["row_id"])
COMMENT_CHANGE_RULE = ChangeRule(["comment_id"], "updated_at", ["row_id", "position"])
PAGED_CHANGE_RULE = ChangeRule(["account", "id"], "updated_at", PAGE_ORDER)

PAGED_RECORD_SCHEMA = RecordSchema(
    "id bigint, updated_at string, name string, email string, title string, vote_sum bigint",
    rules={"<bigint>": only_integer},
    checked=(),
)


def with_update_time(feed: DataFrame) -> DataFrame:
    """Parse ``updated_at`` as a timestamp (NULL if invalid), keeping the raw value in ``updated_at_text``."""
    return feed.withColumns(
        {
            "updated_at_text": col("updated_at"),
            "updated_at": parse_utc_timestamp("updated_at"),
        }
    )


def parse_ticket_changes(feed: DataFrame) -> DataFrame:
    """Parse the ticket feed and flag rows without a ticket ID or a valid timestamp."""
    return flag_unusable(with_update_time(feed), TICKET_CHANGE_RULE)


def read_valid_changes(spark: SparkSession, landing: str, *columns: str) -> DataFrame:
    """Read ``row_id``, ``ticket_id``, ``updated_at`` and ``columns`` for rows with a ticket ID and a valid timestamp."""
    feed = with_update_time(read_table(spark, landing, "ticket_feed"))
    valid_changes = feed.filter("ticket_id IS NOT NULL AND updated_at IS NOT NULL")
    return valid_changes.select("row_id", "ticket_id", "updated_at", *columns)


def comment_changes(events: DataFrame) -> DataFrame:
    """Extract comments from ``child_events``; a missing ID or creation time falls back to the parent event's."""
    comments = extract_children(
        events,
        "child_events",
        "child.event_type = 'Comment'",
        inherited={"id": "event_id", "created_at": "created_at"},
        carried=["row_id", "ticket_id", "updated_at"],
    )
    renamed = comments.withColumnsRenamed(
        {"id": "comment_id", "public": "is_public"}
    ).drop("event_type", "status")
    return flag_unusable(with_update_time(renamed), COMMENT_CHANGE_RULE)


def parse_paged_changes(pages: DataFrame) -> DataFrame:
    """Parse records from the help desk's API pages, keeping each full record in ``record_json``."""
    desk_pages = pages.filter("source_name = 'desk'")
    records = extract_typed_records(
        desk_pages,
        column_key_envelope("resource"),
        PAGED_RECORD_SCHEMA,
        ["resource", "account"],
    )
    changes = records.withColumns(
        {
            "updated_at": parse_utc_timestamp("updated_at"),
            "record_json": expr(RECORD_JSON),
        }
    )
    return flag_unusable(changes, PAGED_CHANGE_RULE).drop(PARSED)
