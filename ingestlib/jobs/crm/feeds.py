"""Read raw CRM records as upsert and delete feeds, and extract their association IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ingestlib.functions.instants import ISO_MILLISECONDS, parse_utc_timestamp
from ingestlib.functions.sql import literal
from ingestlib.operators.changes import (
    DELETED,
    ChangeRule,
    flag_unusable,
    latest,
    live,
    union_feeds,
)
from ingestlib.operators.conform import DOCUMENT, PARSED, parse_json
from ingestlib.operators.reshape import flatten, extract_association_ids
from ingestlib.sources.landing import read_table, stream_table

OBJECT_KEY = ("object_type", "record_id")
CRM_CHANGE_RULE = ChangeRule(OBJECT_KEY, "updated_at", ["row_id"])

# Raw change timestamp: archived_at for deletes that have one, otherwise updated_at.
CHANGE_TIME_TEXT = "coalesce(if(archived, nullif(archived_at, ''), NULL), updated_at)"

# All association target types, and the targets supported by each source object type.
LINKED_TYPES = ("contacts", "companies", "deals", "tickets")
ASSOCIATIONS = {
    "contacts": ("companies",),
    "companies": ("contacts",),
    "deals": ("contacts", "companies", "tickets"),
    "tickets": ("contacts", "companies", "deals"),
    **dict.fromkeys(("calls", "emails", "meetings", "tasks", "notes"), LINKED_TYPES),
}


def with_change_time(records: DataFrame) -> DataFrame:
    """Parse the change timestamp into ``updated_at`` (NULL if invalid) and keep the raw string in ``updated_at_text``."""
    raw_time = expr(CHANGE_TIME_TEXT)
    return records.withColumns(
        {
            "updated_at_text": raw_time,
            "updated_at": parse_utc_timestamp(raw_time, ISO_MILLISECONDS),
        }
    )


def upserts(records: DataFrame) -> DataFrame:
    """Return the records that insert or update an object."""
    return with_change_time(records.filter("NOT archived <=> true"))


def deletes(records: DataFrame) -> DataFrame:
    """Return the records that delete an object."""
    return with_change_time(records.filter("archived"))


def read_change_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Read upserts and deletes as one stream, flagging rows that lack an ID or a valid timestamp."""
    records = stream_table(spark, landing, "crm_records")
    return flag_unusable(
        union_feeds(upserts(records), deletes(records)), CRM_CHANGE_RULE
    )


def read_latest_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest change for each object, including deletes."""
    changes = with_change_time(read_table(spark, landing, "crm_records"))
    valid_changes = changes.filter("record_id IS NOT NULL AND updated_at IS NOT NULL")
    return latest(
        valid_changes.selectExpr("*", f"archived <=> true AS {DELETED}"),
        CRM_CHANGE_RULE,
    )


def read_live_objects(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest version of each object, excluding deleted objects."""
    return live(read_latest_changes(spark, landing))


def with_linked_ids(
    records: DataFrame, linked_types: Sequence[str] = LINKED_TYPES
) -> DataFrame:
    """Add an ID array column per linked type, set to NULL if the object type does not support that association."""

    def build_ids_expr(linked_type: str) -> str:
        source_types = ", ".join(
            literal(source)
            for source, targets in ASSOCIATIONS.items()
            if linked_type in targets
        )
        return f"if(object_type IN ({source_types}), {extract_association_ids(DOCUMENT[linked_type])}, NULL)"

    return flatten(
        parse_json(records, "associations"),
        "*",
        {name: build_ids_expr(name) for name in linked_types},
    ).drop(PARSED)
