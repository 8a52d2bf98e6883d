"""Update payment objects from the event log. List syncs use a creation-time cursor, so they miss later changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestlib.functions.convert import only_boolean, only_string
from ingestlib.functions.json_values import Json
from ingestlib.functions.sql import named_struct
from ingestlib.jobs.payments import records
from ingestlib.operators.changes import DELETED, ChangeRule, latest, deduplicate_by_key
from ingestlib.operators.envelopes import PAGE_ORDER, RECORD, RECORD_JSON
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import (
    RAW_RECORD,
    REJECT_REASON,
    accepted,
    flag_rejects,
    get_rejected_rows,
)
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import stream_table
from ingestlib.streaming.flows import (
    process_available_batches,
    load,
    empty_batch,
    write_batch_idempotently,
)
from ingestlib.workspace import cached

_OBJECT_KEY = ["resource", "id"]
_STATE_KEY_MAPPING = {f"state.{name}": name for name in _OBJECT_KEY}
_DELIVERY_CHANGES = ChangeRule(_OBJECT_KEY, "created", PAGE_ORDER)
_UPSERT_LATEST_STATE = writers.upsert_latest(
    ChangeRule(_OBJECT_KEY, "batch_id", ["batch_id"])
)
_MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6


def payments_event_catch_up(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each payment object's latest full state, from a list response or an event, into ``payment_states``.

    ``outcome`` compares it with the list response: 'same', 'changed' or 'unlisted'. Deleted objects are
    retained as soft deletes, and events without an object are quarantined.

    ``payment_deliveries`` stores the latest delivery of each object and event. Each batch recomputes only the affected
    objects and commits their states first, so a replay still reads the same stored deliveries.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    deliveries = warehouse.table("payment_deliveries")
    states = warehouse.table("payment_states")
    stream = _parse_deliveries(stream_table(spark, landing, "catalogue_pages"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = accepted(batch)
        existing = deliveries.read() if deliveries.exists() else incoming.limit(0)
        # A redelivered event may reference a different object, so recompute both the old and the new one.
        versions = incoming.union(
            lookup_join(
                existing, incoming.select(_OBJECT_KEY).distinct(), _OBJECT_KEY, "semi"
            )
        )
        with cached(
            versions.filter("state IS NOT NULL").select(*_STATE_KEY_MAPPING).distinct()
        ) as keys:
            deduped = latest(
                versions.union(lookup_join(existing, keys, _STATE_KEY_MAPPING, "semi")),
                _DELIVERY_CHANGES,
            )
            resolved = _resolve_latest_states(
                keys, deduped.filter("state IS NOT NULL").select("state.*"), batch_id
            )
            write_batch_idempotently(states, resolved, _UPSERT_LATEST_STATE, batch_id)
        rejected = get_rejected_rows(flag_rejects(batch, {"no_state": "state IS NULL"}))
        write_batch_idempotently(
            states.quarantine, rejected, writers.append_counted, batch_id
        )
        write_batch_idempotently(
            deliveries, incoming, writers.upsert_latest(_DELIVERY_CHANGES), batch_id
        )

    process_available_batches(stream, deliveries.checkpoint, process_batch)
    if not states.exists():
        empty_states = empty_batch(stream).select("state.*")
        load(
            _resolve_latest_states(empty_states.select(_OBJECT_KEY), empty_states, 0),
            states,
            _UPSERT_LATEST_STATE,
        )
    return states.read().select(
        *_OBJECT_KEY, "state_at", "event_id", "status", "is_deleted", "outcome"
    )


def _parse_deliveries(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per delivered record, with the object ``state`` it contains, if any."""

    def build_state(payload: Json, resource: str, state_at: str, event_id: str) -> str:
        metadata = {
            "resource": resource,
            "id": only_string(payload["id"]),
            "state_at": state_at,
            "event_id": event_id,
        }
        status_fields = {
            "status": payload["status"].text,
            "is_deleted": f"{only_boolean(payload['deleted'])} <=> true",
        }
        return named_struct(
            metadata | status_fields | {"object_json": payload.json_text}
        )

    event_object = RECORD.at("data.object")
    event_time = f"timestamp_seconds(greatest(least(created, {_MAX_EPOCH_SECONDS}), -{_MAX_EPOCH_SECONDS}))"
    state_expr = f"""CASE WHEN resource <> 'events' THEN {build_state(RECORD, "resource", "fetched_at", "string(NULL)")}
        WHEN {event_object["id"].is_string} AND {event_object["object"].is_string}
        THEN {build_state(event_object, f"concat({event_object['object'].text}, 's')", event_time, "id")} END AS state"""
    deliveries = records.parse_object_changes(
        pages, "type string", "fetched_at"
    ).selectExpr("*", state_expr)
    raw_record_expr = f"coalesce({RAW_RECORD}, if(state IS NULL, {RECORD_JSON}, NULL)) AS {RAW_RECORD}"
    return deliveries.selectExpr(
        *_OBJECT_KEY, "created", *PAGE_ORDER, "state", REJECT_REASON, raw_record_expr
    )


def _resolve_latest_states(
    object_keys: DataFrame, states: DataFrame, batch_id: int
) -> DataFrame:
    """Return the latest state for each key in ``object_keys``, or a tombstone if no state remains."""
    latest_states = deduplicate_by_key(states, _OBJECT_KEY, ["state_at", "event_id"])
    listed_states = states.filter("event_id IS NULL").selectExpr(
        *_OBJECT_KEY, "struct(status, is_deleted) AS listed"
    )
    outcome_cases = "CASE WHEN listed IS NULL THEN 'unlisted' WHEN listed = struct(status, is_deleted) THEN 'same'"
    return lookup_join(
        lookup_join(object_keys, latest_states, _OBJECT_KEY), listed_states, _OBJECT_KEY
    ).selectExpr(
        "* EXCEPT (listed)",
        f"{outcome_cases} ELSE 'changed' END AS outcome",
        f"{batch_id}L AS batch_id",
        f"state_at IS NULL AS {DELETED}",
    )
