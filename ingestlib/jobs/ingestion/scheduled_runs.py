"""Daily ingestion of tickets and CRM objects, with a change feed for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ingestlib.functions.instants import timestamp_literal
from ingestlib.jobs.crm.feeds import OBJECT_KEY
from ingestlib.jobs.helpdesk.sync import TICKET_FIELDS
from ingestlib.jobs.ingestion.catalogue_source import build_catalogue_source
from ingestlib.jobs.ingestion.spec_run import STANDARD_SPEC
from ingestlib.plans.change_feed import ChangeFeedSpec, apply_and_publish
from ingestlib.plans.ingest import IngestionFlow, plan
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table

RUN_END_DATES = ("2025-03-28", "2025-03-29", "2025-03-30", "2025-03-31", None)
TRACKED_TABLES = {
    "tickets": ChangeFeedSpec(["ticket_id"], [*TICKET_FIELDS, "updated_at"]),
    "tickets_history": ChangeFeedSpec(
        ["ticket_id", "valid_from"], [*TICKET_FIELDS, "valid_to", "is_current"]
    ),
    "crm": ChangeFeedSpec(
        OBJECT_KEY, ["created_at", "updated_at", "properties", "associations"]
    ),
}
SPEC = {
    "objects": [
        entry
        for entry in STANDARD_SPEC["objects"]
        if entry["table"]["destination_table"] in TRACKED_TABLES
    ]
}


def scheduled_runs_change_feed(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    run_ends: Sequence[str | None] = RUN_END_DATES,
) -> DataFrame:
    """Run the spec incrementally and return the rows that each run inserted, updated and deleted.

    Each run processes rows with ``fetched_at`` from the previous run's end (inclusive) to its own (exclusive).
    A final ``None`` in ``run_ends`` processes all remaining rows. Completed runs are skipped, so a scheduler
    appends one end date each day. The stored ``change_feed`` table also includes the old and new values.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    source = build_catalogue_source(spark, landing)
    flows = plan(spark, SPEC, source)
    change_feed_table = warehouse.table("change_feed")

    def build_batch(
        flow: IngestionFlow, in_run_window: Column
    ) -> tuple[IngestionFlow, DataFrame]:
        request = flow.destination.request
        landing_df = read_table(
            spark, landing, source.table(request.table).landed
        ).filter(in_run_window)
        return flow, flow.rows(partial(source.serve, request, landing_df))

    for run_number, (start, end) in enumerate(pairwise([None, *run_ends]), 1):
        at_or_after_start = (
            lit(True)
            if start is None
            else col("fetched_at") >= timestamp_literal(start)
        )
        in_run_window = (
            at_or_after_start
            if end is None
            else at_or_after_start & (col("fetched_at") < timestamp_literal(end))
        )
        apply_and_publish(
            run_number,
            [build_batch(flow, in_run_window) for flow in flows],
            TRACKED_TABLES,
            warehouse,
            change_feed_table,
        )
    return change_feed_table.read().drop("old_values", "new_values")
