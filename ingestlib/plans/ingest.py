"""The main entry point: ingest every table in a spec according to its ingestion mode."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ingestlib.operators.changes import (
    ChangeRule,
    Reduction,
    flag_unusable,
    union_feeds,
)
from ingestlib.operators.snapshots import SnapshotRule
from ingestlib.plans.spec import DestinationSpec, parse_destinations
from ingestlib.sinks import writers
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse
from ingestlib.sources.base import (
    DESTINATION,
    INGESTION_MODES,
    LandedTable,
    Source,
    TableInfo,
)
from ingestlib.sources.landing import is_landed, read_if_landed, stream_table
from ingestlib.sources.schemas import UNIQUE_SEQUENCE_COLUMNS
from ingestlib.streaming.flows import (
    apply_batch,
    process_available_batches,
    load,
    empty_batch,
    sync,
)
from ingestlib.workspace import cached, run_concurrently, create_small_df

SNAPSHOT_NUMBER = "snapshot_no"

_REPORT_SCHEMA = "destination string, source_table string, ingestion_type string, scd_type bigint, row_count bigint"


@dataclass(frozen=True)
class IngestionFlow:
    """The ingestion flow for one destination, based on source table metadata with the spec's overrides applied."""

    destination: DestinationSpec
    info: TableInfo

    @classmethod
    def of(cls, destination: DestinationSpec, source_info: TableInfo) -> IngestionFlow:
        """Build a flow. Raises ValueError if the mode is invalid or required keys or sequence columns are missing."""
        name = destination.source_table
        if (source_info.mode or "cdc") not in INGESTION_MODES:
            raise ValueError(
                f"The mode of {name} must be one of {INGESTION_MODES}, not {source_info.mode!r}."
            )
        mode = "append" if destination.scd_type is None else source_info.mode or "cdc"
        keys = destination.keys or source_info.keys
        cursor = destination.sequence_by or source_info.cursor
        if mode != "append" and not (keys and (cursor or mode == "snapshot")):
            raise ValueError(
                f"{name} cannot be ingested as {mode} without primary_keys and a sequence."
            )
        keys = keys if destination.sets is None else [DESTINATION, *keys]
        return cls(
            destination, replace(source_info, mode=mode, keys=keys, cursor=cursor)
        )

    @property
    def reduction(self) -> Reduction:
        """The CDC reduction: full history for SCD Type 2, otherwise the latest record per key."""
        rule = ChangeRule(self.info.keys, self.info.cursor, self.info.tie_breakers)
        return Reduction(
            "history" if self.destination.scd_type == 2 else "latest", rule
        )

    @property
    def writer(self) -> writers.Writer:
        """The append or upsert writer for each batch. Not used in snapshot mode."""
        return (
            writers.append
            if self.info.mode == "append"
            else writers.upsert(self.reduction)
        )

    def table(self, warehouse: Warehouse, counted: bool = False) -> Table:
        """Return the target table. A shared matrix table is clustered by destination."""
        clustered_by = None if self.destination.sets is None else DESTINATION
        return warehouse.table(
            *self.destination.name, clustered_by=clustered_by, counted=counted
        )

    def rows(self, read: Callable[[bool], DataFrame]) -> DataFrame:
        """Return the input with invalid rows flagged. ``read(False)`` supplies rows, ``read(True)`` deletes."""
        df = read(False)
        if self.info.mode == "append":
            return df
        if self.info.mode == "snapshot":
            df = df if self.info.snapshot_by else df.withColumn(SNAPSHOT_NUMBER, lit(0))
            return flag_unusable(df, self._snapshot_rule.as_changes)
        df = union_feeds(df, read(True)) if self.info.mode == "cdc_with_deletes" else df
        return flag_unusable(df, self.reduction.rule)

    def run(self, df: DataFrame, table: Table) -> None:
        """Update the table from ``df``, which is a batch DataFrame in snapshot mode and a stream otherwise."""
        keep_history = self.destination.scd_type == 2
        if self.info.mode != "snapshot":
            sync(
                df,
                table,
                self.writer,
                numbered_by=(
                    self.info.numbered_by if self.info.mode == "append" else None
                ),
            )
        elif self.info.snapshot_by:
            writers.apply_snapshots(
                table, df, self._snapshot_rule, keep_history=keep_history
            )
        else:
            # The source only exposes its current state, so each run is treated as a new snapshot.
            snapshot_no = (table.progress.get(writers.LAST_SNAPSHOT) or 0) + 1
            with cached(
                df.withColumn(SNAPSHOT_NUMBER, lit(snapshot_no).cast("bigint"))
            ) as snapshot_df:
                writers.apply_snapshot_batch(
                    table,
                    snapshot_df,
                    self._snapshot_rule,
                    [snapshot_no],
                    {},
                    keep_history=keep_history,
                )

    @property
    def _snapshot_rule(self) -> SnapshotRule:
        info = self.info
        return SnapshotRule(
            info.keys,
            info.snapshot_by or SNAPSHOT_NUMBER,
            info.tie_breakers,
            info.ignored,
        )


def plan(
    spark: SparkSession, spec: Mapping[str, Any], source: Source
) -> list[IngestionFlow]:
    """Build the flows for a spec. Source metadata is fetched once per distinct table and set of options."""
    destinations = parse_destinations(spark, spec)
    table_infos = source.describe([destination.request for destination in destinations])
    return [
        IngestionFlow.of(destination, info)
        for destination, info in zip(destinations, table_infos, strict=True)
    ]


def ingest(
    spark: SparkSession,
    spec: Mapping[str, Any],
    source: Source,
    warehouse: Warehouse,
    *,
    full_refresh: bool | Collection[str] = False,
) -> DataFrame:
    """Update every destination in ``spec`` and report its ingestion mode, SCD type and row count.

    The whole spec is validated before anything is written. Destinations then run concurrently, and
    each resumes independently after an interruption. ``full_refresh`` reloads all destinations, or
    only the named ones. A destination with a catalog and schema is also published there as a view.
    """

    def read_source(flow: IngestionFlow) -> DataFrame:
        request = flow.destination.request
        is_snapshot = flow.info.mode == "snapshot"
        return flow.rows(
            lambda deletes: (
                source.read(request) if is_snapshot else source.stream(request, deletes)
            )
        )

    def run_flow(flow: IngestionFlow, df: DataFrame) -> tuple:
        destination = flow.destination
        mode = flow.info.mode
        table = flow.table(warehouse, counted=True)
        name = ".".join(destination.name)
        if full_refresh is True or name in (full_refresh or ()):
            table.reset()
        flow.run(df, table)
        if len(destination.name) > 1:
            warehouse.publish(*destination.name)
        scd_type = None if mode == "append" else destination.scd_type
        return name, destination.source_table, mode, scd_type, table.row_count()

    tasks = [
        partial(run_flow, flow, read_source(flow)) for flow in plan(spark, spec, source)
    ]
    return create_small_df(
        spark, run_concurrently(spark, lambda task: task(), tasks), _REPORT_SCHEMA
    )


def ingest_with_shared_streams(
    spark: SparkSession,
    landing: str,
    tables: Mapping[str, LandedTable],
    warehouse: Warehouse,
) -> None:
    """Ingest ``tables``, keyed by ``schema.table``, with default settings and one stream per landing table."""
    flows = {
        name: IngestionFlow.of(
            DestinationSpec(name, tuple(name.split(".", 1))), table.info
        )
        for name, table in tables.items()
    }

    def derive_rows(name: str, landing_df: DataFrame) -> DataFrame:
        return flows[name].rows(partial(tables[name].derive, landing_df))

    def ingest_snapshots(name: str) -> None:
        flows[name].run(
            derive_rows(name, read_if_landed(spark, landing, tables[name].landed)),
            flows[name].table(warehouse),
        )

    def ingest_feed(landing_table: str) -> None:
        targets = [
            name
            for name in tables
            if tables[name].landed == landing_table and name not in snapshot_tables
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            def write_target(name: str) -> None:
                with cached(derive_rows(name, batch_df)) as derived_df:
                    apply_batch(
                        flows[name].table(warehouse),
                        flows[name].writer,
                        derived_df,
                        batch_id,
                    )

            run_concurrently(spark, write_target, targets)

        def create_if_missing(name: str) -> None:
            if not (table := flows[name].table(warehouse)).exists():
                load(
                    derive_rows(
                        name, empty_batch(read_if_landed(spark, landing, landing_table))
                    ),
                    table,
                    flows[name].writer,
                )

        if is_landed(spark, landing, landing_table):
            stream_df = stream_table(spark, landing, landing_table)
            checkpoint = warehouse.table("feeds", landing_table).checkpoint
            process_available_batches(
                stream_df,
                checkpoint,
                process_batch,
                numbered_by=UNIQUE_SEQUENCE_COLUMNS.get(landing_table),
            )
        run_concurrently(spark, create_if_missing, targets)

    snapshot_tables = [name for name in tables if flows[name].info.mode == "snapshot"]
    feeds = sorted(
        {table.landed for name, table in tables.items() if name not in snapshot_tables}
    )
    tasks = [
        *(partial(ingest_feed, feed) for feed in feeds),
        *(partial(ingest_snapshots, name) for name in snapshot_tables),
    ]
    run_concurrently(spark, lambda task: task(), tasks)
