"""Run an ingestion spec on a schedule, and publish a change feed of its destination tables for each run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from ingestlib.operators.changes import DELETED, HISTORY_COLUMNS, Reduction, live
from ingestlib.operators.rejects import accepted
from ingestlib.plans.ingest import IngestionFlow
from ingestlib.sinks.table import Progress, Table
from ingestlib.sinks.warehouse import Warehouse
from ingestlib.streaming.flows import (
    LAST_BATCH,
    apply_batch,
    empty_batch,
    quarantine_batch,
)
from ingestlib.workspace import cached, run_concurrently, materialize

CREATED_BY_RUN = "created_by_run"

# Distinguishes the states before and after a batch. The name sorts first, so it cannot affect content tie-breaking.
_IS_AFTER = "$after"


class ChangeFeedSpec(NamedTuple):
    """The join ``key`` that matches a destination's old and new rows, and the ``columns`` tracked for changes."""

    key: Sequence[str]
    columns: Sequence[str]


def apply_and_publish(
    run_no: int,
    batches: Sequence[tuple[IngestionFlow, DataFrame]],
    specs: Mapping[str, ChangeFeedSpec],
    warehouse: Warehouse,
    feed_table: Table,
) -> None:
    """Append a run's row changes to ``feed_table``, then apply its batches idempotently. ``run_no`` starts at 1.

    The feed is committed first, so no changes are lost if the run is resumed between the two steps. Only new
    destinations are written before the feed: all their rows are inserts, so they are read back, not recomputed.
    """

    def create_if_missing(flow: IngestionFlow, batch_df: DataFrame) -> None:
        def write(table: Table, df: DataFrame, progress: Progress) -> None:
            flow.writer(table, df, {**progress, CREATED_BY_RUN: run_no})

        if not (table := flow.table(warehouse)).exists():
            apply_batch(table, write, accepted(batch_df), run_no)

    def compute_flow_changes(flow: IngestionFlow, batch_df: DataFrame) -> DataFrame:
        table = flow.table(warehouse)
        name = ".".join(flow.destination.name)
        if (
            table.progress.get(CREATED_BY_RUN)
            == table.progress.get(LAST_BATCH)
            == run_no
        ):
            changes_df = _as_inserts(table.stored(), specs[name])
        else:
            changes_df = compute_row_changes(
                table, accepted(batch_df), flow.reduction, specs[name]
            )
        return changes_df.select(
            lit(run_no).cast("bigint").alias("run_no"),
            lit(name).alias("destination"),
            "*",
        )

    def apply_flow_batch(flow: IngestionFlow, batch_df: DataFrame) -> None:
        apply_batch(flow.table(warehouse), flow.writer, accepted(batch_df), run_no)

    with ExitStack() as cache_stack:
        # Counting the rejects materializes each cache once, even if flows share it. Spark then has size
        # statistics for each batch, and avoids shuffling a stored table to join it with a small batch.
        for flow, batch_df in batches:
            quarantine_batch(
                flow.table(warehouse),
                cache_stack.enter_context(cached(batch_df)),
                run_no,
            )
        if run_no > feed_table.progress.get(LAST_BATCH, 0):
            run_concurrently(
                warehouse.spark,
                lambda flow_batch: create_if_missing(*flow_batch),
                batches,
            )
            change_dfs = run_concurrently(
                warehouse.spark,
                lambda flow_batch: compute_flow_changes(*flow_batch),
                batches,
            )
            feed_table.append(reduce(DataFrame.union, change_dfs), {LAST_BATCH: run_no})
        run_concurrently(
            warehouse.spark, lambda flow_batch: apply_flow_batch(*flow_batch), batches
        )


def compute_row_changes(
    table: Table, batch_df: DataFrame, reduction: Reduction, spec: ChangeFeedSpec
) -> DataFrame:
    """Return the rows that a batch would insert, update or delete, comparing only the rows it can affect.

    The columns are ``record_key``, ``change_type``, ``changed_columns``, and ``old_values`` and ``new_values`` as JSON.
    """
    if not table.exists():
        return _as_inserts(reduction.apply(batch_df), spec)
    stored_df, batch_df = (
        _select_required_columns(df, reduction, spec)
        for df in (table.unmerged(), batch_df)
    )
    # Filtering before the merge scans the table only once. A pending version that precedes the selected ones
    # may get an end that is too late, but it is the same in both states, so it never appears as a change.
    affected_df = reduction.split(stored_df, batch_df)[0].withColumn(
        _IS_AFTER, expr("explode(array(false, true))")
    )
    changes_df = affected_df.unionByName(
        batch_df.withColumn(_IS_AFTER, lit(True)), allowMissingColumns=True
    )
    if reduction.kind == "history":
        # Materialize because a history reduction reads its input several times.
        changes_df, _ = materialize(changes_df)
    per_state_reduction = replace(
        reduction, rule=replace(reduction.rule, keys=[*reduction.rule.keys, _IS_AFTER])
    )
    states_df, _ = materialize(per_state_reduction.apply(changes_df))
    return _diff_rows(
        states_df.filter(~col(_IS_AFTER)), states_df.filter(col(_IS_AFTER)), spec
    )


def _select_required_columns(
    df: DataFrame, reduction: Reduction, spec: ChangeFeedSpec
) -> DataFrame:
    """Keep the tracked columns and those the reduction needs. Without tie breakers, all are needed to break ties."""
    rule = reduction.rule
    if not rule.tie_breakers:
        return df
    paths = [
        *rule.keys,
        rule.sequence_by,
        *rule.tie_breakers,
        *reduction.totals,
        *spec.key,
        *spec.columns,
    ]
    required_columns = {
        path.split(".")[0].strip("`").lower()
        for path in [*paths, DELETED, *HISTORY_COLUMNS]
    }
    return df.drop(
        *(
            name
            for name in df.columns
            if name.split(".")[0].lower() not in required_columns
        )
    )


def _as_inserts(df: DataFrame, spec: ChangeFeedSpec) -> DataFrame:
    """Return all rows as inserts. ``limit(0)`` lets the optimizer eliminate the join with the empty side."""
    return _diff_rows(empty_batch(df).limit(0), df, spec)


def _diff_rows(
    before_df: DataFrame, after_df: DataFrame, spec: ChangeFeedSpec
) -> DataFrame:
    old_df, new_df = (
        live(df).select(*spec.key, struct(*spec.columns).alias(side))
        for side, df in (("old", before_df), ("new", after_df))
    )
    is_update = isnotnull("old") & isnotnull("new")
    changed_columns = (
        when(is_update & ~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in spec.columns
    )
    return (
        old_df.join(new_df, list(spec.key), "full")
        .filter("NOT old <=> new")
        .select(
            concat_ws(
                ":", *(_key_to_string(old_df.schema[name]) for name in spec.key)
            ).alias("record_key"),
            when(is_update, "update")
            .when(isnull("old"), "insert")
            .otherwise("delete")
            .alias("change_type"),
            sort_array(array_compact(array(*changed_columns))).alias("changed_columns"),
            *(
                to_json(side, {"timeZone": "UTC"}).alias(f"{side}_values")
                for side in ("old", "new")
            ),
        )
    )


def _key_to_string(field: StructField) -> Column:
    return (
        unix_seconds(field.name)
        if field.dataType == TimestampType()
        else col(field.name)
    ).cast("string")
