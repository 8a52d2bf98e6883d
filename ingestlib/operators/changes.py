"""Reduce a change feed to the latest state (SCD Type 1) or to versioned history (SCD Type 2).

The result depends only on the set of changes, never on their arrival order. Reducing stored rows
together with a new batch therefore produces the same table as reducing the whole feed at once.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
)

from ingestlib.functions.sql import identifier
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import (
    RunningAggregate,
    top_n_per_key,
    with_running_aggregates,
)
from ingestlib.operators.rejects import flag_rejects

DELETED = "_deleted"
HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current", "ended_by_delete")


@dataclass(frozen=True)
class ChangeRule:
    """Defines the keys that identify a record and the ordering of its changes.

    All names may be nested paths. When ``sequence_by`` ties, a delete takes precedence, then the greatest
    ``tie_breakers``. Without tie breakers, row content breaks the tie so that reruns are deterministic.
    """

    keys: Sequence[str]
    sequence_by: str
    tie_breakers: Sequence[str] = ()

    def order(self, changes_df: DataFrame) -> list[Column | str]:
        """Return the sort columns that rank changes within a key, most significant first."""
        columns = changes_df.columns
        row_json = to_json(struct(*map(identifier, sorted(columns))))
        return [
            self.sequence_by,
            *([DELETED] if DELETED in columns else []),
            *(self.tie_breakers or [row_json]),
        ]


@dataclass(frozen=True)
class Reduction:
    """Defines what a table stores per key: the 'latest' change, the full 'history', or the 'counts' in ``totals``.

    'latest' also sums the ``totals`` columns. 'counts' drops a key when its first total is zero.
    """

    kind: Literal["latest", "history", "counts"]
    rule: ChangeRule
    totals: Sequence[str] = ()

    def condense(self, changes_df: DataFrame) -> DataFrame:
        """Compact the changes into a smaller set that has the same effect when merged with any other changes."""
        if self.kind == "history":
            return deduplicate_versions(changes_df.drop(*HISTORY_COLUMNS), self.rule)
        if self.kind == "counts":
            return changes_df.groupBy(*self.rule.keys).agg(
                *(F.sum(name).alias(name) for name in self.totals)
            )
        return (
            latest_with_totals(changes_df, self.rule, self.totals)
            if self.totals
            else latest(changes_df, self.rule)
        )

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Build the table's rows from these changes alone. The input may include existing table rows."""
        if self.kind == "history":
            return history(changes_df.drop(*HISTORY_COLUMNS), self.rule)
        condensed_df = self.condense(changes_df)
        return (
            condensed_df.filter(col(self.totals[0]) != 0)
            if self.kind == "counts"
            else condensed_df
        )

    def split(
        self, target_df: DataFrame, changes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the target into rows that the changes can affect and rows that they cannot.

        For a history table, a key's affected rows start at the version preceding its earliest change.
        """
        key_aliases = {
            path: f"_key{index}" for index, path in enumerate(self.rule.keys)
        }
        changes_by_key = changes_df.groupBy(
            *(col(path).alias(name) for path, name in key_aliases.items())
        )
        joined_df = lookup_join(
            target_df,
            changes_by_key.agg(
                struct(F.min(self.rule.sequence_by).alias("at")).alias("_first")
            ),
            key_aliases,
        )
        is_affected = isnotnull("_first")
        if self.kind == "history":
            is_affected &= expr("coalesce(valid_to >= _first.at, true)")
        return joined_df.filter(is_affected).drop("_first"), joined_df.filter(
            ~is_affected
        ).drop("_first")


def flag_unusable(
    changes_df: DataFrame, rule: ChangeRule, raw: str | None = None
) -> DataFrame:
    """Flag changes that cannot be applied because a key or the sequence value is NULL."""
    return flag_rejects(
        changes_df,
        {
            "missing_key": any_null(rule.keys),
            "invalid_sequence": isnull(rule.sequence_by),
        },
        raw,
    )


def flag_missing_keys(
    df: DataFrame, keys: Sequence[str], raw: str | None = None
) -> DataFrame:
    """Flag rows with a NULL in any key column."""
    return flag_rejects(df, {"missing_key": any_null(keys)}, raw)


def any_null(paths: Sequence[str]) -> Column:
    """Return a condition that is true when any of the column paths is NULL."""
    return reduce(operator.or_, map(isnull, paths))


def union_feeds(upserts_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Union upserts and deletes into one change feed. A delete needs only its keys and sequence value."""
    return upserts_df.withColumn(DELETED, lit(False)).unionByName(
        deletes_df.withColumn(DELETED, lit(True)), True
    )


def live(df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the delete flag, if present."""
    return (
        df.filter(f"NOT coalesce({DELETED}, false)").drop(DELETED)
        if DELETED in df.columns
        else df
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    first: bool = False,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` for each key (NULLs sort lowest), or the smallest if ``first``.

    Each task emits one row per key before the shuffle, even for hot keys.
    """
    return top_n_per_key(
        df, keys, [(asc if first else desc)(column) for column in order_by], 1
    )


def latest(changes_df: DataFrame, rule: ChangeRule) -> DataFrame:
    """Return the latest change for each key. Deletes are kept as tombstones so they supersede older upserts."""
    return deduplicate_by_key(changes_df, rule.keys, rule.order(changes_df))


def latest_with_totals(
    changes_df: DataFrame, rule: ChangeRule, sum_columns: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, like ``latest``, with ``sum_columns`` summed over all its changes."""
    sort_key = struct(
        *(
            coalesce(column).alias(f"rank{index}")
            for index, column in enumerate(rule.order(changes_df))
        )
    )
    aggregated_df = changes_df.groupBy(
        *(col(key).alias(f"_key{index}") for index, key in enumerate(rule.keys))
    ).agg(
        max_by(struct("*"), sort_key).alias("_winner"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return aggregated_df.selectExpr(
        *(
            ("" if name in sum_columns else "_winner.") + identifier(name)
            for name in changes_df.columns
        )
    )


def deduplicate_versions(changes_df: DataFrame, rule: ChangeRule) -> DataFrame:
    """Keep the highest-ranked change for each key and sequence value."""
    return deduplicate_by_key(
        changes_df,
        list(dict.fromkeys([*rule.keys, rule.sequence_by])),
        rule.order(changes_df),
    )


def history(changes_df: DataFrame, rule: ChangeRule) -> DataFrame:
    """Build SCD Type 2 history with ``valid_from``, ``valid_to`` (the next sequence value) and ``is_current``.

    For feeds with deletes, ``ended_by_delete`` indicates whether the next change is a delete. Deletes are
    kept as tombstones so they can still close late-arriving versions; ``live`` filters them out. Every
    change must have its keys and a sequence value; ``flag_unusable`` flags those that do not.
    """
    has_deletes = DELETED in changes_df.columns
    versions_df = deduplicate_versions(changes_df, rule)
    # Find successors using only keys and sequence values, so full rows are shuffled only once.
    paths_by_alias = {f"_key{index}": path for index, path in enumerate(rule.keys)} | {
        "_at": rule.sequence_by
    }
    change_struct = struct(
        col(rule.sequence_by).alias("at"), *([DELETED] if has_deletes else [])
    )
    timeline_df = versions_df.select(
        *(col(path).alias(name) for name, path in paths_by_alias.items()),
        change_struct.alias("_next"),
    )
    successors_df = with_running_aggregates(
        timeline_df,
        list(paths_by_alias)[:-1],
        "_at",
        {"_next": RunningAggregate("min", "_next", "after")},
    )
    join_conditions = [col(path) == col(name) for name, path in paths_by_alias.items()]
    with_next_df = versions_df.join(successors_df, join_conditions, "left").drop(
        *paths_by_alias
    )
    history_columns = {
        "valid_from": col(rule.sequence_by),
        "valid_to": col("_next.at"),
        "is_current": isnull("_next"),
    }
    if has_deletes:
        history_columns["ended_by_delete"] = coalesce(f"_next.{DELETED}", lit(False))
    return with_next_df.withColumns(history_columns).drop("_next")


def compact_history(
    changes_df: DataFrame, rule: ChangeRule, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build history with one row per run of consecutive versions that have equal ``tracked_columns`` values.

    Each run is represented by its first version; ``version_count`` is the number of versions in the run.
    """
    compared_columns = [
        *tracked_columns,
        *([DELETED] if DELETED in changes_df.columns else []),
    ]
    sequence = col(rule.sequence_by).alias("at")
    state = struct(*compared_columns)
    running_aggregates = {
        "_previous": RunningAggregate(
            "max", struct(sequence, state.alias("state")), "before"
        ),
        "_remaining": RunningAggregate("sum", lit(1), "from"),
    }
    run_starts_df = (
        with_running_aggregates(
            deduplicate_versions(changes_df, rule),
            rule.keys,
            rule.sequence_by,
            running_aggregates,
        )
        .filter(~equal_null(state, "_previous.state"))
        .drop("_previous")
    )
    next_run_start = RunningAggregate("min", struct(sequence, "_remaining"), "after")
    history_columns = {
        "valid_from": col(rule.sequence_by),
        "valid_to": col("_next.at"),
        "is_current": isnull("_next"),
        "version_count": expr("_remaining - coalesce(_next._remaining, 0)"),
    }
    with_next_df = with_running_aggregates(
        run_starts_df, rule.keys, rule.sequence_by, {"_next": next_run_start}
    )
    return with_next_df.withColumns(history_columns).drop("_next", "_remaining")


def current(history_df: DataFrame) -> DataFrame:
    """Return the latest state of a history table: its current, non-deleted versions."""
    return live(history_df).filter("is_current")


def as_of(history_df: DataFrame, timestamps: Sequence[Column]) -> DataFrame:
    """Return the versions that were valid at each timestamp, with that timestamp in an ``as_of`` column."""
    exploded_df = live(history_df).select(
        explode(array(*timestamps)).alias("as_of"), "*"
    )
    return exploded_df.filter(
        "valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)"
    )


def count_merge_outcomes(
    changes_df: DataFrame, rule: ChangeRule, batch_column: str
) -> DataFrame:
    """Compute per-batch metrics for merging the batches, in order, into a latest-state table.

    Counts each batch's rows, its ``inserted``, ``updated``, ``replayed`` and ``late`` keys, and the
    ``target_rows`` stored after the merge. Rows are aggregated to one per key and batch before windowing.
    """
    key_columns = {f"_key{index}": col(key) for index, key in enumerate(rule.keys)}
    preceding_batches_window = (
        Window.partitionBy(*key_columns)
        .orderBy(batch_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = (
        changes_df.withColumns(key_columns)
        .groupBy(*key_columns, batch_column)
        .agg(F.max(rule.sequence_by).alias("offered"), count(lit(1)).alias("row_count"))
        .withColumn("stored", F.max("offered").over(preceding_batches_window))
        .groupBy(batch_column)
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("count_if(stored IS NULL) AS inserted"),
            expr("count_if(offered > stored) AS updated"),
            expr("count_if(offered = stored) AS replayed"),
            expr("count_if(offered < stored) AS late"),
        )
    )
    return counts_df.withColumn(
        "target_rows", F.sum("inserted").over(Window.orderBy(batch_column))
    )
