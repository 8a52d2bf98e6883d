"""Detect changes between full snapshots of a table that has no change feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    get,
    isnull,
    lag,
    lead,
    lit,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ingestlib.functions.sql import sql_lambda, identifier, literal, named_struct
from ingestlib.operators.changes import ChangeRule, latest, deduplicate_versions

# Maximum snapshots compared in one query plan. A key has one row per snapshot, so this bounds its window partition.
SNAPSHOTS_PER_PASS = 256


@dataclass(frozen=True)
class SnapshotRule:
    """Column configuration for comparing a series of snapshots.

    ``snapshot_by`` is the integer id column that orders the snapshots. Duplicate keys within a
    snapshot resolve to the row with the greatest ``tie_breakers``. Those columns and the ``ignored``
    ones are metadata; all other non-key columns are content and are compared for changes.
    """

    keys: Sequence[str]
    snapshot_by: str
    tie_breakers: Sequence[str] = ()
    ignored: Sequence[str] = ()

    @property
    def as_changes(self) -> ChangeRule:
        """The equivalent rule for treating the snapshots as a change feed."""
        return ChangeRule(self.keys, self.snapshot_by, self.tie_breakers)

    def content(self, schema: StructType) -> dict[str, str]:
        """Return a comparable SQL expression for each content column."""
        excluded_columns = {
            *self.keys,
            self.snapshot_by,
            *self.tie_breakers,
            *self.ignored,
            "valid_from",
            "_step",
        }
        return {
            field.name: _to_comparable(identifier(field.name), field.dataType)
            for field in schema
            if field.name not in excluded_columns
        }


def iter_snapshot_batches(
    snapshots: DataFrame, rule: SnapshotRule, after: int | None = None
) -> Iterator[list[int]]:
    """Yield the snapshot ids greater than ``after``, ascending, in batches of at most ``SNAPSHOTS_PER_PASS``."""
    snapshot_col = col(rule.snapshot_by)
    while True:
        pending_df = snapshots.filter(
            snapshot_col.isNotNull() if after is None else snapshot_col > after
        )
        snapshot_ids = [
            row[0]
            for row in pending_df.select(snapshot_col)
            .distinct()
            .orderBy(snapshot_col)
            .take(SNAPSHOTS_PER_PASS)
        ]
        if snapshot_ids:
            yield snapshot_ids
        if len(snapshot_ids) < SNAPSHOTS_PER_PASS:
            return
        after = snapshot_ids[-1]


def last_snapshot(snapshots: DataFrame, rule: SnapshotRule) -> DataFrame:
    """Return the latest snapshot, deduplicated by key. The filter on its id is pushed down to the scan."""
    latest_id = snapshots.agg(F.max(rule.snapshot_by)).scalar()
    return latest(snapshots.filter(col(rule.snapshot_by) == latest_id), rule.as_changes)


def find_duplicate_keys(snapshots: DataFrame, rule: SnapshotRule) -> DataFrame:
    """Return the keys that are duplicated within a snapshot, with their ``row_count``."""
    return (
        snapshots.groupBy(rule.snapshot_by, *rule.keys)
        .agg(expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )


def build_snapshot_history(
    snapshots: DataFrame,
    rule: SnapshotRule,
    snapshot_ids: Sequence[int],
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 history by applying the snapshots in ``snapshot_ids`` to the ``open_versions``.

    A version is a maximal run of consecutive snapshots in which a key is present with unchanged
    content. ``valid_from`` is the run's first snapshot and ``valid_to`` is the first one after the run.
    """
    df = _with_snapshot_index(snapshots, rule, snapshot_ids).withColumn(
        "valid_from", col(rule.snapshot_by).cast("bigint")
    )
    if open_versions is not None:
        stored_df = open_versions.drop("valid_to", "is_current").withColumn(
            "_step", lit(0)
        )
        df = df.unionByName(stored_df, allowMissingColumns=True)

    key_window = Window.partitionBy(*rule.keys)
    ordered_window = key_window.orderBy("_step")
    content = expr(named_struct({"present": "true", **rule.content(df.schema)}))
    window_columns = {
        "_previous_step": lag("_step").over(ordered_window),
        "_last_step": F.max("_step").over(key_window),
        "_unchanged": equal_null(content, lag(content).over(ordered_window)),
    }
    version_starts_df = df.withColumns(window_columns).filter(
        "NOT (_unchanged AND _previous_step = _step - 1)"
    )
    version_end_index = coalesce(
        lead("_previous_step").over(ordered_window), "_last_step"
    )
    return (
        version_starts_df.withColumn(
            "valid_to", get(expr(_bigint_array_sql(snapshot_ids)), version_end_index)
        )
        .withColumn("is_current", isnull("valid_to"))
        .drop("_step", *window_columns)
    )


def diff_snapshots(snapshots: DataFrame, rule: SnapshotRule) -> DataFrame:
    """Compare each snapshot with the previous one, classifying each key as 'insert', 'update', 'delete' or 'same'.

    For updates, ``changed_columns`` lists the columns that differ, in alphabetical order.
    """
    diff_df, overlap_ids = None, []
    for snapshot_ids in iter_snapshot_batches(snapshots, rule):
        batch_diff_df = _compute_diff(
            snapshots, rule, overlap_ids + snapshot_ids
        ).filter(col(rule.snapshot_by) >= snapshot_ids[0])
        diff_df = batch_diff_df if diff_df is None else diff_df.union(batch_diff_df)
        overlap_ids = snapshot_ids[-1:]
    return _compute_diff(snapshots, rule, []) if diff_df is None else diff_df


def _compute_diff(
    snapshots: DataFrame, rule: SnapshotRule, snapshot_ids: Sequence[int]
) -> DataFrame:
    content = dict(sorted(rule.content(snapshots.schema).items()))
    ordered_window = Window.partitionBy(*rule.keys).orderBy("_step")
    changed_columns_sql = "".join(
        f", if(_content.{identifier(name)} <=> _before.{identifier(name)}, NULL, {literal(name)})"
        for name in content
    )
    next_id_sql = f"get({_bigint_array_sql(snapshot_ids)}, _step)"
    return (
        _with_snapshot_index(snapshots, rule, snapshot_ids)
        .withColumn("_content", expr(named_struct({"_present": "true", **content})))
        .withColumns(
            {
                "_before": lag("_content").over(ordered_window),
                "_was_there": equal_null(
                    lag("_step").over(ordered_window), expr("_step - 1")
                ),
                "_stays": equal_null(
                    lead("_step").over(ordered_window), expr("_step + 1")
                ),
            }
        )
        .withColumn(
            "_changed", expr(f"array_compact(array(string(NULL){changed_columns_sql}))")
        )
        .withColumn(
            "_leaves",
            expr(
                f"explode(if(_stays OR {next_id_sql} IS NULL, array(false), array(false, true)))"
            ),
        )
        .select(
            expr(f"if(_leaves, {next_id_sql}, {identifier(rule.snapshot_by)})").alias(
                rule.snapshot_by
            ),
            *rule.keys,
            expr(
                "CASE WHEN _leaves THEN 'delete' WHEN NOT _was_there THEN 'insert' "
                "WHEN size(_changed) > 0 THEN 'update' ELSE 'same' END AS change_type"
            ),
            expr(
                "if(_was_there AND NOT _leaves, _changed, array()) AS changed_columns"
            ),
        )
    )


def _with_snapshot_index(
    snapshots: DataFrame, rule: SnapshotRule, snapshot_ids: Sequence[int]
) -> DataFrame:
    """Deduplicate by key and snapshot, and add the snapshot's one-based index in ``snapshot_ids`` as ``_step``."""
    snapshot_col = identifier(rule.snapshot_by)
    filtered_df = snapshots.filter(
        f"{snapshot_col} BETWEEN {snapshot_ids[0]} AND {snapshot_ids[-1]}"
        if snapshot_ids
        else "false"
    )
    snapshot_index = expr(
        f"int(array_position({_bigint_array_sql(snapshot_ids)}, bigint({snapshot_col})))"
    )
    return deduplicate_versions(filtered_df, rule.as_changes).withColumn(
        "_step", snapshot_index
    )


def _bigint_array_sql(values: Sequence[int]) -> str:
    return f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)"


def _to_comparable(value: str, data_type: DataType) -> str:
    """Build SQL that recursively replaces maps with their sorted entries, since Spark cannot compare maps."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        entry_lambda = sql_lambda(
            lambda entry: f"struct({entry}.key, {_to_comparable(f'{entry}.value', data_type.valueType)})"
        )
        return f"sort_array(transform(map_entries({value}), {entry_lambda}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {sql_lambda(lambda item: _to_comparable(item, data_type.elementType))})"
    fields = {
        field.name: _to_comparable(f"{value}.{identifier(field.name)}", field.dataType)
        for field in data_type
    }
    return f"if({value} IS NULL, NULL, {named_struct(fields)})"
