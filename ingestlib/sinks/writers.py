"""Write strategies for applying a batch of rows to a table.

A *writer* takes the target table, the rows and the progress metadata to commit with them. The same
writers are used for batch loads and streaming micro-batches.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from ingestlib.operators import changes, snapshots
from ingestlib.operators.changes import ChangeRule, Reduction
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import (
    REJECT_REASON,
    accepted,
    reject_counts,
    get_rejected_rows,
)
from ingestlib.operators.snapshots import SnapshotRule
from ingestlib.sinks.table import Progress, Table
from ingestlib.workspace import cached

logger = logging.getLogger(__name__)

Writer = Callable[[Table, DataFrame, Progress], None]

CURSOR = "cursor"
LAST_SNAPSHOT = "last_snapshot"
LAST_SNAPSHOT_ROWS = "last_snapshot_rows"
OPEN_VERSIONS = "open"
REJECT_COUNTS = "reject_counts"


def append(table: Table, rows: DataFrame, progress: Progress) -> None:
    """Append all rows without deduplicating by key."""
    table.append(rows, progress)


def append_counted(table: Table, rows: DataFrame, progress: Progress) -> None:
    """Append rejected rows to a quarantine table and increment its per-reason ``reject_counts``."""
    counts = dict(reject_counts(rows).collect())
    if counts:
        logger.info("Quarantined %s in %s.", counts, table.path)
    if counts or not table.exists():
        table.append(
            rows,
            {
                **progress,
                REJECT_COUNTS: dict(
                    Counter(table.progress.get(REJECT_COUNTS)) + Counter(counts)
                ),
            },
        )


def append_new(keys: Sequence[str], order_by: Sequence[str]) -> Writer:
    """Return an insert-only writer that appends the first row, by ``order_by``, of each new key."""

    def write(table: Table, rows: DataFrame, progress: Progress) -> None:
        new_rows = changes.deduplicate_by_key(rows, keys, order_by, first=True)
        if table.exists():
            # Semi-join first so that Spark can scan the existing keys without a shuffle when the batch is small.
            existing_keys = lookup_join(
                table.stored().select(*keys),
                rows.select(*keys).distinct(),
                keys,
                "semi",
            )
            new_rows = lookup_join(new_rows, existing_keys, keys, "anti")
        table.append(new_rows, progress)

    return write


def upsert(reduction: Reduction) -> Writer:
    """Return a writer that upserts change records using ``reduction``."""
    return lambda table, rows, progress: table.upsert(rows, reduction, progress)


def upsert_latest(rule: ChangeRule, totals: Sequence[str] = ()) -> Writer:
    """Return an SCD type 1 writer that keeps each key's latest change and sums ``totals`` over all its changes."""
    return upsert(Reduction("latest", rule, totals))


def upsert_history(rule: ChangeRule) -> Writer:
    """Return an SCD type 2 writer. Late-arriving versions are inserted in order among the existing ones."""
    return upsert(Reduction("history", rule))


def increment_counts(keys: Sequence[str], count_columns: Sequence[str]) -> Writer:
    """Return a writer that adds signed deltas to each key's counts, removing keys whose first count reaches zero."""
    return upsert(
        Reduction("counts", ChangeRule(keys, count_columns[0]), count_columns)
    )


def with_cursor(writer: Writer, cursor_expr: str) -> Writer:
    """Wrap ``writer`` to commit the maximum of a numeric SQL expression as the table's cursor, ignoring NULLs."""

    def write(table: Table, rows: DataFrame, progress: Progress) -> None:
        high_watermark = greatest(
            F.max(expr(cursor_expr)), lit(table.progress.get(CURSOR))
        )
        writer(table, rows, {**progress, CURSOR: rows.agg(high_watermark).first()[0]})

    return write


def replace_groups(groups: DataFrame) -> Writer:
    """Return a writer that overwrites the given ``groups``, whose columns form the group key.

    Listed groups with no incoming rows are emptied. Other groups are left unchanged.
    """
    return lambda table, rows, progress: table.replace_groups(
        rows, groups.distinct(), progress
    )


def apply_snapshots(
    table: Table,
    snapshots_df: DataFrame,
    rule: SnapshotRule,
    *,
    keep_history: bool,
    per_commit: int = snapshots.SNAPSHOTS_PER_PASS,
) -> None:
    """Apply the unprocessed snapshots in ``snapshots_df`` to the table in ascending order.

    New keys are inserted, changed keys updated and missing keys deleted; ``valid_from`` is the
    snapshot that introduced a row. With ``keep_history``, updated and deleted rows are retained as
    closed versions. These are immutable, so they go to separate parts that later snapshots never
    read. Each job applies up to ``per_commit`` snapshots, which does not affect the result.
    Rejected rows go to the table's quarantine.

    A snapshot must land atomically. If the last applied snapshot has since gained rows, those rows
    were treated as deletes, so this raises ValueError until the table is reset.
    """
    last_id = table.progress.get(LAST_SNAPSHOT)
    applied_count = table.progress.get(LAST_SNAPSHOT_ROWS)
    with cached(_count_rows_by_snapshot(snapshots_df, rule, last_id)) as counts_df:
        if (
            applied_count is not None
            and _snapshot_row_count(counts_df, rule, last_id) > applied_count
        ):
            raise ValueError(
                f"Snapshot {last_id} has grown since it was applied to {table.path}; it needs a full refresh."
            )
        for pending_ids in snapshots.iter_snapshot_batches(
            counts_df, rule, after=last_id
        ):
            all_usable = (
                REJECT_REASON not in counts_df.columns
                or get_rejected_rows(counts_df).isEmpty()
            )
            for start in range(0, len(pending_ids), per_commit):
                snapshot_ids = pending_ids[start : start + per_commit]
                extra_progress = {
                    LAST_SNAPSHOT_ROWS: _snapshot_row_count(
                        counts_df, rule, snapshot_ids[-1]
                    )
                }
                apply_snapshot_batch(
                    table,
                    snapshots_df,
                    rule,
                    snapshot_ids,
                    extra_progress,
                    keep_history=keep_history,
                    all_usable=all_usable,
                )
    if not table.exists():
        apply_snapshot_batch(
            table, snapshots_df, rule, [], {}, keep_history=keep_history
        )


def apply_snapshot_batch(
    table: Table,
    snapshots_df: DataFrame,
    rule: SnapshotRule,
    snapshot_ids: list[int],
    extra_progress: Progress,
    *,
    keep_history: bool,
    all_usable: bool = False,
) -> None:
    """Apply the given snapshots in a single commit. A snapshot ID with no rows represents an empty table.

    Set ``all_usable`` to skip the scan for rejected rows when the input is known to have none.
    """
    progress = {
        **extra_progress,
        LAST_SNAPSHOT: snapshot_ids[-1] if snapshot_ids else None,
    }
    if REJECT_REASON in snapshots_df.columns and snapshot_ids:
        last_quarantined_id = table.quarantine.progress.get(
            LAST_SNAPSHOT, snapshot_ids[0] - 1
        )
        is_pending = col(rule.snapshot_by).between(
            max(last_quarantined_id + 1, snapshot_ids[0]), snapshot_ids[-1]
        )
        append_counted(
            table.quarantine,
            get_rejected_rows(snapshots_df).filter(
                lit(False) if all_usable else is_pending
            ),
            progress,
        )
    open_versions = (
        table.read({OPEN_VERSIONS} if keep_history else None)
        if table.exists()
        else None
    )
    versions = snapshots.build_snapshot_history(
        accepted(snapshots_df), rule, snapshot_ids, open_versions
    )
    if keep_history:
        part = when(col("is_current"), OPEN_VERSIONS).otherwise(
            f"closed-{progress[LAST_SNAPSHOT]}"
        )
        table.replace_parts(versions, part, {OPEN_VERSIONS}, progress)
    else:
        table.overwrite(
            versions.filter("is_current").drop("valid_to", "is_current"), progress
        )


def _count_rows_by_snapshot(
    snapshots_df: DataFrame, rule: SnapshotRule, min_id: int | None
) -> DataFrame:
    """Count rows by snapshot and reject reason, from ``min_id`` onward. The small result fits in one partition."""
    filtered_df = (
        snapshots_df
        if min_id is None
        else snapshots_df.filter(col(rule.snapshot_by) >= min_id)
    )
    group_columns = [
        rule.snapshot_by,
        *([REJECT_REASON] if REJECT_REASON in snapshots_df.columns else []),
    ]
    return (
        filtered_df.groupBy(group_columns).agg(expr("count(*) AS _rows")).repartition(1)
    )


def _snapshot_row_count(
    counts_df: DataFrame, rule: SnapshotRule, snapshot_id: int
) -> int:
    return sum(
        row["_rows"]
        for row in counts_df.filter(col(rule.snapshot_by) == snapshot_id).collect()
    )
