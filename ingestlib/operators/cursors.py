"""Helpers for incremental reads: cursors, strictly increasing offsets and chunked date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, isnull, struct

from ingestlib.operators.ordered import RunningAggregate, as_of_join, with_row_number

LOOKBACK_SECONDS = 300
PAGE_SIZE = 100
PAGES_PER_BATCH = 50
CHUNK_DAYS = 7
FIRST_SYNC_DAYS = 10


def filter_by_cursor(
    df: DataFrame, cursor_col: str, stored_cursor: Column, *, inclusive: bool = True
) -> DataFrame:
    """Keep rows after the stored cursor, and rows equal to it if ``inclusive``. A NULL stored cursor keeps all rows."""
    value = col(cursor_col)
    return df.filter(
        isnull(stored_cursor)
        | (value >= stored_cursor if inclusive else value > stored_cursor)
    )


def next_cursor(
    epoch_seconds: Column, lookback_seconds: int = LOOKBACK_SECONDS
) -> Column:
    """Aggregate to the latest timestamp minus a lookback window, so the next read picks up late-arriving rows."""
    return F.max(epoch_seconds) - lookback_seconds


def filter_offset_range(
    df: DataFrame,
    order_by: Sequence[str],
    start: Sequence[Column] | None,
    end: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep rows after the offset ``start``, up to and including ``end``. Replaying a range returns the same rows.

    An offset has one value per ``order_by`` column. A unique last column breaks ties between
    rows with the same cursor value, so reads neither stall on those rows nor skip them.
    """
    row_offset = struct(*order_by)
    leading_col = col(order_by[0])
    if start is not None:
        df = df.filter(
            (leading_col >= start[0]) & (row_offset > _offset_struct(order_by, start))
        )
    if end is not None:
        df = df.filter(
            (leading_col <= end[0]) & (row_offset <= _offset_struct(order_by, end))
        )
    return df


def _offset_struct(order_by: Sequence[str], values: Sequence[Column]) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(order_by, values, strict=True))
    )


def with_pagination(
    df: DataFrame,
    order_by: Sequence[str],
    page_size: int = PAGE_SIZE,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Split rows into bounded batches of pages, adding 1-based ``batch_no`` and ``page_no`` columns.

    ``order_by`` must define a total order.
    """
    page_index = f"((_position - 1) div {page_size})"
    page_exprs = {
        "batch_no": f"{page_index} div {pages_per_batch} + 1",
        "page_no": f"pmod({page_index}, {pages_per_batch}) + 1",
    }
    numbered_df = with_row_number(df, order_by, "_position")
    return numbered_df.withColumns(
        {name: F.expr(expr) for name, expr in page_exprs.items()}
    ).drop("_position")


def with_high_watermark(
    df: DataFrame, as_of_col: str, landed_df: DataFrame, cursor_col: str, name: str
) -> DataFrame:
    """Add the maximum ``cursor_col`` of the ``landed_df`` rows with ``fetched_at`` strictly before ``as_of_col``."""
    running_max = RunningAggregate("max", cursor_col, "before")
    return as_of_join(
        df,
        landed_df,
        probe_time=as_of_col,
        fact_time="fetched_at",
        name=name,
        running=running_max,
    )


def split_date_range(
    start: date | None, today: date, chunk_days: int = CHUNK_DAYS
) -> list[tuple[date, date]]:
    """Split the period from ``start`` to ``today`` into inclusive ranges of at most ``chunk_days`` days.

    Without a start date, the initial sync goes back ``FIRST_SYNC_DAYS``. A future start is clamped to today.
    """
    first_day = min(start, today) if start else today - timedelta(FIRST_SYNC_DAYS)
    chunk_starts = (
        first_day + timedelta(offset)
        for offset in range(0, (today - first_day).days + 1, chunk_days)
    )
    return [
        (chunk_start, min(chunk_start + timedelta(chunk_days - 1), today))
        for chunk_start in chunk_starts
    ]


def get_resume_points(chunks_df: DataFrame, key: str) -> DataFrame:
    """Return the date from which each key's chunked export must resume so that no failed chunk is skipped.

    ``chunks_df`` has one row per key, ``from_date`` and ``to_date``, with ``succeeded`` and
    ``failed_calls``. Ranges may overlap. They are scanned in order, without exploding them into days.
    """
    is_covered = "succeeded AND from_date <= to_date"
    ranges_df = chunks_df.groupBy(key, "from_date").agg(
        F.max("to_date").alias("to_date"),
        F.expr(f"max(if({is_covered}, to_date, NULL)) AS covered_to"),
        F.sum("failed_calls").alias("failed_calls"),
    )
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("from_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    uncovered_from = coalesce(
        date_add(F.max("covered_to").over(preceding_window), 1),
        F.min("from_date").over(key_window),
    )
    newly_covered_days = (
        "greatest(datediff(covered_to, greatest(from_date, uncovered_from)) + 1, 0)"
    )
    first_gap = "min(if(covered_to IS NOT NULL AND from_date > uncovered_from, uncovered_from, NULL))"
    return (
        ranges_df.withColumn("uncovered_from", uncovered_from)
        .groupBy(key)
        .agg(
            F.min("from_date").alias("first_day"),
            F.max("to_date").alias("last_day"),
            F.expr(
                f"coalesce({first_gap}, date_add(max(covered_to), 1), min(from_date)) AS resume_date"
            ),
            F.expr(
                f"greatest(datediff(max(to_date), min(from_date)) + 1, 0) - sum({newly_covered_days}) AS missing_days"
            ),
            F.sum("failed_calls").alias("failed_calls"),
        )
    )
