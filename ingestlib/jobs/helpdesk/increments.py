"""Read the ticket feed incrementally by cursor or offset, and measure the impact of late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from ingestlib.functions.instants import (
    timestamp_literal,
    format_iso_timestamp,
    utc_date,
    utc_month,
)
from ingestlib.jobs.helpdesk.feeds import TICKET_CHANGE_RULE, read_valid_changes
from ingestlib.operators import cursors
from ingestlib.operators.changes import count_merge_outcomes
from ingestlib.operators.joins import lookup_join
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.workspace import cached

OFFSET_ORDER = ("updated_at", "row_id")
LAG_ACCURACY = 10_000


def read_increment(changes: DataFrame, table: Table) -> DataFrame:
    """Append the changes at or after the stored cursor to the table, and return them.

    The new cursor is committed atomically with the rows, so a failed write never advances it. The
    filter compares the raw timestamp string, which lets the scan skip row groups.
    """
    run_number = table.progress.get("run", 0) + 1
    stored_cursor = table.progress.get("cursor")
    start_cursor = lit(stored_cursor).cast("bigint")
    increment = cursors.filter_by_cursor(
        changes, "updated_at_text", format_iso_timestamp(start_cursor)
    )
    next_cursor = increment.agg(
        coalesce(cursors.next_cursor(unix_seconds("updated_at")), start_cursor)
    ).first()[0]

    rows = increment.select("row_id", "ticket_id", "updated_at", "status").distinct()
    previous_rows = (
        cursors.filter_by_cursor(
            table.read(), "updated_at", timestamp_seconds(start_cursor)
        )
        if run_number > 1
        else rows.limit(0)
    )
    flagged_rows = rows.join(
        previous_rows.selectExpr("row_id", "true AS is_reread").distinct(),
        "row_id",
        "left",
    )
    audit_columns = {
        "is_reread": isnotnull("is_reread"),
        "start_cursor": timestamp_seconds(start_cursor),
        "next_cursor": timestamp_seconds(lit(next_cursor).cast("bigint")),
        "run": lit(run_number).cast("bigint"),
    }
    table.append(
        flagged_rows.withColumns(audit_columns),
        {"run": run_number, "cursor": next_cursor},
    )
    return table.read().filter(col("run") == run_number).drop("run")


def tickets_increment_read(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    first_run_at: str = "2025-03-01",
) -> DataFrame:
    """Read incrementally from the stored cursor, which includes a five-minute lookback for late-arriving rows.

    If there is no cursor yet, first run an initial load of the rows fetched before ``first_run_at``.
    """
    changes = read_valid_changes(
        spark, landing, "fetched_at", "updated_at_text", "status"
    )
    table = resolve_warehouse(spark, warehouse).table("ticket_increments")
    if not table.exists():
        read_increment(
            changes.filter(col("fetched_at") < timestamp_literal(first_run_at)), table
        )
    return read_increment(changes, table)


def tickets_capped_batches(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    page_size: int = cursors.PAGE_SIZE,
    pages_per_batch: int = cursors.PAGES_PER_BATCH,
) -> DataFrame:
    """Paginate the rows after the stored offset into bounded batches, and commit the end offset.

    Pages follow cursor order, so the batch limit never skips older rows. All pages are computed
    at once from row numbers rather than read sequentially.
    """
    table = resolve_warehouse(spark, warehouse).table("ticket_batches")
    stored_offset = table.progress.get("offset")
    start_offset = (
        [timestamp_seconds(lit(stored_offset[0])), lit(stored_offset[1]).cast("bigint")]
        if stored_offset
        else None
    )
    new_changes = cursors.filter_offset_range(
        read_valid_changes(spark, landing).select(*OFFSET_ORDER),
        OFFSET_ORDER,
        start_offset,
    )
    pages = (
        cursors.with_pagination(
            new_changes.distinct(), OFFSET_ORDER, page_size, pages_per_batch
        )
        .groupBy("batch_no", "page_no")
        .agg(
            expr("count(*) AS row_count"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
            max_by("row_id", struct(*OFFSET_ORDER)).alias("last_row_id"),
        )
    )
    with cached(pages):
        end_offset = pages.agg(
            F.max(array(unix_seconds("last_updated_at"), "last_row_id"))
        ).first()[0]
        table.overwrite(pages, {"offset": end_offset or stored_offset})
    return table.read()


def tickets_lookback_misses(
    spark: SparkSession,
    landing: str,
    *,
    lookback_seconds: int = cursors.LOOKBACK_SECONDS,
) -> DataFrame:
    """Return the rows that arrived more than ``lookback_seconds`` behind the high watermark.

    A cursor-based read would miss them. ``seen_before`` indicates whether the same version was fetched earlier.
    """
    changes = read_valid_changes(spark, landing, "fetched_at")
    late_rows = (
        cursors.with_high_watermark(
            changes, "fetched_at", changes, "updated_at", "high_watermark"
        )
        .withColumn(
            "seconds_behind",
            unix_seconds("high_watermark") - unix_seconds("updated_at"),
        )
        .filter(col("seconds_behind") > lookback_seconds)
        .distinct()
    )
    first_fetch_times = changes.groupBy("ticket_id", "updated_at").agg(
        F.min("fetched_at").alias("first_fetched_at")
    )
    return lookup_join(
        late_rows, first_fetch_times, ["ticket_id", "updated_at"], "inner"
    ).selectExpr(
        "row_id",
        "ticket_id",
        "updated_at",
        "high_watermark",
        "seconds_behind",
        "first_fetched_at < fetched_at AS seen_before",
    )


def tickets_merge_outcomes(spark: SparkSession, landing: str) -> DataFrame:
    """Count the tickets in each daily batch that an upsert inserts, updates, replays or ignores as late."""
    changes = read_valid_changes(spark, landing, "fetched_at")
    daily_batches = changes.withColumn(
        "batch_day", utc_date(unix_seconds("fetched_at"))
    )
    return count_merge_outcomes(daily_batches, TICKET_CHANGE_RULE, "batch_day")


def ticket_lag_quantiles_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate monthly quantiles of ingestion lag in seconds, to help choose a safe lookback window.

    The quantiles come from mergeable sketches whose relative rank error is at most ``1 / LAG_ACCURACY``.
    """
    fetched_epoch = unix_seconds("fetched_at")
    lags = read_valid_changes(spark, landing, "fetched_at").select(
        "row_id",
        utc_month(fetched_epoch).alias("fetch_month"),
        (fetched_epoch - unix_seconds("updated_at")).alias("lag"),
    )
    monthly_stats = (
        lags.distinct()
        .groupBy("fetch_month")
        .agg(
            expr("count(*) AS row_count"),
            percentile_approx("lag", [0.5, 0.95, 0.99], LAG_ACCURACY).alias("lags"),
            F.max("lag").alias("max_lag"),
        )
    )
    quantiles = ("lags[0] AS lag_p50", "lags[1] AS lag_p95", "lags[2] AS lag_p99")
    return monthly_stats.selectExpr("fetch_month", "row_count", *quantiles, "max_lag")
