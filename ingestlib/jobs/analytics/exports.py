"""Event export jobs: malformed line reporting, chunked backfills and resume points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, expr

from ingestlib.functions.instants import utc_date
from ingestlib.jobs.analytics.events import read_typed_events
from ingestlib.operators.cursors import split_date_range, get_resume_points
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.json_lines import LINE, parse_and_validate_lines
from ingestlib.operators.ordered import with_row_number_per_key
from ingestlib.operators.rejects import REJECT_REASON
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.streaming.flows import load
from ingestlib.workspace import create_small_df

API_CALL_KEY = ("project_id", "from_date", "fetched_at")
PREVIEW_LENGTH = 100
LOAD_START_DATES = {
    "quarter": "2025-01-01",
    "february": "2025-02-01",
    "initial": None,
    "ahead": "2025-04-01",
}


class DateChunk(NamedTuple):
    """The inclusive date range covered by one API call of a load."""

    load_name: str
    chunk_start: date
    chunk_end: date

    @property
    def part(self) -> str:
        """The name of the table part that holds this chunk's events."""
        return f"{self.load_name}-{self.chunk_start}"


def usage_line_rejects(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load lines from successful API calls into ``usage_good_lines``, and quarantine and report malformed ones.

    Malformed lines are stored in full. The report shows each one's line number within its call and a preview.
    """
    lines = read_table(spark, landing, "usage_lines").filter("http_status = 200")
    table = resolve_warehouse(spark, warehouse).table("usage_good_lines")
    load(
        parse_and_validate_lines(lines, "line", "event: string").drop(LINE),
        table,
        Table.overwrite,
    )

    malformed = table.quarantine.read()
    error_counts = malformed.groupBy(*API_CALL_KEY).agg(expr("count(*) AS call_errors"))
    affected_call_lines = lookup_join(
        lines.select(*API_CALL_KEY, "line_id"), error_counts, API_CALL_KEY, "inner"
    )
    numbered_lines = with_row_number_per_key(
        affected_call_lines, API_CALL_KEY, ["line_id"], "line_no"
    )
    previews = malformed.selectExpr(
        "line_id",
        f"{REJECT_REASON} AS reason",
        f"left(line, {PREVIEW_LENGTH}) AS beginning",
    )
    report = numbered_lines.join(previews, "line_id")
    return report.select(
        "line_id",
        "project_id",
        "from_date",
        "line_no",
        "reason",
        "beginning",
        "call_errors",
    )


def load_chunks(events: DataFrame, table: Table, chunks: Sequence[DateChunk]) -> None:
    """Write each chunk's events to its own table part, overwriting only the given chunks."""
    chunk_days = _frame(table.spark, chunks).selectExpr(
        "*", "explode(sequence(chunk_start, chunk_end)) AS event_day"
    )
    # Safe to broadcast: the number of days depends on the job parameters, not on event volume.
    chunked_events = events.withColumn(
        "event_day", utc_date(col("properties.time"))
    ).join(broadcast(chunk_days), "event_day")
    part = concat_ws("-", "load_name", col("chunk_start").cast("string"))
    table.replace_parts(chunked_events, part, {chunk.part for chunk in chunks})


def usage_chunked_backfill(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    starts: Mapping[str, str | None] = LOAD_START_DATES,
    today: str = "2025-03-31",
) -> DataFrame:
    """Load ``usage_backfill`` in seven-day chunks for several start dates in one pass and return per-chunk counts."""
    chunks = [
        DateChunk(name, *date_range)
        for name, start in starts.items()
        for date_range in split_date_range(
            date.fromisoformat(start) if start else None, date.fromisoformat(today)
        )
    ]
    table = resolve_warehouse(spark, warehouse).table("usage_backfill")
    load_chunks(read_typed_events(spark, landing), table, chunks)
    counts = (
        table.read({chunk.part for chunk in chunks})
        .groupBy("load_name", "chunk_start")
        .agg(
            expr("count(*) AS event_count"),
            expr("count(DISTINCT nullif(properties.distinct_id, '')) AS user_count"),
        )
    )
    return (
        _frame(spark, chunks)
        .join(counts, ["load_name", "chunk_start"], "left")
        .fillna(0)
    )


def usage_resume_points(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each chunk's status and each project's resume point: the first day not covered by a successful call."""
    warehouse = resolve_warehouse(spark, warehouse)
    calls = (
        read_table(spark, landing, "usage_lines")
        .select(*API_CALL_KEY, "to_date", "http_status")
        .distinct()
    )
    chunk_status = calls.groupBy("project_id", "from_date", "to_date").agg(
        expr("bool_or(http_status = 200) AS succeeded"),
        expr("count_if(http_status <> 200) AS failed_calls"),
    )
    resume_points = get_resume_points(
        warehouse.replace("usage_chunk_status", chunk_status), "project_id"
    )
    return warehouse.replace("usage_resume_points", resume_points)


def _frame(spark: SparkSession, chunks: Sequence[DateChunk]) -> DataFrame:
    return create_small_df(
        spark, chunks, "load_name string, chunk_start date, chunk_end date"
    )
