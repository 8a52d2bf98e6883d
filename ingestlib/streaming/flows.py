"""Write streams to tables with exactly-once semantics.

After a restart, Spark replays the unfinished micro-batch with the same batch ID. Each table
commits that ID together with the rows and skips batches that it has already committed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ingestlib.files import FileStore
from ingestlib.operators.changes import ChangeRule
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import REJECT_REASON, accepted, get_rejected_rows
from ingestlib.sinks import writers
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse
from ingestlib.sinks.writers import Writer
from ingestlib.workspace import cached, run_concurrently

LAST_BATCH = "last_batch"

# Spark waits only a few seconds for a connector's Python worker to start, which can time out on a busy machine.
MAX_START_ATTEMPTS = 3
_WORKER_TIMEOUT_MESSAGE = "Python worker failed to connect back"


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    self_paced: bool = False,
    numbered_by: str | None = None,
) -> None:
    """Cache each micro-batch not yet committed to ``checkpoint`` and pass it to ``process_batch``.

    The query stops after processing the data available at startup. A ``self_paced`` source exposes one
    bounded batch at a time, so it is polled until its offset stops advancing.

    Spark tracks files by name, so it reprocesses rows that are rewritten to a new file, e.g. by compaction.
    If that would create duplicates, pass the sequence column as ``numbered_by`` to skip rows whose
    sequence number appeared in an earlier batch.
    """
    _check_file_not_rewritten(stream_df.sparkSession, checkpoint)
    seen_table = Table(stream_df.sparkSession, f"{checkpoint}-taken")

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            process_batch(
                (
                    _deduplicate_across_batches(
                        batch, batch_id, numbered_by, seen_table
                    )
                    if numbered_by
                    else batch
                ),
                batch_id,
            )

    writer = stream_df.writeStream.foreachBatch(process_cached_batch).option(
        "checkpointLocation", checkpoint
    )
    for attempt in range(1, MAX_START_ATTEMPTS + 1):
        query = (writer if self_paced else writer.trigger(availableNow=True)).start()
        try:
            if self_paced:
                query.processAllAvailable()
            else:
                query.awaitTermination()
            return
        except StreamingQueryException as error:
            if attempt == MAX_START_ATTEMPTS or _WORKER_TIMEOUT_MESSAGE not in str(
                error
            ):
                raise
        finally:
            query.stop()


def write_batch_idempotently(
    table: Table, df: DataFrame, writer: Writer, batch_id: int
) -> None:
    """Write a micro-batch unless the table has already committed its batch ID."""
    if batch_id > table.progress.get(LAST_BATCH, -1):
        writer(table, df, {LAST_BATCH: batch_id})


def quarantine_batch(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Idempotently append a micro-batch's rejected rows to the quarantine table and record their count."""
    if REJECT_REASON in batch.columns:
        write_batch_idempotently(
            table.quarantine, get_rejected_rows(batch), writers.append_counted, batch_id
        )


def apply_batch(table: Table, writer: Writer, batch: DataFrame, batch_id: int) -> None:
    """Count and quarantine a micro-batch's rejected rows, then write the accepted rows to the table.

    The count runs first and populates the batch's cache. Concurrent jobs would each compute the batch.
    """
    quarantine_batch(table, batch, batch_id)
    write_batch_idempotently(table, accepted(batch), writer, batch_id)


def sync(
    stream_df: DataFrame,
    table: Table,
    writer: Writer,
    *,
    full_refresh: bool = False,
    self_paced: bool = False,
    numbered_by: str | None = None,
) -> DataFrame:
    """Incrementally sync a stream to ``table`` from its last checkpoint and return the table's contents.

    ``full_refresh`` first clears the table's data and progress. See ``process_available_batches`` for other options.
    """
    if full_refresh:
        table.reset()
    process_available_batches(
        stream_df,
        table.checkpoint,
        partial(apply_batch, table, writer),
        self_paced=self_paced,
        numbered_by=numbered_by,
    )
    if not table.exists():
        load(empty_batch(stream_df), table, writer)
    return table.read()


def sync_staged(stream_df: DataFrame, table: Table, writer: Writer) -> DataFrame:
    """Like ``sync``, but for writers that need rows in ingestion order, which file order does not guarantee.

    Batches are committed to a staging table and passed to the writer together once the stream ends. They
    may be replayed after a restart, so the writer must be idempotent.
    """
    staging_table = Table(table.spark, f"{table.checkpoint}-inbox")

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_idempotently(
            table.quarantine, get_rejected_rows(batch), writers.append_counted, batch_id
        )
        write_batch_idempotently(
            staging_table, accepted(batch), writers.append, batch_id
        )

    process_available_batches(stream_df, table.checkpoint, stage_batch)
    if staging_table.exists():
        writer(table, staging_table.read(), {})
        staging_table.reset()
    return (
        table.read() if table.exists() else load(empty_batch(stream_df), table, writer)
    )


def load(df: DataFrame, table: Table, writer: Writer) -> DataFrame:
    """Batch-load a full source into ``table`` and return its contents. Rejected rows overwrite the quarantine."""
    with cached(df):
        writes = [partial(writer, table, accepted(df), {})]
        if REJECT_REASON in df.columns:
            writes.append(partial(table.quarantine.overwrite, get_rejected_rows(df)))
        run_concurrently(table.spark, lambda write: write(), writes)
    return table.read()


def sync_by_value(
    stream_df: DataFrame,
    routing_col: str,
    cursor_col: str,
    warehouse: Warehouse,
    writer: Writer,
    *,
    numbered_by: str | None = None,
) -> DataFrame:
    """Read a stream once, fan it out to one table per value of ``routing_col``, and return their union.

    The destination tables are ``warehouse.table("tables", value)``. ``warehouse.table("cursors")`` lists
    them, each with its high-water mark for ``cursor_col``.
    """
    cursors = warehouse.table("cursors")
    upsert_max_cursor = writers.upsert_latest(
        ChangeRule([routing_col], cursor_col, [cursor_col])
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        def write_destination(value: str) -> None:
            apply_batch(
                warehouse.table("tables", value),
                writer,
                batch.filter(col(routing_col) == value),
                batch_id,
            )

        run_concurrently(
            warehouse.spark, write_destination, destinations(batch, routing_col)
        )
        max_cursors_df = (
            accepted(batch)
            .groupBy(routing_col)
            .agg(F.max(cursor_col).alias(cursor_col))
        )
        write_batch_idempotently(cursors, max_cursors_df, upsert_max_cursor, batch_id)

    process_available_batches(
        stream_df, cursors.checkpoint, route_batch, numbered_by=numbered_by
    )
    result_df = accepted(empty_batch(stream_df))
    for value in destinations(cursors.read(), routing_col) if cursors.exists() else []:
        result_df = result_df.unionByName(
            warehouse.table("tables", value).read(), allowMissingColumns=True
        )
    return result_df


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, used to create a destination before any data has landed."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in stream_df.schema.toNullable()
    )
    return stream_df.sparkSession.range(0).select(*columns)


def destinations(df: DataFrame, routing_col: str) -> list[str]:
    """Collect the distinct table names in ``routing_col``. For more than a few, use ``plans.matrix``."""
    return sorted(row[0] for row in df.select(routing_col).distinct().collect())


def _deduplicate_across_batches(
    batch: DataFrame, batch_id: int, sequence_col: str, seen_table: Table
) -> DataFrame:
    """Record the batch's sequence numbers in ``seen_table`` and drop rows seen in earlier batches.

    New rows have higher sequence numbers, so Parquet statistics usually let the scan skip all recorded data.
    """
    seen_df = (
        seen_table.read().filter(col("batch_id") < batch_id)
        if seen_table.exists()
        else None
    )
    sequence_numbers_df = batch.select(
        sequence_col, lit(batch_id).cast("bigint").alias("batch_id")
    ).distinct()
    write_batch_idempotently(seen_table, sequence_numbers_df, writers.append, batch_id)
    if seen_df is None:
        return batch
    overlap_df = seen_df.filter(
        col(sequence_col) >= batch.agg(F.min(sequence_col)).first()[0]
    )
    return (
        batch
        if overlap_df.isEmpty()
        else lookup_join(batch, overlap_df, [sequence_col], "anti")
    )


def _check_file_not_rewritten(spark: SparkSession, checkpoint: str) -> None:
    """Raise if a single-file source changed after being read. Streams never reread files and would miss new rows."""
    logs = FileStore(spark, f"{checkpoint}/sources")
    for source in logs.list("."):
        if (
            logs.list(source) == ["0"]
            and len(lines := logs.read(f"{source}/0").splitlines()) == 2
        ):
            entry = json.loads(lines[1])
            if {"path", "timestamp"} <= entry.keys():
                folder, _, name = unquote(entry["path"]).rpartition("/")
                if FileStore(spark, folder).modified_at(name) not in (
                    None,
                    entry["timestamp"],
                ):
                    raise ValueError(
                        f"{entry['path']} changed after it was read. Land new rows in new files."
                    )
