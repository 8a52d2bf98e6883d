"""Reference connector implementation that reads tickets and deals from Parquet files in the landing zone."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

from ingestlib.sources.connector import Connector, Offset, resolve_filesystem

MIN_PARTITIONS = 4
BATCH_ROWS = 50_000_000

# Streams start with a small batch to fail fast. Later batches grow until they reach the size limit.
_FIRST_BATCH_ROWS = 64
_BATCH_GROWTH_FACTOR = 16
_MAX_CONCURRENT_FOOTER_READS = 32

_SCHEMAS = {
    "tickets": """row_id bigint, ticket_id bigint, status string, priority string, via struct<channel: string>,
        tags array<string>, updated_at string""",
    "deals": "row_id bigint, record_id string, updated_at string, properties string",
}
_METADATA = {
    "tickets": {
        "primary_keys": ["ticket_id"],
        "cursor_field": "updated_at",
        "ingestion_type": "cdc",
    },
    "deals": {
        "primary_keys": ["record_id"],
        "cursor_field": "updated_at",
        "ingestion_type": "cdc_with_deletes",
    },
}
_LANDING_TABLES = {"tickets": "ticket_feed", "deals": "crm_records"}
_COLUMNS = {
    "tickets": [
        "row_id",
        "ticket_id",
        "status",
        "priority",
        "via",
        "tags",
        "updated_at",
    ],
    "deals": [
        "row_id",
        "object_type",
        "record_id",
        "updated_at",
        "archived",
        "archived_at",
        "properties",
    ],
}


class _FileStats(NamedTuple):
    """A file's inclusive ``row_id`` range and row count."""

    path: str
    first_id: int
    last_id: int
    rows: int

    def rows_until(self, row_id: int) -> float:
        """Estimate the number of rows up to and including ``row_id``, assuming uniformly distributed IDs."""
        return self.rows * min(
            max((row_id - self.first_id + 1) / (self.last_id - self.first_id + 1), 0), 1
        )


class LandedFeedConnector(Connector):
    """Reads landed feeds using monotonically increasing row IDs as offsets, so offset ranges are replayable.

    Options: ``landing`` is the landing directory and ``batch_rows`` the approximate maximum number of input rows
    per micro-batch. Tickets also accept ``start_date`` and ``status`` (a comma-separated list or 'all').

    Planning a batch read only lists the files; the tasks open them. A stream reads each file's footer once.
    """

    name = "landed_feeds"
    sends_json = False

    def __init__(self, options: Mapping[str, str]) -> None:
        super().__init__(options)
        self._known: dict[str, _FileStats] = {}

    def tables(self) -> Sequence[str]:
        return list(_SCHEMAS)

    def schema(self, table: str) -> str:
        return _SCHEMAS[table]

    def metadata(self, table: str) -> Mapping[str, Any]:
        return _METADATA[table]

    def end_offset(self, table: str) -> Offset:
        file_stats = self._extents(table)
        return (
            {"row_id": max(file.last_id for file in file_stats)} if file_stats else {}
        )

    def next_offset(self, table: str, offset: Offset) -> Offset:
        pending_files = [
            file
            for file in self._extents(table)
            if file.last_id > offset.get("row_id", -math.inf)
        ]
        if not pending_files:
            return offset
        last_read_id = offset.get(
            "row_id", min(file.first_id for file in pending_files) - 1
        )
        max_id = max(file.last_id for file in pending_files)
        max_rows = int(self.options.get("batch_rows", BATCH_ROWS))
        target_rows = min(
            offset.get("rows", 0) * _BATCH_GROWTH_FACTOR or _FIRST_BATCH_ROWS, max_rows
        )

        def estimate_batch_rows(row_id: int) -> float:
            return sum(
                file.rows_until(row_id) - file.rows_until(last_read_id)
                for file in pending_files
            )

        return {
            "row_id": last_read_id
            + 1
            + bisect_left(
                range(last_read_id + 1, max_id), target_rows, key=estimate_batch_rows
            ),
            "rows": target_rows,
        }

    def pieces(self, table: str, start: Offset, end: Offset) -> Sequence[tuple]:
        min_id = start.get("row_id", -math.inf) + 1
        max_id = end.get("row_id", -math.inf)
        paths = [
            file.path
            for file in self._extents(table)
            if max(file.first_id, min_id) <= min(file.last_id, max_id)
        ]
        return _plan_partitions(paths, min_id, max_id)

    def all_pieces(self, table: str) -> Sequence[tuple]:
        return _plan_partitions(self._paths(table), -math.inf, math.inf)

    def records(
        self, table: str, split: tuple, deletes: bool
    ) -> Iterator[pa.RecordBatch]:
        path, min_id, max_id, bucket, num_buckets = split
        with pq.ParquetFile(path, filesystem=self._location(table)[0]) as parquet_file:
            for batch in parquet_file.iter_batches(columns=_COLUMNS[table]):
                ids = batch["row_id"].to_numpy()
                filtered_batch = batch.filter(
                    (min_id <= ids) & (ids <= max_id) & (ids % num_buckets == bucket)
                )
                yield (
                    self._deals(filtered_batch, deletes)
                    if table == "deals"
                    else self._tickets(filtered_batch)
                )

    def _tickets(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if start_date := self.options.get("start_date"):
            start = datetime.fromisoformat(start_date)
            start = start.astimezone(timezone.utc) if start.tzinfo else start
            batch = batch.filter(
                pc.greater_equal(batch["updated_at"], f"{start:%Y-%m-%dT%H:%M:%S}Z")
            )
        statuses = [
            status.strip() for status in self.options.get("status", "all").split(",")
        ]
        return (
            batch
            if statuses == ["all"]
            else batch.filter(pc.is_in(batch["status"], pa.array(statuses)))
        )

    def _deals(self, batch: pa.RecordBatch, deletes: bool) -> pa.RecordBatch:
        matches_delete_flag = pc.equal(pc.fill_null(batch["archived"], False), deletes)
        deals = batch.filter(
            pc.and_(pc.equal(batch["object_type"], "deals"), matches_delete_flag)
        )
        if not deletes:
            return deals
        has_archived_at = pc.fill_null(pc.not_equal(deals["archived_at"], ""), False)
        deleted_at = pc.if_else(
            has_archived_at, deals["archived_at"], deals["updated_at"]
        )
        return deals.drop_columns("updated_at").append_column("updated_at", deleted_at)

    def _location(self, table: str) -> tuple[fs.FileSystem, str]:
        return resolve_filesystem(
            f"{self.options['landing'].rstrip('/')}/{_LANDING_TABLES[table]}.parquet"
        )

    def _paths(self, table: str) -> list[str]:
        """List the table's files recursively, excluding those that Spark treats as hidden."""
        filesystem, root = self._location(table)
        if filesystem.get_file_info(root).is_file:
            return [root]
        paths = (
            info.path
            for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if info.is_file
        )
        return sorted(
            path
            for path in paths
            if not re.search(r"/(\.|_[^=/]*(/|$))", path.removeprefix(root))
        )

    def _extents(self, table: str) -> list[_FileStats]:
        filesystem = self._location(table)[0]
        paths = self._paths(table)
        uncached_paths = [path for path in paths if path not in self._known]
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
            self._known.update(
                zip(
                    uncached_paths,
                    pool.map(
                        lambda path: _read_file_stats(filesystem, path), uncached_paths
                    ),
                )
            )
        return [self._known[path] for path in paths if self._known[path].rows]


def _plan_partitions(paths: Sequence[str], min_id: float, max_id: float) -> list[tuple]:
    """Plan one split per file, or several if needed to reach ``MIN_PARTITIONS``."""
    num_buckets = math.ceil(MIN_PARTITIONS / max(len(paths), 1))
    return [
        (path, min_id, max_id, bucket, num_buckets)
        for path in paths
        for bucket in range(num_buckets)
    ]


def _read_file_stats(filesystem: fs.FileSystem, path: str) -> _FileStats:
    with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
        row_groups = map(
            parquet_file.metadata.row_group, range(parquet_file.num_row_groups)
        )
        row_id_stats = [
            group.column(parquet_file.schema.names.index("row_id")).statistics
            for group in row_groups
        ]
        if all(stats is not None and stats.has_min_max for stats in row_id_stats):
            ids = pa.array(
                [bound for stats in row_id_stats for bound in (stats.min, stats.max)],
                pa.int64(),
            )
        else:
            ids = parquet_file.read(["row_id"])["row_id"]
        return _FileStats(
            path, *pc.min_max(ids).as_py().values(), parquet_file.metadata.num_rows
        )
