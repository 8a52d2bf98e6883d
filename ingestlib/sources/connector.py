"""Expose a custom connector as a named Spark data source for batch and streaming reads.

A connector divides a read into input splits (see ``Connector.pieces``) that executors fetch independently.
Each split is bounded by a start and an end offset, so retrying it after a failure returns the same records.

Data source options, in addition to the connector's own:

``table``
    The table to read, or ``_metadata`` for the keys, cursor and mode of the tables listed in ``tables``.
``reads``
    An alternative to ``tables`` for ``_metadata``: a JSON list of ``[table, options]`` pairs.
``deletes``
    If 'true', read only deleted records instead of inserts and updates.
``raw``
    If 'true', return each record as a JSON string for Spark to parse leniently.
``progress_file``
    An offset file on shared storage. If set, a stream advances in the connector's bounded batches.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Offset = dict[str, Any]
Records = Sequence[Mapping[str, Any]] | pa.RecordBatch

METADATA_TABLE = "_metadata"
METADATA_SCHEMA = "table_name string, primary_keys array<string>, cursor_field string, ingestion_type string"
RAW_COLUMN = "record_json"


class Connector(ABC):
    """Base class for reading a service's tables. Instances are created from the options on any node that needs one."""

    name: str
    sends_json = True

    def __init__(self, options: Mapping[str, str]) -> None:
        self.options = options

    @abstractmethod
    def tables(self) -> Sequence[str]:
        """Return the names of the available tables."""

    @abstractmethod
    def schema(self, table: str) -> str:
        """Return the table's schema as DDL. Record fields not in the schema are dropped."""

    @abstractmethod
    def metadata(self, table: str) -> Mapping[str, Any]:
        """Return the table's ``primary_keys``, ``cursor_field`` and ``ingestion_type``, where defined."""

    @abstractmethod
    def end_offset(self, table: str) -> Offset:
        """Return the offset after the latest record. The empty offset precedes the first record."""

    def next_offset(self, table: str, offset: Offset) -> Offset:
        """Return the end offset of a bounded batch starting at ``offset``, or ``offset`` if there is no new data."""
        return self.end_offset(table)

    @abstractmethod
    def pieces(self, table: str, start: Offset, end: Offset) -> Sequence[Any]:
        """Return descriptors of the independent splits that cover the offset range ``(start, end]``."""

    def all_pieces(self, table: str) -> Sequence[Any]:
        """Return the splits for a batch read. Override this if they can be planned without offsets."""
        return self.pieces(table, {}, self.end_offset(table))

    @abstractmethod
    def records(self, table: str, split: Any, deletes: bool) -> Iterable[Records]:
        """Yield a split's records page by page: lists of JSON objects if ``sends_json``, otherwise Arrow batches."""


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a filesystem and a path within it."""
    return fs.FileSystem.from_uri(
        path if urlsplit(path).scheme else os.path.abspath(path)
    )


class ConnectorDataSource(DataSource):
    """Spark data source for ``connector_class``. ``ConnectorSource`` registers one subclass per connector."""

    connector_class: type[Connector]

    @classmethod
    def name(cls) -> str:
        return cls.connector_class.name

    def schema(self) -> str:
        scan = self._read(None)
        if scan.table == METADATA_TABLE:
            return METADATA_SCHEMA
        return (
            f"{RAW_COLUMN} string" if scan.is_raw else scan.connector.schema(scan.table)
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self._read(schema))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self._read(schema), self.options.get("progress_file"))

    def _read(self, schema: StructType | None) -> _TableScan:
        return _TableScan(self.connector_class(dict(self.options)), schema)


class _TableScan:
    """A scan of one connector table, configured by the read options."""

    def __init__(self, connector: Connector, schema: StructType | None) -> None:
        options = connector.options
        self.connector = connector
        self.schema = schema
        self.table = options.get("table")
        self.is_raw, self.deletes = (
            options.get(flag, "").lower() == "true" for flag in ("raw", "deletes")
        )
        requested_tables = [
            name.strip()
            for name in options.get("tables", "").split(",")
            if name.strip()
        ]
        tables = (
            (requested_tables or connector.tables())
            if self.table == METADATA_TABLE
            else [self.table]
        )
        self.reads = (
            json.loads(options["reads"])
            if "reads" in options
            else [(name, {}) for name in tables]
        )
        if unknown := [
            name for name, _ in self.reads if name not in connector.tables()
        ]:
            raise ValueError(
                f"Unknown tables {unknown}; {connector.name} has {list(connector.tables())}."
            )

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        return [
            InputPartition(split)
            for split in self.connector.pieces(self.table, start, end)
        ]

    def batches(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        if self.table == METADATA_TABLE:
            metadata_rows = [
                {"table_name": name, **self._with_options(overrides).metadata(name)}
                for name, overrides in self.reads
            ]
            yield pa.RecordBatch.from_pylist(metadata_rows, schema)
        elif partition is not None:
            for page in self.connector.records(
                self.table, partition.value, self.deletes
            ):
                yield self._conformed(page, schema)

    def _with_options(self, overrides: Mapping[str, str]) -> Connector:
        return type(self.connector)(
            {
                **self.connector.options,
                **{name.lower(): overrides[name] for name in overrides},
            }
        )

    def _conformed(self, page: Records, schema: pa.Schema) -> pa.RecordBatch:
        if self.is_raw:
            return pa.record_batch([[json.dumps(record) for record in page]], schema)
        if not isinstance(page, pa.RecordBatch):
            return pa.RecordBatch.from_pylist(page, schema)
        page_columns = set(page.schema.names)
        columns = [
            (
                page[field.name].cast(field.type)
                if field.name in page_columns
                else pa.nulls(len(page), field.type)
            )
            for field in schema
        ]
        return pa.record_batch(columns, schema)


class _BatchReader(DataSourceReader):
    def __init__(self, scan: _TableScan) -> None:
        self._read = scan

    def partitions(self) -> list[InputPartition]:
        if self._read.table == METADATA_TABLE:
            return []
        return [
            InputPartition(split)
            for split in self._read.connector.all_pieces(self._read.table)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return self._read.batches(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, scan: _TableScan, progress_file: str | None) -> None:
        self._read = scan
        self._progress_file = progress_file

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        """Return the next batch's end offset.

        Spark does not provide a restarted stream's current offset, so each offset is persisted to the
        progress file, if configured, before it is returned.
        """
        connector = self._read.connector
        table = self._read.table
        if not self._progress_file:
            return connector.end_offset(table)
        filesystem, path = resolve_filesystem(self._progress_file)
        previous_offset = {}
        if filesystem.get_file_info(path).is_file:
            with filesystem.open_input_stream(path) as offset_file:
                previous_offset = json.loads(offset_file.readall())
        next_offset = connector.next_offset(table, previous_offset)
        if next_offset != previous_offset:
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(f"{path}.draft") as temp_file:
                temp_file.write(json.dumps(next_offset).encode())
            filesystem.move(f"{path}.draft", path)
        return next_offset

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        return self._read.partitions(start, end)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._read.batches(partition)
