"""Register a connector with a Spark session and use it as a source for ``ingest``."""

from __future__ import annotations

import json
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ingestlib.operators.conform import VIOLATIONS, RecordSchema, conform_json
from ingestlib.operators.rejects import flag_rejects
from ingestlib.sources.base import Options, Request, TableInfo
from ingestlib.sources.connector import (
    METADATA_TABLE,
    RAW_COLUMN,
    Connector,
    ConnectorDataSource,
)
from ingestlib.workspace import register_modules_by_value

# Spark allows re-registering a data source, but registration is not thread-safe.
_registration_lock = Lock()


def register_connector(spark: SparkSession, connector_class: type[Connector]) -> None:
    """Register the connector for use with ``spark.read.format(name)`` and ``spark.readStream.format(name)``.

    The connector's classes are pickled by value, so their modules need not be installed on executors.
    """
    register_modules_by_value(
        *(
            ancestor
            for ancestor in connector_class.__mro__
            if issubclass(ancestor, Connector)
        )
    )
    source = type(
        f"{connector_class.__name__}Source",
        (ConnectorDataSource,),
        {"connector_class": connector_class},
    )
    with _registration_lock:
        spark.dataSource.register(source)


class ConnectorSource:
    """A source backed by a connector. ``connection_options`` are shared by all reads.

    Spark leniently conforms JSON records to the table's schema. Records that violate it are flagged
    for quarantine instead of failing the read.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector_class: type[Connector],
        connection_options: Options,
    ) -> None:
        register_connector(spark, connector_class)
        self._spark = spark
        self._connector_class = connector_class
        self._connection = connection_options

    def describe(self, requests: Sequence[Request]) -> Sequence[TableInfo]:
        """Return the keys, cursor and mode for each request, reading the connector's metadata table once."""
        request_keys = [
            json.dumps([request.table, dict(request.options)], sort_keys=True)
            for request in requests
        ]
        unique_keys = list(dict.fromkeys(request_keys))
        rows = self._load(
            self._spark.read, METADATA_TABLE, {"reads": f"[{','.join(unique_keys)}]"}
        ).collect()
        metadata_rows = map(dict(zip(unique_keys, rows, strict=True)).get, request_keys)
        return [
            TableInfo(row.primary_keys or (), row.cursor_field, row.ingestion_type)
            for row in metadata_rows
        ]

    def read(self, request: Request) -> DataFrame:
        """Read the full table as a batch."""
        return self._typed(self._spark.read, request)

    def stream(self, request: Request, deletes: bool = False) -> DataFrame:
        """Stream the table's inserted and updated rows, or its deleted rows if ``deletes`` is set."""
        return self._typed(self._spark.readStream.option("deletes", deletes), request)

    def _typed(
        self, reader: DataFrameReader | DataStreamReader, request: Request
    ) -> DataFrame:
        if request.sets is not None:
            raise ValueError(
                "A connector is read once per parameter set, so give the sets as a list."
            )
        table, options = request.table, request.options
        if not self._connector_class.sends_json:
            return self._load(reader, table, options)
        schema = RecordSchema(
            self._connector_class({**self._connection, **options}).schema(table)
        )
        records = conform_json(
            self._load(reader, table, {**options, "raw": "true"}), RAW_COLUMN, schema
        )
        return flag_rejects(
            records, {"schema_violation": f"size({VIOLATIONS}) > 0"}, RAW_COLUMN
        ).drop(RAW_COLUMN)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str, options: Options
    ) -> DataFrame:
        return (
            reader.format(self._connector_class.name)
            .options(**{**self._connection, **options}, table=table)
            .load()
        )
