"""Incrementally sync tables from online services using plain Apache Spark."""

from ingestlib.operators.changes import ChangeRule
from ingestlib.operators.conform import RecordSchema, conform_json
from ingestlib.operators.snapshots import SnapshotRule
from ingestlib.plans.ingest import ingest
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse
from ingestlib.sources.base import LandedSource, LandedTable, Request, TableInfo
from ingestlib.sources.connector import Connector
from ingestlib.sources.plugin import ConnectorSource, register_connector

__all__ = [
    "ChangeRule",
    "Connector",
    "ConnectorSource",
    "LandedSource",
    "LandedTable",
    "RecordSchema",
    "Request",
    "SnapshotRule",
    "Table",
    "TableInfo",
    "Warehouse",
    "conform_json",
    "ingest",
    "register_connector",
]
