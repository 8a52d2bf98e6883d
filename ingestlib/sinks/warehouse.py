"""A directory of named tables that can be published as Spark SQL views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ingestlib.functions.sql import identifier, literal
from ingestlib.operators.changes import DELETED
from ingestlib.sinks.table import ROWS_PER_BUCKET, Table
from ingestlib.workspace import new_folder


class Warehouse:
    """The tables stored under ``root``. Multipart names (catalog, schema, table) map to nested directories."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory, for runs that will not be resumed."""
        return cls(spark, new_folder(spark, "warehouse"))

    def table(
        self, *name: str, clustered_by: str | None = None, counted: bool = False
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, self._path(name), self.rows_per_bucket, clustered_by, counted
        )

    def schema(self, *name: str) -> Warehouse:
        """Return a warehouse scoped to the given namespace."""
        return Warehouse(self.spark, self._path(name), self.rows_per_bucket)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        table = self.table(name)
        table.overwrite(rows)
        return table.read()

    def publish(self, *name: str) -> None:
        """Create or replace the view ``[catalog.]schema.table`` over the table's current snapshot.

        The schema is created if it is missing. A single-part name creates a temporary view. Persistent
        views read the Parquet files directly, so the table is compacted first.
        """
        table = self.table(*name)
        view = ".".join(map(identifier, name))
        if len(name) == 1:
            table.read().createOrReplaceTempView(view)
            return
        table.compact()
        if not table.folders():
            table.append(table.stored())
        stored_columns = table.stored().columns
        columns = ", ".join(
            identifier(column) for column in stored_columns if column != DELETED
        )
        folders = ",".join(
            folder.removeprefix(f"{table.path}/") for folder in table.folders()
        )
        where_clause = (
            f" WHERE NOT coalesce({DELETED}, false)"
            if DELETED in stored_columns
            else ""
        )
        schema = ".".join(map(identifier, name[:-1]))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(self._path(name[:-1]))}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} "
            f"FROM parquet.{identifier(f'{table.path}/{{{folders}}}')} WITH ('mergeSchema' = 'true'){where_clause}"
        )

    def _path(self, name: tuple[str, ...]) -> str:
        return "/".join([self.root, *map(_safe_folder_name, name)])


def resolve_warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    """Return the given warehouse, or a scratch warehouse if none was provided."""
    return warehouse or Warehouse.scratch(spark)


def _safe_folder_name(part: str) -> str:
    """Escape any string as a unique, path-safe directory name, since table names may come from data."""
    return (
        re.sub(
            r"^_|[^A-Za-z0-9_]", lambda match: f"-{match.group().encode().hex()}", part
        )
        or "-"
    )
