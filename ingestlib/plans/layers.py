"""Build a layer of derived tables, isolating failures so that one table does not block the others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from ingestlib.sinks.warehouse import Warehouse
from ingestlib.workspace import run_concurrently, create_small_df

logger = logging.getLogger(__name__)

Derivations = Mapping[str, Callable[[DataFrame], DataFrame]]


class TableBuildResult(NamedTuple):
    """The result of building one table. The status is 'ok', 'skipped' (no input) or 'failed'."""

    table_name: str
    status: str
    row_count: int


def read_if_nonempty(read: Callable[[], DataFrame | None]) -> DataFrame | None:
    """Read the input, returning None if it is missing or empty."""
    df = read_if_exists(read)
    return None if df is None or df.isEmpty() else df


def read_if_exists(read: Callable[[], DataFrame | None]) -> DataFrame | None:
    """Read the input, returning None if it is missing."""
    try:
        return read()
    except FileNotFoundError:
        return None
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        return None


def build_tables(
    warehouse: Warehouse, source_df: DataFrame | None, derivations: Derivations
) -> list[TableBuildResult]:
    """Rebuild the tables from ``source_df`` concurrently, returning each one's status and stored row count."""

    def build_table(name: str) -> TableBuildResult:
        if source_df is None:
            return TableBuildResult(name, "skipped", 0)
        try:
            return TableBuildResult(
                name,
                "ok",
                warehouse.replace(name, derivations[name](source_df)).count(),
            )
        except (PySparkException, Py4JJavaError, OSError):
            logger.exception("Could not write %s.", name)
            return TableBuildResult(name, "failed", 0)

    return run_concurrently(warehouse.spark, build_table, derivations)


def publish_built_tables(
    warehouse: Warehouse, schema: str, report_df: DataFrame
) -> None:
    """Publish the successful tables from ``create_build_report`` as Spark SQL views, creating the schema if missing."""
    for row in report_df.filter("status = 'ok'").collect():
        warehouse.publish(schema, row.table_name)


def create_build_report(
    spark: SparkSession, results: Sequence[TableBuildResult]
) -> DataFrame:
    """Return the build results as a DataFrame."""
    return create_small_df(
        spark, results, "table_name string, status string, row_count bigint"
    )
