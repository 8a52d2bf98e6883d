"""Validate tables against their data quality expectations and report the results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, expr, struct, to_json

from ingestlib.functions.instants import ISO_MILLISECONDS, ISO_SECONDS
from ingestlib.operators.quality import TableExpectation, check_rows, check_schema
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import table_path
from ingestlib.workspace import run_concurrently, create_small_df

SAMPLE_ROWS = 3
LANDED_EXPECTATIONS = (
    TableExpectation(
        "ticket_feed", ["ticket_id"], "updated_at", cursor_layout=ISO_SECONDS
    ),
    TableExpectation(
        "ticket_events", ["event_id"], "updated_at", cursor_layout=ISO_SECONDS
    ),
    TableExpectation(
        "crm_records",
        ["object_type", "record_id"],
        "updated_at",
        "cdc_with_deletes",
        ISO_MILLISECONDS,
    ),
    TableExpectation("place_snapshots", ["sync_no", "place_id"], mode="snapshot"),
    TableExpectation(
        "cohort_members", ["sync_no", "cohort_id", "distinct_id"], mode="snapshot"
    ),
)

_REPORT_SCHEMA = """table_name string, scope string, check_name string, status string, checked_rows bigint, failed_rows bigint,
    problems array<string>, sample_rows array<string>"""


class CheckResult(NamedTuple):
    """One row of the quality report."""

    table_name: str
    scope: str
    check_name: str
    status: str
    checked_rows: int | None = None
    failed_rows: int | None = None
    problems: list[str] | None = None
    sample_rows: list[str] | None = None


def quality_report(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    expectations: Sequence[TableExpectation],
) -> DataFrame:
    """Return one 'PASSED' or 'FAILED' row per table and check, with a ``scope`` of 'schema' or 'rows'.

    An unreadable table produces an 'ERROR' row without stopping the other checks. Readable tables
    include a few ``sample_rows``. ``success_rate`` is the percentage of checks that passed in each scope.
    """

    def check_table(expectation: TableExpectation) -> list[CheckResult]:
        try:
            return _run_checks(read(expectation.name), expectation)
        except (PySparkException, Py4JJavaError, OSError) as error:
            return [
                CheckResult(
                    expectation.name, "rows", "readable", "ERROR", problems=[str(error)]
                )
            ]

    report = create_small_df(
        spark,
        chain(*run_concurrently(spark, check_table, expectations)),
        _REPORT_SCHEMA,
    )
    return report.withColumn(
        "success_rate",
        avg(expr("if(status = 'PASSED', 100D, 0D)")).over(Window.partitionBy("scope")),
    )


def connector_quality_report(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    expectations: Sequence[TableExpectation] = LANDED_EXPECTATIONS,
) -> DataFrame:
    """Write the ``quality_report`` for the landing tables' raw Parquet files and return its row-level checks."""
    report = quality_report(
        spark, lambda name: spark.read.parquet(table_path(landing, name)), expectations
    )
    stored_report = resolve_warehouse(spark, warehouse).replace(
        "quality_report", report
    )
    output_columns = (
        "table_name",
        "check_name",
        "checked_rows",
        "failed_rows",
        "status",
        "success_rate",
    )
    return stored_report.filter("scope = 'rows'").select(*output_columns)


def _run_checks(df: DataFrame, expectation: TableExpectation) -> list[CheckResult]:
    samples = [row[0] for row in df.select(to_json(struct("*"))).take(SAMPLE_ROWS)]
    results = [
        CheckResult(
            expectation.name, "schema", "readable", "PASSED", sample_rows=samples
        )
    ]
    schema_errors = dict(check_schema(df.schema, expectation))
    for name, errors in schema_errors.items():
        results.append(
            CheckResult(
                expectation.name,
                "schema",
                name,
                _get_check_status(errors),
                problems=errors,
            )
        )
    if not schema_errors["key_declared"] and not schema_errors["cursor_declared"]:
        row_counts = check_rows(df, expectation).first().asDict()
        checked_rows = row_counts.pop("checked_rows")
        for name, failed_rows in row_counts.items():
            results.append(
                CheckResult(
                    expectation.name,
                    "rows",
                    name,
                    _get_check_status(failed_rows),
                    checked_rows,
                    failed_rows,
                )
            )
    return results


def _get_check_status(failures: int | list[str]) -> str:
    return "FAILED" if failures else "PASSED"
