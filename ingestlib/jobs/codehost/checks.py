"""Data quality checks for code host data: schema violations and missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from ingestlib.functions.json_values import unescape_surrogate_pairs
from ingestlib.jobs.codehost.records import ISSUE_SCHEMA, parse_resource_records
from ingestlib.operators.conform import PARSED, VIOLATIONS
from ingestlib.operators.envelopes import PAGE_ORDER, get_link_status
from ingestlib.operators.rejects import REJECT_REASON
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.streaming.flows import load


def conform_quarantine(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report every issue field that fails schema validation, with its raw value and target type.

    Conforming records are written to ``conforming_issues`` and the rest are quarantined. The conformance
    rate is written to ``issue_conformance``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    table = warehouse.table("conforming_issues")
    pages = read_table(spark, landing, "api_pages").withColumn("page_body", col("body"))
    issues = parse_resource_records(pages, "issues", ISSUE_SCHEMA, "page_body")
    valid_issues = load(
        _with_raw_values(issues).drop(PARSED, "page_body"), table, Table.overwrite
    )
    invalid_issues = table.quarantine.read().filter(
        col(REJECT_REASON) == "schema_violation"
    )
    outcomes = valid_issues.selectExpr("1D AS conforms").union(
        invalid_issues.selectExpr("0D")
    )
    warehouse.replace(
        "issue_conformance",
        outcomes.selectExpr("count(*) AS record_count", "avg(conforms) AS share"),
    )
    return invalid_issues.select(*PAGE_ORDER, inline(VIOLATIONS))


def missing_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Return pages referenced by a Link header that have no readable response, with their failed attempt counts."""
    links = get_link_status(
        read_table(spark, landing, "api_pages").filter("source_name = 'code'")
    )
    missing = links.filter("is_announced AND NOT is_landed")
    return missing.selectExpr(
        "resource", "account", "sync_id", "url AS next_url", "failed_attempts"
    )


def _with_raw_values(records: DataFrame) -> DataFrame:
    """Extract each violation's raw value from ``page_body`` to preserve the original JSON key order."""
    source_json = unescape_surrogate_pairs(
        "get_json_object(page_body, concat('$[', position, '].', found.field_name))"
    )
    raw_value = f"""if(found.raw_value NOT LIKE '"%', {source_json}, found.raw_value) AS raw_value"""
    violation = (
        f"struct(found.field_name, found.target_type, found.reason, {raw_value})"
    )
    return records.withColumn(
        VIOLATIONS, expr(f"transform({VIOLATIONS}, found -> {violation})")
    )
