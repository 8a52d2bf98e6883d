"""Sync the payment tables and report revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ingestlib.functions.instants import utc_month
from ingestlib.jobs.payments import records
from ingestlib.jobs.payments.records import PAYMENT_CHANGES
from ingestlib.operators.changes import latest
from ingestlib.operators.conform import PARSED
from ingestlib.operators.envelopes import RECORD_JSON
from ingestlib.operators.rejects import accepted
from ingestlib.operators.reshape import explode_outer_with_position, flatten
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table, stream_table
from ingestlib.streaming.flows import sync, sync_by_value


def charges_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert charges with typed nested details into ``charges``, quarantining records that violate the schema."""
    changes = records.parse_charge_changes(stream_table(spark, landing, "api_pages"))
    charges = sync(
        changes,
        resolve_warehouse(spark, warehouse).table("charges"),
        writers.upsert_latest(PAYMENT_CHANGES),
    )
    nested_cols = {
        "billing_country": "billing_details.address.country",
        "method_type": "payment_method_details.type",
        "card_brand": "payment_method_details.card.brand",
        "risk_score": "outcome.risk_score",
    }
    top_level_cols = (
        "id",
        "account",
        "created",
        "amount",
        "amount_refunded",
        "currency",
        "status",
        "customer",
    )
    return flatten(charges, *top_level_cols, nested_cols, "channel")


def payments_all_objects_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync full payment objects to one table per resource type in the ``payments`` schema, in a single read.

    Soft-deleted objects are retained and flagged. ``delivery_count`` is the number of times an object was delivered.
    """
    parsed = records.parse_object_changes(
        stream_table(spark, landing, "api_pages"), "status string, deleted boolean"
    )
    derived_cols = {
        "is_deleted": "deleted <=> true",
        "delivery_count": "1L",
        "record_json": RECORD_JSON,
    }
    changes = flatten(parsed, "*", derived_cols).drop(PARSED, "deleted")
    writer = writers.upsert_latest(PAYMENT_CHANGES, totals=["delivery_count"])
    payments_schema = resolve_warehouse(spark, warehouse).schema("payments")
    objects = sync_by_value(
        changes, "resource", "created", payments_schema, writer, numbered_by="page_id"
    )
    return objects.select(
        "resource",
        "id",
        "account",
        "created",
        "status",
        "is_deleted",
        "page_id",
        "delivery_count",
    )


def invoice_lines_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert invoices with their nested line items into ``invoices`` and return the exploded line items.

    An invoice and its lines are stored in one row, so a newer version replaces them atomically.
    """
    pages = stream_table(spark, landing, "api_pages").filter("resource = 'invoices'")
    changes = records.parse_changes(pages, records.INVOICE).drop(PARSED, "resource")
    invoices = sync(
        changes,
        resolve_warehouse(spark, warehouse).table("invoices"),
        writers.upsert_latest(PAYMENT_CHANGES),
    )
    line_cols = {
        "line_id": "line.id",
        "amount": "line.amount",
        "quantity": "line.quantity",
        "period_start": "line.period.start",
        "period_end": "line.period.end",
        "lines_incomplete": "lines.has_more <=> true",
    }
    invoice_cols = ({"invoice_id": "id"}, "position", "customer", "currency", "status")
    return flatten(
        explode_outer_with_position(invoices.drop("position"), "lines.data", "line"),
        *invoice_cols,
        line_cols,
    )


def payments_net_revenue(spark: SparkSession, landing: str) -> DataFrame:
    """Compute revenue net of refunds, in minor units, by account, currency, sales channel and charge month."""
    valid_charges = accepted(
        records.parse_charge_changes(read_table(spark, landing, "api_pages"))
    )
    refunds = (
        records.load_latest_objects(
            spark, landing, "refunds", "status string, charge string, amount bigint"
        )
        .filter("status = 'succeeded'")
        .groupBy(col("charge").alias("id"))
        .agg(F.sum("amount").alias("refunded"))
    )
    return (
        latest(valid_charges, PAYMENT_CHANGES)
        .filter("status = 'succeeded'")
        .join(refunds, "id", "left")
        .groupBy(
            "account",
            "currency",
            "channel",
            utc_month(col("created")).alias("charge_month"),
        )
        .agg(
            expr("count(*) AS charge_count"),
            expr("coalesce(sum(amount), 0) AS gross_amount"),
            expr("coalesce(sum(refunded), 0) AS refunded_amount"),
        )
        .withColumn("net_amount", expr("gross_amount - refunded_amount"))
    )
