"""Parse payment API pages into change feeds.

An object's only cursor is its creation time, which does not change on update. When an object is
delivered more than once, the most recently landed version takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ingestlib.functions.convert import (
    only_boolean,
    only_integer,
    only_string,
    to_json_text,
    whole_number,
)
from ingestlib.operators.changes import ChangeRule, flag_unusable, latest
from ingestlib.operators.conform import PARSED, RecordSchema
from ingestlib.operators.envelopes import (
    PAGE_ORDER,
    RECORD,
    RECORD_JSON,
    fixed_key_envelope,
    extract_typed_records,
)
from ingestlib.operators.rejects import accepted
from ingestlib.sources.landing import read_table

PAYMENT_CHANGES = ChangeRule(["id"], "created", PAGE_ORDER)

CHARGE = RecordSchema(
    """id string, created bigint, amount bigint, amount_refunded bigint, currency string, status string, paid boolean,
    customer string, failure_code string, metadata string,
    billing_details struct<email: string, address: struct<line1: string, line2: string, city: string, country: string>>,
    payment_method_details struct<type: string, card: struct<brand: string, country: string, last4: string>>,
    outcome struct<type: string, risk_score: bigint>""",
    rules={"<bigint>": whole_number, "id": only_string, "metadata": to_json_text},
    checked={
        "created",
        "amount",
        "amount_refunded",
        "billing_details",
        "payment_method_details",
        "outcome",
        "outcome.risk_score",
    },
)
INVOICE = RecordSchema(
    """id string, created bigint, customer string, currency string, status string, total bigint,
    lines struct<has_more: boolean, data: array<struct<id: string, description: string, amount: bigint,
        quantity: bigint, period: struct<start: bigint, end: bigint>>>>""",
    rules={
        "<bigint>": whole_number,
        "<boolean>": only_boolean,
        "id": only_string,
        "created": only_integer,
    },
    checked=(),
    wraps_lone_values=False,
)


def parse_changes(
    pages: DataFrame, schema: RecordSchema, *passthrough_cols: str
) -> DataFrame:
    """Extract records from pages, keeping the parsed ``RECORD`` and flagging those missing an id or creation time."""
    records = extract_typed_records(
        pages,
        fixed_key_envelope("data"),
        schema,
        ["resource", "account", *passthrough_cols],
    )
    return flag_unusable(records, PAYMENT_CHANGES, RECORD_JSON)


def parse_object_changes(
    pages: DataFrame, fields: str, *passthrough_cols: str
) -> DataFrame:
    """Parse the id, creation time and extra ``fields`` of any payment object, without schema validation."""
    rules = {"<bigint>": only_integer, "<boolean>": only_boolean, "id": only_string}
    schema = RecordSchema(f"id string, created bigint, {fields}", rules, checked=())
    return parse_changes(
        pages.filter("source_name = 'payments'"), schema, *passthrough_cols
    )


def parse_charge_changes(pages: DataFrame) -> DataFrame:
    """Parse typed charges and extract the sales ``channel`` from their metadata.

    The free-form ``metadata`` is kept as JSON text, as is ``other_method_details``, whose schema
    varies across non-card payment methods.
    """
    method_type = "payment_method_details.type"
    details = RECORD["payment_method_details"].named_by(method_type)
    derived_cols = {
        "channel": RECORD["metadata"]["channel"].text,
        "other_method_details": f"if({method_type} <> 'card', {details.json_text}, NULL)",
    }
    charges = parse_changes(pages.filter("resource = 'charges'"), CHARGE)
    return charges.withColumns(
        {name: F.expr(expr) for name, expr in derived_cols.items()}
    ).drop(PARSED, "resource")


def load_latest_objects(
    spark: SparkSession, landing: str, resource: str, fields: str
) -> DataFrame:
    """Load the latest version of each object of the given ``resource`` type."""
    pages = read_table(spark, landing, "api_pages").filter(col("resource") == resource)
    return latest(
        accepted(parse_object_changes(pages, fields)).drop(PARSED), PAYMENT_CHANGES
    )
