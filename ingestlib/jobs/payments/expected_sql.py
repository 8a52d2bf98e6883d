"""Independent DuckDB SQL queries that compute the payment jobs' expected results for tests."""

from ingestlib.jobs.sql_snippets import (
    truncate_to_integer,
    first_row_per_key,
    is_integer_compatible,
    is_struct_compatible,
    json_boolean,
    json_integer,
    json_list,
    json_string,
    page_records,
    to_utc,
)

_LATEST_DELIVERY_ORDER = "created DESC, page_id DESC, position DESC"

CHARGES = f"""
    SELECT {json_string("r -> 'id'")} AS id, account, {truncate_to_integer("r -> 'created'")} AS created,
           {truncate_to_integer("r -> 'amount'")} AS amount, {truncate_to_integer("r -> 'amount_refunded'")} AS amount_refunded,
           r ->> 'currency' AS currency, r ->> 'status' AS status, r ->> 'customer' AS customer,
           r ->> '$.billing_details.address.country' AS billing_country,
           r ->> '$.payment_method_details.type' AS method_type,
           r ->> '$.payment_method_details.card.brand' AS card_brand,
           {truncate_to_integer("r -> '$.outcome.risk_score'")} AS risk_score, r ->> '$.metadata.channel' AS channel
    FROM ({page_records("resource = 'charges'", "'/data'")})
    WHERE id IS NOT NULL AND created IS NOT NULL
      AND {is_integer_compatible("r -> 'amount'")} AND {is_integer_compatible("r -> 'amount_refunded'")}
      AND {is_integer_compatible("r -> '$.outcome.risk_score'")} AND {is_struct_compatible("r -> 'outcome'")}
      AND {is_struct_compatible("r -> 'billing_details'")} AND {is_struct_compatible("r -> 'payment_method_details'")}
    {first_row_per_key("id", _LATEST_DELIVERY_ORDER)}"""


def _last_deliveries_sql(condition: str, pages_table: str = "api_pages") -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY resource, id) AS delivery_count
        FROM (
            SELECT *, {json_string("r -> 'id'")} AS id, {json_integer("r -> 'created'")} AS created,
                   r ->> 'status' AS status, {json_boolean("r -> 'deleted'")} IS TRUE AS is_deleted
            FROM ({page_records(condition, "'/data'", pages_table)})
        ) WHERE id IS NOT NULL AND created IS NOT NULL {first_row_per_key("resource, id", _LATEST_DELIVERY_ORDER)}"""


LAST_PAYMENT_DELIVERIES = _last_deliveries_sql("source_name = 'payments'")

PAYMENT_OBJECTS = f"""
    SELECT resource, id, account, created, status, is_deleted, page_id, delivery_count
    FROM ({LAST_PAYMENT_DELIVERIES})"""

INVOICE_LINES = f"""
    WITH invoices AS (
        SELECT *, {json_list("r -> '$.lines.data'")} AS lines FROM ({_last_deliveries_sql("resource = 'invoices'")})
    )
    SELECT id AS invoice_id, l.position, r ->> 'customer' AS customer, r ->> 'currency' AS currency, status,
           line ->> 'id' AS line_id, {truncate_to_integer("line -> 'amount'")} AS amount,
           {truncate_to_integer("line -> 'quantity'")} AS quantity, {truncate_to_integer("line -> '$.period.start'")} AS period_start,
           {truncate_to_integer("line -> '$.period.end'")} AS period_end,
           {json_boolean("r -> '$.lines.has_more'")} IS TRUE AS lines_incomplete
    FROM invoices LEFT JOIN (
        SELECT id, generate_subscripts(lines, 1) - 1 AS position, unnest(lines) AS line FROM invoices
    ) l USING (id)"""

NET_REVENUE = f"""
    SELECT account, currency, channel, date_trunc('month', make_timestamp(created * 1000000))::DATE AS charge_month,
           count(*) AS charge_count, coalesce(sum(amount), 0)::BIGINT AS gross_amount,
           coalesce(sum(refunded), 0)::BIGINT AS refunded_amount, gross_amount - refunded_amount AS net_amount
    FROM ({CHARGES}) LEFT JOIN (
        SELECT r ->> 'charge' AS id, sum({json_integer("r -> 'amount'")}) AS refunded
        FROM ({LAST_PAYMENT_DELIVERIES}) WHERE resource = 'refunds' AND status = 'succeeded' GROUP BY 1
    ) USING (id)
    WHERE status = 'succeeded' GROUP BY 1, 2, 3, 4"""

CAUGHT_UP_STATES = f"""
    WITH winners AS ({_last_deliveries_sql("source_name = 'payments'", "catalogue_pages")}),
    listed AS (
        SELECT resource, id, {to_utc("fetched_at")} AS state_at, NULL::VARCHAR AS event_id, status, is_deleted
        FROM winners WHERE resource <> 'events'
    ), states AS (
        FROM listed UNION ALL
        SELECT (o ->> 'object') || 's', o ->> 'id', make_timestamp(created * 1000000), id, o ->> 'status',
               {json_boolean("o -> 'deleted'")} IS TRUE
        FROM (SELECT *, r -> '$.data.object' AS o FROM winners WHERE resource = 'events')
        WHERE json_type(o, '$.id') = 'VARCHAR' AND json_type(o, '$.object') = 'VARCHAR'
    )
    SELECT s.*, CASE WHEN l.state_at IS NULL THEN 'unlisted'
                     WHEN s.status IS DISTINCT FROM l.status OR s.is_deleted <> l.is_deleted THEN 'changed'
                     ELSE 'same' END AS outcome
    FROM (FROM states {first_row_per_key("resource, id", "state_at DESC, event_id DESC NULLS LAST")}) s
    LEFT JOIN listed l USING (resource, id)"""

BY_JOB = {
    "payments_event_catch_up": CAUGHT_UP_STATES,
    "charges_sync": CHARGES,
    "payments_all_objects_sync": PAYMENT_OBJECTS,
    "invoice_lines_sync": INVOICE_LINES,
    "payments_net_revenue": NET_REVENUE,
}
