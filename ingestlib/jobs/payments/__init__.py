"""Payments: customers, charges, refunds and invoices."""

from ingestlib.jobs.payments.catch_up import payments_event_catch_up
from ingestlib.jobs.payments.sync import (
    charges_sync,
    invoice_lines_sync,
    payments_all_objects_sync,
    payments_net_revenue,
)

__all__ = [
    "charges_sync",
    "invoice_lines_sync",
    "payments_all_objects_sync",
    "payments_event_catch_up",
    "payments_net_revenue",
]
