"""CRM jobs for object upserts and deletes, catalogued properties and associations between objects."""

from ingestlib.jobs.crm.links import (
    crm_account_groups,
    crm_association_ids,
    crm_company_deal_ranking,
    crm_dangling_associations,
)
from ingestlib.jobs.crm.properties import (
    conform_binary,
    conform_booleans,
    conform_dates,
    conform_numbers,
    conform_timestamps,
    crm_schema_drift,
)
from ingestlib.jobs.crm.sync import (
    crm_delete_feed,
    crm_sync_history,
    crm_sync_with_deletes,
)
from ingestlib.jobs.crm.typed_tables import crm_discovered_schema_sync
from ingestlib.jobs.crm.write_back import (
    increment_after_write,
    reconcile_contact_writes,
)

__all__ = [
    "conform_binary",
    "conform_booleans",
    "conform_dates",
    "conform_numbers",
    "conform_timestamps",
    "crm_account_groups",
    "crm_association_ids",
    "crm_company_deal_ranking",
    "crm_dangling_associations",
    "crm_delete_feed",
    "crm_discovered_schema_sync",
    "crm_schema_drift",
    "crm_sync_history",
    "crm_sync_with_deletes",
    "increment_after_write",
    "reconcile_contact_writes",
]
