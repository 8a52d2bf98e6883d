"""Catalogue of all source tables, with their primary keys, cursors, ingestion modes and API endpoints."""

from __future__ import annotations

from typing import NamedTuple

from ingestlib.jobs.analytics import cohorts, events
from ingestlib.jobs.helpdesk import feeds as helpdesk
from ingestlib.jobs.ingestion.record_schemas import PAYMENTS_SCHEMAS, SCHEMAS_BY_SOURCE
from ingestlib.jobs.maps import raw as maps
from ingestlib.operators.envelopes import PAGE_ORDER
from ingestlib.sources.base import LandedTable, TableInfo

CHANGED_AT = "changed_at"
SCHEMA_VIOLATIONS = "misfits"


class PagedTable(NamedTuple):
    """A table ingested from paginated API responses. Its ``keys`` identify a record within an account."""

    source_name: str
    resource: str
    path: str
    keys: tuple[str, ...] = ("id",)
    cursor: str | None = None
    mode: str = "cdc"
    more_fields: str | None = None

    @property
    def name(self) -> str:
        """The schema-qualified table name in the warehouse."""
        return f"{self.source_name}.{self.resource}"

    @property
    def fields(self) -> str:
        """The declared record schema, as a DDL string."""
        return ", ".join(
            filter(
                None,
                [SCHEMAS_BY_SOURCE[self.source_name][self.resource], self.more_fields],
            )
        )

    @property
    def info(self) -> TableInfo:
        """The ingestion settings for the table's typed rows."""
        return TableInfo(
            ("account", *self.keys), self.cursor and CHANGED_AT, self.mode, PAGE_ORDER
        )


_PAYMENT_PATHS = {"invoice_items": "invoiceitems"}

PAGED_TABLES = (
    PagedTable(
        "code",
        "issues",
        "repos/{account}/issues?state=all&sort=updated&direction=asc",
        cursor="updated_at",
    ),
    PagedTable(
        "code",
        "pulls",
        "repos/{account}/pulls?state=all&sort=updated&direction=asc",
        cursor="updated_at",
    ),
    PagedTable(
        "code",
        "comments",
        "repos/{account}/issues/comments?sort=updated&direction=asc",
        cursor="updated_at",
    ),
    PagedTable("code", "commits", "repos/{account}/commits", ("sha",), mode="append"),
    PagedTable(
        "code",
        "reviews",
        "repos/{account}/pulls/{parent_number}/reviews",
        mode="append",
    ),
    PagedTable("code", "assignees", "repos/{account}/assignees", mode="snapshot"),
    PagedTable(
        "code", "collaborators", "repos/{account}/collaborators", mode="snapshot"
    ),
    PagedTable(
        "code", "branches", "repos/{account}/branches", ("name",), mode="snapshot"
    ),
    PagedTable(
        "code", "repositories", "users/{repository_owner}/repos", mode="snapshot"
    ),
    PagedTable("code", "users", "user", mode="snapshot"),
    PagedTable("code", "organizations", "user/orgs", mode="snapshot"),
    PagedTable("code", "teams", "user/teams", mode="snapshot"),
    *(
        PagedTable("payments", name, _PAYMENT_PATHS.get(name, name), cursor="created")
        for name in PAYMENTS_SCHEMAS
    ),
    PagedTable("desk", "users", "incremental/users.json", cursor="updated_at"),
    PagedTable(
        "desk", "organizations", "incremental/organizations.json", cursor="updated_at"
    ),
    PagedTable("desk", "articles", "help_center/articles.json", cursor="updated_at"),
    PagedTable("desk", "topics", "community/topics.json", cursor="updated_at"),
    PagedTable("desk", "brands", "brands.json", cursor="updated_at"),
    PagedTable("desk", "groups", "groups.json", cursor="updated_at"),
    PagedTable(
        "people",
        "profiles",
        "query/engage",
        ("$distinct_id",),
        "$properties.$last_seen",
    ),
    PagedTable("people", "cohorts", "query/cohorts/list", mode="snapshot"),
    PagedTable("example", "my_table", "my_table", mode="append"),
    PagedTable("example", "your_table", "your_table", ("key",), mode="append"),
)

# Ingestion mode for each standard CRM object type. Both standard and custom types land in ``crm_records``.
CRM_TABLES = {
    **dict.fromkeys(
        ("contacts", "companies", "deals", "tickets", "emails", "tasks", "notes"),
        "cdc_with_deletes",
    ),
    **dict.fromkeys(("calls", "meetings"), "cdc"),
}

# Source tables that have a dedicated landing table.
LANDED_TABLES = {
    "desk.tickets": LandedTable(
        "ticket_feed",
        TableInfo.of(helpdesk.TICKET_CHANGE_RULE),
        helpdesk.with_update_time,
    ),
    "desk.ticket_comments": LandedTable(
        "ticket_events",
        TableInfo.of(helpdesk.COMMENT_CHANGE_RULE),
        helpdesk.comment_changes,
    ),
    "people.events": LandedTable(
        "usage_lines", TableInfo.of(events.EVENT_CHANGE_RULE), events.event_changes
    ),
    "people.cohort_members": LandedTable(
        "cohort_members",
        TableInfo.of(cohorts.MEMBERSHIP_SNAPSHOT_RULE),
        cohorts.membership_snapshots,
    ),
    "maps.places": LandedTable("place_snapshots", TableInfo.of(maps.PLACE_SNAPSHOTS)),
    "maps.geocoder": LandedTable(
        "geocode_responses", TableInfo.of(maps.GEOCODE_CHANGES), maps.geocode_changes
    ),
    "maps.distance_matrix": LandedTable(
        "route_responses", TableInfo(maps.ROUTE_KEY, mode="append"), maps.route_elements
    ),
}

# JSON objects with user-defined keys. Field profiling does not recurse into them.
FREE_FORM_KEYS = (
    "metadata",
    "reactions",
    "user_fields",
    "organization_fields",
    "$properties",
)
