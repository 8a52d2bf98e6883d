"""Parse code host API pages into typed records tagged with their repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ingestlib.functions.convert import (
    only_boolean,
    only_integer,
    only_string,
    whole_number,
)
from ingestlib.functions.instants import parse_utc_timestamp
from ingestlib.operators.changes import (
    ChangeRule,
    flag_missing_keys,
    flag_unusable,
    latest,
)
from ingestlib.operators.conform import PARSED, RecordSchema
from ingestlib.operators.envelopes import (
    PAGE_ORDER,
    RECORD_JSON,
    root_array_envelope,
    extract_typed_records,
)
from ingestlib.operators.joins import filter_orphans
from ingestlib.operators.rejects import accepted
from ingestlib.operators.reshape import split_account

ISSUE_CHANGE_RULE = ChangeRule(["id"], "updated_at", PAGE_ORDER)
PULL_CHANGE_RULE = ChangeRule(["account", "id"], "updated_at", PAGE_ORDER)

_USER_TYPE = "struct<login: string, id: bigint, type: string, site_admin: boolean>"
_SIGNATURE_TYPE = "struct<name: string, email: string, date: string>"

ISSUE_SCHEMA = RecordSchema(
    f"""id bigint NOT NULL, node_id string, number bigint NOT NULL, title string, body string, state string,
    locked boolean, comments bigint, created_at string, updated_at string, closed_at string, html_url string,
    user {_USER_TYPE}, assignees array<{_USER_TYPE}>,
    labels array<struct<id: bigint, name: string, color: string, default: boolean>>,
    milestone struct<id: bigint, title: string, state: string>, reactions map<string, string>""",
    rules={"<bigint>": whole_number},
    checked={"id", "number", "comments", "user", "labels", "milestone", "reactions"},
)
PULL_SCHEMA = RecordSchema(
    f"""id bigint, number bigint, state string, title string, draft boolean, user {_USER_TYPE}, created_at string,
    updated_at string, merged_at string""",
    rules={"<bigint>": only_integer},
    checked=(),
)
REVIEW_SCHEMA = RecordSchema(
    f"id bigint, state string, body string, user {_USER_TYPE}, commit_id string, submitted_at string",
    rules={"<bigint>": only_integer},
    checked=(),
)
COMMIT_SCHEMA = RecordSchema(
    f"sha string, commit struct<message: string, author: {_SIGNATURE_TYPE}, committer: {_SIGNATURE_TYPE}>, author {_USER_TYPE}",
    rules={"sha": only_string},
    checked=(),
)
COLLABORATOR_SCHEMA = RecordSchema(
    """id bigint, login string, type string, site_admin boolean,
    permissions struct<admin: boolean, push: boolean, pull: boolean>""",
    rules={"<bigint>": only_integer, "<boolean>": only_boolean},
    checked=(),
)


def parse_resource_records(
    pages: DataFrame, resource: str, schema: RecordSchema, *passthrough_columns: str
) -> DataFrame:
    """Parse one resource's records, keeping ``account`` (also split into owner and name) and ``passthrough_columns``."""
    resource_pages = pages.filter(col("resource") == resource)
    return extract_typed_records(
        resource_pages, root_array_envelope(), schema, ["account", *passthrough_columns]
    ).withColumns(split_account())


def require_key(records: DataFrame, key: str) -> DataFrame:
    """Flag records with a missing key and drop the ``PARSED`` column."""
    return flag_missing_keys(records, [key], RECORD_JSON).drop(PARSED)


def as_changes(records: DataFrame, rule: ChangeRule) -> DataFrame:
    """Convert records to a change feed, flagging those without a key or a valid ``updated_at``."""
    return flag_unusable(
        records.withColumn("updated_at", parse_utc_timestamp("updated_at")),
        rule,
        RECORD_JSON,
    ).drop(PARSED)


def parse_issue_changes(pages: DataFrame) -> DataFrame:
    """Parse issue pages into a change feed."""
    return as_changes(
        parse_resource_records(pages, "issues", ISSUE_SCHEMA), ISSUE_CHANGE_RULE
    )


def get_latest_pulls(pages: DataFrame) -> DataFrame:
    """Return the latest version of each pull request."""
    return latest(
        accepted(
            as_changes(
                parse_resource_records(pages, "pulls", PULL_SCHEMA), PULL_CHANGE_RULE
            )
        ),
        PULL_CHANGE_RULE,
    )


def get_reviews_for_known_pulls(pages: DataFrame) -> DataFrame:
    """Return reviews of ingested pull requests, with ``review_id`` and ``pull_number``. Duplicates are kept."""
    valid_reviews = accepted(
        require_key(
            parse_resource_records(pages, "reviews", REVIEW_SCHEMA, "parent_number"),
            "id",
        )
    )
    pulls = parse_resource_records(pages, "pulls", PULL_SCHEMA)
    reviews = filter_orphans(
        valid_reviews, pulls, {"account": "account", "parent_number": "number"}
    )
    return reviews.withColumnsRenamed(
        {"id": "review_id", "parent_number": "pull_number"}
    )


def flatten_commit_fields() -> dict[str, Column]:
    """Return expressions that flatten a commit's message, author and committer into top-level columns."""
    columns = {"commit_message": col("commit.message")}
    for role in ("author", "committer"):
        columns |= {
            f"commit_{role}_{name}": col(f"commit.{role}.{name}")
            for name in ("name", "email", "date")
        }
    return columns


def parse_commit_records(pages: DataFrame) -> DataFrame:
    """Parse commit records and replace the ``commit`` struct with the columns from ``flatten_commit_fields``."""
    return (
        require_key(parse_resource_records(pages, "commits", COMMIT_SCHEMA), "sha")
        .withColumns(flatten_commit_fields())
        .drop("commit")
    )
