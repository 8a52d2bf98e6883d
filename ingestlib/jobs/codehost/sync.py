"""Sync code host tables: upsert issues, append commits and reviews, and replace collaborators from snapshots."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ingestlib.jobs.codehost import records
from ingestlib.operators import envelopes
from ingestlib.operators.changes import deduplicate_by_key
from ingestlib.operators.envelopes import PAGE_ORDER
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import accepted
from ingestlib.operators.reshape import flatten
from ingestlib.plans import matrix
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table, stream_table
from ingestlib.streaming.flows import load, sync, sync_staged
from ingestlib.workspace import cached

REPOSITORY_KEY = ("repository_owner", "repository_name")
PULL_STATES = ("open", "closed", "all")


def issues_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each issue's latest version, including its nested fields, into ``issues``.

    Records that violate the schema are quarantined with the field name, raw value and target type.
    """
    table = resolve_warehouse(spark, warehouse).table("issues")
    changes = records.parse_issue_changes(stream_table(spark, landing, "api_pages"))
    issues = sync(changes, table, writers.upsert_latest(records.ISSUE_CHANGE_RULE))
    nested_fields = {
        "user_login": "user.login",
        "milestone_title": "milestone.title",
        "label_names": "labels.name",
        "plus_ones": "reactions['+1']",
    }
    return flatten(
        issues,
        "id",
        *REPOSITORY_KEY,
        "number",
        "title",
        "state",
        "comments",
        "updated_at",
        nested_fields,
    )


def issues_sync_history(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history in ``issues_history``. Records reread by a lookback window add no new versions."""
    table = resolve_warehouse(spark, warehouse).table("issues_history")
    changes = records.parse_issue_changes(stream_table(spark, landing, "api_pages"))
    history = sync(changes, table, writers.upsert_history(records.ISSUE_CHANGE_RULE))
    validity_columns = ("valid_from", "valid_to", "is_current")
    return flatten(
        history,
        "id",
        *validity_columns,
        "title",
        "state",
        "comments",
        {"label_names": "labels.name"},
    )


def commits_append_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append every received commit to ``commit_deliveries``. Each page is processed exactly once, even after a restart.

    Malformed entries are quarantined and counted.
    """
    table = resolve_warehouse(spark, warehouse).table("commit_deliveries")
    commit_stream = records.parse_commit_records(
        stream_table(spark, landing, "api_pages")
    )
    commits = sync(commit_stream, table, writers.append, numbered_by="page_id")
    commit_columns = (
        f"commit_{name}"
        for name in (
            "message",
            "author_name",
            "author_email",
            "author_date",
            "committer_date",
        )
    )
    return flatten(
        commits,
        *PAGE_ORDER,
        "sha",
        *REPOSITORY_KEY,
        *commit_columns,
        {"author_login": "author.login"},
    )


def commits_append_once(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each commit's first occurrence to ``commits``, skipping duplicates from forks and inclusive cursors."""
    table = resolve_warehouse(spark, warehouse).table("commits")
    commit_stream = records.parse_commit_records(
        stream_table(spark, landing, "api_pages")
    )
    commits = sync_staged(commit_stream, table, writers.append_new(["sha"], PAGE_ORDER))
    return commits.select("sha", "account", "page_id", "commit_author_date")


def reviews_child_sync(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    pull_number: int | str | None = None,
) -> DataFrame:
    """Append new reviews of known pull requests to ``reviews``, optionally filtered by ``pull_number``.

    A review whose pull request has not been ingested yet is picked up by a later run.
    """
    if pull_number is not None and not re.fullmatch(
        r"[+-]?[0-9]+", str(pull_number).strip()
    ):
        raise ValueError(f"pull_number must be an integer, not {pull_number!r}.")
    reviews = records.get_reviews_for_known_pulls(
        read_table(spark, landing, "api_pages")
    )
    filtered_reviews = (
        reviews
        if pull_number is None
        else reviews.filter(col("pull_number") == int(pull_number))
    )
    table = resolve_warehouse(spark, warehouse).table("reviews")
    stored_reviews = load(
        filtered_reviews, table, writers.append_new(["review_id"], PAGE_ORDER)
    )
    review_columns = (
        "state",
        {"user_login": "user.login"},
        "commit_id",
        "submitted_at",
    )
    return flatten(
        stored_reviews, "review_id", *REPOSITORY_KEY, "pull_number", *review_columns
    )


def collaborators_snapshot_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace each repository's rows in ``collaborators`` with its latest complete listing, even if it is empty.

    Incomplete listings are skipped and recorded in ``incomplete_collaborator_syncs``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    pages = read_table(spark, landing, "api_pages").filter("resource = 'collaborators'")
    table = warehouse.table("collaborators")
    with cached(envelopes.get_listing_status(pages)) as listings:
        incomplete_listings = listings.filter("NOT is_complete").select(
            "account", "sync_id"
        )
        warehouse.replace("incomplete_collaborator_syncs", incomplete_listings)
        latest_listings = envelopes.get_latest_complete_listings(listings)
        latest_pages = lookup_join(
            pages, latest_listings, envelopes.LISTING_COLUMNS, "semi"
        )
        collaborators = records.parse_resource_records(
            latest_pages, "collaborators", records.COLLABORATOR_SCHEMA, "sync_id"
        )
        deduplicated = deduplicate_by_key(
            accepted(records.require_key(collaborators, "id")),
            ["account", "id"],
            PAGE_ORDER,
        )
        load(
            deduplicated,
            table,
            writers.replace_groups(latest_listings.select("account")),
        )
    permissions = {
        f"can_{name}": f"permissions.{name}" for name in ("admin", "push", "pull")
    }
    return flatten(table.read(), "account", "id", "login", permissions, "sync_id")


def repository_matrix_fan_out(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    state: str = "open",
) -> DataFrame:
    """Write pull requests in the given ``state`` to one destination per repository in ``repository_pulls``.

    The filter applies to each pull request's latest version, so one that was later closed is no longer listed as open.
    """
    if state not in PULL_STATES:
        raise ValueError(f"state must be one of {PULL_STATES}, not {state!r}.")
    pages = read_table(spark, landing, "api_pages").filter("resource = 'pulls'")
    destination = matrix.destination_name(lit("pulls_{account_slug}"), ["account"])
    pulls = records.get_latest_pulls(pages)
    filtered_pulls = pulls if state == "all" else pulls.filter(col("state") == state)
    destinations = matrix.BucketedDestinations(
        resolve_warehouse(spark, warehouse), "repository_pulls"
    )
    destinations.replace(
        pages.select("account").distinct().select(destination),
        filtered_pulls.select("*", destination),
    )
    return destinations.read_all().select(
        "account", "id", "destination", "number", "title", "updated_at"
    )
