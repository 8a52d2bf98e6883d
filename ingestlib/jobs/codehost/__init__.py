"""Code host jobs for issues, pull requests, reviews, commits and collaborators across repositories."""

from ingestlib.jobs.codehost.checks import conform_quarantine, missing_pages
from ingestlib.jobs.codehost.review_times import pull_request_review_times
from ingestlib.jobs.codehost.sync import (
    collaborators_snapshot_sync,
    commits_append_once,
    commits_append_sync,
    issues_sync,
    issues_sync_history,
    repository_matrix_fan_out,
    reviews_child_sync,
)

__all__ = [
    "collaborators_snapshot_sync",
    "commits_append_once",
    "commits_append_sync",
    "conform_quarantine",
    "issues_sync",
    "issues_sync_history",
    "missing_pages",
    "pull_request_review_times",
    "repository_matrix_fan_out",
    "reviews_child_sync",
]
