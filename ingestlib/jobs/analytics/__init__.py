"""Product analytics jobs for the JSON Lines event export, user profiles and cohorts."""

from ingestlib.jobs.analytics.cohorts import (
    cohort_activity,
    cohort_members_sync,
    cohort_overlap,
)
from ingestlib.jobs.analytics.events import (
    usage_events_sync,
    usage_key_counts_approx,
    usage_property_split,
)
from ingestlib.jobs.analytics.exports import (
    usage_chunked_backfill,
    usage_line_rejects,
    usage_resume_points,
)
from ingestlib.jobs.analytics.funnel import usage_funnel
from ingestlib.jobs.analytics.profiles import profiles_sync

__all__ = [
    "cohort_activity",
    "cohort_members_sync",
    "cohort_overlap",
    "profiles_sync",
    "usage_chunked_backfill",
    "usage_events_sync",
    "usage_funnel",
    "usage_key_counts_approx",
    "usage_line_rejects",
    "usage_property_split",
    "usage_resume_points",
]
