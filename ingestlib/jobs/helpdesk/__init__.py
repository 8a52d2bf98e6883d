"""Help desk jobs for the ticket change feed, ticket events, and paginated users and articles."""

from ingestlib.jobs.helpdesk.history import (
    ticket_events_point_in_time,
    ticket_time_in_status,
    tickets_as_of,
    tickets_history_compacted,
)
from ingestlib.jobs.helpdesk.increments import (
    ticket_lag_quantiles_approx,
    tickets_capped_batches,
    tickets_increment_read,
    tickets_lookback_misses,
    tickets_merge_outcomes,
)
from ingestlib.jobs.helpdesk.sync import (
    desk_paged_sync,
    ticket_backlog_stream,
    ticket_comments_sync,
    tickets_full_refresh,
    tickets_start_date_fan_out,
    tickets_sync_history,
    tickets_sync_latest,
)

__all__ = [
    "desk_paged_sync",
    "ticket_backlog_stream",
    "ticket_comments_sync",
    "ticket_events_point_in_time",
    "ticket_lag_quantiles_approx",
    "ticket_time_in_status",
    "tickets_as_of",
    "tickets_capped_batches",
    "tickets_full_refresh",
    "tickets_history_compacted",
    "tickets_increment_read",
    "tickets_lookback_misses",
    "tickets_merge_outcomes",
    "tickets_start_date_fan_out",
    "tickets_sync_history",
    "tickets_sync_latest",
]
