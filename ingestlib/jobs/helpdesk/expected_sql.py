"""DuckDB reference queries that independently compute the expected results for the help desk job tests."""

from ingestlib.jobs.sql_snippets import (
    first_row_per_key,
    parse_iso_timestamp,
    json_integer,
    page_records,
    to_utc,
)

USABLE_TICKET_ROWS = f"""
    SELECT * FROM (
        SELECT * REPLACE ({parse_iso_timestamp("updated_at")} AS updated_at, {to_utc("fetched_at")} AS fetched_at) FROM ticket_feed
    ) WHERE ticket_id IS NOT NULL AND updated_at IS NOT NULL"""

_DISTINCT_ROWS = f"SELECT DISTINCT row_id, ticket_id, fetched_at, updated_at, status FROM ({USABLE_TICKET_ROWS})"
_FIELDS = "organization_id, requester_id, assignee_id, status, priority, subject, tags"

TICKETS_SYNC_LATEST = f"""
    SELECT ticket_id, {_FIELDS}, updated_at FROM ({USABLE_TICKET_ROWS})
    {first_row_per_key("ticket_id", "updated_at DESC, row_id DESC")}"""

TICKETS_FULL_REFRESH = (
    f"SELECT * FROM ({TICKETS_SYNC_LATEST}) WHERE updated_at >= TIMESTAMP '2025-03-01'"
)

TICKETS_SYNC_HISTORY = f"""
    SELECT ticket_id, updated_at AS valid_from, lead(updated_at) OVER versions AS valid_to,
           lead(updated_at) OVER versions IS NULL AS is_current, {_FIELDS}
    FROM (SELECT * FROM ({USABLE_TICKET_ROWS}) {first_row_per_key("ticket_id, updated_at", "row_id DESC")})
    WINDOW versions AS (PARTITION BY ticket_id ORDER BY updated_at)"""

TICKETS_HISTORY_COMPACTED = f"""
    WITH marked AS (
        SELECT *, row(status, priority, assignee_id) IS DISTINCT FROM
                  lag(row(status, priority, assignee_id)) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS starts
        FROM ({TICKETS_SYNC_HISTORY})
    ), runs AS (
        SELECT *, sum(starts::INT) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS run FROM marked
    )
    SELECT ticket_id, min(valid_from) AS valid_from, if(bool_or(is_current), NULL, max(valid_to)) AS valid_to,
           status, priority, assignee_id, count(*) AS version_count
    FROM runs GROUP BY ticket_id, run, status, priority, assignee_id"""

TICKETS_AS_OF = f"""
    SELECT as_of, ticket_id, valid_from, valid_to, status, priority, assignee_id
    FROM ({TICKETS_SYNC_HISTORY})
    JOIN (SELECT unnest(['2025-02-01', '2025-03-01', '2025-04-01'])::TIMESTAMP AS as_of)
      ON valid_from <= as_of AND (is_current OR as_of < valid_to)"""

TICKET_EVENTS_POINT_IN_TIME = f"""
    SELECT event_id, e.ticket_id, created_at, valid_from, status, priority, assignee_id
    FROM (
        SELECT event_id, ticket_id, {parse_iso_timestamp("created_at")} AS created_at
        FROM ticket_events {first_row_per_key("event_id", "row_id DESC")}
    ) e
    LEFT JOIN ({TICKETS_SYNC_HISTORY}) v
      ON v.ticket_id = e.ticket_id AND valid_from <= created_at AND created_at < coalesce(valid_to, 'infinity')"""

TICKET_TIME_IN_STATUS = f"""
    SELECT organization_id, status, count(*) AS ticket_count, sum(seconds)::BIGINT AS total_seconds,
           max(seconds)::BIGINT AS max_ticket_seconds
    FROM (
        SELECT organization_id, status, ticket_id,
               sum(date_diff('second', valid_from, least(valid_to, TIMESTAMP '2025-04-01'))) AS seconds
        FROM ({TICKETS_SYNC_HISTORY}) WHERE valid_from < TIMESTAMP '2025-04-01' GROUP BY ALL
    ) GROUP BY ALL"""

TICKET_BACKLOG = f"""
    SELECT organization_id, status, count(*) AS ticket_count, count(*) - count(assignee_id) AS unassigned_count
    FROM ({TICKETS_SYNC_LATEST}) GROUP BY ALL"""

TICKET_COMMENTS = f"""
    SELECT * EXCLUDE (row_id, position) FROM (
        SELECT coalesce(child.id, event_id) AS comment_id, ticket_id,
               coalesce(child.created_at, created_at) AS created_at, {parse_iso_timestamp("updated_at")} AS updated_at,
               child.author_id, child.body, child.public AS is_public, row_id, position
        FROM (
            SELECT *, generate_subscripts(child_events, 1) AS position, unnest(child_events) AS child
            FROM ticket_events
        ) WHERE child.event_type = 'Comment'
    ) WHERE updated_at IS NOT NULL
    {first_row_per_key("comment_id", "updated_at DESC, row_id DESC, position DESC")}"""

DESK_PAGED_RECORDS = f"""
    SELECT * EXCLUDE (page_id, position) FROM (
        SELECT resource, account, {json_integer("r -> 'id'")} AS id, {parse_iso_timestamp("(r ->> 'updated_at')")} AS updated_at,
               r ->> 'name' AS name, r ->> 'email' AS email, r ->> 'title' AS title,
               {json_integer("r -> 'vote_sum'")} AS vote_sum, page_id, position
        FROM ({page_records("source_name = 'desk'", "'/' || resource")})
    ) WHERE id IS NOT NULL AND updated_at IS NOT NULL
    {first_row_per_key("resource, account, id", "updated_at DESC, page_id DESC, position DESC")}"""

TICKETS_INCREMENT = f"""
    WITH landed AS (SELECT *, fetched_at < TIMESTAMP '2025-03-01' AS is_reread FROM ({_DISTINCT_ROWS})),
    compared AS (
        SELECT *, (SELECT max(updated_at) - INTERVAL 300 SECOND FROM landed WHERE is_reread) AS start_cursor FROM landed
    )
    SELECT row_id, ticket_id, updated_at, status, is_reread, start_cursor,
           max(updated_at) OVER () - INTERVAL 300 SECOND AS next_cursor
    FROM compared WHERE start_cursor IS NULL OR updated_at >= start_cursor"""

TICKETS_CAPPED_BATCHES = f"""
    SELECT page // 50 + 1 AS batch_no, page % 50 + 1 AS page_no, count(*) AS row_count,
           min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
           last(row_id ORDER BY updated_at, row_id) AS last_row_id
    FROM (SELECT *, (row_number() OVER (ORDER BY updated_at, row_id) - 1) // 100 AS page FROM ({_DISTINCT_ROWS}))
    GROUP BY page"""

TICKETS_LOOKBACK_MISSES = f"""
    SELECT row_id, ticket_id, updated_at, high_watermark,
           date_diff('second', updated_at, high_watermark) AS seconds_behind, seen_before
    FROM (
        SELECT *, max(updated_at) OVER earlier AS high_watermark,
               min(fetched_at) OVER (PARTITION BY ticket_id, updated_at) < fetched_at AS seen_before
        FROM ({_DISTINCT_ROWS})
        WINDOW earlier AS (ORDER BY epoch_us(fetched_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) WHERE seconds_behind > 300"""

TICKETS_MERGE_OUTCOMES = f"""
    WITH offers AS (
        SELECT ticket_id, fetched_at::DATE AS batch_day, max(updated_at) AS offered, count(*) AS rows_offered
        FROM ({USABLE_TICKET_ROWS}) GROUP BY ALL
    ), compared AS (
        SELECT *, (SELECT max(offered) FROM offers e
                   WHERE e.ticket_id = o.ticket_id AND e.batch_day < o.batch_day) AS held
        FROM offers o
    )
    SELECT batch_day, sum(rows_offered)::BIGINT AS row_count, count(*) FILTER (held IS NULL) AS inserted,
           count(*) FILTER (offered > held) AS updated, count(*) FILTER (offered = held) AS replayed,
           count(*) FILTER (offered < held) AS late,
           (SELECT count(DISTINCT ticket_id) FROM offers e WHERE e.batch_day <= c.batch_day) AS target_rows
    FROM compared c GROUP BY batch_day"""

TICKETS_BY_START_DATE = f"""
    SELECT 'tickets_since_' || strftime(start, '%Y_%m_%d') AS destination, tickets.*
    FROM ({TICKETS_SYNC_LATEST}) tickets
    JOIN range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) months(start) ON updated_at >= start"""

BY_JOB = {
    "tickets_sync_latest": TICKETS_SYNC_LATEST,
    "tickets_full_refresh": TICKETS_FULL_REFRESH,
    "tickets_sync_history": TICKETS_SYNC_HISTORY,
    "tickets_history_compacted": TICKETS_HISTORY_COMPACTED,
    "tickets_as_of": TICKETS_AS_OF,
    "ticket_events_point_in_time": TICKET_EVENTS_POINT_IN_TIME,
    "ticket_time_in_status": TICKET_TIME_IN_STATUS,
    "ticket_backlog_stream": TICKET_BACKLOG,
    "ticket_comments_sync": TICKET_COMMENTS,
    "desk_paged_sync": DESK_PAGED_RECORDS,
    "tickets_increment_read": TICKETS_INCREMENT,
    "tickets_capped_batches": TICKETS_CAPPED_BATCHES,
    "tickets_lookback_misses": TICKETS_LOOKBACK_MISSES,
    "tickets_merge_outcomes": TICKETS_MERGE_OUTCOMES,
    "tickets_start_date_fan_out": TICKETS_BY_START_DATE,
}
