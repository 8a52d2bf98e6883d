"""Expected results of the cross-service jobs, implemented independently in DuckDB SQL for the tests."""

from ingestlib.jobs.analytics.expected_sql import PROFILES
from ingestlib.jobs.crm.expected_sql import CRM_LIVE_OBJECTS
from ingestlib.jobs.helpdesk.expected_sql import (
    DESK_PAGED_RECORDS,
    TICKETS_SYNC_HISTORY,
    TICKETS_SYNC_LATEST,
    USABLE_TICKET_ROWS,
)
from ingestlib.jobs.maps.expected_sql import (
    APPENDED_ROUTES,
    PLACE_HISTORY,
    PLACES_BY_DESTINATION,
)
from ingestlib.jobs.payments.expected_sql import LAST_PAYMENT_DELIVERIES
from ingestlib.jobs.sql_snippets import (
    OPTIONAL_MILLISECONDS,
    truncate_to_integer,
    parse_iso_timestamp,
    json_boolean,
    json_id,
    json_integer,
    page_records,
    slugify,
    to_utc,
)

_LIST_PATH = """CASE source_name WHEN 'code' THEN '$' WHEN 'payments' THEN '/data' WHEN 'desk' THEN '/' || resource
    WHEN 'people' THEN '/results' END"""
_RECORDS = page_records(
    "source_name IN ('code', 'payments', 'desk', 'people')", _LIST_PATH
)

UNPACKED_RECORDS = f"""
    SELECT page_id, position, source_name, resource, account, {json_id("r -> key_path")} AS record_key,
           len(list_distinct(json_keys(r))) AS field_count
    FROM (
        SELECT *, CASE resource WHEN 'commits' THEN '/sha' WHEN 'profiles' THEN '/$distinct_id' ELSE '/id' END
                      AS key_path
        FROM ({_RECORDS})
    )"""

NEXT_CURSORS = f"""
    SELECT resource, account, count(r) AS record_count,
           CASE WHEN resource IN ('issues', 'pulls')
                THEN strftime(max(updated_at) - INTERVAL 300 SECOND, '%Y-%m-%dT%H:%M:%SZ')
                WHEN resource = 'commits' THEN strftime(max(authored_at), '%Y-%m-%dT%H:%M:%SZ')
                WHEN resource IN ('customers', 'charges', 'refunds', 'invoices')
                THEN max({json_integer("r -> 'created'")})::VARCHAR
                WHEN resource = 'users' THEN epoch(max(updated_at))::BIGINT::VARCHAR
                WHEN resource = 'articles' THEN max(page_no)::VARCHAR END AS next_cursor
    FROM (SELECT DISTINCT resource, account FROM api_pages) LEFT JOIN (
        SELECT *, {parse_iso_timestamp("(r ->> 'updated_at')")} AS updated_at,
               {parse_iso_timestamp("(r ->> '$.commit.author.date')")} AS authored_at
        FROM ({_RECORDS})
    ) USING (resource, account)
    GROUP BY resource, account"""

PEOPLE_ACROSS_SOURCES = f"""
    WITH mentions(source, address, last_seen) AS (
        SELECT 'contacts', try_cast(properties AS JSON) ->> 'email', NULL::TIMESTAMP
        FROM ({CRM_LIVE_OBJECTS}) WHERE object_type = 'contacts'
        UNION ALL
        SELECT 'customers', r ->> 'email', NULL
        FROM ({LAST_PAYMENT_DELIVERIES}) WHERE resource = 'customers' AND NOT is_deleted
        UNION ALL SELECT 'users', email, NULL FROM ({DESK_PAGED_RECORDS}) WHERE resource = 'users'
        UNION ALL SELECT 'profiles', email, last_seen FROM ({PROFILES})
    )
    SELECT lower(trim(address, ' ')) AS email, count(*) FILTER (source = 'contacts') AS contact_count,
           count(*) FILTER (source = 'customers') AS customer_count,
           count(*) FILTER (source = 'users') AS desk_user_count,
           count(*) FILTER (source = 'profiles') AS profile_count, count(DISTINCT source) AS source_count,
           max(last_seen) AS last_seen
    FROM mentions WHERE email <> '' GROUP BY email"""

SERVED_TICKETS = f"""
    SELECT DISTINCT row_id, ticket_id, status, priority, via.channel, tags, updated_at FROM ({USABLE_TICKET_ROWS})
    WHERE updated_at >= TIMESTAMP '2025-02-01' AND status IN ('open', 'pending')"""

SERVED_DEALS = """
    SELECT row_id, if(archived, 'delete', 'upsert') AS flow, record_id,
           if(archived AND archived_at <> '', archived_at, updated_at) AS cursor_text
    FROM crm_records WHERE object_type = 'deals'"""

SPEC_DESTINATIONS = f"""
    SELECT * REPLACE (scd_type::BIGINT AS scd_type) FROM (VALUES
        ('tickets', 'ticket_feed', 'cdc', 1, (SELECT count(*) FROM ({TICKETS_SYNC_LATEST}))),
        ('tickets_history', 'ticket_feed', 'cdc', 2, (SELECT count(*) FROM ({TICKETS_SYNC_HISTORY}))),
        ('tickets_log', 'ticket_feed', 'append', NULL, (SELECT count(*) FROM ticket_feed)),
        ('last_ticket_per_requester', 'ticket_feed', 'cdc', 1, (SELECT count(DISTINCT requester_id) FROM ticket_feed)),
        ('crm', 'crm_records', 'cdc_with_deletes', 1, (SELECT count(*) FROM ({CRM_LIVE_OBJECTS}))),
        ('places_history', 'place_snapshots', 'snapshot', 2, (SELECT count(*) FROM ({PLACE_HISTORY})))
    ) report(destination, source_table, ingestion_type, scd_type, row_count)"""


def _quality_checks_sql(table: str, keys: str, cursor: str | None = None) -> str:
    not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    check_name = "key_unique"
    failed_rows_sql = f"count(*) FILTER ({not_null}) - count(DISTINCT row({keys})) FILTER ({not_null})"
    if cursor:
        check_name = "cursor_valid"
        failed_rows_sql = f"count(*) - count({cursor})"
    return f"""
        SELECT '{table}' AS table_name, unnest(['key_filled', '{check_name}']) AS check_name, count(*) AS checked_rows,
               unnest([count(*) FILTER (NOT ({not_null})), {failed_rows_sql}]) AS failed_rows
        FROM {table}"""


QUALITY_REPORT = f"""
    SELECT *, if(failed_rows = 0, 'PASSED', 'FAILED') AS status,
           avg(if(failed_rows = 0, 100, 0)) OVER () AS success_rate
    FROM (
        {_quality_checks_sql("ticket_feed", "ticket_id", parse_iso_timestamp("updated_at"))}
        UNION ALL {_quality_checks_sql("ticket_events", "event_id", parse_iso_timestamp("updated_at"))}
        UNION ALL {_quality_checks_sql("crm_records", "object_type, record_id", parse_iso_timestamp("updated_at", OPTIONAL_MILLISECONDS))}
        UNION ALL {_quality_checks_sql("place_snapshots", "sync_no, place_id")}
        UNION ALL {_quality_checks_sql("cohort_members", "sync_no, cohort_id, distinct_id")}
    )"""

CALL_OUTCOMES = f"""
    SELECT source_name, resource, count(*) AS call_count, count(*) FILTER (NOT good) AS failed_calls,
           count(*) FILTER (http_status = 429) AS rate_limited_calls,
           count(DISTINCT page) FILTER (NOT good AND landed) AS recovered_pages,
           count(DISTINCT page) FILTER (NOT landed) AS lost_pages
    FROM (
        SELECT *, bool_or(good) OVER (PARTITION BY source_name, resource, page) AS landed
        FROM (
            SELECT *, row(account, sync_id, request_url) AS page,
                   (http_status = 200 AND json_type(try_cast(body AS JSON), {_LIST_PATH}) = 'ARRAY') IS TRUE AS good
            FROM api_pages
        )
    ) GROUP BY source_name, resource"""

_LENIENT_ID = f"""if(json_type(r, '$.id') = 'VARCHAR' AND regexp_matches(r ->> 'id', '^[^.]*[eE]'), NULL,
    coalesce({truncate_to_integer("r -> 'id'")}, ({json_boolean("r -> 'id'")})::BIGINT))"""

MATRIX_RECORD_COUNTS = f"""
    WITH records AS (
        SELECT *, {_LENIENT_ID}::VARCHAR AS id, {parse_iso_timestamp("(r ->> 'updated_at')")} AS updated_at,
               {slugify("split_part(account, '/', 1)")} || '_' || {slugify("account[strpos(account, '/') + 1:]")} AS repo
        FROM ({page_records("source_name = 'code' AND contains(account, '/')")}) WHERE id IS NOT NULL
    )
    SELECT 'code.issues' AS source_table, repo || '_issues' AS destination, id AS record_key, 'cdc' AS ingestion_type,
           count(DISTINCT updated_at) AS row_count
    FROM records WHERE resource = 'issues' AND updated_at IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'code.reviews', repo || '_reviews_' || parent_number, id, 'append', count(*)
    FROM records WHERE resource = 'reviews' AND parent_number IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'maps.places', destination, place_id, 'snapshot', 1 FROM ({PLACES_BY_DESTINATION})
    UNION ALL
    SELECT 'crm.devices', 'devices', record_id, 'cdc', 1 FROM crm_records
    WHERE object_type = 'devices' AND archived IS NOT TRUE AND record_id IS NOT NULL
      AND {parse_iso_timestamp("updated_at", OPTIONAL_MILLISECONDS)} IS NOT NULL GROUP BY record_id"""


def _changes_by_run_sql(
    destination: str, result_sql: str, source_table: str, key: str, columns: str
) -> str:
    cutoffs = ["2025-03-28", "2025-03-29", "2025-03-30", "2025-03-31", "infinity"]
    snapshots_sql = " UNION ALL ".join(
        f"""(WITH {source_table} AS (FROM main.{source_table} WHERE {to_utc("fetched_at")} < TIMESTAMP '{cutoff}')
            SELECT {run_no}::BIGINT AS run_no, concat_ws(':', {key}) AS record_key, true AS is_there, * FROM ({result_sql}))"""
        for run_no, cutoff in enumerate(cutoffs, 1)
    )
    diff_sql = ", ".join(
        f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
        for name in sorted(columns.split())
    )
    return f"""(
        WITH states AS ({snapshots_sql})
        SELECT run_no, '{destination}' AS destination, record_key,
               if(a.is_there, if(b.is_there, 'update', 'delete'), 'insert') AS change_type,
               [name FOR name IN [{diff_sql}] IF name IS NOT NULL AND a.is_there AND b.is_there] AS changed_columns
        FROM (SELECT * REPLACE (run_no + 1 AS run_no) FROM states WHERE run_no < {len(cutoffs)}) a
        FULL JOIN states b USING (run_no, record_key)
        WHERE change_type <> 'update' OR len(changed_columns) > 0)"""


_TICKET_COLUMNS = (
    "organization_id requester_id assignee_id status priority subject tags"
)
_VERSION_COLUMNS = f"{_TICKET_COLUMNS} valid_to is_current"
_VERSION_KEY = "ticket_id, epoch(valid_from)::BIGINT"
_CRM_OBJECT_COLUMNS = "created_at updated_at properties associations"

CHANGES_BY_RUN = " UNION ALL ".join(
    [
        _changes_by_run_sql(
            "tickets",
            TICKETS_SYNC_LATEST,
            "ticket_feed",
            "ticket_id",
            f"{_TICKET_COLUMNS} updated_at",
        ),
        _changes_by_run_sql(
            "tickets_history",
            TICKETS_SYNC_HISTORY,
            "ticket_feed",
            _VERSION_KEY,
            _VERSION_COLUMNS,
        ),
        _changes_by_run_sql(
            "crm",
            CRM_LIVE_OBJECTS,
            "crm_records",
            "object_type, record_id",
            _CRM_OBJECT_COLUMNS,
        ),
    ]
)

_ALL_PAGES = """(
    SELECT *, 'api_pages' AS landed FROM api_pages UNION ALL SELECT *, 'catalogue_pages' FROM catalogue_pages)"""

DECLARED_FEED_CHECKS = f"""
    WITH records(landed, source, kind, is_crm, r) AS (
        SELECT landed, source_name, resource, source_name = 'crm', r
        FROM ({page_records("true", f"if(source_name = 'crm', '/results', {_LIST_PATH})", _ALL_PAGES)})
        UNION ALL SELECT 'crm_records', NULL, object_type, true, to_json(c) FROM crm_records c
        UNION ALL SELECT landed, NULL, NULL, false, r FROM (
            SELECT 'usage_lines' AS landed, try_cast(line AS JSON) AS r FROM usage_lines WHERE json_type(r) = 'OBJECT'
            UNION ALL
            SELECT 'ticket_events', json_object('comment_id', coalesce(child.id, event_id), 'updated_at', updated_at)
            FROM (SELECT *, unnest(child_events) AS child FROM ticket_events) WHERE child.event_type = 'Comment'
            UNION ALL SELECT 'geocode_responses', to_json(unnest(results)) FROM geocode_responses WHERE status = 'OK'
            UNION ALL SELECT 'route_responses', to_json(t) FROM ({APPENDED_ROUTES}) t
            UNION ALL SELECT 'ticket_feed', to_json(t) FROM ticket_feed t
            UNION ALL SELECT 'cohort_members', to_json(t) FROM cohort_members t
            UNION ALL SELECT 'place_snapshots', to_json(t) FROM place_snapshots t
        )
    ), checked AS (
        SELECT table_name, if(is_crm AND {json_boolean("r -> 'archived'")}, 'deletes', 'records') AS feed,
               [coalesce(r ->> ('/' || replace(path, '.', '/')), '') = '' FOR path IN primary_keys] AS no_key,
               if(feed = 'deletes', concat(r ->> 'archived_at', r ->> 'updated_at'),
                  coalesce(r ->> ('/' || replace(cursor_field, '.', '/')), '')) = '' AS no_cursor
        FROM source_tables JOIN records ON landed = landed_in
        WHERE coalesce(source = source_name, true) AND coalesce(kind = resource, true)
    )
    SELECT table_name, feed, count(no_cursor) AS record_count,
           count(*) FILTER (list_bool_or(no_key) AND ingestion_type <> 'append') AS missing_keys,
           count(*) FILTER (no_cursor AND ingestion_type NOT IN ('append', 'snapshot')) AS missing_cursors,
           if(missing_keys + missing_cursors = 0, 'PASSED', 'FAILED') AS status
    FROM (SELECT *, unnest(['records', 'deletes']) AS feed FROM source_tables)
    LEFT JOIN checked USING (table_name, feed)
    WHERE feed = 'records' OR ingestion_type = 'cdc_with_deletes' GROUP BY table_name, feed"""

BY_JOB = {
    "matrix_spec_run": MATRIX_RECORD_COUNTS,
    "scheduled_runs_change_feed": CHANGES_BY_RUN,
    "source_contract_report": DECLARED_FEED_CHECKS,
    "unpack_envelopes": UNPACKED_RECORDS,
    "next_cursors": NEXT_CURSORS,
    "people_across_sources": PEOPLE_ACROSS_SOURCES,
    "source_plugin_batch_read": SERVED_TICKETS,
    "source_plugin_stream_read": SERVED_DEALS,
    "ingest_spec_run": SPEC_DESTINATIONS,
    "connector_quality_report": QUALITY_REPORT,
    "api_call_health": CALL_OUTCOMES,
}
