"""Independent DuckDB SQL queries that compute the expected test results for the product analytics jobs."""

from ingestlib.jobs.sql_snippets import (
    TIME_PATTERN,
    DATE_PATTERN,
    truncate_to_integer,
    first_row_per_key,
    json_id,
    json_string,
    page_records,
)

KEYED_LINES = f"""
    SELECT line_id, project_id, try_cast(line AS JSON) AS event, event -> 'properties' AS p,
           {json_string("p -> '/$insert_id'")} AS insert_id, {truncate_to_integer("p -> 'time'")} AS event_time,
           p ->> 'distinct_id' AS distinct_id
    FROM usage_lines WHERE insert_id <> ''"""

_EVENTS = f"""
    SELECT * FROM ({KEYED_LINES}) WHERE event_time IS NOT NULL
    {first_row_per_key("insert_id", "event_time DESC, line_id DESC")}"""

USAGE_EVENTS = f"""
    SELECT insert_id, project_id, event ->> 'event' AS event_name, event_time, distinct_id,
           p ->> '/$browser' AS browser, {truncate_to_integer("p -> '/$browser_version'")} AS browser_version,
           p ->> '/$city' AS city, p ->> '/$os' AS os, {truncate_to_integer("p -> '/$screen_width'")} AS screen_width,
           p ->> 'mp_country_code' AS country_code
    FROM ({_EVENTS})"""

USAGE_CUSTOM_PROPERTIES = f"""
    SELECT insert_id, property_name,
           p ->> ('/' || replace(replace(property_name, '~', '~0'), '/', '~1')) AS property_value
    FROM (SELECT *, unnest(list_distinct(json_keys(p))) AS property_name FROM ({_EVENTS}))
    WHERE property_name NOT IN (
        'time', 'distinct_id', '$browser', '$browser_version', '$city', '$current_url', '$device_id',
        '$initial_referrer', '$initial_referring_domain', '$lib_version', '$mp_api_endpoint', '$mp_api_timestamp_ms',
        '$os', '$region', '$screen_height', '$screen_width', 'mp_country_code', 'mp_lib', 'mp_processing_time_ms',
        'mp_sent_by_lib_version')"""

USAGE_LINE_REJECTS = r"""
    SELECT line_id, project_id, from_date, line_no, if(json_valid(line), 'not_object', 'not_json') AS reason,
           left(line, 100) AS beginning, count(*) OVER (PARTITION BY project_id, from_date, fetched_at) AS call_errors
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id, from_date, fetched_at ORDER BY line_id) AS line_no
        FROM usage_lines WHERE http_status = 200
    )
    WHERE regexp_matches(line, '[^ \t\r\n]') AND json_type(try_cast(line AS JSON)) IS DISTINCT FROM 'OBJECT'"""

USAGE_CHUNK_COUNTS = f"""
    WITH loads(load_name, first_day) AS (
        VALUES ('quarter', DATE '2025-01-01'), ('february', DATE '2025-02-01'), ('initial', DATE '2025-03-21'),
               ('ahead', DATE '2025-03-31')
    ), chunks AS (
        SELECT load_name, chunk_start, least(chunk_start + 6, DATE '2025-03-31') AS chunk_end
        FROM (
            SELECT *, unnest(generate_series(first_day, DATE '2025-03-31', INTERVAL 7 DAY))::DATE AS chunk_start
            FROM loads
        )
    )
    SELECT chunks.*, count(insert_id) AS event_count, count(DISTINCT nullif(distinct_id, '')) AS user_count
    FROM chunks LEFT JOIN ({_EVENTS}) ON event_time >= epoch(chunk_start) AND event_time < epoch(chunk_end + 1)
    GROUP BY ALL"""

USAGE_RESUME_POINTS = """
    WITH calls AS (SELECT DISTINCT project_id, from_date, to_date, fetched_at, http_status FROM usage_lines),
    projects AS (
        SELECT project_id, min(from_date) AS first_day, max(to_date) AS last_day,
               count(*) FILTER (http_status <> 200) AS failed_calls
        FROM calls GROUP BY ALL
    ), gaps AS (
        SELECT * FROM (
            SELECT project_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS gap FROM projects
        ) d
        WHERE NOT EXISTS (
            FROM calls c WHERE c.project_id = d.project_id AND http_status = 200 AND gap BETWEEN from_date AND to_date)
    )
    SELECT project_id, first_day, last_day, coalesce(min(gap), greatest(last_day + 1, first_day)) AS resume_date,
           count(gap) AS missing_days, failed_calls
    FROM projects LEFT JOIN gaps USING (project_id) GROUP BY project_id, first_day, last_day, failed_calls"""

PROFILES = rf"""
    SELECT account, distinct_id, last_seen, p ->> '/$email' AS email, p ->> '/$city' AS city,
           list_sort([name FOR name IN coalesce(list_distinct(json_keys(p)), []) IF name NOT IN (
               '$first_name', '$last_name', '$email', '$created', '$last_seen', '$name', '$phone', '$city', '$region',
               '$country_code', '$timezone', '$browser', '$os')]) AS custom_keys
    FROM (
        SELECT *, {json_id("r -> '/$distinct_id'")} AS distinct_id, r -> '/$properties' AS p,
               p ->> '/$last_seen' AS seen,
               CASE WHEN regexp_full_match(seen, '{DATE_PATTERN}( {TIME_PATTERN}|T{TIME_PATTERN}(\.\d{{1,6}})?Z?)')
                    THEN try_cast(rtrim(seen, 'Z') AS TIMESTAMP) END AS last_seen
        FROM ({page_records("resource = 'profiles'", "'/results'")})
    ) WHERE distinct_id IS NOT NULL
    {first_row_per_key("account, distinct_id", "last_seen DESC NULLS LAST, page_id DESC, position DESC")}"""

COHORT_MEMBERSHIP_PERIODS = """
    WITH snapshots AS (
        SELECT sync_no, row_number() OVER (ORDER BY sync_no) AS step, lead(sync_no) OVER (ORDER BY sync_no) AS following
        FROM (SELECT DISTINCT sync_no FROM cohort_members)
    ), stays AS (
        SELECT *, step - row_number() OVER (PARTITION BY cohort_id, distinct_id ORDER BY step) AS stay
        FROM (SELECT DISTINCT cohort_id, distinct_id, sync_no FROM cohort_members WHERE distinct_id <> '')
        JOIN snapshots USING (sync_no)
    )
    SELECT cohort_id, distinct_id, min(sync_no) AS valid_from, last(following ORDER BY step) AS valid_to,
           valid_to IS NULL AS is_current
    FROM stays GROUP BY cohort_id, distinct_id, stay"""

_MEMBERS = """
    SELECT DISTINCT cohort_id, distinct_id FROM cohort_members
    WHERE distinct_id <> '' AND sync_no = (SELECT max(sync_no) FROM cohort_members)"""

COHORT_ACTIVITY = f"""
    SELECT cohort_id, count(DISTINCT m.distinct_id) AS member_count, count(DISTINCT e.distinct_id) AS active_count,
           count(DISTINCT e.distinct_id) FILTER (event_name = 'Purchase') AS buyer_count,
           count(insert_id) AS event_count
    FROM ({_MEMBERS}) m LEFT JOIN ({USAGE_EVENTS}) e
      ON e.distinct_id = m.distinct_id
     AND event_time >= epoch(DATE '2025-03-01') AND event_time < epoch(DATE '2025-04-01')
    GROUP BY cohort_id"""

COHORT_OVERLAP = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY cohort_id) AS size FROM ({_MEMBERS}))
    SELECT a.cohort_id AS cohort_a, b.cohort_id AS cohort_b, count(*) AS shared_count,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.distinct_id = b.distinct_id AND a.cohort_id < b.cohort_id
    GROUP BY a.cohort_id, b.cohort_id, a.size, b.size"""

PURCHASE_FUNNEL = f"""
    WITH RECURSIVE events AS MATERIALIZED (SELECT * FROM ({USAGE_EVENTS}) WHERE distinct_id <> ''),
    steps(step_no, step_name) AS (VALUES (1, 'Page View'), (2, 'Add To Cart'), (3, 'Checkout'), (4, 'Purchase')),
    chains(project_id, distinct_id, step_no, started, reached) AS (
        SELECT project_id, distinct_id, 1, event_time, event_time FROM events WHERE event_name = 'Page View'
        UNION ALL
        SELECT project_id, distinct_id, steps.step_no, started, min(event_time)
        FROM chains JOIN events USING (project_id, distinct_id) JOIN steps ON step_name = event_name
        WHERE steps.step_no = chains.step_no + 1 AND event_time > reached AND event_time - started <= 2592000
        GROUP BY ALL
    )
    SELECT project_id, step_no::BIGINT AS step_no, step_name, count(DISTINCT distinct_id) AS user_count,
           user_count / nullif(max(user_count) OVER (PARTITION BY project_id), 0) AS conversion
    FROM (SELECT DISTINCT project_id FROM events) CROSS JOIN steps LEFT JOIN chains USING (project_id, step_no)
    GROUP BY project_id, step_no, step_name"""

BY_JOB = {
    "usage_funnel": PURCHASE_FUNNEL,
    "usage_events_sync": USAGE_EVENTS,
    "usage_property_split": USAGE_CUSTOM_PROPERTIES,
    "usage_line_rejects": USAGE_LINE_REJECTS,
    "usage_chunked_backfill": USAGE_CHUNK_COUNTS,
    "usage_resume_points": USAGE_RESUME_POINTS,
    "profiles_sync": PROFILES,
    "cohort_members_sync": COHORT_MEMBERSHIP_PERIODS,
    "cohort_activity": COHORT_ACTIVITY,
    "cohort_overlap": COHORT_OVERLAP,
}
