"""Independent DuckDB SQL queries that compute the expected test results for the code host jobs."""

from ingestlib.jobs.sql_snippets import (
    truncate_to_integer,
    first_row_per_key,
    is_integer_compatible,
    is_struct_compatible,
    parse_iso_timestamp,
    json_boolean,
    json_integer,
    json_list,
    json_string,
    kind,
    page_records,
    slugify,
)

_REPOSITORY = """split_part(account, '/', 1) AS repository_owner,
    if(contains(account, '/'), substr(account, strpos(account, '/') + 1), NULL) AS repository_name"""

_ISSUE_RECORDS = f"""
    SELECT *, CASE WHEN {kind("r -> 'labels'")} <> 'NULL'
                   THEN coalesce({json_list("r -> 'labels'")}, [r -> 'labels']) END AS labels
    FROM ({page_records("resource = 'issues'")})"""

ISSUE_VIOLATIONS = f"""
    WITH fields(field_name, target_type) AS (
        VALUES ('id', 'bigint'), ('number', 'bigint'), ('comments', 'bigint'), ('user', 'struct'),
               ('milestone', 'struct'), ('labels', 'array'), ('reactions', 'map')
    )
    SELECT page_id, position, field_name, target_type,
           CASE WHEN kind = 'NULL' THEN 'missing' WHEN value::VARCHAR = '{{}}' THEN 'empty_object'
                ELSE 'wrong_type' END AS reason,
           if(kind = 'NULL', NULL, value::VARCHAR) AS raw_value
    FROM (SELECT *, r -> field_name AS value, {kind("value")} AS kind FROM ({_ISSUE_RECORDS}), fields)
    WHERE CASE WHEN kind = 'NULL' THEN field_name IN ('id', 'number')
               WHEN target_type = 'bigint' THEN NOT {is_integer_compatible("value")}
               WHEN target_type = 'struct' THEN NOT {is_struct_compatible("value")}
               WHEN target_type = 'array' THEN len([1 FOR label IN labels IF NOT {is_struct_compatible("label")}]) > 0
               ELSE kind <> 'OBJECT' END"""

_ISSUE_VERSIONS = f"""
    SELECT * EXCLUDE (page_id, position) FROM (
        SELECT {truncate_to_integer("r -> 'id'")} AS id, {_REPOSITORY}, {truncate_to_integer("r -> 'number'")} AS number,
               r ->> 'title' AS title, r ->> 'state' AS state, {truncate_to_integer("r -> 'comments'")} AS comments,
               {parse_iso_timestamp("(r ->> 'updated_at')")} AS updated_at, r ->> '$.user.login' AS user_login,
               r ->> '$.milestone.title' AS milestone_title, [label ->> 'name' FOR label IN labels] AS label_names,
               r ->> '/reactions/+1' AS plus_ones, page_id, position
        FROM ({_ISSUE_RECORDS}) ANTI JOIN ({ISSUE_VIOLATIONS}) USING (page_id, position)
    ) WHERE updated_at IS NOT NULL
    {first_row_per_key("id, updated_at", "page_id DESC, position DESC")}"""

ISSUES = (
    f"SELECT * FROM ({_ISSUE_VERSIONS}) {first_row_per_key('id', 'updated_at DESC')}"
)

_COMMIT_RECORDS = f"""
    SELECT *, {json_string("r -> 'sha'")} AS sha, r ->> '$.commit.author.date' AS commit_author_date
    FROM ({page_records("resource = 'commits'")}) WHERE sha IS NOT NULL"""

COMMIT_DELIVERIES = f"""
    SELECT page_id, position, sha, {_REPOSITORY}, r ->> '$.commit.message' AS commit_message,
           r ->> '$.commit.author.name' AS commit_author_name, r ->> '$.commit.author.email' AS commit_author_email,
           commit_author_date, r ->> '$.commit.committer.date' AS commit_committer_date,
           r ->> '$.author.login' AS author_login
    FROM ({_COMMIT_RECORDS})"""

FIRST_COMMIT_DELIVERIES = f"""
    SELECT sha, account, page_id, commit_author_date FROM ({_COMMIT_RECORDS}) {first_row_per_key("sha", "page_id, position")}"""

REVIEWS = f"""
    SELECT {json_integer("r -> 'id'")} AS review_id, {_REPOSITORY}, parent_number AS pull_number,
           r ->> 'state' AS state, r ->> '$.user.login' AS user_login, r ->> 'commit_id' AS commit_id,
           r ->> 'submitted_at' AS submitted_at
    FROM ({page_records("resource = 'reviews'")})
    SEMI JOIN (
        SELECT account, {json_integer("r -> 'number'")} AS parent_number FROM ({page_records("resource = 'pulls'")})
    ) USING (account, parent_number)
    WHERE review_id IS NOT NULL {first_row_per_key("review_id", "page_id, position")}"""

_LATEST_PULLS = f"""
    SELECT *, {json_integer("r -> 'id'")} AS id, {json_integer("r -> 'number'")} AS number,
           {parse_iso_timestamp("(r ->> 'updated_at')")} AS updated_at
    FROM ({page_records("resource = 'pulls'")}) WHERE id IS NOT NULL AND updated_at IS NOT NULL
    {first_row_per_key("account, id", "updated_at DESC, page_id DESC, position DESC")}"""

OPEN_PULLS_BY_REPOSITORY = f"""
    SELECT account, id, 'pulls_' || {slugify("account")} AS destination, number, r ->> 'title' AS title, updated_at
    FROM ({_LATEST_PULLS}) WHERE (r ->> 'state') = 'open'"""

MONTHLY_REVIEW_WAITS = f"""
    WITH pulls AS (
        SELECT account, id, number AS pull_number, {_REPOSITORY}, r ->> '$.user.login' AS author,
               {parse_iso_timestamp("(r ->> 'created_at')")} AS opened, {parse_iso_timestamp("(r ->> 'merged_at')")} AS merged
        FROM ({_LATEST_PULLS}) WHERE opened IS NOT NULL
    ), waits AS (
        SELECT account, id, opened, epoch(min(submitted) - opened) AS review_wait,
               if(merged >= opened, epoch(merged - opened), NULL) AS merge_wait,
               bool_or(state = 'APPROVED' AND submitted <= merged) AS is_approved
        FROM pulls p LEFT JOIN (SELECT *, {parse_iso_timestamp("submitted_at")} AS submitted FROM ({REVIEWS})) v
          ON p.repository_owner = v.repository_owner AND p.repository_name IS NOT DISTINCT FROM v.repository_name
         AND p.pull_number = v.pull_number AND submitted >= opened AND (user_login = author) IS NOT TRUE
        GROUP BY account, id, opened, merged
    )
    SELECT account, date_trunc('month', opened)::DATE AS opened_month, count(*) AS pull_count,
           count(review_wait) AS reviewed_count, count(merge_wait) AS merged_count,
           count(merge_wait) FILTER (is_approved IS NOT TRUE) AS unapproved_count,
           median(review_wait) AS median_review_seconds, median(merge_wait) AS median_merge_seconds
    FROM waits GROUP BY ALL"""

_LINKED_PAGES = """
    SELECT *, http_status = 200 AND json_type(try_cast(body AS JSON)) IS NOT DISTINCT FROM 'ARRAY' AS is_readable,
           regexp_extract([part FOR part IN string_split(link_header, ',') IF contains(part, 'rel="next"')][1],
                          '<([^>]*)>', 1) AS next_url
    FROM api_pages"""

MISSING_PAGES = f"""
    WITH pages AS (SELECT * FROM ({_LINKED_PAGES}) WHERE source_name = 'code')
    SELECT a.*, count(p.page_id) AS failed_attempts
    FROM (SELECT DISTINCT resource, account, sync_id, next_url FROM pages WHERE is_readable AND next_url <> '') a
    LEFT JOIN pages p
      ON p.resource = a.resource AND p.account = a.account AND p.sync_id = a.sync_id AND p.request_url = a.next_url
    GROUP BY ALL HAVING bool_or(is_readable) IS NOT TRUE"""

COLLABORATORS = f"""
    WITH readable AS (SELECT * FROM ({_LINKED_PAGES}) WHERE resource = 'collaborators' AND is_readable),
    complete AS (
        SELECT account, sync_id FROM readable GROUP BY ALL
        HAVING bool_or(page_no = 1) AND list_has_all(list(request_url), list(nullif(next_url, '')))
    )
    SELECT account, {json_integer("r -> 'id'")} AS id, r ->> 'login' AS login,
           {json_boolean("r -> '$.permissions.admin'")} AS can_admin,
           {json_boolean("r -> '$.permissions.push'")} AS can_push,
           {json_boolean("r -> '$.permissions.pull'")} AS can_pull, sync_id
    FROM ({page_records("resource = 'collaborators'")})
    SEMI JOIN (SELECT account, max(sync_id) AS sync_id FROM complete GROUP BY account) USING (account, sync_id)
    WHERE id IS NOT NULL {first_row_per_key("account, id", "page_id DESC, position DESC")}"""

ISSUE_HISTORY = f"""
    SELECT id, updated_at AS valid_from, lead(updated_at) OVER versions AS valid_to,
           lead(updated_at) OVER versions IS NULL AS is_current, title, state, comments, label_names
    FROM ({_ISSUE_VERSIONS}) WINDOW versions AS (PARTITION BY id ORDER BY updated_at)"""

BY_JOB = {
    "pull_request_review_times": MONTHLY_REVIEW_WAITS,
    "conform_quarantine": ISSUE_VIOLATIONS,
    "issues_sync": ISSUES,
    "commits_append_sync": COMMIT_DELIVERIES,
    "commits_append_once": FIRST_COMMIT_DELIVERIES,
    "reviews_child_sync": REVIEWS,
    "repository_matrix_fan_out": OPEN_PULLS_BY_REPOSITORY,
    "missing_pages": MISSING_PAGES,
    "collaborators_snapshot_sync": COLLABORATORS,
    "issues_sync_history": ISSUE_HISTORY,
}
