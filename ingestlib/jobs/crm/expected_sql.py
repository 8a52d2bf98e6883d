"""DuckDB reference queries that independently compute the expected results for the CRM job tests."""

from ingestlib.jobs.sql_snippets import (
    TIME_PATTERN,
    DATE_PATTERN,
    NUMERIC_PATTERN,
    OPTIONAL_MILLISECONDS,
    truncate_to_integer,
    first_row_per_key,
    parse_iso_timestamp,
    json_id,
    json_list,
    json_string,
    kind,
    to_utc,
)

_CHANGE_TIME_TEXT = "if(archived AND archived_at <> '', archived_at, updated_at)"
_CHANGES = f"""
    SELECT *, archived IS TRUE AS is_delete, {parse_iso_timestamp(_CHANGE_TIME_TEXT, OPTIONAL_MILLISECONDS)} AS changed_at
    FROM crm_records WHERE record_id IS NOT NULL AND changed_at IS NOT NULL"""
_LATEST_CHANGES = f"""
    SELECT * FROM ({_CHANGES}) {first_row_per_key("object_type, record_id", "changed_at DESC, is_delete DESC, row_id DESC")}"""
_LIVE_OBJECTS = f"SELECT * FROM ({_LATEST_CHANGES}) WHERE NOT is_delete"

CRM_LIVE_OBJECTS = f"""
    SELECT object_type, record_id, created_at, changed_at AS updated_at, properties, associations FROM ({_LIVE_OBJECTS})"""

CRM_HISTORY = f"""
    SELECT object_type, record_id, changed_at AS valid_from, lead(changed_at) OVER changes AS valid_to,
           lead(changed_at) OVER changes IS NULL AS is_current,
           lead(is_delete, 1, false) OVER changes AS ended_by_delete, properties
    FROM (SELECT * FROM ({_CHANGES}) {first_row_per_key("object_type, record_id, changed_at", "is_delete DESC, row_id DESC")})
    WINDOW changes AS (PARTITION BY object_type, record_id ORDER BY changed_at)
    QUALIFY NOT is_delete"""

CRM_DELETE_FEED = f"""
    SELECT * FROM (
        SELECT row_id, object_type, record_id, deleted_at AS updated_at,
               max(if({to_utc("fetched_at")} < '2025-03-01', deleted_at, NULL)) OVER (PARTITION BY object_type)
                   AS checkpoint_at
        FROM (SELECT *, {parse_iso_timestamp("archived_at", OPTIONAL_MILLISECONDS)} AS deleted_at FROM crm_records)
        WHERE archived AND record_id IS NOT NULL AND deleted_at IS NOT NULL
    ) WHERE checkpoint_at IS NULL OR updated_at > checkpoint_at"""

_RAW_PROPERTIES = f"""
    SELECT *, object -> ('/' || replace(replace(property_name, '~', '~0'), '/', '~1')) AS value,
           value ->> '$' AS text, {kind("value")} AS kind
    FROM (
        SELECT row_id, object_type, fetched_at, try_cast(properties AS JSON) AS object,
               unnest(list_distinct(json_keys(object))) AS property_name
        FROM crm_records
    )"""
_DECLARED_PROPERTIES = f"""
    SELECT *, lower(property_type) AS declared
    FROM ({_RAW_PROPERTIES}) JOIN crm_properties USING (object_type, property_name) WHERE kind <> 'NULL'"""

_LONG = f"""CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::BIGINT
    WHEN kind <> 'VARCHAR' OR contains(text, '.') OR NOT contains(lower(text), 'e') THEN {truncate_to_integer("value")} END"""
_DECIMAL = f"CASE WHEN regexp_full_match(text, '{NUMERIC_PATTERN}') THEN try_cast(text AS DECIMAL(20, 2)) END"
_BOOLEAN = """CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN lower(text) NOT IN ('false', 'f', 'no', 'n', '0', '')
    WHEN kind IN ('ARRAY', 'OBJECT') THEN text NOT IN ('[]', '{}') ELSE try_cast(text AS DOUBLE) <> 0 END"""
_ZONE = r"(Z|[+-]\d\d:\d\d)"

CONFORMED_NUMBERS = f"""
    SELECT row_id, property_name, {_LONG} AS long_value,
           CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN regexp_full_match(text, '{NUMERIC_PATTERN}') AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS double_value,
           {_DECIMAL} AS decimal_value
    FROM ({_DECLARED_PROPERTIES}) WHERE declared = 'number'"""

CONFORMED_BOOLEANS = f"""
    SELECT row_id, property_name, {_BOOLEAN} AS bool_value FROM ({_DECLARED_PROPERTIES}) WHERE declared = 'bool'"""

CONFORMED_DATES = rf"""
    SELECT row_id, property_name,
           CASE WHEN regexp_full_match(text, '\d{{4}}[-/]\d\d?[-/]\d\d?')
                THEN try_strptime(text, ['%Y-%m-%d', '%Y/%m/%d'])
                WHEN regexp_full_match(text, '\d\d?[-/]\d\d?[-/]\d{{4}}')
                THEN try_strptime(text, ['%m/%d/%Y', '%d-%m-%Y'])
                WHEN regexp_full_match(text, '{DATE_PATTERN}[T ]{TIME_PATTERN}(\.\d+)?{_ZONE}?')
                THEN try_strptime(left(text, 10), '%Y-%m-%d') END::DATE AS date_value
    FROM ({_DECLARED_PROPERTIES}) WHERE declared = 'date'"""

CONFORMED_TIMESTAMPS = rf"""
    SELECT row_id, property_name, if(year(moment) BETWEEN 1 AND 9999, moment, NULL) AS timestamp_value,
           floor(epoch_us(timestamp_value)::DECIMAL(38, 0) * 0.001)::BIGINT AS epoch_millis
    FROM (
        SELECT *, CASE
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try(make_timestamp(floor(text::DECIMAL(28, 12) * 1000000)::BIGINT))
            WHEN regexp_full_match(text, '{DATE_PATTERN}[T ]{TIME_PATTERN}(\.\d{{1,6}})?{_ZONE}')
            THEN {to_utc("try_cast(text AS TIMESTAMPTZ)")}
            WHEN regexp_full_match(text, '{DATE_PATTERN}([T ]{TIME_PATTERN}(\.\d{{1,6}})?)?|\d{{4}}/\d\d/\d\d {TIME_PATTERN}')
            THEN try_cast(text AS TIMESTAMP) END AS moment
        FROM ({_DECLARED_PROPERTIES}) WHERE declared IN ('datetime', 'date-time')
    )"""

CONFORMED_BINARY = rf"""
    SELECT row_id, read_as, lower(digits) AS bytes_hex, length(digits) // 2 AS byte_count
    FROM (
        SELECT row_id,
               CASE WHEN kind = 'VARCHAR' AND length(text) % 4 = 0
                         AND regexp_full_match(text, '[A-Za-z0-9+/]*={{0,2}}') THEN 'base64'
                    WHEN kind = 'VARCHAR' AND regexp_full_match(text, '([0-9A-Fa-f]{{2}})*') THEN 'hex'
                    WHEN kind <> 'ARRAY' THEN 'utf8'
                    WHEN regexp_full_match(text, '\[[0-9,]*\]')
                         AND coalesce(list_max(try_cast(text AS DOUBLE[])), 0) < 256 THEN 'list'
                    ELSE 'invalid' END AS read_as,
               CASE read_as
                    WHEN 'base64' THEN hex(from_base64(text)) WHEN 'hex' THEN text WHEN 'utf8' THEN hex(encode(text))
                    WHEN 'list' THEN coalesce(array_to_string([printf('%02x', byte) FOR byte IN text::INT[]], ''), '')
                    END AS digits
        FROM ({_RAW_PROPERTIES}) WHERE object_type = 'devices' AND property_name = 'fingerprint' AND kind <> 'NULL'
    )"""

CRM_SCHEMA_DRIFT = f"""
    SELECT object_type, property_name,
           CASE WHEN count(row_id) = 0 THEN 'unused' WHEN count(c.object_type) = 0 THEN 'unknown' ELSE 'known' END
               AS status,
           count(row_id) AS row_count, count(*) FILTER (kind = 'NULL') AS null_count,
           min({to_utc("fetched_at")}) AS first_fetched_at
    FROM ({_RAW_PROPERTIES}) FULL JOIN crm_properties c USING (object_type, property_name) GROUP BY 1, 2"""

CRM_PROPERTY_PROFILE = f"""
    SELECT object_type, property_name, column_type, count(*) FILTER (converts) AS value_count,
           count(*) FILTER (kind IS NOT NULL AND NOT converts) AS bad_count,
           count(*) FILTER (column_type = 'boolean' AND {_BOOLEAN}) AS true_count,
           min(number) AS min_value, max(number) AS max_value
    FROM (
        SELECT *, CASE lower(property_type) WHEN 'number' THEN 'bigint' WHEN 'bool' THEN 'boolean' ELSE 'string' END
                      AS column_type,
               if(column_type = 'bigint', {_LONG}, NULL) AS number,
               kind IS NOT NULL AND (column_type <> 'bigint' OR number IS NOT NULL) AS converts
        FROM crm_properties LEFT JOIN (
            SELECT * FROM ({_RAW_PROPERTIES}) WHERE kind <> 'NULL' AND row_id IN (SELECT row_id FROM ({_LIVE_OBJECTS}))
        ) USING (object_type, property_name)
    ) GROUP BY ALL"""


def _linked_ids(target_type: str, *source_types: str) -> str:
    payload = f"try_cast(associations AS JSON) -> '{target_type}'"
    results = json_list(f"{payload} -> 'results'")
    id_expr = f"if(json_type(item) = 'OBJECT', coalesce(item ->> 'id', ''), {json_id('item')})"
    return f"""CASE WHEN object_type IN {(*source_types, "calls", "emails", "meetings", "tasks", "notes")}
        THEN [{id_expr} FOR item IN coalesce({json_list(payload)}, {results}, []) IF {id_expr} IS NOT NULL] END AS {target_type}"""


CRM_ASSOCIATION_IDS = f"""
    SELECT row_id, object_type, record_id, {_linked_ids("contacts", "companies", "deals", "tickets")},
           {_linked_ids("companies", "contacts", "deals", "tickets")}, {_linked_ids("deals", "tickets")},
           {_linked_ids("tickets", "deals")}
    FROM crm_records"""

_LIVE_LINKS = f"""
    SELECT DISTINCT * FROM (
        SELECT object_type, record_id, target_type, unnest(ids) AS target_id
        FROM (
            SELECT *, unnest(['contacts', 'companies', 'deals', 'tickets']) AS target_type,
                   unnest([contacts, companies, deals, tickets]) AS ids
            FROM ({CRM_ASSOCIATION_IDS}) WHERE row_id IN (SELECT row_id FROM ({_LIVE_OBJECTS}))
        )
    ) WHERE target_id <> ''"""

CRM_DANGLING_ASSOCIATIONS = f"""
    SELECT l.*, if(is_delete, 'deleted', 'unknown') AS reason
    FROM ({_LIVE_LINKS}) l LEFT JOIN ({_LATEST_CHANGES}) w ON w.object_type = target_type AND w.record_id = target_id
    WHERE is_delete IS NOT FALSE"""

CRM_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT object_type, record_id, object_type || ':' || record_id AS node
        FROM ({_LIVE_OBJECTS}) WHERE object_type IN ('contacts', 'companies', 'deals')
    ), listed AS MATERIALIZED (
        SELECT object_type || ':' || record_id AS one, target_type || ':' || target_id AS other FROM ({_LIVE_LINKS})
        WHERE one IN (SELECT node FROM nodes) AND other IN (SELECT node FROM nodes)
    ), reached(node, label) AS (
        SELECT node, node FROM nodes
        UNION
        SELECT other, label FROM reached
        JOIN (SELECT one, other FROM listed UNION SELECT other, one FROM listed) ON one = node AND label < other
    )
    SELECT object_type, record_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM nodes JOIN (SELECT node, min(label) AS group_id FROM reached GROUP BY node) USING (node)"""

CRM_COMPANY_DEAL_RANKING = f"""
    WITH live AS (SELECT *, try_cast(properties AS JSON) AS object FROM ({_LIVE_OBJECTS})),
    deals AS (
        SELECT target_id, (object ->> 'dealstage') = 'won' AS is_won, object ->> 'amount' AS text, {_DECIMAL} AS amount
        FROM ({_LIVE_LINKS}) JOIN live USING (object_type, record_id)
        WHERE object_type = 'deals' AND target_type = 'companies'
    )
    SELECT *, dense_rank() OVER (ORDER BY won_amount DESC) AS amount_rank FROM (
        SELECT record_id AS company_id, object ->> 'name' AS company_name, count(target_id) AS deal_count,
               count(*) FILTER (is_won) AS won_count,
               coalesce(sum(amount) FILTER (is_won), 0)::DECIMAL(30, 2) AS won_amount
        FROM live LEFT JOIN deals ON target_id = record_id WHERE object_type = 'companies' GROUP BY ALL
    )"""

_WRITTEN_COLUMNS = ("email", "firstname", "lastname", "phone", "jobtitle", "company")
_WRITES = f"""
    SELECT write_id, {to_utc("written_at")} AS written_at, email, json_array({", ".join(_WRITTEN_COLUMNS)})::VARCHAR AS content
    FROM contact_writes"""
_CONTACTS = f"""
    SELECT {to_utc("fetched_at")} AS fetched_at, {parse_iso_timestamp("updated_at", OPTIONAL_MILLISECONDS)} AS updated_at,
           try_cast(properties AS JSON) AS object, {json_string("object -> 'email'")} AS email,
           if(json_type(object) = 'OBJECT', to_json(json_extract(object, {list(_WRITTEN_COLUMNS)}))::VARCHAR, NULL) AS content
    FROM crm_records WHERE object_type = 'contacts' AND archived IS NOT TRUE"""

UNMATCHED_CONTACT_WRITES = f"""
    SELECT write_id, written_at, email, if(email IN (SELECT email FROM ({_CONTACTS})), 'differs', 'absent') AS reason
    FROM ({_WRITES}) ANTI JOIN ({_CONTACTS}) USING (content)"""

INCREMENT_AFTER_WRITE = f"""
    WITH contacts AS MATERIALIZED ({_CONTACTS}), writes AS (
        SELECT *, (SELECT max(updated_at) FROM contacts WHERE fetched_at < written_at) AS cursor_at FROM ({_WRITES})
    )
    SELECT write_id, cursor_at, count(fetched_at) > 0 AS is_returned, min(fetched_at) AS first_fetched_at
    FROM writes w LEFT JOIN contacts c
      ON c.content = w.content AND fetched_at >= written_at AND updated_at >= coalesce(cursor_at, '-infinity')
    GROUP BY ALL"""

BY_JOB = {
    "crm_sync_with_deletes": CRM_LIVE_OBJECTS,
    "crm_sync_history": CRM_HISTORY,
    "crm_delete_feed": CRM_DELETE_FEED,
    "conform_numbers": CONFORMED_NUMBERS,
    "conform_booleans": CONFORMED_BOOLEANS,
    "conform_dates": CONFORMED_DATES,
    "conform_timestamps": CONFORMED_TIMESTAMPS,
    "conform_binary": CONFORMED_BINARY,
    "crm_schema_drift": CRM_SCHEMA_DRIFT,
    "crm_discovered_schema_sync": CRM_PROPERTY_PROFILE,
    "crm_association_ids": CRM_ASSOCIATION_IDS,
    "crm_dangling_associations": CRM_DANGLING_ASSOCIATIONS,
    "crm_account_groups": CRM_ACCOUNT_GROUPS,
    "crm_company_deal_ranking": CRM_COMPANY_DEAL_RANKING,
    "reconcile_contact_writes": UNMATCHED_CONTACT_WRITES,
    "increment_after_write": INCREMENT_AFTER_WRITE,
}
