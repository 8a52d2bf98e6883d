"""Independent DuckDB reference queries for the tests, covering the results expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_windows_sql(table: str) -> str:
    """Build a query for each word's position (``place``) in its text and the window of up to ten words it starts."""
    return f"""
        SELECT number, place, list(word) OVER (PARTITION BY number ORDER BY place
                                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {table})"""


BENCHMARK_CONTAMINATION = f"""
    WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents),
    items AS MATERIALIZED (SELECT row_number() OVER () AS number, item_id, {_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, array_to_string(ahead, ' ') AS phrase, len(ahead) AS size
        FROM ({_word_windows_sql("items")}) JOIN items USING (number)
        WHERE size = 10 OR place = 1),
    passages AS (
        SELECT number, place, array_to_string(ahead[1:size], ' ') AS phrase
        FROM ({_word_windows_sql("texts")}) JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)),
    hits AS (
        SELECT number, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM (SELECT number, item_id, unnest(range(place, place + size)) AS hit
              FROM passages JOIN windows USING (phrase))
        GROUP BY number)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (number)"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
    lines AS (
        SELECT *, regexp_replace(line, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS bare
        FROM (SELECT number, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts)),
    widespread AS (SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10),
    kept AS (
        SELECT number, string_agg(line, chr(10) ORDER BY place) AS rest, count(*) AS n_kept
        FROM lines ANTI JOIN widespread USING (bare)
        GROUP BY number)
    SELECT doc_id, source, CASE WHEN parts IS NOT NULL THEN coalesce(rest, '') END AS text,
           coalesce(len(parts), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed
    FROM texts LEFT JOIN kept USING (number)"""

# Five hexadecimal digits (20 bits) map to four base32 digits.
_BASE32_DIGIT = "(('0x' || substr(digest, digit // 4 * 5 + 1, 5))::BIGINT >> (15 - digit % 4 * 5)) & 31"

ARCHIVED_PAGES = f"""
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([substr('{ascii_uppercase}234567', 1 + ({_BASE32_DIGIT}), 1) FOR digit IN range(32)], '')
               AS payload_digest,
           if(row_number() OVER same_payload = 1, 'response', 'revisit') AS record_type,
           if(row_number() OVER same_payload = 1, NULL, first_value(page_id) OVER same_payload) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest FROM pages)
    WINDOW same_payload AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)"""
