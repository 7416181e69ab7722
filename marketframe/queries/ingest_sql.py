"""DuckDB reference SQL for the ingest queries."""

from marketframe.queries.common_sql import (
    json_array_elements,
    finite_or_null,
    json_or_null,
    stable_uuid,
    bigint_or_null,
    parse_zoned_timestamp,
)

REQUEST_PLAN = """
WITH checked AS (
    SELECT *, CASE
        WHEN kind NOT IN ('trades', 'quotes', 'bars') THEN 'kind'
        WHEN kind = 'bars' AND coalesce(timeframe, '') = '' THEN 'timeframe'
        WHEN start_ts > end_ts THEN 'range' END AS problem
    FROM fetch_tasks
)
SELECT task_id,
    CASE WHEN problem IS NULL THEN 'https://data.feed.example/v2/stocks/' || kind || '?symbols=' || symbol
        || '&start=' || strftime(timezone('UTC', start_ts), '%Y-%m-%dT%H:%M:%SZ')
        || '&end=' || strftime(timezone('UTC', end_ts), '%Y-%m-%dT%H:%M:%SZ')
        || '&limit=' || coalesce(page_limit, 10000) || '&feed=sip&sort=asc'
        || CASE WHEN kind = 'bars' THEN '&timeframe=' || timeframe ELSE '' END END AS url,
    problem
FROM checked
"""

VALID_PAGES = f"""
SELECT * FROM (SELECT *, {json_or_null("body")} AS page FROM vendor_pages WHERE http_status = 200)
WHERE json_type(page) = 'OBJECT'
"""

_TASK_ARRAY = json_array_elements(
    """json_extract(page, '$."' || kind || '"."' || symbol || '"')"""
)
_RECORD_TIME = (
    "CASE WHEN kind = 'quotes' THEN record ->> 'timestamp' ELSE record ->> 't' END"
)

_PAGINATION_CTES = f"""
counting AS (
    SELECT task_id, page_id, page_token, page ->> 'next_page_token' AS next_token FROM ({VALID_PAGES})
    QUALIFY page_id = max(page_id) OVER (PARTITION BY task_id, page_token)
),
chain AS (
    SELECT task_id, page_id, next_token, 1 AS page_number, []::VARCHAR[] AS visited
    FROM counting WHERE page_token IS NULL
    UNION ALL
    SELECT p.task_id, p.page_id, p.next_token, c.page_number + 1, list_append(c.visited, p.page_token)
    FROM chain c JOIN counting p ON p.task_id = c.task_id AND p.page_token = c.next_token
    WHERE NOT list_contains(c.visited, p.page_token)
)
"""

PAGED_SCAN = f"""
WITH RECURSIVE {_PAGINATION_CTES},
arrays AS (
    SELECT task_id, symbol, kind, page_number, page_id, {_TASK_ARRAY} AS records
    FROM chain JOIN fetch_tasks USING (task_id) JOIN ({VALID_PAGES}) USING (task_id, page_id)
)
SELECT task_id, symbol, kind, page_number, page_id, position::INT AS position, {_RECORD_TIME} AS record_time,
    record::VARCHAR AS record
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS position FROM arrays)
"""

RESUME_STOPPED_FETCHES = f"""
WITH RECURSIVE {_PAGINATION_CTES},
ends AS (SELECT * FROM chain QUALIFY page_number = max(page_number) OVER (PARTITION BY task_id))
SELECT task_id,
    CASE WHEN page_number IS NULL THEN 'not_started' WHEN next_token IS NULL THEN 'complete'
        WHEN list_contains(visited, next_token) THEN 'loop' ELSE 'stopped' END AS state,
    CASE WHEN state = 'stopped' THEN next_token END AS resume_token,
    coalesce(page_number, 0)::BIGINT AS pages_read,
    (SELECT count(*) FROM counting c WHERE c.task_id = t.task_id) - pages_read AS stray_pages,
    (SELECT count(*) FROM vendor_pages p WHERE p.task_id = t.task_id)
        - (SELECT count(*) FROM ({VALID_PAGES}) g WHERE g.task_id = t.task_id) AS failed_attempts
FROM fetch_tasks t LEFT JOIN ends USING (task_id)
"""

EXPORT_TRADES_QUOTES_JSON = f"""
SELECT task_id, symbol, kind, state = 'complete' AS complete, count(position) AS record_count,
    first(record_time ORDER BY page_number, position) AS first_time,
    last(record_time ORDER BY page_number, position) AS last_time
FROM fetch_tasks JOIN ({RESUME_STOPPED_FETCHES}) USING (task_id)
LEFT JOIN ({PAGED_SCAN}) USING (task_id, symbol, kind)
WHERE kind IN ('trades', 'quotes')
GROUP BY task_id, symbol, kind, state
"""

_RESPONSES = f"""
SELECT *, CASE WHEN http_status = 200 AND json_type(page, '$."' || kind || '"') = 'OBJECT'
    THEN {_TASK_ARRAY} END AS records
FROM (SELECT *, {json_or_null("body")} AS page FROM vendor_pages) JOIN fetch_tasks USING (task_id)
"""

LOGGED_PAGES = f"""
SELECT page_id, {stable_uuid("request", "task_id", "page_id", "epoch_us(requested_at)")} AS id,
    requested_at AS request_time, CASE WHEN records IS NOT NULL THEN received_at END AS response_time, url,
    to_json(records)::VARCHAR AS http_response, len(records)::INT AS record_count
FROM ({_RESPONSES})
"""

RECORD_POINTS = f"""
WITH responses AS (SELECT id AS id_request, *, {json_array_elements("http_response")} AS records FROM ({LOGGED_PAGES}))
SELECT {stable_uuid("record", "id_request", "position - 1")} AS id, id_request,
    rtrim(split_part(split_part(url, '?', 1), '/', -1), 's') AS data_point_type, record::VARCHAR AS data_point,
    coalesce(response_time, request_time) + to_microseconds(position - 1) AS created_at
FROM (SELECT * EXCLUDE (id), unnest(records) AS record, generate_subscripts(records, 1) AS position FROM responses)
"""

RECORD_HOOKS = f"""
WITH answers AS ({_RESPONSES}),
each_record AS (
    SELECT page_id, kind, unnest(records) AS record, generate_subscripts(records, 1)::INT AS position FROM answers
)
SELECT page_id, 1 AS call_number, 'before_page' AS hook, url AS result FROM answers
UNION ALL SELECT page_id, 2 * position, 'before_record', coalesce(record ->> 'i', 'unknown') FROM each_record
UNION ALL SELECT page_id, 2 * position + 1, 'after_record', {_RECORD_TIME} FROM each_record
UNION ALL SELECT page_id, (2 * len(records) + 2)::INT, 'after_page', len(records)::VARCHAR
FROM answers WHERE records IS NOT NULL
"""

PAGE_ELEMENTS = f"""
WITH kinds AS (SELECT page_id, page, unnest(['trades', 'quotes', 'bars']) AS kind FROM ({VALID_PAGES})),
symbols AS (SELECT *, unnest(json_keys(page, '$.' || kind)) AS symbol FROM kinds),
arrays AS (SELECT page_id, kind, symbol, {_TASK_ARRAY} AS records FROM symbols)
SELECT page_id, kind, symbol, generate_subscripts(records, 1)::INT AS position, unnest(records) AS record FROM arrays
"""

PAGE_RECORDS = f"""
SELECT page_id, kind, symbol, position, {parse_zoned_timestamp(f"({_RECORD_TIME})")} AS record_ts,
    {finite_or_null("CASE kind WHEN 'trades' THEN record ->> 'p' WHEN 'bars' THEN record ->> 'c' END")} AS price,
    {bigint_or_null("CASE kind WHEN 'trades' THEN record ->> 's' WHEN 'bars' THEN record ->> 'v' END")} AS size,
    CASE WHEN kind = 'trades' AND json_type(record, '$.c') = 'ARRAY' THEN record ->> '$.c[*]' END AS conditions,
    {finite_or_null("CASE kind WHEN 'quotes' THEN record ->> 'bid' END")} AS bid,
    {finite_or_null("CASE kind WHEN 'quotes' THEN record ->> 'ask' END")} AS ask
FROM ({PAGE_ELEMENTS})
"""
