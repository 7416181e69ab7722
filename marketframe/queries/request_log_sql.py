"""DuckDB SQL equivalents of the request log queries."""

from marketframe.queries.common_sql import (
    json_array_elements,
    finite_or_null,
    json_or_null,
    stable_uuid,
    parse_utc_timestamp,
    bigint_or_null,
)

_RESPONSE = json_or_null("http_response")
_RECORD_COUNT = f"CASE WHEN json_type({_RESPONSE}) = 'ARRAY' THEN json_array_length({_RESPONSE})::INT END"

MERGE_LOG_CALLS = """
WITH known AS (
    SELECT *, NULL::BIGINT AS since FROM http_request_log
    UNION ALL
    SELECT request_id, called_at, NULL, url, NULL, call_id FROM log_calls
    WHERE call_type = 'start' AND url IS NOT NULL AND request_id NOT IN (SELECT id FROM http_request_log)
    QUALIFY call_id = min(call_id) OVER (PARTITION BY request_id)
)
SELECT k.id, k.request_time, CASE WHEN c.call_id IS NULL THEN k.response_time ELSE c.called_at END AS response_time,
    k.url, CASE WHEN c.call_id IS NULL THEN k.http_response ELSE c.payload END AS http_response
FROM known k LEFT JOIN log_calls c
    ON c.request_id = k.id AND c.call_type = 'complete' AND coalesce(c.call_id > k.since, true)
QUALIFY row_number() OVER (PARTITION BY k.id ORDER BY c.call_id DESC) = 1
"""

_REQUEST_EXISTS = """(
    request_id IN (SELECT id FROM http_request_log) OR EXISTS (
        SELECT 1 FROM log_calls s
        WHERE s.call_type = 'start' AND s.url IS NOT NULL AND s.request_id = p.request_id AND s.call_id < p.call_id
    )
)"""

REFUSED_LOG_CALLS = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN call_type = 'start' AND url IS NULL THEN 'start without a url'
        WHEN call_type = 'start' AND {_REQUEST_EXISTS} THEN 'start of a known id'
        WHEN call_type = 'complete' AND NOT {_REQUEST_EXISTS} THEN 'completion of an unknown id' END AS reason
    FROM log_calls p
)
WHERE reason IS NOT NULL
"""

APPEND_DATA_POINTS = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT {_REQUEST_EXISTS} THEN 'orphan'
        WHEN data_point_type IS NULL OR payload IS NULL THEN 'incomplete' ELSE 'stored' END AS outcome
    FROM log_calls p WHERE call_type = 'point'
)
SELECT call_id, outcome,
    CASE WHEN outcome = 'stored' THEN {stable_uuid("point", "call_id", "request_id", "epoch_us(called_at)")} END AS id,
    request_id AS id_request, data_point_type, payload AS data_point, called_at AS created_at,
    (SELECT count(*) FROM data_points d WHERE d.id_request = j.request_id)
        + count(*) FILTER (outcome = 'stored') OVER (PARTITION BY request_id) AS points_of_request
FROM judged j
"""

CASCADE_PURGE = """
WITH removed AS (SELECT id FROM http_request_log WHERE request_time < TIMESTAMPTZ '2025-03-01 00:00:00+00')
SELECT 'http_request_log' AS table_name, id, NULL::VARCHAR AS id_request, request_time AS logged_at
FROM http_request_log WHERE id NOT IN (FROM removed)
UNION ALL
SELECT 'data_points', id, id_request, created_at FROM data_points WHERE id_request NOT IN (FROM removed)
"""


def _url_param_sql(name: str) -> str:
    return f"nullif(regexp_extract(url, '[?&]{name}=([^&]*)', 1), '')"


REQUEST_KINDS = rf"""
SELECT id, regexp_extract(url, '(?i)^https://data\.feed\.example/v2/stocks/([^?]+)\?', 1) AS kind,
    kind = 'bars' AS is_bars, {_url_param_sql("symbols")} AS symbol, {_url_param_sql("timeframe")} AS timeframe,
    {_url_param_sql("page_token")} AS page_token, {parse_utc_timestamp(_url_param_sql("start"))} AS start_ts,
    {parse_utc_timestamp(_url_param_sql("end"))} AS end_ts, TRY_CAST({_url_param_sql("limit")} AS INT) AS page_limit
FROM http_request_log WHERE kind <> ''
"""

LOG_ENTRY_LOOKUP = f"""
SELECT *, CASE WHEN http_response IS NULL THEN NULL WHEN NOT json_valid(http_response) THEN 'text'
        WHEN json_type({_RESPONSE}) IN ('ARRAY', 'OBJECT') THEN lower(json_type({_RESPONSE}))
        ELSE 'scalar' END AS body_type,
    {_RECORD_COUNT} AS record_count
FROM http_request_log WHERE id IN (SELECT request_id FROM log_calls)
"""

RECENT_REQUESTS = f"""
SELECT row_number() OVER (ORDER BY request_time DESC, id)::INT AS recency, *, {_RECORD_COUNT} AS record_count
FROM http_request_log QUALIFY recency <= 100
"""

REQUEST_TRADE_POINTS = """
SELECT id, id_request, row_number() OVER (PARTITION BY id_request ORDER BY created_at, id)::INT AS position,
    data_point, created_at
FROM data_points WHERE data_point_type = 'trade'
"""

_NESTED_POINTS = "list(struct_pack(id, data_point_type, data_point, created_at) ORDER BY created_at, id)"

REQUEST_WITH_POINTS = f"""
SELECT l.*, coalesce(len(nested), 0)::INT AS point_count, coalesce(nested, []) AS points
FROM http_request_log l
LEFT JOIN (SELECT id_request, {_NESTED_POINTS} AS nested FROM data_points GROUP BY id_request) ON id_request = l.id
"""

CALLED_REQUESTS_WITH_POINTS = f"SELECT * FROM ({REQUEST_WITH_POINTS}) WHERE id IN (SELECT request_id FROM log_calls)"

REQUEST_POINT_PARTS = f"""
WITH parts AS (
    SELECT id_request, number, {_NESTED_POINTS} AS nested
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY id_request ORDER BY created_at, id) + 999) // 1000 AS number
        FROM data_points
    )
    GROUP BY id_request, number
)
SELECT l.* REPLACE (CASE WHEN coalesce(number, 1) = 1 THEN http_response END AS http_response),
    coalesce(number, 1)::INT AS part, coalesce(len(nested), 0)::INT AS point_count, coalesce(nested, []) AS points
FROM http_request_log l LEFT JOIN parts ON id_request = l.id
"""

DECODE_DATA_POINTS = f"""
SELECT id, data_point_type, coalesce(record ->> 'i', 'unknown') AS record_id, record ->> 'symbol' AS symbol,
    {finite_or_null("coalesce(record ->> 'p', record ->> 'price')")} AS price,
    {bigint_or_null("coalesce(record ->> 's', record ->> 'volume')")} AS size,
    {finite_or_null("record ->> 'bid'")} AS bid, {finite_or_null("record ->> 'ask'")} AS ask,
    coalesce(record ->> 't', record ->> 'timestamp') AS time_text, record ->> 'note' AS note,
    CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN data_point END AS undecoded
FROM (SELECT *, {json_or_null("data_point")} AS record FROM data_points)
"""

LOG_AUDIT = """
WITH events AS (
    SELECT request_id AS id, call_type FROM log_calls WHERE call_type IN ('start', 'complete')
    UNION ALL SELECT id, 'start' FROM http_request_log
    UNION ALL SELECT id, 'complete' FROM http_request_log WHERE response_time IS NOT NULL
)
SELECT id, count(*) FILTER (call_type = 'start') AS starts, count(*) FILTER (call_type = 'complete') AS completions,
    CASE WHEN starts = 0 THEN 'never_started' WHEN starts > 1 THEN 'started_again' WHEN completions = 0 THEN 'open'
        WHEN completions > 1 THEN 'completed_again' ELSE 'ok' END AS verdict
FROM events GROUP BY id
"""

_NUMBERED_DUPLICATES = """
SELECT id, json_array(trade -> 'i', trade -> 'x', trade -> 't')::VARCHAR AS identity,
    row_number() OVER (PARTITION BY id, identity) AS copy
"""

RECONCILE_POINTS = f"""
WITH p AS (
    {_NUMBERED_DUPLICATES}
    FROM (SELECT id_request AS id, data_point_type, {json_or_null("data_point")} AS trade FROM data_points)
    WHERE data_point_type = 'trade' AND id IN (SELECT id FROM http_request_log)
),
r AS (
    {_NUMBERED_DUPLICATES}
    FROM (SELECT id, unnest({json_array_elements(_RESPONSE)}) AS trade FROM http_request_log WHERE id IN (SELECT id FROM p))
)
SELECT id, count(r.copy) AS records, count(p.copy) AS points,
    count(*) FILTER (p.copy IS NULL) AS missing, count(*) FILTER (r.copy IS NULL) AS surplus
FROM r FULL JOIN p USING (id, identity, copy) GROUP BY id
"""
