"""DuckDB SQL that reproduces the final output of the streaming queries."""

from marketframe.queries.common_sql import finite_or_null, bigint_or_null
from marketframe.queries.daily_sql import CURRENT_DAILY_BARS
from marketframe.queries.evaluation_sql import FORECAST_BASIS_POINTS
from marketframe.queries.ingest_sql import PAGE_ELEMENTS
from marketframe.queries.sessions_sql import CURRENT_MINUTE_BARS
from marketframe.queries.trades_sql import trade_bars_sql

TRADE_RECORDS = f"""
SELECT DISTINCT symbol, {bigint_or_null("record ->> 'i'")} AS trade_id, record ->> 't' AS time_text,
    {finite_or_null("record ->> 'p'")} AS price, {bigint_or_null("record ->> 's'")} AS size,
    record ->> 'x' AS exchange, record ->> 'z' AS tape,
    CASE WHEN json_type(record, '$.c') = 'ARRAY' THEN record ->> '$.c[*]' END AS conditions
FROM ({PAGE_ELEMENTS}) WHERE kind = 'trades' AND json_type(record) = 'OBJECT'
"""

MINUTE_TRADE_BARS = trade_bars_sql(1)

REQUEST_STATUS = """
WITH starts AS (
    SELECT * FROM log_calls WHERE call_type = 'start' AND url IS NOT NULL
    QUALIFY call_id = min(call_id) OVER (PARTITION BY request_id)
),
completions AS (
    SELECT * FROM log_calls WHERE call_type = 'complete' QUALIFY call_id = max(call_id) OVER (PARTITION BY request_id)
)
SELECT r.request_id,
    CASE WHEN s.call_id IS NULL THEN 'no_start' WHEN c.call_id IS NULL THEN 'open' ELSE 'completed' END AS state,
    s.url, s.called_at AS request_time, c.called_at AS response_time,
    epoch_us(c.called_at) - epoch_us(s.called_at) AS latency_micros
FROM (SELECT DISTINCT request_id FROM log_calls WHERE call_type IN ('start', 'complete')) r
LEFT JOIN starts s ON s.request_id = r.request_id
LEFT JOIN completions c ON c.request_id = s.request_id AND c.call_id > s.call_id
"""

SESSION_TOTALS = f"""
SELECT symbol, trade_date, count(*) AS bars, max(bar_ts) AS last_bar_ts,
    last(close ORDER BY bar_ts) FILTER (close IS NOT NULL) AS last_close,
    max(high) AS high_since_open, min(low) AS low_since_open, sum(volume)::BIGINT AS cumulative_volume,
    sum(close::DOUBLE * volume) / nullif(sum(volume), 0) AS vwap
FROM ({CURRENT_MINUTE_BARS}) GROUP BY ALL
"""

DAILY_BAR_VERSIONS = f"""
SELECT symbol, bar_ts, bar_id, open, high, low, close, volume, versions, first_fetched_at
FROM ({CURRENT_DAILY_BARS})
JOIN (SELECT symbol, bar_ts, count(*) AS versions, min(fetched_at) AS first_fetched_at FROM daily_bars GROUP BY ALL)
    USING (symbol, bar_ts)
"""

ERRORS_BY_CALENDAR_MONTH = f"""
SELECT symbol, date_trunc('month', target_date)::DATE AS month_start, count(*) AS scored, avg(error_bps) AS mean_error,
    avg(abs(error_bps)) AS mean_abs_error, count(*) FILTER (abs(error_bps) > 50) AS large_misses
FROM ({FORECAST_BASIS_POINTS}) GROUP BY ALL
"""
