"""DuckDB reference SQL for the bar and feature queries."""

from marketframe.queries.common_sql import (
    json_array_elements,
    json_or_null,
    trade_date_and_time,
    bigint_or_null,
    parse_zoned_timestamp,
)
from marketframe.queries.daily_sql import TRADING_CALENDAR
from marketframe.queries.ingest_sql import REQUEST_PLAN
from marketframe.queries.request_log_sql import REQUEST_KINDS

TYPED_BARS = f"""
WITH responses AS (
    SELECT id, symbol, timeframe, response_time, {json_array_elements(json_or_null("http_response"))} AS bars
    FROM http_request_log JOIN ({REQUEST_KINDS}) USING (id)
    WHERE is_bars AND symbol IS NOT NULL AND timeframe IS NOT NULL
),
typed AS (
    SELECT *, TRY_CAST(bar ->> 'o' AS DECIMAL(18, 6)) AS open, TRY_CAST(bar ->> 'h' AS DECIMAL(18, 6)) AS high,
        TRY_CAST(bar ->> 'l' AS DECIMAL(18, 6)) AS low, TRY_CAST(bar ->> 'c' AS DECIMAL(18, 6)) AS close,
        {bigint_or_null("bar ->> 'v'")} AS volume, {bigint_or_null("bar ->> 'n'")} AS number_of_trades,
        {parse_zoned_timestamp("bar ->> 't'")} AS bar_ts
    FROM (SELECT * EXCLUDE (bars), unnest(bars) AS bar, generate_subscripts(bars, 1) AS position FROM responses)
)
SELECT symbol, timeframe, id, open, high, low, close, volume, number_of_trades, bar_ts, {trade_date_and_time("bar_ts")}
FROM typed
WHERE bar_ts IS NOT NULL
    AND list_count(json_extract_string(bar, ['o', 'h', 'l', 'c', 'v', 'n']))
        = list_count([open, high, low, close]) + list_count([volume, number_of_trades])
QUALIFY row_number() OVER (
    PARTITION BY symbol, timeframe, bar_ts ORDER BY response_time DESC NULLS LAST, id DESC, position DESC) = 1
"""

BAR_GAPS = f"""
WITH missing AS (
    SELECT *, session_number - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS run
    FROM ({TRADING_CALENDAR})
    ANTI JOIN (SELECT * FROM ({TYPED_BARS}) WHERE timeframe = '5Min' AND close IS NOT NULL) USING (symbol, trade_date)
    WHERE trade_date BETWEEN '2023-01-01' AND '2025-03-21'
),
fetch_tasks AS MATERIALIZED (
    SELECT row_number() OVER () AS task_id, symbol, 'bars' AS kind, '5Min' AS timeframe, NULL::INT AS page_limit,
        min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS sessions,
        timezone('America/New_York', first_date::TIMESTAMP) AS start_ts,
        timezone('America/New_York', (last_date + 1)::TIMESTAMP) AS end_ts
    FROM missing GROUP BY symbol, run
)
SELECT symbol, first_date, last_date, sessions, start_ts, end_ts, url
FROM fetch_tasks JOIN ({REQUEST_PLAN}) USING (task_id)
"""


def intraday_features_sql(bars_sql: str) -> str:
    """Build a query that adds the 15 intraday features to the bars returned by ``bars_sql``."""
    return f"""
WITH bars AS MATERIALIZED ({bars_sql}),
closes AS (
    SELECT symbol, trade_date, last(close ORDER BY bar_ts)::DOUBLE AS close_at_4pm,
        lead(close_at_4pm) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_day_close_at_4pm
    FROM bars WHERE trade_time <= 15 * 3600 + 55 * 60 GROUP BY symbol, trade_date
),
opens AS (SELECT symbol, trade_date, open::DOUBLE AS open_at_930am FROM bars WHERE trade_time = 570 * 60)
SELECT bars.*,
    (sum(close * volume::DECIMAL(20, 0)) OVER session)::DOUBLE / nullif(sum(volume) OVER session, 0) AS vwap,
    (close - lag(close, 5) OVER session)::DOUBLE AS momentum_5,
    (close - lag(close, 10) OVER session)::DOUBLE AS momentum_10,
    stddev_samp(close) OVER (session ROWS 9 PRECEDING) AS stddev_10,
    volume / nullif(avg(volume) OVER (session ROWS 29 PRECEDING), 0) AS relative_volume_30,
    CASE WHEN trade_time BETWEEN 570 * 60 AND 16 * 3600 THEN trade_time // 60 - 570 END AS minutes_since_open,
    (row_number() OVER session)::INT AS bar_num,
    (max(high) OVER session)::DOUBLE AS high_since_open, (min(low) OVER session)::DOUBLE AS low_since_open,
    (sum(volume) OVER session)::BIGINT AS cumulative_volume,
    (lead(close) OVER session)::DOUBLE AS next_close, (lead(close) OVER session - close)::DOUBLE AS next_bar_return,
    open_at_930am, close_at_4pm, next_day_close_at_4pm
FROM bars LEFT JOIN opens USING (symbol, trade_date) LEFT JOIN closes USING (symbol, trade_date)
WINDOW session AS (PARTITION BY symbol, trade_date ORDER BY bar_ts)
"""


def clean_features_sql(features_sql: str) -> str:
    """Build a query that cleans the features returned by ``features_sql`` for the forecast jobs."""
    return f"""
SELECT * EXCLUDE (next_close, next_bar_return, next_day_close_at_4pm) REPLACE (
    coalesce(momentum_5, 0) AS momentum_5, coalesce(momentum_10, 0) AS momentum_10,
    coalesce(minutes_since_open, -1) AS minutes_since_open,
    coalesce(first_value(stddev_10 IGNORE NULLS) OVER (
        PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS stddev_10)
FROM ({features_sql}) WHERE close IS NOT NULL
"""


INTRADAY_FEATURES = intraday_features_sql(
    f"SELECT * EXCLUDE (timeframe) FROM ({TYPED_BARS}) WHERE timeframe = '5Min'"
)

CLEAN_FEATURES = clean_features_sql(INTRADAY_FEATURES)
