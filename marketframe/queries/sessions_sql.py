"""DuckDB SQL equivalents of the minute bar queries."""

from marketframe.queries.common_sql import trade_date_and_time, to_exchange_time
from marketframe.queries.daily_sql import indicators_sql

CURRENT_MINUTE_BARS = f"""
SELECT *, {trade_date_and_time("bar_ts")} FROM minute_bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, bar_ts)
"""

BARS_OF_FETCHED_SESSIONS = f"""
SELECT symbol, trade_date, bar_ts, bar_id, open, high, low, close, volume, number_of_trades, direction
FROM ({CURRENT_MINUTE_BARS}) b
WHERE EXISTS (
    SELECT 1 FROM fetch_tasks t
    WHERE t.symbol = b.symbol AND start_ts <= end_ts
        AND trade_date BETWEEN {to_exchange_time("start_ts")}::DATE AND {to_exchange_time("end_ts")}::DATE
)
"""

_BARS_WITH_CLOSE = f"SELECT * FROM ({CURRENT_MINUTE_BARS}) WHERE close IS NOT NULL"


def _close_as_of_sql(hour: int, minute: int) -> str:
    return f"last(close ORDER BY bar_ts) FILTER (trade_time <= {hour * 3600 + minute * 60})"


def _rollup_sql(timeframe: str, period_start_sql: str) -> str:
    return f"""
SELECT symbol, '{timeframe}' AS timeframe, {period_start_sql} AS period_start,
    first(open ORDER BY bar_ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY bar_ts) AS close, sum(volume)::BIGINT AS volume,
    sum(number_of_trades)::BIGINT AS number_of_trades, count(*) AS bars
FROM ({_BARS_WITH_CLOSE}) GROUP BY symbol, period_start
"""


ROLLUP_MINUTE_BARS = " UNION ALL ".join(
    [
        _rollup_sql("5Min", "to_timestamp(floor(epoch(bar_ts) / 300) * 300)"),
        _rollup_sql("1Day", to_exchange_time("trade_date::TIMESTAMP")),
        _rollup_sql(
            "1Week", to_exchange_time("date_trunc('week', trade_date)::TIMESTAMP")
        ),
    ]
)

MINUTE_INDICATORS = indicators_sql(CURRENT_MINUTE_BARS)

SESSION_PRICES = f"""
SELECT *, CASE WHEN close_at_4pm IS NOT NULL
    THEN lead(close_at_4pm IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) END AS next_day_close_at_4pm
FROM (
    SELECT symbol, trade_date, first(open ORDER BY bar_ts) FILTER (trade_time = 570 * 60) AS open_at_930am,
        first(open ORDER BY bar_ts) FILTER (trade_time >= 570 * 60) AS first_open,
        {_close_as_of_sql(15, 55)} AS close_at_4pm, last(close ORDER BY bar_ts) AS last_close
    FROM ({_BARS_WITH_CLOSE}) GROUP BY ALL
)
"""

FIRST_BAR_PER_SESSION = f"""
SELECT symbol, trade_date, bar_id, bar_ts, open, high, low, close, volume FROM ({CURRENT_MINUTE_BARS})
QUALIFY bar_ts = min(bar_ts) OVER (PARTITION BY symbol, trade_date)
"""

REFERENCE_PRICES = f"""
SELECT symbol, bar_ts, trade_date, close, reference_price, close_at_4pm,
    (close_at_4pm - reference_price)::DECIMAL(18, 6) AS change_to_close
FROM ({_BARS_WITH_CLOSE}) JOIN (
    SELECT symbol, trade_date, coalesce({_close_as_of_sql(11, 0)}, first(close ORDER BY bar_ts)) AS reference_price,
        {_close_as_of_sql(15, 55)} AS close_at_4pm
    FROM ({_BARS_WITH_CLOSE}) GROUP BY ALL
) USING (symbol, trade_date)
"""

LOOKBACK_BARS = f"""
WITH bars AS (SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS number FROM ({_BARS_WITH_CLOSE})),
targets AS (SELECT DISTINCT symbol, trade_date AS target_date, number FROM bars WHERE number > 7)
SELECT t.symbol, target_date, row_number() OVER (PARTITION BY t.symbol, target_date ORDER BY bar_ts)::INT AS step,
    (t.number - b.number)::INT AS sessions_back, bar_ts, close, volume
FROM targets t JOIN bars b ON b.symbol = t.symbol AND b.number BETWEEN t.number - 7 AND t.number
WHERE b.number < t.number OR trade_time <= 12 * 3600
"""

SESSION_FILL = f"""
SELECT symbol, bar_ts, trade_date,
    coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY bar_ts),
        last_value(close IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY bar_ts DESC)) AS filled_close,
    close IS NULL AND filled_close IS NOT NULL AS was_filled
FROM ({CURRENT_MINUTE_BARS})
"""

COVERAGE_PROFILE = " UNION ALL ".join(
    f"""
SELECT symbol, '{name}' AS column_name, count(*) - count({name}) AS null_count,
    (SELECT count(*) FROM minute_bars m WHERE m.symbol = b.symbol) AS raw_rows, count(*) AS bars,
    count(DISTINCT trade_date) AS sessions, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM ({CURRENT_MINUTE_BARS}) b GROUP BY symbol
"""
    for name in (
        "open",
        "high",
        "low",
        "close",
        "volume",
        "number_of_trades",
        "direction",
    )
)

SESSION_COMPLETENESS = f"""
WITH bars AS (SELECT *, trade_time // 60 - 570 AS slot FROM ({CURRENT_MINUTE_BARS})),
sessions AS (
    SELECT symbol, trade_date, bool_or(slot = 0 AND close IS NOT NULL) AS has_open,
        (count(close) FILTER (slot NOT BETWEEN 0 AND 389))::INT AS extended_bars
    FROM bars GROUP BY ALL
),
missing AS (
    SELECT symbol, trade_date, unnest(range(390)) AS slot FROM sessions
    EXCEPT SELECT symbol, trade_date, slot FROM bars WHERE close IS NOT NULL
),
gaps AS (
    SELECT symbol, trade_date, count(*) AS minutes, min(slot) AS begins
    FROM (SELECT *, slot - row_number() OVER (PARTITION BY symbol, trade_date ORDER BY slot) AS run FROM missing)
    GROUP BY symbol, trade_date, run
)
SELECT symbol, trade_date, coalesce(sum(minutes), 0)::INT AS missing_minutes,
    coalesce(max(minutes), 0)::INT AS longest_gap, first(begins ORDER BY minutes DESC, begins)::INT AS gap_start,
    has_open, extended_bars
FROM sessions LEFT JOIN gaps USING (symbol, trade_date) GROUP BY ALL
"""

PERSISTENCE_BACKTEST = f"""
WITH moves AS (
    SELECT symbol, trade_date, ({_close_as_of_sql(15, 55)} - {_close_as_of_sql(12, 0)})::DOUBLE AS actual
    FROM ({_BARS_WITH_CLOSE}) GROUP BY ALL HAVING min(trade_time) <= 12 * 3600
)
SELECT symbol, count(*) AS days, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ** 2)) AS rmse,
    sqrt(avg(actual ** 2)) AS no_change_rmse, 100 * avg(((actual > 0) = (predicted > 0))::INT) AS hit_rate
FROM (SELECT *, lag(actual) OVER (PARTITION BY symbol ORDER BY trade_date) AS predicted FROM moves)
WHERE predicted IS NOT NULL GROUP BY symbol
"""
