"""DuckDB reference SQL for the daily bar queries."""

from marketframe.queries.common_sql import (
    finite_or_null,
    json_or_null,
    nan_to_null,
    to_exchange_time,
    bigint_or_null,
    parse_zoned_timestamp,
)

_BARS_WITH_TRADE_DATE = f"""
SELECT * REPLACE ({nan_to_null("open")} AS open, {nan_to_null("high")} AS high, {nan_to_null("low")} AS low,
    {nan_to_null("close")} AS close), {to_exchange_time("bar_ts")}::DATE AS trade_date
FROM daily_bars
"""

CURRENT_DAILY_BARS = f"SELECT * FROM ({_BARS_WITH_TRADE_DATE}) QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, bar_ts)"

DAILY_HISTORY = f"""
SELECT symbol, bar_ts, open, high, low, close, volume FROM ({CURRENT_DAILY_BARS})
WHERE trade_date BETWEEN DATE '2015-01-01' AND DATE '2023-12-31'
"""

DESCRIBE_DAILY_BARS = f"""
SELECT symbol, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS maximum
FROM (
    SELECT symbol, unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
        unnest([open, high, low, close, volume]) AS value
    FROM ({CURRENT_DAILY_BARS})
)
GROUP BY ALL
"""

HEAD_TAIL_BARS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts)::INT AS bar_number,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) AS from_end
    FROM ({CURRENT_DAILY_BARS})
)
SELECT symbol, 'head' AS side, bar_number, bar_ts, open, high, low, close, volume FROM numbered WHERE bar_number <= 5
UNION ALL SELECT symbol, 'tail', bar_number, bar_ts, open, high, low, close, volume FROM numbered WHERE from_end <= 10
"""

TRADING_CALENDAR = f"""
SELECT *, (row_number() OVER series)::INT AS session_number, lag(trade_date) OVER series AS previous_date,
    trade_date = max(trade_date) OVER (PARTITION BY symbol) AS is_last
FROM (SELECT DISTINCT symbol, trade_date FROM ({_BARS_WITH_TRADE_DATE})) WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
"""


def _steps_sql(bars_sql: str, order: str) -> str:
    return f"""
SELECT *, row_number() OVER series AS step, greatest(close - lag(close) OVER series, 0) AS gain,
    greatest(lag(close) OVER series - close, 0) AS loss
FROM ({bars_sql}) WHERE close IS NOT NULL WINDOW series AS (PARTITION BY symbol ORDER BY {order})
"""


def _moving_averages_sql(bars_sql: str, order: str) -> str:
    return f"""
WITH RECURSIVE steps AS MATERIALIZED ({_steps_sql(bars_sql, order)}),
averaged AS (
    SELECT symbol, step, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26 FROM steps WHERE step = 1
    UNION ALL
    SELECT s.symbol, s.step, a.ema_12 + 2 / 13 * (s.close - a.ema_12), a.ema_26 + 2 / 27 * (s.close - a.ema_26)
    FROM averaged a JOIN steps s ON s.symbol = a.symbol AND s.step = a.step + 1
)
SELECT *, ema_12 - ema_26 AS macd FROM steps JOIN averaged USING (symbol, step)
"""


def indicators_sql(bars_sql: str, order: str = "bar_ts") -> str:
    """Build a query that adds the seven model indicators to the bars returned by ``bars_sql``."""
    return f"""
SELECT * FROM (
    SELECT symbol, {order}, open, high, low, close, volume,
        avg(close) OVER last_5 AS sma_5, avg(close) OVER (series ROWS 9 PRECEDING) AS sma_10,
        100 * (avg(gain) OVER last_14 / nullif(avg(gain) OVER last_14 + avg(loss) OVER last_14, 0)) AS rsi, macd,
        CASE WHEN step >= 20 THEN avg(close) OVER last_20 + 2 * stddev_samp(close) OVER last_20 END AS bollinger_high,
        avg(close) OVER last_20 - 2 * stddev_samp(close) OVER last_20 AS bollinger_low,
        CASE WHEN count(volume) OVER last_5 = 5 THEN avg(volume) OVER last_5 END AS volume_sma_5
    FROM ({_moving_averages_sql(bars_sql, order)})
    WINDOW series AS (PARTITION BY symbol ORDER BY step), last_5 AS (series ROWS 4 PRECEDING),
        last_14 AS (series ROWS 13 PRECEDING), last_20 AS (series ROWS 19 PRECEDING)
)
WHERE COLUMNS(*) IS NOT NULL AND volume > 0
"""


DAILY_INDICATORS = indicators_sql(CURRENT_DAILY_BARS)

_WEEKLY_BARS = f"""
SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start,
    first(open ORDER BY bar_ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY bar_ts) AS close, sum(volume)::BIGINT AS volume
FROM ({CURRENT_DAILY_BARS}) WHERE close IS NOT NULL GROUP BY ALL
"""

WEEKLY_INDICATORS = indicators_sql(_WEEKLY_BARS, "week_start")

DAILY_MACD = f"SELECT symbol, bar_ts, close, ema_12, ema_26, macd FROM ({_moving_averages_sql(CURRENT_DAILY_BARS, 'bar_ts')})"


def _exponential_average_sql(
    column: str, period: int, alpha: str, first_step: int
) -> str:
    inputs = f"(list({column}) OVER series)"
    seed_step = first_step + period - 1
    return f"""CASE WHEN step >= {seed_step} THEN list_reduce(
        [list_avg({inputs}[{first_step}:{seed_step}])] || {inputs}[{seed_step + 1}:],
        lambda previous, input: (1 - {alpha}) * previous + {alpha} * input) END"""


DAILY_TREND_INDICATORS = f"""
WITH lines AS (
    SELECT symbol, bar_ts, close, step,
        CASE WHEN step >= 50 THEN avg(close) OVER (series ROWS 49 PRECEDING) END AS sma_50,
        {_exponential_average_sql("gain", 14, "1 / 14", 2)} AS gains, {_exponential_average_sql("loss", 14, "1 / 14", 2)} AS losses,
        {_exponential_average_sql("close", 12, "2 / 13", 1)} - {_exponential_average_sql("close", 26, "2 / 27", 1)} AS macd
    FROM ({_steps_sql(CURRENT_DAILY_BARS, "bar_ts")}) WINDOW series AS (PARTITION BY symbol ORDER BY step)
)
SELECT *, macd - macd_signal AS macd_histogram FROM (
    SELECT symbol, bar_ts, close, sma_50, 100 * gains / nullif(gains + losses, 0) AS rsi_14, macd,
        {_exponential_average_sql("macd", 9, "2 / 10", 26)} AS macd_signal
    FROM lines WINDOW series AS (PARTITION BY symbol ORDER BY step)
)
"""

SECOND_VENDOR_BARS = f"""
SELECT symbol, {to_exchange_time("bar_ts")}::DATE AS trade_date, bar_ts,
    {finite_or_null("bar ->> 'Open'")} AS open, {finite_or_null("bar ->> 'High'")} AS high, {finite_or_null("bar ->> 'Low'")} AS low,
    {finite_or_null("bar ->> 'Close'")} AS close, {bigint_or_null("bar ->> 'Volume'")} AS volume, row_id
FROM (
    SELECT *, {json_or_null("bar_json")} AS bar, {parse_zoned_timestamp("bar ->> 'TimeStamp'")} AS bar_ts
    FROM second_vendor_bars
)
WHERE bar_ts IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, trade_date)
"""

MERGED_VENDOR_BARS = f"""
WITH offered AS (
    SELECT symbol, trade_date, 'first' AS source, open, high, low, close, volume FROM ({_BARS_WITH_TRADE_DATE})
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
    UNION ALL SELECT symbol, trade_date, 'second', open, high, low, close, volume FROM ({SECOND_VENDOR_BARS})
)
SELECT *, 10000 * (lead(close) OVER vendors - close) / nullif(close, 0) AS close_gap_bps
FROM offered WHERE close IS NOT NULL
WINDOW vendors AS (PARTITION BY symbol, trade_date ORDER BY source)
QUALIFY row_number() OVER vendors = 1
"""
