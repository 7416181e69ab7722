"""DuckDB SQL equivalents of the trade queries."""

from marketframe.queries.common_sql import (
    nan_to_null,
    trade_date_and_time,
    parse_utc_timestamp,
)
from marketframe.queries.features_sql import intraday_features_sql

TYPED_TRADES = f"""
SELECT symbol, i AS trade_id, {nan_to_null("p")} AS price, s AS size, x AS exchange, z AS tape, c AS conditions,
    CASE WHEN trade_ts IS NOT NULL THEN epoch_ns(TRY_CAST(t AS TIMESTAMP_NS)) END AS ts_nanos, trade_ts,
    {trade_date_and_time("trade_ts")}, copies, first_received_at
FROM (
    SELECT symbol, t, i, p, s, x, z, c, {parse_utc_timestamp("t")} AS trade_ts, count(*) AS copies,
        min(received_at) AS first_received_at
    FROM trades GROUP BY ALL
)
"""


def trade_bars_sql(minutes: int) -> str:
    """Return SQL that aggregates trades into bars of the given length in minutes."""
    return f"""
SELECT symbol, to_timestamp(ts_nanos // {minutes * 60 * 10**9} * {minutes * 60}) AS bar_ts,
    first(price ORDER BY ts_nanos, trade_id NULLS FIRST, price) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts_nanos, trade_id NULLS FIRST, price) AS close,
    sum(size)::BIGINT AS volume, count(*) AS number_of_trades
FROM ({TYPED_TRADES}) WHERE price IS NOT NULL AND size IS NOT NULL AND trade_ts IS NOT NULL
GROUP BY ALL
"""


TRADES_TO_BARS = trade_bars_sql(5)

TRADES_TO_FEATURES = intraday_features_sql(
    f"SELECT symbol, bar_ts, {trade_date_and_time('bar_ts')}, * EXCLUDE (symbol, bar_ts) FROM ({TRADES_TO_BARS})"
)

TICK_INDICATORS = f"""
WITH RECURSIVE ticks AS MATERIALIZED (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts_nanos, trade_id NULLS FIRST, price) AS step, price
    FROM ({TYPED_TRADES}) WHERE price IS NOT NULL AND trade_ts IS NOT NULL
),
averaged AS (
    SELECT *, price AS ema_12, price AS ema_26 FROM ticks WHERE step = 1
    UNION ALL
    SELECT t.*, a.ema_12 + 2 / 13 * (t.price - a.ema_12), a.ema_26 + 2 / 27 * (t.price - a.ema_26)
    FROM averaged a JOIN ticks t ON t.symbol = a.symbol AND t.step = a.step + 1
)
SELECT symbol, step, price, greatest(price - lag(price) OVER series, 0) AS gain,
    greatest(lag(price) OVER series - price, 0) AS loss,
    CASE WHEN step >= 50 THEN avg(price) OVER (series ROWS 49 PRECEDING) END AS sma_50,
    ema_12, ema_26, ema_12 - ema_26 AS macd
FROM averaged WINDOW series AS (PARTITION BY symbol ORDER BY step)
"""
