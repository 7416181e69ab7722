"""DuckDB SQL equivalents of the sequence and window queries."""

from collections.abc import Sequence

from marketframe.operators.daily_windows import DAILY_FEATURES
from marketframe.operators.sequences import CHANGE_FEATURES, CLOSE_FEATURES
from marketframe.queries.daily_sql import CURRENT_DAILY_BARS, indicators_sql
from marketframe.queries.features_sql import (
    CLEAN_FEATURES,
    clean_features_sql,
    intraday_features_sql,
)
from marketframe.queries.sessions_sql import CURRENT_MINUTE_BARS

_IS_MORNING = "trade_time <= 12 * 3600"
_FEATURES_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in CLOSE_FEATURES)


def _sequences_sql(
    source_sql: str, feature_columns: Sequence[str], noon_column: str
) -> str:
    return f"""
WITH steps AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS number,
        [{", ".join(f"{name}::DOUBLE" for name in feature_columns)}] AS step
    FROM ({source_sql})
),
sessions AS (
    SELECT symbol, trade_date AS target_date, number, max(close_at_4pm) AS close_at_4pm,
        last({noon_column} ORDER BY bar_ts) FILTER ({_IS_MORNING}) AS at_noon,
        number = max(number) OVER (PARTITION BY symbol) AS is_last
    FROM steps GROUP BY symbol, trade_date, number
),
histories AS (
    SELECT t.symbol, t.target_date, list_reverse(list(step ORDER BY bar_ts DESC)[:2370]) AS history
    FROM sessions t JOIN steps s ON s.symbol = t.symbol AND s.number BETWEEN t.number - 6 AND t.number
    WHERE t.number > 6 AND (s.number < t.number OR {_IS_MORNING}) GROUP BY ALL
)
SELECT sessions.*, len(history)::INT AS real_steps,
    repeat([repeat([0::DOUBLE], {len(feature_columns)})], 2370 - len(history)) || history AS x
FROM sessions JOIN histories USING (symbol, target_date)
"""


SEQUENCES_CLOSE = f"""
SELECT symbol, target_date, real_steps, x, close_at_4pm AS y
FROM ({_sequences_sql(f"SELECT * FROM ({CLEAN_FEATURES}) WHERE {_FEATURES_NOT_NULL}", CLOSE_FEATURES, "close")})
WHERE NOT is_last AND close_at_4pm IS NOT NULL
"""

SEQUENCES_CHANGE = f"""
SELECT symbol, target_date,
    CASE WHEN at_noon IS NULL THEN 'no_morning' WHEN close_at_4pm IS NULL THEN 'no_target' END AS skip_reason,
    CASE WHEN skip_reason IS NULL THEN at_noon::DOUBLE END AS reference_price,
    CASE WHEN skip_reason IS NULL THEN real_steps END AS real_steps,
    CASE WHEN skip_reason IS NULL THEN x END AS x, close_at_4pm - at_noon::DOUBLE AS y
FROM ({_sequences_sql(CLEAN_FEATURES, CHANGE_FEATURES, "close")})
"""

_LABELLED_FEATURES = f"""
SELECT * FROM ({clean_features_sql(intraday_features_sql(CURRENT_MINUTE_BARS))})
WHERE {_FEATURES_NOT_NULL} AND direction IS NOT NULL AND close_at_4pm IS NOT NULL
"""

SEQUENCES_DIRECTION = f"""
SELECT *, list_transform(classes, lambda name: (name = direction)::DOUBLE) AS y_direction FROM (
    SELECT symbol, target_date, real_steps, x, close_at_4pm AS y_price, at_noon AS direction,
        list_sort(list_distinct(list(at_noon) OVER (PARTITION BY symbol))) AS classes
    FROM ({_sequences_sql(_LABELLED_FEATURES, CLOSE_FEATURES, "direction")}) WHERE NOT is_last AND at_noon IS NOT NULL
)
"""

CHANGE_TRAINING_SET = f"""
WITH samples AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY symbol)::DOUBLE AS n,
        row_number() OVER (PARTITION BY symbol ORDER BY target_date) AS number,
        CASE WHEN number <= floor(n * 0.7) THEN 'train'
            WHEN number <= floor(n * 0.7) + floor(n * 0.15) THEN 'validation' ELSE 'test' END AS split
    FROM ({SEQUENCES_CHANGE}) WHERE skip_reason IS NULL
),
features AS (
    SELECT symbol, feature, avg(value) AS mean,
        CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS deviation
    FROM (
        SELECT symbol, unnest(step) AS value, generate_subscripts(step, 1) AS feature
        FROM (SELECT symbol, unnest(x) AS step FROM samples WHERE split = 'train')
    )
    GROUP BY ALL
),
scalers AS (
    SELECT symbol, list(mean ORDER BY feature) AS means, list(deviation ORDER BY feature) AS deviations
    FROM features GROUP BY symbol
),
targets AS (
    SELECT symbol, avg(y) AS y_mean, CASE WHEN min(y) < max(y) THEN stddev_pop(y) ELSE 1 END AS y_deviation
    FROM samples WHERE split = 'train' GROUP BY symbol
)
SELECT symbol, target_date, split, reference_price, y, (y - y_mean) / y_deviation AS y_scaled,
    list_transform(x, lambda step: list_transform(step, lambda value, k: (value - means[k]) / deviations[k]))
        AS x_scaled
FROM samples JOIN scalers USING (symbol) JOIN targets USING (symbol)
"""

_MIN_MAX_SCALED = ", ".join(
    f"coalesce(({name} - min({name}) OVER own) / nullif(max({name}) OVER own - min({name}) OVER own, 0), 0)"
    for name in DAILY_FEATURES
)


def training_windows_sql(bars_sql: str) -> str:
    """Return SQL that builds scaled windows from the daily bars in ``bars_sql`` and splits them chronologically."""
    recent_sql = f"SELECT * FROM ({bars_sql}) WHERE trade_date BETWEEN DATE '2024-04-13' AND DATE '2025-03-21'"
    return f"""
WITH scaled AS (
    SELECT symbol, bar_ts, close, [{_MIN_MAX_SCALED}] AS step, row_number() OVER (own ORDER BY bar_ts) - 90 AS number,
        (count(*) OVER own - 91)::DOUBLE AS samples
    FROM ({indicators_sql(recent_sql)}) WINDOW own AS (PARTITION BY symbol)
)
SELECT symbol, bar_ts AS target_ts,
    CASE WHEN number > floor(samples * 0.8) THEN 'test'
        WHEN number <= floor(floor(samples * 0.8) * 0.9) THEN 'train' ELSE 'validation' END AS split,
    list(step) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS x,
    step[1] AS y, close AS actual_close
FROM scaled QUALIFY number BETWEEN 1 AND samples
"""


DAILY_TRAINING_SET = training_windows_sql(CURRENT_DAILY_BARS)
