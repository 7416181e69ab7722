"""Intraday feature engineering and cleaning for the forecast jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    min_by,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from marketframe.functions.clock import minutes_since_open
from marketframe.market import NEW_YORK, SESSION_KEYS, MarketHours
from marketframe.operators.bars import filter_bars_with_close
from marketframe.operators.sessions import (
    cross_session_window,
    session_order_window,
    opening_price,
    is_at_or_before,
    value_as_of,
    full_session_window,
)

# These columns leak future information and must not be used as model inputs.
LOOKAHEAD_COLUMNS = ("next_close", "next_bar_return", "next_day_close_at_4pm")

# Defaults for missing values: zero momentum, and -1 for a bar outside regular hours.
FILL_VALUES = {"momentum_5": 0.0, "momentum_10": 0.0, "minutes_since_open": -1}


def with_session_features(
    bars: DataFrame, hours: MarketHours = NEW_YORK, exact_open: bool = True
) -> DataFrame:
    """Add the features that depend only on a bar's own session. All share one shuffle and one sort.

    Lookbacks count bars, not minutes, and cumulative values start at the date's first bar, including pre-market.
    If ``exact_open`` is false, a session without a bar at the opening time falls back to the next bar's open.
    """
    session = session_order_window()
    running_window = session.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close, volume = col("close"), col("volume")
    price = close.cast("double")
    cumulative_volume = F.sum(volume).over(running_window)
    next_close = lead(close).over(session)
    return bars.withColumns(
        {
            "vwap": try_divide(
                F.sum(price * volume).over(running_window), cumulative_volume
            ),
            "momentum_5": (close - lag(close, 5).over(session)).cast("double"),
            "momentum_10": (close - lag(close, 10).over(session)).cast("double"),
            "stddev_10": stddev_samp(price).over(
                session.rowsBetween(-9, Window.currentRow)
            ),
            "relative_volume_30": try_divide(
                volume, avg(volume).over(session.rowsBetween(-29, Window.currentRow))
            ),
            "minutes_since_open": minutes_since_open(col("trade_time"), hours),
            "bar_num": row_number().over(session),
            "high_since_open": F.max("high").over(running_window).cast("double"),
            "low_since_open": F.min("low").over(running_window).cast("double"),
            "cumulative_volume": cumulative_volume,
            "next_close": next_close.cast("double"),
            "next_bar_return": (next_close - close).cast("double"),
            "open_at_930am": opening_price(hours, exact_open)
            .over(full_session_window())
            .cast("double"),
            "close_at_4pm": value_as_of("close", hours.last_bar)
            .over(full_session_window())
            .cast("double"),
        }
    )


def get_session_closes(bars: DataFrame, hours: MarketHours = NEW_YORK) -> DataFrame:
    """Return the closing price, which may be null, of each session that has a bar before market close."""
    return (
        bars.groupBy(*SESSION_KEYS)
        .agg(
            value_as_of("close", hours.last_bar).cast("double").alias("close_at_4pm"),
            bool_or(is_at_or_before(hours.last_bar)).alias("has_closing_bar"),
        )
        .filter("has_closing_bar")
        .drop("has_closing_bar")
    )


def get_next_session_closes(closes: DataFrame) -> DataFrame:
    """Return the symbol's next session close for each row of :func:`get_session_closes`."""
    return closes.select(
        *SESSION_KEYS,
        lead("close_at_4pm")
        .over(cross_session_window())
        .alias("next_day_close_at_4pm"),
    )


def with_intraday_features(
    bars: DataFrame, hours: MarketHours = NEW_YORK, exact_open: bool = True
) -> DataFrame:
    """Add all 15 feature columns: those of :func:`with_session_features` and the next session's close."""
    features = with_session_features(bars, hours, exact_open)
    next_closes = get_next_session_closes(get_session_closes(bars, hours))
    return features.join(next_closes, SESSION_KEYS, "left").select(
        *features.columns, "next_day_close_at_4pm"
    )


def _next_non_null_in_session(column: str) -> Column:
    """Return the session's next non-null value. Unlike an unbounded following frame, this runs in linear time."""
    return expr(
        f"lead(`{column}`) IGNORE NULLS OVER (PARTITION BY {', '.join(SESSION_KEYS)} ORDER BY bar_ts)"
    )


def fill_within_sessions(bars: DataFrame, column: str) -> DataFrame:
    """Forward-fill a column within each session, and backfill any leading nulls."""
    running_window = session_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_value = last(column, ignorenulls=True).over(running_window)
    first_value = first(column, ignorenulls=True)
    return bars.withColumn(
        column, coalesce(last_value, first_value.over(full_session_window()))
    )


def backfill(bars: DataFrame, column: str, default: float) -> DataFrame:
    """Fill a column's nulls with the symbol's next non-null value across sessions, falling back to ``default``."""
    first_value = min_by(column, when(col(column).isNotNull(), col("bar_ts")))
    descending_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    later_sessions = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    fallbacks = (
        bars.groupBy(*SESSION_KEYS)
        .agg(first_value.alias("_first"))
        .select(
            *SESSION_KEYS,
            last("_first", ignorenulls=True).over(later_sessions).alias("_later"),
        )
    )
    candidates = bars.withColumn("_next", _next_non_null_in_session(column)).join(
        fallbacks, SESSION_KEYS, "left"
    )
    return candidates.withColumn(
        column, coalesce(column, "_next", "_later", lit(default))
    ).select(bars.columns)


def clean_features(features: DataFrame) -> DataFrame:
    """Drop look-ahead columns and bars without a close, and fill the warm-up nulls. This is idempotent."""
    valid_bars = filter_bars_with_close(features.drop(*LOOKAHEAD_COLUMNS))
    return backfill(valid_bars, "stddev_10", 0.0).fillna(FILL_VALUES)


def with_direction(features: DataFrame, dead_band: float = 0.0) -> DataFrame:
    """Add ``direction`` to unlabelled bars: UP or DOWN if the next close moves by more than ``dead_band``."""
    change = col("next_bar_return")
    label = (
        when(change > dead_band, "UP")
        .when(change < -dead_band, "DOWN")
        .when(change.isNotNull(), "UNCHANGED")
    )
    return features.withColumn("direction", label)
