"""Queries on minute bars and trading sessions."""

from collections.abc import Callable, Sequence
from datetime import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.market import OHLCV, SESSION_KEYS
from marketframe.operators import sessions
from marketframe.operators.bars import (
    filter_bars_with_close,
    get_latest_bars,
    get_latest_session_bars,
    resample_bars,
    with_trade_date_and_time,
)
from marketframe.operators.features import fill_within_sessions
from marketframe.operators.forecast_errors import compute_baseline_errors
from marketframe.operators.indicators import model_indicators
from marketframe.operators.profiles import compute_bar_coverage
from marketframe.plans.intraday import attach_reference_prices
from marketframe.sources.tables import read_table
from marketframe.storage.scratch import scratch_folder

REFERENCE_TIME = time(11, 0)


def _read_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return with_trade_date_and_time(
        get_latest_bars(read_table(spark, folder, "minute_bars"))
    )


def _read_session_bars(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_session_bars(read_table(spark, folder, "minute_bars"))


def rollup_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample minute bars into five-minute, daily and weekly bars."""
    return resample_bars(
        filter_bars_with_close(_read_minute_bars(spark, folder)),
        ["5Min", "1Day", "1Week"],
    )


def minute_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven model indicators over each symbol's full series of minute bars."""
    return model_indicators(read_table(spark, folder, "minute_bars"))


def session_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's opening, closing and last prices, and the next session's close."""
    return sessions.get_session_prices(
        filter_bars_with_close(_read_minute_bars(spark, folder))
    )


def first_bar_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first bar of each session, including pre-market bars."""
    bar_versions = with_trade_date_and_time(read_table(spark, folder, "minute_bars"))
    return sessions.get_first_session_bars(
        bar_versions.select(*SESSION_KEYS, "bar_id", "bar_ts", *OHLCV)
    )


def reference_prices(
    spark: SparkSession, folder: str, as_of: time = REFERENCE_TIME
) -> DataFrame:
    """Add to each bar its session's price at ``as_of`` (default 11:00) and the change from that price to the close."""
    bars = filter_bars_with_close(_read_session_bars(spark, folder)).select(
        "symbol", "bar_ts", "trade_date", "trade_time", "close"
    )
    return attach_reference_prices(bars, as_of, scratch_folder(spark, "prices")).drop(
        "trade_time"
    )


def lookback_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's lookback window in long format: the previous seven sessions, then its own morning."""
    lookback = sessions.build_lookback_rows(
        filter_bars_with_close(_read_session_bars(spark, folder))
    )
    return lookback.select(
        "symbol", "target_date", "step", "sessions_back", "bar_ts", "close", "volume"
    )


def session_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each bar in sessions that overlap a fetch task, including extended hours."""
    task_sessions = sessions.expand_tasks_to_sessions(
        read_table(spark, folder, "fetch_tasks")
    )
    bar_versions = sessions.filter_sessions(
        with_trade_date_and_time(read_table(spark, folder, "minute_bars")),
        task_sessions,
    )
    return get_latest_bars(bar_versions).select(
        *SESSION_KEYS, "bar_ts", "bar_id", *OHLCV, "number_of_trades", "direction"
    )


def session_fill(
    spark: SparkSession,
    folder: str,
    fill: Callable[[pd.Series], Sequence] | None = None,
) -> DataFrame:
    """Forward-fill then backfill missing closes per session, or apply a custom ``fill`` to each session's closes."""
    bars = _read_session_bars(spark, folder).select(
        "symbol", "bar_ts", "trade_date", "close"
    )
    if fill:
        filled = sessions.transform_sessions(bars, "close", fill, "filled_close")
    else:
        filled = fill_within_sessions(
            bars.withColumn("filled_close", col("close")), "filled_close"
        )
    return filled.withColumn(
        "was_filled", col("close").isNull() & col("filled_close").isNotNull()
    ).drop("close")


def coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each symbol's row counts, date range and null counts per column."""
    return compute_bar_coverage(
        read_table(spark, folder, "minute_bars"),
        [*OHLCV, "number_of_trades", "direction"],
    )


def session_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each session's missing minutes and longest gap within the 390 regular trading minutes."""
    return sessions.compute_session_completeness(_read_minute_bars(spark, folder))


def persistence_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline error metrics for benchmarking noon-to-close models."""
    return compute_baseline_errors(
        filter_bars_with_close(_read_minute_bars(spark, folder))
    )
