"""Deduplication, session assignment and resampling of minute and daily bars."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from marketframe.functions.clock import (
    seconds_since_midnight,
    day_start,
    floor_to_interval,
    local_date,
    monday_of,
    utc_week,
    in_date_range,
)
from marketframe.functions.numeric import nan_to_null
from marketframe.market import NEW_YORK, OHLCV, PRICE_COLUMNS, SESSION_KEYS, MarketHours
from marketframe.operators.partitioning import route_hot_keys, repartition_by_keys
from marketframe.operators.versions import get_latest_versions

BAR_KEY = ["symbol", "bar_ts"]


def nullify_nan_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point price columns."""
    float_columns = [
        name
        for name, dtype in bars.dtypes
        if name in PRICE_COLUMNS and dtype in ("double", "float")
    ]
    return bars.withColumns({name: nan_to_null(col(name)) for name in float_columns})


def get_latest_bars(bars: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the highest ``bar_id`` per symbol and timestamp, and replace NaN prices with null. Supports streaming."""
    return nullify_nan_prices(
        get_latest_versions(bars, BAR_KEY, "bar_id", **aggregates)
    )


def get_latest_bars_with_history(
    bars: DataFrame, previous_result: DataFrame | None = None
) -> DataFrame:
    """Return the latest version of each daily bar, with its ``versions`` count and ``first_fetched_at``.

    ``previous_result`` is this function's output for other versions, which is merged in incrementally.
    """
    versions = bars.withColumnRenamed("fetched_at", "first_seen").withColumn(
        "seen", lit(1)
    )
    if previous_result is not None:
        renames = {"versions": "seen", "first_fetched_at": "first_seen"}
        versions = versions.unionByName(previous_result.withColumnsRenamed(renames))
    latest_bars = get_latest_bars(
        versions, versions=F.sum("seen"), first_fetched_at=F.min("first_seen")
    )
    return latest_bars.drop("seen", "first_seen")


def filter_bars_with_close(bars: DataFrame) -> DataFrame:
    """Keep bars with a non-null close."""
    return bars.filter(col("close").isNotNull())


def with_trade_date_and_time(
    bars: DataFrame, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Add the exchange-local ``trade_date`` and ``trade_time`` (seconds since midnight) of ``bar_ts``."""
    return bars.withColumns(
        {
            "trade_date": local_date("bar_ts", hours.zone),
            "trade_time": seconds_since_midnight("bar_ts", hours.zone),
        }
    )


def get_latest_session_bars(
    versions: DataFrame, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Return the latest version of each bar with ``trade_date`` and ``trade_time``, partitioned by session.

    Deduplication and downstream per-session windows share one shuffle. Only sessions skewed by many duplicates are
    deduplicated beforehand, which takes an extra shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_versions(df, [*SESSION_KEYS, "bar_ts"], "bar_id")

    with_date = versions.withColumn("trade_date", local_date("bar_ts", hours.zone))
    skew_reduced = route_hot_keys(with_date, SESSION_KEYS, lambda df: df, deduplicate)
    latest_bars = nullify_nan_prices(
        deduplicate(repartition_by_keys(skew_reduced, *SESSION_KEYS))
    )
    return latest_bars.withColumn(
        "trade_time", seconds_since_midnight("bar_ts", hours.zone)
    )


def filter_bars(
    bars: DataFrame,
    start: date,
    end: date,
    symbols: Sequence[str] | None = None,
    hours: MarketHours = NEW_YORK,
) -> DataFrame:
    """Filter bars to an inclusive range of exchange dates and, optionally, to the given symbols."""
    in_range = bars.filter(in_date_range(col("bar_ts"), start, end, hours.zone))
    return (
        in_range
        if symbols is None
        else in_range.filter(col("symbol").isin(list(symbols)))
    )


def period_start(
    timestamp: Column, timeframe: str, hours: MarketHours = NEW_YORK
) -> Column:
    """Truncate a timestamp to the start of its period, for timeframes like 5Min, 1Hour, 1Day or 1Week."""
    day = local_date(timestamp, hours.zone)
    if timeframe == "1Day":
        return day_start(day, hours.zone)
    if timeframe == "1Week":
        return day_start(monday_of(day), hours.zone)
    interval = re.fullmatch(r"([1-9]\d*)(Min|Hour)", timeframe)
    if not interval:
        raise ValueError(f"unknown timeframe {timeframe!r}")
    return floor_to_interval(
        timestamp, int(interval[1]) * (60 if interval[2] == "Min" else 3600)
    )


def _ohlcv_aggregates() -> list[Column]:
    return [
        min_by("open", when(col("open").isNotNull(), col("bar_ts"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "bar_ts").alias("close"),
        F.sum("volume").alias("volume"),
    ]


def resample_bars(
    bars: DataFrame, timeframes: Sequence[str], hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Resample bars to several coarser timeframes in one pass and one shuffle. Expects non-null closes.

    Deduplication scatters a period's bars across partitions, so shuffling by period would move each bar once per
    timeframe. Instead, bars are partitioned by the week in which their periods start and aggregated there. A bar is
    replicated only if its periods start in different weeks, as on a Sunday. The calendar bounds the number of bars
    per symbol and week.
    """
    starts = {name: period_start(col("bar_ts"), name, hours) for name in timeframes}
    weeks = array_distinct(array(*(utc_week(name) for name in timeframes)))
    by_week = bars.withColumns(starts).select(
        explode(weeks).alias("week"), *BAR_KEY, *OHLCV, "number_of_trades"
    )
    if len(timeframes) > 1:
        by_week = repartition_by_keys(by_week, "symbol", "week")
    periods = [
        struct(lit(name).alias("timeframe"), col(name).alias("period_start"))
        for name in timeframes
    ]
    return (
        by_week.withColumns(starts)
        .select("*", inline(array(*periods)))
        .filter(utc_week("period_start").eqNullSafe(col("week")))
        .groupBy("symbol", "week", "timeframe", "period_start")
        .agg(
            *_ohlcv_aggregates(),
            F.sum("number_of_trades").alias("number_of_trades"),
            count("*").alias("bars"),
        )
        .drop("week")
    )


def resample_weekly(bars: DataFrame, hours: MarketHours = NEW_YORK) -> DataFrame:
    """Resample to one bar per symbol and exchange week, with its Monday in ``week_start``. Expects non-null closes."""
    week_start = monday_of(local_date("bar_ts", hours.zone)).alias("week_start")
    return bars.groupBy("symbol", week_start).agg(*_ohlcv_aggregates())
