"""Session operators. A session is a symbol's bars for one exchange date, including extended hours.

A session has at most 1,440 minute bars, so its window partition is small however active the symbol is.
Cross-session values are computed on one row per session and joined back, so no task has to process all of a
symbol's bars. Inputs need the ``trade_date`` and ``trade_time`` columns from ``bars.with_trade_date_and_time``.
"""

from collections.abc import Callable, Sequence
from datetime import date, time

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_max,
    array_prepend,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    first,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from marketframe.functions.clock import local_date
from marketframe.market import (
    NEW_YORK,
    NOON,
    SESSION_KEYS,
    MarketHours,
    time_to_seconds,
)
from marketframe.operators.versions import get_top_row_per_key


def session_order_window() -> WindowSpec:
    """Return a window over a session's bars in time order."""
    return Window.partitionBy(*SESSION_KEYS).orderBy("bar_ts")


def full_session_window() -> WindowSpec:
    """Return a window spanning the whole session, ordered like :func:`session_order_window` to share its sort."""
    return session_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def cross_session_window() -> WindowSpec:
    """Return a window over a symbol's sessions in date order, for tables with one row per session."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def is_at_or_before(cutoff: time) -> Column:
    """Return whether a bar starts at or before the given time of day."""
    return col("trade_time") <= time_to_seconds(cutoff)


def value_as_of(column: str, cutoff: time) -> Column:
    """Return an aggregate for the column's value on the last bar at or before ``cutoff``, even if it is null."""
    return max_by(column, when(is_at_or_before(cutoff), col("bar_ts")))


def opening_price(hours: MarketHours, exact: bool = True) -> Column:
    """Return an aggregate for the open of the bar at market open or, if not ``exact``, the first bar at or after it."""
    seconds_since_open = col("trade_time") - time_to_seconds(hours.open)
    return min_by(
        "open",
        when(
            seconds_since_open == 0 if exact else seconds_since_open >= 0, col("bar_ts")
        ),
    )


def filter_sessions(
    bars: DataFrame, sessions: Sequence[date] | DataFrame, cutoff: time | None = None
) -> DataFrame:
    """Filter bars to the given sessions, optionally keeping only those at or before ``cutoff``.

    ``sessions`` is either a list of dates for all symbols or a DataFrame of ``symbol`` and ``trade_date``.
    """
    if isinstance(sessions, DataFrame):
        filtered = bars.join(
            sessions.select(SESSION_KEYS).distinct(), SESSION_KEYS, "left_semi"
        ).select(bars.columns)
    else:
        filtered = bars.filter(col("trade_date").isin(list(sessions)))
    return filtered if cutoff is None else filtered.filter(is_at_or_before(cutoff))


def expand_tasks_to_sessions(
    tasks: DataFrame, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Explode each fetch task into one row per exchange date in its range. Tasks with inverted ranges are dropped."""
    first_day, last_day = (
        unix_date(local_date(name, hours.zone)) for name in ("start_ts", "end_ts")
    )
    days = tasks.filter(col("start_ts") <= col("end_ts")).withColumn(
        "day", explode(sequence(first_day, last_day))
    )
    return days.select("symbol", date_from_unix_date("day").alias("trade_date"))


def number_sessions(bars: DataFrame, hours: MarketHours = NEW_YORK) -> DataFrame:
    """Number the dates on which each symbol has a bar, starting from 1. No holiday calendar is needed."""
    symbol_window = cross_session_window()
    return (
        bars.select("symbol", local_date("bar_ts", hours.zone).alias("trade_date"))
        .distinct()
        .withColumns(
            {
                "session_number": row_number().over(symbol_window),
                "previous_date": lag("trade_date").over(symbol_window),
                "is_last": lead("trade_date").over(symbol_window).isNull(),
            }
        )
    )


def get_first_session_bars(bar_versions: DataFrame) -> DataFrame:
    """Return the latest version of each session's earliest bar, using a single aggregation over all versions."""
    inverted_ts = bitwise_not(unix_micros("bar_ts"))
    return get_top_row_per_key(bar_versions, SESSION_KEYS, inverted_ts, "bar_id")


def get_session_prices(bars: DataFrame, hours: MarketHours = NEW_YORK) -> DataFrame:
    """Return each session's open, close and last price, and the next session's close. Bars must have a close."""
    next_close = lead("close_at_4pm").over(
        Window.partitionBy("symbol", col("close_at_4pm").isNull()).orderBy("trade_date")
    )
    return (
        bars.groupBy(*SESSION_KEYS)
        .agg(
            opening_price(hours).alias("open_at_930am"),
            opening_price(hours, exact=False).alias("first_open"),
            value_as_of("close", hours.last_bar).alias("close_at_4pm"),
            max_by("close", "bar_ts").alias("last_close"),
        )
        .withColumn("next_day_close_at_4pm", next_close)
    )


def compute_session_totals(bars: DataFrame) -> DataFrame:
    """Aggregate each session up to its latest bar. Turnover is summed exactly, so row order does not affect it."""
    turnover = F.sum(col("close") * col("volume")).cast("double")
    return bars.groupBy(*SESSION_KEYS).agg(
        count("*").alias("bars"),
        F.max("bar_ts").alias("last_bar_ts"),
        max_by("close", when(col("close").isNotNull(), col("bar_ts"))).alias(
            "last_close"
        ),
        F.max("high").alias("high_since_open"),
        F.min("low").alias("low_since_open"),
        F.sum("volume").alias("cumulative_volume"),
        try_divide(turnover, F.sum("volume")).alias("vwap"),
    )


def with_reference_price(
    bars: DataFrame, as_of: time = time(11, 0), hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Add the session's price at ``as_of``, its closing price, and the change between them to every bar.

    Bars must have a close. A session that starts after ``as_of`` falls back to the close of its first bar.
    """
    session_window = full_session_window()
    prices = {
        "reference_price": coalesce(
            value_as_of("close", as_of).over(session_window),
            first("close").over(session_window),
        ),
        "close_at_4pm": value_as_of("close", hours.last_bar).over(session_window),
    }
    change = (col("close_at_4pm") - col("reference_price")).cast(
        bars.schema["close"].dataType
    )
    return bars.withColumns(prices).withColumn("change_to_close", change)


def build_lookback_rows(
    bars: DataFrame, lookback: int = 7, cutoff: time = NOON
) -> DataFrame:
    """Return each session's bars up to ``cutoff`` and those of its previous ``lookback`` sessions, in long format.

    Each session's target sessions and step offsets are derived from per-session bar counts, so bars are exploded
    only after the last shuffle.
    """
    symbol_window = cross_session_window()
    earlier_bars = F.sum("bars").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("bars")
    session_counts = (
        bars.groupBy(*SESSION_KEYS)
        .agg(count("*").alias("bars"))
        .withColumns(
            {"number": row_number().over(symbol_window), "earlier_bars": earlier_bars}
        )
        .withColumn(
            "bars_before_history", lag("earlier_bars", lookback).over(symbol_window)
        )
    )
    target_struct = struct("trade_date", "number", "bars_before_history")
    targets = collect_list(when(col("number") > lookback, target_struct)).over(
        symbol_window.rowsBetween(0, lookback)
    )
    calendar = session_counts.select(
        *SESSION_KEYS, "number", "earlier_bars", targets.alias("targets")
    )

    target = col("target")
    sessions_back = target["number"] - col("number")
    step = col("earlier_bars") - target["bars_before_history"] + col("bar_of_session")
    return (
        bars.withColumn("bar_of_session", row_number().over(session_order_window()))
        .join(calendar, SESSION_KEYS)
        .withColumn("target", explode("targets"))
        .filter((sessions_back > 0) | is_at_or_before(cutoff))
        .select(
            *bars.columns,
            target["trade_date"].alias("target_date"),
            step.cast("int").alias("step"),
            sessions_back.alias("sessions_back"),
        )
    )


def compute_session_completeness(
    bars: DataFrame, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Count each session's regular-hours minutes that lack a bar with a close, and find the longest gap."""
    regular_minutes = (time_to_seconds(hours.close) - time_to_seconds(hours.open)) // 60
    minute = floor((col("trade_time") - time_to_seconds(hours.open)) / 60).cast("int")
    is_regular = minute.between(0, regular_minutes - 1)
    has_close = col("close").isNotNull()
    sessions = bars.groupBy(*SESSION_KEYS).agg(
        sort_array(collect_set(when(has_close & is_regular, minute))).alias("covered"),
        count_if(has_close & ~is_regular).cast("int").alias("extended_bars"),
    )
    gaps = zip_with(
        array_prepend("covered", -1),
        array_append("covered", regular_minutes),
        lambda prev, curr: struct(
            (curr - prev - 1).alias("length"), (-prev - 1).alias("earliness")
        ),
    )
    longest_gap = col("longest")
    return sessions.withColumn("longest", array_max(gaps)).select(
        *SESSION_KEYS,
        (regular_minutes - size("covered")).alias("missing_minutes"),
        longest_gap["length"].alias("longest_gap"),
        when(longest_gap["length"] > 0, -longest_gap["earliness"]).alias("gap_start"),
        array_contains("covered", 0).alias("has_open"),
        "extended_bars",
    )


def transform_sessions(
    bars: DataFrame,
    column: str,
    func: Callable[[pd.Series], Sequence],
    name: str,
    result_type: DataType | None = None,
) -> DataFrame:
    """Apply ``func`` to each session's ``column`` values in time order and add the result as column ``name``.

    ``func`` must return one value per input value, of the input column's type unless ``result_type`` is set.
    """
    schema = StructType(list(bars.schema)).add(
        name, result_type or bars.schema[column].dataType
    )
    arrow_schema = to_arrow_schema(schema)

    def transform(session: pa.Table) -> pa.Table:
        ordered = session.sort_by("bar_ts")
        values = func(ordered[column].to_pandas())
        if len(values) != len(ordered):
            raise ValueError(
                f"the function returned {len(values)} values for a session of {len(ordered)} bars"
            )
        result = pa.array(values, arrow_schema.field(name).type, from_pandas=True)
        return pa.table([*ordered.columns, result], schema=arrow_schema)

    return bars.groupBy(*SESSION_KEYS).applyInArrow(transform, schema)
