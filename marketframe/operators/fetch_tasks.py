"""Build vendor API fetch tasks and the first-page request for each."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from marketframe.functions.clock import utc_text
from marketframe.functions.urls import VENDOR_URL, build_request_url

KINDS = ("trades", "quotes", "bars")
DEFAULT_PAGE_LIMIT = 10_000


def make_tasks(
    spark: SparkSession,
    symbols: Sequence[str] | DataFrame,
    kind: str,
    start: datetime,
    end: datetime,
    page_limit: int = DEFAULT_PAGE_LIMIT,
    timeframe: str | None = None,
) -> DataFrame:
    """Create one fetch task per distinct symbol. ``symbols`` is a list or a DataFrame with a ``symbol`` column."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {', '.join(KINDS)}, not {kind!r}")
    if kind == "bars" and not timeframe:
        raise ValueError("bars need a timeframe, such as 5Min")
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("start and end need a time zone")
    if start > end:
        raise ValueError("the range ends before it starts")
    if not isinstance(symbols, DataFrame):
        symbols = spark.range(1).select(
            explode(lit(list(symbols)).cast("array<string>")).alias("symbol")
        )
    request_columns = {
        "kind": lit(kind),
        "timeframe": lit(timeframe).cast("string"),
        "start_ts": lit(start),
        "end_ts": lit(end),
        "page_limit": lit(page_limit),
    }
    tasks = symbols.select("symbol").distinct().withColumns(request_columns)
    return tasks.select(xxhash64("symbol", *request_columns).alias("task_id"), "*")


def slice_tasks(tasks: DataFrame, duration: timedelta) -> DataFrame:
    """Split each task's time range into slices of ``duration``. Pagination is sequential, but slices run in parallel.

    Vendor ranges are inclusive at both ends, so a record at or after ``next_start`` belongs to the next slice.
    """
    seconds = int(duration.total_seconds())
    if seconds < 1:
        raise ValueError("a slice must last at least a second")
    range_start = unix_seconds("start_ts")
    range_end = unix_seconds("end_ts")
    slice_start = col("_start")
    next_start = when(
        slice_start + seconds < range_end, timestamp_seconds(slice_start + seconds)
    )
    slice_columns = {
        "task_id": xxhash64("task_id", slice_start),
        "start_ts": timestamp_seconds(slice_start),
        "end_ts": coalesce(next_start, "end_ts"),
        "next_start": next_start,
    }
    slice_starts = sequence(
        range_start, greatest(range_start, range_end - 1), lit(seconds)
    )
    return (
        tasks.withColumn("_start", explode(slice_starts))
        .withColumns(slice_columns)
        .drop("_start")
    )


def plan_requests(tasks: DataFrame, base_url: str = VENDOR_URL) -> DataFrame:
    """Add the first-page ``url`` for valid tasks, or the failed validation check in ``problem`` for invalid ones."""
    kind = col("kind")
    timeframe = col("timeframe")
    validation_error = (
        when(~kind.isin(*KINDS), "kind")
        .when((kind == "bars") & (coalesce(timeframe, lit("")) == ""), "timeframe")
        .when(col("start_ts") > col("end_ts"), "range")
    )
    query_params = {
        "symbols": col("symbol"),
        "start": utc_text("start_ts"),
        "end": utc_text("end_ts"),
        "limit": coalesce("page_limit", lit(DEFAULT_PAGE_LIMIT)),
        "feed": lit("sip"),
        "sort": lit("asc"),
        "timeframe": when(kind == "bars", timeframe),
    }
    url = when(
        validation_error.isNull(), build_request_url(base_url, kind, query_params)
    )
    return tasks.withColumns({"url": url, "problem": validation_error})
