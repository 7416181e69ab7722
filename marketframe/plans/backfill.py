"""Find trading days whose intraday bars are missing from the request log, and plan fetches to backfill them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, row_number, xxhash64

from marketframe.functions.clock import day_start
from marketframe.functions.urls import VENDOR_URL
from marketframe.market import NEW_YORK, SESSION_KEYS, MarketHours
from marketframe.operators.bars import filter_bars_with_close, filter_bars
from marketframe.operators.fetch_tasks import plan_requests
from marketframe.operators.logged_bars import extract_bars_from_log
from marketframe.operators.sessions import cross_session_window, number_sessions
from marketframe.plans.intraday import FEATURE_TIMEFRAME
from marketframe.storage.outputs import write_table


def find_session_gaps(calendar: DataFrame, covered: DataFrame) -> DataFrame:
    """Find consecutive sessions of a numbered calendar missing from ``covered``. Holidays do not split a gap."""
    missing = calendar.join(
        covered.select(SESSION_KEYS).distinct(), SESSION_KEYS, "left_anti"
    )
    runs = missing.withColumn(
        "run", col("session_number") - row_number().over(cross_session_window())
    )
    date_bounds = F.min("trade_date").alias("first_date"), F.max("trade_date").alias(
        "last_date"
    )
    return (
        runs.groupBy("symbol", "run")
        .agg(*date_bounds, count("*").alias("sessions"))
        .drop("run")
    )


def plan_backfill(
    request_log: DataFrame,
    daily_bars: DataFrame,
    start_date: date,
    end_date: date,
    output_dir: str,
    timeframe: str = FEATURE_TIMEFRAME,
    hours: MarketHours = NEW_YORK,
    base_url: str = VENDOR_URL,
) -> DataFrame:
    """Write one fetch task per gap to ``output_dir/tasks``, with its date range, session count and first URL.

    A symbol's sessions are the dates of its daily bars. A session is covered if it has a logged bar with a close.
    """
    calendar = number_sessions(
        filter_bars(daily_bars, start_date, end_date, hours=hours), hours
    )
    covered = filter_bars_with_close(
        extract_bars_from_log(
            request_log,
            timeframe,
            hours,
            base_url,
            rejects=f"{output_dir}/rejected_bars",
        )
    )
    request_cols = {
        "kind": lit("bars"),
        "timeframe": lit(timeframe),
        "start_ts": day_start(col("first_date"), hours.zone),
        "end_ts": day_start(date_add("last_date", 1), hours.zone),
        "page_limit": lit(None).cast("int"),
    }
    tasks = (
        find_session_gaps(calendar, covered)
        .withColumns(request_cols)
        .withColumn("task_id", xxhash64("symbol", *request_cols))
    )
    return write_table(
        plan_requests(tasks, base_url).drop("problem"), f"{output_dir}/tasks"
    )
