"""Queries that replay a table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.queries.ingest import logged_pages
from marketframe.schemas import TABLES
from marketframe.sources.tables import read_table, table_path
from marketframe.storage.scratch import scratch_folder
from marketframe.streaming import feeds
from marketframe.streaming.landing import replay

REPLAY_BATCHES = 3


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return replay(spark, table_path(folder, name), TABLES[name], REPLAY_BATCHES)


def stream_page_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build the request log from a stream of vendor pages."""
    pages = _stream(spark, folder, "vendor_pages")
    tasks = read_table(spark, folder, "fetch_tasks")
    return logged_pages(
        feeds.log_pages(pages, tasks, scratch_folder(spark, "log")).caught_up()
    )


def stream_trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and deduplicate trades from a stream of vendor pages."""
    return feeds.collect_trades(
        _stream(spark, folder, "vendor_pages"), scratch_folder(spark, "trades")
    ).caught_up()


def stream_trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a trade stream into one-minute bars, handling late and duplicate trades."""
    return feeds.keep_trade_bars(
        _stream(spark, folder, "trades"), scratch_folder(spark, "bars")
    ).caught_up()


def stream_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track each request's state and latency from the stream of log calls."""
    return feeds.keep_request_status(
        _stream(spark, folder, "log_calls"), scratch_folder(spark, "status")
    ).caught_up()


def stream_session_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update each session's VWAP, high, low, volume and latest price as bars and revisions arrive."""
    return feeds.keep_session_totals(
        _stream(spark, folder, "minute_bars"), scratch_folder(spark, "totals")
    ).caught_up()


def stream_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily bars as fetches and corrections arrive, keeping the latest version of each."""
    return feeds.keep_daily_bars(
        _stream(spark, folder, "daily_bars"), scratch_folder(spark, "bars")
    ).caught_up()


def stream_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate forecast errors by symbol and calendar month as scored forecasts arrive."""
    return feeds.keep_forecast_errors(
        _stream(spark, folder, "forecasts"), scratch_folder(spark, "errors")
    ).caught_up()
