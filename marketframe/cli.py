"""Run a job from the command line. Inputs are Parquet paths, and the output directory must not already exist."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketframe import schemas
from marketframe.functions.urls import VENDOR_URL
from marketframe.market import NEW_YORK, NOON, MarketHours
from marketframe.operators.daily_windows import WindowShape
from marketframe.plans import (
    backfill,
    backtest,
    daily,
    forecasts,
    ingest,
    intraday,
    networks,
    predictions,
)
from marketframe.plans.feature_table import FeatureTable
from marketframe.plans.macd_table import MacdTable
from marketframe.plans.request_log import RequestLog
from marketframe.session import build_session
from marketframe.sources import csv_files
from marketframe.sources.tables import read_parquet
from marketframe.sources.vendor import (
    CONCURRENCY,
    HttpTransport,
    LivePages,
    PageSource,
    RecordedPages,
)
from marketframe.streaming import feeds
from marketframe.streaming.landing import read_landing


def _read_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Read fetch tasks, including the resume columns of an unfinished-task report if present."""
    columns = spark.read.parquet(path).columns
    resume_fields = [
        field
        for field in ("resume_token string", "next_start timestamp")
        if field.split()[0] in columns
    ]
    return read_parquet(spark, path, ", ".join([schemas.FETCH_TASKS, *resume_fields]))


def _create_page_source(
    spark: SparkSession,
    recorded: str,
    base_url: str,
    headers_file: str,
    concurrency: int,
) -> PageSource:
    if recorded:
        return RecordedPages(read_parquet(spark, recorded, schemas.VENDOR_PAGES))
    transport = HttpTransport(
        json.loads(Path(headers_file).read_text()) if headers_file else {}
    )
    return LivePages(transport, base_url, concurrency=concurrency)


def _get_slice_duration(recorded: str, hours: int) -> timedelta | None:
    """Return the task slice duration, if any. Replays are never sliced, as recordings only match the original tasks."""
    return timedelta(hours=hours) if hours and not recorded else None


def ingest_to_log(
    spark,
    tasks: str,
    log: str,
    load: str,
    output: str,
    recorded: str = "",
    base_url: str = VENDOR_URL,
    headers: str = "",
    with_points: bool = False,
    concurrency: int = CONCURRENCY,
    slice_hours: int = 0,
):
    """Ingest live or recorded pages for each task into a request log. HEADERS is a JSON file of credentials."""
    source = _create_page_source(spark, recorded, base_url, headers, concurrency)
    duration = _get_slice_duration(recorded, slice_hours)
    ingest.ingest_to_log(
        _read_tasks(spark, tasks), source, log, load, output, with_points, duration
    )


def export_ticks(
    spark,
    tasks: str,
    output: str,
    recorded: str = "",
    base_url: str = VENDOR_URL,
    headers: str = "",
    concurrency: int = CONCURRENCY,
    slice_hours: int = 0,
):
    """Fetch each task's trades and quotes and write them to JSON files named by run timestamp."""
    source = _create_page_source(spark, recorded, base_url, headers, concurrency)
    duration = _get_slice_duration(recorded, slice_hours)
    ingest.export_ticks(
        _read_tasks(spark, tasks), source, datetime.now(timezone.utc), output, duration
    )


def import_trades(spark, files: str, output: str):
    """Import JSON files that each contain an array of one symbol's trades."""
    ingest.import_trades(spark, files, output)


def apply_calls(spark, calls: str, log: str, load: str):
    """Apply pending request starts, completions and data points to a request log."""
    calls_df = read_parquet(spark, calls, schemas.LOG_CALLS)
    request_log = RequestLog(spark, log)
    request_log.apply_calls(calls_df, load)
    request_log.append_points(calls_df, load)


def purge_log(spark, log: str, before: datetime):
    """Delete requests older than BEFORE from a request log, along with their data points."""
    request_log = RequestLog(spark, log)
    request_log.purge(
        before,
        f"purge after {request_log.requests.version()} loads to {before.isoformat()}",
    )


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from a ``RequestLog``, falling back to a plain Parquet table."""
    if RequestLog.exists(spark, path):
        return RequestLog(spark, path).requests.read()
    return read_parquet(spark, path, schemas.REQUEST_LOG)


def build_features(
    spark,
    log: str,
    output: str,
    timeframe: str = intraday.FEATURE_TIMEFRAME,
    zone: str = NEW_YORK.zone,
    base_url: str = VENDOR_URL,
    clean_csv: bool = False,
    labelled_csv: bool = False,
):
    """Build features from a request log and write OUTPUT/features as Parquet or cleaned, optionally labelled, CSV."""
    log_df = _read_log(spark, log)
    hours = MarketHours(zone)
    if clean_csv or labelled_csv:
        features = intraday.build_labelled_log_features(
            log_df, timeframe, hours, base_url, f"{output}/rejected_bars"
        )
        schema = csv_files.LABELLED_FEATURES if labelled_csv else schemas.CLEAN_FEATURES
        csv_files.write_features(features, f"{output}/features", schema)
    else:
        intraday.build_features(log_df, output, timeframe, hours, base_url)


def refresh_features(
    spark, log: str, table: str, load: str = "", base_url: str = VENDOR_URL
):
    """Incrementally update a feature table from a request log, or merge Parquet log rows as a load named LOAD."""
    feature_table = FeatureTable(spark, table, base_url=base_url)
    if RequestLog.exists(spark, log):
        feature_table.follow(RequestLog(spark, log))
    elif load:
        feature_table.merge(read_parquet(spark, log, schemas.REQUEST_LOG), load)
    else:
        raise ValueError("a plain table of log rows needs a load name")


def plan_backfill(
    spark,
    log: str,
    daily_bars: str,
    first: date,
    last: date,
    output: str,
    timeframe: str = intraday.FEATURE_TIMEFRAME,
    base_url: str = VENDOR_URL,
):
    """Write fetch tasks to OUTPUT/tasks for trading days whose bars are missing from a request log."""
    calendar_df = read_parquet(spark, daily_bars, schemas.DAILY_BARS)
    backfill.plan_backfill(
        _read_log(spark, log),
        calendar_df,
        first,
        last,
        output,
        timeframe,
        base_url=base_url,
    )


def refresh_macd(spark, bars: str, table: str, load: str):
    """Merge daily bars into a MACD table of exponential moving averages."""
    MacdTable(spark, table).merge(read_parquet(spark, bars, schemas.DAILY_BARS), load)


def export_history(
    spark, bars: str, first: date, last: date, output: str, symbols: str = ""
):
    """Export daily bars in a date range to per-symbol CSV files. SYMBOLS is a comma-separated list."""
    symbol_list = symbols.split(",") if symbols else None
    daily.export_history(
        read_parquet(spark, bars, schemas.DAILY_BARS), first, last, output, symbol_list
    )


def forecast_closes(spark, log: str, output: str, base_url: str = VENDOR_URL):
    """Train and evaluate a model of each session's close using a request log."""
    forecasts.forecast_closes(_read_log(spark, log), output, base_url=base_url)


def forecast_changes(spark, features_csv: str, output: str):
    """Train and evaluate a model of each session's noon-to-close change using a cleaned feature CSV."""
    forecasts.forecast_changes(spark, features_csv, output)


def forecast_directions(spark, bars: str, output: str, from_csv: bool = False):
    """Train and evaluate a model of close and noon direction using labelled minute bars or a labelled feature CSV."""
    if from_csv:
        forecasts.forecast_directions_from_csv(spark, bars, output)
    else:
        features = intraday.build_cleaned_bar_features(
            read_parquet(spark, bars, schemas.MINUTE_BARS)
        )
        forecasts.forecast_prices_and_directions(features, output)


def forecast_next_days(
    spark,
    bars: str,
    end: date,
    output: str,
    vendor: str = daily.FIRST_VENDOR,
    lookback: int = 90,
):
    """Train and evaluate a model of next-day closes using daily bars from the first or second vendor."""
    schema = (
        schemas.SECOND_VENDOR_BARS
        if vendor == daily.SECOND_VENDOR
        else schemas.DAILY_BARS
    )
    forecasts.forecast_next_days(
        read_parquet(spark, bars, schema), WindowShape(end, lookback), output, vendor
    )


def predict_todays_closes(
    spark, log: str, model: str, output: str, base_url: str = VENDOR_URL
):
    """Predict the close of each symbol's latest session as of noon. MODEL is the output of forecast-changes."""
    predictions.predict_closes_at_cutoff(
        _read_log(spark, log), model, output, base_url=base_url
    )


def predict_next_closes(
    spark, bars: str, model: str, end: date, output: str, lookback: int = 90
):
    """Predict each symbol's first close after END. MODEL is the output of forecast-next-days."""
    bars_df = read_parquet(spark, bars, schemas.DAILY_BARS)
    predictions.predict_next_closes(bars_df, model, WindowShape(end, lookback), output)


def predict_directions(spark, bars: str, models: str, output: str, cutoff: time = NOON):
    """Predict close and direction for each symbol's latest session from unlabelled bars, using its exported models."""
    bars_df = read_parquet(spark, bars, schemas.UNLABELLED_BARS)
    predictions.predict_directions_at_cutoff(
        bars_df, read_parquet(spark, models, schemas.SAVED_MODELS), output, cutoff
    )


def walk_forward(spark, bars: str, output: str):
    """Backtest next-close forecasts over all daily bars, retraining for each year."""
    backtest.walk_forward(read_parquet(spark, bars, schemas.DAILY_BARS), output)


def score_models(spark, bars: str, models: str, output: str):
    """Score labelled minute bars with each symbol's exported models."""
    bars_df = read_parquet(spark, bars, schemas.MINUTE_BARS)
    networks.score_models(
        bars_df, read_parquet(spark, models, schemas.SAVED_MODELS), output
    )


def stream_pages_to_log(spark, landing: str, tasks: str, log: str, every: str = ""):
    """Log pages from LANDING. EVERY is a trigger interval such as "1 minute"; omit it to stop once all are logged."""
    pages = read_landing(spark, landing, schemas.VENDOR_PAGES)
    feeds.log_pages(
        pages, _read_tasks(spark, tasks), log, every=every
    ).query.awaitTermination()


_FEEDS = {
    "trades": (feeds.collect_trades, schemas.VENDOR_PAGES),
    "trade-bars": (feeds.keep_trade_bars, schemas.TRADES),
    "request-status": (feeds.keep_request_status, schemas.LOG_CALLS),
    "sessions": (feeds.keep_session_totals, schemas.MINUTE_BARS),
    "daily-bars": (feeds.keep_daily_bars, schemas.DAILY_BARS),
    "errors": (feeds.keep_forecast_errors, schemas.FORECASTS),
}


def stream(spark, feed: str, landing: str, table: str, every: str = ""):
    """Stream landing files into a table. FEED is trades, trade-bars, request-status, sessions, daily-bars or errors."""
    if feed not in _FEEDS:
        raise ValueError(f"the feed must be one of {', '.join(_FEEDS)}, not {feed!r}")
    start_feed, schema = _FEEDS[feed]
    start_feed(
        read_landing(spark, landing, schema), table, every=every
    ).query.awaitTermination()


COMMANDS = (
    ingest_to_log,
    export_ticks,
    import_trades,
    apply_calls,
    purge_log,
    build_features,
    refresh_features,
    plan_backfill,
    refresh_macd,
    export_history,
    forecast_closes,
    forecast_changes,
    forecast_directions,
    forecast_next_days,
    predict_todays_closes,
    predict_next_closes,
    predict_directions,
    walk_forward,
    score_models,
    stream_pages_to_log,
    stream,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError("a time needs Z or an offset")
    return timestamp


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    time: {"type": time.fromisoformat},
    datetime: {"type": _instant},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter, excluding ``spark``."""
    parser = argparse.ArgumentParser(prog="marketframe", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        subcommand = subcommands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            option = "--" + parameter.name.replace("_", "-")
            subcommand.add_argument(
                option, **kwargs, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(level=logging.WARNING)
    options.pop("job")(SparkSession.getActiveSession() or build_session(), **options)
