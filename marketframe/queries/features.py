"""Queries that derive bars and intraday features from the request log."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.plans import intraday
from marketframe.plans.backfill import plan_backfill
from marketframe.plans.feature_table import FeatureTable
from marketframe.sources.tables import read_table
from marketframe.storage.scratch import scratch_folder

SECOND_LOAD_FROM = datetime(2025, 3, 15, tzinfo=timezone.utc)
BACKFILL_DATES = (date(2023, 1, 1), date(2025, 3, 21))


def typed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the log's JSON responses into typed bars, deduplicated by symbol, timeframe and timestamp."""
    return intraday.extract_bars(
        read_table(spark, folder, "http_request_log"), scratch_folder(spark, "bars")
    )


def plan_bar_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a backfill request for each range of consecutive trading days with no five-minute bars in the log."""
    request_log = read_table(spark, folder, "http_request_log")
    daily_bars = read_table(spark, folder, "daily_bars")
    tasks = plan_backfill(
        request_log, daily_bars, *BACKFILL_DATES, scratch_folder(spark, "backfill")
    )
    return tasks.select(
        "symbol", "first_date", "last_date", "sessions", "start_ts", "end_ts", "url"
    )


def intraday_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-minute bars enriched with VWAP, momentum, volatility, relative volume and session prices."""
    return intraday.build_features(
        read_table(spark, folder, "http_request_log"), scratch_folder(spark, "features")
    )


def clean_features_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned features to CSV and read them back as the forecast jobs do."""
    request_log = read_table(spark, folder, "http_request_log")
    output_dir = scratch_folder(spark, "features")
    cleaned_features = intraday.cleaned_log_features(
        request_log, rejects=f"{output_dir}/rejected_bars"
    )
    return intraday.export_features(cleaned_features, f"{output_dir}/features")


def refresh_intraday_features(
    spark: SparkSession, folder: str, cut: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Return the stored feature table after two incremental loads: requests made before ``cut``, then the rest."""
    request_log = read_table(spark, folder, "http_request_log")
    is_before_cutoff = col("request_time") < lit(cut)
    table = FeatureTable(spark, scratch_folder(spark, "features"))
    table.merge(request_log.filter(is_before_cutoff), "earlier requests")
    table.merge(request_log.filter(~is_before_cutoff), "later requests")
    return table.read()
