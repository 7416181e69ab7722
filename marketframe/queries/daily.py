"""Queries on daily bars and their indicators."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.market import OHLCV
from marketframe.operators.indicators import (
    model_indicators,
    trend_indicators,
    weekly_model_indicators,
)
from marketframe.operators.profiles import describe_bars, get_head_and_tail
from marketframe.operators.sessions import number_sessions
from marketframe.plans import daily
from marketframe.plans.macd_table import MacdTable
from marketframe.sources.tables import read_table
from marketframe.storage.scratch import scratch_folder

HISTORY_DATES = (date(2015, 1, 1), date(2023, 12, 31))
SECOND_LOAD_FROM = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _read_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_bars")


def daily_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bars from 2015 through 2023 to CSV per symbol and read them back."""
    return daily.export_history(
        _read_daily_bars(spark, folder),
        *HISTORY_DATES,
        scratch_folder(spark, "history"),
    )


def describe_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute OHLCV summary statistics per symbol: count, mean, standard deviation, min, max and exact quartiles."""
    return describe_bars(_read_daily_bars(spark, folder), OHLCV)


def head_tail_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five and last ten bars for each symbol."""
    head_and_tail = get_head_and_tail(_read_daily_bars(spark, folder), head=5, tail=10)
    return head_and_tail.select(
        "symbol", "side", col("row_number").alias("bar_number"), "bar_ts", *OHLCV
    )


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's observed trading days, numbered chronologically."""
    return number_sessions(_read_daily_bars(spark, folder))


def daily_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily model's seven indicators, excluding the warm-up period and days with no volume."""
    return model_indicators(_read_daily_bars(spark, folder))


def weekly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven model indicators on weekly bars."""
    return weekly_model_indicators(_read_daily_bars(spark, folder))


def daily_trend_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 50-day SMA, Wilder's RSI and MACD (line, signal and histogram) over each symbol's full history."""
    return trend_indicators(_read_daily_bars(spark, folder))


def refresh_daily_macd(
    spark: SparkSession, folder: str, cut: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Return the stored EMAs and MACD after two incremental loads: bars fetched before ``cut``, then the rest."""
    bars = _read_daily_bars(spark, folder)
    is_before_cutoff = col("fetched_at") < lit(cut)
    table = MacdTable(spark, scratch_folder(spark, "macd"))
    table.merge(bars.filter(is_before_cutoff), "earlier fetches")
    table.merge(bars.filter(~is_before_cutoff), "later fetches")
    return table.read()


def second_vendor_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the second vendor's bars to the common schema, keeping the latest version of each."""
    raw_bars = read_table(spark, folder, "second_vendor_bars")
    return daily.normalize_second_vendor(raw_bars, scratch_folder(spark, "vendor"))


def merge_vendor_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both vendors' bars, filling the first vendor's gaps from the second and reporting discrepancies."""
    primary_bars = read_table(spark, folder, "daily_bars")
    secondary_bars = read_table(spark, folder, "second_vendor_bars")
    output_dir = scratch_folder(spark, "vendors")
    return daily.merge_vendors(
        primary_bars, secondary_bars, f"{output_dir}/bars", "all bars", output_dir
    )
