"""Queries on raw trades."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.market import OHLCV
from marketframe.operators import profiles
from marketframe.operators.bars import with_trade_date_and_time
from marketframe.operators.features import with_intraday_features
from marketframe.operators.indicators import trade_indicators
from marketframe.operators.trades import aggregate_trades_to_bars, build_typed_trades
from marketframe.sources.tables import read_table
from marketframe.storage.scratch import checkpointed


def typed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate trades, parse their nanosecond timestamps and add the exchange-local date and time."""
    return build_typed_trades(read_table(spark, folder, "trades"))


def trades_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into five-minute bars."""
    return aggregate_trades_to_bars(read_table(spark, folder, "trades"), minutes=5)


def trades_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute intraday features from five-minute trade bars, to support symbols without vendor bars."""
    # Checkpoint the bars: feature computation reads them twice, and there are far fewer bars than trades.
    bars = with_trade_date_and_time(checkpointed(trades_to_bars(spark, folder)))
    columns = [
        "symbol",
        "bar_ts",
        "trade_date",
        "trade_time",
        *OHLCV,
        "number_of_trades",
    ]
    return with_intraday_features(bars.select(columns))


def tick_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gains, losses, moving averages and MACD over each symbol's full tick series."""
    return trade_indicators(read_table(spark, folder, "trades"))


def approx_describe_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize trade prices and sizes per symbol, with approximate quartiles."""
    return profiles.describe_trades(read_table(spark, folder, "trades"))


def approx_trade_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trade, timestamp and symbol counts per arrival date to monitor coverage and duplicates."""
    return profiles.compute_trade_coverage(read_table(spark, folder, "trades"))
