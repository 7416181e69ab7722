"""Deduplication, type conversion and bar aggregation for raw trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    octet_length,
    struct,
    when,
)

from marketframe.functions.clock import (
    seconds_since_midnight,
    epoch_nanos,
    sub_microsecond_nanos,
    nanos_to_timestamp,
    floor_to_interval,
    local_date,
    parse_utc_instant,
)
from marketframe.functions.numeric import nan_to_null
from marketframe.market import NEW_YORK, MarketHours
from marketframe.operators.bars import BAR_KEY
from marketframe.operators.partitioning import (
    route_hot_keys,
    with_columns_no_pushdown,
    repartition_by_keys,
)

# Deduplication key: rows that match on these columns are the same trade.
TRADE_KEY = ["symbol", "t", "i", "p", "s", "x", "z", "c"]

# Trade sort order: timestamp at nanosecond precision, then ID, then price.
TRADE_ORDER = ["trade_ts", "nanos", "trade_id", "price"]


def normalize_trade_columns(trades: DataFrame) -> DataFrame:
    """Rename the vendor's single-letter fields and add ``trade_ts``, null if ``t`` is not a valid UTC timestamp."""
    column_mapping = {
        "i": "trade_id",
        "p": "price",
        "s": "size",
        "x": "exchange",
        "z": "tape",
        "c": "conditions",
    }
    renamed = trades.withColumn("p", nan_to_null(col("p"))).withColumnsRenamed(
        column_mapping
    )
    return with_columns_no_pushdown(renamed, trade_ts=parse_utc_instant(col("t")))


def build_typed_trades(trades: DataFrame, hours: MarketHours = NEW_YORK) -> DataFrame:
    """Deduplicate trades and add the exact timestamp, exchange date and time, occurrence count and first arrival time.

    The timestamp string is the costliest field to shuffle, so it is replaced by epoch nanoseconds. Its length
    distinguishes ``01.5Z`` from ``01.50Z``. The string is retained only if it is unparseable or out of range.
    """
    raw_ts, ts_nanos = col("t"), col("ts_nanos")
    # Covers all of TRADE_KEY. Low-cardinality columns are adjacent for better compression.
    dedup_keys = ["t", "t_length", "symbol", "z", "x", "c", "s", "p", "i", "ts_nanos"]
    deduplicated = (
        trades.withColumn(
            "ts_nanos",
            epoch_nanos(parse_utc_instant(raw_ts), sub_microsecond_nanos(raw_ts)),
        )
        .withColumns(
            {"t_length": octet_length(raw_ts), "t": when(ts_nanos.isNull(), raw_ts)}
        )
        .groupBy(*dedup_keys)
        .agg(
            count("*").alias("copies"), F.min("received_at").alias("first_received_at")
        )
    )
    normalized = normalize_trade_columns(deduplicated).withColumn(
        "trade_ts", coalesce(nanos_to_timestamp(ts_nanos), "trade_ts")
    )
    return normalized.select(
        "symbol",
        "trade_id",
        "price",
        "size",
        "exchange",
        "tape",
        "conditions",
        "ts_nanos",
        "trade_ts",
        local_date("trade_ts", hours.zone).alias("trade_date"),
        seconds_since_midnight("trade_ts", hours.zone).alias("trade_time"),
        "copies",
        "first_received_at",
    )


def _filter_valid_prices(trades: DataFrame) -> DataFrame:
    return trades.filter(col("p").isNotNull() & ~isnan("p")).select(TRADE_KEY)


def _filter_valid_timestamps(trades: DataFrame) -> DataFrame:
    return normalize_trade_columns(trades).filter(col("trade_ts").isNotNull())


def get_distinct_valid_trades(trades: DataFrame) -> DataFrame:
    """Return deduplicated trades with a valid price and timestamp, including the ``TRADE_ORDER`` columns."""
    return (
        _filter_valid_timestamps(_filter_valid_prices(trades).dropDuplicates())
        .withColumn("nanos", sub_microsecond_nanos(col("t")))
        .drop("t")
    )


def assign_trade_intervals(trades: DataFrame, minutes: int) -> DataFrame:
    """Keep trades valid for bars and add their interval's ``bar_ts``, without deduplicating. Supports streaming."""
    valid_trades = _filter_valid_timestamps(
        _filter_valid_prices(trades).filter(col("s").isNotNull())
    )
    return valid_trades.withColumn(
        "bar_ts", floor_to_interval("trade_ts", minutes * 60)
    )


def interval_bars(trades: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`assign_trade_intervals` and aggregate it to one bar per symbol and interval."""
    sort_key = struct(*TRADE_ORDER)
    return (
        trades.dropDuplicates()
        .withColumn("nanos", sub_microsecond_nanos(col("t")))
        .groupBy(*BAR_KEY)
        .agg(
            F.min(sort_key)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(sort_key)["price"].alias("close"),
            F.sum("size").alias("volume"),
            count("*").alias("number_of_trades"),
        )
    )


def aggregate_trades_to_bars(trades: DataFrame, minutes: int) -> DataFrame:
    """Aggregate trades to one bar per symbol and non-empty time interval.

    Duplicates fall in the same interval, so one shuffle by interval covers both deduplication and aggregation. Only
    hot intervals are first shuffled by the trade key.
    """
    interval_trades = assign_trade_intervals(trades, minutes)
    return route_hot_keys(
        interval_trades,
        BAR_KEY,
        lambda small_df: interval_bars(repartition_by_keys(small_df, *BAR_KEY)),
        interval_bars,
    )
