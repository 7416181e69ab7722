"""Normalize the second vendor's daily bars to the common schema and merge them with the first vendor's."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from marketframe.functions.clock import local_date, parse_zoned_instant
from marketframe.functions.numeric import difference_bps
from marketframe.functions.payloads import (
    configure_json_parsing,
    read_json,
    to_double,
    to_whole,
)
from marketframe.market import NEW_YORK, OHLCV, SESSION_KEYS, MarketHours
from marketframe.operators.bars import filter_bars_with_close, nullify_nan_prices
from marketframe.operators.partitioning import (
    with_columns_no_pushdown,
    repartition_if_small,
)
from marketframe.operators.versions import get_latest_versions

# JSON schema of the second vendor's bars.
_BAR_SCHEMA = "struct<TimeStamp: string, Open: string, High: string, Low: string, Close: string, Volume: string>"


def parse_vendor_rows(rows: DataFrame) -> DataFrame:
    """Parse vendor rows into typed bars. Rows without a valid timestamp keep their raw JSON and get a ``reason``."""
    bar = col("bar")
    parsed = with_columns_no_pushdown(
        repartition_if_small(configure_json_parsing(rows), "row_id"),
        bar=read_json(col("bar_json"), _BAR_SCHEMA),
    )
    reason = when(bar.isNull(), "not a JSON object").when(
        col("bar_ts").isNull(), "unreadable time"
    )
    return with_columns_no_pushdown(
        parsed, bar_ts=parse_zoned_instant(bar["TimeStamp"])
    ).select(
        "symbol",
        "bar_ts",
        to_double(bar["Open"]).alias("open"),
        to_double(bar["High"]).alias("high"),
        to_double(bar["Low"]).alias("low"),
        to_double(bar["Close"]).alias("close"),
        to_whole(bar["Volume"]).alias("volume"),
        "row_id",
        when(reason.isNotNull(), col("bar_json")).alias("bar_json"),
        reason.alias("reason"),
    )


def get_latest_per_date(
    bars: DataFrame, version_col: str, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Return the latest bar per symbol and exchange date. Vendors' timestamps differ, so the date is the join key."""
    dated = bars.select(
        "symbol",
        local_date("bar_ts", hours.zone).alias("trade_date"),
        "bar_ts",
        *OHLCV,
        version_col
    )
    return nullify_nan_prices(get_latest_versions(dated, SESSION_KEYS, version_col))


def to_merged_schema(bars: DataFrame, source: str) -> DataFrame:
    """Project one vendor's daily bars to the merged table's schema, dropping bars without a close."""
    null_gap = lit(None).cast("double").alias("close_gap_bps")
    return filter_bars_with_close(bars).select(
        *SESSION_KEYS, lit(source).alias("source"), *OHLCV, null_gap
    )


def build_second_vendor_upserts(
    merged: DataFrame, incoming_bars: DataFrame
) -> DataFrame:
    """Build the rows to upsert into the merged table from the second vendor's bars.

    Dates covered by the first vendor keep that vendor's values and get the gap between the closes in basis points.
    """
    values = struct("source", *OHLCV)
    first_vendor = merged.filter(col("source") == "first").select(
        *SESSION_KEYS, values.alias("first")
    )
    second_vendor = to_merged_schema(incoming_bars, "second").select(
        *SESSION_KEYS, values.alias("second")
    )
    close_gap = difference_bps(
        col("second.close") - col("first.close"), col("first.close")
    )
    return (
        second_vendor.join(first_vendor, SESSION_KEYS, "left")
        .withColumn("chosen", coalesce("first", "second"))
        .select(*SESSION_KEYS, "chosen.*", close_gap.alias("close_gap_bps"))
    )
