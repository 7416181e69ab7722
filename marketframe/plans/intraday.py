"""Jobs that turn the request log into bars and intraday features."""

from datetime import time

from pyspark.sql import DataFrame

from marketframe.functions.urls import VENDOR_URL
from marketframe.market import NEW_YORK, MarketHours
from marketframe.operators.bars import get_latest_session_bars
from marketframe.operators.features import (
    clean_features,
    with_direction,
    with_intraday_features,
    with_session_features,
)
from marketframe.operators.logged_bars import (
    BAR_COLUMNS,
    extract_bars_from_log,
    parse_bar_responses,
    deduplicate_bars,
)
from marketframe.operators.profiles import count_nulls
from marketframe.operators.sessions import with_reference_price
from marketframe.sources import csv_files
from marketframe.storage.outputs import quarantine_rejected, write_table

FEATURE_TIMEFRAME = "5Min"


def extract_bars(
    log: DataFrame,
    output: str,
    hours: MarketHours = NEW_YORK,
    base_url: str = VENDOR_URL,
) -> DataFrame:
    """Extract deduplicated bars of all timeframes, quarantining invalid response bodies and elements in ``output``."""
    parsed = quarantine_rejected(parse_bar_responses(log, base_url=base_url), output)
    return deduplicate_bars(parsed.accepted, hours).select(BAR_COLUMNS)


def build_features(
    log: DataFrame,
    output: str,
    timeframe: str = FEATURE_TIMEFRAME,
    hours: MarketHours = NEW_YORK,
    base_url: str = VENDOR_URL,
) -> DataFrame:
    """Compute features for one timeframe of logged bars, writing ``features`` and ``rejected_bars`` under ``output``.

    Sessions use the time zone of ``hours``.
    """
    bars = extract_bars_from_log(
        log, timeframe, hours, base_url, f"{output}/rejected_bars"
    )
    return write_table(with_intraday_features(bars, hours), f"{output}/features")


def cleaned_log_features(
    log: DataFrame,
    timeframe: str = FEATURE_TIMEFRAME,
    hours: MarketHours = NEW_YORK,
    base_url: str = VENDOR_URL,
    rejects: str | None = None,
) -> DataFrame:
    """Build cleaned features from the log for the forecast jobs. Invalid bars are written to ``rejects``."""
    return build_labelled_log_features(log, timeframe, hours, base_url, rejects).drop(
        "direction"
    )


def build_labelled_log_features(
    log: DataFrame,
    timeframe: str = FEATURE_TIMEFRAME,
    hours: MarketHours = NEW_YORK,
    base_url: str = VENDOR_URL,
    rejects: str | None = None,
) -> DataFrame:
    """Build cleaned features from the log, with a forward-looking ``direction`` label for the move to the next bar."""
    bars = extract_bars_from_log(log, timeframe, hours, base_url, rejects)
    return clean_features(with_direction(with_session_features(bars, hours)))


def build_cleaned_bar_features(
    bar_versions: DataFrame, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Build cleaned features from the latest version of each bar, preserving extra columns such as labels."""
    return clean_features(
        with_session_features(get_latest_session_bars(bar_versions, hours), hours)
    )


def export_features(features: DataFrame, folder: str) -> DataFrame:
    """Write cleaned features as CSV, then read them back and return them."""
    csv_files.write_features(features, folder)
    return csv_files.read_features(features.sparkSession, folder)


def attach_reference_prices(
    bars: DataFrame, as_of: time, output: str, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Write bars that have a close with their session's price at ``as_of``, and report null counts per symbol."""
    enriched_bars = write_table(
        with_reference_price(bars, as_of, hours), f"{output}/bars"
    )
    write_table(
        count_nulls(
            enriched_bars, ["reference_price", "close_at_4pm", "change_to_close"]
        ),
        f"{output}/missing",
    )
    return enriched_bars
