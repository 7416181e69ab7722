"""Parse the request log's JSON responses into typed bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, when

from marketframe.functions.clock import parse_zoned_instant
from marketframe.functions.payloads import (
    configure_json_parsing,
    read_json,
    to_price,
    to_whole,
)
from marketframe.functions.urls import VENDOR_URL
from marketframe.market import NEW_YORK, SESSION_KEYS, MarketHours
from marketframe.operators.bars import with_trade_date_and_time
from marketframe.operators.log_reads import classify_requests
from marketframe.operators.pages import BAR_RECORD_SCHEMA
from marketframe.operators.partitioning import (
    route_hot_keys,
    with_columns_no_pushdown,
    repartition_by_keys,
    repartition_if_small,
)
from marketframe.operators.versions import get_top_row_per_key
from marketframe.schemas import require_columns
from marketframe.storage.outputs import (
    quarantine_rejected,
    run_concurrently,
    write_findings,
)
from marketframe.storage.scratch import scratch_folder

# Maps each bar column to its vendor JSON field and type conversion function.
_BAR_FIELDS = {
    "open": ("o", to_price),
    "high": ("h", to_price),
    "low": ("l", to_price),
    "close": ("c", to_price),
    "volume": ("v", to_whole),
    "number_of_trades": ("n", to_whole),
}

BAR_COLUMNS = [
    "symbol",
    "timeframe",
    "id",
    *_BAR_FIELDS,
    "bar_ts",
    "trade_date",
    "trade_time",
]

_VERSION_ORDER = ("response_time", "id", "position")


def parse_bar_responses(
    log: DataFrame, timeframe: str | None = None, base_url: str = VENDOR_URL
) -> DataFrame:
    """Parse bar responses into one typed row per array element, optionally filtered by timeframe.

    Invalid elements get a rejection ``reason``. A body that is not a JSON array yields one row with a ``reason``.
    """
    require_columns(
        log, ["id", "response_time", "url", "http_response"], "the request log"
    )
    timeframe_filter = (
        col("timeframe").isNotNull()
        if timeframe is None
        else col("timeframe") == timeframe
    )
    request_columns = ["symbol", "timeframe", "id", "response_time"]
    responses = (
        classify_requests(configure_json_parsing(log), base_url)
        .filter(
            col("is_bars")
            & col("symbol").isNotNull()
            & timeframe_filter
            & col("http_response").isNotNull()
        )
        .select(*request_columns, "http_response")
    )
    bars = read_json(col("http_response"), f"array<{BAR_RECORD_SCHEMA}>")
    parsed_responses = with_columns_no_pushdown(
        repartition_if_small(responses, "id"), bars=bars
    )
    elements = (
        parsed_responses.select(
            *request_columns, "bars", col("bars").isNotNull().alias("is_array")
        )
        .select(
            *request_columns, "is_array", posexplode_outer("bars").alias("index", "bar")
        )
        .filter(col("index").isNotNull() | ~col("is_array"))
    )

    bar = col("bar")
    typed_columns = {
        name: convert(bar[field]) for name, (field, convert) in _BAR_FIELDS.items()
    }
    reason = (
        when(~col("is_array"), "body is not a JSON array")
        .when(bar.isNull(), "element is not an object")
        .when(col("bar_ts").isNull(), "unreadable time")
    )
    for name, (field, _) in _BAR_FIELDS.items():
        reason = reason.when(
            bar[field].isNotNull() & col(name).isNull(), f"unfit {name}"
        )
    return with_columns_no_pushdown(
        elements, bar_ts=parse_zoned_instant(bar["t"]), **typed_columns
    ).select(
        *request_columns,
        (col("index") + 1).alias("position"),
        *typed_columns,
        "bar_ts",
        reason.alias("reason"),
    )


def deduplicate_bars(bars: DataFrame, hours: MarketHours = NEW_YORK) -> DataFrame:
    """Keep one bar per symbol, timeframe and timestamp: the last one in the latest response.

    If response times tie, the highest request id takes precedence.
    """
    latest_bars = get_top_row_per_key(
        bars, ["symbol", "timeframe", "bar_ts"], *_VERSION_ORDER
    )
    return with_trade_date_and_time(latest_bars, hours)


def deduplicate_session_bars(
    parsed_bars: DataFrame, hours: MarketHours = NEW_YORK, rejects: str | None = None
) -> DataFrame:
    """Deduplicate parsed bars of one timeframe like :func:`deduplicate_bars`, partitioning the result by session.

    Rows with a ``reason`` are written to ``rejects``, which defaults to a scratch folder. Deduplication and all
    downstream session windows share one shuffle and one sort. Only sessions skewed by duplicates are deduplicated
    before that shuffle.
    """
    spark = parsed_bars.sparkSession
    validation_result = quarantine_rejected(
        with_trade_date_and_time(parsed_bars, hours),
        scratch_folder(spark, "parsed-bars"),
    )
    # Filter null keys explicitly. Otherwise, downstream joins on the session keys could push this filter into
    # only one consumer of the shuffle, preventing exchange reuse.
    valid_bars = validation_result.accepted.filter(
        col("symbol").isNotNull() & col("trade_date").isNotNull()
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_top_row_per_key(df, [*SESSION_KEYS, "bar_ts"], *_VERSION_ORDER)

    _, partially_deduplicated = run_concurrently(
        spark,
        lambda: write_findings(
            validation_result.rejected,
            rejects or scratch_folder(spark, "rejected-bars"),
            "bars are unfit",
        ),
        lambda: route_hot_keys(valid_bars, SESSION_KEYS, lambda df: df, deduplicate),
    )
    return deduplicate(repartition_by_keys(partially_deduplicated, *SESSION_KEYS))


def extract_bars_from_log(
    log: DataFrame,
    timeframe: str,
    hours: MarketHours = NEW_YORK,
    base_url: str = VENDOR_URL,
    rejects: str | None = None,
) -> DataFrame:
    """Extract one timeframe's bars and apply :func:`deduplicate_session_bars`. Other timeframes are not parsed."""
    bars = deduplicate_session_bars(
        parse_bar_responses(log, timeframe, base_url), hours, rejects
    )
    return bars.select(BAR_COLUMNS).drop("timeframe")
