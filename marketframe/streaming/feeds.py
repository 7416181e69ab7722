"""Streaming jobs. Each applies the same operator as its batch equivalent, so both produce the same table.

Every job takes a streaming DataFrame and a folder, and resumes from that folder on restart. No job uses a watermark,
so duplicates and corrections are handled however late they arrive. History is therefore retained indefinitely, in
time-partitioned tables rather than the state store, and each micro-batch reads back only the time ranges it affects.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    timestamp_seconds,
    to_json,
    trunc,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from marketframe.functions.clock import parse_zoned_instant
from marketframe.market import NEW_YORK, SESSION_KEYS, MarketHours
from marketframe.operators.bars import (
    BAR_KEY,
    get_latest_bars,
    get_latest_bars_with_history,
    with_trade_date_and_time,
)
from marketframe.operators.forecast_errors import (
    deduplicate_forecasts,
    summarize_errors_by_year_month,
    with_basis_points,
)
from marketframe.operators.log_calls import get_request_status
from marketframe.operators.pages import extract_page_trades
from marketframe.operators.sessions import compute_session_totals
from marketframe.operators.trades import interval_bars, assign_trade_intervals
from marketframe.plans.request_log import RequestLog
from marketframe.storage.keyed_table import KeyedTable
from marketframe.storage.scratch import checkpointed
from marketframe.streaming import sinks


class Feed(NamedTuple):
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Wait for a query started without a trigger interval to finish, and return its output table."""
        self.query.awaitTermination()
        return self.read()


def _load_batches(
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame, str], None],
    tables: Sequence[KeyedTable],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``load_batch`` with each micro-batch and a load name that makes writes to ``tables`` idempotent."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(batch_df, f"batch {batch_id}")
        for table in tables:
            table.fold_recent()

    return sinks.start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(write_batch),
        folder,
        every,
    )


def _maintain_summaries(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    folder: str,
    every: str | None,
) -> Feed:
    """Maintain one summary row per group of ``keys``, the last of which must be a date or timestamp column.

    Each micro-batch recomputes the groups it affects. A running aggregate would not work: duplicates must not be
    double-counted, and a revision can lower a high.
    """
    spark, keys = df.sparkSession, list(keys)
    history = KeyedTable(spark, f"{folder}/seen", df.schema, keys, by_time=keys[-1])
    summaries = KeyedTable(
        spark, f"{folder}/table", summarize(df).schema, keys, by_time=keys[-1]
    )

    def load_batch(batch_df: DataFrame, name: str) -> None:
        history.append(batch_df, name)
        new_df = history.read_load(name)
        existing_df = history.read_matching(new_df.select(keys).distinct(), before=name)
        summaries.upsert(summarize(new_df.unionByName(existing_df)), name)

    return Feed(
        _load_batches(df, load_batch, [history, summaries], folder, every),
        summaries.read,
    )


def log_pages(
    pages: DataFrame,
    tasks: DataFrame,
    log_folder: str,
    name: str = "pages",
    every: str | None = None,
) -> Feed:
    """Log each incoming page of the static ``tasks`` as a request. ``name`` identifies this stream within the log."""
    log = RequestLog(pages.sparkSession, log_folder)

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        log.add_pages(batch_df, tasks, f"{name} {batch_name}")

    return Feed(
        _load_batches(
            pages, load_batch, [log.requests], f"{log_folder}/streams/{name}", every
        ),
        log.requests.read,
    )


def collect_trades(pages: DataFrame, folder: str, every: str | None = None) -> Feed:
    """Append trades to a Parquet table, deduplicating across all pages and micro-batches.

    Trades are keyed by a hash of all their fields and partitioned by trade time, or the Unix epoch if unparseable.
    """
    # Adding zero normalizes -0.0 to 0.0. The two prices are equal but would serialize and hash differently.
    trades = extract_page_trades(pages).withColumn("price", col("price") + 0.0)
    partition_ts = coalesce(
        parse_zoned_instant(col("time_text")), timestamp_seconds(lit(0))
    )
    keyed_df = trades.withColumns(
        {"digest": unhex(sha2(to_json(struct("*")), 256)), "filed_at": partition_ts}
    )
    table = KeyedTable(
        pages.sparkSession,
        f"{folder}/table",
        keyed_df.schema,
        ["digest"],
        by_time="filed_at",
    )

    def load_batch(batch_df: DataFrame, name: str) -> None:
        table.append(
            table.new_among(checkpointed(batch_df.distinct()), before=name), name
        )

    return Feed(
        _load_batches(keyed_df, load_batch, [table], folder, every),
        lambda: table.read().select(trades.columns),
    )


def keep_trade_bars(
    trades: DataFrame, folder: str, minutes: int = 1, every: str | None = None
) -> Feed:
    """Maintain bars from a trade stream. Duplicate trades count once, and late trades update their bar."""
    return _maintain_summaries(
        assign_trade_intervals(trades, minutes), BAR_KEY, interval_bars, folder, every
    )


def keep_request_status(
    calls: DataFrame, folder: str, every: str | None = None
) -> Feed:
    """Maintain each request's status and latency from start and completion events, which may arrive out of order.

    A call does not carry its request's start time, so the request cannot be looked up by time partition. This is the
    only feed that uses the state store, with one small entry per request to avoid a table scan in every micro-batch.
    """
    changes = get_request_status(calls)
    table = KeyedTable(calls.sparkSession, folder, changes.schema, ["request_id"])
    return Feed(sinks.upsert_changes(changes, table, every), table.read)


def keep_daily_bars(versions: DataFrame, folder: str, every: str | None = None) -> Feed:
    """Maintain the latest version of each daily bar, with its version count and first fetch."""
    schema = get_latest_bars_with_history(versions).schema
    table = KeyedTable(
        versions.sparkSession,
        f"{folder}/table",
        schema,
        BAR_KEY,
        by_time="bar_ts",
        folder_months=12,
    )

    def load_batch(batch_df: DataFrame, name: str) -> None:
        table.upsert(
            get_latest_bars_with_history(
                batch_df, table.read_matching(batch_df.select(BAR_KEY), before=name)
            ),
            name,
        )

    return Feed(_load_batches(versions, load_batch, [table], folder, every), table.read)


def keep_forecast_errors(
    forecasts: DataFrame, folder: str, every: str | None = None
) -> Feed:
    """Maintain forecast error metrics per symbol and calendar month as daily forecasts are scored."""

    def summarize_errors(daily_forecasts: DataFrame) -> DataFrame:
        return summarize_errors_by_year_month(
            with_basis_points(deduplicate_forecasts(daily_forecasts))
        )

    prices = forecasts.drop("true_direction", "probabilities", "scored_at")
    prices_with_month = prices.withColumn("month_start", trunc("target_date", "month"))
    return _maintain_summaries(
        prices_with_month, ["symbol", "month_start"], summarize_errors, folder, every
    )


def keep_session_totals(
    versions: DataFrame,
    folder: str,
    hours: MarketHours = NEW_YORK,
    every: str | None = None,
) -> Feed:
    """Maintain each session's VWAP, high, low, volume and latest price as minute bars and their revisions arrive."""
    dated_bars = with_trade_date_and_time(versions, hours).select(
        *SESSION_KEYS, "bar_ts", "bar_id", "high", "low", "close", "volume"
    )
    return _maintain_summaries(
        dated_bars,
        SESSION_KEYS,
        lambda bars: compute_session_totals(get_latest_bars(bars)),
        folder,
        every,
    )
