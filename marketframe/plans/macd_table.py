"""A persisted table of exponential moving averages (EMAs) and MACD, updated incrementally from daily bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from marketframe.functions.clock import DAY_SECONDS
from marketframe.operators.bars import BAR_KEY, filter_bars_with_close, get_latest_bars
from marketframe.operators.indicators import with_macd
from marketframe.operators.series import transform_series
from marketframe.operators.versions import get_top_row_per_key, get_latest_versions
from marketframe.storage.keyed_table import KeyedTable
from marketframe.storage.scratch import checkpointed

_TABLE_SCHEMA = "symbol string, bar_ts timestamp, close double, ema_12 double, ema_26 double, macd double, bar_id bigint"
_DAILY_BAR_COLUMNS = [*BAR_KEY, "bar_id", "close"]
_SYMBOL_DAY_KEY = ["symbol", "day"]

# A symbol's last stored close is usually at most this many days older than the incoming bars.
_RECENT_DAYS = 60


class MacdTable:
    """EMAs and MACD stored in ``folder``. A load recomputes each symbol only from its earliest changed day onwards.

    A day whose latest version has no close is soft-deleted. Its ``bar_id`` is retained as a tombstone, so that a
    late-arriving older version cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, folder, _TABLE_SCHEMA, BAR_KEY, by_time="bar_ts", folder_months=12
        )

    def read(self) -> DataFrame:
        """Return the current EMA and MACD values."""
        return filter_bars_with_close(self.table.read()).drop("bar_id")

    def merge(self, daily_bars: DataFrame, load: str) -> None:
        """Merge new, late-arriving and revised bars into the table."""
        if self.table.has(load):
            return
        bars = get_latest_bars(daily_bars.select(_DAILY_BAR_COLUMNS))
        if self.table.version():
            bars = self._from_first_change(bars)
        else:
            bars = bars.withColumns(
                {name: lit(None).cast("double") for name in ("ema_12", "ema_26")}
            )

        bars = checkpointed(bars.withColumn("is_seed", col("ema_12").isNotNull()))
        ema_inputs = coalesce("ema_12", "close"), coalesce("ema_26", "close")
        indicators = transform_series(
            filter_bars_with_close(bars),
            ["bar_ts"],
            lambda series: with_macd(series, *ema_inputs),
        )
        tombstones = bars.filter(col("close").isNull())
        self.table.upsert(
            indicators.filter(~col("is_seed")).unionByName(
                tombstones, allowMissingColumns=True
            ),
            load,
        )

    def _stored_from(self, incoming: DataFrame) -> DataFrame:
        """Read each symbol's stored rows from its first incoming day onwards, plus the last earlier row with a close.

        No stored row is read twice. Older partitions are scanned only if some symbol has no recent seed row.
        """
        first_days = checkpointed(
            incoming.groupBy("symbol").agg(F.min("bar_ts").alias("first_day"))
        )
        earliest_seconds = (
            first_days.agg(F.min(unix_seconds("first_day"))).first()[0] or 0
        )
        cutoff = timestamp_seconds(lit(earliest_seconds - _RECENT_DAYS * DAY_SECONDS))
        is_before = col("bar_ts") < col("first_day")

        def select_required_rows(stored: DataFrame, symbols: DataFrame) -> DataFrame:
            rows = stored.join(symbols, "symbol").filter(
                ~is_before | col("close").isNotNull()
            )
            return get_top_row_per_key(
                rows.withColumn("day", when(~is_before, col("bar_ts"))),
                _SYMBOL_DAY_KEY,
                "bar_ts",
            )

        history = checkpointed(
            select_required_rows(self.table.read_between(cutoff, None), first_days)
        )
        unseeded = first_days.join(
            history.filter(is_before).select("symbol"), "symbol", "left_anti"
        )
        if not unseeded.isEmpty():
            history = history.unionByName(
                checkpointed(
                    select_required_rows(
                        self.table.read_between(None, cutoff), unseeded
                    )
                )
            )
        return history.drop("day", "first_day")

    def _from_first_change(self, incoming: DataFrame) -> DataFrame:
        """Return each changed symbol's bars from its earliest change onwards, plus the prior row to seed the EMAs."""
        incoming = checkpointed(incoming)
        stored = self._stored_from(incoming)
        stored_ids = stored.select(*BAR_KEY, col("bar_id").alias("stored_id"))
        is_newer = coalesce(col("bar_id") > col("stored_id"), lit(True))
        changed = (
            incoming.join(stored_ids, BAR_KEY, "left")
            .filter(is_newer)
            .select(_DAILY_BAR_COLUMNS)
        )

        history = stored.join(
            changed.groupBy("symbol").agg(F.min("bar_ts").alias("first_change")),
            "symbol",
        )
        is_before = col("bar_ts") < col("first_change")
        unchanged = filter_bars_with_close(history.filter(is_before)).select(
            *_DAILY_BAR_COLUMNS, "ema_12", "ema_26"
        )
        seeds = get_top_row_per_key(unchanged, ["symbol"], "bar_ts")
        to_recompute = get_latest_versions(
            history.filter(~is_before).select(_DAILY_BAR_COLUMNS).unionByName(changed),
            BAR_KEY,
            "bar_id",
        )
        return seeds.unionByName(to_recompute, allowMissingColumns=True)
