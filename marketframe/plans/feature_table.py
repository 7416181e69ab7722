"""A persisted table of intraday features, updated incrementally from the request log."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.functions.urls import VENDOR_URL
from marketframe.market import NEW_YORK, OHLCV, SESSION_KEYS, MarketHours
from marketframe.operators.features import (
    get_next_session_closes,
    get_session_closes,
    with_session_features,
)
from marketframe.operators.logged_bars import (
    parse_bar_responses,
    deduplicate_session_bars,
)
from marketframe.operators.versions import get_top_row_per_key
from marketframe.plans.intraday import FEATURE_TIMEFRAME
from marketframe.plans.request_log import RequestLog
from marketframe.schemas import INTRADAY_FEATURES
from marketframe.storage.folders import find_unused_path
from marketframe.storage.keyed_table import KeyedTable
from marketframe.storage.outputs import run_concurrently
from marketframe.storage.scratch import checkpointed

_BAR_KEY = [*SESSION_KEYS, "bar_ts"]
_BAR_COLUMNS = [
    *_BAR_KEY,
    "trade_time",
    "id",
    "response_time",
    *OHLCV,
    "number_of_trades",
]
_CLOSES_SCHEMA = "symbol string, trade_date date, close_at_4pm double"
_NEXT_CLOSE_COLUMN = "next_day_close_at_4pm"

# Incremental loads from the request log are named after the start and end log versions they cover.
_LOG_LOAD_PREFIX = "log versions "


class FeatureTable:
    """Intraday features stored in ``folder``. Load cost scales with the affected sessions, not the full history.

    Rows store their response time, so revisions can be resolved without reparsing older responses. An auxiliary
    table with one closing price per session identifies the earlier sessions whose next close needs updating.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeframe: str = FEATURE_TIMEFRAME,
        hours: MarketHours = NEW_YORK,
        base_url: str = VENDOR_URL,
    ):
        self.spark, self.folder = spark, folder
        self.timeframe = timeframe
        self.hours = hours
        self.base_url = base_url
        schema = f"{INTRADAY_FEATURES}, response_time timestamp"
        self.features = KeyedTable(
            spark, f"{folder}/features", schema, _BAR_KEY, by_time="trade_date"
        )
        self.closes = KeyedTable(
            spark, f"{folder}/closes", _CLOSES_SCHEMA, SESSION_KEYS
        )

    def read(self) -> DataFrame:
        """Return the current features."""
        return self.features.read().drop("response_time")

    def follow(self, log: RequestLog) -> None:
        """Merge the request log's changes since the last call, without rereading older responses."""
        incomplete_load = self._stopped_load()
        log_version = log.requests.version()
        if incomplete_load and incomplete_load.startswith(_LOG_LOAD_PREFIX):
            start_version, end_version = map(int, incomplete_load.split()[-2:])
            self.merge(
                log.requests.read_changes(start_version, end_version), incomplete_load
            )
        last_load = self.features.last_load() or ""
        merged_version = (
            int(last_load.split()[-1]) if last_load.startswith(_LOG_LOAD_PREFIX) else 0
        )
        if merged_version < log_version:
            self.merge(
                log.requests.read_changes(merged_version, log_version),
                f"{_LOG_LOAD_PREFIX}{merged_version} {log_version}",
            )

    def _stopped_load(self) -> str | None:
        """Return the name of the load committed to only one of the two tables, if any."""
        last_loads = filter(
            None, (table.last_load() for table in (self.features, self.closes))
        )
        return next(
            (
                load
                for load in last_loads
                if not (self.features.has(load) and self.closes.has(load))
            ),
            None,
        )

    def merge(self, log_rows: DataFrame, load: str) -> None:
        """Merge log rows, which may arrive out of order. All affected sessions are updated atomically.

        Invalid bars are quarantined under the table's ``rejected_bars``, in one folder per load.
        """
        if self.features.has(load) and self.closes.has(load):
            return
        if (incomplete_load := self._stopped_load()) not in (None, load):
            raise RuntimeError(
                f"the load {incomplete_load!r} stopped midway; run it again before {load!r}"
            )

        rejects_path = find_unused_path(
            self.spark,
            f"{self.folder}/rejected_bars/load={quote(load, safe='')}/attempt",
        )
        parsed = parse_bar_responses(log_rows, self.timeframe, self.base_url)
        bars = checkpointed(
            deduplicate_session_bars(parsed, self.hours, rejects_path).select(
                _BAR_COLUMNS
            )
        )
        prior_load_count = self.features.version() - int(self.features.has(load))
        if prior_load_count:
            bars, closes, next_closes = self._with_stored(bars, load)
        else:
            closes = get_session_closes(bars, self.hours)
            next_closes = get_next_session_closes(closes)
        features = with_session_features(bars, self.hours).join(
            next_closes, SESSION_KEYS, "left"
        )
        run_concurrently(
            self.spark,
            lambda: self.features.upsert(features, load),
            lambda: self.closes.upsert(closes, load),
        )

    def _with_stored(
        self, new_bars: DataFrame, load: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return all bars of the affected sessions, the closes that may have changed, and the sessions' next closes."""
        incoming_sessions = checkpointed(new_bars.select(SESSION_KEYS).distinct())
        stored_bars = self.features.read_matching(
            incoming_sessions, before=load
        ).select(_BAR_COLUMNS)
        # Break ties on response time and request id in favour of the incoming row, which is the later completion.
        versions = stored_bars.withColumn("is_new", lit(False)).unionByName(
            new_bars.withColumn("is_new", lit(True))
        )
        bars = checkpointed(
            get_top_row_per_key(
                versions, _BAR_KEY, "response_time", "id", "is_new"
            ).select(_BAR_COLUMNS)
        )

        closes = get_session_closes(bars, self.hours)
        stored_closes = self.closes.read_matching(
            incoming_sessions.select("symbol"), before=load
        )
        all_closes = stored_closes.join(
            incoming_sessions, SESSION_KEYS, "left_anti"
        ).unionByName(closes)
        stored_next_closes = get_next_session_closes(stored_closes).withColumnRenamed(
            _NEXT_CLOSE_COLUMN, "as_stored"
        )
        next_closes = checkpointed(
            get_next_session_closes(all_closes)
            .join(stored_next_closes, SESSION_KEYS, "left")
            .join(
                incoming_sessions.withColumn("is_touched", lit(True)),
                SESSION_KEYS,
                "left",
            )
            .filter(
                col("is_touched")
                | ~col(_NEXT_CLOSE_COLUMN).eqNullSafe(col("as_stored"))
            )
        )
        stale_sessions = next_closes.filter(col("is_touched").isNull()).select(
            SESSION_KEYS
        )
        bars = bars.unionByName(
            self.features.read_matching(stale_sessions, before=load).select(
                _BAR_COLUMNS
            )
        )
        return bars, closes, next_closes.select(*SESSION_KEYS, _NEXT_CLOSE_COLUMN)
