"""A Parquet table that applies appends, upserts and deletes as named, atomic, idempotent loads.

Each load writes its rows to a new folder and then commits to the table's ``LoadLog``. Readers see only committed
folders, so partial writes are never visible, and a load that is already committed is skipped. Write cost scales with
the size of the load rather than the table. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    lit,
    month,
    timestamp_micros,
    unix_date,
    unix_micros,
    year,
)
from pyspark.sql.types import DateType, StructType

from marketframe.functions.clock import local_date
from marketframe.operators.versions import get_latest_versions
from marketframe.storage import folders
from marketframe.storage.load_log import APPEND, UPSERT, Load, LoadLog
from marketframe.storage.outputs import SMALL_ROW_GROUPS

# Number of recent loads at the same compaction level that are compacted into one.
COMPACTION_THRESHOLD = 16

_COMPACTION_PREFIX = "fold through "


class KeyedTable:
    """A Parquet table at ``path``. Its ``keys`` must be non-null, and unique unless the table is append-only.

    ``by_time`` names a non-null date or timestamp column whose value never changes for a key. If set, rows are sorted
    by it and partitioned into periods of ``folder_months``, so time-range reads can prune partitions and row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        by_time: str | None = None,
        folder_months: int = 1,
        large_rows: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.by_time = by_time
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._folder_months = folder_months
        self._large_rows = large_rows
        self._log = LoadLog(spark, path)

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        folders.make_folder(self.spark, self.path)

    def version(self) -> int:
        """Return the table version, which is the number of committed loads."""
        return self._log.latest()

    def has(self, load_name: str) -> bool:
        """Return whether the named load has been committed."""
        return self._log.named(load_name) is not None

    def last_load(self) -> str | None:
        """Return the name of the latest load excluding compactions, or None if there is none."""
        names = (
            self._log.numbered(number).name for number in range(self.version(), 0, -1)
        )
        return next(
            (name for name in names if not name.startswith(_COMPACTION_PREFIX)), None
        )

    def append(self, rows: DataFrame, load_name: str) -> None:
        """Append rows without checking for existing keys."""
        self._apply(APPEND, rows, load_name)

    def upsert(self, rows: DataFrame, load_name: str) -> None:
        """Insert rows, replacing any existing row with the same key."""
        self._apply(UPSERT, rows, load_name)

    def delete(self, rows: DataFrame, load_name: str) -> None:
        """Delete rows by writing tombstones from their key and time columns only; :meth:`compact` reclaims space."""
        null_columns = {
            name: lit(None)
            for name in self.schema.names
            if name not in (*self.keys, self.by_time)
        }
        self._apply(
            UPSERT, rows.withColumns({**null_columns, "_deleted": lit(True)}), load_name
        )

    def replace(self, rows: DataFrame, load_name: str) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._apply(APPEND, rows, load_name, replaced=self._current())

    def compact(self) -> None:
        """Compact the whole table into a single load for the best read performance."""
        if len(active_loads := self._current()) > 1:
            self._fold(active_loads)

    def fold_recent(self, count: int = COMPACTION_THRESHOLD) -> None:
        """Run tiered compaction, merging ``count`` recent same-level loads at a time without rewriting older ones."""
        while (
            len(recent := self._current()[-count:]) == count
            and recent[0].times_folded == recent[-1].times_folded
        ):
            self._fold(recent)

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot ``before`` a named load. Later loads do not affect it."""
        return self._visible(self._current(before))

    def read_between(self, start: Column | None, end: Column | None) -> DataFrame:
        """Return the rows in the time range ``[start, end)``. None leaves that side unbounded."""
        time_col, period_col, predicate = col(self.by_time), col("_period"), lit(True)
        if start is not None:
            predicate &= (time_col >= start) & (period_col >= self._period(start))
        if end is not None:
            predicate &= (time_col < end) & (period_col <= self._period(end))
        return self._visible(self._current(), lambda df: df.filter(predicate))

    def read_around(self, times_df: DataFrame) -> DataFrame:
        """Return the rows in both the time range and the partitions covered by ``by_time`` in ``times_df``."""
        predicate = self._around(times_df)
        return self._visible(self._current(), lambda df: df.filter(predicate))

    def read_matching(
        self, lookup_df: DataFrame, before: str | None = None
    ) -> DataFrame:
        """Semi-join the table with ``lookup_df``, whose columns must be a subset of the keys and ``by_time``."""
        loads = self._current(before)
        time_filter = (
            self._around(lookup_df)
            if loads and self.by_time in lookup_df.columns
            else lit(True)
        )
        return self._visible(
            loads,
            lambda df: df.filter(time_filter).join(
                lookup_df, lookup_df.columns, "left_semi"
            ),
        )

    def new_among(self, rows: DataFrame, before: str | None = None) -> DataFrame:
        """Return the ``rows`` whose key is not in the table, or was not in it ``before`` a named load."""
        if not self._current(before):
            return rows
        return rows.join(
            self.read_matching(self._addresses(rows), before), self.keys, "left_anti"
        )

    def read_load(self, load_name: str) -> DataFrame:
        """Return the rows written by the named load."""
        load = self._log.named(load_name)
        return self._visible([load] if load else [])

    def read_changes(self, after: int, through: int) -> DataFrame:
        """Return the rows written in versions ``(after, through]``, plus any older rows compacted with them."""
        return self._visible(
            [load for load in self._log.stack(through) if load.number > after]
        )

    def check_unique(self, load_name: str | None = None) -> None:
        """Fail if a key, or a key that one load wrote, is stored more than once."""
        is_full_scan = load_name is None or len(self._current()) == 1
        df = (
            self.read()
            if is_full_scan
            else self.read_matching(self._addresses(self.read_load(load_name)))
        )
        if duplicate := df.groupBy(self.keys).count().filter(col("count") > 1).first():
            raise ValueError(
                f"{self.path} holds a key more than once: {duplicate.asDict()}"
            )

    def unused_folders(self) -> list[str]:
        """List folders of superseded loads and aborted writes, for a retention job to delete while no writer runs."""
        active_folders = {f"_attempt={load.attempt}" for load in self._current()}
        names = folders.list_names(self.spark, f"{self.path}/rows")
        return [
            f"{self.path}/rows/{name}" for name in names if name not in active_folders
        ]

    def _addresses(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            [name for name in self.schema.names if name in (*self.keys, self.by_time)]
        )

    def _period(self, time_col: Column) -> Column:
        """Return the partition value for a date or timestamp: the first month of its period, as ``yyyyMM``."""
        day = (
            time_col
            if self.schema[self.by_time].dataType == DateType()
            else local_date(time_col, "UTC")
        )
        return year(day) * 100 + month(day) - (month(day) - 1) % self._folder_months

    def _around(self, times_df: DataFrame) -> Column:
        """Build a time filter from literals for pushdown. Bounds are epoch values to avoid time zone conversion."""
        time_col = col(self.by_time)
        is_date = self.schema[self.by_time].dataType == DateType()
        to_epoch, from_epoch = (
            (unix_date, date_from_unix_date)
            if is_date
            else (unix_micros, timestamp_micros)
        )
        bounds = F.min(to_epoch(time_col)), F.max(to_epoch(time_col))
        periods, start, end = times_df.agg(
            collect_set(self._period(time_col)), *bounds
        ).first()
        if not periods:
            return lit(False)
        return col("_period").isin(sorted(periods)) & time_col.between(
            from_epoch(lit(start)), from_epoch(lit(end))
        )

    def _current(self, before: str | None = None) -> list[Load]:
        """Return the active loads, oldest first, either now or ``before`` a named load."""
        cutoff_load = None if before is None else self._log.named(before)
        return self._log.stack(
            cutoff_load.number - 1 if cutoff_load else self.version()
        )

    def _fold(self, loads: Sequence[Load]) -> None:
        """Compact ``loads`` into one, retaining tombstones only if older loads are still active."""
        name = f"{_COMPACTION_PREFIX}{loads[-1].number}"
        is_append_only = all(load.action == APPEND for load in loads)
        if loads[0].below and not is_append_only:
            self._apply(UPSERT, self._combine(loads), name, replaced=loads)
        else:
            self._apply(APPEND, self._visible(loads), name, replaced=loads)

    def _apply(
        self, action: str, rows: DataFrame, name: str, replaced: Sequence[Load] = ()
    ) -> None:
        if self.has(name):
            return
        version = self.version()
        parent_version, level = (
            (replaced[0].below, replaced[0].times_folded + 1)
            if replaced
            else (version, 0)
        )
        load = Load(version + 1, action, parent_version, level, uuid.uuid4().hex, name)
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema),
            (col("_deleted") if "_deleted" in rows.columns else lit(False)).alias(
                "_deleted"
            ),
            lit(load.number).alias("_load"),
        )
        writer = rows.write
        if self.by_time:
            # Appends are roughly time-ordered, so a few extra files cost less than a shuffle. Compaction merges them.
            period_df = rows.withColumn("_period", self._period(col(self.by_time)))
            output_df = (
                period_df
                if action == APPEND and not replaced
                else period_df.hint("rebalance", "_period")
            )
            writer = output_df.sortWithinPartitions(
                "_period", self.by_time
            ).write.partitionBy("_period")
        options = SMALL_ROW_GROUPS if self._large_rows else {}
        writer.options(**options).parquet(f"{self.path}/rows/_attempt={load.attempt}")
        self._log.commit(load)

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_load", "integer")
        )
        schema.add("_attempt", "string")
        if self.by_time:
            schema.add("_period", "integer")
        if not loads:
            return (
                self.spark.range(0)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        paths = [f"{self.path}/rows/_attempt={load.attempt}" for load in loads]
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/rows")
            .parquet(*paths)
        )

    def _combine(
        self,
        loads: Sequence[Load],
        scan_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Merge loads, keeping tombstones. Leading appends cannot conflict, so only later loads are deduplicated."""
        base_loads = (
            list(takewhile(lambda load: load.action == APPEND, loads)) or loads[:1]
        )
        columns = [*self.schema.names, "_deleted"]
        base_df = scan_filter(self._scan(base_loads)).select(columns)
        if len(base_loads) == len(loads):
            return base_df
        changes = scan_filter(self._scan(loads[len(base_loads) :])).select(
            *columns, "_load"
        )
        latest_df = (
            changes
            if len(loads) == len(base_loads) + 1
            else get_latest_versions(changes, self.keys, "_load")
        )
        return base_df.join(
            changes.select(self.keys), self.keys, "left_anti"
        ).unionByName(latest_df.drop("_load"))

    def _visible(
        self,
        loads: Sequence[Load],
        scan_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        return (
            self._combine(loads, scan_filter)
            .filter(~col("_deleted"))
            .select(self.schema.names)
        )
