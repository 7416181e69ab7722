"""Ingest jobs that run fetch tasks against a page source and produce records, request log entries or JSON files."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from marketframe.functions.clock import parse_zoned_instant
from marketframe.operators.fetch_tasks import (
    DEFAULT_PAGE_LIMIT,
    make_tasks,
    slice_tasks,
)
from marketframe.operators.page_chains import (
    resolve_page_chains,
    filter_incomplete_tasks,
)
from marketframe.operators.pages import record_time, responses_to_points, unpack_pages
from marketframe.operators.trades import normalize_trade_columns
from marketframe.plans.request_log import RequestLog
from marketframe.sources import json_files
from marketframe.sources.vendor import PageSource
from marketframe.storage.folders import find_unused_path
from marketframe.storage.outputs import (
    quarantine_rejected,
    run_concurrently,
    write_findings,
)
from marketframe.storage.scratch import checkpointed, scratch_folder

TICK_KINDS = ("trades", "quotes")


class IncompleteFetchError(RuntimeError):
    """Raised when pagination stops early for some tasks, leaving their records incomplete."""


class Scan(NamedTuple):
    """The result of a fetch: its ``records`` and per-task ``progress``."""

    records: DataFrame
    progress: DataFrame


def scan_tasks(
    tasks: DataFrame, source: PageSource, output: str, allow_partial: bool = False
) -> Scan:
    """Read every task's records in order.

    Incomplete tasks are written to ``output/unfinished_tasks`` and can be passed as the tasks of any job in this
    module to resume them. They also raise :class:`IncompleteFetchError` unless ``allow_partial`` is set.
    """
    chains = resolve_page_chains(tasks, source.fetch(tasks))
    progress = checkpointed(chains.progress())
    report_path = f"{output}/unfinished_tasks"
    incomplete_count = write_findings(
        filter_incomplete_tasks(progress), report_path, "fetch tasks did not finish"
    )
    if incomplete_count and not allow_partial:
        raise IncompleteFetchError(
            f"{incomplete_count} fetch tasks did not finish; see {report_path}"
        )
    records = chains.records()
    if "next_start" in tasks.columns:
        is_in_slice = coalesce(
            parse_zoned_instant(col("record_time")) < col("next_start"), lit(True)
        )
        slices = tasks.select("task_id", "start_ts", "next_start")
        records = records.join(slices, "task_id").filter(is_in_slice).drop("next_start")
    return Scan(records, progress)


def _slice_unless_resuming(
    tasks: DataFrame, slice_length: timedelta | None
) -> DataFrame:
    """Slice tasks unless they resume from a page token, which is only valid for its original time range."""
    return (
        slice_tasks(tasks, slice_length)
        if slice_length and "resume_token" not in tasks.columns
        else tasks
    )


def scan_symbols(
    spark: SparkSession,
    source: PageSource,
    symbols: list[str] | DataFrame,
    kind: str,
    start: datetime,
    end: datetime,
    page_limit: int = DEFAULT_PAGE_LIMIT,
    timeframe: str | None = None,
    slice_length: timedelta | None = None,
) -> DataFrame:
    """Fetch all trades, quotes or bars for the symbols in a time range, raising if the result is incomplete.

    With ``slice_length``, the range is fetched in parallel slices. Sort by the slice's ``start_ts``, ``page_number``
    and ``position`` to put a symbol's records in time order. To scan recorded pages, use ``ReplayedPages``.
    """
    full_range_tasks = make_tasks(
        spark, symbols, kind, start, end, page_limit, timeframe
    )
    tasks = slice_tasks(
        full_range_tasks, slice_length or end - start + timedelta(seconds=1)
    )
    return scan_tasks(tasks, source, scratch_folder(spark, "scan")).records


def ingest_to_log(
    tasks: DataFrame,
    source: PageSource,
    log_folder: str,
    load: str,
    output: str,
    with_points: bool = False,
    slice_length: timedelta | None = None,
) -> RequestLog:
    """Log each request of a fetch with its response, and report open requests in the load's time range to ``output``.

    ``with_points`` also logs each record as a data point of its request. With ``slice_length``, long ranges are
    fetched in parallel slices.
    """
    log = RequestLog(tasks.sparkSession, log_folder)
    tasks = _slice_unless_resuming(tasks, slice_length)
    if not log.requests.has(load):
        log.add_pages(source.fetch(tasks), tasks, load)
    if with_points:
        log.points.append(responses_to_points(log.requests.read_load(load)), load)
    report_path = find_unused_path(log.spark, f"{output}/open_requests")
    run_concurrently(
        log.spark,
        lambda: log.requests.check_unique(load),
        lambda: write_findings(
            log.open_requests(load), report_path, "requests are open"
        ),
    )
    return log


def export_ticks(
    tasks: DataFrame,
    source: PageSource,
    run_time: datetime,
    output: str,
    slice_length: timedelta | None = None,
) -> DataFrame:
    """Write trades and quotes as JSON to ``ticks_RUN_TIME/kind=KIND`` and return a per-task summary of the files.

    With ``slice_length``, long ranges are fetched in parallel slices, each of which counts as a task.
    """
    spark = tasks.sparkSession
    tick_tasks = _slice_unless_resuming(
        tasks.filter(col("kind").isin(*TICK_KINDS)), slice_length
    )
    scan = scan_tasks(
        tick_tasks,
        source,
        json_files.run_folder_path(output, "report", run_time),
        allow_partial=True,
    )
    folder = json_files.run_folder_path(output, "ticks", run_time)
    json_files.write_records(scan.records, folder)

    position_and_time = struct(
        "page_number", "position", record_time(col("record"), col("kind")).alias("time")
    )
    export_stats = (
        json_files.read_records(spark, folder)
        .groupBy("task_id")
        .agg(
            count("*").alias("records"),
            F.min(position_and_time).alias("first"),
            F.max(position_and_time).alias("last"),
        )
    )
    return scan.progress.join(export_stats, "task_id", "left").select(
        "task_id",
        "symbol",
        "kind",
        (col("state") == "complete").alias("complete"),
        zeroifnull("records").alias("record_count"),
        col("first.time").alias("first_time"),
        col("last.time").alias("last_time"),
    )


def unpack_to_records(pages: DataFrame, output: str) -> DataFrame:
    """Write typed records for all pages with a response, quarantining pages whose body cannot be parsed."""
    return quarantine_rejected(unpack_pages(pages), output).accepted


def import_trades(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Read files that each contain a JSON array of one symbol's trades, and report unreadable files."""
    normalized = normalize_trade_columns(json_files.read_trade_arrays(spark, folder))
    columns = [
        "symbol",
        "trade_id",
        "trade_ts",
        "price",
        "size",
        "exchange",
        "tape",
        "conditions",
    ]
    trades = quarantine_rejected(
        normalized.select(*columns, "file", "reason"), f"{output}/trades"
    )
    unreadable_files = trades.rejected.select("symbol", "file", "reason").distinct()
    write_findings(
        unreadable_files, f"{output}/unreadable_files", "trade files cannot be read"
    )
    return trades.accepted.select(columns)
