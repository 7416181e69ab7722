"""Queries on fetch tasks and the vendor's recorded pages."""

import json
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_array_length, to_json

from marketframe.operators.fetch_tasks import plan_requests
from marketframe.operators.hooks import Hooks, Request, run_hooks
from marketframe.plans import ingest
from marketframe.sources.tables import read_table
from marketframe.sources.vendor import RecordedPages
from marketframe.storage.scratch import scratch_folder


def _read_recorded_fetch(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, RecordedPages]:
    return read_table(spark, folder, "fetch_tasks"), RecordedPages(
        read_table(spark, folder, "vendor_pages")
    )


def logged_pages(requests: DataFrame) -> DataFrame:
    """Return the logged requests with their page IDs and response record counts."""
    record_count = json_array_length("http_response").alias("record_count")
    return requests.select(
        "page_id",
        "id",
        "request_time",
        "response_time",
        "url",
        "http_response",
        record_count,
    )


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fetch task's first request URL, or the validation error that prevents fetching it."""
    return plan_requests(read_table(spark, folder, "fetch_tasks")).select(
        "task_id", "url", "problem"
    )


def paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's records in page order as JSON strings. Tasks with incomplete pagination are reported."""
    scan = ingest.scan_tasks(
        *_read_recorded_fetch(spark, folder),
        scratch_folder(spark, "scan"),
        allow_partial=True,
    )
    return scan.records.withColumn("record", to_json("record"))


def resume_stopped_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's pagination progress and resume token. Incomplete tasks are written to a new task list."""
    scan = ingest.scan_tasks(
        *_read_recorded_fetch(spark, folder),
        scratch_folder(spark, "resume"),
        allow_partial=True,
    )
    return scan.progress.select(
        "task_id",
        "state",
        "resume_token",
        "pages_read",
        "stray_pages",
        "failed_attempts",
    )


def ingest_pages_to_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the recorded pages into a new request log, with one row per page request containing its records."""
    output_dir = scratch_folder(spark, "ingest")
    request_log = ingest.ingest_to_log(
        *_read_recorded_fetch(spark, folder),
        f"{output_dir}/log",
        "recorded pages",
        output_dir,
    )
    return logged_pages(request_log.requests.read())


def ingest_record_points(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the recorded pages, also logging each record as a data point under its request, and return the points."""
    output_dir, (tasks, source) = scratch_folder(spark, "ingest"), _read_recorded_fetch(
        spark, folder
    )
    request_log = ingest.ingest_to_log(
        tasks,
        source,
        f"{output_dir}/log",
        "recorded pages",
        output_dir,
        with_points=True,
    )
    return request_log.points.read()


def export_trades_quotes_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export trades and quotes to JSON files and summarize each task's exported records and completeness."""
    run_time = datetime.now(timezone.utc)
    return ingest.export_ticks(
        *_read_recorded_fetch(spark, folder), run_time, scratch_folder(spark, "export")
    )


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every successfully fetched page into typed trade, quote and bar records."""
    return ingest.unpack_to_records(
        read_table(spark, folder, "vendor_pages"), scratch_folder(spark, "records")
    )


def _get_record_field(record: Any, name: str, default: str | None = None) -> str | None:
    value = record.get(name) if isinstance(record, dict) else None
    if value is None:
        return default
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def _get_record_time(request: Request, record: Any) -> str | None:
    return _get_record_field(record, "timestamp" if request.kind == "quotes" else "t")


# Hooks that trace a fetch: each request's URL, each record's ID and timestamp, and each page's record count.
TRACING_HOOKS = Hooks(
    before_page=lambda url: url,
    before_record=lambda request, record: _get_record_field(record, "i", "unknown"),
    after_record=_get_record_time,
    after_page=lambda request, records: len(records),
)


def record_hooks(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the recorded fetch by running hooks before and after every page and record."""
    tasks, source = _read_recorded_fetch(spark, folder)
    return run_hooks(source.fetch(tasks), tasks, TRACING_HOOKS)
