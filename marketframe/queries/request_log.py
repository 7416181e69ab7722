"""Queries that read and update the request log."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from marketframe.operators import log_reads
from marketframe.operators.log_calls import find_rejected_request_calls
from marketframe.operators.partitioning import salted_left_join
from marketframe.plans.request_log import RequestLog
from marketframe.sources.tables import read_table
from marketframe.storage.scratch import scratch_folder

PURGE_BEFORE = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _read_log_and_points(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "http_request_log"), read_table(
        spark, folder, "data_points"
    )


def _read_log_and_calls(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "http_request_log"), read_table(
        spark, folder, "log_calls"
    )


def merge_log_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request log with pending start and completion calls merged in."""
    log = RequestLog(spark, scratch_folder(spark, "log"))
    log.take_over(read_table(spark, folder, "http_request_log"))
    log.apply_calls(read_table(spark, folder, "log_calls"), "pending calls")
    return log.requests.read().drop("page_id")


def refused_log_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending start and completion calls that would be rejected, with the reason for each."""
    return find_rejected_request_calls(*_read_log_and_calls(spark, folder))


def append_data_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of appending each pending data point, with its request's resulting point count."""
    log = RequestLog(spark, scratch_folder(spark, "log"))
    log.points.append(read_table(spark, folder, "data_points"), "history")
    requests, calls = _read_log_and_calls(spark, folder)
    outcomes = log.append_points(calls, "pending calls", requests)
    with_counts = salted_left_join(
        outcomes,
        log.points.read().groupBy("id_request").count(),
        ["id_request"],
        "call_id",
    )
    return with_counts.select(
        *outcomes.columns, zeroifnull("count").alias("points_of_request")
    )


def cascade_purge(
    spark: SparkSession, folder: str, before: datetime = PURGE_BEFORE
) -> DataFrame:
    """Cascade-delete old requests from a copy of the log and return the remaining requests and data points."""
    log = RequestLog(spark, scratch_folder(spark, "log"))
    log.take_over(*_read_log_and_points(spark, folder))
    log.purge(before, "purge")
    requests = log.requests.read().select(
        lit("http_request_log").alias("table_name"),
        "id",
        col("request_time").alias("logged_at"),
    )
    points = log.points.read().select(
        lit("data_points").alias("table_name"),
        "id",
        "id_request",
        col("created_at").alias("logged_at"),
    )
    return points.unionByName(requests, allowMissingColumns=True)


def request_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the endpoint and query parameters from each vendor request URL."""
    return log_reads.classify_requests(
        read_table(spark, folder, "http_request_log").select("id", "url")
    ).drop("url")


def log_entry_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored requests referenced by pending calls and decode their responses."""
    request_ids = read_table(spark, folder, "log_calls").select("request_id")
    return log_reads.look_up_requests(
        read_table(spark, folder, "http_request_log"), request_ids
    )


def recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recent requests."""
    return log_reads.get_latest_requests(read_table(spark, folder, "http_request_log"))


def request_trade_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's trade points, numbered in the order they were logged."""
    points = log_reads.list_points(
        read_table(spark, folder, "data_points"), point_type="trade"
    )
    return points.select("id", "id_request", "position", "data_point", "created_at")


def request_with_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request with all its data points nested in chronological order."""
    return log_reads.nest_points(*_read_log_and_points(spark, folder))


def request_points_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored requests referenced by pending calls, with their data points in chronological order."""
    request_ids = read_table(spark, folder, "log_calls").select("request_id")
    return log_reads.nest_points(*_read_log_and_points(spark, folder), request_ids)


def request_point_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Nest each request's data points in chunks of 1,000, to handle requests too large for one row."""
    return log_reads.nest_points_in_parts(*_read_log_and_points(spark, folder))


def decode_data_points(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the mixed-schema JSON data points into columns."""
    return log_reads.decode_points(read_table(spark, folder, "data_points"))


def log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stored or pending request has exactly one start and one completion."""
    return log_reads.audit_requests(*_read_log_and_calls(spark, folder))


def reconcile_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and duplicate trades for each request that has trade points."""
    return log_reads.reconcile_trades(*_read_log_and_points(spark, folder))
