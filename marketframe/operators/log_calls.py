"""Resolve a batch of log writes as if the calls were applied sequentially in ``call_id`` order.

Only the first valid start and the last completion of each request matter. Both are computed as aggregates, so
a request's calls never need to be sorted or collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from marketframe.functions.ids import stable_uuid
from marketframe.operators.partitioning import salted_left_join

START = "start"
COMPLETE = "complete"
POINT = "point"


def _valid_start_id() -> Column:
    return when((col("call_type") == START) & col("url").isNotNull(), col("call_id"))


def _get_effective_calls(calls: DataFrame, *completion_columns: str) -> DataFrame:
    """Return each request's first valid ``start`` and the given columns of its last ``completion``."""
    completion_id = when(col("call_type") == COMPLETE, col("call_id"))
    return (
        calls.filter(col("call_type").isin(START, COMPLETE))
        .groupBy("request_id")
        .agg(
            min_by(struct("call_id", "called_at", "url"), _valid_start_id()).alias(
                "start"
            ),
            max_by(struct("call_id", *completion_columns), completion_id).alias(
                "completion"
            ),
        )
    )


def build_request_upserts(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the log rows to upsert: the final state of each request that the calls insert or complete."""
    start = col("start")
    completion = col("completion")
    is_stored = col("request_time").isNotNull()
    has_valid_completion = completion.isNotNull() & (
        is_stored | (completion["call_id"] > start["call_id"])
    )
    updated_columns = {
        "request_time": coalesce("request_time", start["called_at"]),
        "response_time": when(has_valid_completion, completion["called_at"]),
        "url": coalesce("url", start["url"]),
        "http_response": when(has_valid_completion, completion["payload"]),
    }
    return (
        _get_effective_calls(calls, "called_at", "payload")
        .withColumnRenamed("request_id", "id")
        .join(log.drop("response_time", "http_response"), "id", "left")
        .filter(has_valid_completion | (~is_stored & start.isNotNull()))
        .withColumns(updated_columns)
        .select(log.columns)
    )


def _with_request_known(
    log: DataFrame, calls: DataFrame, *call_types: str
) -> DataFrame:
    """Filter calls by type and add ``is_known``: whether the request exists when the call is applied."""
    stored_requests = log.select(
        col("id").alias("request_id"), lit(True).alias("is_stored")
    )
    valid_starts = calls.select(
        "request_id", _valid_start_id().alias("start_id")
    ).dropna()
    requests = (
        stored_requests.unionByName(valid_starts, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(F.max("is_stored").alias("is_stored"), F.min("start_id").alias("start_id"))
    )
    filtered_calls = calls.filter(col("call_type").isin(*call_types))
    is_known = coalesce(col("is_stored"), col("start_id") < col("call_id"), lit(False))
    return salted_left_join(filtered_calls, requests, ["request_id"], "call_id").select(
        *calls.columns, is_known.alias("is_known")
    )


def find_rejected_request_calls(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Return rejected start calls and ignored completion calls, each with a ``reason``."""
    is_start = col("call_type") == START
    is_known = col("is_known")
    reason = (
        when(is_start & col("url").isNull(), "start without a url")
        .when(is_start & is_known, "start of a known id")
        .when(~is_start & ~is_known, "completion of an unknown id")
    )
    validated_calls = _with_request_known(log, calls, START, COMPLETE).withColumn(
        "reason", reason
    )
    return validated_calls.filter(col("reason").isNotNull()).drop("is_known")


def validate_points(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Convert point calls to data points with an ``outcome``: ``orphan``, ``incomplete`` or ``stored``.

    Only stored points are assigned an id.
    """
    outcome = (
        when(~col("is_known"), "orphan")
        .when(col("data_point_type").isNull() | col("payload").isNull(), "incomplete")
        .otherwise("stored")
    )
    point_id = stable_uuid(
        "point", col("call_id"), col("request_id"), unix_micros("called_at")
    )
    return _with_request_known(log, calls, POINT).select(
        "call_id",
        outcome.alias("outcome"),
        when(outcome == "stored", point_id).alias("id"),
        col("request_id").alias("id_request"),
        "data_point_type",
        col("payload").alias("data_point"),
        col("called_at").alias("created_at"),
    )


def get_request_status(calls: DataFrame) -> DataFrame:
    """Return the state of each request in ``calls``: ``no_start``, ``open`` or ``completed``. Supports streaming."""
    start = col("start")
    completion = col("completion")
    has_valid_completion = completion["call_id"] > start["call_id"]
    response_time = when(has_valid_completion, completion["called_at"])
    return _get_effective_calls(calls, "called_at").select(
        "request_id",
        when(start.isNull(), "no_start")
        .when(has_valid_completion, "completed")
        .otherwise("open")
        .alias("state"),
        start["url"].alias("url"),
        start["called_at"].alias("request_time"),
        response_time.alias("response_time"),
        (unix_micros(response_time) - unix_micros(start["called_at"])).alias(
            "latency_micros"
        ),
    )
