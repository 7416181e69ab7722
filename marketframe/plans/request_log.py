"""The persisted request log: requests, their data points, and rejected writes.

Every change is a named, idempotent load. Rerunning a load, whether it completed or was interrupted, applies it
exactly once, and calls redelivered in a later load are skipped. Writes are ordered so that readers never see a
data point without its request.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.operators.log_calls import (
    build_request_upserts,
    validate_points,
    find_rejected_request_calls,
)
from marketframe.operators.pages import pages_to_requests
from marketframe.schemas import DATA_POINTS, LOG_CALLS, REQUEST_LOG
from marketframe.storage.folders import list_names
from marketframe.storage.keyed_table import KeyedTable
from marketframe.storage.outputs import run_concurrently
from marketframe.storage.scratch import checkpointed


class RequestLog:
    """The request log tables in ``folder``. Missing tables are created and existing rows are preserved."""

    def __init__(self, spark: SparkSession, folder: str):
        def get_or_create_table(
            name: str, schema: str, key: str, **options
        ) -> KeyedTable:
            table = KeyedTable(spark, f"{folder}/{name}", schema, [key], **options)
            table.create()
            return table

        self.spark = spark
        request_schema = f"{REQUEST_LOG}, page_id bigint"
        self.requests = get_or_create_table(
            "http_request_log",
            request_schema,
            "id",
            by_time="request_time",
            large_rows=True,
        )
        self.points = get_or_create_table(
            "data_points", DATA_POINTS, "id", by_time="created_at"
        )
        self.taken_calls = get_or_create_table(
            "taken_calls",
            "call_id bigint, called_at timestamp",
            "call_id",
            by_time="called_at",
        )
        self.refused_calls = get_or_create_table(
            "refused_calls", f"{LOG_CALLS}, reason string", "call_id", large_rows=True
        )
        self.refused_points = get_or_create_table(
            "refused_points",
            f"call_id bigint, outcome string, {DATA_POINTS}",
            "call_id",
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether a request log exists in ``folder``."""
        return "http_request_log" in list_names(spark, folder)

    def take_over(
        self,
        requests: DataFrame,
        points: DataFrame | None = None,
        load: str = "history",
    ) -> None:
        """Import externally logged requests and, optionally, their data points."""
        if "page_id" not in requests.columns:
            requests = requests.withColumn("page_id", lit(None))
        self.requests.append(requests, load)
        self.requests.check_unique(load)
        if points is not None:
            self.points.append(points, load)

    def add_pages(self, pages: DataFrame, tasks: DataFrame, load: str) -> None:
        """Append pages that are not yet logged. Only log rows in the pages' time range are checked for duplicates."""
        requests = pages_to_requests(pages, tasks)
        if self.requests.version():
            existing_requests = self.requests.read_around(
                pages.select(col("requested_at").alias("request_time"))
            )
            requests = requests.join(existing_requests.select("id"), "id", "left_anti")
        self.requests.append(requests, load)

    def open_requests(self, load: str | None = None) -> DataFrame:
        """Return requests without a response, optionally limited to the time range of ``load``."""
        table = self.requests
        requests = (
            table.read() if load is None else table.read_around(table.read_load(load))
        )
        return requests.filter(col("response_time").isNull()).drop(
            "response_time", "http_response"
        )

    def apply_calls(self, calls: DataFrame, load: str) -> None:
        """Apply request start and completion calls, and quarantine those that have no effect."""
        calls = self.taken_calls.new_among(calls, before=load)
        existing_requests = self._called_requests(calls, load)
        run_concurrently(
            self.spark,
            lambda: self.requests.upsert(
                build_request_upserts(existing_requests, calls), load
            ),
            lambda: self.refused_calls.upsert(
                find_rejected_request_calls(existing_requests, calls), load
            ),
            lambda: self.taken_calls.append(calls, load),
        )
        self.requests.check_unique(load)

    def append_points(
        self, calls: DataFrame, load: str, requests: DataFrame | None = None
    ) -> DataFrame:
        """Append the data points in ``calls`` whose request exists, and return each point call's ``outcome``.

        A request started in the same batch exists only for calls ordered after its start, even if
        :meth:`apply_calls` has already stored it under this load. Pass ``requests`` if they are logged externally.
        """
        existing_requests = (
            self._called_requests(calls, load) if requests is None else requests
        )
        validated = checkpointed(
            validate_points(
                existing_requests, self.refused_points.new_among(calls, before=load)
            )
        )
        is_stored = col("outcome") == "stored"
        run_concurrently(
            self.spark,
            lambda: self.points.append(
                self.points.new_among(validated.filter(is_stored)), load
            ),
            lambda: self.refused_points.upsert(validated.filter(~is_stored), load),
        )
        self.points.check_unique(load)
        return validated

    def purge(self, cutoff: datetime, load: str) -> None:
        """Delete requests made before ``cutoff`` and their data points. The points are deleted first.

        Only tombstones for the deleted keys are written. Compact both tables to reclaim the space.
        """
        expired_requests = self.requests.read_between(None, lit(cutoff))
        expired_ids = expired_requests.select(col("id").alias("id_request"))
        self.points.delete(
            self.points.read().join(expired_ids, "id_request", "left_semi"), load
        )
        self.requests.delete(expired_requests, load)

    def _called_requests(self, calls: DataFrame, load: str) -> DataFrame:
        """Return the requests referenced by ``calls``, as they were before ``load``.

        Partitions cannot be pruned by id, so the lookup scans the ids of every month, but reads no response bodies.
        """
        return self.requests.read_matching(
            calls.select(col("request_id").alias("id")).distinct(), before=load
        )
