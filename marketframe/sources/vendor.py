"""Sources of paginated vendor API responses, either replayed from a recording or fetched live."""

import json
import random
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import count
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.functions.urls import VENDOR_URL
from marketframe.operators.fetch_tasks import plan_requests
from marketframe.operators.pages import HTTP_OK
from marketframe.operators.partitioning import get_target_parallelism
from marketframe.schemas import VENDOR_PAGES
from marketframe.storage.scratch import stage_to_parquet

# Takes a URL and returns the HTTP status and response body. Raises OSError if no response is received.
Transport = Callable[[str], tuple[int, str]]

CONCURRENCY = 16

_TOO_MANY_REQUESTS = 429


class PageSource(Protocol):
    def fetch(self, tasks: DataFrame) -> DataFrame:
        """Return one row per page request attempt for the tasks, with the ``schemas.VENDOR_PAGES`` schema."""


@dataclass(frozen=True)
class RecordedPages:
    """Page source for responses recorded for the same tasks, with matching ``task_id`` values."""

    pages: DataFrame

    def fetch(self, tasks: DataFrame) -> DataFrame:
        return self.pages


@dataclass(frozen=True)
class ReplayedPages:
    """Page source that matches tasks to a recording by first-page URL and replays the latest fetch of that URL."""

    pages: DataFrame
    base_url: str = VENDOR_URL

    def fetch(self, tasks: DataFrame) -> DataFrame:
        latest_task_id = max_by("task_id", struct("requested_at", "task_id")).alias(
            "recorded_as"
        )
        latest_fetches = (
            self.pages.filter(col("page_token").isNull())
            .groupBy("url")
            .agg(latest_task_id)
        )
        task_mapping = (
            plan_requests(tasks, self.base_url)
            .join(latest_fetches, "url")
            .select("task_id", "recorded_as")
        )
        recorded_pages = self.pages.withColumnRenamed("task_id", "recorded_as")
        return recorded_pages.join(task_mapping, "recorded_as").select(
            self.pages.columns
        )


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends HTTP GET requests. ``headers`` holds the vendor API credentials."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, url: str) -> tuple[int, str]:
        request = Request(url, headers={"Accept": "application/json"})
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except HTTPException as error:
            raise OSError("the answer broke off") from error


@dataclass(frozen=True)
class LivePages:
    """Page source that calls the vendor API from the executors. Tasks run in parallel and paginate sequentially.

    Tasks with a ``resume_token`` start from that page. Every attempt is staged in the shared folder before use, so
    downstream steps never call the API again and all see the same responses. At most ``concurrency`` requests are in
    flight, regardless of cluster size. Retries use exponential backoff with jitter to avoid synchronized bursts.
    """

    transport: Transport
    base_url: str = VENDOR_URL
    attempts: int = 3
    first_pause_seconds: float = 1.0
    concurrency: int = CONCURRENCY

    def fetch(self, tasks: DataFrame) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(VENDOR_PAGES))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            page_ids = count(TaskContext.get().partitionId() << 40)
            for task in (task for batch in batches for task in batch.to_pylist()):
                for page, page_id in zip(
                    self._follow(task["url"], task["token"]), page_ids
                ):
                    yield pa.RecordBatch.from_pylist(
                        [{"page_id": page_id, "task_id": task["task_id"], **page}],
                        schema,
                    )

        token = (
            col("resume_token")
            if "resume_token" in tasks.columns
            else lit(None).cast("string")
        )
        valid_requests = plan_requests(tasks, self.base_url).filter(
            col("problem").isNull()
        )
        num_partitions = min(
            self.concurrency, get_target_parallelism(tasks.sparkSession)
        )
        requests = valid_requests.select(
            "task_id", "url", token.alias("token")
        ).repartition(num_partitions, "task_id")
        return stage_to_parquet(
            requests.mapInArrow(fetch_partition, VENDOR_PAGES), "pages", large_rows=True
        )

    def _follow(self, first_url: str, token: str | None) -> Iterator[dict]:
        seen_tokens = {None}
        while True:
            seen_tokens.add(token)
            url = (
                first_url
                if token is None
                else f"{first_url}&page_token={quote(token, safe='')}"
            )
            next_token = yield from self._try_page(url, token)
            token = None if next_token is None else str(next_token)
            if token in seen_tokens:
                return

    def _try_page(self, url: str, token: str | None):
        """Request a page with retries, yielding each attempt. Return the next page token on success."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(
                    self.first_pause_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
            page = {
                "page_token": token,
                "url": url,
                "requested_at": datetime.now(timezone.utc),
            }
            try:
                status, body = self.transport(url)
            except OSError:
                yield page
                continue
            yield {
                **page,
                "received_at": datetime.now(timezone.utc),
                "http_status": status,
                "body": body,
            }
            if status == HTTP_OK and (payload := _parse_json_object(body)) is not None:
                return payload.get("next_page_token")
            if 400 <= status < 500 and status != _TOO_MANY_REQUESTS:
                break
        return None


def _parse_json_object(body: str) -> dict | None:
    try:
        payload = json.loads(body)
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None
