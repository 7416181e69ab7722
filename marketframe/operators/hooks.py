"""Running a caller's Python functions before and after every page and record of a fetch."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.functions.payloads import configure_json_parsing
from marketframe.operators.pages import task_records_json, with_task
from marketframe.operators.partitioning import repartition_if_small

_CALLS_SCHEMA = "page_id bigint, call_number int, hook string, result string"
_CALLS_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "call_number": pa.int32(),
        "hook": pa.string(),
        "result": pa.string(),
    }
)
_CALLS_PER_BATCH = 50_000


class Request(NamedTuple):
    """The request that a hook is called for. ``context`` is what ``before_page`` returned for it."""

    context: Any
    symbol: str
    kind: str


@dataclass(frozen=True)
class Hooks:
    """Four optional functions. They run on the executors, and again if a task is retried."""

    before_page: Callable[[str], Any] | None = None
    before_record: Callable[[Request, Any], Any] | None = None
    after_record: Callable[[Request, Any], Any] | None = None
    after_page: Callable[[Request, list], Any] | None = None

    def call(
        self, url: str, symbol: str, kind: str, records: list | None
    ) -> Iterator[tuple[str, Any]]:
        """Run the hooks of one page in order. A page that was not answered gets only the first."""
        context = None
        if self.before_page:
            context = self.before_page(url)
            yield "before_page", context
        if records is None:
            return
        request = Request(context, symbol, kind)
        for record in records:
            if self.before_record:
                yield "before_record", self.before_record(request, record)
            if self.after_record:
                yield "after_record", self.after_record(request, record)
        if self.after_page:
            yield "after_page", self.after_page(request, records)


def run_hooks(pages: DataFrame, tasks: DataFrame, hooks: Hooks) -> DataFrame:
    """One row per hook call with what it returned, as text. Pages are independent, so they run in parallel."""

    def calls_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        for page in batch.to_pylist():
            records = None if page["records"] is None else json.loads(page["records"])
            results = hooks.call(page["url"], page["symbol"], page["kind"], records)
            for number, (hook, result) in enumerate(results, start=1):
                yield page["page_id"], number, hook, (
                    None if result is None else str(result)
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calls = (call for batch in batches for call in calls_of(batch))
        while some := list(islice(calls, _CALLS_PER_BATCH)):
            yield pa.record_batch(list(zip(*some)), schema=_CALLS_ARROW_SCHEMA)

    records = task_records_json().alias("records")
    requests = with_task(
        repartition_if_small(configure_json_parsing(pages), "page_id"), tasks
    )
    return requests.select("page_id", "url", "symbol", "kind", records).mapInArrow(
        run, _CALLS_SCHEMA
    )
