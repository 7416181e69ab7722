"""Builders for small test DataFrames. All symbols, prices and tokens are synthetic."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from unittest import mock
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from marketframe import schemas
from marketframe.functions.urls import VENDOR_URL
from marketframe.operators.bars import with_trade_date_and_time
from marketframe.storage import folders

START = datetime(2025, 3, 3, 14, 30, tzinfo=timezone.utc)


def after_start(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def day(number: int) -> date:
    """Return the date ``number`` days after Monday 3 March 2025. US daylight saving time starts on day 6."""
    return date(2025, 3, 3) + timedelta(days=number)


def new_york_time(number: int, time_of_day: str = "00:00") -> datetime:
    local_ts = datetime.fromisoformat(f"{day(number)}T{time_of_day}").replace(
        tzinfo=ZoneInfo("America/New_York")
    )
    return local_ts.astimezone(timezone.utc)


def table(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Omitted columns are null."""
    struct_type = StructType.fromDDL(schema)
    decimal_cols = {
        field.name for field in struct_type if isinstance(field.dataType, DecimalType)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    typed_records = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_records, to_arrow_schema(struct_type)), struct_type
    )


def bar(number: int, time_of_day: str, close, symbol: str = "AAA", **overrides) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "symbol": symbol,
        "bar_ts": new_york_time(number, time_of_day),
        **prices,
        "volume": 100,
        "number_of_trades": 1,
        **overrides,
    }


def minute_bars(spark, bars) -> DataFrame:
    """Build a minute bars DataFrame. ``bar_id`` defaults to the row index, making later rows newer versions."""
    rows = [
        {"bar_id": bar_id, "loaded_at": START, "direction": "UP", **row}
        for bar_id, row in enumerate(bars)
    ]
    return table(spark, schemas.MINUTE_BARS, rows)


def session_bars(spark, bars) -> DataFrame:
    return with_trade_date_and_time(minute_bars(spark, bars))


def daily_bars(spark, bars) -> DataFrame:
    return table(
        spark,
        schemas.DAILY_BARS,
        [{"bar_id": n, "fetched_at": START, **row} for n, row in enumerate(bars)],
    )


def closes(prices, symbol: str = "AAA") -> list[dict]:
    """Return one daily bar per price, on consecutive days."""
    return [
        bar(day_offset, "00:00", price, symbol)
        for day_offset, price in enumerate(prices)
    ]


def task(task_id: int, symbol: str = "AAA", kind: str = "trades", **overrides) -> dict:
    return {
        "task_id": task_id,
        "symbol": symbol,
        "kind": kind,
        "start_ts": START,
        "end_ts": after_start(300),
        **overrides,
    }


def page(
    task_id: int,
    token,
    next_token,
    records=(),
    kind: str = "trades",
    symbol: str = "AAA",
    **overrides,
) -> dict:
    body = json.dumps({kind: {symbol: list(records)}, "next_page_token": next_token})
    return {
        "task_id": task_id,
        "page_token": token,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def vendor_pages(spark, pages) -> DataFrame:
    defaults = {
        "url": "https://pages.example/",
        "requested_at": START,
        "received_at": after_start(1),
    }
    return table(
        spark,
        schemas.VENDOR_PAGES,
        [{"page_id": n, **defaults, **row} for n, row in enumerate(pages, start=1)],
    )


def raw_bar(number: int, time_of_day: str, close, **overrides) -> dict:
    iso_timestamp = new_york_time(number, time_of_day).strftime("%Y-%m-%dT%H:%M:%SZ")
    return {
        "o": close,
        "h": close,
        "l": close,
        "c": close,
        "v": 100,
        "n": 1,
        "t": iso_timestamp,
        **overrides,
    }


def response(
    request_id: str, body, answered: float | None = 0, symbol: str = "AAA", **overrides
) -> dict:
    """Build a request log row for five-minute bars, with a response time ``answered`` seconds after ``START``."""
    return {
        "id": request_id,
        "request_time": START,
        "response_time": None if answered is None else after_start(answered),
        "url": f"{VENDOR_URL}bars?symbols={symbol}&timeframe=5Min",
        "http_response": json.dumps(body) if isinstance(body, list) else body,
        **overrides,
    }


def request_log(spark, rows) -> DataFrame:
    return table(spark, schemas.REQUEST_LOG, rows)


def log_calls(spark, calls) -> DataFrame:
    """Build a log calls DataFrame from (call_type, request_id, text) tuples, in the order they are applied.

    ``text`` is the URL for a start call and the payload for any other call.
    """
    rows = [
        {
            "call_id": call_id,
            "called_at": after_start(1000 - call_id),
            "call_type": call_type,
            "request_id": request_id,
            "data_point_type": "trade" if call_type == "point" else None,
            "url" if call_type == "start" else "payload": text,
        }
        for call_id, (call_type, request_id, text) in enumerate(calls)
    ]
    return table(spark, schemas.LOG_CALLS, rows)


@contextmanager
def stopped_at(*marker_parts: str, after_commit: bool = False):
    """Inject a failure when the wrapped job commits the load whose marker path contains all ``marker_parts``."""
    create_marker = folders.create_marker

    def create_marker_with_failure(spark, path):
        is_target = all(part in path for part in marker_parts)
        if after_commit or not is_target:
            create_marker(spark, path)
        if is_target:
            raise InterruptedError("stopped for the test")

    with mock.patch.object(
        folders, "create_marker", create_marker_with_failure
    ), pytest.raises(Exception, match="stopped for the test"):
        yield
