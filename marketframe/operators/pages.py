"""Parse records from vendor API pages, whose bodies have the form ``{"KIND": {"SYMBOL": [records]}, ...}``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline_outer,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    regexp_extract,
    struct,
    timestamp_micros,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    unix_micros,
    when,
)

from marketframe.functions.clock import parse_zoned_instant
from marketframe.functions.ids import stable_uuid
from marketframe.functions.payloads import (
    evaluate_once,
    is_array,
    configure_json_parsing,
    get_field_as_string,
    read_json,
    to_double,
    to_text,
    to_whole,
)
from marketframe.operators.partitioning import (
    with_columns_no_pushdown,
    repartition_if_small,
)

HTTP_OK = 200

# Vendor schemas for each record kind. ``c`` is the list of conditions in a trade but the close price in a bar.
TRADE_RECORD_SCHEMA = "struct<t: variant, i: string, p: string, s: string, x: variant, z: variant, c: array<variant>>"
QUOTE_RECORD_SCHEMA = "struct<timestamp: string, bid: string, ask: string>"
BAR_RECORD_SCHEMA = "struct<t: string, o: string, h: string, l: string, c: string, v: string, n: string>"

PAGE_VARIANT_SCHEMA = "map<string, variant>"

_PAGE_SCHEMA = f"""struct<trades: map<string, array<{TRADE_RECORD_SCHEMA}>>, quotes: map<string, array<{QUOTE_RECORD_SCHEMA}>>,
    bars: map<string, array<{BAR_RECORD_SCHEMA}>>>"""

_RECORD_COLUMNS = {
    "record_ts": "timestamp",
    "price": "double",
    "size": "bigint",
    "conditions": "array<string>",
    "bid": "double",
    "ask": "double",
}


def parse_page_body(schema: str) -> Column:
    """Parse the page body, returning null unless the status is 200 and the body is a JSON object."""
    return when(col("http_status") == HTTP_OK, read_json(col("body"), schema))


def _task_payload(page: Column, value_type: str) -> Column:
    """Return the payload for the task's ``kind`` as a map keyed by symbol, or null if the page lacks that kind."""
    return try_variant_get(
        try_element_at(page, col("kind")), "$", f"map<string, {value_type}>"
    )


def task_records(page: Column) -> Column:
    """Return the variant records for the task's ``kind`` and ``symbol``, or null if the page has no such array."""
    return try_element_at(_task_payload(page, "array<variant>"), col("symbol"))


def task_records_json() -> Column:
    """Return the task's records as a JSON array: empty if the symbol is missing, null if the kind is missing."""

    def serialize_symbol_records(payload: Column) -> Column:
        records = try_element_at(payload, col("symbol"))
        return when(is_array(records), to_json(records)).when(payload.isNotNull(), "[]")

    return evaluate_once(
        _task_payload(parse_page_body(PAGE_VARIANT_SCHEMA), "variant"),
        serialize_symbol_records,
    )


def record_time(record: Column, kind: Column) -> Column:
    """Return the raw timestamp string of a variant record."""
    return when(kind == "quotes", get_field_as_string(record, "timestamp")).otherwise(
        get_field_as_string(record, "t")
    )


def with_task(pages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Inner-join pages to their tasks, adding ``symbol`` and ``kind``."""
    return pages.join(tasks.select("task_id", "symbol", "kind"), "task_id")


def request_id() -> Column:
    """Return a deterministic request log ID for a page."""
    return stable_uuid(
        "request", col("task_id"), col("page_id"), unix_micros("requested_at")
    )


def pages_to_requests(pages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build one request log row per task page. Response columns are null if there was no valid response."""
    repartitioned = repartition_if_small(configure_json_parsing(pages), "page_id")
    parsed = with_columns_no_pushdown(
        with_task(repartitioned, tasks), records=task_records_json()
    )
    return parsed.select(
        request_id().alias("id"),
        col("requested_at").alias("request_time"),
        when(col("records").isNotNull(), col("received_at")).alias("response_time"),
        "url",
        col("records").alias("http_response"),
        "page_id",
    )


def responses_to_points(requests: DataFrame) -> DataFrame:
    """Explode logged responses into one data point per record, taking the type (trade, quote or bar) from the URL."""
    point_type = regexp_extract("url", r"([^/?]*?)s?\?", 1).alias("data_point_type")
    response_micros = unix_micros(coalesce("response_time", "request_time")).alias(
        "answered"
    )
    return (
        configure_json_parsing(requests)
        .select(
            col("id").alias("id_request"), point_type, response_micros, "http_response"
        )
        .select(
            "*",
            posexplode(read_json(col("http_response"), "array<variant>")).alias(
                "index", "record"
            ),
        )
        .select(
            stable_uuid("record", col("id_request"), col("index")).alias("id"),
            "id_request",
            "data_point_type",
            to_json("record").alias("data_point"),
            # Offset each point by a microsecond so that sorting by time preserves the order within the page.
            timestamp_micros(col("answered") + col("index")).alias("created_at"),
        )
    )


def _typed_arrays(
    page: Column, kind: str, parse_record: Callable[[Column], dict[str, Column]]
) -> Column:
    """Return an array of (kind, symbol, records) structs for one kind, with records cast to the common schema."""

    def to_common_schema(record: Column) -> Column:
        values = parse_record(record)
        return struct(
            *(
                values.get(name, lit(None)).cast(dtype).alias(name)
                for name, dtype in _RECORD_COLUMNS.items()
            )
        )

    def parse_symbol_entry(entry: Column) -> Column:
        records = transform(entry["value"], to_common_schema)
        return struct(
            lit(kind).alias("kind"),
            entry["key"].alias("symbol"),
            records.alias("records"),
        )

    return coalesce(transform(map_entries(page[kind]), parse_symbol_entry), array())


def unpack_pages(pages: DataFrame) -> DataFrame:
    """Explode HTTP 200 pages into typed records. A malformed body produces a single row with a ``reason``."""

    def parse_trade(record: Column) -> dict[str, Column]:
        return {
            "record_ts": parse_zoned_instant(record["t"].try_cast("string")),
            "price": to_double(record["p"]),
            "size": to_whole(record["s"]),
            "conditions": transform(record["c"], to_text),
        }

    def parse_quote(record: Column) -> dict[str, Column]:
        return {
            "record_ts": parse_zoned_instant(record["timestamp"]),
            "bid": to_double(record["bid"]),
            "ask": to_double(record["ask"]),
        }

    def parse_bar(record: Column) -> dict[str, Column]:
        return {
            "record_ts": parse_zoned_instant(record["t"]),
            "price": to_double(record["c"]),
            "size": to_whole(record["v"]),
        }

    page = col("page")
    parsers = {"trades": parse_trade, "quotes": parse_quote, "bars": parse_bar}
    arrays = concat(
        *(_typed_arrays(page, kind, parser) for kind, parser in parsers.items())
    )
    reason = when(page.isNull(), "body is not a JSON object").alias("reason")
    ok_pages = repartition_if_small(
        configure_json_parsing(pages).filter(col("http_status") == HTTP_OK), "page_id"
    )
    return (
        with_columns_no_pushdown(ok_pages, page=parse_page_body(_PAGE_SCHEMA))
        .select("page_id", reason, inline_outer(arrays))
        .select(
            "page_id",
            "reason",
            "kind",
            "symbol",
            posexplode_outer("records").alias("index", "record"),
        )
        .filter(col("index").isNotNull() | col("reason").isNotNull())
        .select(
            "page_id",
            "kind",
            "symbol",
            (col("index") + 1).alias("position"),
            "record.*",
            "reason",
        )
    )


def extract_page_trades(pages: DataFrame) -> DataFrame:
    """Extract trades with all their fields, without parsing timestamps or deduplicating. Supports streaming."""
    trades_by_symbol = parse_page_body(
        f"struct<trades: map<string, array<{TRADE_RECORD_SCHEMA}>>>"
    )["trades"]
    trade = col("trade")
    return (
        configure_json_parsing(pages)
        .select(explode(trades_by_symbol).alias("symbol", "trades"))
        .select("symbol", explode("trades").alias("trade"))
        .filter(trade.isNotNull())
        .select(
            "symbol",
            to_whole(trade["i"]).alias("trade_id"),
            to_text(trade["t"]).alias("time_text"),
            to_double(trade["p"]).alias("price"),
            to_whole(trade["s"]).alias("size"),
            to_text(trade["x"]).alias("exchange"),
            to_text(trade["z"]).alias("tape"),
            transform(trade["c"], to_text).alias("conditions"),
        )
    )
