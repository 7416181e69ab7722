"""Lookups, decoding and consistency checks for the request log and its data points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from marketframe.functions.arrays import collect_ordered_list
from marketframe.functions.clock import parse_utc_instant
from marketframe.functions.payloads import (
    array_length,
    document_type,
    configure_json_parsing,
    read_json,
    to_double,
    to_text,
    to_whole,
)
from marketframe.functions.urls import VENDOR_URL, extract_endpoint, extract_query_param
from marketframe.operators.partitioning import with_columns_no_pushdown
from marketframe.operators.series import number_rows

Ids = DataFrame | Sequence[str] | str

_POINT_SCHEMA = """struct<i: variant, p: string, price: string, s: string, volume: string, t: variant, timestamp: variant,
    symbol: variant, bid: string, ask: string, note: variant>"""

_TRADE_KEY_SCHEMA = "struct<i: variant, x: variant, t: variant>"


def _filter_by_ids(df: DataFrame, id_column: str, ids: Ids) -> DataFrame:
    """Return rows whose ``id_column`` matches ``ids``: a single id, a sequence or a single-column DataFrame."""
    if isinstance(ids, DataFrame):
        return df.join(ids.toDF(id_column).distinct(), id_column, "left_semi").select(
            df.columns
        )
    return df.filter(col(id_column).isin([ids] if isinstance(ids, str) else list(ids)))


def classify_requests(log: DataFrame, base_url: str = VENDOR_URL) -> DataFrame:
    """Filter to vendor requests and extract the endpoint and fetch parameters, which are stored only in the URL."""
    url = col("url")
    endpoint = extract_endpoint(url, base_url)
    limit = extract_query_param(url, "limit")
    return log.filter(endpoint.isNotNull()).withColumns(
        {
            "kind": endpoint,
            "is_bars": endpoint == "bars",
            "symbol": extract_query_param(url, "symbols"),
            "timeframe": extract_query_param(url, "timeframe"),
            "page_token": extract_query_param(url, "page_token"),
            "start_ts": parse_utc_instant(extract_query_param(url, "start")),
            "end_ts": parse_utc_instant(extract_query_param(url, "end")),
            "page_limit": when(limit.rlike(r"^[+-]?\d+\z"), limit.try_cast("int")),
        }
    )


def look_up_requests(log: DataFrame, ids: Ids) -> DataFrame:
    """Return the requests with the given ids, adding the response body type and record count."""
    response = col("http_response")
    requests = with_columns_no_pushdown(
        _filter_by_ids(configure_json_parsing(log), "id", ids),
        record_count=array_length(response),
    )
    body_type = when(col("record_count").isNotNull(), "array").otherwise(
        document_type(response)
    )
    return requests.select(*log.columns, body_type.alias("body_type"), "record_count")


def get_latest_requests(log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest ``limit`` requests, ranked by ``recency``.

    Requests are selected using only the id and time columns. The earliest selected time is then pushed down to the
    scan as a literal, so response bodies are not read from older files and row groups.
    """
    age = bitwise_not(unix_micros("request_time")).alias("age")
    latest_requests = (
        configure_json_parsing(log).select("id", age).orderBy("age", "id").limit(limit)
    )
    ids, max_age = latest_requests.agg(
        collect_ordered_list(col("id"), "age"), F.max("age")
    ).first()
    recent_log = log.filter(
        col("request_time") >= timestamp_micros(lit(~(max_age or 0)))
    )
    recency = array_position(lit(ids).cast("array<string>"), col("id")).cast("int")
    return _filter_by_ids(recent_log, "id", ids).select(
        recency.alias("recency"),
        *log.columns,
        array_length(col("http_response")).alias("record_count"),
    )


def list_points(
    points: DataFrame, point_type: str | None = None, requests: Ids | None = None
) -> DataFrame:
    """Return data points, optionally filtered by type or request id, with their ``position`` within each request."""
    if point_type is not None:
        points = points.filter(col("data_point_type") == point_type)
    if requests is not None:
        points = _filter_by_ids(points, "id_request", requests)
    numbered_points = number_rows(
        points, ["id_request"], ["created_at", "id"], "position"
    )
    return numbered_points.withColumn("position", col("position").cast("int"))


def _nested_points() -> Column:
    return collect_ordered_list(
        struct("id", "data_point_type", "data_point", "created_at"), "created_at"
    )


def _attach_points(log: DataFrame, nested_points: DataFrame) -> DataFrame:
    points = coalesce("points", array())
    joined = log.join(nested_points.withColumnRenamed("id_request", "id"), "id", "left")
    other_columns = [name for name in joined.columns if name != "points"]
    return joined.select(
        *other_columns, size(points).alias("point_count"), points.alias("points")
    )


def nest_points(log: DataFrame, points: DataFrame, ids: Ids | None = None) -> DataFrame:
    """Return requests, optionally filtered by id, each with its data points in one array, oldest first.

    A request is one page, so the array size is assumed to be bounded by the page limit. Otherwise, use
    :func:`nest_points_in_parts`.
    """
    if ids is not None:
        log = _filter_by_ids(log, "id", ids)
        points = _filter_by_ids(points, "id_request", ids)
    return _attach_points(
        log, points.groupBy("id_request").agg(_nested_points().alias("points"))
    )


def nest_points_in_parts(
    log: DataFrame, points: DataFrame, part_size: int = 1000
) -> DataFrame:
    """Nest points like :func:`nest_points`, but with one row per ``part`` of at most ``part_size`` points.

    Supports requests of any size. Only the first part includes the response body.
    """
    part = ceil(col("position") / part_size).cast("int").alias("part")
    nested_points = (
        list_points(points)
        .groupBy("id_request", part)
        .agg(_nested_points().alias("points"))
    )
    first_parts = _attach_points(
        log, nested_points.filter(col("part") == 1)
    ).withColumn("part", lit(1))
    remaining_parts = (
        nested_points.filter(col("part") > 1)
        .withColumnRenamed("id_request", "id")
        .join(log.drop("http_response"), "id")
    )
    return first_parts.unionByName(
        remaining_parts.withColumn("point_count", size("points")),
        allowMissingColumns=True,
    )


def decode_points(points: DataFrame) -> DataFrame:
    """Parse trades (with short or long field names), quotes and notes into columns.

    Payloads that are not JSON objects are preserved in ``undecoded``.
    """
    record = col("record")
    has_t = record["t"].try_cast("string").isNotNull()
    return with_columns_no_pushdown(
        configure_json_parsing(points),
        record=read_json(col("data_point"), _POINT_SCHEMA),
    ).select(
        "id",
        "data_point_type",
        coalesce(to_text(record["i"]), lit("unknown")).alias("record_id"),
        to_text(record["symbol"]).alias("symbol"),
        to_double(coalesce(record["p"], record["price"])).alias("price"),
        to_whole(coalesce(record["s"], record["volume"])).alias("size"),
        to_double(record["bid"]).alias("bid"),
        to_double(record["ask"]).alias("ask"),
        when(has_t, to_text(record["t"]))
        .otherwise(to_text(record["timestamp"]))
        .alias("time_text"),
        to_text(record["note"]).alias("note"),
        when(record.isNull(), col("data_point")).alias("undecoded"),
    )


def audit_requests(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Check that each request in the log or the pending calls is started and completed exactly once."""
    call_type = col("call_type")
    stored_requests = log.select(
        "id",
        lit(True).alias("starts"),
        col("response_time").isNotNull().alias("completes"),
    )
    pending_calls = calls.filter(call_type.isin("start", "complete")).select(
        col("request_id").alias("id"),
        (call_type == "start").alias("starts"),
        (call_type == "complete").alias("completes"),
    )
    start_count = col("starts")
    completion_count = col("completions")
    audit_status = (
        when(start_count == 0, "never_started")
        .when(start_count > 1, "started_again")
        .when(completion_count == 0, "open")
        .when(completion_count > 1, "completed_again")
        .otherwise("ok")
    )
    return (
        stored_requests.unionByName(pending_calls)
        .groupBy("id")
        .agg(
            count_if("starts").alias("starts"),
            count_if("completes").alias("completions"),
        )
        .withColumn("verdict", audit_status)
    )


def reconcile_trades(log: DataFrame, points: DataFrame) -> DataFrame:
    """Count unmatched response trades and unmatched data points for each request that has trade points.

    Both sides are counted per trade key instead of joined, so duplicates cannot cause join fan-out.
    """

    def trade_key_columns(trade: Column) -> list[Column]:
        return [
            coalesce(to_json(trade[name]), lit("null")).alias(name)
            for name in ("i", "x", "t")
        ]

    is_trade = col("data_point_type") == "trade"
    trade_points = (
        configure_json_parsing(points)
        .filter(is_trade)
        .select(col("id_request").alias("id"), "data_point")
    )
    logged_trades = with_columns_no_pushdown(
        trade_points, trade=read_json(col("data_point"), _TRADE_KEY_SCHEMA)
    )
    response_trades = _filter_by_ids(log, "id", trade_points.select("id")).select(
        "id",
        explode(read_json(col("http_response"), f"array<{_TRADE_KEY_SCHEMA}>")).alias(
            "trade"
        ),
    )
    all_trades = response_trades.select(
        "id", *trade_key_columns(col("trade")), lit(True).alias("is_record")
    ).unionByName(
        logged_trades.select(
            "id", *trade_key_columns(col("trade")), lit(False).alias("is_record")
        )
    )
    count_diff = col("records") - col("points")
    return (
        all_trades.groupBy("id", "i", "x", "t")
        .agg(
            count_if("is_record").alias("records"),
            count_if(~col("is_record")).alias("points"),
        )
        .groupBy("id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("points").alias("points"),
            F.sum(greatest(count_diff, lit(0))).alias("missing"),
            F.sum(greatest(-count_diff, lit(0))).alias("surplus"),
        )
        .join(log.select("id"), "id")
    )
