"""Test that JSON and table reads are independent of Spark session config. Edge-case documents are synthetic."""

import pytest
from pyspark.sql.functions import to_json

from marketframe.operators.log_reads import decode_points, look_up_requests
from marketframe.operators.page_chains import resolve_page_chains
from marketframe.operators.pages import (
    extract_page_trades,
    pages_to_requests,
    unpack_pages,
)
from marketframe.operators.second_vendor import parse_vendor_rows
from marketframe.plans import intraday
from marketframe.plans.feature_table import FeatureTable
from marketframe.queries.daily import daily_indicators
from marketframe.queries.features import intraday_features
from marketframe.schemas import DATA_POINTS, FETCH_TASKS, SECOND_VENDOR_BARS
from marketframe.sources.tables import read_table, table_path
from tests.building import (
    page,
    raw_bar,
    request_log,
    response,
    table,
    task,
    vendor_pages,
)
from tests.comparing import values

PAGE = '{"trades":{"AAA":[{"p":8}]},"trades":{"AAA":[{"p":9}],"AAA":[{"p":1,"p":2}]}}'
BARS = '[{"t":"2025-03-03T14:30:00Z","c":1,"c":2}]'


def make_pages(spark, body: str):
    return vendor_pages(spark, [page(1, None, None, body=body)])


def make_tasks(spark):
    return table(spark, FETCH_TASKS, [task(1)])


def make_data_point(spark, payload: str):
    return table(spark, DATA_POINTS, [("p", "a", "trade", payload)])


READERS = {
    "chains": lambda s, _: resolve_page_chains(make_tasks(s), make_pages(s, PAGE))
    .records()
    .select(to_json("record")),
    "log": lambda s, _: pages_to_requests(make_pages(s, PAGE), make_tasks(s)).select(
        "http_response"
    ),
    "records": lambda s, _: unpack_pages(make_pages(s, PAGE)).select("price"),
    "trades": lambda s, _: extract_page_trades(make_pages(s, PAGE)).select("price"),
    "bars": lambda s, output: intraday.extract_bars(
        request_log(s, [response("a", BARS)]), output
    ).select("close"),
    "points": lambda s, _: decode_points(make_data_point(s, '{"p":1,"p":2}')).select(
        "price"
    ),
    "lookup": lambda s, _: look_up_requests(
        request_log(s, [response("a", '[1,{"a":1,"a":1}]')]), "a"
    ),
    "vendor": lambda s, _: parse_vendor_rows(
        table(s, SECOND_VENDOR_BARS, [(1, "A", '{"Low":1,"Low":2}')])
    )[["low"]],
}


@pytest.mark.parametrize("reader", READERS)
def test_duplicate_json_keys_resolve_to_last_value(plain_spark, output, reader):
    assert plain_spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    [row] = READERS[reader](plain_spark, output).collect()
    assert row[-1] == {"chains": '{"p":2}', "log": '[{"p":2}]'}.get(reader, 2)


def test_string_fields_discard_objects_and_arrays_but_keep_json_like_strings(
    plain_spark,
):
    point_df = make_data_point(
        plain_spark,
        '{"i":[1],"symbol":{"a":1},"note":"[x]","t":{},"timestamp":"later"}',
    )
    assert values(
        decode_points(point_df), "record_id", "symbol", "note", "time_text"
    ) == [("unknown", None, "[x]", None)]
    pages_df = make_pages(
        plain_spark, '{"trades":{"AAA":[{"x":[1],"z":"{}","c":[{"q":1},"@",7,null]}]}}'
    )
    assert values(extract_page_trades(pages_df), "exchange", "tape", "conditions") == [
        (None, "{}", [None, "@", "7", None])
    ]
    assert values(unpack_pages(pages_df), "conditions") == [[None, "@", "7", None]]
    assert values(
        extract_page_trades(make_pages(plain_spark, '{"trades":{"AAA":[{"t":[1]}]}}')),
        "time_text",
    ) == [None]


def test_feature_jobs_quarantine_rejected_bars(plain_spark, tmp_path):
    log_df = request_log(
        plain_spark,
        [response("a", [raw_bar(0, "10:00", 1), raw_bar(0, "10:05", 1, v="n/a")])],
    )
    assert intraday.build_features(log_df, f"{tmp_path}/built").count() == 1
    FeatureTable(plain_spark, f"{tmp_path}/kept").merge(log_df, "first")
    for folder in ("built/rejected_bars", "kept/rejected_bars/load=first/attempt"):
        assert values(
            plain_spark.read.parquet(f"{tmp_path}/{folder}"), "position", "reason"
        ) == [(2, "unfit volume")]


@pytest.mark.parametrize(
    "query, name, column",
    [
        (intraday_features, "http_request_log", "http_response"),
        (daily_indicators, "daily_bars", "volume"),
    ],
)
def test_rejects_file_with_missing_column(spark, tables, output, query, name, column):
    read_table(spark, tables, name).drop(column).write.parquet(table_path(output, name))
    with pytest.raises(ValueError, match=f"missing columns .*: {column}"):
        query(spark, output)
