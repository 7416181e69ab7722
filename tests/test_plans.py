"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import re
from unittest import mock

import pytest

from marketframe.operators.bars import get_latest_bars, resample_bars, filter_bars
from marketframe.operators.features import with_intraday_features
from marketframe.operators.logged_bars import extract_bars_from_log, parse_bar_responses
from marketframe.operators.page_chains import resolve_page_chains
from marketframe.operators.pages import pages_to_requests
from marketframe.operators.partitioning import salted_left_join, repartition_if_small
from marketframe.plans.intraday import cleaned_log_features
from marketframe.plans.request_log import RequestLog
from marketframe.queries import daily, evaluation, request_log, sessions, trades
from marketframe.schemas import FETCH_TASKS
from marketframe.sources.tables import read_table
from tests.building import day, new_york_time, page, table, task, vendor_pages


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "build",
    [
        cleaned_log_features,
        lambda log: with_intraday_features(extract_bars_from_log(log, "5Min")),
    ],
)
def test_features_scan_and_shuffle_bars_once(spark, tables, no_broadcasts, build):
    lines = get_final_plan(
        build(read_table(spark, tables, "http_request_log"))
    ).splitlines()
    session_shuffle_inputs = [
        child
        for line, child in zip(lines, lines[1:])
        if re.search(r"- Exchange \w+\(\S+ trade_date", line)
    ]
    assert sum("FileScan" in line for line in lines) == 1
    assert (
        sum(
            "bar_ts#" in child and "partial_" not in child
            for child in session_shuffle_inputs
        )
        == 1
    )
    assert not any(re.search(r"Exchange \w+\([^)]*bar_ts", line) for line in lines)


def test_response_bodies_are_parsed_once(spark, tables):
    log, tasks, pages = (
        read_table(spark, tables, name)
        for name in ("http_request_log", "fetch_tasks", "vendor_pages")
    )
    for parsed in (
        parse_bar_responses(log).filter("reason IS NULL"),
        pages_to_requests(pages, tasks),
    ):
        assert len(re.findall("parseJson|from_json", get_final_plan(parsed))) == 1
    assert "parseJson" not in get_final_plan(
        resolve_page_chains(tasks, pages).records()
    )


def get_parquet_scans(df) -> list:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        leaves.apply(n).metadata()
        for n in range(leaves.size())
        if "parquet" in leaves.apply(n).nodeName()
    ]


def test_recent_requests_pushes_down_time_filter(spark, tables):
    [scan] = get_parquet_scans(request_log.recent_requests(spark, tables))
    assert "GreaterThanOrEqual(request_time" in scan.apply("PushedFilters")


def test_incremental_load_prunes_log_partitions_and_columns(spark, output):
    log = RequestLog(spark, output)
    tasks = table(spark, FETCH_TASKS, [task(1)])
    log.add_pages(
        vendor_pages(spark, [page(1, None, None, requested_at=new_york_time(-90))]),
        tasks,
        "first",
    )
    with mock.patch.object(log.requests, "append") as mock_append:
        log.add_pages(vendor_pages(spark, [page(1, None, None)]), tasks, "second")
    [scan] = get_parquet_scans(mock_append.call_args.args[0])
    assert "= 202503" in scan.apply(
        "PartitionFilters"
    ) and "http_response" not in scan.apply("ReadSchema")


def test_head_and_tail_share_one_scan(spark, tables, no_broadcasts):
    assert get_final_plan(daily.head_tail_bars(spark, tables)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query", [trades.trades_to_bars, trades.tick_indicators, sessions.session_fill]
)
def test_deduplication_and_computation_share_one_shuffle(spark, tables, query):
    plan = get_final_plan(query(spark, tables))
    assert plan.count("Exchange") == 1 and not re.search("Arrow|Pandas", plan)


def test_trade_timestamps_are_shuffled_as_numbers_after_map_side_deduplication(
    spark, tables
):
    _, first_stage = get_final_plan(trades.typed_trades(spark, tables)).split(
        "Exchange"
    )
    assert re.search(
        r"CASE WHEN isnull\(ts_nanos#\w+\) THEN t#\w+ END AS t#", first_stage
    )
    assert "partial_count" in first_stage and first_stage.count("RLIKE") == 1


def test_minute_bars_are_exploded_by_timeframe_after_last_shuffle(spark, tables):
    last_stage, _, first_stage = get_final_plan(
        sessions.rollup_minute_bars(spark, tables)
    ).split("Exchange")
    assert "Generate inline" in last_stage and "partial_max_by" in first_stage


def test_single_timeframe_is_partially_aggregated_before_shuffle(spark, tables):
    _, first_stage = get_final_plan(
        resample_bars(read_table(spark, tables, "minute_bars"), ["1Day"])
    ).split("Exchange")
    assert "partial_sum" in first_stage


def test_empty_histogram_bins_are_distributed_across_partitions(spark, tables):
    assert re.search(
        r"Exchange hashpartitioning\([^)]*first#",
        get_final_plan(evaluation.error_histogram(spark, tables)),
    )


@pytest.mark.parametrize(
    "query",
    [
        daily.daily_indicators,
        daily.daily_trend_indicators,
        evaluation.classification_report,
        evaluation.error_histogram,
        request_log.reconcile_points,
        request_log.request_trade_points,
        sessions.lookback_bars,
        trades.tick_indicators,
        trades.trades_to_features,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, tables, no_broadcasts, query
):
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|Python|InArrow|InPandas",
        get_final_plan(query(spark, tables)),
    )


def test_date_and_symbol_filters_are_pushed_down(spark, tables):
    bars = filter_bars(
        get_latest_bars(read_table(spark, tables, "daily_bars")),
        day(0),
        day(5),
        ["AAA"],
    ).select("close")
    scan = bars._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    assert all(
        predicate in scan.apply("PushedFilters")
        for predicate in (
            "GreaterThanOrEqual(bar_ts",
            "LessThan(bar_ts",
            "EqualTo(symbol",
        )
    )
    assert (
        scan.apply("ReadSchema")
        == "struct<bar_id:bigint,symbol:string,bar_ts:timestamp,close:double>"
    )


def test_bars_are_partially_deduplicated_before_shuffle(spark, tables):
    first_stage = get_final_plan(sessions.session_prices(spark, tables)).split(
        "Exchange"
    )[-1]
    assert "partial_max_by" in first_stage


def test_salted_join_adds_salt_to_join_keys(spark, no_broadcasts):
    skewed_df = spark.range(1000).selectExpr("id", "least(id, 5) AS key")
    lookup_df = spark.range(1, 9).selectExpr("id AS key", "id AS fact")
    result = salted_left_join(skewed_df, lookup_df, ["key"], "id")
    assert sorted((row["id"], row["fact"]) for row in result.collect()) == [
        (n, min(n, 5) or None) for n in range(1000)
    ]
    assert re.search(r"Join \[key#\w+, _salt#\w+\].*LeftOuter", get_final_plan(result))


def test_only_small_tables_are_repartitioned(spark, tmp_path):
    for name, num_files, is_shuffled in (
        ("small", 1, True),
        ("large", spark.sparkContext.defaultParallelism, False),
    ):
        spark.range(1000, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{name} table"
        )
        assert (
            "Exchange"
            in get_final_plan(
                repartition_if_small(
                    spark.read.parquet(f"{tmp_path}/{name} table"), "id"
                )
            )
        ) == is_shuffled
