"""Tests that incrementally refreshed tables match a full recomputation."""

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from marketframe.operators.features import with_intraday_features
from marketframe.operators.logged_bars import extract_bars_from_log, parse_bar_responses
from marketframe.plans import feature_table
from marketframe.plans.feature_table import FeatureTable
from marketframe.plans.macd_table import MacdTable
from marketframe.plans.request_log import RequestLog
from tests.building import (
    bar,
    closes,
    daily_bars,
    day,
    new_york_time,
    raw_bar,
    request_log,
    response,
    stopped_at,
)
from tests.comparing import assert_same_rows, values

HISTORY = [
    response(
        "history",
        [
            raw_bar(n, bar_time, n + 1)
            for n in (0, 1, 2, 40, 41, 80)
            for bar_time in ("09:30", "15:55")
        ],
        5,
    ),
    response("evening", [raw_bar(3, "18:00", 9), raw_bar(42, "18:00", 9)], 5),
    response(
        "other", [raw_bar(0, "10:00", 1), raw_bar(1, "10:00", 2)], 5, symbol="BBB"
    ),
]
CHANGES = [
    response("revises a close", [raw_bar(40, "15:55", None)], 6),
    response("gives an evening session a close", [raw_bar(42, "11:00", 7)], 6),
    response("is older than what is stored", [raw_bar(80, "09:30", 99)], 4),
    response("is a new symbol", [raw_bar(1, "10:00", 3)], 6, symbol="CCC"),
]


def recompute_all_features(spark, log_rows):
    return with_intraday_features(
        extract_bars_from_log(request_log(spark, log_rows), "5Min")
    )


def test_merge_rewrites_only_affected_sessions(spark, output):
    table = FeatureTable(spark, output)
    table.merge(request_log(spark, HISTORY), "history")
    table.merge(request_log(spark, CHANGES), "changes")
    rewritten_sessions = values(
        table.features.read_load("changes").select("symbol", "trade_date").distinct(),
        "symbol",
        "trade_date",
    )
    assert rewritten_sessions == [
        *(("AAA", day(n)) for n in (2, 40, 41, 42, 80)),
        ("CCC", day(1)),
    ]
    assert_same_rows(table.read(), recompute_all_features(spark, HISTORY + CHANGES))

    table.merge(request_log(spark, HISTORY), "history under another name")
    assert_same_rows(table.read(), recompute_all_features(spark, HISTORY + CHANGES))


@pytest.mark.parametrize(
    "stopping_table, visible", [("features", CHANGES), ("closes", CHANGES + HISTORY)]
)
def test_interrupted_load_leaves_no_partially_updated_sessions(
    spark, output, stopping_table, visible
):
    table = FeatureTable(spark, output)
    table.merge(request_log(spark, CHANGES), "newer")
    with stopped_at(f"/{stopping_table}/"):
        table.merge(request_log(spark, HISTORY), "older")
    assert_same_rows(table.read(), recompute_all_features(spark, visible))
    with pytest.raises(RuntimeError, match="'older' stopped midway"):
        table.merge(request_log(spark, []), "next")
    table.merge(request_log(spark, HISTORY), "older")
    assert_same_rows(table.read(), recompute_all_features(spark, HISTORY + CHANGES))


def test_follow_parses_only_unprocessed_log_rows_after_interruption(spark, tmp_path):
    log = RequestLog(spark, f"{tmp_path}/log")
    table = FeatureTable(spark, f"{tmp_path}/table")
    log.take_over(request_log(spark, HISTORY), load="history")
    with stopped_at("/closes/"):
        table.follow(log)
    log.take_over(request_log(spark, CHANGES), load="changes")
    with mock.patch.object(
        feature_table, "parse_bar_responses", wraps=parse_bar_responses
    ) as mock_parse:
        table.follow(log)
        table.follow(log)
    assert [call.args[0].count() for call in mock_parse.call_args_list] == [
        len(HISTORY),
        len(CHANGES),
    ]
    assert_same_rows(table.read(), recompute_all_features(spark, HISTORY + CHANGES))


def test_ema_resumes_after_multi_year_gap(spark, output):
    table = MacdTable(spark, output)
    table.merge(daily_bars(spark, closes([13.0])), "history")
    table.merge(
        daily_bars(spark, [bar(900, "00:00", 26.0, bar_id=9)]), "after the pause"
    )
    assert values(table.read(), "ema_12", by="bar_ts") == pytest.approx([13, 15])


def test_incremental_macd_matches_full_load(spark, tmp_path):
    rng = random.Random(3)
    prices = [None, float("nan"), *map(float, range(1, 12))]
    bars = daily_bars(
        spark,
        [
            bar(rng.randrange(25), "00:00", rng.choice(prices), rng.choice("ABCDEFGH"))
            for _ in range(300)
        ],
    )
    full_table = MacdTable(spark, f"{tmp_path}/once")
    incremental_table = MacdTable(spark, f"{tmp_path}/loads")
    full_table.merge(bars, "all")
    bucket = F.abs(F.hash("bar_id")) % 30
    for load, predicate in {
        "most": bucket < 24,
        "some": bucket.between(24, 28),
        "few": bucket == 29,
        "all again": bucket >= 0,
    }.items():
        incremental_table.merge(bars.filter(predicate), load)
        if load in ("few", "all again"):
            assert_same_rows(incremental_table.read(), full_table.read())


def test_ema_resumes_from_day_before_earliest_change(spark, output):
    table = MacdTable(spark, output)
    table.merge(
        daily_bars(spark, closes([13.0, 26.0, 1.0, 2.0]) + closes([1.0], "BBB")),
        "history",
    )
    null_close_update = daily_bars(spark, [bar(2, "00:00", None, bar_id=50)])
    with stopped_at("removal"):
        table.merge(null_close_update, "removal")
    table.merge(null_close_update, "removal")
    table.merge(
        daily_bars(spark, [bar(2, "00:00", 9.0, bar_id=40)]),
        "an older version arrives late",
    )
    assert values(table.table.read_load("removal"), "bar_ts") == [
        new_york_time(2),
        new_york_time(3),
    ]
    assert values(table.read(), "ema_12", by=["symbol", "bar_ts"]) == pytest.approx(
        [13, 15, 13, 1]
    )
