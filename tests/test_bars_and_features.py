"""Test bar parsing, resampling, sessions and intraday features on hand-computed cases. Invalid values are synthetic."""

from datetime import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, when
from pyspark.sql.types import IntegerType

from marketframe.functions.clock import (
    epoch_nanos,
    sub_microsecond_nanos,
    parse_utc_instant,
)
from marketframe.market import MarketHours
from marketframe.operators import features, sessions
from marketframe.operators.bars import get_latest_bars, period_start, resample_bars
from marketframe.operators.logged_bars import extract_bars_from_log, parse_bar_responses
from marketframe.operators.trades import aggregate_trades_to_bars, build_typed_trades
from marketframe.plans import intraday
from marketframe.schemas import TRADES
from tests.building import (
    START,
    bar,
    day,
    after_start,
    minute_bars,
    new_york_time,
    raw_bar,
    request_log,
    response,
    session_bars,
    table,
)
from tests.comparing import assert_same_rows, values


def test_invalid_elements_are_rejected_individually(spark):
    elements = [
        raw_bar(0, "09:30", "1.5", v="100", n=None),
        None,
        [1],
        raw_bar(0, "09:35", 1, t="2025-03-03T14:35:00"),
        raw_bar(0, "09:40", 1, o="n/a"),
        raw_bar(0, "09:45", 1, v=1.5),
        raw_bar(0, "09:50", 1, h=True),
        {"t": "2025-03-03T09:55:00-05:00"},
    ]
    responses = [
        response("a", elements),
        response("b", '{"c":1}'),
        response("c", "[{"),
        response("d", []),
        response("e", None),
    ]
    assert values(
        parse_bar_responses(request_log(spark, responses)), "id", "position", "reason"
    ) == [
        ("a", 1, None),
        ("a", 2, "element is not an object"),
        ("a", 3, "element is not an object"),
        ("a", 4, "unreadable time"),
        ("a", 5, "unfit open"),
        ("a", 6, "unfit volume"),
        ("a", 7, "unfit high"),
        ("a", 8, None),
        ("b", None, "body is not a JSON array"),
        ("c", None, "body is not a JSON array"),
    ]


def test_deduplication_prefers_latest_response_then_highest_id_then_last_element(spark):
    responses = [
        response("z", [raw_bar(0, "09:30", 1), raw_bar(0, "09:45", 7)], answered=None),
        response("a", [raw_bar(0, "09:30", None), raw_bar(0, "09:35", 2)], answered=2),
        response(
            "b",
            [
                raw_bar(0, "09:35", 3),
                raw_bar(0, "09:35", 4),
                raw_bar(0, "09:40", "n/a"),
            ],
            answered=2,
        ),
        response("c", [raw_bar(0, "09:30", 5), raw_bar(0, "09:40", 6)], answered=1),
    ]
    actual = values(
        extract_bars_from_log(request_log(spark, responses), "5Min"),
        "id",
        "close",
        by="bar_ts",
    )
    assert actual == [("a", None), ("b", 4), ("c", 6), ("z", 7)]


def test_build_features_accepts_timezone_and_validates_schema(spark, output):
    log_df = request_log(spark, [response("a", [raw_bar(0, "19:30", 1)])])
    tokyo_df = intraday.build_features(log_df, output, hours=MarketHours("Asia/Tokyo"))
    assert values(tokyo_df, "trade_date", "minutes_since_open", "open_at_930am") == [
        (day(1), 0, 1.0)
    ]
    with pytest.raises(ValueError, match="the request log: url"):
        intraday.build_features(log_df.drop("url"), output)


def test_running_features_include_premarket_bars(spark):
    bars = [
        bar(0, "09:25", 10),
        bar(0, "09:30", 12, volume=300),
        bar(0, "09:35", 11),
        bar(1, "09:30", 9, volume=0),
    ]
    result_df = features.with_intraday_features(session_bars(spark, bars))
    assert values(result_df, "vwap", by="bar_ts") == pytest.approx(
        [10, 11.5, 11.4, None]
    )
    assert values(result_df, "stddev_10", by="bar_ts") == pytest.approx(
        [None, 2**0.5, 1, None]
    )
    assert values(result_df, "relative_volume_30", by="bar_ts") == pytest.approx(
        [1, 1.5, 0.6, None]
    )
    assert values(
        features.with_direction(result_df, dead_band=1), "direction", by="bar_ts"
    ) == [
        "UP",
        "UNCHANGED",
        None,
        None,
    ]


def test_next_close_skips_after_hours_sessions_but_not_null_closes(spark):
    bars = [
        bar(0, "09:35", 1),
        bar(0, "15:55", 2),
        bar(0, "16:00", 3),
        bar(1, "18:00", 4),
        bar(2, "09:30", 5),
    ]
    bars_df = session_bars(
        spark,
        [
            *bars,
            bar(3, "10:00", 6),
            bar(3, "15:00", None),
            bar(4, "10:00", 7),
            bar(5, "10:00", 8, "B"),
        ],
    )
    columns = "open_at_930am", "close_at_4pm", "next_day_close_at_4pm"
    actual = values(
        features.with_intraday_features(bars_df).filter("bar_num = 1"),
        *columns,
        by="bar_ts",
    )
    assert actual == [
        (None, 2, 5),
        (None, None, None),
        (5, 5, None),
        (None, None, 7),
        (None, 7, None),
        (None, 8, None),
    ]
    lenient_df = features.with_session_features(bars_df, exact_open=False).filter(
        "bar_num = 1"
    )
    assert values(lenient_df, "open_at_930am", by="bar_ts") == [1, 4, 5, 6, 7, 8]


def test_backfill_crosses_sessions_but_not_symbols(spark):
    prices = {0: [None, 2, None], 1: [None], 2: [None, None, 5, None]}
    bars = [
        bar(offset, f"10:0{n}", price)
        for offset, closes in prices.items()
        for n, price in enumerate(closes)
    ]
    df = session_bars(spark, [*bars, bar(3, "10:00", 9, "B")])
    assert values(features.backfill(df, "close", 0.0), "close", by="bar_ts") == [
        2,
        2,
        5,
        5,
        5,
        5,
        5,
        0,
        9,
    ]
    assert values(features.fill_within_sessions(df, "close"), "close", by="bar_ts") == [
        2,
        2,
        2,
        None,
        5,
        5,
        5,
        5,
        9,
    ]


def test_clean_features_is_idempotent(spark):
    bars = [
        bar(0, "04:00", 1),
        bar(1, "09:30", 2),
        bar(1, "09:31", None),
        bar(1, "09:32", 4),
    ]
    cleaned_df = features.clean_features(
        features.with_intraday_features(session_bars(spark, bars))
    )
    assert values(
        cleaned_df, "bar_num", "minutes_since_open", "momentum_5", by="bar_ts"
    ) == [
        (1, -1, 0),
        (1, 0, 0),
        (3, 2, 0),
    ]
    assert_same_rows(features.clean_features(cleaned_df), cleaned_df)


def test_trades_are_ordered_by_nanosecond_then_id_then_price(spark):
    def make_trade(time_text, trade_id, price, size=1, seconds=0):
        return (
            "AAA",
            f"2025-03-03T14:{time_text}Z",
            trade_id,
            price,
            size,
            None,
            None,
            None,
            after_start(seconds),
        )

    rows = [
        make_trade("30:00.000000001", 1, 5.0),
        make_trade("30:00", 9, 4.0),
        make_trade("30:00", None, 6.0),
        make_trade("34:59.999999999", 2, 3.0),
        make_trade("34:59.999999999", 2, 0.0),
        make_trade("34:59.999999999", 2, 0.0, seconds=-5),
        make_trade("35:00", 1, 7.0),
        make_trade("35:01", 2, float("nan")),
        make_trade("35:02", 3, 8.0, size=None),
    ]
    trades_df = table(spark, TRADES, rows)
    bars_df = aggregate_trades_to_bars(trades_df, 5).drop("symbol")
    assert values(bars_df, *bars_df.columns) == [
        (START, 6, 6, 0, 3, 5, 5),
        (after_start(300), 7, 7, 7, 7, 1, 1),
    ]
    assert values(
        build_typed_trades(trades_df).filter("copies > 1"), "price", "first_received_at"
    ) == [(0.0, after_start(-5))]


def test_trades_are_duplicates_only_if_timestamp_strings_match(spark):
    fractions = [
        "",
        ".0",
        ".000000000",
        ".5",
        ".50",
        ".5000001",
        ".50000010",
        ".500000001",
        ".999999999",
    ]
    seconds = [
        "2025-03-03T14:30:01",
        "1969-12-31T23:59:59",
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59",
    ]
    timestamps = [
        f"{second}{fraction}Z" for second in seconds for fraction in fractions
    ]
    # Both bounds of the int64 nanosecond range, followed by deliberately malformed timestamps.
    timestamps += [
        f"1677-09-21T00:12:43.{nanos}Z"
        for nanos in (145224191, 145224192, 145224999, 145225000)
    ]
    timestamps += [
        f"2262-04-11T23:47:16.{nanos}Z" for nanos in (854775807, 854775808, 854775809)
    ]
    timestamps += [
        None,
        "",
        "n/a",
        "N/A",
        "2025-02-30T14:30:01Z",
        "2025-03-03T14:30:60Z",
        "2025-03-03T14:30:01z",
    ]
    rows = [
        ("AAA", ts, 1, 2.0, 3, "D", "A", ["@"], after_start(n))
        for ts in timestamps
        for n in (1, 0)
    ]
    trades_df = table(spark, TRADES, rows)

    trade_ts = parse_utc_instant(col("t"))
    expected_df = trades_df.filter(col("received_at") == START).select(
        epoch_nanos(trade_ts, sub_microsecond_nanos(col("t"))).alias("ts_nanos"),
        trade_ts.alias("trade_ts"),
        lit(2).cast("bigint").alias("copies"),
        col("received_at").alias("first_received_at"),
    )
    assert_same_rows(
        build_typed_trades(trades_df).select(expected_df.columns), expected_df
    )


def test_trade_deduplication_uses_null_safe_equality(spark):
    overrides = [
        {"symbol": ""},
        {"i": 0},
        {"p": float("nan")},
        {"x": ""},
        {"c": []},
        {"c": [None]},
        {"c": [""]},
    ]
    rows = [
        {"t": "2025-03-03T14:30:00Z", "received_at": START} | row
        for row in [{}, {}, *overrides]
    ]
    result_df = build_typed_trades(table(spark, TRADES, rows))
    assert values(result_df, "copies", "price", "trade_ts") == [(1, None, START)] * len(
        overrides
    ) + [(2, None, START)]
    assert build_typed_trades(table(spark, TRADES, [])).isEmpty()


def test_latest_revision_replaces_entire_bar_including_nulls(spark):
    versions_df = minute_bars(
        spark,
        [bar(0, "09:30", 1), bar(0, "09:30", None, direction=None), bar(0, "09:31", 2)],
    )
    assert values(get_latest_bars(versions_df), "bar_id", "close", "direction") == [
        (1, None, None),
        (2, 2, "UP"),
    ]


def test_weeks_start_at_monday_midnight_across_dst_transition(spark):
    bars_df = minute_bars(
        spark, [bar(1, "10:00", 1, open=None), bar(6, "23:59", 2), bar(8, "10:30", 3)]
    )
    weekly_bars = values(
        resample_bars(bars_df, ["1Week"]), "period_start", "open", "close", "bars"
    )
    assert weekly_bars == [(new_york_time(0), 2, 2, 2), (new_york_time(7), 3, 3, 1)]
    assert values(resample_bars(bars_df, ["1Hour"]), "period_start")[
        -1
    ] == new_york_time(8, "10:00")
    with pytest.raises(ValueError, match="timeframe"):
        resample_bars(bars_df, ["2Day"])


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kathmandu", "Pacific/Kiritimati"]
)
def test_resampling_matches_direct_aggregation_with_weekends_null_keys_and_duplicates(
    spark, zone
):
    hours = MarketHours(zone)
    timeframes = ["5Min", "7Min", "5Hour", "500Hour", "1Day", "1Week"]
    # Two weekends: one with a DST transition, and one in 1852, when local midnight fell inside a five-minute interval.
    timestamps = [
        after_start(days * 86_400 + minutes * 60)
        for days in (4, 4 - 63_000)
        for minutes in range(0, 4_500, 2)
    ]
    rows = [
        bar(0, "10:00", n % 97, bar_ts=ts, volume=n) for n, ts in enumerate(timestamps)
    ]
    edge_cases = [
        bar(0, "10:00", 1, None),
        bar(0, "10:00", 2, ""),
        bar(0, "10:00", 3, bar_ts=None),
        bar(0, "10:00", None),
    ]
    bars_df = minute_bars(
        spark, rows + [row | {"bar_id": 0, "volume": None} for row in edge_cases * 2]
    )

    result_df = resample_bars(bars_df, timeframes, hours)
    for timeframe in timeframes:
        expected_df = bars_df.groupBy(
            "symbol",
            period_start(col("bar_ts"), timeframe, hours).alias("period_start"),
        ).agg(
            min_by("open", when(col("open").isNotNull(), col("bar_ts"))).alias("open"),
            max_by("close", "bar_ts").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
        assert_same_rows(
            result_df.filter(col("timeframe") == timeframe).select(expected_df.columns),
            expected_df,
        )
    assert resample_bars(bars_df.limit(0), timeframes, hours).isEmpty()


def test_late_session_uses_first_close_as_reference_price(spark, output):
    bars = [
        bar(0, "11:55", 1),
        bar(0, "12:00", 2),
        bar(0, "12:05", 5),
        bar(1, "16:00", 7),
        bar(1, "17:00", 8),
    ]
    result_df = intraday.attach_reference_prices(
        session_bars(spark, bars), time(12), output
    )
    assert (
        values(result_df, "reference_price", "change_to_close", by="bar_ts")
        == [(2, 3)] * 3 + [(7, None)] * 2
    )
    assert tuple(spark.read.parquet(f"{output}/missing").first()) == ("AAA", 5, 0, 2, 2)


def test_lookback_counts_sessions_not_calendar_days(spark):
    df = session_bars(
        spark,
        [
            bar(0, "15:00", 1),
            bar(9, "12:00", 2),
            bar(9, "12:01", 3),
            bar(30, "13:00", 4),
        ],
    )
    assert values(
        sessions.build_lookback_rows(df, lookback=1),
        "target_date",
        "step",
        "sessions_back",
        "close",
    ) == [
        (day(9), 1, 1, 1),
        (day(9), 2, 0, 2),
        (day(30), 1, 1, 2),
        (day(30), 2, 1, 3),
    ]
    assert values(
        sessions.filter_sessions(df, [day(9), day(30)], time(12)), "close"
    ) == [2]


def test_session_completeness_reports_earliest_of_tied_longest_gaps(spark):
    tied_gaps = [
        bar(0, "11:39", 1),
        bar(0, "11:39:30", 1),
        bar(0, "13:49", 1),
        bar(0, "15:59", 1),
        bar(0, "16:00", 1),
    ]
    no_gaps = [
        bar(2, f"{minute // 60:02}:{minute % 60:02}", 1) for minute in range(570, 960)
    ]
    result_df = sessions.compute_session_completeness(
        session_bars(spark, [*tied_gaps, bar(1, "09:30", None), *no_gaps])
    )
    assert values(result_df, *result_df.columns[2:], by="trade_date") == [
        (387, 129, 0, False, 1),
        (390, 390, 0, False, 0),
        (0, 0, None, True, 0),
    ]


def test_transform_sessions_applies_length_preserving_function_per_session(spark):
    df = session_bars(
        spark, [bar(0, "10:01", 2.5), bar(0, "10:00", 1), bar(1, "10:00", 4)]
    )
    cumsum_df = sessions.transform_sessions(
        df, "close", lambda closes: closes.cumsum(), "total"
    )
    assert values(cumsum_df, "total", by="bar_ts") == [1, Decimal("3.5"), 4]
    indexed_df = sessions.transform_sessions(
        df, "close", lambda closes: list(range(len(closes))), "n", IntegerType()
    )
    assert values(indexed_df, "n", by="bar_ts") == [0, 1, 0]
    with pytest.raises(Exception, match="returned 1 values for a session of 2"):
        sessions.transform_sessions(
            df, "close", lambda closes: closes[:1], "cut"
        ).collect()
