"""Tests for session summaries, profiles and error reports against hand-computed or pandas results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from marketframe.operators import forecast_errors, partitioning, profiles, sessions
from marketframe.operators.features import with_session_features
from marketframe.operators.log_calls import get_request_status
from marketframe.operators.log_reads import audit_requests
from marketframe.schemas import FETCH_TASKS, FORECASTS
from tests.building import (
    bar,
    closes,
    daily_bars,
    day,
    log_calls,
    minute_bars,
    new_york_time,
    request_log,
    response,
    session_bars,
    table,
    task,
)
from tests.comparing import values


def test_session_prices_are_null_without_qualifying_bars(spark):
    prices = {
        (0, "09:29"): 1,
        (0, "09:30"): 2,
        (0, "15:55"): 3,
        (0, "15:56"): 4,
        (1, "18:00"): 5,
        (2, "09:31"): 6,
    }
    result = sessions.get_session_prices(
        session_bars(
            spark, [bar(*day_and_time, price) for day_and_time, price in prices.items()]
        )
    )
    assert values(result, *result.columns[1:]) == [
        (day(0), 2, 2, 3, 4, 6),
        (day(1), None, 5, None, 5, None),
        (day(2), None, 6, 6, 6, None),
    ]


def test_calendar_and_first_bars_use_exchange_dates_and_latest_revisions(spark):
    bars = session_bars(
        spark,
        [
            bar(0, "04:00", 1),
            bar(0, "23:59", 2),
            bar(0, "04:00", None),
            bar(9, "00:00", 4),
        ],
    )
    calendar = sessions.number_sessions(bars)
    assert values(calendar, *calendar.columns[1:]) == [
        (day(0), 1, None, False),
        (day(9), 2, day(0), True),
    ]
    assert values(sessions.get_first_session_bars(bars), "bar_id", "close") == [
        (2, None),
        (3, 4),
    ]


def test_tasks_select_full_sessions_for_matching_symbol(spark):
    ranges = [((0, "23:00"), (1, "00:00"))] * 2 + [((2, "11:00"), (2, "10:00"))]
    tasks = table(
        spark,
        FETCH_TASKS,
        [
            task(1, start_ts=new_york_time(*start), end_ts=new_york_time(*end))
            for start, end in ranges
        ],
    )
    bars = session_bars(
        spark,
        [bar(n, "10:30", n, symbol) for n in range(3) for symbol in ("AAA", "aaa")],
    )
    result = sessions.filter_sessions(bars, sessions.expand_tasks_to_sessions(tasks))
    assert values(result, "symbol", "close") == [("AAA", 0), ("AAA", 1)]


def test_momentum_lags_by_bar_count_within_session(spark):
    prices = pd.Series(np.arange(12) ** 2)
    bars = [bar(0, f"10:{3 * n:02}", price) for n, price in prices.items()] + [
        bar(1, "10:00", 1)
    ]
    result = (
        with_session_features(session_bars(spark, bars)).orderBy("bar_ts").toArrow()
    )
    for lag in (5, 10):
        np.testing.assert_array_equal(
            result[f"momentum_{lag}"], [*prices.diff(lag), np.nan]
        )


def test_coverage_counts_nulls_in_latest_bar_versions_only(spark):
    bars = [
        bar(0, "10:00", None),
        bar(0, "10:00", 1, volume=None),
        bar(0, "23:00", 1),
        bar(3, "10:00", 1),
    ]
    result = profiles.compute_bar_coverage(
        minute_bars(spark, bars), ["close", "volume"]
    )
    totals = 4, 3, 2, day(0), day(3)
    assert values(result, *result.columns[1:]) == [
        ("close", 0, *totals),
        ("volume", 1, *totals),
    ]


@pytest.mark.parametrize("hot_from", [50_000, 3])
def test_describe_matches_pandas_for_missing_single_and_tied_values(
    spark, monkeypatch, hot_from
):
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", hot_from)
    prices = {
        "MANY": [4.0, 1.0, 4.0, np.nan, 9.5, 2.0, 30.0],
        "NONE": [np.nan],
        "ONE": [7.0],
    }
    bars = daily_bars(
        spark,
        [row for symbol, series in prices.items() for row in closes(series, symbol)],
    )
    result = profiles.describe_bars(bars, ["close"])
    stats = np.array(values(result, *result.columns[2:], by="symbol"), float)
    np.testing.assert_allclose(
        stats, [pd.Series(series).describe() for series in prices.values()]
    )


def test_head_and_tail_overlap_for_short_series(spark):
    bars = daily_bars(
        spark,
        [*closes([1.0, 2.0, 3.0]), bar(1, "00:00", np.nan), *closes([5.0], "ONE")],
    )
    assert values(
        profiles.get_head_and_tail(bars, head=2, tail=2),
        "symbol",
        "side",
        "row_number",
        "close",
    ) == [
        ("AAA", "head", 1, 1),
        ("AAA", "head", 2, None),
        ("AAA", "tail", 2, None),
        ("AAA", "tail", 3, 3),
        ("ONE", "head", 1, 5),
        ("ONE", "tail", 1, 5),
    ]


def test_reports_audit_verdict_and_status_per_request(spark):
    calls = [
        ("complete", "early", "[]"),
        ("start", "early", "url"),
        ("start", "fine", None),
        ("start", "fine", "url"),
        ("complete", "fine", "[]"),
        ("complete", "stored", "[]"),
        ("complete", "stray", "[]"),
        ("start", "waiting", "url"),
        ("point", "ignored", "{}"),
    ]
    audit = audit_requests(
        request_log(spark, [response("stored", "[]")]), log_calls(spark, calls)
    )
    assert values(audit, "verdict", by="id") == [
        "ok",
        "started_again",
        "completed_again",
        "never_started",
        "open",
    ]
    assert values(
        get_request_status(log_calls(spark, calls)),
        "state",
        "latency_micros",
        by="request_id",
    ) == [
        ("open", None),
        ("completed", -1_000_000),
        ("no_start", None),
        ("no_start", None),
        ("open", None),
    ]


def test_persistence_baseline_repeats_last_known_move_and_treats_flat_as_not_up(spark):
    moves = {0: 3, 1: -1, 3: 0}
    bars = [
        row
        for n, move in moves.items()
        for row in (bar(n, "12:00", 10), bar(n, "15:55", 10 + move))
    ]
    bars += [bar(2, "13:00", 9), bar(0, "10:00", 1, "B")]
    result = forecast_errors.compute_baseline_errors(session_bars(spark, bars))
    assert values(result, *result.columns[1:]) == [
        pytest.approx((2, 2.5, 8.5**0.5, 0.5**0.5, 50))
    ]


def test_errors_in_price_units_and_basis_points(spark):
    rows = [
        (1, "A", day(0), 100.0, 1.0, 4.0),
        (1, "A", day(1), 200.0, 2.0, -2.0),
        (2, "A", day(0), 50.0, 1.0, 1.0),
    ]
    forecasts = table(spark, FORECASTS, rows)
    metrics = values(
        forecast_errors.compute_change_metrics(forecasts),
        "mse",
        "rmse",
        "mae",
        "mean_offset",
        by="run_id",
    )
    assert metrics == [pytest.approx((12.5, 12.5**0.5, 3.5, -0.5)), (0, 0, 0, 0)]
    summary = forecast_errors.error_summary(
        forecast_errors.with_basis_points(forecasts)
    )
    assert values(summary, *summary.columns[2:], by="run_id") == [
        pytest.approx((2, 50, 500 / 2**0.5, 250, -200, 300, -100, 400, 50)),
        pytest.approx((1, 0, None, 0, 0, 0, 200, 200, 100)),
    ]


def test_large_error_threshold_is_exclusive_and_direction_summary_skips_flat_days(
    spark,
):
    january_rows = [
        (date(2023, 1, 31), 10.0, 50.0),
        (date(2024, 1, 1), 20.0, -50.5),
        (date(2024, 1, 9), 0.0, -50.0),
    ]
    rows = [("A", *row) for row in (*january_rows, (date(2024, 2, 1), -5.0, 7.0))]
    scored = table(
        spark,
        "symbol string, target_date date, actual_bps double, error_bps double",
        rows,
    )
    assert values(forecast_errors.filter_large_errors(scored), "error_bps") == [-50.5]

    january_errors = pd.Series([error for *_, error in january_rows])
    by_month = values(
        forecast_errors.summarize_errors_by_month(scored, []),
        "month",
        "days",
        "mean_error",
        "stddev_error",
    )
    assert by_month == [
        pytest.approx((1, 3, january_errors.mean(), january_errors.std())),
        (2, 1, 7, None),
    ]
    by_direction = forecast_errors.summarize_errors_by_direction(scored, [])
    assert values(by_direction, *by_direction.columns) == [
        ("down", 1, 7, 7),
        ("up", 2, -0.25, 50.25),
    ]
    by_year_month = forecast_errors.summarize_errors_by_year_month(scored)
    assert values(by_year_month, *by_year_month.columns[1:]) == [
        (date(2023, 1, 1), 1, 50, 50, 0),
        (date(2024, 1, 1), 2, -50.25, 50.25, 1),
        (date(2024, 2, 1), 1, 7, 7, 0),
    ]
