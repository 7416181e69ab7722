"""Test error reports and model selection on hand-computed cases, and approximate reports against exact results."""

import math
from datetime import timedelta

import numpy as np
import pytest

from marketframe.operators import (
    classification,
    forecast_errors,
    model_selection,
    profiles,
)
from marketframe.queries import evaluation, trades
from marketframe.queries.evaluation_sql import FORECAST_BASIS_POINTS
from marketframe.schemas import FIT_HISTORY, FORECASTS, TRADES
from tests.building import START, bar, daily_bars, day, table
from tests.comparing import run_sql, values

NAN, INFINITY = float("nan"), float("inf")


def make_forecasts(spark, *rows):
    """Build daily forecasts for a single run.

    Each row is (reference price, predicted change, actual change, true direction, probabilities).
    """
    return table(
        spark, FORECASTS, [(1, "AAA", day(n), *row) for n, row in enumerate(rows)]
    )


def test_zero_change_counts_as_not_up_but_has_distinct_sign(spark):
    forecasts_df = make_forecasts(
        spark,
        (10.0, -1.0, 0.0),
        (10.0, 1.0, 1.0),
        (10.0, 1.0, -1.0),
        (10.0, NAN, 1.0),
        (INFINITY, 1.0, 1.0),
    )
    assert values(
        forecast_errors.compute_change_metrics(forecasts_df), "hit_rate"
    ) == pytest.approx([200 / 3])
    summary_df = forecast_errors.error_summary(
        forecast_errors.with_basis_points(forecasts_df)
    )
    assert values(summary_df, "sign_hit_rate") == pytest.approx([100 / 3])
    assert values(
        forecast_errors.compute_change_metrics(forecasts_df.limit(0), by=[]),
        "days",
        "hit_rate",
    ) == [(0, 0)]


@pytest.mark.parametrize(
    "errors, bins",
    [
        ([-3.0, 2.0, 7.0], [(-3, 1), (2, 2)]),
        ([4.0], [(4, 1)]),
        ([-5.0, -1e-17, 10.5], [(-5, 2), (0, 0), (5, 0), (10, 1)]),
    ],
)
def test_histogram_starts_at_min_error_and_last_bin_includes_upper_edge(
    spark, errors, bins
):
    errors_df = table(
        spark, "run_id int, error_bps double", [(1, error) for error in errors]
    )
    assert (
        values(
            forecast_errors.compute_error_histogram(errors_df, ["run_id"]),
            "bin_start",
            "days",
        )
        == bins
    )


def test_histogram_includes_empty_bins_up_to_outlier(spark):
    errors_df = table(spark, "run_id int, error_bps double", [(1, 0.0), (1, 50_000.0)])
    assert values(
        forecast_errors.compute_error_histogram(errors_df, ["run_id"]), "days", by="bin"
    ) == [1, *[0] * 9998, 1]


def test_forecasts_join_latest_close_on_target_date(spark):
    bars_df = daily_bars(
        spark,
        [
            bar(0, "00:00", 5.0),
            bar(0, "20:00", 12.0),
            bar(1, "00:00", 5.0),
            bar(1, "00:00", NAN),
        ],
    )
    joined_df = forecast_errors.join_official_closes(
        make_forecasts(spark, *[(10.0, 1.0)] * 3), bars_df
    )
    assert values(joined_df, "matched", "close_error", by="target_date") == [
        (True, 1),
        (True, None),
        (False, None),
    ]


def test_unseen_classes_score_zero_and_zero_probability_has_finite_loss(spark):
    valid_rows = [("UP", [0.0, 0.0, 1.0]), ("UP", [0.5, 0.5, 0.0])]
    invalid_rows = [
        ("up", [0.0, 0.0, 1.0]),
        ("UP", [0.0, 1.0]),
        ("UP", [0.0, None, 1.0]),
        ("UP", [NAN, 0.0, 1.0]),
        ("UP", None),
    ]
    df = make_forecasts(
        spark, *((None, 1.0, 5.0, *row) for row in valid_rows + invalid_rows)
    )
    report_df = classification.class_scores(classification.with_predicted_class(df))
    assert dict(values(report_df, "label", "f1")) == pytest.approx(
        {"DOWN": 0, "UNCHANGED": 0, "UP": 2 / 3, "macro": 2 / 9, "weighted": 2 / 3}
    )
    losses_df = classification.compute_run_losses(
        df, table(spark, "run_id bigint, price_scale double", [(1, 2.0)])
    )
    assert values(losses_df, "total_loss") == pytest.approx([4 - math.log(1e-7) / 2])


def test_early_stopping_counts_recorded_epochs_and_ignores_epochs_after_stop(spark):
    runs = [[3.0, 2.0, 2.0, NAN, 1.0], [3.0, None, 2.0, 5.0], [None, NAN], [None]]
    rows = [
        (run, "AAA", 2 * n + 1, None, loss)
        for run, losses in enumerate(runs)
        for n, loss in enumerate(losses)
    ]
    stop_epochs_df = model_selection.find_early_stopping_epochs(
        table(spark, FIT_HISTORY, rows * 2), patience=2
    )
    expected = [
        (7, True, 3, 2),
        (7, False, 5, 2),
        (3, True, None, None),
        (1, False, None, None),
    ]
    assert values(stop_epochs_df, *stop_epochs_df.columns[2:], by="run_id") == expected
    best_runs_df = model_selection.select_best_runs(
        stop_epochs_df, make_forecasts(spark, (1.0, 1.0, 1.0))
    )
    assert values(best_runs_df, "candidates", "run_id", "days", "rmse") == [
        (2, 0, 0, None)
    ]


def assert_quartiles(row, observations) -> None:
    sorted_values = np.sort(observations)
    assert row["n"] == len(sorted_values)
    for name, quantile in profiles.QUARTILES.items():
        ranks = np.flatnonzero(np.abs(sorted_values - row[name]) < 1e-6) + 1
        assert (
            np.abs(ranks - quantile * len(sorted_values)).min()
            <= 0.01 * len(sorted_values) + 1
        )


def test_approximate_trade_quartiles_are_within_one_percent_of_rank(spark, tables):
    trades_pdf = run_sql(
        "SELECT symbol, p AS price, s::DOUBLE AS size FROM trades", tables
    ).to_pandas()
    summary_rows = trades.approx_describe_trades(spark, tables).collect()
    assert len(summary_rows) == 2 * trades_pdf["symbol"].nunique()
    for row in summary_rows:
        observations = trades_pdf.loc[
            trades_pdf["symbol"] == row["symbol"], row["measure"]
        ].dropna()
        assert (row["mean"], row["minimum"], row["maximum"]) == pytest.approx(
            tuple(observations.agg(["mean", "min", "max"]))
        )
        assert_quartiles(row, observations)


def test_approximate_error_quartiles_are_within_one_percent_of_rank(spark, tables):
    errors_pdf = run_sql(
        f"SELECT month(target_date) AS month, error_bps FROM ({FORECAST_BASIS_POINTS})",
        tables,
    ).to_pandas()
    monthly_quartiles = evaluation.approx_error_quartiles(spark, tables).collect()
    assert len(monthly_quartiles) == errors_pdf["month"].nunique()
    for row in monthly_quartiles:
        assert_quartiles(
            row, errors_pdf.loc[errors_pdf["month"] == row["month"], "error_bps"]
        )


def test_estimated_coverage_is_within_five_percent(spark, tables):
    query = """
        SELECT coalesce(day, 'all') AS period, count(*) AS delivered,
            count(DISTINCT (symbol, x, i, t)) AS distinct_trades,
            count(DISTINCT t) AS distinct_times, count(DISTINCT symbol) AS distinct_symbols
        FROM (SELECT *, received_at::DATE::VARCHAR AS day FROM trades) GROUP BY ROLLUP (day) ORDER BY period
    """
    estimates = trades.approx_trade_coverage(spark, tables).orderBy("period").collect()
    for estimate, exact in zip(
        estimates, run_sql(query, tables).to_pylist(), strict=True
    ):
        period, row_count, *distinct_counts = exact.values()
        assert estimate[:2] == (period, row_count)
        assert estimate[2:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_coverage_distinguishes_null_fields_and_deduplicates_across_days(spark):
    overrides = [{"x": "a"}, {"t": "a"}, {"t": ""}, {}]
    rows = [
        {"symbol": "", "received_at": START + timedelta(days=days), **row}
        for row in overrides
        for days in (0, 1)
    ]
    result_df = profiles.compute_trade_coverage(table(spark, TRADES, rows))
    assert values(result_df, *result_df.columns) == [
        ("2025-03-03", 4, 4, 2, 1),
        ("2025-03-04", 4, 4, 2, 1),
        ("all", 8, 4, 2, 1),
    ]
