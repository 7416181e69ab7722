"""Test forecast jobs end to end on the sample tables: generated samples, accuracy and saved artifacts."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import unix_seconds

from marketframe.market import DIRECTIONS
from marketframe.plans import bar_direction, forecasts, intraday
from marketframe.queries import samples_sql
from marketframe.queries.daily_sql import DAILY_INDICATORS, SECOND_VENDOR_BARS
from marketframe.queries.features_sql import CLEAN_FEATURES, INTRADAY_FEATURES
from marketframe.queries.samples import DAILY_WINDOW
from marketframe.sources import csv_files
from marketframe.sources.tables import read_table
from tests.building import raw_bar, request_log, response
from tests.comparing import assert_same_rows, assert_same_table, run_sql, values

PROBABILITIES = ["p_down", "p_unchanged", "p_up"]


def squared_error(actual: pd.Series, predicted) -> float:
    return ((actual - predicted) ** 2).sum(skipna=False)


def error_against_train_mean(
    pdf: pd.DataFrame,
    split: str,
    label_col="actual_close",
    prediction_col="predicted_close",
) -> float:
    train_means = pdf[pdf["split"] == "train"].groupby("symbol")[label_col].mean()
    split_pdf = pdf[(pdf["split"] == split) & pdf["symbol"].isin(train_means.index)]
    return squared_error(
        split_pdf[label_col], split_pdf[prediction_col]
    ) / squared_error(split_pdf[label_col], split_pdf["symbol"].map(train_means))


def entropy_against_train_shares(pdf: pd.DataFrame, split: str) -> float:
    class_priors = pdf.loc[
        pdf["split"] == "train",
        "direction",
    ].value_counts(normalize=True)
    split_pdf = pdf[pdf["split"] == split]
    probabilities = split_pdf[PROBABILITIES].to_numpy()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert list(split_pdf["predicted_direction"]) == [
        DIRECTIONS[index] for index in probabilities.argmax(axis=1)
    ]
    true_class_probabilities = probabilities[
        np.arange(len(split_pdf)), split_pdf["direction"].map(DIRECTIONS.index)
    ]
    return (
        np.log(true_class_probabilities).sum()
        / np.log(split_pdf["direction"].map(class_priors)).sum()
    )


def assert_last_fifth_is_held_out(
    pdf: pd.DataFrame, order: str, train_of_rest: float = 0.9
) -> None:
    for _, group in pdf.sort_values(order).groupby("symbol"):
        n_train_val = len(group) - math.ceil(len(group) * 0.2)
        n_train = math.floor(n_train_val * train_of_rest)
        assert list(group["split"]) == ["train"] * n_train + ["validation"] * (
            n_train_val - n_train
        ) + ["test"] * (len(group) - n_train_val)


def test_close_forecast_outperforms_mean_baseline(spark, tables, output):
    result_df = forecasts.forecast_closes(
        read_table(spark, tables, "http_request_log"), output
    )
    expected = run_sql(
        f"SELECT symbol, target_date, y AS actual_close FROM ({samples_sql.SEQUENCES_CLOSE})",
        tables,
    )
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
    pdf = result_df.toPandas()
    assert_last_fifth_is_held_out(pdf, "target_date")
    assert (
        error_against_train_mean(pdf, "train") < 0.5
        and error_against_train_mean(pdf, "test") < 0.5
    )
    assert {"features", "scalers", "model", "losses", "test_errors"} <= set(
        os.listdir(output)
    )


def test_symbol_without_training_samples_has_no_predictions(spark, output):
    session_counts = {"LONG": 11, "SHORT": 9}
    responses = [
        response(
            symbol,
            [raw_bar(n, "09:30", n * n + 1) for n in range(count)],
            symbol=symbol,
        )
        for symbol, count in session_counts.items()
    ]
    pdf = forecasts.forecast_closes(request_log(spark, responses), output).toPandas()
    assert pdf.groupby("symbol")["predicted_close"].agg(
        ["size", "count"]
    ).to_numpy().tolist() == [[4, 4], [2, 0]]
    assert error_against_train_mean(pdf, "train") < 1


def test_change_forecast_fits_model_and_writes_reports(spark, tables, output):
    csv_files.write_features(
        intraday.cleaned_log_features(read_table(spark, tables, "http_request_log")),
        f"{output}/csv",
    )
    result_df = forecasts.forecast_changes(spark, f"{output}/csv", output)
    columns = "symbol, target_date, split, reference_price, y AS actual_change"
    expected = run_sql(
        f"SELECT {columns} FROM ({samples_sql.CHANGE_TRAINING_SET})", tables
    )
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)

    pdf = result_df.toPandas()
    np.testing.assert_allclose(
        pdf["error_bps"],
        pdf.eval("10000 * (actual_change - predicted_change) / reference_price"),
    )
    train_std = pdf["symbol"].map(
        pdf[pdf["split"] == "train"]
        .groupby("symbol")["actual_change"]
        .std(ddof=0)
        .replace(0, 1)
    )
    scaled_pdf = pdf.assign(
        actual=pdf["actual_change"] / train_std,
        predicted=pdf["predicted_change"] / train_std,
    )
    assert error_against_train_mean(scaled_pdf, "train", "actual", "predicted") < 1
    for report in (
        "test_metrics",
        "error_summary",
        "error_histogram",
        "monthly_errors",
    ):
        assert (
            sum(values(spark.read.parquet(f"{output}/{report}"), "days"))
            == (pdf["split"] == "test").sum()
        )
    assert {"large_errors", "up_down_errors", "skipped", "splits"} <= set(
        os.listdir(output)
    )


def test_price_and_direction_model_fits_and_saved_model_reproduces_predictions(
    spark, tables, output
):
    features_df = intraday.build_cleaned_bar_features(
        read_table(spark, tables, "minute_bars")
    )
    result_df = forecasts.forecast_prices_and_directions(features_df, output)
    pdf = result_df.toPandas()
    assert_last_fifth_is_held_out(pdf, "target_date")
    assert (
        error_against_train_mean(pdf, "train") < 1
        and error_against_train_mean(pdf, "test") < 1
    )
    assert entropy_against_train_shares(pdf, "train") < 1

    latest_df = spark.read.parquet(f"{output}/latest_scores")
    assert latest_df.count() == len(pdf.dropna().groupby("symbol").tail(20))
    assert_same_rows(
        latest_df,
        result_df.join(latest_df, ["symbol", "target_date"], "left_semi").select(
            latest_df.columns
        ),
    )
    assert {"test_losses", "class_scores", "confusion"} <= set(os.listdir(output))


def test_direction_classifier_learns_without_lookahead(spark, tables, output):
    bars_df = read_table(spark, tables, "minute_bars")
    result_df = bar_direction.train_direction_classifier(bars_df, output)
    pdf = result_df.toPandas()
    assert_last_fifth_is_held_out(pdf, "bar_ts", train_of_rest=1.0)
    assert (
        entropy_against_train_shares(pdf, "train") < 1
        and entropy_against_train_shares(pdf, "test") < 1
    )

    morning_bars_df = bars_df.filter(
        unix_seconds("bar_ts") % 86_400 < 16 * 3600
    ).filter(unix_seconds("bar_ts") % 86_400 > 6 * 3600)
    scored_df = bar_direction.score_bars(
        morning_bars_df.drop("direction"), output
    ).join(result_df, ["symbol", "bar_ts"], "left_semi")
    assert not scored_df.isEmpty()
    assert_same_rows(
        scored_df,
        result_df.join(scored_df, ["symbol", "bar_ts"], "left_semi").select(
            scored_df.columns
        ),
    )


def test_every_symbol_is_either_predicted_or_reported_as_short_history(
    spark, tables, output
):
    bars_df = read_table(spark, tables, "daily_bars")
    predicted_symbols = set(
        values(forecasts.forecast_next_days(bars_df, DAILY_WINDOW, output), "symbol")
    )
    short_histories = dict(
        values(spark.read.parquet(f"{output}/short_histories"), "symbol", "usable_rows")
    )
    assert (
        predicted_symbols ^ set(short_histories) == set(values(bars_df, "symbol"))
        and 0 in short_histories.values()
    )
