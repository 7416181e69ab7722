"""Tests for inference on unlabelled data with saved and exported models."""

from dataclasses import replace

import numpy as np
import pytest
from marketframe.operators.sequences import CHANGE_SHAPE, SequenceShape
from marketframe.plans import forecasts, intraday, predictions
from marketframe.schemas import SAVED_MODELS
from marketframe.sources import csv_files
from tests.building import (
    bar,
    closes,
    day,
    minute_bars,
    new_york_time,
    raw_bar,
    request_log,
    response,
    table,
)
from tests.comparing import assert_same_rows, values
from tests.test_models import saved_model, reference_forward_pass


def test_close_prediction_ignores_bars_after_cutoff(spark, tmp_path):
    def make_response(symbol: str, num_sessions: int) -> dict:
        moves = [
            (n, bar_time, k * (n % 3 - 1))
            for n in range(num_sessions)
            for k, bar_time in enumerate(("12:00", "15:55"))
        ]
        return response(
            symbol,
            [raw_bar(n, bar_time, 50 + n + move) for n, bar_time, move in moves],
            symbol=symbol,
        )

    shape = replace(CHANGE_SHAPE, fixed_length=15)
    model_path = f"{tmp_path}/kept"
    log = [
        make_response("AAA", 20),
        make_response("NEW", 7),
        make_response("SHORT", 6),
        make_response("LATE", 9),
    ]
    log.append(response("afternoon", [raw_bar(9, "12:05", 1)], symbol="LATE"))
    csv_files.write_features(
        intraday.cleaned_log_features(request_log(spark, log)), f"{tmp_path}/csv"
    )
    forecasts.forecast_changes(spark, f"{tmp_path}/csv", model_path, shape=shape)

    result = predictions.predict_closes_at_cutoff(
        request_log(spark, log), model_path, f"{tmp_path}/noon", shape
    )
    assert values(
        result, "symbol", "target_date", "status", "reference_price", "real_steps"
    ) == [
        ("AAA", day(19), "scored", 69, 13),
        ("LATE", day(9), "no_morning", None, None),
        ("NEW", day(6), "no_model", None, None),
        ("SHORT", day(5), "short_history", None, None),
    ]
    scored = result.filter("status = 'scored'").first()
    assert [step[3] for step in scored.x[:3] + scored.x[-1:]] == [0, 0, 63, 69]
    assert scored.predicted_close == 69 + scored.predicted_change

    extended_log = request_log(
        spark, [*log, response("later", [raw_bar(19, "12:05", 999)], 5)]
    )
    assert_same_rows(
        predictions.predict_closes_at_cutoff(
            extended_log, model_path, f"{tmp_path}/again", shape
        ),
        result,
    )


def test_direction_prediction_uses_unlabelled_bars_up_to_cutoff(spark, output):
    bars = [
        bar(n, bar_time, 2 * n + k)
        for n in range(3)
        for k, bar_time in enumerate(("12:00", "12:01"), 1)
    ]
    bars += [bar(0, "10:00", 1, symbol) for symbol in ("LATE", "SHORT", "UNKNOWN")] + [
        bar(1, "13:00", 1, "LATE")
    ]
    models = [
        saved_model(n, symbol=symbol)
        for n, symbol in enumerate(("AAA", "AAA", "LATE", "SHORT"))
    ]
    shape = SequenceShape(["close", "volume"], lookback=1, fixed_length=4)
    unlabelled_df = minute_bars(spark, bars).drop("direction")
    models_df = table(spark, SAVED_MODELS, models)
    result = predictions.predict_directions_at_cutoff(
        unlabelled_df, models_df, output, shape=shape
    )

    assert values(result, "run_id", "last_bar_ts", "real_steps") == [
        (n, new_york_time(2, "12:00"), 3) for n in range(2)
    ]
    expected = [
        reference_forward_pass(model, [[0, 0], [3, 100], [4, 100], [5, 100]])
        for model in models[:2]
    ]
    np.testing.assert_allclose(
        values(result, "predicted_close", "p_down", "p_unchanged", "p_up", by="run_id"),
        expected,
    )
    assert values(
        spark.read.parquet(f"{output}/skipped_symbols"), "symbol", "reason"
    ) == [
        ("LATE", "no_morning"),
        ("SHORT", "short_history"),
        ("UNKNOWN", "no_model"),
    ]
