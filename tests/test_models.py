"""Tests that learners recover synthetic signals and that network scoring matches a NumPy reference."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, var_pop

from marketframe.functions.arrays import segment_means
from marketframe.models import per_symbol, saved
from marketframe.models.linear import (
    LinearLearner,
    fit_direction_model,
    fit_ridge_weights,
)
from marketframe.models.store import load_model, build_weights_table
from marketframe.operators.features import with_session_features
from marketframe.operators.sequences import (
    SequenceShape,
    direction_sequences,
    padded_steps,
)
from marketframe.plans import training_sets
from marketframe.queries import samples
from marketframe.schemas import SAVED_MODELS
from marketframe.sources.tables import read_table
from tests.building import START, bar, session_bars, table
from tests.comparing import assert_same_rows, exact_ridge, values

SAMPLES_SCHEMA = """symbol string, target_ts timestamp, split string, steps array<array<double>>, y_scaled double,
    direction string, level double, naive double, weight double"""


def make_synthetic_samples(spark, count: int = 1200, signal: float = 1.0):
    """Build samples whose target is the first feature's last change plus noise, with its sign as the direction."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(count, 6, 2))
    y = signal * (x[:, -1, 0] - x[:, -2, 0]) + rng.normal(
        0, 0.1 if signal else 1, count
    )
    split = np.repeat(
        ["train", "validation", "test"],
        [count - 2 * (count // 6), count // 6, count // 6],
    )
    rows = [
        (
            "AB"[n % 2],
            START + timedelta(days=n),
            split[n],
            x[n].tolist(),
            y[n],
            "UP" if y[n] > 0 else "DOWN",
            0.0,
            0.0,
            1.0,
        )
        for n in range(count)
    ]
    return table(spark, SAMPLES_SCHEMA, rows)


def test_learner_recovers_signal_and_reloaded_model_matches(spark, output):
    fit = LinearLearner().fit(make_synthetic_samples(spark))
    predicts_up = col("probabilities")[2] > col("probabilities")[0]
    metrics = avg((col("y_scaled") - col("prediction")) ** 2), avg(
        (predicts_up == (col("direction") == "UP")).cast("int")
    )
    mse, accuracy = fit.predictions.filter("split = 'test'").agg(*metrics).first()
    assert mse < 0.2 and accuracy > 0.85
    assert values(fit.history().filter("kept"), "number") == [fit.kept]

    build_weights_table(spark, fit.model).write.parquet(output)
    reloaded_predictions = load_model(spark, output).predict(
        make_synthetic_samples(spark)
    )
    assert values(reloaded_predictions, "prediction", by="target_ts") == pytest.approx(
        values(fit.predictions, "prediction", by="target_ts"), abs=1e-5
    )


def test_penalty_is_selected_by_validation_loss(spark):
    fit = LinearLearner().fit(make_synthetic_samples(spark, 48, signal=0))
    assert fit.trials[fit.kept - 1].val_loss == min(
        trial.val_loss for trial in fit.trials
    )
    assert fit.trials[-1].loss < fit.trials[0].loss


@pytest.mark.parametrize("length, count", [(1, 3), (5, 7), (90, 7), (91, 7)])
def test_segments_cover_every_step(spark, length, count):
    steps = table(spark, "steps array<array<double>>", [(np.eye(length).tolist(),)])
    means = np.array(steps.select(segment_means(col("steps"), count)).first()[0])
    assert means.shape == (count, length) and (means.sum(axis=0) > 0).all()
    np.testing.assert_allclose(means.sum(axis=1), 1)


def unexplained_variance_ratio(fit) -> float:
    test_df = fit.predictions.filter("split = 'test'")
    return test_df.agg(
        avg((col("y_scaled") - col("prediction")) ** 2) / var_pop("y_scaled")
    ).first()[0]


def test_learner_recovers_signal_in_oldest_lookback_session(spark, output):
    volumes = np.random.default_rng(0).integers(1, 40, 700).tolist()
    bars = [
        bar(n, bar_time, 100 + volumes[n - 6] * (bar_time == "15:55"), volume=volume)
        for n, volume in enumerate(volumes)
        for bar_time in [*(f"10:{minute:02}" for minute in range(35)), "15:55"]
    ]
    features = with_session_features(session_bars(spark, bars))
    training_set = training_sets.build_change_training_set(
        features, output, SequenceShape(["volume"])
    )
    assert unexplained_variance_ratio(LinearLearner().fit(training_set.samples)) < 0.05


def test_single_class_is_predicted_with_probability_one(spark):
    df = table(
        spark,
        "inputs array<double>, direction string",
        [([1.0], "UNCHANGED"), ([2.0], "UNCHANGED")],
    )
    assert (
        values(fit_direction_model(df, 0.1).predict(df), "probabilities")
        == [[0, 1, 0]] * 2
    )


@pytest.mark.parametrize("count", [1, 2, 200])
def test_ridge_matches_exact_solution_with_constant_and_duplicate_features(
    spark, count
):
    base = np.random.default_rng(1).random((count, 3))
    x = np.column_stack([base[:, 0], base[:, 0], np.full(count, 0.3), base[:, 1]])
    y = base @ [1, -2, 0.1]
    train_df = table(spark, "inputs array<double>, label double", zip(x.tolist(), y))
    assert values(
        fit_ridge_weights(train_df, "abcd", 0.001), "weight", by="term"
    ) == pytest.approx(exact_ridge(x, y, 0.001), abs=1e-7)
    assert fit_ridge_weights(train_df.limit(0), "abcd", 0.001).isEmpty()


def least_squares_trainer() -> per_symbol.Trainer:
    """Return a least-squares trainer as an example of a user-supplied trainer."""

    class LeastSquaresTrainer:
        def train(self, x, y, batch_size):
            while True:
                yield {"kernel": np.linalg.lstsq(x.reshape(len(x), -1), y)[0]}

        def predict(self, weights, x):
            return x.reshape(len(x), -1) @ weights["kernel"]

    return LeastSquaresTrainer()


@pytest.mark.parametrize(
    "trainer",
    [per_symbol.LinearTrainer(), least_squares_trainer()],
    ids=["linear", "caller's"],
)
def test_per_symbol_models_train_and_score_independently(spark, trainer):
    samples_df = make_synthetic_samples(spark)
    models = per_symbol.fit_per_symbol(samples_df, trainer)
    scored = per_symbol.score_per_symbol(
        samples_df.filter("split = 'test'"), models.filter("symbol = 'A'"), trainer
    )
    assert tuple(
        scored.agg(
            F.count("*"), avg((col("y_scaled") - col("prediction")) ** 2) < 0.1
        ).first()
    ) == (100, True)

    subset_models = per_symbol.fit_per_symbol(
        samples_df.filter("symbol = 'A' AND split <> 'test' OR split = 'validation'"),
        trainer,
    )
    assert_same_rows(
        per_symbol.explode_loss_history(subset_models),
        per_symbol.explode_loss_history(models).filter("symbol = 'A'"),
    )


def reference_forward_pass(model: dict, x: list) -> list[float]:
    """Compute a saved LSTM's predicted close and class probabilities for one sequence in NumPy."""
    params = {name: np.array(value) for name, value in model.items()}
    hidden = cell = np.zeros(len(params["recurrent_kernel"]))
    for step in (np.array(x) - params["feature_mean"]) / params["feature_scale"]:
        i, f, g, o = (
            step @ params["input_kernel"]
            + hidden @ params["recurrent_kernel"]
            + params["gate_bias"]
        ).reshape(4, -1)
        cell = cell / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        hidden = np.tanh(cell) / (1 + np.exp(-o))
    price, *logits = (
        np.maximum(hidden @ params["dense_kernel"] + params["dense_bias"], 0)
        @ params["head_kernel"]
        + params["head_bias"]
    )
    return [
        price * params["price_scale"] + params["price_mean"],
        *np.exp(logits) / np.exp(logits).sum(),
    ]


def saved_model(run_id: int, **overrides) -> dict:
    rng = np.random.default_rng(run_id)
    units = 2 + run_id % 3
    shapes = (2, 4 * units), (units, 4 * units), 4 * units, (units, 5), 5, (5, 4), 4
    weights = {
        name: rng.normal(0, 0.5, shape)
        for name, shape in zip(saved.WEIGHT_COLUMNS, shapes)
    }
    scalers = {
        "feature_mean": [5.0, 90.0],
        "feature_scale": [4.0, 30.0],
        "price_mean": 7.0,
        "price_scale": 2.0,
    }
    return {
        "run_id": run_id,
        "symbol": "AAA",
        **scalers,
        **{name: array.tolist() for name, array in weights.items()},
        **overrides,
    }


def test_tiled_scoring_scores_each_model_sample_pair_once(spark):
    features = with_session_features(
        session_bars(
            spark,
            [bar(n, "10:00", n, symbol) for n in range(9) for symbol in ("AAA", "B")],
        )
    )
    sequences = direction_sequences(
        features, SequenceShape(["close", "volume"], lookback=1, fixed_length=500)
    )
    models = [saved_model(run_id) for run_id in range(5)]
    models_df = table(spark, SAVED_MODELS, [*models, saved_model(9, symbol="NO BARS")])
    scored = saved.score_with_models(
        sequences, models_df, tile_samples=3, tile_models=2
    )

    inputs = values(
        sequences.samples().filter("symbol = 'AAA'").withColumn("x", padded_steps()),
        "x",
        by="target_date",
    )
    actual = [
        [close, *probabilities]
        for close, probabilities in values(
            scored, "predicted_close", "probabilities", by=["run_id", "target_date"]
        )
    ]
    np.testing.assert_allclose(
        actual,
        [reference_forward_pass(model, x) for model in models for x in inputs],
        rtol=1e-10,
    )


def test_shuffle_size_does_not_scale_with_model_count(spark, new_disk_bytes):
    rng = np.random.default_rng(0)
    bar_times = [
        f"{hour}:{minute:02}" for hour in range(10, 15) for minute in range(60)
    ]
    bars = [
        bar(n, bar_time, round(rng.uniform(1, 9), 4))
        for n in range(40)
        for bar_time in bar_times
    ]
    shape = SequenceShape(["close", "vwap"])
    sequences = direction_sequences(
        with_session_features(session_bars(spark, bars)), shape
    )
    models = table(spark, SAVED_MODELS, [saved_model(run_id) for run_id in range(40)])

    new_disk_bytes()
    scored = saved.score_with_models(sequences, models, tile_models=1)
    pairs = [(row.run_id, row.target_date) for row in scored.collect()]
    assert len(pairs) == len(set(pairs)) == 40 * 33
    assert new_disk_bytes() < 15 * len(bars) * 8 * len(shape.features)


def test_validate_models_flags_only_invalid_models(spark):
    cases = [
        ({}, None),
        ({"gate_bias": [0.0]}, "unfitting shapes"),
        ({"head_kernel": [[0.0] * 4] * 3 + [None]}, "unfitting shapes"),
        ({"price_mean": float("nan")}, "null or NaN number"),
        ({"head_bias": [0.0, None, 0.0, 0.0]}, "null or NaN number"),
        ({"feature_scale": [1.0, -0.0]}, "zero feature scale"),
    ]
    models = table(
        spark,
        SAVED_MODELS,
        [saved_model(n, **overrides) for n, (overrides, _) in enumerate(cases)],
    )
    assert values(saved.validate_models(models, 2), "reason", by="run_id") == [
        reason for _, reason in cases
    ]
