"""Linear forecasters pooled over all symbols, fitted with Spark ML and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    exp,
    expr,
    flatten,
    get,
    greatest,
    lit,
    size,
    stddev_pop,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from marketframe.functions.arrays import class_index, dot, segment_means
from marketframe.functions.numeric import finite_or_null
from marketframe.market import DIRECTIONS
from marketframe.models.base import (
    SEQUENCE_COLUMNS,
    Fit,
    Model,
    Trial,
    Untrained,
    Weights,
    small_table,
)
from marketframe.operators.splits import TRAIN, VALIDATION, in_split
from marketframe.storage.outputs import run_concurrently
from marketframe.storage.scratch import checkpointed

# The model inputs are a sequence's last step and its differences from the means of NUM_SEGMENTS segments, which
# together cover every step, and from the individual steps at LAGS, which add short-term detail.
NUM_SEGMENTS = 7
LAGS = (1, 5)

# Scaled inputs grow only logarithmically beyond about this size, so a single volume spike cannot dominate a forecast.
INPUT_SOFT_CLIP_SCALE = 5.0

_MIN_STDDEV = 1e-9
_UNSEEN_CLASS_LOGIT = -1000.0


def _round_params(params: np.ndarray | float) -> np.ndarray:
    """Round fitted parameters to nine decimals, since later digits depend on task completion order."""
    return np.round(params, 9)


def _double_array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")


def _linear_predictor(weights: np.ndarray) -> Column:
    """Return the dot product of ``inputs`` and ``weights[:-1]``, plus the intercept ``weights[-1]``."""
    return dot(col("inputs"), _double_array_literal(weights[:-1])) + float(weights[-1])


class _Spread(NamedTuple):
    """Standardization parameters: each input's mean and inverse standard deviation (0 for a constant input)."""

    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, moments: Row) -> "_Spread":
        mean = _round_params(moments["mean"].toArray())
        stddev = _round_params(moments["std"].toArray())
        return cls(mean, (stddev > _MIN_STDDEV) / np.maximum(stddev, _MIN_STDDEV))

    def features(self) -> Column:
        """Standardize ``inputs`` into a Spark ML feature vector."""
        centred = zip_with(
            "inputs", _double_array_literal(self.mean), lambda value, mean: value - mean
        )
        scaled = zip_with(
            centred,
            _double_array_literal(self.factor),
            lambda value, factor: value * factor,
        )
        return array_to_vector(scaled).alias("features")

    def on_inputs(self, coefficients: np.ndarray, intercept: float) -> np.ndarray:
        """Convert parameters fitted on :meth:`features` to unstandardized weights for :func:`_linear_predictor`."""
        weights = _round_params(coefficients) * self.factor
        return np.append(weights, _round_params(intercept) - weights @ self.mean)


def _compute_input_stats(train: DataFrame, *extra_aggs: Column) -> Row | None:
    """Compute the input moments and any extra aggregates in one pass. Return None if there are no rows."""
    moments = (
        Summarizer.metrics("mean", "std")
        .summary(array_to_vector(col("inputs")))
        .alias("moments")
    )
    return train.groupBy(lit(True)).agg(moments, *extra_aggs).first()


@dataclass(frozen=True)
class DirectionModel:
    """Softmax regression that predicts direction probabilities from an ``inputs`` array."""

    kind: ClassVar[str] = "direction"
    weights: Weights

    def predict(self, samples: DataFrame) -> DataFrame:
        logits = [col("_logits")[i] for i in range(len(DIRECTIONS))]
        exp_logits = [exp(logit - greatest(*logits)) for logit in logits]
        return (
            samples.withColumn(
                "_logits", array(*map(_linear_predictor, self.weights["direction"]))
            )
            .withColumn(
                "probabilities",
                array(*(exp_logit / sum(exp_logits) for exp_logit in exp_logits)),
            )
            .drop("_logits", "inputs")
        )


def fit_direction_model(train: DataFrame, penalty: float) -> Model:
    """Fit a classifier that predicts ``direction`` from ``inputs``. Classes unseen in training get probability 0."""
    stats = _compute_input_stats(train, collect_set("direction").alias("seen"))
    if stats is None:
        return Untrained()
    scaler = _Spread.of(stats["moments"])
    seen_classes = [label for label in DIRECTIONS if label in stats["seen"]]
    weights = np.zeros((len(DIRECTIONS), len(scaler.mean) + 1))
    weights[:, -1] = [
        0.0 if label in seen_classes else _UNSEEN_CLASS_LOGIT for label in DIRECTIONS
    ]
    if len(seen_classes) > 1:
        labelled = train.select(
            scaler.features(),
            class_index(col("direction"), seen_classes).cast("double").alias("label"),
        )
        model = LogisticRegression(family="multinomial", regParam=penalty).fit(labelled)
        for label, coefficients, intercept in zip(
            seen_classes, model.coefficientMatrix.toArray(), model.interceptVector
        ):
            weights[DIRECTIONS.index(label)] = scaler.on_inputs(coefficients, intercept)
    return DirectionModel({"direction": weights})


def _with_inputs(samples: DataFrame) -> DataFrame:
    """Replace the sequence columns with an ``inputs`` array. Lags are clamped to the first non-padding step."""
    if "inputs" in samples.columns:
        return samples

    def soft_clip(value: Column) -> Column:
        return INPUT_SOFT_CLIP_SCALE * asinh(
            coalesce(finite_or_null(value), lit(0.0)) / INPUT_SOFT_CLIP_SCALE
        )

    last_step = element_at("steps", -1)
    lagged_steps = array(
        *(get("steps", greatest(size("steps") - 1 - lag, lit(0))) for lag in LAGS)
    )
    reference_steps = concat(lagged_steps, segment_means(col("steps"), NUM_SEGMENTS))
    deltas = transform(
        reference_steps,
        lambda step: zip_with(last_step, step, lambda x, y: zeroifnull(x) - y),
    )
    inputs = transform(concat(last_step, flatten(deltas)), soft_clip)
    return samples.withColumn("inputs", inputs).drop(*SEQUENCE_COLUMNS)


def _weighted_slope(y: Column, x: Column, weight: Column) -> Column:
    """Return an aggregate for the weighted least-squares slope, which is null if ``x`` is constant."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x)
    return when(
        variance > _MIN_STDDEV,
        (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)) / variance,
    )


def _blended_baseline(trust: float) -> Column:
    """Interpolate between the baseline level and the naive (no-change) forecast, weighting the latter by ``trust``."""
    return col("level") + float(trust) * (col("naive") - col("level"))


@dataclass(frozen=True)
class LinearModel:
    """A blend of two baseline forecasts, plus a linear correction based on summary features of the whole sequence."""

    kind: ClassVar[str] = "linear"
    weights: Weights

    def prediction(self) -> Column:
        return _blended_baseline(self.weights["trust"][0]) + _linear_predictor(
            self.weights["correction"]
        )

    def predict(self, samples: DataFrame) -> DataFrame:
        scored = _with_inputs(samples).withColumn("prediction", self.prediction())
        return (
            DirectionModel(self.weights).predict(scored)
            if "direction" in self.weights
            else scored.drop("inputs")
        )


@dataclass(frozen=True)
class LinearLearner:
    """Ridge regression on summary features of all steps, with the penalty selected by validation loss.

    Samples also need their symbol's typical target in ``level`` and the no-change forecast in ``naive``, both in
    scaled units, and a sample ``weight`` for the loss. Fitting finds the best blend of the two baselines and then
    regresses on its residuals, so the training loss is no worse than that of either baseline.
    """

    penalties: Sequence[float] = (10.0, 0.3, 0.01, 0.0003)
    direction_penalty: float = 1.0

    def fit(self, samples: DataFrame) -> Fit:
        featurized = checkpointed(_with_inputs(samples))
        train = featurized.filter(in_split(TRAIN))
        slope = _weighted_slope(
            col("y_scaled") - col("level"), col("naive") - col("level"), col("weight")
        )
        stats = _compute_input_stats(train, slope.alias("slope"))
        if stats is None:
            return Fit.untrained(featurized)

        scaler = _Spread.of(stats["moments"])
        blend_weight = float(_round_params(stats["slope"] or 0.0).clip(0.0, 1.0))
        has_direction = "direction" in featurized.columns
        direction_weights, *candidates = run_concurrently(
            featurized.sparkSession,
            lambda: (
                fit_direction_model(train, self.direction_penalty).weights
                if has_direction
                else {}
            ),
            *(
                partial(_fit_correction, train, scaler, blend_weight, penalty)
                for penalty in self.penalties
            ),
        )
        losses = featurized.agg(
            *(
                array(_weighted_mse(model, TRAIN), _weighted_mse(model, VALIDATION))
                for model in candidates
            )
        ).first()
        trials = [
            Trial(i + 1, penalty, *losses[i])
            for i, penalty in enumerate(self.penalties)
        ]
        best_number = min(trials, key=lambda trial: trial.val_loss or 0.0).number
        return Fit(
            LinearModel(candidates[best_number - 1].weights | direction_weights),
            featurized,
            trials,
            best_number,
        )


def _fit_correction(
    train: DataFrame, spread: _Spread, trust: float, penalty: float
) -> LinearModel:
    residuals = train.select(
        spread.features(),
        (col("y_scaled") - _blended_baseline(trust)).alias("label"),
        "weight",
    )
    ridge = LinearRegression(solver="normal", regParam=penalty, weightCol="weight").fit(
        residuals
    )
    correction = spread.on_inputs(ridge.coefficients.toArray(), ridge.intercept)
    return LinearModel({"trust": np.array([trust]), "correction": correction})


def _weighted_mse(model: LinearModel, split: str) -> Column:
    """Return an aggregate for the model's weighted mean squared error on one split."""
    error = col("y_scaled") - model.prediction()
    weight = when(in_split(split), col("weight"))
    return try_divide(F.sum(weight * error**2), F.sum(weight))


def fit_ridge_weights(
    samples: DataFrame, terms: Sequence[str], penalty: float
) -> DataFrame:
    """Fit weights and an unpenalized intercept that minimize MSE plus ``penalty`` times the sum of squared weights.

    ``samples`` needs an ``inputs`` array with one value per term, and a ``label``. The normal equations take one pass.
    """
    spark = samples.sparkSession
    schema = "term string, weight double, train_samples bigint, train_rmse double"
    samples = checkpointed(samples)
    count, label_stddev = samples.agg(F.count("*"), stddev_pop("label")).first()
    if not count:
        return small_table(spark, [], schema)
    # Compensate for Spark ML dividing the penalty by the label's standard deviation.
    regression = LinearRegression(
        solver="normal",
        regParam=penalty * label_stddev,
        standardization=False,
        tol=1e-14,
        maxIter=10_000,
    )
    model = regression.fit(
        samples.select(array_to_vector(col("inputs")).alias("features"), "label")
    )
    metrics = {"train_samples": count, "train_rmse": model.summary.rootMeanSquaredError}
    weights = zip(
        [*terms, "intercept"], [*model.coefficients.toArray(), model.intercept]
    )
    return small_table(
        spark,
        [{"term": term, "weight": weight, **metrics} for term, weight in weights],
        schema,
    )
