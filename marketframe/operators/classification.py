"""Classification metrics for forecasts that have a ``true_direction`` and one probability per direction."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnan,
    lit,
    log,
    struct,
    try_divide,
)

from marketframe.functions.arrays import class_index, argmax_class
from marketframe.functions.numeric import is_finite, fraction_where
from marketframe.market import DIRECTIONS
from marketframe.operators.forecast_errors import RUN_KEY

# Clip probabilities to this minimum so that a confident misclassification has a finite loss.
PROBABILITY_FLOOR = 1e-7

_METRIC_NAMES = ("precision", "recall", "f1")


def direction_columns() -> list[Column]:
    """Expand ``probabilities`` into one column per direction, plus the most likely direction."""
    class_columns = [
        get("probabilities", i).alias(f"p_{name.lower()}")
        for i, name in enumerate(DIRECTIONS)
    ]
    return [
        *class_columns,
        argmax_class(col("probabilities"), DIRECTIONS).alias("predicted_direction"),
    ]


def with_predicted_class(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with a known true class and valid probabilities, and add ``predicted_direction``."""
    probabilities = col("probabilities")
    all_finite = reduce(
        and_, (is_finite(get(probabilities, i)) for i in range(len(DIRECTIONS)))
    )
    is_valid = (
        col("true_direction").isin(*DIRECTIONS)
        & (array_size(probabilities) == len(DIRECTIONS))
        & all_finite
    )
    return forecasts.filter(is_valid).withColumn(
        "predicted_direction", argmax_class(probabilities, DIRECTIONS)
    )


def _count_by_class(true: str | None = None, predicted: str | None = None) -> Column:
    """Return an aggregate that counts rows with the given true class, predicted class, or both."""
    filters = {"true_direction": true, "predicted_direction": predicted}
    return count_if(
        reduce(and_, (col(name) == label for name, label in filters.items() if label))
    )


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Count the days for each pair of true and predicted class, including pairs with a zero count."""

    def build_cell(true: str, predicted: str) -> Column:
        days = _count_by_class(true, predicted).alias("days")
        return struct(
            lit(true).alias("true_class"), lit(predicted).alias("predicted_class"), days
        )

    cells = [build_cell(*pair) for pair in product(DIRECTIONS, repeat=2)]
    return (
        predictions.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline("cells"))
    )


def class_scores(predictions: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Compute per-class precision, recall and F1, their ``macro`` and ``weighted`` averages, and accuracy.

    Undefined metrics are reported as 0.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def build_row(label: str, scores: Sequence[Column], support: Column) -> Column:
        metrics = (score.alias(name) for name, score in zip(_METRIC_NAMES, scores))
        return struct(lit(label).alias("label"), *metrics, support.alias("support"))

    def build_class_row(label: str) -> Column:
        tp = _count_by_class(label, label)
        num_predicted = _count_by_class(predicted=label)
        support = _count_by_class(true=label)
        scores = (
            safe_divide(tp, num_predicted),
            safe_divide(tp, support),
            safe_divide(2 * tp, num_predicted + support),
        )
        return build_row(label, scores, support).alias(label)

    class_rows = [col(label) for label in DIRECTIONS]
    days = col("days")
    macro = [
        reduce(add, (row[name] for row in class_rows)) / len(class_rows)
        for name in _METRIC_NAMES
    ]
    weighted = [
        safe_divide(
            reduce(add, (row[name] * row["support"] for row in class_rows)), days
        )
        for name in _METRIC_NAMES
    ]
    average_rows = [
        build_row("macro", macro, days),
        build_row("weighted", weighted, days),
    ]
    return (
        predictions.groupBy(*by)
        .agg(
            *map(build_class_row, DIRECTIONS),
            count("*").alias("days"),
            _accuracy().alias("accuracy"),
        )
        .select(*by, inline(array(*class_rows, *average_rows)), "accuracy")
    )


def _accuracy() -> Column:
    return fraction_where(col("true_direction") == col("predicted_direction"))


def cross_entropy(probabilities: Column, true_index: Column) -> Column:
    """Return an aggregate for the mean negative log probability of the true class."""
    return avg(-log(greatest(get(probabilities, true_index), lit(PROBABILITY_FLOOR))))


def compute_multitask_losses(
    predictions: DataFrame, scaled_error: Column, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute the losses that a price and direction model is trained on, given the price error in scaled units."""
    true_index = class_index(col("true_direction"), DIRECTIONS)
    return (
        predictions.groupBy(*by)
        .agg(
            count("*").alias("days"),
            avg(scaled_error * scaled_error).alias("price_mse"),
            avg(F.abs(scaled_error)).alias("price_mae"),
            cross_entropy(col("probabilities"), true_index).alias("cross_entropy"),
            _accuracy().alias("accuracy"),
        )
        .withColumn("total_loss", col("price_mse") + col("cross_entropy"))
    )


def compute_run_losses(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Apply :func:`compute_multitask_losses` per run, dividing price errors by the saved model's target scale."""
    actual = col("actual_change")
    predicted = col("predicted_change")
    scale = col("price_scale")
    scales = models.filter((scale > 0) & ~isnan(scale)).select("run_id", scale)
    valid_forecasts = with_predicted_class(
        forecasts.filter(is_finite(actual) & is_finite(predicted))
    )
    return compute_multitask_losses(
        valid_forecasts.join(scales, "run_id"), (actual - predicted) / scale
    )
