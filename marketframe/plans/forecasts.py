"""Four end-to-end forecast jobs that turn raw inputs into predictions and test reports.

Each job writes its ``model``, ``scalers``, trial ``losses``, ``predictions`` and reports to its output folder.
The default learner is linear and can be replaced with any other ``models.base.Learner``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from marketframe.functions.numeric import difference_bps, root_mean_square
from marketframe.functions.urls import VENDOR_URL
from marketframe.models.base import Fit, Learner
from marketframe.models.linear import LinearLearner
from marketframe.models.store import load_model, build_weights_table
from marketframe.operators import classification, forecast_errors
from marketframe.operators.classification import direction_columns
from marketframe.operators.daily_windows import WindowShape
from marketframe.operators.profiles import last_n_per_symbol
from marketframe.operators.scaling import unscale_target
from marketframe.operators.sequences import (
    CHANGE_SHAPE,
    CLOSE_SHAPE,
    SAMPLE_KEY,
    Sequences,
    SequenceShape,
)
from marketframe.operators.splits import TEST, in_split
from marketframe.plans import daily, intraday, training_sets
from marketframe.sources import csv_files
from marketframe.storage.outputs import run_concurrently, write_reports, write_table

DEFAULT_LEARNER = LinearLearner()

_PER_SYMBOL = ["symbol"]


def _close_columns() -> list[Column]:
    """Return the actual and predicted close columns, in price units."""
    return [
        col("y").alias("actual_close"),
        unscale_target(col("prediction")).alias("predicted_close"),
    ]


def _save_fit_outputs(fit: Fit, predictions: DataFrame, output: str) -> DataFrame:
    """Write the model, losses and predictions, and return the predictions read back from storage."""
    weights = build_weights_table(predictions.sparkSession, fit.model)
    return write_reports(
        {"model": weights, "losses": fit.history(), "predictions": predictions}, output
    )["predictions"]


def _report_close_errors(predictions: DataFrame, output: str) -> DataFrame:
    error = col("actual_close") - col("predicted_close")
    test_by_symbol = predictions.filter(in_split(TEST)).groupBy("symbol")
    metrics = test_by_symbol.agg(
        count("*").alias("days"),
        avg(F.abs(error)).alias("test_mae"),
        root_mean_square(error).alias("test_rmse"),
    )
    return write_table(metrics, f"{output}/test_errors")


def _with_untrained_symbols(
    predictions: DataFrame, training_set: training_sets.TrainingSet
) -> DataFrame:
    """Append samples with null predictions for symbols that have no training samples, and therefore no scalers."""
    untrained = training_set.sequences.targets.join(
        training_set.scalers, "symbol", "left_anti"
    )
    combined = predictions.unionByName(
        untrained.withColumnRenamed("y", "actual_close"), allowMissingColumns=True
    )
    return combined.select(predictions.columns)


def forecast_closes(
    log: DataFrame,
    output: str,
    learner: Learner = DEFAULT_LEARNER,
    shape: SequenceShape = CLOSE_SHAPE,
    base_url: str = VENDOR_URL,
) -> DataFrame:
    """Train on the request log and predict each session's close. The cleaned features are also exported as CSV."""
    cleaned = intraday.cleaned_log_features(
        log, base_url=base_url, rejects=f"{output}/rejected_bars"
    )
    features = intraday.export_features(cleaned, f"{output}/features")
    training_set = training_sets.build_close_training_set(features, output, shape)
    fit = learner.fit(training_set.samples)
    predictions = _save_fit_outputs(
        fit, fit.predictions.select(*SAMPLE_KEY, "split", *_close_columns()), output
    )
    _report_close_errors(predictions, output)
    return _with_untrained_symbols(predictions, training_set)


def forecast_changes(
    spark: SparkSession,
    features_csv: str,
    output: str,
    learner: Learner = DEFAULT_LEARNER,
    shape: SequenceShape = CHANGE_SHAPE,
) -> DataFrame:
    """Train on the feature CSV, predict each session's cutoff-to-close price change, and write error reports."""
    fit = learner.fit(
        training_sets.build_change_training_set(
            csv_files.read_features(spark, features_csv), output, shape
        ).samples
    )
    change_columns = {
        "actual_change": col("y"),
        "predicted_change": unscale_target(col("prediction")),
    }
    error = difference_bps(
        col("actual_close") - col("predicted_close"), col("reference_price")
    )
    price_columns = [
        "reference_price",
        "actual_change",
        "actual_close",
        "predicted_change",
        "predicted_close",
    ]
    with_closes = forecast_errors.with_closes(
        fit.predictions.withColumns(change_columns)
    )
    predictions = _save_fit_outputs(
        fit,
        with_closes.select(
            *SAMPLE_KEY, "split", *price_columns, error.alias("error_bps")
        ),
        output,
    )

    test_predictions = predictions.filter(in_split(TEST))
    test_errors = forecast_errors.with_basis_points(test_predictions)
    reports = {
        "test_metrics": forecast_errors.compute_change_metrics(
            test_predictions, _PER_SYMBOL
        ),
        "error_summary": forecast_errors.error_summary(test_errors, _PER_SYMBOL),
        "error_histogram": forecast_errors.compute_error_histogram(
            test_errors, _PER_SYMBOL
        ),
        "large_errors": forecast_errors.filter_large_errors(test_errors),
        "monthly_errors": forecast_errors.summarize_errors_by_month(
            test_errors, _PER_SYMBOL
        ),
        "up_down_errors": forecast_errors.summarize_errors_by_direction(
            test_errors, _PER_SYMBOL
        ),
    }
    write_reports(reports, output)
    return predictions


def forecast_prices_and_directions(
    labelled_features: DataFrame,
    output: str,
    learner: Learner = DEFAULT_LEARNER,
    shape: SequenceShape = CLOSE_SHAPE,
    num_latest: int = 20,
) -> DataFrame:
    """Train on cleaned features with a ``direction``, predict each session's close and direction, and write reports.

    The last ``num_latest`` samples per symbol are rescored with the saved model and scalers.
    """
    training_set = training_sets.build_price_direction_training_set(
        labelled_features, output, shape
    )
    fit = learner.fit(training_set.samples)
    actual_close, predicted_close = _close_columns()
    scaled_error = (col("y_scaled") - col("prediction")).alias("scaled_error")
    columns = [
        *SAMPLE_KEY,
        "split",
        actual_close,
        "direction",
        predicted_close,
        *direction_columns(),
    ]
    predictions = _save_fit_outputs(
        fit, fit.predictions.select(*columns, "probabilities", scaled_error), output
    )

    test_predictions = predictions.filter(in_split(TEST)).withColumnRenamed(
        "direction", "true_direction"
    )
    reports = {
        "test_losses": classification.compute_multitask_losses(
            test_predictions, col("scaled_error"), _PER_SYMBOL
        ),
        "class_scores": classification.class_scores(test_predictions, _PER_SYMBOL),
        "confusion": classification.compute_confusion_matrix(
            test_predictions, _PER_SYMBOL
        ),
    }
    latest_sequences = training_set.sequences.with_targets(
        lambda targets: last_n_per_symbol(targets, "target_date", num_latest)
    )
    run_concurrently(
        labelled_features.sparkSession,
        lambda: write_reports(reports, output),
        lambda: write_table(
            score_with_saved_model(latest_sequences, output), f"{output}/latest_scores"
        ),
    )
    return _with_untrained_symbols(
        predictions.drop("probabilities", "scaled_error"), training_set
    )


def forecast_directions_from_csv(
    spark: SparkSession,
    labelled_csv: str,
    output: str,
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Run :func:`forecast_prices_and_directions` on a CSV of cleaned features labelled with ``direction``."""
    features = csv_files.read_features(spark, labelled_csv, csv_files.LABELLED_FEATURES)
    return forecast_prices_and_directions(features, output, learner)


def score_with_saved_model(sequences: Sequences, artifacts_path: str) -> DataFrame:
    """Score sequences with the model and scalers saved by :func:`forecast_prices_and_directions`."""
    spark = sequences.targets.sparkSession
    samples = training_sets.build_close_samples(
        sequences, training_sets.read_scalers(spark, artifacts_path)
    )
    _, predicted_close = _close_columns()
    return (
        load_model(spark, f"{artifacts_path}/model")
        .predict(samples)
        .select(*SAMPLE_KEY, predicted_close, *direction_columns())
    )


def forecast_next_days(
    raw_bars: DataFrame,
    shape: WindowShape,
    output: str,
    vendor: str = daily.FIRST_VENDOR,
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Train a pooled model on either vendor's daily bars and return next-day predictions with per-symbol test RMSE."""
    bars = daily.normalize_vendor_bars(raw_bars, vendor, output)
    fit = learner.fit(
        training_sets.build_next_day_training_set(
            bars, shape, output, symbols=raw_bars
        ).samples
    )
    predictions = _save_fit_outputs(
        fit,
        fit.predictions.select("symbol", "target_ts", "split", *_close_columns()),
        output,
    )
    return predictions.join(
        _report_close_errors(predictions, output).select("symbol", "test_rmse"),
        "symbol",
        "left",
    )
