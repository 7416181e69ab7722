"""Queries that evaluate recorded forecasts and training runs."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import classification, forecast_errors, model_selection
from marketframe.operators.forecast_errors import RUN_KEY
from marketframe.sources.tables import read_table

_FORECAST_KEY = [*RUN_KEY, "target_date"]
_PRICE_COLUMNS = ["reference_price", "actual_close", "predicted_close"]


def _read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_errors.deduplicate_forecasts(read_table(spark, folder, "forecasts"))


def _read_scored_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_errors.with_basis_points(_read_forecasts(spark, folder))


def _read_classified_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    forecasts = read_table(spark, folder, "forecasts").select(
        *_FORECAST_KEY, "true_direction", "probabilities"
    )
    return (
        classification.with_predicted_class(forecasts).drop("probabilities").distinct()
    )


def align_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each forecast to the vendor's official close on symbol and date."""
    return forecast_errors.join_official_closes(
        _read_forecasts(spark, folder), read_table(spark, folder, "daily_bars")
    )


def forecast_basis_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecast's reconstructed closes, with its price changes and error in basis points."""
    return _read_scored_forecasts(spark, folder).select(
        *_FORECAST_KEY,
        *_PRICE_COLUMNS,
        "actual_bps",
        "predicted_bps",
        "error_bps",
        "side"
    )


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MSE, RMSE, MAE, bias and directional hit rate (up vs. not up) for each run."""
    return forecast_errors.compute_change_metrics(_read_forecasts(spark, folder))


def bps_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's errors in basis points and its sign accuracy (up, flat or down)."""
    return forecast_errors.error_summary(_read_scored_forecasts(spark, folder))


def large_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts whose absolute error exceeds 50 basis points."""
    return forecast_errors.filter_large_errors(
        _read_scored_forecasts(spark, folder)
    ).select(*_FORECAST_KEY, *_PRICE_COLUMNS, "error_bps")


def monthly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's errors by month of the year."""
    return forecast_errors.summarize_errors_by_month(
        _read_scored_forecasts(spark, folder)
    )


def up_down_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's errors separately for up days and down days."""
    return forecast_errors.summarize_errors_by_direction(
        _read_scored_forecasts(spark, folder)
    )


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's error histogram with a bin width of five basis points."""
    return forecast_errors.compute_error_histogram(
        _read_scored_forecasts(spark, folder)
    )


def approx_error_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate error quartiles across all runs by month of the year."""
    return forecast_errors.compute_error_quartiles_by_month(
        _read_scored_forecasts(spark, folder)
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's direction forecasts by true and predicted class."""
    return classification.compute_confusion_matrix(
        _read_classified_forecasts(spark, folder)
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's precision, recall and F1 per direction, plus macro and weighted averages and accuracy."""
    return classification.class_scores(_read_classified_forecasts(spark, folder))


def multitask_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each multitask run's losses as defined in training: scaled price error, cross-entropy and their sum."""
    forecasts = (
        read_table(spark, folder, "forecasts")
        .drop("reference_price", "scored_at")
        .distinct()
    )
    return classification.compute_run_losses(
        forecasts, read_table(spark, folder, "saved_models")
    )


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Find each run's stopping epoch and the best epoch to restore, using a patience of ten epochs."""
    return model_selection.find_early_stopping_epochs(
        read_table(spark, folder, "fit_history")
    )


def best_run_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Select the run with the lowest validation loss for each symbol and report its test metrics."""
    return model_selection.select_best_runs(
        early_stopping(spark, folder), _read_forecasts(spark, folder)
    )
