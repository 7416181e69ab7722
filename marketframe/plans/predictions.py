"""Batch inference jobs that predict future values with previously fitted or exported models, without training."""

from dataclasses import replace
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, transform, when

from marketframe.functions.arrays import feature_vector, collect_ordered_list
from marketframe.functions.urls import VENDOR_URL
from marketframe.market import NOON, SESSION_KEYS
from marketframe.models import saved
from marketframe.models.store import load_model
from marketframe.operators.bars import (
    filter_bars_with_close,
    get_latest_session_bars,
    filter_bars,
    with_trade_date_and_time,
)
from marketframe.operators.classification import direction_columns
from marketframe.operators.daily_windows import WindowShape
from marketframe.operators.features import clean_features, with_session_features
from marketframe.operators.indicators import model_indicators
from marketframe.operators.logged_bars import extract_bars_from_log
from marketframe.operators.profiles import last_n_per_symbol
from marketframe.operators.scaling import scaled_step, unscale_target
from marketframe.operators.sequences import (
    CHANGE_SHAPE,
    CLOSE_SHAPE,
    SAMPLE_KEY,
    SequenceShape,
    padded_steps,
    build_unlabelled_sequences,
)
from marketframe.operators.sessions import is_at_or_before
from marketframe.plans import networks, training_sets
from marketframe.plans.intraday import FEATURE_TIMEFRAME
from marketframe.storage.outputs import write_reports, write_table
from marketframe.storage.scratch import checkpointed


def _filter_bars_as_of(bars: DataFrame, targets: DataFrame, cutoff: time) -> DataFrame:
    """Join bars to ``targets`` and keep those up to and including ``cutoff`` on each symbol's ``target_date``."""
    trade_date = col("trade_date")
    target_date = col("target_date")
    return bars.join(targets, "symbol").filter(
        (trade_date < target_date)
        | ((trade_date == target_date) & is_at_or_before(cutoff))
    )


def _with_predictions(
    samples: DataFrame, artifacts_path: str, baseline: Column, name: str, x: Column
) -> DataFrame:
    """Score unscaled ``steps`` with the saved model, adding the prediction in target units and the reported input ``x``."""
    spark = samples.sparkSession
    with_scalers = samples.join(
        training_sets.read_scalers(spark, artifacts_path).hint("shuffle_hash"), "symbol"
    )
    scaled = with_scalers.withColumns(
        {"x": x, "steps": transform("steps", scaled_step)}
    )
    predictions = load_model(spark, f"{artifacts_path}/model").predict(
        training_sets.with_baselines(scaled, baseline)
    )
    return predictions.filter(col("prediction").isNotNull()).withColumn(
        name, unscale_target(col("prediction"))
    )


def predict_closes_at_cutoff(
    log: DataFrame,
    artifacts_path: str,
    output: str,
    shape: SequenceShape = CHANGE_SHAPE,
    base_url: str = VENDOR_URL,
) -> DataFrame:
    """Predict the close of each symbol's latest session with the model saved by ``forecasts.forecast_changes``.

    Bars after the cutoff are dropped first, and features are computed only for the sessions in the sequence.
    ``status`` is ``scored`` or the reason the symbol was skipped: ``short_history``, ``no_morning`` or ``no_model``.
    """
    bars = extract_bars_from_log(
        log, FEATURE_TIMEFRAME, base_url=base_url, rejects=f"{output}/rejected_bars"
    )
    recent_sessions = last_n_per_symbol(
        filter_bars_with_close(bars).select(SESSION_KEYS).distinct(),
        "trade_date",
        shape.lookback + 1,
    )
    date_bounds = F.max("trade_date").alias("target_date"), F.min("trade_date").alias(
        "first_date"
    )
    targets = checkpointed(
        recent_sessions.groupBy("symbol").agg(
            *date_bounds, count("*").alias("sessions")
        )
    )
    as_of_bars = _filter_bars_as_of(bars, targets, shape.cutoff).filter(
        col("trade_date") >= col("first_date")
    )
    samples = build_unlabelled_sequences(
        clean_features(with_session_features(as_of_bars)), targets, shape
    ).samples()

    value_columns = ["reference_price", "real_steps", "x", "predicted_change"]
    scored = _with_predictions(
        samples, artifacts_path, lit(0.0), "predicted_change", x=padded_steps()
    ).select("symbol", *value_columns)
    status = (
        when(col("sessions") <= shape.lookback, "short_history")
        .when(col("has_morning").isNull(), "no_morning")
        .when(col("predicted_change").isNull(), "no_model")
        .otherwise("scored")
    )
    predicted_close = (col("reference_price") + col("predicted_change")).alias(
        "predicted_close"
    )
    symbols = targets.join(samples.select("symbol", "has_morning"), "symbol", "left")
    joined = symbols.join(scored.hint("merge"), "symbol", "left")
    predictions = joined.select(
        *SAMPLE_KEY, status.alias("status"), *value_columns, predicted_close
    )
    return write_table(predictions, f"{output}/predictions", large_rows=True)


def predict_next_closes(
    daily_bars: DataFrame, artifacts_path: str, shape: WindowShape, output: str
) -> DataFrame:
    """Predict each symbol's next close after ``shape.end`` with the model saved by ``forecasts.forecast_next_days``.

    ``x`` is the scaled window ending at the latest row. ``status`` is ``scored``, ``short_history`` or ``no_model``.
    """
    indicators = checkpointed(
        model_indicators(filter_bars(daily_bars, shape.start, shape.end))
    )
    symbol_stats = indicators.groupBy("symbol").agg(
        count("*").alias("usable_rows"),
        F.max("bar_ts").alias("last_bar_ts"),
        max_by(shape.target, "bar_ts").cast("double").alias("last_close"),
    )
    steps = collect_ordered_list(feature_vector(shape.features), "bar_ts").alias(
        "steps"
    )
    windows = (
        last_n_per_symbol(indicators, "bar_ts", shape.lookback)
        .groupBy("symbol")
        .agg(steps)
    )
    full_windows = windows.join(
        symbol_stats.filter(col("usable_rows") >= shape.lookback), "symbol"
    )
    scored = _with_predictions(
        full_windows,
        artifacts_path,
        col("last_close"),
        "predicted_close",
        x=transform("steps", scaled_step),
    )

    status = (
        when(col("usable_rows") < shape.lookback, "short_history")
        .when(col("predicted_close").isNull(), "no_model")
        .otherwise("scored")
    )
    symbols = (
        daily_bars.select("symbol")
        .distinct()
        .join(symbol_stats, "symbol", "left")
        .fillna(0, ["usable_rows"])
    )
    joined = symbols.join(
        scored.select("symbol", "x", "predicted_close"), "symbol", "left"
    )
    predictions = joined.select("symbol", status.alias("status"), *joined.columns[1:])
    return write_table(predictions, f"{output}/predictions", large_rows=True)


def predict_directions_at_cutoff(
    bars: DataFrame,
    models: DataFrame,
    output: str,
    cutoff: time = NOON,
    shape: SequenceShape = CLOSE_SHAPE,
) -> DataFrame:
    """Predict the close and direction of each symbol's latest session from unlabelled bars, per exported network.

    Symbols without a prediction are written to ``output/skipped_symbols`` with a ``reason``.
    """
    shape = replace(shape, cutoff=cutoff)
    bar_versions = with_trade_date_and_time(bars.drop("direction"))
    valid_models = networks.filter_valid_models(models, shape, output)
    symbols_with_model = valid_models.select(
        "symbol", lit(True).alias("has_model")
    ).distinct()
    target_dates = bar_versions.groupBy("symbol").agg(
        F.max("trade_date").alias("target_date")
    )
    targets = checkpointed(target_dates.join(symbols_with_model, "symbol", "left"))

    as_of_bars = get_latest_session_bars(
        _filter_bars_as_of(bar_versions, targets.filter("has_model"), cutoff).select(
            bar_versions.columns
        )
    )
    features = clean_features(with_session_features(as_of_bars)).dropna(
        subset=list(shape.features)
    )
    sequences = build_unlabelled_sequences(features, targets, shape)
    scored = saved.score_with_models(sequences, valid_models).join(
        sequences.targets, SAMPLE_KEY
    )
    predictions = scored.select(
        "run_id",
        *SAMPLE_KEY,
        "last_bar_ts",
        "real_steps",
        "predicted_close",
        *direction_columns(),
    )

    reason = (
        when(col("has_model").isNull(), "no_model")
        .when(col("morning_bars").isNull(), "no_morning")
        .otherwise("short_history")
    )
    skipped = targets.join(sequences.targets, SAMPLE_KEY, "left_anti").join(
        sequences.numbers, SAMPLE_KEY, "left"
    )
    reports = {
        "predictions": predictions,
        "skipped_symbols": skipped.select(*SAMPLE_KEY, reason.alias("reason")),
    }
    return write_reports(reports, output)["predictions"]
