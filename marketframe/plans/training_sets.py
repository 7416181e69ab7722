"""Build the split and scaled training sets for the four forecasting models and persist their scalers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketframe.market import DIRECTIONS
from marketframe.operators import sequences as sequence_builders
from marketframe.operators.bars import filter_bars
from marketframe.operators.daily_windows import (
    WindowShape,
    fit_window_scalers,
    short_histories,
    sliding_windows,
)
from marketframe.operators.indicators import model_indicators
from marketframe.operators.scaling import SCALERS_SCHEMA, scale_target
from marketframe.operators.sequences import (
    CHANGE_SHAPE,
    CLOSE_SHAPE,
    Sequences,
    SequenceShape,
)
from marketframe.operators.splits import (
    TRAIN,
    VALIDATION,
    hold_out_last,
    summarize_splits,
    three_way_split,
)
from marketframe.storage.outputs import (
    run_concurrently,
    write_findings,
    write_reports,
    write_table,
)
from marketframe.storage.scratch import checkpointed


class TrainingSet(NamedTuple):
    """Scaled, model-ready ``samples`` with their ``scalers`` and optional source ``sequences``."""

    samples: DataFrame
    scalers: DataFrame
    sequences: Sequences | None = None


def read_scalers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scalers saved for a training set under ``output_dir``."""
    return spark.read.schema(SCALERS_SCHEMA).parquet(f"{output_dir}/scalers")


def with_baselines(
    samples: DataFrame, naive_forecast: Column, weight: Column | float = 1.0
) -> DataFrame:
    """Add the linear model's baselines (the symbol's typical ``level``, the ``naive`` forecast) and a sample weight."""
    return samples.withColumns(
        {
            "level": scale_target(col("target_level")),
            "naive": scale_target(naive_forecast),
            "weight": lit(weight),
        }
    )


def build_close_samples(sequences: Sequences, scalers: DataFrame) -> DataFrame:
    """Build scaled samples with a closing price target, weighted so that squared error is measured in price units."""
    return with_baselines(
        sequences.samples(scalers), col("latest_price"), col("target_scale") ** 2
    )


def _fit_and_save_scalers(
    sequences: Sequences, output_dir: str, fit_splits: list[str], **reports: DataFrame
) -> DataFrame:
    reports |= {
        "scalers": sequences.fit_scalers(*fit_splits),
        "splits": summarize_splits(sequences.targets, "target_date"),
    }
    return write_reports(reports, output_dir)["scalers"]


def _assemble_close_training_set(sequences: Sequences, output_dir: str) -> TrainingSet:
    split_sequences = sequences.split(hold_out_last()).with_targets(checkpointed)
    scalers = _fit_and_save_scalers(split_sequences, output_dir, [TRAIN, VALIDATION])
    return TrainingSet(
        build_close_samples(split_sequences, scalers), scalers, split_sequences
    )


def build_close_training_set(
    features: DataFrame, output_dir: str, shape: SequenceShape = CLOSE_SHAPE
) -> TrainingSet:
    """Build the training set for predicting a session's close from its history and morning bars.

    Samples are standardized with scalers fitted on the train and validation splits.
    """
    return _assemble_close_training_set(
        sequence_builders.close_sequences(features, shape), output_dir
    )


def build_price_direction_training_set(
    features: DataFrame, output_dir: str, shape: SequenceShape = CLOSE_SHAPE
) -> TrainingSet:
    """Build a training set from labelled features, with the direction at the cutoff as a second target.

    Otherwise the same as :func:`build_close_training_set`.
    """
    sequences = sequence_builders.direction_sequences(features, shape)
    return _assemble_close_training_set(
        sequences.where(col("direction").isin(*DIRECTIONS)), output_dir
    )


def build_change_training_set(
    features: DataFrame, output_dir: str, shape: SequenceShape = CHANGE_SHAPE
) -> TrainingSet:
    """Build the training set for predicting the price change from the cutoff to the close.

    Samples are split into train, validation and test, and standardized with scalers fitted on the train split.
    """
    sequences = sequence_builders.change_sequences(features, shape)
    split_sequences = (
        sequences.where(col("skip_reason").isNull())
        .split(three_way_split())
        .with_targets(checkpointed)
    )
    scalers = _fit_and_save_scalers(
        split_sequences,
        output_dir,
        [TRAIN],
        skipped=sequence_builders.summarize_skipped_sessions(sequences.targets),
    )
    return TrainingSet(
        with_baselines(split_sequences.samples(scalers), lit(0.0)),
        scalers,
        split_sequences,
    )


def build_next_day_training_set(
    bars: DataFrame,
    shape: WindowShape,
    output_dir: str,
    scale_before_test: bool = False,
    symbols: DataFrame | None = None,
) -> TrainingSet:
    """Build the training set for predicting the next day's value from a sliding window of daily indicators.

    Every symbol in ``bars``, or in ``symbols`` if given, either has a sample or is reported in ``short_histories``.
    """
    indicators = checkpointed(
        model_indicators(filter_bars(bars, shape.start, shape.end))
    )
    short_history_symbols = short_histories(
        bars if symbols is None else symbols, indicators, shape
    )
    scalers, _ = run_concurrently(
        bars.sparkSession,
        lambda: write_table(
            fit_window_scalers(indicators, shape, scale_before_test),
            f"{output_dir}/scalers",
        ),
        lambda: write_findings(
            short_history_symbols,
            f"{output_dir}/short_histories",
            "symbols have too little history",
        ),
    )
    samples = sliding_windows(indicators, scalers, shape)
    return TrainingSet(with_baselines(samples, col("latest_value")), scalers)
