"""Jobs for externally trained models: scoring with exported networks and running caller-supplied trainers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketframe.models import per_symbol, saved
from marketframe.operators.classification import direction_columns
from marketframe.operators.daily_windows import WindowShape
from marketframe.operators.sequences import (
    CLOSE_SHAPE,
    SequenceShape,
    direction_sequences,
)
from marketframe.plans import intraday, training_sets
from marketframe.storage.outputs import run_concurrently, write_findings, write_table
from marketframe.storage.scratch import checkpointed


def filter_valid_models(
    models: DataFrame, shape: SequenceShape, output: str
) -> DataFrame:
    """Return the exported networks that can score sequences of this shape, and report the rest in ``output``."""
    validated = saved.validate_models(models, len(shape.features))
    invalid_models = validated.filter(col("reason").isNotNull()).select(
        "run_id", "symbol", "reason"
    )
    write_findings(
        invalid_models, f"{output}/unusable_models", "saved models cannot be used"
    )
    return validated.filter(col("reason").isNull())


def score_models(
    labelled_bars: DataFrame,
    models: DataFrame,
    output: str,
    shape: SequenceShape = CLOSE_SHAPE,
) -> DataFrame:
    """Score every sequence with each of its symbol's exported networks. Invalid networks are reported."""
    bars = labelled_bars.join(
        checkpointed(models.select("symbol").distinct()), "symbol", "left_semi"
    )
    valid_models, sequences = run_concurrently(
        models.sparkSession,
        lambda: filter_valid_models(models, shape, output),
        lambda: direction_sequences(intraday.build_cleaned_bar_features(bars), shape),
    )
    scored = saved.score_with_models(sequences, valid_models)
    predictions = scored.select(
        "run_id", "symbol", "target_date", "predicted_close", *direction_columns()
    )
    return write_table(predictions, f"{output}/predictions")


def train_symbol_models(
    daily_bars: DataFrame,
    shape: WindowShape,
    trainer: per_symbol.Trainer,
    output: str,
    epochs: int = 20,
    batch_size: int = 32,
) -> DataFrame:
    """Train one daily model per symbol, save them to ``output/models`` next to the scalers, and return the losses."""
    samples = training_sets.build_next_day_training_set(
        daily_bars, shape, output
    ).samples
    models = per_symbol.fit_per_symbol(samples, trainer, epochs, batch_size)
    return per_symbol.explode_loss_history(
        write_table(models, f"{output}/models", large_rows=True)
    )
