"""Queries that build sequences and windows for model training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.operators import sequences
from marketframe.operators.daily_windows import WindowShape
from marketframe.operators.sequences import SAMPLE_KEY, padded_steps
from marketframe.plans import intraday, training_sets
from marketframe.sources.tables import read_table
from marketframe.storage.outputs import write_table
from marketframe.storage.scratch import scratch_folder

DAILY_WINDOW = WindowShape(end=date(2025, 3, 21))


def _read_log_features(spark: SparkSession, folder: str) -> DataFrame:
    return intraday.cleaned_log_features(read_table(spark, folder, "http_request_log"))


def sequences_close(spark: SparkSession, folder: str) -> DataFrame:
    """Build one sequence per session from the previous six sessions and its morning, with its close as the target."""
    samples = sequences.close_sequences(_read_log_features(spark, folder)).samples()
    return samples.select(*SAMPLE_KEY, "real_steps", padded_steps().alias("x"), "y")


def sequences_change(spark: SparkSession, folder: str) -> DataFrame:
    """Build sequences targeting the noon-to-close price change, and include skipped sessions with their reason."""
    sequence_set = sequences.change_sequences(_read_log_features(spark, folder))
    write_table(
        sequences.summarize_skipped_sessions(sequence_set.targets),
        scratch_folder(spark, "skipped"),
    )
    samples = sequence_set.samples()
    return samples.select(
        *SAMPLE_KEY,
        "skip_reason",
        "reference_price",
        "real_steps",
        padded_steps().alias("x"),
        "y"
    )


def sequences_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Build sequences of labelled minute bars with two targets: the session's close and a one-hot direction."""
    features = intraday.build_cleaned_bar_features(
        read_table(spark, folder, "minute_bars")
    )
    samples = (
        sequences.direction_sequences(features)
        .with_targets(sequences.with_one_hot_direction)
        .samples()
    )
    target_columns = col("y").alias("y_price"), "direction", "classes", "y_direction"
    return samples.select(
        *SAMPLE_KEY, "real_steps", padded_steps().alias("x"), *target_columns
    )


def change_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Split the price-change sequences chronologically and standardize them using training split statistics."""
    samples = training_sets.build_change_training_set(
        _read_log_features(spark, folder), scratch_folder(spark, "change")
    ).samples
    return samples.select(
        *SAMPLE_KEY,
        "split",
        "reference_price",
        "y",
        "y_scaled",
        padded_steps().alias("x_scaled")
    )


def daily_training_set(
    spark: SparkSession, folder: str, shape: WindowShape = DAILY_WINDOW
) -> DataFrame:
    """Build scaled 90-day windows with the next close as the target, split chronologically."""
    bars = read_table(spark, folder, "daily_bars")
    samples = training_sets.build_next_day_training_set(
        bars, shape, scratch_folder(spark, "daily")
    ).samples
    aliases = {"steps": "x", "y_scaled": "y", "y": "actual_close"}
    return samples.select(
        "symbol",
        "target_ts",
        "split",
        *(col(old).alias(new) for old, new in aliases.items())
    )
