"""Chronological train/validation/test splits per symbol, so that test data never precedes training data.

Split sizes are computed as doubles and then floored, so 70 percent of 90 samples is 62.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when, zeroifnull

from marketframe.market import SESSION_KEYS
from marketframe.operators.sessions import cross_session_window, session_order_window

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Maps a symbol's sample count to the row numbers of its last training and last validation samples.
SplitRule = Callable[[Column], tuple[Column, Column]]


def three_way_split(train: float = 0.7, validation: float = 0.15) -> SplitRule:
    """Return a rule that assigns the first fraction to training, the next to validation, and the rest to test."""
    return lambda count: (
        floor(count * train),
        floor(count * train) + floor(count * validation),
    )


def hold_out_last(test: float = 0.2, train_of_rest: float = 0.9) -> SplitRule:
    """Hold out the last ``test`` fraction, rounded up, and split the rest into training followed by validation."""

    def compute_boundaries(count: Column) -> tuple[Column, Column]:
        train_val_count = count - ceil(count * test)
        return floor(train_val_count * train_of_rest), train_val_count

    return compute_boundaries


def train_validation_fraction_split(
    train_val_fraction: float = 0.8, train_ratio: float = 0.9
) -> SplitRule:
    """Use the first ``train_val_fraction``, rounded down, for training and validation, and the rest for test."""
    return lambda count: (
        floor(floor(count * train_val_fraction) * train_ratio),
        floor(count * train_val_fraction),
    )


def _split_label(row_number: Column, count: Column, rule: SplitRule) -> Column:
    last_train, last_validation = rule(count)
    return (
        when(row_number <= last_train, TRAIN)
        .when(row_number <= last_validation, VALIDATION)
        .otherwise(TEST)
    )


def in_split(*splits: str) -> Column:
    """Return whether a sample belongs to one of the given splits."""
    return col("split").isin(*splits)


def with_split(samples: DataFrame, order: str, rule: SplitRule) -> DataFrame:
    """Add ``split`` to samples with at most one row per symbol per day."""
    symbol_window = Window.partitionBy("symbol").orderBy(order)
    count = F.count("*").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return samples.withColumn(
        "split", _split_label(F.row_number().over(symbol_window), count, rule)
    )


def with_bar_split(bars: DataFrame, rule: SplitRule) -> DataFrame:
    """Add ``split`` to intraday bars. Bars are numbered per session and offset by the earlier sessions' bar counts."""
    preceding_window = cross_session_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = cross_session_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session_counts = (
        bars.groupBy(*SESSION_KEYS)
        .count()
        .select(
            *SESSION_KEYS,
            F.sum("count").over(preceding_window).alias("_earlier"),
            F.sum("count").over(full_window).alias("_all")
        )
    )
    row_number = zeroifnull("_earlier") + F.row_number().over(session_order_window())
    return bars.join(session_counts, SESSION_KEYS).select(
        *bars.columns, _split_label(row_number, col("_all"), rule).alias("split")
    )


def summarize_splits(samples: DataFrame, order: str) -> DataFrame:
    """Return the sample count and the range of ``order`` for each symbol and split."""
    return samples.groupBy("symbol", "split").agg(
        F.count("*").alias("samples"),
        F.min(order).alias("first_target"),
        F.max(order).alias("last_target"),
    )
