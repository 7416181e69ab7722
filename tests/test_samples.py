"""Tests for sequences, windows, splits and scalers against hand-computed values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, flatten

from marketframe.operators import sequences, splits
from marketframe.operators.features import with_session_features
from marketframe.operators.scaling import unscale_target
from marketframe.operators.sequences import SequenceShape, padded_steps
from marketframe.plans import training_sets
from tests.building import bar, closes, day, session_bars
from tests.comparing import values


def make_features(spark, bars):
    return with_session_features(session_bars(spark, bars))


def two_bar_sessions(count: int, **overrides) -> list[dict]:
    """Build two bars for each session n, closing at 10n + 1 (morning) and 10n + 2 (afternoon)."""
    return [
        bar(n, bar_time, 10 * n + k, **overrides)
        for n in range(count)
        for k, bar_time in ((1, "12:00"), (2, "15:00"))
    ]


def collect_sequences(dataset) -> list:
    return values(
        dataset.samples().withColumn("x", flatten(padded_steps())),
        "x",
        by="target_date",
    )


def test_only_change_sequences_include_last_session(spark):
    features_df = make_features(spark, two_bar_sessions(10))
    shape = SequenceShape(["close"])
    builders = (
        sequences.close_sequences,
        sequences.change_sequences,
        sequences.direction_sequences,
    )
    assert [build(features_df, shape).targets.count() for build in builders] == [
        3,
        4,
        3,
    ]
    assert shape.length == 2370


@pytest.mark.parametrize("length, expected", [(5, [0, 0, 1, 2, 11]), (2, [2, 11])])
def test_sequences_are_left_padded_or_truncated_to_latest_steps(
    spark, length, expected
):
    shape = SequenceShape(["close"], lookback=1, fixed_length=length)
    assert collect_sequences(
        sequences.close_sequences(make_features(spark, two_bar_sessions(3)), shape)
    ) == [expected]


@pytest.mark.parametrize("lookback", [3, 40])
def test_lookback_windows_are_complete_across_chunks_and_after_filtering_targets(
    spark, lookback
):
    shape = SequenceShape(["close"], lookback, fixed_length=2 * lookback + 1)
    dataset = sequences.change_sequences(
        make_features(spark, two_bar_sessions(100)), shape
    )
    prices = [row["close"] for row in two_bar_sessions(100)]
    expected = {n: prices[2 * (n - lookback) : 2 * n + 1] for n in range(lookback, 100)}
    assert collect_sequences(dataset) == list(expected.values())
    assert collect_sequences(
        dataset.where(col("target_date").isin(day(64), day(70)))
    ) == [expected[64], expected[70]]


def test_skipped_sessions_are_reported_and_remain_in_lookback(spark):
    bars = [
        *two_bar_sessions(1),
        bar(1, "13:00", 5),
        bar(2, "10:00", 6),
        bar(2, "15:00", None),
        bar(3, "10:00", 7),
        bar(3, "19:00", 9),
    ]
    features_df = make_features(spark, bars).dropna(subset="close")
    shape = SequenceShape(["close"], 1, fixed_length=2)
    dataset = sequences.change_sequences(features_df, shape)
    assert values(dataset.targets, "skip_reason", "y", by="target_date") == [
        ("no_morning", None),
        ("no_target", None),
        (None, 0),
    ]
    assert collect_sequences(dataset) == [None, None, [6, 7]]
    assert tuple(sequences.summarize_skipped_sessions(dataset.targets).first()) == (
        "AAA",
        1,
        1,
        1,
    )
    assert values(
        sequences.change_sequences(features_df.drop("close_at_4pm"), shape).targets,
        "y",
        by="target_date",
    ) == [None, 0, 2]


def test_directions_are_one_hot_encoded_over_observed_classes(spark):
    bars = [
        bar(n, "10:00", 1, direction=label)
        for n, label in enumerate(["UNCHANGED", "UP", "DOWN", None, "UP", "UNCHANGED"])
    ]
    dataset = sequences.direction_sequences(
        make_features(spark, bars), SequenceShape(["close"], 1)
    )
    actual = values(
        sequences.with_one_hot_direction(dataset.targets),
        "classes",
        "y_direction",
        by="target_date",
    )
    assert actual == [(["DOWN", "UP"], vector) for vector in ([0, 1], [1, 0], [0, 1])]


def test_builders_report_missing_columns(spark):
    with pytest.raises(ValueError, match="vwap, direction"):
        sequences.direction_sequences(
            make_features(spark, []).drop("vwap", "direction")
        )


@pytest.mark.parametrize(
    "rule, count, sizes",
    [
        (splits.three_way_split(), 90, (62, 13, 15)),
        (splits.hold_out_last(), 11, (7, 1, 3)),
        (splits.hold_out_last(), 2, (0, 1, 1)),
        (splits.train_validation_fraction_split(), 1, (0, 0, 1)),
    ],
)
def test_splits_are_chronological_with_floating_point_boundaries(
    spark, rule, count, sizes
):
    expected = list(np.repeat(["train", "validation", "test"], sizes))
    bars_df = session_bars(
        spark, [bar(n // 7, f"10:0{n % 7}", 1) for n in range(count)]
    )
    assert (
        values(splits.with_split(bars_df, "bar_ts", rule), "split", by="bar_ts")
        == expected
    )
    assert (
        values(splits.with_bar_split(bars_df, rule), "split", by="bar_ts") == expected
    )


def test_scalers_include_padding_ignore_nulls_and_are_invertible(spark, output):
    bars = [
        bar(n, "10:00", price, high=None, volume=0) for n, price in enumerate([2, 4, 9])
    ] + two_bar_sessions(2, symbol="NEW")
    shape = SequenceShape(["close", "volume", "high"], lookback=1, fixed_length=3)
    training_set = training_sets.build_change_training_set(
        make_features(spark, [*bars, bar(2, "15:00", 12)]), output, shape
    )

    [scalers] = training_sets.read_scalers(spark, output).collect()
    assert scalers["feature_offset"] == [2, 0, 0]
    assert scalers["feature_scale"] == pytest.approx([1.632993, 1, 1])
    train_sample, _ = values(
        training_set.samples.withColumn("x", flatten(padded_steps())),
        "x",
        by="target_date",
    )
    assert train_sample == pytest.approx(
        [-(1.5**0.5), 0, 0, 0, 0, None, 1.5**0.5, 0, None]
    )
    assert values(
        training_set.samples.withColumn("back", unscale_target(col("y_scaled"))),
        "y",
        "back",
    ) == [(0, 0), (3, 3)]
    assert values(
        spark.read.parquet(f"{output}/splits"), "symbol", "split", "first_target"
    ) == [
        ("AAA", "test", day(2)),
        ("AAA", "train", day(1)),
        ("NEW", "test", day(1)),
    ]


@pytest.mark.parametrize("length", [1, 4, 9])
def test_scalers_fitted_on_weighted_bars_match_padded_sample_statistics(spark, length):
    shape = SequenceShape(["close", "bar_num"], lookback=3, fixed_length=length)
    dataset = sequences.change_sequences(
        make_features(spark, two_bar_sessions(20)), shape
    ).split(splits.three_way_split())
    train_df = (
        dataset.samples().filter("split = 'train'").withColumn("x", padded_steps())
    )
    steps = np.concatenate(values(train_df, "x", by="target_date"))
    scalers = dataset.fit_scalers("train").first()
    np.testing.assert_allclose(scalers["feature_offset"], steps.mean(axis=0))
    np.testing.assert_allclose(
        scalers["feature_scale"], np.where(steps.std(axis=0), steps.std(axis=0), 1)
    )
