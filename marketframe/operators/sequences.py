"""Fixed-length sequences for intraday models: lookback sessions followed by the target session's morning.

A full sequence is about 300 KB and each bar appears in seven of them, so they are materialized as late as possible.
Each session is packed into one row once. Targets are selected and split on a narrow table without the bars.
Histories are assembled after the last shuffle, in chunks of sessions, and padding is added only on output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from marketframe.functions.arrays import (
    feature_vector,
    one_hot,
    collect_ordered_list,
    left_pad,
)
from marketframe.market import NOON, SESSION_KEYS
from marketframe.operators.scaling import fit_standard, scaled_step, scale_target
from marketframe.operators.series import (
    STEP,
    Series,
    build_unchunked_series,
    chunk_index,
    split_into_chunks,
)
from marketframe.operators.sessions import is_at_or_before, value_as_of
from marketframe.operators.splits import SplitRule, in_split, with_split
from marketframe.schemas import require_columns
from marketframe.storage.scratch import checkpointed, stage_to_parquet

# Input features of the close and direction models, in order.
CLOSE_FEATURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "vwap",
    "momentum_5",
    "momentum_10",
    "stddev_10",
    "relative_volume_30",
    "minutes_since_open",
    "high_since_open",
    "low_since_open",
    "cumulative_volume",
    "open_at_930am",
)

# Input features of the price-change model, in order.
CHANGE_FEATURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "momentum_5",
    "momentum_10",
    "stddev_10",
    "minutes_since_open",
)

# Time steps per lookback session and for the target session's morning, used for the default sequence length.
SESSION_STEPS, MORNING_STEPS = 390, 30

SAMPLE_KEY = ["symbol", "target_date"]
TILE_KEY = ["symbol", "copy", "chunk"]

_CHUNK_SESSIONS = 32


@dataclass(frozen=True)
class SequenceShape:
    """Layout of a sequence: ``lookback`` prior sessions, then the target session's bars up to ``cutoff``.

    Zero padding is scaled like any other bar and is included when fitting scalers.
    """

    features: Sequence[str]
    lookback: int = 6
    cutoff: time = NOON
    fixed_length: int | None = None

    def __post_init__(self) -> None:
        if not self.features or self.lookback < 1 or self.length < 1:
            raise ValueError(
                "a sequence needs at least one feature, one earlier session and one step"
            )

    @property
    def length(self) -> int:
        return (
            self.lookback * SESSION_STEPS + MORNING_STEPS
            if self.fixed_length is None
            else self.fixed_length
        )


CLOSE_SHAPE = SequenceShape(CLOSE_FEATURES)
CHANGE_SHAPE = SequenceShape(CHANGE_FEATURES)


@dataclass(frozen=True)
class Tiling:
    """Sample partitioning: ``sessions`` is the chunk size and ``copies`` holds each symbol's replication factor."""

    copies: DataFrame
    sessions: int


@dataclass(frozen=True)
class Sequences:
    """Packed ``sessions``, their row numbers and bar counts (``numbers``), and the ``targets`` to build samples for."""

    shape: SequenceShape
    sessions: DataFrame
    numbers: DataFrame
    targets: DataFrame

    def with_targets(self, transform: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Return a copy with transformed targets. Filters and added columns carry through to the samples."""
        return replace(self, targets=transform(self.targets))

    def where(self, condition: Column) -> "Sequences":
        return self.with_targets(lambda targets: targets.filter(condition))

    def split(self, rule: SplitRule) -> "Sequences":
        return self.with_targets(
            lambda targets: with_split(targets, "target_date", rule)
        )

    def fit_scalers(self, *splits: str) -> DataFrame:
        """Fit standard scalers for the features and ``y`` on the samples in the given splits.

        Samples are not materialized. Each is a range of its symbol's bars, so every bar is read once and weighted by
        the number of ranges that contain it.
        """
        fit_targets = self.where(in_split(*splits)).targets
        calendar = Series(
            self.numbers.join(
                fit_targets.select(*SAMPLE_KEY, "real_steps"), SAMPLE_KEY, "left"
            ),
            ["symbol"],
        )
        end = col("earlier_bars") + col("morning_bars")
        start = end - col("real_steps")
        sample_range = when(
            start.isNotNull(), struct(start.alias("start"), end.alias("end"))
        )
        ranges = (
            collect_list(sample_range)
            .over(calendar.order.rowsBetween(0, self.shape.lookback))
            .alias("ranges")
        )
        session_ranges = calendar.rows.select(
            *SAMPLE_KEY, "earlier_bars", ranges
        ).filter(size("ranges") > 0)

        sessions = self.sessions.select(*SAMPLE_KEY, "bars").join(
            session_ranges.hint("shuffle_hash"), SAMPLE_KEY
        )
        bars = sessions.select(
            "symbol",
            "earlier_bars",
            "ranges",
            posexplode("bars").alias("index", "step"),
        )
        bar_index = col("earlier_bars") + col("index")
        weight = size(
            F.filter(
                "ranges",
                lambda bounds: (bounds["start"] <= bar_index)
                & (bar_index < bounds["end"]),
            )
        )
        return fit_standard(
            bars.withColumn("uses", weight),
            fit_targets,
            self.shape.length - col("real_steps"),
        )

    def chunks(self, tiling: Tiling) -> DataFrame:
        """Return one row per symbol and ``chunk`` that has samples, with its number of ``copies``."""
        targets = self.numbers.join(self.targets, SAMPLE_KEY, "left_semi")
        chunks = targets.select(
            "symbol", chunk_index(tiling.sessions).alias("chunk")
        ).distinct()
        return chunks.join(tiling.copies, "symbol")

    def samples(
        self, scalers: DataFrame | None = None, tiling: Tiling | None = None
    ) -> DataFrame:
        """Return the targets with their unpadded ``steps``, oldest first, and the ``padding`` vector to prepend.

        With ``scalers``, steps and padding are scaled, ``y_scaled`` and the target scaler columns are added, and
        symbols without a scaler are dropped.

        With ``tiling``, sessions are replicated before samples are built. Samples include ``copy`` and ``chunk`` and
        can be grouped by ``TILE_KEY`` without a shuffle or sort. Symbols with no copies are dropped.
        """
        flagged = self.targets.withColumn("_is_target", lit(True))
        calendar = Series(
            self.numbers.select(*SAMPLE_KEY, STEP).join(flagged, SAMPLE_KEY, "left"),
            ["symbol"],
        )
        is_required = bool_or("_is_target").over(
            calendar.order.rowsBetween(0, self.shape.lookback)
        )
        required = calendar.rows.withColumn("_wanted", is_required).filter("_wanted")
        if scalers is not None:
            required = required.join(scalers, "symbol")
        if tiling is not None:
            copy_index = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
            required = required.join(
                tiling.copies.filter("copies > 0").select("symbol", copy_index),
                "symbol",
            )
        # Spark cannot estimate the size of the packed rows, so hint the narrow table as the build side.
        rows = self.sessions.select(*SAMPLE_KEY, "bars", "morning_bars").join(
            required.hint("shuffle_hash"), SAMPLE_KEY
        )

        padding = array_repeat(lit(0.0), len(self.shape.features))
        scaled_columns = []
        if scalers is not None:
            rows = rows.withColumn("bars", F.transform("bars", scaled_step))
            padding = scaled_step(padding)
            y_scaled = scale_target(col("y")).alias("y_scaled")
            scaled_columns = [y_scaled, "target_offset", "target_scale", "target_level"]

        if tiling is None:
            chunks = split_into_chunks(
                rows, ["symbol"], _CHUNK_SESSIONS, self.shape.lookback
            )
            tile_columns = {}
        else:
            chunks = split_into_chunks(
                rows, ["symbol", "copy"], tiling.sessions, self.shape.lookback
            )
            tile_columns = {"copy": col("copy"), "chunk": col(chunks.partition[-1])}
        lookback_bars = flatten(
            collect_list("bars").over(
                chunks.order.rowsBetween(-self.shape.lookback, -1)
            )
        )
        history = concat(lookback_bars, F.slice("bars", 1, col("morning_bars")))
        steps = F.slice(history, -col("real_steps"), col("real_steps"))
        return (
            chunks.with_columns(steps=steps, **tile_columns)
            .result()
            .filter("_is_target")
            .select(
                *self.targets.columns,
                *scaled_columns,
                *tile_columns,
                "steps",
                padding.alias("padding"),
                (self.shape.length - col("real_steps")).alias("padding_steps"),
            )
        )


def padded_steps() -> Column:
    """Left-pad a sample's steps to the full sequence length."""
    return left_pad(col("steps"), col("padding"), col("padding_steps"))


def _pack_sequences(
    bars: DataFrame, shape: SequenceShape, **session_aggs: Column
) -> Sequences:
    """Pack each session into one row. Sessions with a full lookback become targets, with ``session_aggs`` added."""
    packed = bars.groupBy(*SESSION_KEYS).agg(
        collect_ordered_list(feature_vector(shape.features), "bar_ts").alias("bars"),
        count("*").alias("all_bars"),
        count_if(is_at_or_before(shape.cutoff)).cast("int").alias("morning_bars"),
        value_as_of("close", shape.cutoff).cast("double").alias("reference_price"),
        max_by("close", "bar_ts").cast("double").alias("last_close"),
        *(value.alias(name) for name, value in session_aggs.items()),
    )
    sessions = stage_to_parquet(
        packed.withColumnRenamed("trade_date", "target_date"),
        "sessions",
        large_rows=True,
    )

    calendar = build_unchunked_series(sessions.drop("bars"), "target_date")
    available_steps = F.sum("all_bars").over(
        calendar.order.rowsBetween(-shape.lookback, -1)
    ) + col("morning_bars")
    enriched = calendar.with_columns(
        real_steps=least(available_steps, lit(shape.length)).cast("int"),
        latest_price=coalesce(
            "reference_price", lag("last_close").over(calendar.order)
        ),
        earlier_bars=F.sum("all_bars").over(calendar.order) - col("all_bars"),
        has_morning=col("morning_bars") > 0,
        is_last=lead("target_date").over(calendar.order).isNull(),
    )
    numbered = checkpointed(enriched.rows)
    count_columns = [STEP, "earlier_bars", "morning_bars"]
    targets = numbered.filter(col(STEP) > shape.lookback).drop(
        *count_columns, "all_bars", "last_close"
    )
    return Sequences(
        shape, sessions, numbered.select(*SAMPLE_KEY, *count_columns), targets
    )


def _require_sequence_columns(
    bars: DataFrame, shape: SequenceShape, *extra_cols: str
) -> None:
    require_columns(
        bars,
        [*SESSION_KEYS, "bar_ts", "trade_time", "close", *shape.features, *extra_cols],
        "the features",
    )


def close_sequences(
    features: DataFrame, shape: SequenceShape = CLOSE_SHAPE
) -> Sequences:
    """Build sequences whose target ``y`` is the session close.

    Excludes bars with a missing feature, and each symbol's last session because it may be incomplete.
    """
    _require_sequence_columns(features, shape, "close_at_4pm")
    sequences = _pack_sequences(
        features.dropna(subset=list(shape.features)), shape, y=F.max("close_at_4pm")
    )
    return sequences.where(~col("is_last") & col("y").isNotNull())


def change_sequences(
    features: DataFrame, shape: SequenceShape = CHANGE_SHAPE
) -> Sequences:
    """Build sequences whose target ``y`` is the price change from ``reference_price`` at the cutoff to the close.

    Sessions that cannot produce a sample remain in the targets with a ``skip_reason``. Falls back to the
    session's last close if there is no ``close_at_4pm`` column.
    """
    _require_sequence_columns(features, shape)
    close = (
        F.max("close_at_4pm")
        if "close_at_4pm" in features.columns
        else max_by("close", "bar_ts")
    )
    skip_reason = when(~col("has_morning"), "no_morning").when(
        col("target_close").isNull(), "no_target"
    )
    values = {
        "reference_price": col("reference_price"),
        "real_steps": col("real_steps"),
        "y": col("target_close") - col("reference_price"),
    }
    masked_values = {
        name: when(skip_reason.isNull(), value) for name, value in values.items()
    }
    sequences = _pack_sequences(features, shape, target_close=close.cast("double"))
    return sequences.with_targets(
        lambda targets: targets.withColumns(
            {"skip_reason": skip_reason, **masked_values}
        )
    )


def direction_sequences(
    features: DataFrame, shape: SequenceShape = CLOSE_SHAPE
) -> Sequences:
    """Build sequences with two targets: the session close ``y`` and the bar ``direction`` as of the cutoff."""
    _require_sequence_columns(features, shape, "close_at_4pm", "direction")
    complete = features.dropna(subset=[*shape.features, "close_at_4pm", "direction"])
    sequences = _pack_sequences(
        complete,
        shape,
        y=F.max("close_at_4pm"),
        direction=value_as_of("direction", shape.cutoff),
    )
    return sequences.where(~col("is_last") & col("has_morning"))


def build_unlabelled_sequences(
    features: DataFrame, requested_sessions: DataFrame, shape: SequenceShape
) -> Sequences:
    """Build unlabelled sequences for the ``requested_sessions`` that have bars and a full lookback."""
    _require_sequence_columns(features, shape)
    sequences = _pack_sequences(
        features, shape, last_bar_ts=value_as_of("bar_ts", shape.cutoff)
    )
    return sequences.with_targets(
        lambda targets: targets.join(requested_sessions, SAMPLE_KEY, "left_semi")
    )


def with_one_hot_direction(targets: DataFrame) -> DataFrame:
    """Add each symbol's sorted distinct directions as ``classes`` and the one-hot direction as ``y_direction``."""
    classes = sort_array(collect_set("direction").over(Window.partitionBy("symbol")))
    with_classes = targets.withColumn("classes", classes)
    return with_classes.withColumn(
        "y_direction", one_hot(col("direction"), col("classes"))
    )


def summarize_skipped_sessions(targets: DataFrame) -> DataFrame:
    """Count the sequences built and the sessions skipped for each reason, per symbol."""
    reason = col("skip_reason")
    skip_counts = [
        count_if(reason == name).alias(f"skipped_{name}")
        for name in ("no_morning", "no_target")
    ]
    return targets.groupBy("symbol").agg(
        count_if(reason.isNull()).alias("built"), *skip_counts
    )
