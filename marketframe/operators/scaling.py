"""Per-symbol scalers: small tables that are fitted by aggregation, persisted, and applied with a join.

Standard and min-max scalers share ``SCALERS_SCHEMA`` and transform a value to ``(value - offset) / scale``.
Constant columns get a scale of 1, so they map to 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    posexplode_outer,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from marketframe.functions.arrays import collect_ordered_list
from marketframe.operators.splits import TRAIN, in_split

# ``target_level`` is the fallback forecast, in the target's original units.
SCALERS_SCHEMA = """symbol string, feature_offset array<double>, feature_scale array<double>, target_offset double,
    target_scale double, target_level double"""


def scaled_step(step: Column) -> Column:
    """Scale a feature vector, preserving nulls. Rows must already be joined to their scalers."""
    offsets = col("feature_offset")
    scales = col("feature_scale")
    return transform(
        step, lambda value, index: (value - offsets[index]) / scales[index]
    )


def scale_target(value: Column) -> Column:
    """Convert a target value to scaled units."""
    return (value - col("target_offset")) / col("target_scale")


def unscale_target(value: Column) -> Column:
    """Convert a model output back to the target's original units."""
    return value * col("target_scale") + col("target_offset")


def _safe_scale(scale: Column, min_value: Column, max_value: Column) -> Column:
    """Return ``scale``, or 1 for a constant column. Compares min and max, as rounding can make its stddev nonzero."""
    return when((min_value < max_value) & (scale > 0), scale).otherwise(1.0)


def fit_min_max(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    *extra_aggs: Column,
    by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Fit per-symbol scalers that map each feature to [0, 1], and include the feature maxima and ``extra_aggs``."""
    minima = {name: F.min(col(name).cast("double")) for name in features}
    maxima = {name: F.max(col(name).cast("double")) for name in features}
    scales = {
        name: _safe_scale(maxima[name] - minima[name], minima[name], maxima[name])
        for name in features
    }
    return rows.groupBy(*by).agg(
        array(*minima.values()).alias("feature_offset"),
        array(*scales.values()).alias("feature_scale"),
        minima[target].alias("target_offset"),
        scales[target].alias("target_scale"),
        minima[target].alias("target_level"),
        array(*maxima.values()).alias("feature_maximum"),
        *extra_aggs,
    )


def fit_standard(
    steps: DataFrame, targets: DataFrame, padding_steps: Column
) -> DataFrame:
    """Fit scalers from the mean and population standard deviation, for symbols that have a training sample.

    ``targets`` holds the samples to fit on. ``steps`` holds each feature vector in ``step``, weighted by ``uses``, the
    number of those samples that contain it. Each sample's ``padding_steps`` of zeros are included analytically.
    """
    value, count = col("value"), col("count")
    stats_by_weight = (
        steps.select(
            "symbol", "uses", posexplode_outer("step").alias("feature", "value")
        )
        .groupBy("symbol", "feature", "uses")
        .agg(
            (F.count(value) * col("uses")).alias("count"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .repartition("symbol")
    )
    feature_window = Window.partitionBy("symbol", "feature")
    pooled_mean = try_divide(
        F.sum(count * col("mean")).over(feature_window),
        F.sum(count).over(feature_window),
    )
    sum_of_squares = count * (col("variance") + (col("mean") - col("centre")) ** 2)
    moments = struct(
        F.sum(count).alias("count"),
        zeroifnull(F.max("centre")).alias("mean"),
        zeroifnull(try_divide(F.sum(sum_of_squares), F.sum(count))).alias("variance"),
        F.min(when(count > 0, col("least"))).alias("least"),
        F.max(when(count > 0, col("greatest"))).alias("greatest"),
    )
    pooled = (
        stats_by_weight.withColumn("centre", pooled_mean)
        .groupBy("symbol", "feature")
        .agg(moments.alias("moments"))
    )
    feature_stats = pooled.groupBy("symbol").agg(
        collect_ordered_list(col("moments"), "feature").alias("moments")
    )
    target_stats = targets.groupBy("symbol").agg(
        F.sum(padding_steps).alias("zeros"),
        avg("y").alias("target_offset"),
        _safe_scale(stddev_pop("y"), F.min("y"), F.max("y")).alias("target_scale"),
        avg(when(in_split(TRAIN), col("y"))).alias("target_level"),
    )

    def fit_with_padding(stats: Column) -> Column:
        real_fraction = try_divide(stats["count"], stats["count"] + col("zeros"))
        stddev = sqrt(
            real_fraction
            * (stats["variance"] + (1 - real_fraction) * stats["mean"] * stats["mean"])
        )
        pad_value = when(col("zeros") > 0, 0.0)
        scale = _safe_scale(
            stddev,
            least(stats["least"], pad_value),
            greatest(stats["greatest"], pad_value),
        )
        return struct(
            (real_fraction * stats["mean"]).alias("offset"), scale.alias("scale")
        )

    feature_scalers = transform("moments", fit_with_padding)
    return feature_stats.join(
        target_stats.filter(col("target_level").isNotNull()), "symbol"
    ).select(
        "symbol",
        feature_scalers["offset"].alias("feature_offset"),
        feature_scalers["scale"].alias("feature_scale"),
        "target_offset",
        "target_scale",
        "target_level",
    )
