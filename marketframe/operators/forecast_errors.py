"""Error metrics for price forecasts, in price units and basis points.

A forecast has a ``target_date``, a ``reference_price``, and the ``predicted_change`` and ``actual_change`` from
that price to the close. The ``by`` parameter sets a report's grouping columns, such as run or symbol.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    signum,
    stddev_samp,
    trunc,
    when,
)

from marketframe.functions.clock import local_date
from marketframe.functions.numeric import (
    difference_bps,
    finite_or_null,
    is_finite,
    move_bps,
    root_mean_square,
    fraction_where,
)
from marketframe.market import NEW_YORK, NOON, SESSION_KEYS, MarketHours
from marketframe.operators.partitioning import repartition_by_keys, salted_left_join
from marketframe.operators.profiles import approximate_quartiles
from marketframe.operators.sessions import cross_session_window, value_as_of
from marketframe.operators.versions import get_latest_versions

RUN_KEY = ("run_id", "symbol")

# Large-error threshold and histogram bin width, in basis points.
LARGE_ERROR_BPS = 50
BIN_BPS = 5

_BINS_PER_ROW = 4096


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the distinct combinations of run key, target date and price columns."""
    return forecasts.select(
        *RUN_KEY, "target_date", "reference_price", "predicted_change", "actual_change"
    ).distinct()


def with_closes(forecasts: DataFrame) -> DataFrame:
    """Add ``actual_close`` and ``predicted_close``: the reference price plus each change."""
    price = col("reference_price")
    return forecasts.withColumns(
        {
            "actual_close": price + col("actual_change"),
            "predicted_close": price + col("predicted_change"),
        }
    )


def _filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    price = col("reference_price")
    predicted = col("predicted_change")
    actual = col("actual_change")
    return with_closes(
        forecasts.filter(is_finite(price) & is_finite(predicted) & is_finite(actual))
    )


def directional_hit_rate(actual: Column, predicted: Column) -> Column:
    """Return an aggregate for the percentage of days on which both changes are positive or both are non-positive."""
    return 100 * fraction_where((actual > 0) == (predicted > 0))


def compute_change_metrics(
    forecasts: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute MSE, RMSE, MAE, bias and hit rate. The errors are the same for price changes and closes."""
    actual = col("actual_change")
    predicted = col("predicted_change")
    error = actual - predicted
    mean_columns = [
        "predicted_change",
        "actual_change",
        "predicted_close",
        "actual_close",
    ]
    return (
        _filter_valid_forecasts(forecasts)
        .groupBy(*by)
        .agg(
            count("*").alias("days"),
            avg(error * error).alias("mse"),
            root_mean_square(error).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("mean_offset"),
            *(avg(name).alias(f"mean_{name}") for name in mean_columns),
            coalesce(directional_hit_rate(actual, predicted), lit(0.0)).alias(
                "hit_rate"
            ),
        )
    )


def with_basis_points(forecasts: DataFrame) -> DataFrame:
    """Filter to valid forecasts and add both moves and the error in basis points of the reference price.

    The error is actual minus predicted, so it is positive when ``side`` is ``under``. The result is the
    ``scored_forecasts`` input to the reports below.
    """
    price = col("reference_price")
    error = col("error_bps")
    moves = {
        f"{kind}_bps": move_bps(col(f"{kind}_close"), price)
        for kind in ("actual", "predicted")
    }
    return (
        _filter_valid_forecasts(forecasts.filter(price != 0))
        .withColumns(moves)
        .withColumn("error_bps", col("actual_bps") - col("predicted_bps"))
        .withColumn(
            "side", when(error > 0, "under").when(error < 0, "over").otherwise("exact")
        )
    )


def _error_statistics(*names: str) -> list[Column]:
    error = col("error_bps")
    aggregates = {
        "days": count("*"),
        "mean_error": avg(error),
        "stddev_error": stddev_samp(error),
        "mean_abs_error": avg(F.abs(error)),
        "min_error": F.min(error),
        "max_error": F.max(error),
    }
    return [aggregates[name].alias(name) for name in names]


def error_summary(
    scored_forecasts: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute error statistics, the range of actual and predicted moves, and how often their signs agree."""
    return scored_forecasts.groupBy(*by).agg(
        *_error_statistics(
            "days",
            "mean_error",
            "stddev_error",
            "mean_abs_error",
            "min_error",
            "max_error",
        ),
        F.min(least("actual_bps", "predicted_bps")).alias("min_move"),
        F.max(greatest("actual_bps", "predicted_bps")).alias("max_move"),
        (100 * fraction_where(signum("actual_bps") == signum("predicted_bps"))).alias(
            "sign_hit_rate"
        ),
    )


def filter_large_errors(
    scored_forecasts: DataFrame, threshold_bps: float = LARGE_ERROR_BPS
) -> DataFrame:
    """Return the forecasts whose absolute error is strictly greater than the threshold."""
    return scored_forecasts.filter(F.abs("error_bps") > threshold_bps)


def summarize_errors_by_month(
    scored_forecasts: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Summarize errors by month of the year, across all years."""
    month = F.month("target_date").alias("month")
    return scored_forecasts.groupBy(*by, month).agg(
        *_error_statistics("days", "mean_error", "stddev_error")
    )


def summarize_errors_by_direction(
    scored_forecasts: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Summarize errors separately for up and down days, excluding flat days."""
    direction = when(col("actual_bps") > 0, "up").otherwise("down").alias("move")
    non_flat_days = scored_forecasts.filter(col("actual_bps") != 0)
    return non_flat_days.groupBy(*by, direction).agg(
        *_error_statistics("days", "mean_error", "mean_abs_error")
    )


def summarize_errors_by_year_month(scored_forecasts: DataFrame) -> DataFrame:
    """Summarize errors and count large errors per symbol and calendar month, across all runs."""
    return scored_forecasts.groupBy(
        "symbol", trunc("target_date", "month").alias("month_start")
    ).agg(
        count("*").alias("scored"),
        *_error_statistics("mean_error", "mean_abs_error"),
        count_if(F.abs("error_bps") > LARGE_ERROR_BPS).alias("large_misses"),
    )


def compute_error_histogram(
    scored_forecasts: DataFrame, by: Sequence[str] = RUN_KEY, bin_width: int = BIN_BPS
) -> DataFrame:
    """Compute an error histogram starting at the floor of the minimum error, including empty bins.

    The last bin includes its upper edge. Bin edges are integers, so days can be pre-aggregated per whole basis
    point before the bounds are known.
    """
    group_window = Window.partitionBy(*by)
    bps_counts = (
        scored_forecasts.groupBy(*by, floor("error_bps").alias("point"))
        .agg(count("*").alias("days"), F.max(ceil("error_bps")).alias("top"))
        .withColumns(
            {
                "low": F.min("point").over(group_window),
                "high": F.max("top").over(group_window),
            }
        )
    )
    last_bin = greatest(ceil((col("high") - col("low")) / bin_width) - 1, lit(0))
    bin_index = least(floor((col("point") - col("low")) / bin_width), last_bin).alias(
        "filled"
    )
    bin_counts = bps_counts.groupBy(*by, "low", bin_index).agg(
        F.sum("days").alias("days")
    )

    # Generate the empty bins after each non-empty bin in chunks, so a large gap caused by an outlier is
    # distributed across tasks.
    gap_end = coalesce(
        lead("filled").over(group_window.orderBy("filled")) - 1, col("filled")
    )
    bin_start = col("low") + bin_width * col("bin")
    chunk_starts = explode(sequence("filled", "through", lit(_BINS_PER_ROW)))
    return (
        repartition_by_keys(
            bin_counts.withColumn("through", gap_end).withColumn("first", chunk_starts),
            *by,
            "first",
        )
        .withColumn(
            "bin",
            explode(
                sequence("first", least(col("first") + _BINS_PER_ROW - 1, "through"))
            ),
        )
        .select(
            *by,
            "bin",
            bin_start.alias("bin_start"),
            (bin_start + bin_width).alias("bin_end"),
            when(col("bin") == col("filled"), col("days")).otherwise(0).alias("days"),
        )
    )


def compute_error_quartiles_by_month(scored_forecasts: DataFrame) -> DataFrame:
    """Compute approximate error quartiles per month of the year, across all runs and symbols."""
    error = difference_bps(
        col("actual_change") - col("predicted_change"), col("reference_price")
    )
    month = F.month("target_date").alias("month")
    return scored_forecasts.groupBy(month).agg(
        count("*").alias("n"), *approximate_quartiles(error)
    )


def join_official_closes(
    forecasts: DataFrame, daily_bars: DataFrame, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Left join forecasts to the latest version of the vendor's close on symbol and date."""
    join_keys = ["symbol", "target_date"]
    daily_closes = daily_bars.select(
        "symbol",
        local_date("bar_ts", hours.zone).alias("target_date"),
        "bar_id",
        "close",
    )
    predicted_close = finite_or_null(col("reference_price")) + finite_or_null(
        col("predicted_change")
    )
    official_close = finite_or_null(col("close"))
    return salted_left_join(
        forecasts,
        get_latest_versions(daily_closes, join_keys, "bar_id"),
        join_keys,
        "run_id",
    ).select(
        *RUN_KEY,
        "target_date",
        col("bar_id").isNotNull().alias("matched"),
        predicted_close.alias("predicted_close"),
        official_close.alias("official_close"),
        (official_close - predicted_close).alias("close_error"),
    )


def compute_baseline_errors(
    bars: DataFrame, cutoff: time = NOON, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Compute per-symbol errors of two baseline forecasts for the move from ``cutoff`` to the close.

    One repeats the previous session's move and the other predicts no change. A model is only useful if it
    outperforms both.
    """
    move = value_as_of("close", hours.last_bar) - value_as_of("close", cutoff)
    sessions = (
        bars.groupBy(*SESSION_KEYS).agg(move.cast("double").alias("actual")).dropna()
    )
    actual = col("actual")
    predicted = col("predicted")
    return (
        sessions.withColumn("predicted", lag(actual).over(cross_session_window()))
        .filter(predicted.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            avg(F.abs(actual - predicted)).alias("mae"),
            root_mean_square(actual - predicted).alias("rmse"),
            root_mean_square(actual).alias("no_change_rmse"),
            directional_hit_rate(actual, predicted).alias("hit_rate"),
        )
    )
