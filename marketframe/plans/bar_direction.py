"""Train one model for all symbols to predict each minute bar's direction from the current and preceding bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    first,
    stddev_samp,
    try_divide,
    unix_seconds,
)

from marketframe.functions.clock import minutes_since_open
from marketframe.functions.numeric import clip, move_bps
from marketframe.market import DIRECTIONS, NEW_YORK, SESSION_KEYS, MarketHours
from marketframe.models.linear import fit_direction_model
from marketframe.models.store import load_model, build_weights_table
from marketframe.operators.bars import filter_bars_with_close, get_latest_session_bars
from marketframe.operators.classification import (
    class_scores,
    compute_confusion_matrix,
    direction_columns,
)
from marketframe.operators.sessions import session_order_window
from marketframe.operators.splits import (
    TEST,
    TRAIN,
    hold_out_last,
    in_split,
    with_bar_split,
)
from marketframe.storage.outputs import write_reports
from marketframe.storage.scratch import checkpointed

RETURN_LAGS = (1, 2, 5, 10, 30)

_RECENT_BARS = 30
_INPUT_LIMIT = 25.0


def with_bar_inputs(
    bar_versions: DataFrame, hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Return the latest bar versions that have a close, with ``inputs`` features from the session up to each bar.

    Returns are in basis points and asinh-transformed, to put all symbols on the same scale and dampen outliers.
    """
    session_window = session_order_window()
    close = col("close").cast("double")
    rolling_window = session_window.rowsBetween(1 - _RECENT_BARS, Window.currentRow)

    def compute_scaled_return(base_price: Column) -> Column:
        return asinh(move_bps(close, base_price.cast("double")))

    features = [
        *(
            compute_scaled_return(F.lag(close, lag).over(session_window))
            for lag in RETURN_LAGS
        ),
        *(compute_scaled_return(col(name)) for name in ("open", "high", "low")),
        compute_scaled_return(
            first(close).over(
                session_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
        ),
        # Volatility is in cents, since how often a price stays unchanged depends on how many ticks it usually moves.
        asinh(100 * stddev_samp(close).over(rolling_window)),
        asinh(try_divide("volume", avg("volume").over(rolling_window))),
        asinh(
            unix_seconds("bar_ts") - F.lag(unix_seconds("bar_ts")).over(session_window)
        ),
        (close == F.lag(close).over(session_window)).cast("double"),
        minutes_since_open(col("trade_time"), hours).isNotNull().cast("double"),
    ]
    bars = filter_bars_with_close(get_latest_session_bars(bar_versions, hours))
    return bars.withColumn(
        "inputs", array(*(clip(feature, _INPUT_LIMIT) for feature in features))
    )


def train_direction_classifier(
    labelled_bars: DataFrame, output_dir: str, penalty: float = 0.001
) -> DataFrame:
    """Train on each symbol's first 80% of labelled bars, save the model and test metrics, and predict all splits."""
    labelled = with_bar_inputs(labelled_bars).filter(col("direction").isin(*DIRECTIONS))
    samples = checkpointed(
        with_bar_split(
            labelled.select(*SESSION_KEYS, "bar_ts", "direction", "inputs"),
            hold_out_last(train_of_rest=1.0),
        )
    )
    model = fit_direction_model(samples.filter(in_split(TRAIN)), penalty)
    predictions = model.predict(samples).select(
        "symbol", "bar_ts", "split", "direction", *direction_columns()
    )
    test_predictions = predictions.filter(in_split(TEST)).withColumnRenamed(
        "direction", "true_direction"
    )
    artifacts = {
        "model": build_weights_table(samples.sparkSession, model),
        "class_scores": class_scores(test_predictions, by=[]),
        "confusion": compute_confusion_matrix(test_predictions, by=[]),
    }
    write_reports(artifacts, output_dir)
    return predictions


def score_bars(bars: DataFrame, artifacts_dir: str) -> DataFrame:
    """Predict directions for labelled or unlabelled bars with the model saved by :func:`train_direction_classifier`."""
    model = load_model(bars.sparkSession, f"{artifacts_dir}/model")
    return model.predict(with_bar_inputs(bars)).select(
        "symbol", "bar_ts", *direction_columns()
    )
