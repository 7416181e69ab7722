"""Select the best epochs and runs from recorded validation losses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketframe.functions.numeric import is_finite, nan_to_null, root_mean_square
from marketframe.operators.forecast_errors import RUN_KEY

# Training stops after this many consecutive epochs with no improvement in validation loss.
PATIENCE = 10


def find_early_stopping_epochs(
    history: DataFrame, patience: int = PATIENCE
) -> DataFrame:
    """Return each run's stopping epoch and the best epoch, whose weights early stopping restores."""
    epoch_window = Window.partitionBy(*RUN_KEY).orderBy("epoch")
    preceding_window, cumulative_window = (
        epoch_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.currentRow)
    )
    loss = col("val_loss")
    row_number = col("number")
    is_improvement = loss.isNotNull() & coalesce(
        loss < F.min(loss).over(preceding_window), lit(True)
    )
    running_best = last(
        when(col("improves"), struct(row_number, "epoch", loss)), ignorenulls=True
    ).over(cumulative_window)
    patience_exhausted = row_number - zeroifnull(col("best.number")) == patience
    epoch_state = struct("epoch", "best")
    final_state = coalesce("stop", "last")
    return (
        history.select(*RUN_KEY, "epoch", nan_to_null(loss).alias("val_loss"))
        .distinct()
        .withColumns(
            {"number": F.row_number().over(epoch_window), "improves": is_improvement}
        )
        .withColumn("best", running_best)
        .groupBy(*RUN_KEY)
        .agg(
            F.min(when(patience_exhausted, epoch_state)).alias("stop"),
            F.max(epoch_state).alias("last"),
        )
        .select(
            *RUN_KEY,
            final_state["epoch"].alias("stop_epoch"),
            col("stop").isNotNull().alias("stopped_early"),
            final_state["best"]["epoch"].alias("best_epoch"),
            final_state["best"]["val_loss"].alias("best_val_loss"),
        )
    )


def select_best_runs(stopping_epochs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the run with the lowest validation loss per symbol, with its test RMSE and the no-change baseline RMSE."""
    best_runs = (
        stopping_epochs.filter(col("best_val_loss").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("candidates"),
            F.min(struct("best_val_loss", "run_id", "best_epoch")).alias("run"),
        )
        .select(
            "symbol", "candidates", "run.run_id", "run.best_epoch", "run.best_val_loss"
        )
    )
    actual = col("actual_change")
    predicted = col("predicted_change")
    test_metrics = (
        forecasts.filter(is_finite(actual) & is_finite(predicted))
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("days"),
            root_mean_square(actual - predicted).alias("rmse"),
            root_mean_square(actual).alias("no_change_rmse"),
        )
    )
    joined = best_runs.join(test_metrics, list(RUN_KEY), "left")
    return joined.select(
        *best_runs.columns, zeroifnull("days").alias("days"), "rmse", "no_change_rmse"
    )
