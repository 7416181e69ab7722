"""Row numbering, rolling statistics and exponential moving averages (EMAs) for ordered series of any length.

:func:`build_unchunked_series` uses one window partition per key, for keys known to be small. For larger keys,
:func:`build_chunked_series` numbers the rows across tasks and splits them into chunks, which overlap for rolling
statistics and propagate recurrence state to later chunks. :func:`transform_series` chooses the strategy per key.
Indicators are implemented once, against :class:`Series`, and return the same values with either strategy.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from marketframe.operators.partitioning import route_hot_keys, repartition_by_keys
from marketframe.storage.scratch import checkpointed, stage_to_parquet

STEP = "step"

# Rows per chunk, and the number of preceding rows copied into each chunk as overlap.
CHUNK_ROWS, HISTORY_ROWS = 32_768, 256

# A decay factor too small to affect a sum: a double has a relative precision of only about 1e-16.
_NEGLIGIBLE_DECAY = 1e-40

# Maximum block length, as a multiple of an EMA's memory, before the block's sums risk overflow.
_DECAY_LENGTHS_PER_BLOCK = 6


@dataclass(frozen=True)
class ExponentialAverage:
    """An exponential moving average of ``value`` with smoothing factor ``weight``.

    Values must start at ``first_step`` and have no gaps after it. The average is seeded at the ``seed_rows``-th
    value with the simple mean of the values up to that point.
    """

    value: Column
    weight: float
    seed_rows: int = 1
    first_step: int = 1

    @property
    def seed_step(self) -> int:
        return self.first_step + self.seed_rows - 1

    @property
    def memory(self) -> int:
        """The number of rows after which a value's contribution to the average is negligible."""
        if not 0 < self.weight < 1:
            raise ValueError(
                f"the weight must lie between 0 and 1, not at {self.weight}"
            )
        rows = math.ceil(math.log(_NEGLIGIBLE_DECAY) / math.log1p(-self.weight))
        if self.seed_step > rows:
            raise ValueError(
                f"an average of weight {self.weight} must start within {rows} rows"
            )
        return rows


def span_to_alpha(span: int) -> float:
    """Return the smoothing factor of an EMA over ``span`` rows."""
    return 2 / (span + 1)


def _is_non_overlap_row() -> Column:
    return col("_borrowed") == 0


def _carried_value(name: str) -> Column:
    return col("_carried")[name]


@dataclass(frozen=True)
class Series:
    """Rows numbered from 1 in ``step``. Each ``partition`` value holds a bounded, contiguous range of steps.

    In a chunked series, each chunk has ``chunk_rows`` rows preceded by ``history`` overlap rows. A rolling statistic
    cannot look back beyond the overlap, or take an EMA as input, since EMAs are not valid on overlap rows.
    """

    rows: DataFrame
    partition: Sequence[str]
    history: int | None = None
    chunk_rows: int | None = None

    @property
    def order(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(STEP)

    def with_columns(self, **columns: Column) -> "Series":
        return replace(self, rows=self.rows.withColumns(columns))

    def moving(self, statistic: Column, window_size: int) -> Column:
        """Return a rolling aggregate over the last ``window_size`` rows, or null until the window is full."""
        self._check_reach(window_size - 1)
        return when(
            col(STEP) >= window_size,
            statistic.over(self.order.rowsBetween(1 - window_size, Window.currentRow)),
        )

    def with_averages(self, **averages: ExponentialAverage) -> "Series":
        """Add exponential moving averages.

        An EMA is linear in its state, so each chunk is first computed from a zero state. The final state of the
        preceding chunks is then added, decayed by the elapsed steps. Chunks contribute until their weight underflows.
        """
        if self.history is None:
            return self._with_own_averages(**averages)
        local_averages = {
            name: replace(
                ema, value=when(_is_non_overlap_row(), ema.value).otherwise(0.0)
            )
            for name, ema in averages.items()
        }

        def propagate_state(
            name: str, chunk_window: WindowSpec
        ) -> tuple[Column, Column]:
            decay = 1 - averages[name].weight
            lookback_chunks = math.ceil(
                math.log(math.ulp(0.0)) / math.log(decay) / self.chunk_rows
            )
            end_values = collect_list(name).over(
                chunk_window.rowsBetween(-lookback_chunks, -1)
            )
            state = aggregate(
                end_values, lit(0.0), lambda acc, x: acc * decay**self.chunk_rows + x
            )
            return state, col(name) + _carried_value(name) * F.pow(
                decay, (col(STEP) - 1) % self.chunk_rows + 1
            )

        return self._with_own_averages(**local_averages)._across_chunks(
            list(averages), propagate_state
        )

    def with_last_known(self, **values: Column) -> "Series":
        """Add forward-filled columns, replacing each null with the most recent non-null value."""
        running_window = self.order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_values = (
            values
            if self.history is None
            else {
                name: when(_is_non_overlap_row(), value)
                for name, value in values.items()
            }
        )
        filled = self.with_columns(
            **{
                name: last(value, True).over(running_window)
                for name, value in local_values.items()
            }
        )

        def propagate_state(
            name: str, chunk_window: WindowSpec
        ) -> tuple[Column, Column]:
            state = last(name, ignorenulls=True).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return state, coalesce(name, _carried_value(name))

        return (
            filled
            if self.history is None
            else filled._across_chunks(list(values), propagate_state)
        )

    def _across_chunks(
        self,
        names: Sequence[str],
        propagate_state: Callable[[str, WindowSpec], tuple[Column, Column]],
    ) -> "Series":
        """Correct columns computed independently per chunk, using a table of each chunk's final values.

        ``propagate_state`` receives a column name and a window over a key's chunks in that table. It returns the state
        carried into a chunk from the preceding ones, and a row's corrected value given that state.
        """
        *keys, chunk_col = self.partition
        expressions = {
            name: propagate_state(name, Window.partitionBy(*keys).orderBy(chunk_col))
            for name in names
        }
        end_values = self.rows.groupBy(*self.partition).agg(
            *(max_by(name, STEP).alias(name) for name in names)
        )
        states = struct(
            *(state.alias(name) for name, (state, _) in expressions.items())
        ).alias("_carried")
        joined = self.rows.join(
            stage_to_parquet(
                end_values.select(*self.partition, states), "chunk-states"
            ),
            list(self.partition),
        )
        corrected = joined.withColumns(
            {name: value for name, (_, value) in expressions.items()}
        )
        return replace(self, rows=corrected.drop("_carried"))

    def _with_own_averages(self, **averages: ExponentialAverage) -> "Series":
        """Compute EMAs within each partition, using only window sums.

        With decay d, the recurrence y[k] = d * y[k-1] + u[k] unrolls to y[k] = (y[0] + sum of u[j] / d^j) * d^k.
        The powers would overflow on a long series, so k restarts in every block, and y[0] is the previous block's
        final sum. That block's own initial state has decayed below rounding error by then.
        """
        block_rows = _DECAY_LENGTHS_PER_BLOCK * min(
            average.memory for average in averages.values()
        )
        if slow := {
            name: average
            for name, average in averages.items()
            if average.memory > block_rows
        }:
            fast = {
                name: average for name, average in averages.items() if name not in slow
            }
            return self._with_own_averages(**fast)._with_own_averages(**slow)

        step = col(STEP)
        block_position = (col(STEP) - 1) % block_rows + 1
        block_window = Window.partitionBy(*self.partition, "_block").orderBy(STEP)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        series_window = Window.partitionBy(*self.partition).orderBy("_block", STEP)
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

        growth_cols = {"_block": floor((step - 1) / block_rows)}
        sum_cols = {}
        result_cols = {}
        for name, average in averages.items():
            decay = 1 - average.weight
            growth = col(f"_growth_{name}")
            block_sum = col(f"_sum_{name}")
            seed_factor = decay**-average.seed_step / average.seed_rows
            factor = when(step <= average.seed_step, seed_factor).otherwise(
                average.weight * growth
            )
            initial_state = last(
                when(block_position == block_rows, block_sum / growth), ignorenulls=True
            ).over(preceding_window)
            growth_cols[f"_growth_{name}"] = F.pow(lit(decay), -block_position)
            sum_cols[f"_sum_{name}"] = F.sum(average.value * factor).over(
                running_window
            )
            result_cols[name] = when(
                step >= average.seed_step,
                (coalesce(initial_state, lit(0.0)) + block_sum) / growth,
            )
        rows = (
            self.rows.withColumns(growth_cols)
            .withColumns(sum_cols)
            .withColumns(result_cols)
        )
        return replace(self, rows=rows.drop(*growth_cols, *sum_cols))

    def result(self) -> DataFrame:
        """Return the rows without the duplicates introduced by chunk overlap."""
        if self.history is None:
            return self.rows
        return self.rows.filter(_is_non_overlap_row()).drop("_chunk", "_borrowed")

    def _check_reach(self, rows: int) -> None:
        if self.history is not None and rows > self.history:
            raise ValueError(
                f"looking back {rows} rows needs chunks with that much history, not {self.history}"
            )


def build_unchunked_series(
    rows: DataFrame, *order: str, keys: Sequence[str] = ("symbol",)
) -> Series:
    """Build a series for keys known to be small, such as daily data with about 250 rows per year."""
    return Series(
        rows.withColumn(
            STEP, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ),
        keys,
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number each key's rows from 1 by ``order``, using a window for small keys and multiple tasks for hot keys."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    number_hot_rows = partial(number_across_tasks, keys=keys, order=order, name=name)
    return route_hot_keys(
        rows,
        keys,
        lambda small_df: small_df.withColumn(name, row_number),
        number_hot_rows,
    )


def _range_partition_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows, spreading hot keys across partitions, and add each row's partition and position.

    Range bounds come from sampling, so the result is checkpointed: a retry must not move a row to another partition
    after the partitions have been counted.
    """
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return checkpointed(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


def _cumulative_slice_total(keys: Sequence[str]) -> Column:
    return F.sum("_total").over(Window.partitionBy(*keys).orderBy("_slice"))


def number_across_tasks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number each key's rows from 1, offsetting positions in a partition by the key's row count in earlier ones."""
    partitioned = _range_partition_rows(rows, keys, order)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_total"), F.max("_place").alias("_last_place"))
        .select(
            *keys,
            "_slice",
            (_cumulative_slice_total(keys) - col("_last_place")).alias("_shift"),
        )
    )
    row_number = col("_place") + col("_shift")
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *rows.columns, row_number.alias(name)
    )


def with_distributed_running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add each key's running sum of ``column``, offsetting each partition's sums by the total of earlier ones."""
    partitioned = _range_partition_rows(rows, keys, order)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(column).alias("_total"))
        .select(
            *keys,
            "_slice",
            (_cumulative_slice_total(keys) - col("_total")).alias("_shift"),
        )
    )
    running_sum = F.sum(column).over(
        Window.partitionBy(*keys, "_slice").orderBy("_place")
    ) + col("_shift")
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *rows.columns, running_sum.alias(name)
    )


def chunk_index(chunk_rows: int) -> Column:
    """Return the index of the chunk that a row belongs to, ignoring overlap."""
    return floor((col(STEP) - 1) / chunk_rows)


def split_into_chunks(
    numbered_rows: DataFrame, keys: Sequence[str], chunk_rows: int, history: int
) -> Series:
    """Split rows numbered in ``step`` into chunks, each including the preceding ``history`` rows as overlap."""
    first_chunk = chunk_index(chunk_rows)
    last_chunk = floor((col(STEP) - 1 + history) / chunk_rows)
    exploded = numbered_rows.select(
        "*", posexplode(sequence(first_chunk, last_chunk)).alias("_borrowed", "_chunk")
    )
    return Series(
        repartition_by_keys(exploded, *keys, "_chunk"),
        [*keys, "_chunk"],
        history,
        chunk_rows,
    )


def build_chunked_series(
    rows: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = ("symbol",),
    chunk_rows: int = CHUNK_ROWS,
    history: int = HISTORY_ROWS,
) -> Series:
    """Build a series of any length that supports lookbacks of up to ``history`` rows."""
    return split_into_chunks(
        number_across_tasks(rows, keys, order, STEP), keys, chunk_rows, history
    )


def transform_series(
    rows: DataFrame,
    order: Sequence[str],
    compute: Callable[[Series], Series],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    keys: Sequence[str] = ("symbol",),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply ``compute`` to each key's series, chunking only the hot keys.

    ``prepare`` reduces each key's input to the rows of its series. For small keys, it shares the series' shuffle.
    """
    return route_hot_keys(
        rows,
        keys,
        lambda small_df: compute(
            build_unchunked_series(
                prepare(repartition_by_keys(small_df, *keys)), *order, keys=keys
            )
        ).result(),
        lambda hot_df: compute(
            build_chunked_series(prepare(hot_df), order, keys, chunk_rows)
        ).result(),
    )
