"""Data profiling: row counts, ranges, null counts, quartiles, and head and tail rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    asc,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketframe.functions.clock import local_date
from marketframe.functions.numeric import nan_to_null
from marketframe.market import NEW_YORK, MarketHours
from marketframe.operators.bars import BAR_KEY, get_latest_bars, nullify_nan_prices
from marketframe.operators.partitioning import route_hot_keys, repartition_by_keys
from marketframe.operators.series import with_distributed_running_sum
from marketframe.operators.versions import get_top_row_per_key
from marketframe.storage.scratch import checkpointed

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_SUMMARY_QUANTILES = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}

# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def approximate_quartiles(column: Column | str) -> list[Column]:
    """Return aggregates for the three quartiles, computed from one mergeable sketch of near-constant size."""
    percentiles = approx_percentile(column, list(QUARTILES.values()), QUARTILE_ACCURACY)
    return [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def count_nulls(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the row count and each column's null count per group."""
    null_counts = [
        count_if(col(name).isNull()).alias(f"missing_{name}") for name in columns
    ]
    return rows.groupBy(*by).agg(count("*").alias("rows"), *null_counts)


def describe_bars(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of the latest bars per symbol and column."""
    projection = ["symbol", *(col(name).cast("double") for name in columns)]
    stats = route_hot_keys(
        versions,
        ["symbol"],
        lambda regular: _describe_in_arrays(
            get_latest_bars(repartition_by_keys(regular, "symbol")).select(projection),
            columns,
        ),
        lambda hot: _describe_distributed(
            get_latest_bars(hot).select(projection), columns
        ),
    )

    def interpolate_quantile(name: str, quantile: float) -> Column:
        lower, upper = col(name)[0], col(name)[1]
        return (lower + (upper - lower) * (_quantile_position(quantile) % 1)).alias(
            name
        )

    quantiles = (
        interpolate_quantile(name, quantile)
        for name, quantile in _SUMMARY_QUANTILES.items()
    )
    return stats.select("symbol", "column_name", "n", "mean", "stddev", *quantiles)


def _moments(column: str) -> list[Column]:
    return [
        count(column).alias("n"),
        avg(column).alias("mean"),
        stddev_samp(column).alias("stddev"),
    ]


def _quantile_position(quantile: float) -> Column:
    """Return the zero-based fractional index of a quantile among ``n`` sorted values."""
    return (col("n") - 1) * quantile


def _quantile_bounds(value_at: Callable[[Column], Column]) -> list[Column]:
    """Return the values at the floor and ceiling of each quantile's index."""
    return [
        array(
            value_at(floor(_quantile_position(quantile))),
            value_at(ceil(_quantile_position(quantile))),
        ).alias(name)
        for name, quantile in _SUMMARY_QUANTILES.items()
    ]


def _describe_in_arrays(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics by collecting each column into a sorted array. Only safe for symbols with few rows."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *_moments(name),
            sort_array(collect_list(name)).alias("sorted"),
        )
        for name in columns
    ]
    stats = bars.groupBy("symbol").agg(array(*summaries).alias("columns"))
    bounds = _quantile_bounds(lambda index: get("sorted", index.cast("int")))
    return stats.select("symbol", inline("columns")).select("*", *bounds).drop("sorted")


def _describe_distributed(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics for symbols of any size, ranking values with a range-partitioned sort to find quantiles."""
    keys = ["symbol", "column_name"]
    values = bars.unpivot("symbol", list(columns), "column_name", "value")
    moments = checkpointed(values.groupBy(*keys).agg(*_moments("value")))
    value_counts = (
        values.dropna().groupBy(*keys, "value").agg(count("*").alias("copies"))
    )
    ranked = with_distributed_running_sum(
        value_counts, keys, ["value"], "copies", "through"
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("through") > index, col("value")))

    return moments.join(
        ranked.join(moments, keys).groupBy(*keys).agg(*_quantile_bounds(value_at)),
        keys,
        "left",
    )


def compute_bar_coverage(
    versions: DataFrame, columns: Sequence[str], hours: MarketHours = NEW_YORK
) -> DataFrame:
    """Count nulls in the latest bars per symbol and column, along with each symbol's row counts and date range."""
    trade_date = local_date("bar_ts", hours.zone)
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("null_count"),
        )
        for name in columns
    ]
    totals = {
        "raw_rows": F.sum("versions"),
        "bars": count("*"),
        "sessions": count_distinct(trade_date),
        "first_date": F.min(trade_date),
        "last_date": F.max(trade_date),
    }
    # Only nullness matters here, and fixed-width flags let version deduplication use a hash aggregate.
    not_null_flags = [when(col(name).isNotNull(), True).alias(name) for name in columns]
    return (
        get_latest_bars(
            versions.select("symbol", "bar_ts", "bar_id", *not_null_flags),
            versions=count("*"),
        )
        .groupBy("symbol")
        .agg(
            array(*null_counts).alias("columns"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .select("symbol", inline("columns"), *totals)
    )


def _first_n_per_symbol(rows: DataFrame, order: Column, n: int) -> DataFrame:
    """Return the first ``n`` rows per symbol. Spark applies the limit in each task before the window's shuffle."""
    ranked = rows.withColumn(
        "row_number", row_number().over(Window.partitionBy("symbol").orderBy(order))
    )
    return ranked.filter(col("row_number") <= n)


def last_n_per_symbol(rows: DataFrame, order: str, n: int) -> DataFrame:
    """Return the last ``n`` rows per symbol."""
    return _first_n_per_symbol(rows, desc(order), n).drop("row_number")


def get_head_and_tail(versions: DataFrame, head: int, tail: int) -> DataFrame:
    """Return each symbol's first and last deduplicated bars with ``side`` and ``row_number``. The sides may overlap.

    Heads, tails and counts all read the same full rows, so they share one scan and one shuffle of ``versions``.
    """
    bars = nullify_nan_prices(
        get_top_row_per_key(
            versions.filter(col("symbol").isNotNull()), BAR_KEY, "bar_id"
        )
    )
    counts = bars.groupBy("symbol").agg(count("bar_id").alias("count"))
    ranked_desc = _first_n_per_symbol(bars, desc("bar_ts"), tail).join(counts, "symbol")
    tails = ranked_desc.withColumn(
        "row_number", (col("count") + 1 - col("row_number")).cast("int")
    ).drop("count")
    heads = _first_n_per_symbol(bars, asc("bar_ts"), head)
    return heads.withColumn("side", lit("head")).unionByName(
        tails.withColumn("side", lit("tail"))
    )


def describe_trades(trades: DataFrame) -> DataFrame:
    """Summarize raw prices and sizes per symbol, with approximate quartiles. Only partial aggregates are shuffled."""

    def summarize(measure: str, value: Column) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count(value).alias("n"),
            avg(value).alias("mean"),
            F.min(value).alias("minimum"),
            *approximate_quartiles(value),
            F.max(value).alias("maximum"),
        )

    measures = array(
        summarize("price", nan_to_null(col("p"))),
        summarize("size", col("s").cast("double")),
    )
    stats = trades.groupBy("symbol").agg(measures.alias("measures"))
    return stats.select("symbol", inline("measures")).filter(col("n") > 0)


def compute_trade_coverage(trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades, timestamps and symbols, per UTC arrival date and overall (``all``).

    The table is scanned once because the total is computed by merging the daily sketches.
    """
    # xxhash64 skips nulls, so pair each value with a null flag to avoid collisions.
    trade_key = [
        part
        for name in ("symbol", "x", "i", "t")
        for part in (col(name), col(name).isNull())
    ]
    hashes = {
        "distinct_trades": xxhash64(*trade_key),
        "distinct_times": when(col("t").isNotNull(), xxhash64("t")),
        "distinct_symbols": xxhash64("symbol"),
    }
    daily_sketches = trades.groupBy(local_date("received_at", "UTC").alias("day")).agg(
        count("*").alias("delivered"),
        *(
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    daily = daily_sketches.select(
        col("day").cast("string").alias("period"), "delivered", *hashes
    )
    total = daily_sketches.agg(
        lit("all").alias("period"),
        zeroifnull(F.sum("delivered")).alias("delivered"),
        *(hll_union_agg(name).alias(name) for name in hashes),
    )
    return daily.unionByName(total).withColumns(
        {name: hll_sketch_estimate(name) for name in hashes}
    )
