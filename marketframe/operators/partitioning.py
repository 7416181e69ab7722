"""Partitioning helpers for work whose cost Spark cannot estimate: parsing, row explosion and skewed keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, xxhash64

from marketframe.session import is_local_mode
from marketframe.storage.scratch import stage_to_parquet

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Keys with more rows than this are considered hot and split across tasks.
HOT_KEY_ROWS = 50_000

# Typical size of a Parquet row group, which a scan cannot split.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the session's shuffle partitions, but at least one per core.

    Spark's default of 200 is meant for clusters, so local mode uses the setting only if it was set explicitly.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), cores)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more than ``HOT_KEY_ROWS`` rows. Reads only the key columns."""
    return (
        rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    ) > HOT_KEY_ROWS


def route_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Route only the rows with hot keys through an equivalent plan that costs more but runs across more tasks."""
    if not has_hot_key(rows, keys):
        return transform_regular(rows)
    key = struct(*keys)
    hot_keys = stage_to_parquet(
        rows.groupBy(key.alias("_hot"))
        .count()
        .filter(col("count") > HOT_KEY_ROWS)
        .select("_hot"),
        "hot",
    )
    regular_rows, hot_rows = (
        rows.join(hot_keys, key == col("_hot"), how)
        for how in ("left_anti", "left_semi")
    )
    return transform_regular(regular_rows).unionByName(transform_hot(hot_rows))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions.

    Use before a large row explosion or an expensive computation, where adaptive query execution would
    coalesce the data into too few partitions based on its current size.
    """
    return rows.repartition(get_target_parallelism(rows.sparkSession), *keys)


class InputSize(NamedTuple):
    files: int
    bytes: int


def get_input_size(rows: DataFrame) -> InputSize:
    """Return the source tables' file count and size in bytes from Spark's listing, without fetching file names."""
    num_files = len(rows._jdf.inputFiles())
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return InputSize(num_files, sum(sizes) if num_files else 0)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of expensive parsing, but only if the input is too small to give each core a row group."""
    if rows.isStreaming:
        return rows
    size = get_input_size(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_by_keys(rows, *keys)
        if 0 < size.files < cores and size.bytes < cores * _ROW_GROUP_BYTES
        else rows
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown for downstream filters on them.

    The optimizer pushes a filter below a projection by inlining the projected expression, which would
    parse each document once per predicate. It cannot push such a filter below a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], unique_col: str
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, onto ``rows``, using salting to handle skewed join keys.

    The salt is a hash of ``unique_col``. Each lookup row is replicated only for the salts that its key
    uses, so rare keys add no overhead.
    """
    salted = rows.withColumn(
        "_salt",
        pmod(xxhash64(unique_col), lit(get_target_parallelism(rows.sparkSession))),
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")
