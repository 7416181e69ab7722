"""A self-join on bucket that verifies candidate pairs but returns only enough edges to connect the matches.

A plain join would emit a row per matching pair, which is quadratic in a group of near-duplicates. Here rows are shuffled
and sorted by bucket as in a sort-merge join, and each task runs vectorized pair checks and keeps a spanning forest.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from marketframe.llm.components import EDGE_SCHEMA, build_star_edges, union_sets
from marketframe.operators.partitioning import repartition_by_keys
from marketframe.storage.scratch import stage_to_parquet

# Takes a batch and returns a predicate that reports which pairs of row indices match.
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def assign_single_tile(df: DataFrame) -> DataFrame:
    """Add a constant ``tile`` column to rows whose buckets are known to be small."""
    return df.withColumn("tile", lit(0).cast("bigint"))


def assign_tiles(df: DataFrame, rows_per_split: int) -> DataFrame:
    """Add ``tile`` so that any two rows in a bucket share a tile of at most about ``2 * rows_per_split`` rows.

    Larger buckets are split by a hash of ``node``, and each pair of splits forms a tile that any task can process.
    """
    split_counts = df.groupBy("bucket").agg(
        ceil(count("*") / rows_per_split).alias("parts")
    )
    large_buckets = stage_to_parquet(
        split_counts.filter(col("parts") > 2).hint("rebalance"), "large-buckets"
    )
    if large_buckets.isEmpty():
        return assign_single_tile(df)
    n_splits = col("parts")
    split_id = pmod(xxhash64("node"), n_splits)
    other_splits = array_remove(sequence(lit(0), n_splits - 1), split_id)
    tiles = transform(
        other_splits,
        lambda other: least(split_id, other) * n_splits + greatest(split_id, other),
    )
    tile = explode(when(n_splits.isNotNull(), tiles).otherwise(array(lit(0))))
    return df.join(large_buckets, "bucket", "left").select(
        *df.columns, tile.alias("tile")
    )


def _tile_numbers(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.concatenate(
        [[0], np.cumsum((bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]))]
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_ids = _tile_numbers(combined)
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _build_spanning_forest(batch: pa.RecordBatch, verifier: Verifier) -> pa.RecordBatch:
    """Compare rows within each tile at increasing offsets, skipping pairs that are already connected."""
    tile_ids = _tile_numbers(batch)
    non_singletons = np.flatnonzero(np.bincount(tile_ids)[tile_ids] > 1)
    batch = batch.take(non_singletons)
    tile_ids = np.append(tile_ids[non_singletons], -1)
    nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    is_match = verifier(batch)
    candidates, offset = np.arange(len(batch)), 1
    while len(
        candidates := candidates[tile_ids[candidates] == tile_ids[candidates + offset]]
    ):
        left = candidates[
            roots[node_indices[candidates]] != roots[node_indices[candidates + offset]]
        ]
        left = left[is_match(left, left + offset)]
        union_sets(roots, node_indices[left], node_indices[left + offset])
        offset += 1
    return build_star_edges(nodes, roots)


def find_edges_within_tiles(df: DataFrame, verifier: Verifier) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges with the same connectivity as the verified pairs sharing a ``bucket`` and ``tile``."""

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, verifier)
            for batch in _align_batches_to_tiles(batches)
        )

    return (
        repartition_by_keys(df, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "node")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )
