"""Connected components of a graph stored as an edge table."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from marketframe.operators.partitioning import salted_left_join
from marketframe.storage.scratch import stage_to_parquet

# An edge always points from the larger node ID to the smaller.
EDGE_SCHEMA = "node bigint, parent bigint"

_BATCHES_PER_CONTRACTION = 100


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to the smallest element of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set, with one edge from each non-root node to its root. ``nodes`` must be ascending."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs, processing a bounded number of batches at a time."""
    batches = iter(batches)
    while group := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("node", "parent")
                for batch in group
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield build_star_edges(nodes, roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("is_parent")) + F.max("is_parent")).alias("roles")
    )
    return (role_counts.agg(F.max("roles")).first()[0] or 1) == 1


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Repoint each node from its minimum parent to its grandparent, and hook its other parents' parents to the minimum."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = salted_left_join(
        edges, min_parents.toDF("parent", "grandparent"), ["parent"], "node"
    ).join(min_parents, "node")
    src = when(col("parent") == col("lowest"), col("node")).otherwise(col("lowest"))
    dst = coalesce("grandparent", "parent")
    return joined.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the edges with its ``root``, the smallest node in its component.

    Paths shorten by a constant factor per iteration and the edge count never grows. Each iteration is staged to shared
    storage, so losing an executor reruns only its own tasks, and no task needs a whole component.
    """
    while True:
        edges = stage_to_parquet(
            edges.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA), "links"
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _hook_and_jump(edges)


def with_roots(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` to rows with a ``doc_id`` and a ``node``. The join is salted to tolerate any skew on ``node``."""
    joined = salted_left_join(members, find_component_roots(edges), ["node"], "doc_id")
    return joined.withColumn("root", coalesce("root", "node"))


def with_min_doc_id(df: DataFrame, name: str) -> DataFrame:
    """Add a column with the minimum ``doc_id`` per ``root``. It is null only if all of that root's IDs are null."""
    df = stage_to_parquet(df, "components")
    return salted_left_join(
        df, df.groupBy("root").agg(F.min("doc_id").alias(name)), ["root"], "doc_id"
    )
