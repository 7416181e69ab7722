"""Near-duplicate detection with 64-bit SimHash, using single-bit wildcard variants of long segments as bucket keys.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. Masking that bit makes the segments equal, so every matching pair shares one of its 64 variants.
These keys are much longer than those of ``d + 1`` exact-match segments, leaving far fewer false positives to verify.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from marketframe.llm.batches import (
    offsets_to_segment_ids,
    apply_text_udf,
    shingle_hashes,
)
from marketframe.llm.bucket_join import (
    assign_single_tile,
    assign_tiles,
    find_edges_within_tiles,
)
from marketframe.llm.components import with_roots, with_min_doc_id
from marketframe.llm.tables import select_id_and_text
from marketframe.operators.partitioning import repartition_by_keys
from marketframe.storage.scratch import checkpointed, stage_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# A segment value shared by more distinct fingerprints than this is skewed, and its variant buckets are split further.
MAX_BUCKET_SIZE = 512

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in more than half of the shingle hashes. Text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, shingle_words)
        bin_offsets = offsets_to_segment_ids(offsets) * 256
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return apply_text_udf(compute_fingerprints, text, "bigint")


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << 63) if bit == 63 else 1 << int(bit) for bit in bits)


def _build_variant_tiles(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign each distinct fingerprint (``node``) to one ``bucket`` per variant, in tiles of bounded size."""
    segment_bits = np.array_split(np.arange(64), max_distance // 2 + 1)
    node, segment = col("node"), col("segment")
    segment_values = array(*(node.bitwiseAND(_bitmask(bits)) for bits in segment_bits))
    segments = fingerprints.select(
        "node", posexplode(segment_values).alias("segment", "value")
    )

    def explode_variants(df: DataFrame) -> DataFrame:
        wildcards = df.withColumn(
            "wildcard", explode(lit([bits.tolist() for bits in segment_bits])[segment])
        )
        return wildcards.withColumn(
            "bucket", xxhash64("wildcard", expr("value | shiftleft(1L, wildcard)"))
        )

    skewed_values = (
        segments.groupBy("segment", "value")
        .count()
        .filter(col("count") > max_bucket_size)
    )
    skewed_buckets = stage_to_parquet(
        explode_variants(skewed_values).select("bucket").distinct(), "crowded-variants"
    )
    index = explode_variants(segments)
    if skewed_buckets.isEmpty():
        return assign_single_tile(index.select("bucket", "node"))

    # Near-duplicate fingerprints also match exactly on one of max_distance + 1 blocks of the bits outside the segment.
    block_masks = [
        [
            _bitmask(block)
            for block in np.array_split(
                np.setdiff1d(np.arange(64), bits), max_distance + 1
            )
        ]
        for bits in segment_bits
    ]
    blocks = index.join(skewed_buckets, "bucket", "left_semi").withColumn(
        "block", explode(lit(block_masks)[segment])
    )
    sub_buckets = blocks.select(
        xxhash64("bucket", "block", node.bitwiseAND(col("block"))).alias("bucket"),
        "node",
    )
    non_skewed = index.join(skewed_buckets, "bucket", "left_anti").select(
        "bucket", "node"
    )
    return assign_single_tile(non_skewed).unionByName(
        assign_tiles(sub_buckets, 2 * max_bucket_size)
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``node`` edges that form the same connected components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def make_verifier(batch: pa.RecordBatch):
        hashes = batch["node"].to_numpy().view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(hashes[left] ^ hashes[right])
            <= max_distance
        )

    distinct_nodes = checkpointed(
        repartition_by_keys(fingerprints.select("node").distinct(), "node")
    )
    return find_edges_within_tiles(
        _build_variant_tiles(distinct_nodes, max_distance, max_bucket_size),
        make_verifier,
    )


def _cluster_by_simhash(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_columns: Column
) -> DataFrame:
    hashed = select_id_and_text(docs).select(
        "doc_id", simhash("text", shingle_words).alias("node"), *extra_columns
    )
    hashed = stage_to_parquet(hashed, "simhashes")
    return with_roots(hashed, find_fingerprint_edges(hashed, max_distance))


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id still connect their neighbours, but ``component_id`` is null only
    if every id in the component is null. Empty input returns no rows, and columns other than ``doc_id`` and ``text``
    are ignored.
    """
    components = with_min_doc_id(
        _cluster_by_simhash(docs, shingle_words, max_distance), "component_id"
    )
    return components.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` component, preserving all columns regardless of name.

    Keeps the row with the smallest id, nulls last. Ties, such as duplicate rows, are broken by a hash of the row.
    """
    doc_id = col("doc_id")
    rank = struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("text_hash")
    ).alias("rank")
    min_ranks = (
        _cluster_by_simhash(docs, shingle_words, max_distance, rank)
        .groupBy("root")
        .agg(F.min("rank").alias("rank"))
    )
    # Cast both join keys to string so their types match exactly and the join and window share one document shuffle.
    keys_to_keep = min_ranks.select(col("rank").cast("string"))
    keyed_docs = docs.select(
        rank.cast("string").alias("rank"), struct("*").alias("row")
    )
    candidates = keyed_docs.join(keys_to_keep, "rank", "left_semi")
    tie_breaker = xxhash64(col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("rank").orderBy(tie_breaker))
    return (
        candidates.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .select("row.*")
    )
