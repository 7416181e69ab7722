"""MinHash signatures of word shingles, and near-duplicate clustering by locality-sensitive hashing (LSH)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from marketframe.llm.batches import (
    from_byte_buffer,
    apply_text_udf,
    to_byte_buffer,
    shingle_hashes,
)
from marketframe.llm.bucket_join import assign_tiles, find_edges_within_tiles
from marketframe.llm.components import find_component_roots, with_roots, with_min_doc_id
from marketframe.llm.tables import select_id_and_text, sanitize_text
from marketframe.operators.partitioning import salted_left_join
from marketframe.storage.scratch import stage_to_parquet

_SIGNATURE_DTYPE = np.dtype(">u4")

# Every permutation scans all hashes of a slice, so slices should fit in the CPU cache.
_SLICE_BYTES = 256 << 10

# Prune pairs whose signature match count is over this many standard deviations below that expected at the threshold.
_MAX_STD_DEVIATIONS = 6

_SIGNATURES_PER_PART = 1024
_SHINGLE_SETS_PER_PART = 256


@dataclass(frozen=True)
class MinHash:
    """A MinHash permutation family. The default LSH bands miss about 1 in 20,000 pairs with similarity 0.8."""

    permutations: int = 128
    shingle_words: int = 5
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self):
        if not 1 <= self.band_rows <= self.permutations:
            raise ValueError("band_rows must be from 1 to the number of permutations")

    def signature(self, text: Column | str) -> Column:
        """Compute the minimum shingle hash per permutation, four bytes each. Texts without words have all bits set.

        The permutations apply the strongly universal ``(a * x + b) mod 2**64 div 2**32`` to a 32-bit shingle hash.
        """
        random_values = [
            xxhash.xxh64_intdigest(b"%d" % index, self.seed)
            for index in range(2 * self.permutations)
        ]
        coefficients = np.array(random_values, np.uint64).reshape(-1, 2)

        def compute_signatures(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_hashes(texts, self.shingle_words)
            keys = hashes >> 32
            permuted = np.empty_like(hashes)
            non_empty = np.flatnonzero(np.diff(offsets))
            starts = offsets[non_empty]
            min_hashes = np.empty((self.permutations, len(non_empty)), np.uint64)
            for (multiplier, increment), min_hash_row in zip(coefficients, min_hashes):
                np.add(
                    np.multiply(keys, multiplier, out=permuted), increment, out=permuted
                )
                np.minimum.reduceat(permuted, starts, out=min_hash_row)
            signatures = np.full(
                (len(texts), self.permutations), 0xFFFFFFFF, _SIGNATURE_DTYPE
            )
            signatures[non_empty] = min_hashes.T >> 32
            return from_byte_buffer(
                signatures, np.arange(len(texts) + 1) * signatures.strides[0]
            ).cast(pa.binary())

        return apply_text_udf(compute_signatures, text, "binary", _SLICE_BYTES)

    def likeness(self, one: str, other: str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two signature columns."""
        size = _SIGNATURE_DTYPE.itemsize
        starts = sequence(lit(1), lit(size * self.permutations), lit(size))
        matches = F.filter(
            starts,
            lambda start: substring(one, start, size) == substring(other, start, size),
        )
        return F.size(matches) / self.permutations

    def bands(self, signature: str) -> Column:
        """Return an LSH bucket key for each band of ``band_rows`` values in a signature column."""
        size = _SIGNATURE_DTYPE.itemsize * self.band_rows
        band_ids = range(self.permutations // self.band_rows)
        return array(
            *(
                xxhash64(lit(band), substring(signature, 1 + band * size, size))
                for band in band_ids
            )
        )

    def shingle_set(self, text: Column | str) -> Column:
        """Return each text's distinct 64-bit shingle hashes, packed as binary."""

        def compute_shingle_sets(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_hashes(texts, self.shingle_words)
            return pa.array(
                [
                    np.unique(segment).tobytes()
                    for segment in np.split(hashes, offsets[1:-1])
                ],
                pa.binary(),
            )

        return apply_text_udf(compute_shingle_sets, text, "binary")


def _make_signature_verifier(family: MinHash, threshold: float):
    """Build a verifier that accepts pairs whose signatures suggest their similarity could reach ``threshold``."""
    n_hashes = family.permutations
    min_matches = n_hashes * threshold - _MAX_STD_DEVIATIONS * np.sqrt(
        n_hashes * threshold * (1 - threshold)
    )

    def verifier(batch: pa.RecordBatch):
        # Comparing the last byte is enough: equal values always match, and others collide with probability 1/256.
        last_bytes = (
            to_byte_buffer(batch["signature"])[0]
            .reshape(-1, n_hashes, _SIGNATURE_DTYPE.itemsize)[:, :, -1]
            .copy()
        )
        return (
            lambda left, right: np.count_nonzero(
                last_bytes[left] == last_bytes[right], axis=1
            )
            >= min_matches
        )

    return verifier


def _make_jaccard_verifier(family: MinHash, threshold: float):
    """Build a verifier that checks the exact Jaccard similarity of pairs that pass the signature filter."""

    def verifier(batch: pa.RecordBatch):
        signature_filter = _make_signature_verifier(family, threshold)(batch)
        data, offsets = to_byte_buffer(batch["shingles"])
        shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = signature_filter(left, right)
            for pair in np.flatnonzero(is_match):
                left_set = shingle_sets[left[pair]]
                right_set = shingle_sets[right[pair]]
                intersection_size = len(
                    np.intersect1d(left_set, right_set, assume_unique=True)
                )
                union_size = len(left_set) + len(right_set) - intersection_size
                is_match[pair] = (
                    not union_size or intersection_size / union_size >= threshold
                )
            return is_match

        return are_similar

    return verifier


def _find_candidate_groups(
    texts: DataFrame, family: MinHash, threshold: float
) -> DataFrame:
    """Return each candidate ``node`` and its connected component (``bucket``) over signature-verified LSH pairs."""
    bands = texts.select("node", explode(family.bands("signature")).alias("bucket"))
    collisions = bands.groupBy("bucket").count().filter(col("count") > 1)
    matched = (
        salted_left_join(bands, collisions, ["bucket"], "node")
        .filter(col("count").isNotNull())
        .drop("count")
    )
    matched = stage_to_parquet(
        matched.join(texts.select("node", "signature"), "node"), "shared-bands"
    )
    edges = find_edges_within_tiles(
        assign_tiles(matched, _SIGNATURES_PER_PART),
        _make_signature_verifier(family, threshold),
    )
    endpoints = explode(array("node", "root"))
    return (
        find_component_roots(edges)
        .select(endpoints.alias("node"), col("root").alias("bucket"))
        .distinct()
    )


def minhash_classes(
    docs: DataFrame, threshold: float = 0.8, family: MinHash = MinHash()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id`` and ``class_id``, the smallest id in the document's cluster.

    Clusters are the connected components of pairs with Jaccard similarity of at least ``threshold``. Identical texts
    are deduplicated first, and the rest are joined on LSH bands to form candidate groups. Only then are shingle sets
    shuffled, once, for exact comparison. Large buckets and groups are tiled, never capped.

    Null, empty and blank texts form one cluster; long texts are not truncated. Duplicate rows are preserved, and a
    cluster of only null ids has a null ``class_id``. Empty input produces empty output, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    hashed_docs = select_id_and_text(docs).withColumn(
        "digest", unhex(sha2(sanitize_text("text"), 256))
    )
    signature = family.signature("text").alias("signature")
    node_id = monotonically_increasing_id().alias("node")
    minhashes = stage_to_parquet(
        hashed_docs.select("doc_id", "digest", signature, node_id), "minhashes"
    )
    agg_exprs = (
        F.min("node").alias("node"),
        F.min("doc_id").alias("doc_id"),
        first("signature").alias("signature"),
    )
    texts = stage_to_parquet(
        minhashes.groupBy("digest").agg(*agg_exprs), "distinct-texts"
    )

    # Fetch each text from its first document. Joining on the digest alone would send all its duplicates to one task.
    join_key = concat_ws(":", F.hex("digest"), "doc_id").alias("address")
    grouped = _find_candidate_groups(texts, family, threshold).join(texts, "node")
    candidates = stage_to_parquet(
        grouped.select(join_key, "bucket", "node", "signature"), "candidates"
    )
    shingle_sets = (
        hashed_docs.select(join_key, "text")
        .join(candidates, "address")
        .dropDuplicates(["address"])
    )
    shingle_sets = shingle_sets.select(
        "bucket", "node", "signature", family.shingle_set("text").alias("shingles")
    )
    tiles = assign_tiles(
        stage_to_parquet(shingle_sets, "shingle-sets", large_rows=True),
        _SHINGLE_SETS_PER_PART,
    )
    edges = find_edges_within_tiles(tiles, _make_jaccard_verifier(family, threshold))

    members = salted_left_join(
        minhashes.select("doc_id", "digest"),
        texts.select("digest", "node"),
        ["digest"],
        "doc_id",
    )
    clustered = with_roots(members.drop("digest"), edges)
    return with_min_doc_id(clustered, "class_id").select("doc_id", "class_id")
