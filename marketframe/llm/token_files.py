"""Parquet storage for a tokenized corpus, with support for partial reads.

``tokens/`` has one file per shard and one row per document, sorted by ascending ``doc_id`` across all files. Token ids
have their own list column, so queries on lengths and offsets never read them. Small row groups and pages, together
with the Parquet page index, let a filter on ``doc_id`` or token offsets skip all but a few pages. ``shards/`` stores
the global start offset of each shard; it is written last, so its presence marks the corpus as complete.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, least, lit, struct

from marketframe.llm.batches import slice_by_bytes
from marketframe.llm.tables import sanitize_text
from marketframe.llm.tokenizing import ENCODE_BYTES, broadcast_encoder
from marketframe.operators.partitioning import get_target_parallelism

TOKEN_SCHEMA = "doc_id bigint, shard int, shard_start bigint, shard_end bigint, token_ids array<int>"
SHARD_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, tokens_before bigint"

# Caps the size of the shard table, whose running total is computed in one task and broadcast to every reader.
MAX_SHARDS = 200_000


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings for token files.

    ``encoding`` applies to token ids and is ``dictionary`` or ``delta``; offsets are always delta-encoded.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 128 << 10
    page_documents: int = 64
    compression: str = "zstd"

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding}")

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int = 2,
    vocabulary_path: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize each document, append ``end_id`` and write the token ids to a folder with no existing corpus.

    Each document becomes one row regardless of length; null or empty text yields only ``end_id``. Rows are sorted by
    ``doc_id`` (nulls first) and then by text, and duplicates are preserved. Empty input produces a readable empty
    corpus. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, vocabulary_path)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for chunk in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], ENCODE_BYTES)
        ):
            token_ids, offsets = encoder.value.encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard_id, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "shard_end": tokens_written + offsets[1:],
                    "token_ids": pa.ListArray.from_arrays(
                        offsets, token_ids.view(np.int32)
                    ),
                }
            )
            tokens_written += len(token_ids)

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    partitioned = texts.repartitionByRange(
        min(shards or get_target_parallelism(spark), MAX_SHARDS), "doc_id"
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "text", sanitize_text("text")
    )
    ordered.mapInArrow(encode_shard, TOKEN_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{folder}/tokens")

    shard_stats = (
        _read_token_files(spark, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.max("shard_end").alias("n_tokens"),
        )
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("tokens_before", shard_offset).write.parquet(
        f"{folder}/shards"
    )


def _read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).parquet(f"{folder}/tokens")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard table, with one ``SHARD_SCHEMA`` row per non-empty token file."""
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(
        broadcast(shards.select("shard", "tokens_before")), "shard"
    ).select(
        "doc_id",
        (col("tokens_before") + col("shard_start")).alias("start"),
        (col("shard_end") - col("shard_start")).alias("n_tokens"),
        "token_ids",
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``."""
    return _with_global_offsets(
        _read_token_files(spark, folder), read_shards(spark, folder)
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read global token offsets ``[start, stop)`` in the ``read_tokens`` schema, trimming the boundary documents."""
    shard_offset = col("tokens_before")
    shards = read_shards(spark, folder).filter(
        (shard_offset < stop) & (shard_offset + col("n_tokens") > start)
    )
    first, last = shards.agg(
        F.min(struct("shard", shard_offset)), F.max(struct("shard", shard_offset))
    ).first()
    shard, predicate = col("shard"), lit(False)
    if first and start < stop:
        # Simple comparisons with literals are pushed down to the row group statistics and the page index.
        predicate = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (col("shard_end") > start - first.tokens_before))
            & ((shard < last.shard) | (col("shard_start") < stop - last.tokens_before))
        )
    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    token_ids = F.slice(
        "token_ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    overlapping = _with_global_offsets(
        _read_token_files(spark, folder).filter(predicate), shards
    )
    return overlapping.select(
        "doc_id",
        slice_start.alias("start"),
        length.alias("n_tokens"),
        token_ids.alias("token_ids"),
    )
