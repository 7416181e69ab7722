"""Block-wise joins between texts and corpus-wide statistics.

A text has thousands of words and contexts, so exploding them into rows would take many times the corpus size. Instead,
each block pre-aggregates its counts and hash-partitions them across shards. A shard sums them and responds to each block
with the totals it requested. The rows from one sender to one address are shuffled as a single compressed message.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id
from pyspark.sql.types import StructField, StructType

from marketframe.llm.batches import approx_argsort, run_start_mask, slice_by_bytes
from marketframe.storage.scratch import stage_to_parquet

MESSAGE_ARROW_SCHEMA = pa.schema(
    {"sender": pa.int32(), "address": pa.int32(), "content": pa.binary()}
)
_MESSAGE_SCHEMA = "sender int, address int, content binary"

# Sentinel address for responses that are broadcast.
BROADCAST_ADDRESS = -1

# Approximate bytes of text per block, and corpus bytes per shard.
_BLOCK_BYTES, _SHARD_BYTES = 32 << 20, 16 << 20
_PARCEL_BYTES = 8 << 20

# A table and the destination address of each row.
RoutedRows = tuple[pa.Table, np.ndarray]


class BlockedDataset(NamedTuple):
    """Rows of ``schema``, serialized into messages (``parcels``) addressed to zero-based block IDs."""

    parcels: DataFrame
    schema: StructType
    n_blocks: int
    n_shards: int


class Lookup(NamedTuple):
    """A struct column with DDL schema ``returns``. ``reader`` builds a text-to-struct function from a block's ``answers``."""

    answers: DataFrame
    reader: Callable[[pa.Table], Callable[[pa.Array], pa.Array]]
    returns: str


def _serialize_rows(rows: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(
    payloads: Iterable[pa.BinaryScalar],
) -> Iterator[pa.RecordBatch]:
    for payload in payloads:
        yield from pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def deserialize_messages(messages: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize message payloads into a single table."""
    return pa.Table.from_batches(_deserialize_batches(messages["content"]), schema)


def _build_messages(
    sender: int, rows: pa.Table, addresses: np.ndarray
) -> pa.RecordBatch:
    order = approx_argsort(addresses.astype(np.int64) << 32)
    starts = np.flatnonzero(run_start_mask(addresses[order]))
    payloads = [
        _serialize_rows(rows.take(indices)) for indices in np.split(order, starts)[1:]
    ]
    # Workers are reused, and NumPy cannot use memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(
        [[sender] * len(starts), addresses[order[starts]].tolist(), payloads],
        schema=MESSAGE_ARROW_SCHEMA,
    )


def partition_into_blocks(df: DataFrame) -> BlockedDataset:
    """Stage rows in blocks so that block assignment is stable across passes. ``text`` must not be null."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], _PARCEL_BYTES)
        ):
            yield pa.record_batch(
                {
                    "run": [offset // _BLOCK_BYTES],
                    "size": [chunk.nbytes],
                    "content": [_serialize_rows(chunk)],
                }
            )
            offset += chunk.nbytes

    spark = df.sparkSession
    block_keys = ["task", "run"]
    serialized = df.mapInArrow(
        serialize_partition, "run bigint, size bigint, content binary"
    ).withColumn("task", spark_partition_id())
    staged = stage_to_parquet(serialized, "blocks", large_rows=True)

    sizes = staged.groupBy(*block_keys).agg(F.sum("size").alias("size")).toArrow()
    block_ids = spark.createDataFrame(
        sizes.select(block_keys).append_column(
            "address", [np.arange(len(sizes), dtype="i4")]
        )
    )
    messages = staged.join(broadcast(block_ids), block_keys).select(
        col("address").alias("sender"), "address", "content"
    )
    n_shards = max(
        int(sizes["size"].to_numpy().sum()) // _SHARD_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return BlockedDataset(messages, df.schema, len(sizes), n_shards)


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so that adjacent hashes stay together."""
    return ((hashes.view(np.uint64) >> 32) * n_shards >> 32).astype(np.int32)


def _apply_by_address(
    messages: DataFrame, n_partitions: int, func: Callable, schema: StructType | str
) -> DataFrame:
    # Addresses are few and consecutive. Hash partitioning would give some tasks several and others none.
    return (
        messages.repartitionById(max(n_partitions, 1), "address")
        .groupBy("address")
        .applyInArrow(func, schema)
    )


def query_shards(
    blocks: BlockedDataset,
    request_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[RoutedRows]],
    response_fn: Callable[[pa.Table, np.ndarray], Iterable[RoutedRows]],
    stage_name: str,
) -> DataFrame:
    """Return response messages. ``request_fn`` takes a block's rows; ``response_fn`` takes a shard's requests and senders."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (
            message
            for batch in batches
            for message in zip(batch["address"].to_pylist(), batch["content"])
        )
        for block_id, group in groupby(messages, itemgetter(0)):
            for request in request_fn(
                _deserialize_batches(payload for _, payload in group)
            ):
                yield _build_messages(block_id, *request)

    def build_responses(messages: pa.Table) -> pa.Table:
        tables = [
            pa.Table.from_batches(_deserialize_batches([payload]))
            for payload in messages["content"]
        ]
        shard_id = messages["address"][0].as_py()
        senders = np.repeat(messages["sender"].to_numpy(), list(map(len, tables)))
        responses = response_fn(pa.concat_tables(tables), senders)
        return pa.Table.from_batches(
            [_build_messages(shard_id, *response) for response in responses],
            MESSAGE_ARROW_SCHEMA,
        )

    requests = blocks.parcels.mapInArrow(build_requests, _MESSAGE_SCHEMA)
    return stage_to_parquet(
        _apply_by_address(requests, blocks.n_shards, build_responses, _MESSAGE_SCHEMA),
        stage_name,
        large_rows=True,
    )


def route_responses(
    totals: pa.Table, frequent: np.ndarray, requested: np.ndarray, senders: np.ndarray
) -> RoutedRows:
    """Broadcast the ``frequent`` rows of ``totals``, and route other ``requested`` rows once to each requesting block."""
    is_rare = np.ones(len(totals), bool)
    is_rare[frequent] = False
    rare = np.flatnonzero(is_rare[requested])
    pairs = np.sort(senders[rare].astype(np.int64) << 32 | requested[rare])
    pairs = pairs[run_start_mask(pairs)]
    addresses = np.append(np.full(len(frequent), BROADCAST_ADDRESS), pairs >> 32)
    return totals.take(np.append(frequent, pairs & 0xFFFFFFFF)), addresses


def with_lookups(blocks: BlockedDataset, **lookups: Lookup) -> DataFrame:
    """Return the blocks' rows with ``text`` replaced by one column per lookup."""
    readers = {name: lookup.reader for name, lookup in lookups.items()}

    def apply_lookups(messages: pa.Table) -> pa.Table:
        def filter_messages(column: str) -> pa.Table:
            return messages.select(MESSAGE_ARROW_SCHEMA.names).filter(
                messages["column"].to_numpy() == column
            )

        lookup_fns = {
            name: reader(filter_messages(name)) for name, reader in readers.items()
        }
        results = []
        for batch in _deserialize_batches(filter_messages("text")["content"]):
            for name, lookup_fn in lookup_fns.items():
                pa.default_memory_pool().release_unused()
                batch = batch.append_column(name, lookup_fn(batch["text"]))
            results.append(batch.drop_columns("text"))
        return pa.Table.from_batches(results)

    messages = blocks.parcels.withColumn("column", lit("text"))
    fields = [field for field in blocks.schema if field.name != "text"]
    for name, lookup in lookups.items():
        messages = messages.unionByName(lookup.answers.withColumn("column", lit(name)))
        fields.append(StructField(name, StructType.fromDDL(lookup.returns)))
    return _apply_by_address(
        messages, blocks.n_blocks, apply_lookups, StructType(fields)
    )
