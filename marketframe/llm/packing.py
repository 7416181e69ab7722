"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) keeps windows (bins) open at
many different fill levels, so that most incoming documents find an exact fit.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from marketframe.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    offsets_to_segment_ids,
    to_byte_buffer,
    slice_by_bytes,
)
from marketframe.llm.tables import sanitize_text
from marketframe.llm.tokenizing import ENCODE_BYTES, TOKEN_ID, broadcast_encoder
from marketframe.storage.scratch import stage_to_parquet

PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    token_ids binary"""

# Filling a smaller gap would produce a piece too short to be useful for training.
MIN_GAP = 16

# Each window left open at the end of a shard needs padding or a split, so a shard should hold thousands of documents.
SHARD_DOCUMENTS = 8192
_MAX_SHARDS = 1 << 16
_SEQUENCES_PER_SHARD = 1 << 40

_NO_WINDOW = 1 << 40


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-window counts per fill level. Placements are final.

    ``room`` is the total free capacity of open windows with a gap of at least ``min_gap``, or 0 if it is not set.
    """

    def __init__(self, window: int, min_gap: int | None = None):
        self.room = 0
        self._window = window
        self._min_gap = min_gap or window
        self._opened = 0
        self._open_at: list[list[int]] = [[] for _ in range(window + 1)]
        # Change in the sum of squares when a window leaves or enters each level. Empty and full windows are excluded.
        self._leaving = np.full(window + 1, _NO_WINDOW)
        self._entering = np.ones(window + 1, np.int64)
        self._leaving[0] = self._entering[window] = 0

    def place(self, size: int, min_level: int = 0) -> tuple[int, int]:
        """Place an item and return its window id and offset (at least ``min_level``). Ties go to the fullest level."""
        max_level = self._window - size
        level = max_level - int(
            (
                self._leaving[min_level : max_level + 1]
                + self._entering[min_level + size :]
            )[::-1].argmin()
        )
        if level:
            window_id = self._open_at[level].pop()
            self._recount(level, -1)
        else:
            window_id, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._open_at[level + size].append(window_id)
            self._recount(level + size, 1)
        return window_id, level

    def top_up(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Split an item across open windows before opening new ones; yield each part's length, window id and offset."""
        while size:
            min_level = (
                next(level for level, windows in enumerate(self._open_at) if windows)
                if self.room
                else 0
            )
            length = min(size, self._window - min_level)
            yield length, *self.place(length, min_level)
            size -= length

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._open_at[level])
        gap = self._window - level
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self._entering[level] = 1 + 2 * count
        if gap >= self._min_gap:
            self.room += delta * gap


def _split_token_runs(
    runs: pa.RecordBatch, part_offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Split token runs into parts of the given lengths; ``part_offsets`` delimits the parts of each run."""
    token_bytes, byte_offsets = to_byte_buffer(runs["token_ids"])
    run_indices = offsets_to_segment_ids(part_offsets)
    token_offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": runs["doc_id"].take(run_indices),
            "start": runs["start"].to_numpy()[run_indices]
            + token_offsets[:-1]
            - byte_offsets[run_indices] // TOKEN_ID.itemsize,
            "length": lengths,
            "doc_tokens": runs["doc_tokens"].take(run_indices),
            "token_ids": from_byte_buffer(
                token_bytes, token_offsets * TOKEN_ID.itemsize
            ).cast(pa.binary()),
        }
    )


def _split_into_windows(
    doc_ids: pa.Array, ids: np.ndarray, token_offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Split each document's token ids into full windows and a remainder."""
    doc_tokens = np.diff(token_offsets)
    piece_offsets = sizes_to_offsets(-(-doc_tokens // window))
    lengths = np.full(piece_offsets[-1], window)
    lengths[piece_offsets[1:] - 1] = (doc_tokens - 1) % window + 1
    token_ids = from_byte_buffer(ids, token_offsets * TOKEN_ID.itemsize)
    columns = {
        "doc_id": doc_ids,
        "start": np.zeros_like(doc_tokens),
        "doc_tokens": doc_tokens,
        "token_ids": token_ids,
    }
    return _split_token_runs(pa.record_batch(columns), piece_offsets, lengths)


def _pack_batches(
    batches: Iterable[pa.RecordBatch],
    packer: SumOfSquaresPacker,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    """Assign each piece a sequence id and offset. Up to ``packer.room`` tokens are buffered to fill gaps at the end."""

    def with_placements(
        pieces: pa.RecordBatch, placements: np.ndarray
    ) -> pa.RecordBatch:
        return pieces.add_column(
            4, "sequence_id", first_sequence_id + placements[:, 0]
        ).add_column(5, "offset", placements[:, 1])

    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        sizes, placements = pieces["length"].to_pylist(), []
        remaining_tokens = sum(sizes)
        while remaining_tokens > packer.room:
            size = sizes[len(placements)]
            placements.append(packer.place(size))
            remaining_tokens -= size
        pending = [pieces[len(placements) :]] if remaining_tokens else []
        if placements:
            yield with_placements(pieces[: len(placements)], np.array(placements))
    for pieces in pending:
        parts = [list(packer.top_up(size)) for size in pieces["length"].to_pylist()]
        placements = np.concatenate(parts)
        yield with_placements(
            _split_token_runs(
                pieces,
                sizes_to_offsets([len(piece_parts) for piece_parts in parts]),
                placements[:, 0],
            ),
            placements[:, 1:],
        )


def _range_partition_by_arrival(docs: DataFrame, n_shards: int) -> DataFrame:
    """Range-partition the rows by ``arrival`` into ``n_shards`` partitions of equal size.

    Boundaries are computed from exact ranks, because those of ``repartitionByRange`` are nondeterministic.
    """
    sorted_arrivals = docs.select("arrival").orderBy("arrival")
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed = stage_to_parquet(
        sorted_arrivals.withColumns(position_columns), "arrivals"
    )
    partition_stats = sorted(
        indexed.groupBy("part").agg(F.min("place"), F.count("*")).collect()
    )
    *start_ranks, n_rows = sizes_to_offsets(
        [size for _, _, size in partition_stats]
    ).tolist()
    rank_offsets = [
        (partition_id, start - min_row_id)
        for (partition_id, min_row_id, _), start in zip(partition_stats, start_ranks)
    ]
    ranked = indexed.join(
        broadcast(
            docs.sparkSession.createDataFrame(rank_offsets, "part int, shift bigint")
        ),
        "part",
    )
    rank = col("place") + col("shift")
    boundary_rows = ranked.filter((rank > 0) & (rank * n_shards % n_rows < n_shards))
    boundaries = boundary_rows.agg(sort_array(collect_list("arrival"))).scalar()

    def binary_search_step(shard: Column, step: Column) -> Column:
        return when(
            get("firsts", shard + step - 1) <= col("arrival"), shard + step
        ).otherwise(shard)

    shard = aggregate(
        lit([1 << bit for bit in reversed(range(n_shards.bit_length()))]),
        lit(0),
        binary_search_step,
    )
    sharded_docs = docs.withColumn("firsts", boundaries).select(
        *docs.columns, shard.alias("shard")
    )
    return sharded_docs.repartitionById(n_shards, "shard")


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    end_id: int = 0,
    vocabulary: str | None = None,
    arrival: Column | None = None,
    shard_documents: int = SHARD_DOCUMENTS,
    min_gap: int | None = None,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``window`` tokens, one ``PIECE_SCHEMA`` row per piece.

    A document that fits in a window is not split. A longer one fills whole windows and its remainder is packed like a
    short document. ``start`` is the piece's token offset in the document and ``offset`` its offset in the sequence;
    ``token_ids`` holds little-endian unsigned 32-bit ids. Sequence ids are unique but not consecutive.

    If ``min_gap`` is set, the last documents of a shard are split to fill all gaps of at least that many tokens, with
    at most one split per open window. This leaves almost no padding: less than one window per shard for ``min_gap=1``.

    Texts are shuffled once into shards, each packed as a stream, so the result depends only on the input rows.
    Documents are processed in id order unless ``arrival`` gives a sort key. Shards are then range-partitioned by that
    key, so sequence ids increase with the ``arrival`` of each sequence's first document.

    A null or empty text is encoded as just ``end_id``. Null ids and duplicate rows are packed like any others, with
    ties broken by text. Empty input gives empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    if window < 1 or (min_gap is not None and min_gap < 1):
        raise ValueError("window and min_gap must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def pack_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], ENCODE_BYTES)
        )
        pieces = (
            _split_into_windows(
                chunk["doc_id"], *encoder.value.encode(chunk["text"], end_id), window
            )
            for chunk in chunks
        )
        first_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_SHARD
        return _pack_batches(
            pieces, SumOfSquaresPacker(window, min_gap), first_sequence_id
        )

    doc_id = col("doc_id").cast("bigint")
    sort_key = doc_id if arrival is None else arrival
    keyed_docs = docs.select(
        doc_id.alias("doc_id"),
        sanitize_text("text").alias("text"),
        sort_key.alias("arrival"),
    )
    n_shards = min(max(round(docs.count() / shard_documents), 1), _MAX_SHARDS)
    if arrival is None or n_shards == 1:
        sharded_docs = keyed_docs.repartition(n_shards, xxhash64("doc_id", "text"))
    else:
        sharded_docs = _range_partition_by_arrival(keyed_docs, n_shards)
    sorted_docs = sharded_docs.sortWithinPartitions("arrival", "doc_id", "text")
    return sorted_docs.mapInArrow(pack_shard, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``token_ids``, unpadded ``n_tokens``, piece offsets and doc ids."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return grouped.select(
        "sequence_id",
        rpad(concatenated_ids, window * TOKEN_ID.itemsize, padding).alias("token_ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )
