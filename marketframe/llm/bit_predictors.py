"""Next-bit predictors for text, fitted from context counts over a whole corpus.

A byte is encoded as two nibbles. Each context of a nibble has a bucket of 16 counts, keyed by a 64-bit hash, which give
the logits at the 15 internal nodes of the nibble's binary tree. The bucket table grows with the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketframe.llm.batches import (
    join_words,
    to_byte_buffer,
    approx_argsort,
    run_start_mask,
    slice_by_bytes,
    split_words,
)
from marketframe.llm.blocks import (
    BROADCAST_ADDRESS,
    MESSAGE_ARROW_SCHEMA,
    RoutedRows,
    BlockedDataset,
    query_shards,
    partition_into_blocks,
    hash_to_shard,
    route_responses,
    deserialize_messages,
)

# This byte never occurs in UTF-8. It terminates each text and pads the history before its start.
END = 0xFF
HISTORY_BYTES = 8

# Logits are quantized to int8 with this step size.
LOGIT_STEP = 1 / 12

_BUCKETS = pa.schema(
    {"key": pa.int64(), "zero_branch": pa.int64(), "one_branch": pa.int64()}
)

_COUNT_BYTES = 8 << 20
_CACHE_CHUNK_BYTES = 1 << 14
_MAX_SLOT_BITS = 22
_BATCHES_PER_TALLY = 16

_BYTE_REPEAT_MULTIPLIER = np.uint64(0x0101010101010101)
_HASH_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

# Tree nodes are numbered in level order from 1. Nibbles sharing a first bit visit only the root and seven nodes below it.
_BRANCH_NODE_INDICES = [1, 2, 4, 5, 8, 9, 10, 11, 1, 3, 6, 7, 12, 13, 14, 15]


def to_normalized_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and join words with single spaces. Return the byte buffer and text offsets."""
    return to_byte_buffer(join_words(*split_words(pc.ascii_lower(texts))))


def pack_byte_histories(padded: np.ndarray) -> np.ndarray:
    """For each byte after the first eight on the last axis, view the preceding eight as a big-endian uint64."""
    shape = (*padded.shape[:-1], padded.shape[-1] - HISTORY_BYTES)
    return np.ndarray(shape, ">u8", padded, strides=padded.strides)


def _hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash, so that small offsets can be added to derive distinct keys."""
    for factor in _HASH_FACTORS:
        values = values * factor
        values ^= values >> 32
    return values


@dataclass(frozen=True)
class ContextConfig:
    """The model's contexts: the last n bytes for each n in ``orders``, plus the current word prefix.

    The most frequent buckets, up to ``2**bits`` times the number of contexts, are broadcast to every task. The rest are
    joined, so ``bits`` does not affect predictions.
    """

    orders: tuple[int, ...] = (3, 5)
    bits: int = 20

    def __post_init__(self):
        if (
            not all(1 <= order <= HISTORY_BYTES for order in self.orders)
            or self.bits < 0
        ):
            raise ValueError(
                f"orders must be from 1 to {HISTORY_BYTES} and bits at least 0"
            )

    @property
    def count(self) -> int:
        return len(self.orders) + 1

    def masks(self, history: np.ndarray) -> list[np.ndarray]:
        """Return the bitmask that each context applies to the histories."""
        # Flag the space bytes. The lowest flag is exact, and the bits below it hold the current word prefix.
        xored = history ^ (_BYTE_REPEAT_MULTIPLIER * ord(" "))
        space_flags = (
            (xored - _BYTE_REPEAT_MULTIPLIER)
            & ~xored
            & (_BYTE_REPEAT_MULTIPLIER * 0x80)
        )
        return [
            *(np.uint64(256**order - 1) for order in self.orders),
            space_flags ^ (space_flags - 1),
        ]


def _bucket_keys(seen: np.ndarray, context: int | np.ndarray) -> np.ndarray:
    """Return high-nibble bucket keys for the masked history ``seen``. Low-nibble keys add 1 + the high nibble."""
    return (_hash64(seen) + 32 * context).view(np.int64)


def _argsort_by_key_and_byte(keys: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Return indices that approximately sort by key and make nearly all equal (key, byte) pairs adjacent."""
    return approx_argsort(keys >> 32 << 32 | byte.astype(np.int64) << 24)


def _factorize(
    get_values: Callable[[slice], np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint64 values as consecutive integer codes. Return the codes and the index of one occurrence of each.

    Values are generated in chunks. The first value to claim a hash slot keeps it; collisions are encoded last.
    """
    bits = min(size.bit_length() + 1, _MAX_SLOT_BITS)
    count = 0
    slots = np.full(1 << bits, -1, np.int32)
    uniques = np.empty(1 << bits, np.uint64)
    indices = np.empty(1 << bits, np.intp)
    codes = np.empty(size, np.int32)
    collision_indices = [indices[:0]]
    collision_values = [uniques[:0]]
    for start in range(0, size, _CACHE_CHUNK_BYTES):
        values = get_values(np.s_[start : start + _CACHE_CHUNK_BYTES])
        slot = (values * _HASH_FACTORS[1] >> 64 - bits).view(np.int64)
        chunk_codes = slots.take(
            slot, mode="clip", out=codes[start : start + _CACHE_CHUNK_BYTES]
        )

        unassigned = np.flatnonzero(chunk_codes < 0)
        claimed = slot[unassigned]
        slots[claimed] = unassigned
        inserted = unassigned[slots[claimed] == unassigned]
        new_codes = np.arange(count, count + len(inserted))
        slots[slot[inserted]], uniques[new_codes], indices[new_codes] = (
            new_codes,
            values[inserted],
            start + inserted,
        )
        chunk_codes[unassigned], count = slots[claimed], count + len(inserted)

        collisions = np.flatnonzero(uniques.take(chunk_codes, mode="clip") != values)
        collision_indices.append(start + collisions)
        collision_values.append(values[collisions])

    collisions = np.concatenate(collision_indices)
    encoded = pc.dictionary_encode(np.concatenate(collision_values))
    codes[collisions] = count + encoded.indices.to_numpy()
    indices = np.append(indices[:count], np.empty(len(encoded.dictionary), np.intp))
    indices[codes[collisions]] = collisions
    return codes, indices


class NGrams(NamedTuple):
    """Pairs of a ``byte`` and its masked ``history``, deduplicated so that each is looked up once.

    ``numbers`` holds the pair index of every byte and end marker in the texts, and ``bounds`` the text offsets into it.
    """

    history: np.ndarray
    byte: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def extract_ngrams(texts: pa.Array, config: ContextConfig) -> NGrams:
    """Extract the n-grams for every byte and end marker in the texts."""
    data, offsets = to_normalized_bytes(texts)
    padded = np.insert(
        data, np.append(np.zeros(HISTORY_BYTES, np.intp), offsets[1:]), END
    )
    offsets = offsets + np.arange(len(offsets))
    windows = pack_byte_histories(padded)
    byte = padded[HISTORY_BYTES:]
    # Number of bytes in each history that belong to the current text. Earlier bytes are overwritten with END.
    valid_lengths = np.full(len(byte) + HISTORY_BYTES, HISTORY_BYTES, np.uint8)
    for count in reversed(range(HISTORY_BYTES)):
        valid_lengths[offsets[:-1] + count] = count

    def get_masked_history(indices: slice | np.ndarray) -> np.ndarray:
        history = windows[indices].astype(np.uint64)
        lengths = valid_lengths[: len(byte)][indices]
        partial = np.flatnonzero(lengths < HISTORY_BYTES)
        history[partial] |= (_BYTE_REPEAT_MULTIPLIER * END) << 8 * lengths[partial]
        return history & reduce(np.bitwise_or, config.masks(history))

    codes, indices = _factorize(
        lambda chunk: _hash64(get_masked_history(chunk)) + byte[chunk], len(byte)
    )
    return NGrams(get_masked_history(indices), byte[indices], codes, offsets)


class Buckets(NamedTuple):
    """An in-memory bucket table: sorted ``keys`` and their logits, packed by ``pack_branch_logits``."""

    keys: np.ndarray
    branches: np.ndarray

    @classmethod
    def of(cls, *message_columns: pa.ChunkedArray) -> "Buckets":
        """Build a table from message columns, deduplicating buckets by key."""
        rows = deserialize_messages(
            pa.table(list(message_columns), MESSAGE_ARROW_SCHEMA.names), _BUCKETS
        )
        unique_keys, indices = np.unique(rows["key"].to_numpy(), return_index=True)
        branches = np.empty((len(unique_keys), 2), "<i8")
        for column_index, branch in enumerate(branches.T, 1):
            branch[:] = rows.column(column_index).to_numpy()[indices]
        # Arrow's memory pool would otherwise retain several times the buckets' size, which NumPy cannot reuse.
        del rows
        pa.default_memory_pool().release_unused()
        return cls(unique_keys, branches)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their indices in the table. Fastest when the keys are sorted."""
        indices = np.searchsorted(self.keys, keys)
        found = (
            self.keys.take(indices, mode="clip") == keys
            if len(self.keys)
            else np.zeros(len(keys), bool)
        )
        return found, indices[found]


class PredictorTables(NamedTuple):
    """All buckets of a corpus: the ``frequent`` ones, and messages with the ``rare`` ones that each block needs."""

    frequent: Buckets
    rare: DataFrame


def _compute_node_logits(counts: np.ndarray) -> np.ndarray:
    """Convert nibble counts to the logit of a 1 bit at each tree node. Only an empty bucket has a root logit of 0."""
    logits = np.zeros(counts.shape, np.int8)
    level_counts = counts
    for start in (8, 4, 2, 1):
        zeros = level_counts[:, 0::2]
        ones = level_counts[:, 1::2]
        logits[:, start : 2 * start] = np.clip(
            np.rint(np.log((ones + 0.4) / (zeros + 0.4)) / LOGIT_STEP), -127, 127
        )
        level_counts = zeros + ones
    logits[:, 1] += (logits[:, 1] == 0) & (level_counts[:, 0] > 0)
    return logits


def pack_branch_logits(logits: np.ndarray) -> np.ndarray:
    """Pack each bucket's logits into two int64 values, one per branch, so that a nibble needs only one lookup."""
    return logits.take(_BRANCH_NODE_INDICES, axis=1).view("<i8")


def lookup_path_logits(
    ngrams: NGrams, config: ContextConfig, tables: list[Buckets]
) -> np.ndarray:
    """Return the logits on each n-gram's tree path, shaped (n-gram, level, context, nibble); 0 for missing buckets."""
    logits = np.empty((len(ngrams.byte), 4, config.count), "<u2")
    for context, mask in enumerate(config.masks(ngrams.history)):
        keys = _bucket_keys(ngrams.history & mask, context)
        order = _argsort_by_key_and_byte(keys, ngrams.byte)
        paths = np.empty(len(keys), "<i8")
        for chunk in np.split(
            order, range(_CACHE_CHUNK_BYTES, len(order), _CACHE_CHUNK_BYTES)
        ):
            paths[chunk] = (
                _lookup_context_logits(
                    keys.take(chunk), ngrams.byte.take(chunk), tables
                )
                .view("<i8")
                .ravel()
            )
        logits[:, :, context] = paths.view("<u2").reshape(-1, 4)
    return logits.view(np.int8).reshape(-1, 4, config.count, 2)


def _lookup_context_logits(
    keys: np.ndarray, byte: np.ndarray, tables: list[Buckets]
) -> np.ndarray:
    """Return the eight logits on each byte's path for one context, ordered by tree level and then by nibble."""
    paths = np.empty((len(byte), 8), np.int8)
    row_offsets = 8 * np.arange(len(byte))
    for nibble_index, (key, nibble) in enumerate(
        [(keys, byte >> 4), (keys + (1 + (byte >> 4)), byte & 15)]
    ):
        is_run_start = run_start_mask(key)
        run_keys = key.compress(is_run_start)
        bucket_ids = np.cumsum(is_run_start) - 1
        branches = np.zeros((len(run_keys), 2), "<i8")
        missing = np.arange(len(run_keys))
        for table in tables:
            found, indices = table.find(run_keys[missing])
            branches[missing[found]], missing = (
                table.branches.take(indices, axis=0),
                missing[~found],
            )
        node_logits = branches.take(2 * bucket_ids + (nibble >> 3)).view(np.int8)
        low_bits = nibble & 7
        for level, node in enumerate((0, 1, 2 + (low_bits >> 2), 4 + (low_bits >> 1))):
            paths[:, 2 * level + nibble_index] = node_logits.take(row_offsets + node)
    return paths


def _count_training_ngrams(
    rows: pa.RecordBatch, config: ContextConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the history and byte of every n-gram in the rows, with its count excluding held-out rows."""
    history, byte, codes, offsets = extract_ngrams(rows["text"], config)
    is_training = np.repeat(
        ~rows["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    train_counts = np.zeros(len(byte), np.uint32)
    np.add.at(train_counts, codes[is_training], np.uint32(1))
    return history, byte, train_counts


def _aggregate_buckets(
    keys: np.ndarray, nibble: np.ndarray, trained: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the buckets by descending count, and each input's row index. Empty buckets index past the last row."""
    bucket_ids, indices = _factorize(
        lambda chunk: keys[chunk].view(np.uint64), len(keys)
    )
    totals = np.bincount(bucket_ids, trained).astype(np.int64)
    key_order = approx_argsort(keys[indices])
    order = key_order[approx_argsort(-np.minimum(totals[key_order], 2**31) << 32)]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))

    row_indices = ranks[bucket_ids]
    counts = np.zeros((len(order), 16), np.min_scalar_type(totals.max()))
    np.add.at(counts.ravel(), 16 * row_indices + nibble, trained.astype(counts.dtype))
    chunks = np.split(
        counts[: np.count_nonzero(totals)],
        range(_CACHE_CHUNK_BYTES, len(counts), _CACHE_CHUNK_BYTES),
    )
    branches = np.concatenate(
        [pack_branch_logits(_compute_node_logits(chunk)) for chunk in chunks]
    )
    return (
        pa.table([keys[indices[order[: len(branches)]]], *branches.T], schema=_BUCKETS),
        row_indices,
    )


def fit_predictors(
    corpus: DataFrame | BlockedDataset, config: ContextConfig = ContextConfig()
) -> PredictorTables:
    """Fit the node logits of every bucket on all bytes of each ``text`` that is not ``held_out``.

    Each shard's highest-count buckets are treated as frequent. Blocks pre-aggregate their counts to avoid hot keys.
    """
    blocks = (
        corpus
        if isinstance(corpus, BlockedDataset)
        else partition_into_blocks(corpus.select("text", "held_out"))
    )
    n_shards = blocks.n_shards

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRows]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], _COUNT_BYTES)
        )
        ngram_counts = (_count_training_ngrams(rows, config) for rows in chunks)
        while columns := [
            np.concatenate(column)
            for column in zip(*islice(ngram_counts, _BATCHES_PER_TALLY))
        ]:
            history, byte, train_counts = columns
            for context, mask in enumerate(config.masks(history)):
                masked_history = history & mask
                order = _argsort_by_key_and_byte(
                    _bucket_keys(masked_history, context), byte
                )
                masked_history = masked_history.take(order)
                next_byte = byte.take(order)
                starts = np.flatnonzero(
                    run_start_mask(masked_history) | run_start_mask(next_byte)
                )
                counts = {
                    "context": np.full(len(starts), context, np.uint8),
                    "seen": masked_history[starts],
                    "byte": next_byte[starts],
                    "trained": np.add.reduceat(
                        train_counts.take(order), starts, dtype=np.uint32
                    ),
                }
                yield pa.table(counts), hash_to_shard(
                    _bucket_keys(counts["seen"], context), n_shards
                )

    def sum_buckets(counts: pa.Table, senders: np.ndarray) -> Iterator[RoutedRows]:
        context, masked_history, byte, train_counts = (
            column.to_numpy() for column in counts.columns
        )
        keys = _bucket_keys(masked_history, context.astype(np.uint16))
        quota = (config.count << config.bits) // (2 * n_shards)
        for key, nibble in (keys, byte >> 4), (keys + (1 + (byte >> 4)), byte & 15):
            buckets, requested = _aggregate_buckets(key, nibble, train_counts)
            found = requested < len(buckets)
            yield route_responses(
                buckets,
                np.arange(min(quota, len(buckets))),
                requested[found],
                senders[found],
            )

    responses = query_shards(blocks, count_bytes, sum_buckets, "context-buckets")
    is_frequent = col("address") == BROADCAST_ADDRESS
    return PredictorTables(
        Buckets.of(*responses.filter(is_frequent).toArrow().columns),
        responses.filter(~is_frequent),
    )
