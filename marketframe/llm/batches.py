"""Worker-side helpers for Arrow text batches: size-limited slicing, byte buffers, word splitting and shingling."""

import pickle
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from marketframe.llm.tables import sanitize_text

# Intermediate arrays are many times larger than the input text, so process slices to keep them in the CPU cache.
SLICE_BYTES = 1 << 20

# Matches the seed of Spark's xxhash64, so shingle hashes are identical in Python and SQL.
SHINGLE_SEED = 42


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the offsets delimiting each string."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def approx_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a fast, stable ``argsort`` of 64-bit integers, ignoring the low bits used to store each index."""
    index_mask = (1 << len(values).bit_length()) - 1
    packed = values & ~index_mask | np.arange(len(values))
    packed.sort()
    return packed & index_mask


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_bytes`` without splitting texts. An oversized text gets its own slice."""
    offsets, start = to_byte_buffer(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives slices of whole, non-null texts and returns one value per text."""

    def apply_by_slice(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts, max_bytes)
            ]
        )

    return arrow_udf(apply_by_slice, return_type)(sanitize_text(text))


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle so it can be loaded on workers without this library installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Reused Python workers retain the model and its cached state."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), sizes_to_offsets(is_word)[offsets]


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each text's words with single spaces."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return XXH64 hashes of all ASCII-lowercased shingles of ``shingle_words`` words, with per-text offsets.

    Duplicates are kept. A text shorter than the shingle size yields one shingle, and a text with no words yields none.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    joined_bytes = to_byte_buffer(join_words(words, word_offsets[[0, -1]]))[0].tobytes()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(word_offsets)
    offsets = sizes_to_offsets(
        np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    )
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.arange(offsets[-1]) + (word_offsets - offsets)[text_ids]
    ends = np.minimum(starts + shingle_words, word_offsets[text_ids + 1])
    spans = zip(memoryview(word_starts[starts]), memoryview(word_starts[ends] - 1))
    shingles = (joined_bytes[start:end] for start, end in spans)
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            np.uint64,
            len(starts),
        ),
        offsets,
    )
