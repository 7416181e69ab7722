"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marketframe.llm.batches import (
    sizes_to_offsets,
    broadcast_model,
    from_byte_buffer,
    to_byte_buffer,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

# Larger slices contain more duplicate words, and each distinct word is looked up only once per slice.
ENCODE_BYTES = 2 << 20

_CACHED_WORDS = 600_000
_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 500

# UTF-8 leading bytes of every character classified as whitespace in any Unicode version.
_MAY_START_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level pre-tokenizer always splits, regardless of context.

    It splits before a space followed by non-whitespace, and before a comma or full stop after a lowercase ASCII letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_start[space_indices] = ~_MAY_START_SPACE[data[space_indices + 1]]
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_start[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    return is_start


class Encoder:
    """Encodes texts without truncation or special tokens; special token strings in the input are treated as plain text.

    Plain byte-level BPE never merges across words, so only words missing from this worker's cache are tokenized.
    This is several times faster and produces the same ids. Other tokenizer types encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self._token_bytes: np.ndarray | None = None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        if self._tokenizer is None:
            self._load()
        ids, offsets = (
            self._call(texts) if self._token_bytes is None else self._by_word(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if _is_plain_byte_bpe(json.loads(self._definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _call(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        is_word_start = _word_start_mask(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        packed_ids = pa.array(self._packed_ids(words.dictionary), pa.large_binary())
        id_bytes, id_offsets = to_byte_buffer(packed_ids.take(words.indices))
        return (
            id_bytes.view(TOKEN_ID),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _packed_ids(self, distinct_words: pa.Array) -> list[bytes]:
        """Return each word's token ids packed as bytes, using the cache where possible."""
        words = _as_list(distinct_words)
        packed_ids = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]

        # Frequent words are cached early, so evict the newest entries when the cache is full.
        for _ in range(
            min(len(self._known), len(self._known) + len(miss_indices) - _CACHED_WORDS)
        ):
            self._known.popitem()
        for i, ids in zip(
            miss_indices,
            _as_list(
                self._encode_words(
                    distinct_words.take(np.array(miss_indices, np.int64))
                )
            ),
        ):
            packed_ids[i] = ids
            if len(words[i]) <= _CACHED_WORD_BYTES:
                self._known[words[i]] = ids
        return packed_ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating them only where the pre-tokenizer will split them again.

        Token byte lengths are used to map the resulting ids back to their words.
        """
        data, offsets = to_byte_buffer(words)
        is_batch_start = ~_word_start_mask(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._call(from_byte_buffer(data, offsets[is_batch_start]))[0]
        return from_byte_buffer(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * TOKEN_ID.itemsize,
        )


def _as_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast an ``Encoder`` for a vocabulary file, defaulting to the byte-level BPE file in ``TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return broadcast_model(spark, Encoder(path.read_text(encoding="utf-8")))
