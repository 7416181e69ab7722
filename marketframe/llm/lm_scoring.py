"""Document scoring with language models trained on the corpus: a context-mixing model and a unigram baseline."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from marketframe.llm.batches import segment_sums, split_words
from marketframe.llm.bit_predictors import ContextConfig, fit_predictors
from marketframe.llm.blocks import (
    BROADCAST_ADDRESS,
    RoutedRows,
    BlockedDataset,
    Lookup,
    query_shards,
    partition_into_blocks,
    hash_to_shard,
    route_responses,
    deserialize_messages,
)
from marketframe.llm.context_mixing import with_coding_cost
from marketframe.llm.tables import sanitize_text
from marketframe.operators.partitioning import repartition_if_small
from marketframe.storage.scratch import stage_to_parquet

# The most frequent words are broadcast, up to this many bytes. All others are joined.
FREQUENT_WORD_BYTES = 8 << 20

_WORD_COUNT_SCHEMA = pa.schema({"word": pa.large_binary(), "trained": pa.int64()})
_WORD_LOOKUP_SCHEMA = "n_words bigint, n_known bigint, log_counts double"

# Each shard reports its total and distinct training word counts to a reserved address that no block uses.
_SIZES = pa.schema({"all": pa.int64(), "distinct": pa.int64()})
_SIZES_ADDRESS = BROADCAST_ADDRESS - 1


class _Vocabulary(NamedTuple):
    """Training counts of ``frequent`` and ``rare`` words, plus total, distinct and end-of-document token counts."""

    frequent: pa.Table
    rare: DataFrame
    n_tokens: int
    n_distinct: int
    n_ends: int


def _sum_counts_by_word(
    words: pa.Array, train_counts: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return a table of counts summed by word, and each input word's row index in that table."""
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    sums = np.bincount(word_ids, train_counts).astype(np.int64)
    return (
        pa.table(
            [encoded.dictionary.cast(pa.large_binary()), sums],
            schema=_WORD_COUNT_SCHEMA,
        ),
        word_ids,
    )


def _count_words(rows: pa.RecordBatch) -> pa.Table:
    words, offsets = split_words(pc.ascii_lower(rows["text"]))
    return _sum_counts_by_word(
        words,
        np.repeat(~rows["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)),
    )[0]


def _count_vocabulary(
    blocks: BlockedDataset, n_ends: int, frequent_bytes: int
) -> _Vocabulary:
    """Count all words. Each shard marks those with the highest count per byte as frequent."""
    n_shards = blocks.n_shards

    def map_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRows]:
        counts = pa.concat_tables(map(_count_words, batches))
        counts, _ = _sum_counts_by_word(
            counts["word"].combine_chunks(), counts["trained"].to_numpy()
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, counts["word"].to_numpy()),
            np.uint64,
            len(counts),
        )
        yield counts, hash_to_shard(hashes, n_shards)

    def reduce_word_counts(
        counts: pa.Table, senders: np.ndarray
    ) -> Iterator[RoutedRows]:
        totals, word_ids = _sum_counts_by_word(
            counts["word"].combine_chunks(), counts["trained"].to_numpy()
        )
        train_counts = totals["trained"].to_numpy()
        sizes = pc.binary_length(totals["word"]).to_numpy() + 16
        order = np.argsort(-train_counts / sizes, kind="stable")[
            : np.count_nonzero(train_counts)
        ]
        frequent = order[np.cumsum(sizes[order]) <= frequent_bytes // n_shards]
        is_known = train_counts[word_ids] > 0
        yield route_responses(totals, frequent, word_ids[is_known], senders[is_known])
        yield pa.table([[train_counts.sum()], [len(order)]], schema=_SIZES), np.array(
            [_SIZES_ADDRESS]
        )

    responses = query_shards(blocks, map_word_counts, reduce_word_counts, "word-counts")
    address = col("address")
    shard_totals = deserialize_messages(
        responses.filter(address == _SIZES_ADDRESS).toArrow(), _SIZES
    )
    return _Vocabulary(
        frequent=deserialize_messages(
            responses.filter(address == BROADCAST_ADDRESS).toArrow(), _WORD_COUNT_SCHEMA
        ),
        rare=responses.filter(address >= 0),
        n_tokens=sum(shard_totals["all"].to_pylist()) + n_ends,
        n_distinct=sum(shard_totals["distinct"].to_pylist()) + bool(n_ends),
        n_ends=n_ends,
    )


def _look_up_words(texts: pa.Array, vocab: pa.Table) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    counts = np.zeros(n_distinct + 1, np.int64)
    counts[
        pc.index_in(vocab["word"], encoded.dictionary).fill_null(n_distinct).to_numpy()
    ] = vocab["trained"].to_numpy()
    columns = {
        "n_words": np.diff(offsets),
        "n_known": segment_sums((counts > 0)[word_ids], offsets),
        "log_counts": segment_sums(np.log10(counts + 1)[word_ids], offsets, np.float64),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: ContextConfig = ContextConfig(),
    frequent_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document.

    Tokens are the ASCII-lowercased words plus an end-of-document token. ``base_score`` is their log10 probability under
    a unigram model with add-one smoothing, and ``n_known`` counts those seen in training. ``score`` is their log10
    probability under the context-mixing model, and ``bits_per_byte`` is its coding cost, which is high for unfamiliar
    text. The other output columns are ``doc_id``, ``held_out``, ``n_tokens`` and ``train_tokens``.

    Null, empty and blank texts contain only the end token; long texts are not truncated. A null ``held_out`` means
    false. Rows with null ids and duplicate rows are each counted and scored. With no training data, every token is out
    of vocabulary and the mixer starts from uniform probabilities. Empty input produces empty output, and other input
    columns are used only to evaluate ``held_out``.
    """
    spark = docs.sparkSession
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    corpus = repartition_if_small(
        docs.select("doc_id", sanitize_text("text").alias("text"), held_out), "doc_id"
    )
    blocks = partition_into_blocks(corpus)
    vocabulary = _count_vocabulary(
        blocks, corpus.filter(~col("held_out")).count(), frequent_bytes
    )
    predictors = fit_predictors(blocks, config)
    frequent_broadcast = spark.sparkContext.broadcast(vocabulary.frequent)

    def make_word_reader(responses: pa.Table) -> Callable[[pa.Array], pa.Array]:
        word_counts = pa.concat_tables(
            [
                frequent_broadcast.value,
                deserialize_messages(responses, _WORD_COUNT_SCHEMA),
            ]
        )
        return lambda texts: _look_up_words(texts, word_counts)

    word_lookup = Lookup(vocabulary.rare, make_word_reader, _WORD_LOOKUP_SCHEMA)
    scored = stage_to_parquet(
        with_coding_cost(blocks, predictors, config, words=word_lookup),
        "scored-documents",
    )

    n_tokens = col("words.n_words") + 1
    log_counts = col("words.log_counts") + math.log10(vocabulary.n_ends + 1)
    return scored.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("words.n_known") + int(vocabulary.n_ends > 0)).alias("n_known"),
        lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - n_tokens * math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
        ).alias("base_score"),
        (-math.log10(2) * col("cost.bits")).alias("score"),
        (col("cost.bits") / col("cost.bytes")).alias("bits_per_byte"),
    )
