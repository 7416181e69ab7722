"""Test tokenization and sequence packing against reference implementations."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from marketframe.llm import queries, tokenizing
from marketframe.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from marketframe.llm.tables import read_corpus_table
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    prose,
    collect_sorted_rows,
    read_sample_rows,
    token_ids,
    vocabulary_path,
)

ENCODER = tokenizing.Encoder(vocabulary_path().read_text(encoding="utf-8"))
EDGE_CASE_STRINGS = [
    *" \n\t.,'asZ9é—©\x1c\x85\xa0  　﻿😀",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def encode_to_lists(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), 7)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_by_word_encoding_equals_whole_text_encoding(texts):
    assert encode_to_lists(ENCODER, texts) == [token_ids(text, 7) for text in texts]


@pytest.mark.parametrize(
    "vocabulary", [tokenizing.DEFAULT_VOCABULARY, "word_bpe_49k.json"]
)
def test_encoding_matches_reference_with_full_cache_for_each_vocabulary(
    monkeypatch, vocabulary
):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 50)
    encoder = tokenizing.Encoder(
        vocabulary_path(vocabulary).read_text(encoding="utf-8")
    )
    for _, text in EDGE_CASE_ROWS:
        assert encode_to_lists(encoder, [text or ""]) == [
            token_ids(text, 7, vocabulary)
        ]


@pytest.mark.parametrize("window", [1, 2, 17])
def test_each_placement_minimizes_sum_of_squares(window):
    rng, packer, fill_levels = random.Random(window), SumOfSquaresPacker(window), []

    def compute_placement_cost(level: int, size: int) -> int:
        counts = Counter(fill_levels) - Counter([level]) + Counter([level + size])
        return sum(
            count**2 for fill_level, count in counts.items() if fill_level < window
        )

    for size in (rng.randint(1, window) for _ in range(600)):
        candidate_levels = [
            level for level in {0, *fill_levels} if level + size <= window
        ]
        window_index, offset = packer.place(size)
        assert offset == min(
            candidate_levels,
            key=lambda level: (compute_placement_cost(level, size), -level),
        )
        fill_levels += [0] * (window_index == len(fill_levels))
        assert fill_levels[window_index] == offset
        fill_levels[window_index] += size


def check_sequence_lengths(placements, window: int) -> list[int]:
    """Assert that pieces fit their sequences without gaps or overlaps, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and 0 < length <= window - offset
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_edge_case_documents_are_split_without_losing_or_duplicating_tokens(spark):
    pieces = (
        pack_documents(
            edge_case_documents(spark), window=64, end_id=5, shard_documents=4
        )
        .toArrow()
        .to_pylist()
    )
    expected = [
        (doc_id, start, len(ids), np.array(ids[start : start + 64], "<u4").tobytes())
        for doc_id, ids in (
            (doc_id, token_ids(text, 5)) for doc_id, text in EDGE_CASE_ROWS
        )
        for start in range(0, len(ids), 64)
    ]
    assert Counter(
        (p["doc_id"], p["start"], p["doc_tokens"], p["token_ids"]) for p in pieces
    ) == Counter(expected)
    check_sequence_lengths(
        [(p["sequence_id"], p["offset"], p["length"]) for p in pieces], 64
    )

    repartitioned_df = pack_documents(
        edge_case_documents(spark).repartition(5),
        window=64,
        end_id=5,
        shard_documents=4,
    )
    assert repartitioned_df.toArrow().to_pylist() == pieces


def test_sequences_preserve_arrival_order_and_are_padded(spark):
    docs = documents(spark, enumerate(["a", "b", "c"]))
    sequences = assemble_sequences(
        pack_documents(docs, window=5, arrival=9 - col("doc_id")), window=5, pad_id=300
    )
    a, b, c = (token_ids(text, 0) for text in "abc")
    assert collect_sorted_rows(
        sequences, "n_tokens", "doc_ids", "offsets", "token_ids"
    ) == [
        (2, [0], [0], np.array([*a, 300, 300, 300], "<u4").tobytes()),
        (4, [2, 1], [0, 2], np.array([*c, *b, 300], "<u4").tobytes()),
    ]


def test_sequences_preserve_arrival_order_across_balanced_shards(spark):
    docs = documents(spark, [(doc_id, "a") for doc_id in range(1500)]).repartition(3)
    pieces = pack_documents(
        docs, window=4, arrival=-col("doc_id") * col("doc_id"), shard_documents=300
    )
    placements = collect_sorted_rows(
        pieces.withColumn("shard", spark_partition_id()),
        "sequence_id",
        "offset",
        "doc_id",
        "shard",
    )
    assert [row[2:] for row in placements] == [
        (1499 - rank, rank // 300) for rank in range(1500)
    ]


def test_filling_all_gaps_minimizes_sequence_count_regardless_of_batch_size(
    plain_spark,
):
    rows = [(0, None), *((i, prose(i, i * 7 % 45)) for i in range(1, 300))]
    columns = "doc_id", "start", "token_ids", "sequence_id", "offset", "length"
    pieces = collect_sorted_rows(
        pack_documents(documents(plain_spark, rows), window=128, min_gap=1), *columns
    )
    token_bytes_by_doc = defaultdict(bytes)
    for doc_id, start, ids, *_ in pieces:
        assert len(token_bytes_by_doc[doc_id]) == 4 * start
        token_bytes_by_doc[doc_id] += ids
    assert token_bytes_by_doc == {
        doc_id: np.array(token_ids(text, 0), "<u4").tobytes() for doc_id, text in rows
    }
    sequence_lengths = check_sequence_lengths([piece[3:] for piece in pieces], 128)
    assert len(sequence_lengths) == -(-sum(sequence_lengths) // 128)

    plain_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert (
        collect_sorted_rows(
            pack_documents(documents(plain_spark, rows), window=128, min_gap=1),
            *columns
        )
        == pieces
    )


def test_duplicate_doc_ids_do_not_skew_shards(spark):
    docs = documents(spark, [(None, prose(seed, 5)) for seed in range(400)])
    shard_counts_df = (
        pack_documents(docs, shard_documents=100).groupBy(spark_partition_id()).count()
    )
    assert max(collect_sorted_rows(shard_counts_df, "count")) < (140,)


def test_top_up_skips_gaps_below_min_gap_and_opens_new_window():
    packer = SumOfSquaresPacker(10, min_gap=3)
    assert [packer.place(size) for size in (6, 7, 8)] == [
        (0, 0),
        (1, 0),
        (2, 0),
    ] and packer.room == 7
    assert list(packer.top_up(10)) == [(4, 0, 6), (3, 1, 7), (3, 3, 0)]


@pytest.mark.parametrize("min_gap", [None, 1])
def test_empty_input_returns_no_pieces(spark, min_gap):
    assert pack_documents(documents(spark, []), min_gap=min_gap).isEmpty()


def test_sample_corpus_is_fully_packed_with_little_padding(spark, tables):
    columns = "doc_id", "start", "ids_crc32", "sequence_id", "offset", "length"
    packed_df = pack_documents(read_corpus_table(spark, tables, "documents"))
    pieces = collect_sorted_rows(queries.with_piece_checksums(packed_df), *columns)
    texts = sorted(read_sample_rows(tables, "documents", "doc_id", "text"))
    assert [piece[:3] for piece in pieces] == [
        (doc_id, start, zlib.crc32(ids[start : start + 1024]))
        for doc_id, ids in (
            (doc_id, np.array(token_ids(text, 0), "<u4")) for doc_id, text in texts
        )
        for start in range(0, len(ids), 1024)
    ]
    # 1,000 documents make a small shard, so its trailing partial windows lower utilization more than in a full shard.
    assert (
        np.mean(check_sequence_lengths([piece[3:] for piece in pieces], 1024))
        > 0.94 * 1024
    )


def test_gap_filling_nearly_eliminates_padding_on_sample_corpus(spark, tables):
    columns = (
        "doc_id",
        "start",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "length",
    )
    pieces = collect_sorted_rows(queries.packed_pieces(spark, tables), *columns)
    texts = read_sample_rows(tables, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array(token_ids(text, 0), "<u4") for doc_id, text in texts
    }
    packed_counts = Counter()
    for doc_id, start, checksum, doc_tokens, _, _, length in pieces:
        tokens = tokens_by_doc[doc_id]
        assert (start, checksum, doc_tokens) == (
            packed_counts[doc_id],
            zlib.crc32(tokens[start : start + length]),
            len(tokens),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        np.mean(check_sequence_lengths([piece[4:] for piece in pieces], 1024))
        > 0.995 * 1024
    )
    assert len({doc_id for doc_id, start, *_ in pieces if start % 1024}) < 0.06 * len(
        tokens_by_doc
    )
