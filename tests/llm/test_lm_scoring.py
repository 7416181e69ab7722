"""Test language model scores against unigram counts, a bit-level reference coder and held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from marketframe.llm import bit_predictors, queries
from marketframe.llm.bit_predictors import (
    END,
    LOGIT_STEP,
    Buckets,
    ContextConfig,
    fit_predictors,
    lookup_path_logits,
    extract_ngrams,
)
from marketframe.llm.context_mixing import (
    MAP_RATE,
    STEP_BYTES,
    WEIGHT_RATE,
    ContextMixer,
    initial_weights,
)
from marketframe.llm.lm_scoring import score_documents
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    prose,
    collect_sorted_rows,
    read_sample_rows,
    split_words,
)

SMALL_CONTEXTS = ContextConfig(bits=12)
BASE_COLUMNS = "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"


def assert_base_scores(actual: list[tuple], rows: list[tuple], is_held_out) -> None:
    tokenized_docs = [
        (doc_id, [*split_words(text, lower=True), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    expected = sort_rows(
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )


@pytest.mark.parametrize("frequent_bytes, held_out", [(0, [3, 7]), (2000, [-3, 9])])
def test_edge_case_scores_are_independent_of_join_strategy(
    spark, frequent_bytes, held_out
):
    scored_df = score_documents(
        edge_case_documents(spark),
        col("doc_id").isin(held_out),
        SMALL_CONTEXTS,
        frequent_bytes,
    )
    actual = collect_sorted_rows(scored_df, *BASE_COLUMNS, "score")
    assert_base_scores(actual, EDGE_CASE_ROWS, lambda doc_id: doc_id in held_out)
    scores = {row[0]: row[6] for row in actual}
    assert (
        scores[8] == scores[9]
        and scores[-3] == scores[0] == scores[1]
        and all(-1e7 < s < 0 for s in scores.values())
    )


def test_end_marker_costs_eight_bits_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [(1, None)]), lit(True), SMALL_CONTEXTS
    )
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS, "bits_per_byte") == [
        (1, True, 1, 0, 0, 0, pytest.approx(8))
    ]
    assert score_documents(documents(spark, []), lit(False), SMALL_CONTEXTS).isEmpty()


def nibbles_with_buckets(text: str):
    """Yield both nibbles of each byte, including the end marker, each paired with its bucket key for every context."""
    history = bytes([END] * 8)
    for byte in [*" ".join(split_words(text, lower=True)).encode(), END]:
        contexts = [
            *(history[-order:] for order in SMALL_CONTEXTS.orders),
            history[max(history.rfind(b" "), 0) :],
        ]
        nibbles = (byte >> 4, None), (byte & 15, byte >> 4)
        yield [
            (nibble, [(*context, high) for context in enumerate(contexts)])
            for nibble, high in nibbles
        ]
        history = history[1:] + bytes([byte])


def nibble_tree_path(nibble: int) -> list[tuple[int, int]]:
    return [
        ((16 + nibble) >> (shift + 1), nibble >> shift & 1) for shift in (3, 2, 1, 0)
    ]


def reference_logits(texts: list[str]) -> dict[tuple, np.ndarray]:
    """Compute quantized logits for the tree nodes of each context, keyed by the exact context bytes."""
    bit_counts = defaultdict(lambda: np.zeros((16, 2)))
    logits = defaultdict(lambda: np.zeros(16))
    for nibble, buckets in (
        entry
        for text in texts
        for nibbles in nibbles_with_buckets(text)
        for entry in nibbles
    ):
        for bucket, (node, bit) in product(buckets, nibble_tree_path(nibble)):
            bit_counts[bucket][node, bit] += 1
    for bucket, counts in bit_counts.items():
        logits[bucket] = np.rint(
            np.log((counts[:, 1] + 0.4) / (counts[:, 0] + 0.4)) / LOGIT_STEP
        )
        logits[bucket][1] = logits[bucket][1] or 1
    return logits


def fit_buckets(docs_df) -> list[Buckets]:
    frequent, rare_df = fit_predictors(
        docs_df.withColumn("held_out", lit(False)), SMALL_CONTEXTS
    )
    return [frequent, Buckets.of(*rare_df.toArrow().columns)]


def reference_code_length(logits: dict[tuple, np.ndarray], text: str) -> float:
    weights_by_n_known = initial_weights(len(SMALL_CONTEXTS.orders) + 1).T
    weights = {
        (nibble_index, n_known): vector
        for nibble_index in range(2)
        for n_known, vector in enumerate(weights_by_n_known)
    }
    corrections = defaultdict(float)
    pending_updates = []
    total_bits = 0.0
    for n_bytes, nibbles in enumerate(nibbles_with_buckets(text), 1):
        for nibble_index, (nibble, buckets) in enumerate(nibbles):
            node_logits = np.array([logits[bucket] for bucket in buckets])
            weight_key = nibble_index, np.count_nonzero(node_logits[:, 1])
            for node, bit in nibble_tree_path(nibble):
                inputs = node_logits[:, node] * LOGIT_STEP
                mixed_logit = float(np.clip(weights[weight_key] @ inputs, -12, 12))
                prob_one = 1 / (
                    1 + math.exp(-mixed_logit - corrections[round(mixed_logit)])
                )
                total_bits -= math.log2(prob_one if bit else 1 - prob_one)
                pending_updates.append(
                    (weight_key, inputs, round(mixed_logit), bit - prob_one)
                )
        while n_bytes % STEP_BYTES == 0 and pending_updates:
            weight_key, inputs, correction_key, error = pending_updates.pop()
            weights[weight_key] = weights[weight_key] + WEIGHT_RATE * error * inputs
            corrections[correction_key] += MAP_RATE * error
    return total_bits


def test_logits_and_code_lengths_match_bit_level_reference(spark):
    train_texts = [prose(seed, 40) for seed in range(12)] + ["", " A  b "]
    frequent, rare = fit_buckets(
        documents(spark, enumerate(train_texts)).repartition(3)
    )
    logits = reference_logits(train_texts)
    expected = [
        [
            [
                [logits[bucket][node] for node, _ in nibble_tree_path(nibble)]
                for bucket in buckets
            ]
            for nibble, buckets in nibbles
        ]
        for text in train_texts
        for nibbles in nibbles_with_buckets(text)
    ]
    ngrams = extract_ngrams(pa.array(train_texts), SMALL_CONTEXTS)
    actual = lookup_path_logits(ngrams, SMALL_CONTEXTS, [frequent, rare])[
        ngrams.numbers
    ]
    np.testing.assert_array_equal(actual, np.swapaxes(expected, 1, 3))

    texts = ["", "x" * (STEP_BYTES - 1), "x" * STEP_BYTES, prose(50, 300), "😀 ?" * 90]
    code_lengths = (
        ContextMixer(frequent, SMALL_CONTEXTS)
        .code(pa.array(texts), rare)
        .field("bits")
        .to_pylist()
    )
    assert code_lengths == pytest.approx(
        [reference_code_length(logits, text) for text in texts], rel=1e-3
    )
    assert (
        code_lengths[3]
        == ContextMixer(frequent, SMALL_CONTEXTS)
        .code(pa.array(texts[3:4]), rare)[0]["bits"]
        .as_py()
    )


@pytest.mark.parametrize("bits", [10, 23])
def test_context_counts_are_exact_regardless_of_broadcast_size(spark, bits):
    # Random text: the training set has far more than 3 * 2**10 contexts and contains no digits.
    alphabets = ["abcdefghijklmnopqrstuvwxyz "] * 6 + ["0123456789"]
    texts = [
        "".join(random.Random(seed).choices(alphabet, k=800))
        for seed, alphabet in enumerate(alphabets)
    ]
    scored_df = score_documents(
        documents(spark, enumerate(texts)), col("doc_id") >= 5, ContextConfig(bits=bits)
    )
    logits = reference_logits(texts[:5])
    expected = [-math.log10(2) * reference_code_length(logits, text) for text in texts]
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected, rel=1e-3)


def test_partial_counts_merge_to_same_predictors(plain_spark, monkeypatch):
    docs_df = documents(
        plain_spark, enumerate(prose(seed, 3000) for seed in range(6))
    ).coalesce(1)
    expected = fit_buckets(docs_df)
    monkeypatch.setattr(bit_predictors, "_COUNT_BYTES", 1 << 15)
    monkeypatch.setattr(bit_predictors, "_BATCHES_PER_TALLY", 2)
    plain_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    np.testing.assert_equal(fit_buckets(docs_df), expected)


def test_rare_context_disk_usage_scales_with_blocks_not_documents(
    spark, new_disk_bytes
):
    texts = [prose(seed, 400) for seed in range(1500)]
    docs_df = documents(spark, enumerate(texts)).coalesce(2)
    new_disk_bytes()
    scored_df = score_documents(
        docs_df, col("doc_id") % 7 == 2, ContextConfig(bits=0), frequent_bytes=0
    )
    assert scored_df.count() == len(texts)
    assert new_disk_bytes() < 2.5 * sum(map(len, texts))


def test_scores_are_independent_of_block_size(spark, monkeypatch):
    docs_df = edge_case_documents(
        spark, [(100 + seed, prose(seed)) for seed in range(40)]
    ).coalesce(2)
    expected = collect_sorted_rows(
        score_documents(docs_df, col("doc_id") % 3 == 0), *BASE_COLUMNS, "score"
    )
    monkeypatch.setattr("marketframe.llm.blocks._PARCEL_BYTES", 2000)
    monkeypatch.setattr("marketframe.llm.blocks._BLOCK_BYTES", 6000)
    scored_df = score_documents(
        docs_df, col("doc_id") % 3 == 0, ContextConfig(bits=4), frequent_bytes=500
    )
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS, "score") == expected


def test_held_out_text_has_lower_bits_per_byte_than_scrambled_text(spark):
    texts = [prose(seed) for seed in range(300)]
    scrambled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in texts[280:]
    ]
    scored_df = score_documents(
        documents(spark, enumerate(texts + scrambled_texts)),
        col("doc_id") >= 280,
        SMALL_CONTEXTS,
    )
    bits_per_byte = [
        value for _, value in collect_sorted_rows(scored_df, "doc_id", "bits_per_byte")
    ]
    assert max(bits_per_byte[280:300]) < 2.2 and min(bits_per_byte[300:]) > 4


def test_scores_sample_corpus(spark, tables):
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, tables), *BASE_COLUMNS, "bits_per_byte"
    )
    rows = read_sample_rows(tables, "documents", "doc_id", "text")
    assert_base_scores(
        actual, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert np.median([row[6] for row in actual if row[1]]) < 2.6


def test_context_mixing_outperforms_unigram_baseline_on_held_out_documents(
    spark, tables
):
    scored_df = queries.language_model_scores(
        spark, str(Path(tables).with_name("sf0.1"))
    )
    gains = np.subtract(
        *np.transpose(
            collect_sorted_rows(scored_df.filter("held_out"), "score", "base_score")
        )
    )
    assert gains.sum() > 0 and np.mean(gains > 0) > 0.75
