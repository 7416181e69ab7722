"""Test quality metrics against a Python reference, and the line model against brute force and held-out labels."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from marketframe.llm import quality, queries
from marketframe.llm.line_crf import (
    PRIOR_WEIGHTS,
    LineModel,
    compute_expected_counts,
    fit_line_model,
)
from marketframe.llm.quality import drop_low_quality, evaluate_quality, train_line_model
from marketframe.llm.tables import CORPUS_TABLE_SCHEMAS, read_corpus_table
from tests.building import table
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

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A", "é|", "\n", "\n", "\r", "\xa0"]
    extra_rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(100, 2000)
    ]
    quality_df = evaluate_quality(edge_case_documents(spark, extra_rows))
    assert collect_sorted_rows(quality_df, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*row) for row in EDGE_CASE_ROWS + extra_rows
    )


def test_counts_match_reference_on_sample_corpus(spark, tables):
    actual = collect_sorted_rows(
        queries.document_quality(spark, tables), *COUNT_COLUMNS, "kept"
    )
    texts = read_sample_rows(tables, "documents", "doc_id", "text")
    assert [row[:-1] for row in actual] == sorted(
        reference_counts(*row) for row in texts
    )
    assert {row[-2:] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def feature_counts(features: np.ndarray, labels: tuple) -> np.ndarray:
    """Return the feature and transition counts for a label sequence, one per model parameter."""
    transitions = Counter(pairwise(labels))
    return np.append(
        features[list(labels)].sum(axis=0),
        [transitions[False, False], transitions[True, True]],
    )


@pytest.mark.parametrize("n_lines", [1, 2, 7])
def test_decoding_and_expected_counts_match_brute_force(n_lines):
    rng = np.random.default_rng(n_lines)
    label_sequences = list(product([False, True], repeat=n_lines))
    for _ in range(30):
        features, parameters = rng.normal(size=(n_lines, 3)), rng.normal(size=5)
        counts = np.array(
            [feature_counts(features, labels) for labels in label_sequences]
        )
        potentials = np.exp(counts @ parameters)
        decoded = LineModel(tuple(parameters[:3]), *parameters[3:]).decode(
            features, np.array([0, 0, n_lines])
        )
        assert tuple(decoded) == label_sequences[potentials.argmax()]
        np.testing.assert_allclose(
            compute_expected_counts(features[None], parameters),
            potentials @ counts / potentials.sum(),
        )


def test_training_can_override_prior():
    rng = np.random.default_rng(0)
    is_content = np.repeat(rng.random((60, 3)) < 0.5, 4, axis=1)
    features = np.zeros((*is_content.shape, len(PRIOR_WEIGHTS)))
    features[..., 0], features[..., -1] = 1, is_content
    held_out_features = features[40:].reshape(-1, len(PRIOR_WEIGHTS))
    offsets = np.arange(21) * 12
    model = fit_line_model(features[:40], is_content[:40])
    assert (model.decode(held_out_features, offsets) == is_content[40:].ravel()).all()
    assert (
        LineModel().decode(held_out_features, offsets) == is_content[40:].ravel()
    ).mean() < 0.6


def test_model_predicts_held_out_labels(spark, tables):
    docs, labels = (
        read_corpus_table(spark, tables, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    model = train_line_model(docs, labels.filter(~is_held_out), sample_documents=150)
    assert (
        LineModel()
        != model
        == train_line_model(docs.repartition(7), labels.filter(~is_held_out), 150)
    )
    quality_df = (
        evaluate_quality(docs, model)
        .join(labels.filter(is_held_out), "doc_id")
        .filter(~col("base_failed"))
    )
    low_quality, high_quality = collect_sorted_rows(
        quality_df.groupBy("quality").agg(avg(col("kept").cast("int"))), "*"
    )
    assert low_quality[1] < 0.05 and high_quality[1] > 0.98


def test_training_uses_all_lines_of_sampled_document_in_order(spark, monkeypatch):
    lines = [line for i in range(20) for line in (prose(i, 20), f"Menu {i}")]
    docs = documents(spark, [(1, "\n".join(lines)), (2, prose(99, 20))])
    monkeypatch.setattr(quality, "fit_line_model", lambda *args: args)
    features, is_content = train_line_model(
        docs, table(spark, CORPUS_TABLE_SCHEMAS["labels"], [(1, 0), (2, 1)])
    )
    is_fragment = features[~is_content][:, list(PRIOR_WEIGHTS).index("is_fragment")]
    assert is_fragment[:40].tolist() == [0, 1] * 20 and is_content.any()


def test_ambiguous_lines_use_context_and_documents_are_filtered_by_content_share(spark):
    menu = [f"HOME {i} | SHOP {i} | CART {i}" for i in range(60)]
    texts = [
        [*menu[:2], "More", *menu[2:4], prose(1, 60), "Then", prose(2, 60)],
        [*menu, prose(3, 60)],
    ]
    quality_df = evaluate_quality(documents(spark, enumerate(map("\n".join, texts))))
    assert collect_sorted_rows(
        quality_df, "doc_id", "boilerplate_lines", "base_failed", "kept"
    ) == [
        (0, [0, 1, 2, 3, 4], False, True),
        (1, list(range(60)), False, False),
    ]


def test_quality_filter_leaves_retained_rows_unchanged(spark):
    docs = edge_case_documents(spark)
    filtered_df = drop_low_quality(docs)
    assert collect_sorted_rows(filtered_df, "*") == [
        row for row in collect_sorted_rows(docs, "*") if len(split_words(row[1])) >= 50
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(8, 1), (8, 1), (7, 1), (9, 1), (None, 0), (2, None), (-3, 0), (99, 0)]],
)
def test_training_falls_back_to_prior_when_a_class_has_no_lines(spark, labels):
    assert (
        train_line_model(
            edge_case_documents(spark),
            table(spark, CORPUS_TABLE_SCHEMAS["labels"], labels),
        )
        == LineModel()
    )


def test_empty_input_or_null_text_retains_no_documents(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, [(1, None)])),
        "n_words",
        "content_share",
        "kept",
    ) == [(0, 0, False)]
