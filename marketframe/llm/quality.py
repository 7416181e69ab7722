"""Evaluate document quality by word count, repetition, and the share of text a line model classifies as content."""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from marketframe.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    to_byte_buffer,
    segment_sums,
    split_words,
)
from marketframe.llm.line_crf import PRIOR_WEIGHTS, LineModel, fit_line_model
from marketframe.llm.tables import bounded_sample, select_id_and_text
from marketframe.operators.partitioning import repartition_if_small

METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    content_chars bigint, boilerplate_lines array<bigint>"""

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Shorter lines without terminal punctuation count as fragments, such as menu entries or captions.
_FRAGMENT_CHARS = 50

SAMPLE_DOCUMENTS = 4000
_SEQUENCE_LINES = 16

# Character classes counted per line. Commas, periods, hyphens and apostrophes are excluded as normal in prose.
_CHARACTER_CLASSES = {
    "symbol": SYMBOLS,
    "punctuation": set(string.punctuation) - set(SYMBOLS) - set(",.-'"),
    "upper": string.ascii_uppercase,
    "digit": string.digits,
}
_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHARACTER_CLASSES.values(), 1):
    _CLASS_OF_BYTE[list(map(ord, _members))] = _number


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, percentage of words in repeated n-grams, and share of characters in content lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


class _LineStats(NamedTuple):
    """Statistics for a batch's non-blank lines: per-text offsets, line numbers in each text, and per-line counts."""

    bounds: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]

    def features(self) -> np.ndarray:
        counts = self.counts
        columns = {
            "bias": np.ones(len(self.numbers)),
            # Cap the word count, since more words than a long sentence add no signal.
            "log_words": np.log(np.minimum(counts["words"], 20)),
            "is_fragment": counts["fragment"],
            # Smooth the denominator so that one capital letter does not inflate a short line's uppercase share.
            **{
                f"{name}_share": counts[name] / (counts["chars"] + 10)
                for name in _CHARACTER_CLASSES
            },
            "repeated_share": counts["repeated"] / counts["words"],
            "is_duplicate": counts["duplicate"],
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode each distinct value as an integer code, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(first << 32 | second)


def _in_repeated_window(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Flag each word in an n-gram that occurs more than once in its text. N-grams are compared exactly."""
    mask = np.zeros(len(words), bool)
    n_ngrams = len(words) - REPEAT_WINDOW + 1
    if n_ngrams < 1:
        return mask
    # The same word gets a different code in each text, so an n-gram that spans two texts never repeats.
    word_codes = _factorize_pairs(text_indices, _factorize(words))
    ngram_codes = word_codes[:n_ngrams]
    for shift in range(1, REPEAT_WINDOW):
        ngram_codes = _factorize_pairs(
            ngram_codes, word_codes[shift : shift + n_ngrams]
        )
    is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
    for shift in range(REPEAT_WINDOW):
        mask[shift : shift + n_ngrams] |= is_repeated
    return mask


def _compute_line_stats(texts: pa.Array) -> _LineStats:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_offsets = lines_by_text.offsets.to_numpy()
    words, word_offsets = split_words(lines)
    nonblank_indices = np.flatnonzero(np.diff(word_offsets))
    text_indices = offsets_to_segment_ids(line_offsets)

    data, byte_offsets = to_byte_buffer(lines)
    byte_classes = _CLASS_OF_BYTE[data]
    classified_positions = np.flatnonzero(byte_classes)
    n_classes = len(_CHARACTER_CLASSES) + 1
    flat_indices = (
        np.searchsorted(byte_offsets, classified_positions, "right") - 1
    ) * n_classes + byte_classes[classified_positions]
    class_counts = (
        np.bincount(flat_indices, minlength=n_classes * len(lines))
        .reshape(-1, n_classes)
        .T[1:]
    )

    line_codes = _factorize_pairs(text_indices, _factorize(lines))
    counts = {
        "words": np.diff(word_offsets),
        "chars": segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        "repeated": segment_sums(
            _in_repeated_window(
                words, offsets_to_segment_ids(word_offsets[line_offsets])
            ),
            word_offsets,
        ),
        "duplicate": np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0,
        **dict(zip(_CHARACTER_CLASSES, class_counts)),
    }
    counts = {name: values[nonblank_indices] for name, values in counts.items()}
    last_words = words.take(word_offsets[nonblank_indices + 1] - 1)
    ends_sentence = pc.match_substring_regex(last_words, "[.!?。][\"'”»)]?$").to_numpy(
        zero_copy_only=False
    )
    counts["fragment"] = ~ends_sentence & (counts["chars"] < _FRAGMENT_CHARS)
    return _LineStats(
        np.searchsorted(nonblank_indices, line_offsets),
        nonblank_indices - line_offsets[text_indices[nonblank_indices]],
        counts,
    )


def _sample_features(texts: pa.Array) -> pa.Array:
    """Return each text's line features, flattened into one list in line order."""
    line_stats = _compute_line_stats(texts)
    return pa.ListArray.from_arrays(
        line_stats.bounds * len(PRIOR_WEIGHTS), line_stats.features().ravel()
    )


def train_line_model(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> LineModel:
    """Fit the line model on at most ``sample_documents`` documents whose ``quality`` in ``labels`` is 1 or 0.

    All their lines are used in order and inherit their document's label. The documents are concatenated and split into
    sequences, so the model also sees label transitions; the last sequence is padded by wrapping around to the start.
    Returns the prior ``LineModel()`` unless the sample has lines of both labels.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled_labels = bounded_sample(valid_labels, "doc_id", sample_documents)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = sampled_docs.select(
        "doc_id",
        "quality",
        apply_text_udf(_sample_features, "text", "array<double>").alias("features"),
    )
    deduplicated = featurized.groupBy(xxhash64("doc_id").alias("draw")).agg(
        F.min(struct("quality", "features"))
    )
    quality, features = (
        deduplicated.toArrow().sort_by("draw").column(1).combine_chunks().flatten()
    )

    n_features = len(PRIOR_WEIGHTS)
    is_content = np.repeat(
        quality.to_numpy() == 1, features.value_lengths().to_numpy() // n_features
    )
    if is_content.all() or not is_content.any():
        return LineModel()
    shape = -(-len(is_content) // _SEQUENCE_LINES), _SEQUENCE_LINES
    return fit_line_model(
        np.resize(features.flatten().to_numpy(), (*shape, n_features)),
        np.resize(is_content, shape),
    )


def compute_quality_metrics(text: Column | str, model: LineModel) -> Column:
    """Return a ``METRICS_SCHEMA`` column. Characters are code points in words; lines are split on LF and 0-indexed."""

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        line_stats = _compute_line_stats(texts)
        is_content = model.decode(line_stats.features(), line_stats.bounds)
        line_metrics = {
            "n_words": line_stats.counts["words"],
            "word_chars": line_stats.counts["chars"],
            "n_symbols": line_stats.counts["symbol"],
            "n_dup_lines": line_stats.counts["duplicate"],
            "n_repeat_words": line_stats.counts["repeated"],
            "content_chars": line_stats.counts["chars"] * is_content,
        }
        boilerplate = pa.ListArray.from_arrays(
            sizes_to_offsets(~is_content)[line_stats.bounds],
            line_stats.numbers[~is_content],
        )
        totals = [
            segment_sums(values, line_stats.bounds) for values in line_metrics.values()
        ]
        return pa.StructArray.from_arrays(
            [*totals, boilerplate], [*line_metrics, "boilerplate_lines"]
        )

    return apply_text_udf(compute_batch_metrics, text, METRICS_SCHEMA)


def _apply_quality_rules(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    content_share = coalesce(
        try_divide(metrics["content_chars"], metrics["word_chars"]), lit(0.0)
    )
    return {
        "base_failed": base_failed,
        "content_share": content_share,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
    }


def evaluate_quality(
    docs: DataFrame,
    model: LineModel = LineModel(),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, the ``METRICS_SCHEMA`` columns, ``base_failed``, ``content_share`` and ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive. Null, empty and blank texts have zero counts and
    fail; long texts are decoded in full. Rows are processed independently, so null ids and duplicate rows each get a
    result, and empty input gives empty output. Other columns are ignored.
    """
    doc_metrics = select_id_and_text(docs).select(
        "doc_id", compute_quality_metrics("text", model).alias("measures")
    )
    rule_results = _apply_quality_rules(col("measures"), rules)
    return doc_metrics.select(
        "doc_id",
        "measures.*",
        *(value.alias(name) for name, value in rule_results.items()),
    )


def drop_low_quality(
    docs: DataFrame,
    model: LineModel = LineModel(),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns regardless of name."""
    return repartition_if_small(docs, "doc_id").filter(
        _apply_quality_rules(compute_quality_metrics("text", model), rules)["kept"]
    )
