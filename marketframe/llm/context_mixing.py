"""Bitwise coding cost of texts under online logistic mixing of several predictors.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). The predictors' logits are
summed using one of several weight sets, selected by a gate: which nibble is being coded, and how many of its contexts
occur in the corpus. An adaptive map then adds a correction learned from mixed logits of similar value.
The weights and map are updated online from previously coded bits only, so the costs correspond to a valid probability
distribution. Every text starts from the same state, so its cost is independent of the other texts being scored.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.llm.bit_predictors import (
    LOGIT_STEP,
    Buckets,
    ContextConfig,
    PredictorTables,
    lookup_path_logits,
    extract_ngrams,
)
from marketframe.llm.blocks import BlockedDataset, Lookup, with_lookups

# Number of bytes between state updates.
STEP_BYTES = 128
WEIGHT_RATE, MAP_RATE = 0.002, 0.006

_MAX_LOGIT = 12
_MAX_WEIGHT, _MAX_CORRECTION = 2.0, 3.0

# Texts of similar length are batched, one per vector lane, to amortize the overhead of each array operation.
_MAX_LANES = 256
_GROUP_BYTES = 16 << 20

_BIT_IN_NIBBLE = np.array([3, 2, 1, 0], np.uint8)[:, None]


def initial_weights(n_contexts: int) -> np.ndarray:
    """Return weights indexed by (context, known context count). With k known contexts, the first k have equal weight."""
    return np.triu(np.ones((n_contexts, n_contexts + 1)), 1) / np.maximum(
        np.arange(n_contexts + 1), 1
    )


class ContextMixer:
    """Computes coding costs from its stored frequent buckets and the rare buckets passed with each call."""

    def __init__(self, frequent: Buckets, config: ContextConfig = ContextConfig()):
        self._frequent, self._contexts = frequent, config

    def code(self, texts: pa.Array, *rare: Buckets) -> pa.StructArray:
        """Return each text's cost in ``bits`` and length in ``bytes``, including the end marker."""
        ngrams = extract_ngrams(texts, self._contexts)
        logits = lookup_path_logits(ngrams, self._contexts, [self._frequent, *rare])
        lengths = np.diff(ngrams.bounds)
        bits = np.zeros(len(texts))
        for lanes in _lane_groups(lengths):
            n_steps = -(-lengths[lanes[0]] // STEP_BYTES)
            padded = np.zeros((len(lanes), n_steps * STEP_BYTES), np.int32)
            for row, text_index in zip(padded, lanes):
                row[: lengths[text_index]] = ngrams.numbers[
                    ngrams.bounds[text_index] : ngrams.bounds[text_index + 1]
                ]
            bits[lanes] = self._code_lanes(padded, lengths[lanes], ngrams.byte, logits)
        return pa.StructArray.from_arrays([bits, lengths], ["bits", "bytes"])

    def _code_lanes(
        self,
        padded: np.ndarray,
        lengths: np.ndarray,
        ngram_bytes: np.ndarray,
        logits: np.ndarray,
    ) -> np.ndarray:
        """Return the bit cost of each row of n-gram IDs, given longest first. Nibble arrays are (nibble, lane, byte)."""
        n_lanes = len(lengths)
        n_contexts = self._contexts.count
        weights = np.tile(initial_weights(n_contexts), 2 * n_lanes).astype(np.float32)
        corrections = np.zeros(n_lanes * (2 * _MAX_LOGIT + 1), np.float32)
        nats = np.zeros(n_lanes)

        for start in range(0, padded.shape[1], STEP_BYTES):
            lanes = np.flatnonzero(lengths > start)[:, None]
            ngram_ids = (
                padded[: len(lanes), start : start + STEP_BYTES].astype(np.intp).ravel()
            )
            byte = ngram_bytes.take(ngram_ids)
            shape = (2, len(lanes), STEP_BYTES)
            inputs = np.ascontiguousarray(
                logits.take(ngram_ids, axis=0, mode="clip")
                .reshape(len(ngram_ids), -1)
                .T
            )
            inputs = inputs.astype(np.float32).reshape(4, n_contexts, -1)

            n_known = (
                (inputs[0] != 0)
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
                .reshape(shape)
            )
            gate = (
                (2 * lanes + np.arange(2)[:, None, None]) * (n_contexts + 1) + n_known
            ).ravel()
            mixed = np.einsum(
                "bcn,cn->bn",
                inputs,
                (weights * np.float32(LOGIT_STEP)).take(gate, axis=1, mode="clip"),
            )
            np.clip(mixed, -_MAX_LOGIT, _MAX_LOGIT, out=mixed)
            map_offsets = (lanes * (2 * _MAX_LOGIT + 1) + _MAX_LOGIT).astype(np.float32)
            map_indices = (
                (np.rint(mixed).reshape(4, *shape) + map_offsets)
                .astype(np.intp)
                .reshape(4, -1)
            )
            mixed += corrections.take(map_indices, mode="clip")

            # P(bit = 1) is (1 + tanh(mixed / 2)) / 2. The error is zeroed past a text's end, so padding adds no cost.
            sign = (
                (np.concatenate([byte >> 4, byte]) >> _BIT_IN_NIBBLE & 1).view(np.int8)
                * 2
                - 1
            ).astype(np.float32)
            error = (sign - np.tanh(mixed * 0.5)) * 0.5
            partial_lanes = np.s_[
                np.count_nonzero(lengths >= start + STEP_BYTES) : len(lanes)
            ]
            error.reshape(4, *shape)[:, :, partial_lanes] *= (
                start + np.arange(STEP_BYTES) < lengths[partial_lanes, None]
            )
            high_prob, low_prob = (
                (1 - np.abs(error)).prod(axis=0).reshape(shape).astype(np.float64)
            )
            nats[: len(lanes)] -= np.log(high_prob * low_prob).sum(axis=1)

            # The gate rarely changes between consecutive bytes, so pre-aggregate the gradients over each run.
            run_starts = np.flatnonzero(np.append(True, gate[1:] != gate[:-1]))
            for weight_row, gradient in zip(
                weights,
                np.add.reduceat(
                    np.einsum("bcn,bn->cn", inputs, error), run_starts, axis=1
                ),
            ):
                weight_row += (
                    WEIGHT_RATE
                    * LOGIT_STEP
                    * np.bincount(gate[run_starts], gradient, len(weight_row))
                )
            np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
            corrections += MAP_RATE * np.bincount(
                map_indices.ravel(), error.ravel(), len(corrections)
            )
            np.clip(corrections, -_MAX_CORRECTION, _MAX_CORRECTION, out=corrections)
        return nats / np.log(2)


def _lane_groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        n_lanes = int(np.clip(_GROUP_BYTES // lengths[remaining[0]], 1, _MAX_LANES))
        yield remaining[:n_lanes]
        remaining = remaining[n_lanes:]


def with_coding_cost(
    blocks: BlockedDataset,
    predictors: PredictorTables,
    config: ContextConfig = ContextConfig(),
    **extra_lookups: Lookup
) -> DataFrame:
    """Return the rows with ``text`` replaced by ``cost`` (from ``ContextMixer.code``) and any extra lookup columns.

    The predictors must have been fitted on the same blocks, with texts that are only being scored marked as held out.
    """
    frequent = blocks.parcels.sparkSession.sparkContext.broadcast(
        tuple(predictors.frequent)
    )

    def build_scorer(responses: pa.Table) -> Callable[[pa.Array], pa.Array]:
        mixer = ContextMixer(Buckets(*frequent.value), config)
        rare = Buckets.of(*responses.columns)
        return lambda texts: mixer.code(texts, rare)

    return with_lookups(
        blocks,
        cost=Lookup(predictors.rare, build_scorer, "bits double, bytes bigint"),
        **extra_lookups
    )
