"""NumPy inference for exported price and direction networks on one task's batch of sequences.

An LSTM layer (Hochreiter and Schmidhuber, 1997; gates in the order input, forget, cell, output) feeds a dense ReLU
layer and a linear head, whose first output is the price and whose others are class logits. Internally, arrays have
shape (step, unit, sample), which keeps each gate contiguous.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from marketframe.models.base import Weights

# Process sequences in chunks of this many steps, so memory use does not grow with sequence length.
_CHUNK_STEPS = 64


def _advance_state(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Run the LSTM over ``inputs`` and return the updated hidden and cell state."""
    hidden, cell = state
    # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so a single tanh call computes all four gates.
    scale = np.repeat([0.5, 0.5, 1.0, 0.5], len(hidden))[:, None]
    recurrent = scale * weights["recurrent_kernel"].T
    shift = 1 - scale
    for gates in scale * (
        weights["input_kernel"].T @ inputs + weights["gate_bias"][:, None]
    ):
        input_gate, forget_gate, candidate, output_gate = (
            np.tanh(gates + recurrent @ hidden) * scale + shift
        ).reshape(4, *cell.shape)
        cell = forget_gate * cell + input_gate * candidate
        hidden = output_gate * np.tanh(cell)
    return np.stack([hidden, cell])


def _compute_final_hidden_state(
    weights: Weights, chunks: list[np.ndarray]
) -> np.ndarray:
    """Return each sample's hidden state after the last chunk.

    The state converges over long padding. A converged sample skips any chunk that repeats its previous inputs,
    since they would leave its state unchanged.
    """
    prev_state = state = np.zeros(
        (2, len(weights["recurrent_kernel"]), chunks[0].shape[2])
    )
    tolerance = 4 * np.finfo(state.dtype).eps
    for prev_inputs, inputs in zip([None, *chunks], chunks):
        active = np.ones(state.shape[2], bool)
        if prev_inputs is not None and prev_inputs.shape == inputs.shape:
            converged = np.isclose(prev_state, state, tolerance, tolerance).all(
                axis=(0, 1)
            )
            active = (prev_inputs != inputs).any(axis=(0, 1)) | ~converged
        prev_state, state = state, state.copy()
        if active.any():
            state[..., active] = _advance_state(
                weights, inputs.compress(active, -1), prev_state.compress(active, -1)
            )
    return state[0].T


def predict_per_network(
    networks: Iterable[Weights], x: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each network's predicted prices and class probabilities for ``x`` of shape (sample, step, feature)."""
    chunks = np.split(
        np.ascontiguousarray(x.transpose(1, 2, 0)),
        range(_CHUNK_STEPS, x.shape[1], _CHUNK_STEPS),
    )
    for weights in networks:
        dense = np.maximum(
            _compute_final_hidden_state(weights, chunks) @ weights["dense_kernel"]
            + weights["dense_bias"],
            0,
        )
        outputs = dense @ weights["head_kernel"] + weights["head_bias"]
        exp_logits = np.exp(outputs[:, 1:] - outputs[:, 1:].max(axis=1, keepdims=True))
        yield outputs[:, 0], exp_logits / exp_logits.sum(axis=1, keepdims=True)
