"""A linear-chain conditional random field (CRF) that labels each line of a text as content or boilerplate.

The score of a label sequence is the weighted feature sum of its content lines, plus a transition weight for each pair
of adjacent lines with the same label. With two labels, this is equivalent to the general model up to a constant.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Feature weights before training; positive values favour content. The *_share features range from 0 to 1.
PRIOR_WEIGHTS = {
    "bias": 0.5,
    "log_words": 0.6,
    "is_fragment": -2.5,
    "symbol_share": -30.0,
    "punctuation_share": -10.0,
    "upper_share": -7.0,
    "digit_share": -8.0,
    "repeated_share": -4.0,
    "is_duplicate": -1.0,
}


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature ``weights`` in ``PRIOR_WEIGHTS`` order, and a self-transition weight for each label."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    stay_boilerplate: float = 1.5
    stay_content: float = 1.5

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of content lines by Viterbi decoding. ``offsets`` delimit the lines of each text."""
        scores = (features * self.weights).sum(axis=1).tolist()
        bounds = offsets.tolist()
        labels = [
            label
            for start, end in zip(bounds, bounds[1:])
            for label in self._viterbi(scores[start:end])
        ]
        return np.array(labels, bool)

    def _viterbi(self, scores: Sequence[float]) -> list[bool]:
        """Decode one text, tracking only the best-path margin of content over boilerplate. Ties go to content."""
        margins: list[float] = []
        incoming_margin = 0.0
        for score in scores:
            margin = score + incoming_margin
            margins.append(margin)
            incoming_margin = max(margin + self.stay_content, 0.0) - max(
                margin, self.stay_boilerplate
            )
        labels, transition_bias = [], 0.0
        for margin in reversed(margins):
            labels.append(margin + transition_bias >= 0)
            transition_bias = (
                self.stay_content if labels[-1] else -self.stay_boilerplate
            )
        return labels[::-1]


def compute_expected_counts(features: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Compute each parameter's expected count by forward-backward over ``features`` (sequence, line, feature)."""
    scores = features @ parameters[:-2]
    emissions = np.stack([np.zeros_like(scores), scores], axis=2)
    transitions = np.diag(parameters[-2:])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for t in range(1, emissions.shape[1]):
        forward[:, t] += np.logaddexp(
            forward[:, t - 1, :1] + transitions[0],
            forward[:, t - 1, 1:] + transitions[1],
        )
        next_scores = emissions[:, -t] + backward[:, -t]
        backward[:, -t - 1] = np.logaddexp(
            next_scores[:, :1] + transitions[0], next_scores[:, 1:] + transitions[1]
        )
    log_z = np.logaddexp(forward[:, -1:, :1], forward[:, -1:, 1:])
    content_probs = np.exp(forward + backward - log_z)[:, :, 1]
    transition_probs = np.exp(
        forward[:, :-1] + parameters[-2:] + (emissions + backward)[:, 1:] - log_z
    )
    return np.append(
        np.tensordot(content_probs, features, 2), transition_probs.sum(axis=(0, 1))
    )


def fit_line_model(
    features: np.ndarray, is_content: np.ndarray, steps: int = 200
) -> LineModel:
    """Fit a MAP estimate to labelled sequences of equal length, with a Gaussian prior centred on ``LineModel()``.

    Each weight's prior standard deviation is its magnitude (at least 1), and a feature that never occurs keeps its
    prior weight. Gradient steps are preconditioned by a curvature bound and use Nesterov momentum.
    """
    prior = LineModel()
    prior_mean = np.array([*prior.weights, prior.stay_boilerplate, prior.stay_content])
    penalty = 1 / np.maximum(np.abs(prior_mean), 1) ** 2
    same_label = is_content[:, 1:] == is_content[:, :-1]
    transition_counts = [
        (same_label & ~is_content[:, 1:]).sum(),
        (same_label & is_content[:, 1:]).sum(),
    ]
    observed_counts = np.append(features[is_content].sum(axis=0), transition_counts)

    line_features = features.reshape(-1, features.shape[2])
    curvature = np.diag(
        np.append(np.zeros(line_features.shape[1]), [len(line_features)] * 2) + penalty
    )
    curvature[:-2, :-2] += line_features.T @ line_features
    parameters = prior_mean
    velocity = np.zeros_like(prior_mean)
    for _ in range(steps):
        lookahead = parameters + 0.9 * velocity
        gradient = (
            observed_counts
            - compute_expected_counts(features, lookahead)
            - penalty * (lookahead - prior_mean)
        )
        velocity = 0.9 * velocity + np.linalg.solve(curvature, gradient)
        parameters = parameters + velocity
    return LineModel(tuple(parameters[:-2].tolist()), *parameters[-2:].tolist())
