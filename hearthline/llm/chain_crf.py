"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences.

Based on Lafferty, McCallum and Pereira (2001); training on partially labelled sequences follows
Tsuboi et al. (2008). Sequences are ragged arrays, processed together one timestep at a time.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

_NUM_ITERATIONS = 80
_LEARNING_RATE = 0.3
_MOMENTUM = 0.8
_SECOND_MOMENT_DECAY = 0.9
_L2_PENALTY = 0.1
_MASKED_SCORE = -1e4


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` score label 1 against label 0; ``transitions[a, b]`` scores ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that Viterbi decoding labels 1. Ties resolve to 1."""
        best_scores = self._emissions(features)
        timestep_indices = _indices_by_timestep(offsets)
        backpointers = np.zeros(best_scores.shape, bool)
        for idx in timestep_indices:
            path_scores = best_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = path_scores[:, 1] >= path_scores[:, 0]
            best_scores[idx] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = (best_scores[:, 1] >= best_scores[:, 0]).astype(np.int8)
        for idx in reversed(timestep_indices):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels.astype(bool)

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights, then the transitions."""
        unclamped = self._emissions(features)
        clamped = unclamped + _MASKED_SCORE * np.stack(
            [labels == 1, labels == 0], axis=1
        )
        (clamped_marginals, clamped_counts), (unclamped_marginals, unclamped_counts) = (
            self._expectations(emissions, offsets) for emissions in (clamped, unclamped)
        )
        return np.append(
            (clamped_marginals - unclamped_marginals) @ features,
            clamped_counts - unclamped_counts,
        )

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.zeros(len(features)), features @ self.weights], axis=1)

    def _expectations(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute label 1 marginals and expected transition counts with forward-backward."""
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        timestep_indices = _indices_by_timestep(offsets)
        transition_counts = np.zeros((2, 2))
        for idx in timestep_indices:
            path_scores = forward[idx - 1, :, None] + self.transitions
            forward[idx] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for idx in reversed(timestep_indices):
            path_scores = (
                self.transitions + (emissions[idx] + backward[idx])[:, None, :]
            )
            backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
            log_normalizer = np.logaddexp(*(forward[idx] + backward[idx]).T)
            transition_counts += np.exp(
                forward[idx - 1, :, None] + path_scores - log_normalizer[:, None, None]
            ).sum(axis=0)
        log_score_0, log_score_1 = (forward + backward).T
        return (
            np.exp(log_score_1 - np.logaddexp(log_score_0, log_score_1)),
            transition_counts,
        )


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    prior_weights: np.ndarray,
) -> ChainCrf:
    """Fit a CRF to labels that are 0, 1 or ``UNLABELLED``, using Adam-style gradient ascent.

    Weights are initialized to ``prior_weights`` and regularized toward them with an L2 penalty.
    """
    prior = np.append(prior_weights, np.zeros(4))
    parameters = prior.copy()
    model = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(_NUM_ITERATIONS):
        gradient = model.gradient(features, labels, offsets) - _L2_PENALTY * (
            parameters - prior
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
        # The model's arrays are views of the parameters, so this updates the model in place.
        parameters += (
            _LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    return model


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the flat indices of all sequences' elements at each timestep after the first."""
    lengths = np.diff(offsets)
    starts_by_length = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        starts_by_length[:count] + timestep
        for timestep, count in enumerate(active_counts[1:-1], 1)
    ]
