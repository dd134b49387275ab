"""A linear-chain conditional random field, vectorised over sequences concatenated into one array."""

from typing import NamedTuple

import numpy as np

from gradehouse.llm.arrays import lengths_to_offsets, segment_positions
from gradehouse.llm.optimiser import minimise

_LEARNING_RATE = 0.1


def _softmax(scores: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


class SequenceBatch:
    """A batch of sequences of the given lengths. `steps[t]` indexes all items at position t + 1, to vectorise each step."""

    def __init__(self, lengths: np.ndarray):
        positions = segment_positions(lengths)
        self.steps = np.split(
            np.argsort(positions, kind="stable"),
            lengths_to_offsets(np.bincount(positions))[1:-1],
        )[1:]
        self.followers = np.flatnonzero(positions)


class ChainCrf(NamedTuple):
    """CRF emission (feature-to-label) and transition (label-to-label) weights."""

    emission: np.ndarray
    transition: np.ndarray

    def _forward_backward(
        self, scores: np.ndarray, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log scores per item and label: forward (up to and including the item) and backward (after it)."""
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for indices in batch.steps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1].T[:, :, None] + self.transition[:, None]
            )
        for indices in reversed(batch.steps):
            next_scores = (scores[indices] + backward[indices]).T
            backward[indices - 1] = np.logaddexp.reduce(
                next_scores[:, :, None] + self.transition.T[:, None]
            )
        return forward, backward

    def marginals(self, features: np.ndarray, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability of each label at each item, given its whole sequence."""
        forward, backward = self._forward_backward(features @ self.emission, batch)
        return _softmax(forward + backward, 1)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, batch: SequenceBatch
    ) -> "ChainCrf":
        """Compute the gradients of the negative log-likelihood: expected counts minus observed counts."""
        scores = features @ self.emission
        next_indices = batch.followers
        forward, backward = self._forward_backward(scores, batch)
        observed = np.eye(len(self.transition))[labels]
        pairwise_marginals = _softmax(
            forward[next_indices - 1, :, None]
            + self.transition
            + (scores + backward)[next_indices, None],
            (1, 2),
        )
        return ChainCrf(
            features.T @ (_softmax(forward + backward, 1) - observed),
            pairwise_marginals.sum(axis=0)
            - observed[next_indices - 1].T @ observed[next_indices],
        )


def train_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    num_labels: int,
    emission_penalty: float,
    transition_penalty: float,
    num_steps: int,
) -> ChainCrf:
    """Train a CRF by maximising the mean log-likelihood per sequence, with L2 penalties on both weight matrices."""
    model = ChainCrf(
        np.zeros((features.shape[1], num_labels)), np.zeros((num_labels, num_labels))
    )
    batch = SequenceBatch(lengths)

    def compute_regularised_gradients() -> list[np.ndarray]:
        param_groups = zip(
            model.gradients(features, labels, batch),
            model,
            (emission_penalty, transition_penalty),
        )
        return [
            gradient / len(lengths) + penalty * weights
            for gradient, weights, penalty in param_groups
        ]

    if len(lengths):
        minimise(model, compute_regularised_gradients, num_steps, _LEARNING_RATE)
    return model
