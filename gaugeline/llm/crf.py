"""A linear-chain conditional random field (CRF) with boolean labels and named binary features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

Features = Sequence[str]
Chain = Sequence[tuple[Features, bool]]

# Longer chains are split into chunks for training, so that they all fit in one matrix.
_CHUNK_LENGTH = 64
_SCORE_LIMIT = 40.0


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of the feature `weights` of the items labelled true, plus
    `transitions[previous][current]` for each pair of adjacent labels.
    """

    weights: dict[str, float]
    transitions: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, chains: Iterable[Chain], l2_penalty: float = 0.3, steps: int = 150
    ) -> ChainCrf:
        """Use Adam to maximise the conditional log-likelihood minus `l2_penalty` times half the squared weights."""
        chunks = [
            chain[start : start + _CHUNK_LENGTH]
            for chain in chains
            for start in range(0, len(chain), _CHUNK_LENGTH)
        ]
        mask, labels = np.zeros((2, _CHUNK_LENGTH, len(chunks)), bool)
        feature_to_id = {}
        flat_indices = []
        feature_ids = []
        for column, chunk in enumerate(chunks):
            for row, (names, label) in enumerate(chunk):
                mask[row, column], labels[row, column] = True, label
                feature_ids += [
                    feature_to_id.setdefault(name, len(feature_to_id)) for name in names
                ]
                flat_indices += [row * len(chunks) + column] * len(names)
        flat_indices = np.array(flat_indices, np.int64)
        feature_ids = np.array(feature_ids, np.int64)
        observed_transitions = np.bincount(
            (2 * labels[:-1] + labels[1:])[mask[1:]], minlength=4
        )

        params, moment1, moment2 = np.zeros((3, len(feature_to_id) + 4))
        for step in range(1, steps + 1):
            scores = np.bincount(
                flat_indices, params.take(feature_ids), mask.size
            ).reshape(mask.shape)
            marginals, expected_transitions = compute_marginals(
                scores, mask, params[-4:].reshape(2, 2)
            )
            feature_gradient = np.bincount(
                feature_ids, (marginals - labels).take(flat_indices), len(feature_to_id)
            )
            gradient = (
                np.append(
                    feature_gradient,
                    expected_transitions.ravel() - observed_transitions,
                )
                + l2_penalty * params
            )
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            params -= (
                0.3 * (1 - step / (steps + 1)) * moment1 / (np.sqrt(moment2) + 1e-8)
            )
        return cls(
            dict(zip(feature_to_id, params.tolist())),
            params[-4:].reshape(2, 2).tolist(),
        )

    def decode(self, items: Iterable[Features]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to false."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        scores = [sum(map(self.weights.get, names, repeat(0.0))) for names in items]
        if not scores:
            return []
        best_false = 0.0
        best_true = scores[0]
        backpointers = []
        for score in scores[1:]:
            false_scores = (best_false + stay_false, best_true + to_false)
            true_scores = (best_false + to_true, best_true + stay_true)
            backpointers.append(
                (false_scores[1] > false_scores[0], true_scores[1] > true_scores[0])
            )
            best_false = max(false_scores)
            best_true = max(true_scores) + score
        labels = [best_true > best_false]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def compute_marginals(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of being true, and the expected count of each transition.

    Each column holds one chain. Uses the forward-backward algorithm, with each message stored as
    the odds of true to false.
    """
    factors = np.exp(transitions)
    (stay_false, to_true), (to_false, stay_true) = factors
    odds = np.exp(scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT))
    forward, backward = odds.copy(), odds.copy()
    for row in range(1, len(scores)):
        forward[row] *= (to_true + forward[row - 1] * stay_true) / (
            stay_false + forward[row - 1] * to_false
        )
    for row in range(len(scores) - 1, 0, -1):
        message = (to_false + backward[row] * stay_true) / (
            stay_false + backward[row] * to_true
        )
        backward[row - 1] *= np.where(mask[row], message, 1)

    alpha = forward[:-1][mask[1:]]
    beta = backward[1:][mask[1:]]
    scale = 1 / (stay_false + to_true * beta + alpha * (to_false + stay_true * beta))
    expected_counts = factors * [
        [scale.sum(), (scale * beta).sum()],
        [(scale * alpha).sum(), (scale * alpha * beta).sum()],
    ]
    marginal_odds = forward * backward / odds
    return mask * marginal_odds / (1 + marginal_odds), expected_counts
