"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each item is a row of feature indices. The score of a label sequence is the sum of the feature
weights of the items labelled 1, plus a transition weight for each pair of adjacent labels.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights`` indexed by feature and ``transitions`` by (previous, next) label."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode the sequences delimited by ``offsets``. Ties resolve to label 1."""
        emission_scores = self.weights[features].sum(axis=1).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = []
        for start, end in pairwise(offsets.tolist()):
            score_0 = 0.0
            score_1 = emission_scores[start]
            backpointers = []
            for emission_score in emission_scores[start + 1 : end]:
                to_0 = (score_0 + trans_00, score_1 + trans_10)
                to_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                score_0 = max(to_0)
                score_1 = max(to_1) + emission_score
            path = [score_1 >= score_0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal probability of label 1 and the expected transition counts.

        Uses the forward-backward algorithm, vectorised across sequences.
        """
        emission_scores = self.weights[features].sum(axis=1)
        emission = np.exp(
            -np.logaddexp(0, np.stack([emission_scores, -emission_scores], axis=1))
        )
        transition_potentials = np.exp(self.transitions)
        lengths = np.diff(offsets)
        indices_by_step = [
            offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
        ]
        forward = emission.copy()
        backward = np.ones_like(emission)
        for idx in indices_by_step:
            forward[idx] = _normalise_rows(
                forward[idx - 1] @ transition_potentials * emission[idx]
            )
        transition_counts = np.zeros((2, 2))
        for idx in reversed(indices_by_step):
            weighted_backward = emission[idx] * backward[idx]
            message = weighted_backward @ transition_potentials.T
            backward[idx - 1] = _normalise_rows(message)
            normaliser = (forward[idx - 1] * message).sum(axis=1, keepdims=True)
            transition_counts += (
                (forward[idx - 1] / normaliser).T
                @ weighted_backward
                * transition_potentials
            )
        return _normalise_rows(forward * backward)[:, 1], transition_counts


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_steps: int = 120,
    l2: float = 0.5,
) -> ChainCrf:
    """Maximise the L2-regularised likelihood of ``labels``. Empty input gives zero weights.

    Each parameter's step size grows while its gradient keeps its sign and is halved when the sign
    flips (Riedmiller and Braun, "RPROP", 1993), which suits both common and rare features.
    """
    parameters = np.zeros(n_features + 4)
    step_sizes = np.full(n_features + 4, 0.1)
    direction = 0
    model = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
    if not len(features):
        return model
    next_idx = np.delete(np.arange(len(features)), offsets[:-1])
    observed_transitions = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=4
    )
    for _ in range(n_steps):
        marginals, expected_transitions = model.expectations(features, offsets)
        residuals = np.repeat(labels - marginals, features.shape[1])
        feature_gradient = np.bincount(features.ravel(), residuals, n_features)
        gradient = (
            np.append(
                feature_gradient, observed_transitions - expected_transitions.ravel()
            )
            - l2 * parameters
        )
        sign_agreement = gradient * direction
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        direction = np.sign(gradient) * (sign_agreement >= 0)
        parameters += step_sizes * direction
    return model


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
