"""A linear-chain conditional random field with two labels, 0 and 1 (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from civiclake.llm.arrays import concat_ranges


class LinearChainCRF(NamedTuple):
    """Binary CRF. `features @ weights` is the emission score of label 1; `transitions[a, b]` scores b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 1.0,
        num_iterations: int = 120,
    ) -> LinearChainCRF:
        """Maximize the L2-regularized likelihood with Rprop. `offsets` delimits the concatenated sequences."""
        labels = labels.astype(np.int64)
        timesteps = concat_ranges(0, np.diff(offsets))
        indices_by_timestep = [
            np.flatnonzero(timesteps == t)
            for t in range(1, timesteps.max(initial=0) + 1)
        ]
        non_initial = np.flatnonzero(timesteps)
        observed_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )
        parameters = np.zeros(features.shape[1] + 4)
        step_sizes = np.full_like(parameters, 0.1)
        direction = np.zeros_like(parameters)
        for _ in range(num_iterations):
            marginals, expected_counts = cls._of(parameters).expectations(
                features, indices_by_timestep
            )
            gradient = (
                np.append(
                    (labels - marginals) @ features,
                    observed_counts - expected_counts.ravel(),
                )
                - l2_penalty * parameters
            )
            # Rprop: grow each step size while its gradient keeps the same sign, and halve it when the sign flips.
            sign_agreement = np.sign(gradient) * direction
            step_sizes *= np.select(
                [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1
            )
            direction = np.where(sign_agreement < 0, 0, np.sign(gradient))
            parameters += direction * step_sizes
        return cls._of(parameters)

    @classmethod
    def _of(cls, parameters: np.ndarray) -> LinearChainCRF:
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def expectations(
        self, features: np.ndarray, indices_by_timestep: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each item's marginal probability of label 1 and the expected transition counts.

        `indices_by_timestep` groups item indices by position within their sequence, starting at the second position.
        """
        positive_probs = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
        emissions = np.stack([1 - positive_probs, positive_probs], axis=1)
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        expected_counts = np.zeros((2, 2))
        for indices in indices_by_timestep:
            forward[indices] = _normalize_rows(
                forward[indices - 1] @ exp_transitions * emissions[indices]
            )
        for indices in reversed(indices_by_timestep):
            prev_forward = forward[indices - 1]
            weighted_backward = emissions[indices] * backward[indices]
            prev_backward = weighted_backward @ exp_transitions.T
            expected_counts += exp_transitions * (
                (
                    prev_forward
                    / (prev_forward * prev_backward).sum(axis=1, keepdims=True)
                ).T
                @ weighted_backward
            )
            backward[indices - 1] = _normalize_rows(prev_backward)
        return _normalize_rows(forward * backward)[:, 1], expected_counts

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each sequence and return a mask of the items labelled 1. Ties resolve to 0."""
        scores = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(scores)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 > best_0 + trans_00,
                        best_1 + trans_11 > best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + score,
                )
            labels[end - 1] = best_1 > best_0
            for index in range(end - 2, start - 1, -1):
                labels[index] = backpointers[index - start][labels[index + 1]]
        return np.array(labels, bool)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix[:, :1] + matrix[:, 1:])
