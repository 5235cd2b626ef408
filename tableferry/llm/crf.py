"""A binary linear-chain conditional random field (CRF), vectorised over many chains.

A label sequence scores ``features @ weights`` for each item labelled good, plus the transition
weight ``cohesion`` for each adjacent pair with the same label. With two labels, each forward or
backward message is a scalar: the log-odds of the good label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tableferry.llm.optimize import minimize, sigmoid


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. Chains are passed as a feature matrix and an array of chain offsets.

    Features are clipped to the range seen in training, ``lowest`` to ``highest``, so that a single
    outlier cannot dominate the prediction.
    """

    weights: np.ndarray
    cohesion: float
    lowest: np.ndarray | float = -np.inf
    highest: np.ndarray | float = np.inf

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> LinearChainCRF:
        """Maximise the conditional log-likelihood of the labels with an L2 ``penalty``."""
        scale = np.sqrt((np.square(features).sum(axis=0) + 1) / (len(features) + 1))
        scaled = features / scale
        last_idx = offsets[1:][np.diff(offsets) > 0] - 1
        edge_idx = np.setdiff1d(np.arange(len(labels)), last_idx)
        observed = np.append(
            labels @ scaled, np.sum(labels[edge_idx] == labels[edge_idx + 1])
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = scaled @ params[:-1]
            transition_weight = params[-1]
            forward, backward = _forward_backward(emissions, offsets, transition_weight)
            left = forward[edge_idx]
            right = backward[edge_idx + 1]
            log_partition = (
                np.logaddexp(left, transition_weight).sum()
                + np.logaddexp(forward[last_idx], 0).sum()
            )
            same_label_probs = sigmoid(
                transition_weight
                + np.logaddexp(left + right, 0)
                - np.logaddexp(left, right)
            )
            expected = np.append(
                sigmoid(forward + backward - emissions) @ scaled, same_label_probs.sum()
            )
            loss = log_partition - params @ observed + penalty / 2 * params @ params
            return loss, expected - observed + penalty * params

        fitted_params = minimize(loss_and_gradient, features.shape[1] + 1)
        feature_range = features.min(axis=0, initial=0), features.max(axis=0, initial=0)
        return cls(fitted_params[:-1] / scale, float(fitted_params[-1]), *feature_range)

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of the good label, given its whole chain."""
        emissions = np.clip(features, self.lowest, self.highest) @ self.weights
        forward, backward = _forward_backward(emissions, offsets, self.cohesion)
        return sigmoid(forward + backward - emissions)


def _forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds. Both include its own emission score."""

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + transition_weight, 0) - np.logaddexp(
            log_odds, transition_weight
        )

    forward = emissions.copy()
    backward = emissions.copy()
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    for step in range(1, np.diff(offsets).max(initial=0)):
        is_active = last_idx - first_idx >= step
        first_idx = first_idx[is_active]
        last_idx = last_idx[is_active]
        forward[first_idx + step] += compute_message(forward[first_idx + step - 1])
        backward[last_idx - step] += compute_message(backward[last_idx - step + 1])
    return forward, backward
