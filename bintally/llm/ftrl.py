"""Sparse multinomial logistic regression: follow-the-regularised-leader (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlConfig:
    """Learning rate and elastic net hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.001


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class SoftmaxLearner:
    """Online softmax classifier that updates only the features present in each sparse example.

    A weight stays exactly 0 until its accumulated gradient exceeds the L1 penalty. ``_pull`` and
    ``_squares`` are the paper's ``z`` and ``n`` accumulators.
    """

    def __init__(
        self, feature_count: int, class_count: int, config: FtrlConfig
    ) -> None:
        self._settings = config
        self._pull = np.zeros((feature_count, class_count), np.float32)
        self._squares = np.zeros((feature_count, class_count), np.float32)

    def learn(
        self, feature_indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Apply the FTRL update for one example. ``feature_indices`` must be unique."""
        z = self._pull[feature_indices]
        n = self._squares[feature_indices]
        weights = self._weights(z, n)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = n + gradient * gradient
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self._settings.alpha
        self._pull[feature_indices] = z + gradient - sigma * weights
        self._squares[feature_indices] = new_n

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the features with a non-zero weight for any class."""
        feature_indices = np.flatnonzero(
            (np.abs(self._pull) > self._settings.l1).any(axis=1)
        )
        return feature_indices, self._weights(
            self._pull[feature_indices], self._squares[feature_indices]
        )

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        config = self._settings
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / (
            (config.beta + np.sqrt(n)) / config.alpha + config.l2
        )
