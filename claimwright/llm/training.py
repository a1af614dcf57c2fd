"""Flat weight array helpers and the Adam optimiser shared by the trainable operators."""

import math
from collections.abc import Sequence

import numpy as np


def split_weights(
    flat_weights: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split `flat_weights` into consecutive views with the given shapes."""
    parts = np.split(
        flat_weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def zero_weights(shapes: Sequence[tuple[int, ...]]) -> np.ndarray:
    """Allocate a flat array of zeros sized to hold all the given shapes."""
    return np.zeros(sum(map(math.prod, shapes)), np.float32)


class Adam:
    """Adam optimiser that updates `weights` in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, epsilon: float = 1e-6):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Take one gradient descent step, changing each weight by at most about `learning_rate`."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._weights -= (
            learning_rate * self._mean / (np.sqrt(self._square) + self._epsilon)
        )
