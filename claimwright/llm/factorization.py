"""A factorisation machine: logistic regression with low-rank pairwise feature interactions.

Each feature has a latent vector, and an interaction weight is the dot product of two such vectors.
The sum over all pairs equals half the difference between the squared sum and the sum of squares,
so it is linear in the number of non-zero features (Rendle, "Factorization machines", 2010).
"""

from typing import NamedTuple

import numpy as np

from claimwright.llm.training import Adam, split_weights, zero_weights
from claimwright.llm.words import concat_ranges

_BATCH_ROWS = 128
_STEPS = 500
_LEARNING_RATE = 0.03


class SparseRows(NamedTuple):
    """A CSR feature matrix: row r spans `bounds[r]` to `bounds[r + 1]` in `indexes` and `values`.

    Rows must be non-empty.
    """

    bounds: np.ndarray
    indexes: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        positions = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            np.append(0, np.cumsum(sizes)),
            self.indexes[positions],
            self.values[positions],
        )

    def sums(self, per_feature: np.ndarray) -> np.ndarray:
        """Return the row sums of an array with one value per stored feature."""
        return np.add.reduceat(per_feature, self.bounds[:-1], axis=-1)


class FactorizationMachine:
    """A model with a global `bias`, plus a `linear` weight and `rank` `factors` per feature."""

    def __init__(self, n_features: int, rank: int, weights: np.ndarray | None = None):
        shapes = [(1,), (n_features,), (rank, n_features)]
        self.weights = zero_weights(shapes) if weights is None else weights
        self.bias, self.linear, self.factors = split_weights(self.weights, shapes)

    def __reduce__(self):
        return FactorizationMachine, (len(self.linear), len(self.factors), self.weights)

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the logit for each row."""
        vectors = self.factors.take(rows.indexes, axis=1) * rows.values
        interactions = (rows.sums(vectors) ** 2).sum(axis=0) - rows.sums(
            (vectors**2).sum(axis=0)
        )
        return (
            self.bias
            + rows.sums(self.linear.take(rows.indexes) * rows.values)
            + interactions / 2
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return (1 + np.tanh(self.log_odds(rows).astype(np.float64) / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> "FactorizationMachine":
        """Return the gradient of the mean logistic loss as a model of the same shape."""
        n_features = len(self.linear)
        sizes = np.diff(rows.bounds)
        grads = FactorizationMachine(
            n_features, len(self.factors), np.zeros_like(self.weights)
        )
        errors = (self.probabilities(rows) - labels) / len(labels)
        entry_grads = np.repeat(errors, sizes) * rows.values
        vectors = self.factors.take(rows.indexes, axis=1) * rows.values
        other_sums = np.repeat(rows.sums(vectors), sizes, axis=1) - vectors
        grads.bias[:] = errors.sum()
        grads.linear[:] = np.bincount(rows.indexes, entry_grads, n_features)
        grads.factors[:] = [
            np.bincount(rows.indexes, entry_grads * row, n_features)
            for row in other_sums
        ]
        return grads

    def fit(
        self, rows: SparseRows, labels: np.ndarray, l2_penalties: np.ndarray
    ) -> None:
        """Fit the model to labels in [0, 1] with per-feature L2 regularisation."""
        rng = np.random.default_rng(0)
        self.factors[:] = rng.normal(0, 0.01, self.factors.shape)
        self.bias[:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        optimiser = Adam(self.weights, epsilon=1e-4)
        shape = _STEPS, min(_BATCH_ROWS, len(labels))
        batches = np.resize(rng.permutation(len(labels)), shape)
        for step, batch in enumerate(batches):
            grads = self.gradient(rows.take(batch), labels[batch])
            grads.linear += l2_penalties * self.linear
            grads.factors += l2_penalties * self.factors
            optimiser.step(grads.weights, _LEARNING_RATE * (1 - step / _STEPS))
