"""A second-order factorisation machine (Rendle 2010) on sparse rows.

Each feature has a linear weight and a latent vector; an interaction's weight is the dot product of two vectors.
A row's pairwise interactions sum to half of ``(sum of v*x)**2 - sum of (v*x)**2``, computable in linear time.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 64


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with no empty rows. Row ``i`` has ``values[bounds[i]:bounds[i + 1]]`` at the matching ``features``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.bounds)[indices]
        bounds = np.append(0, np.cumsum(sizes))
        entry_indices = np.arange(bounds[-1]) + np.repeat(
            self.bounds[indices] - bounds[:-1], sizes
        )
        return SparseRows(
            self.features[entry_indices], self.values[entry_indices], bounds
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            entry_values, self.bounds[:-1], axis=-1, dtype=np.float64
        )


def init_parameters(n_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialise the linear weights (row 0) and latent factors (other rows). A constant feature serves as the bias."""
    parameters = (
        np.random.default_rng(seed)
        .normal(0, 0.02, (1 + rank, n_features))
        .astype(np.float32)
    )
    parameters[0] = 0
    return parameters


def compute_logits(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    terms = parameters.take(rows.features, axis=1) * rows.values
    sums = rows.sums(terms)
    return sums[0] + 0.5 * (
        (sums[1:] ** 2).sum(axis=0) - rows.sums((terms[1:] ** 2).sum(axis=0))
    )


def predict_proba(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -compute_logits(parameters, rows)))


def fit_adagrad(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    steps: int,
    penalties: np.ndarray,
    rng: np.random.Generator,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Return new parameters after ``steps`` Adagrad minibatches on the logistic loss with per-feature L2 penalties."""
    parameters, sq_gradient_sums = parameters.copy(), np.full_like(parameters, 1e-4)
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = rows.take(batch_indices)
        sizes = np.diff(batch.bounds)
        terms = parameters.take(batch.features, axis=1) * batch.values
        entry_gradients = np.repeat(batch.sums(terms), sizes, axis=1) - terms
        entry_gradients[0] = 1
        entry_gradients *= (
            batch.values
            * np.repeat(predict_proba(parameters, batch) - labels[batch_indices], sizes)
            / _BATCH_SIZE
        )

        active_features, inverse = np.unique(batch.features, return_inverse=True)
        gradient = (
            np.stack([np.bincount(inverse, row) for row in entry_gradients])
            + penalties[active_features] * parameters[:, active_features]
        )
        sq_gradient_sums[:, active_features] += gradient**2
        parameters[:, active_features] -= (
            learning_rate * gradient / np.sqrt(sq_gradient_sums[:, active_features])
        )
    return parameters
