"""A second-order factorization machine for binary classification on sparse features.

The model follows Rendle, "Factorization Machines" (ICDM 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lakeweir.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

_BATCH_ROWS = 64
_LEARNING_RATE = 0.05
_L2_PENALTY = 1e-3
_INIT_SCALE = 0.01


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR layout. Every row must have at least one non-zero entry."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = np.diff(self.bounds)[indices]
        entries = concat_ranges(self.bounds[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per non-zero entry."""
        return np.add.reduceat(terms, self.bounds[:-1])


@dataclass
class FactorizationMachine:
    """Per-feature linear weights and latent vectors whose dot products model interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute the log odds of label 1, in time linear in the number of non-zero entries.

        The pairwise interaction term is computed as (square of the sum - sum of the squares) / 2.
        """
        terms = self.factors[rows.features] * rows.values[:, None]
        sum_of_squares = rows.sums(np.einsum("ij,ij->i", terms, terms))
        interactions = (np.square(rows.sums(terms)).sum(axis=1) - sum_of_squares) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, *, n_features: int, rank: int, steps: int
) -> FactorizationMachine:
    """Minimize L2-regularized log loss with AdaGrad over ``steps`` seeded mini-batches.

    If either class is missing, the model predicts the smoothed prior of label 1 for every row.
    """
    n_positive = int(labels.sum())
    prior_logit = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    parameters = np.zeros((n_features, 1 + rank))
    model = FactorizationMachine(prior_logit, parameters[:, 0], parameters[:, 1:])
    if n_positive in (0, len(labels)):
        return model

    rng = np.random.default_rng(0)
    model.factors[:] = rng.normal(0, _INIT_SCALE, model.factors.shape)
    grad_sq_sum = np.full_like(parameters, _L2_PENALTY)
    bias_grad_sq_sum = _L2_PENALTY
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        errors = (model.probabilities(batch) - labels[batch_indices]) / _BATCH_ROWS
        feature_ids, gradient = _compute_gradient(model, batch, errors)
        gradient += _L2_PENALTY * parameters[feature_ids]
        grad_sq_sum[feature_ids] += np.square(gradient)
        parameters[feature_ids] -= (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[feature_ids])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return model


def _compute_gradient(
    model: FactorizationMachine, batch: SparseRows, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's distinct feature ids and the gradients of their weights and factors."""
    row_indices = offsets_to_row_indices(batch.bounds)
    terms = model.factors[batch.features] * batch.values[:, None]
    weight_grad = errors[row_indices] * batch.values
    factor_grads = weight_grad * (batch.sums(terms)[row_indices] - terms).T
    feature_ids, inverse = np.unique(batch.features, return_inverse=True)
    gradients = [np.bincount(inverse, grad) for grad in (weight_grad, *factor_grads)]
    return feature_ids, np.column_stack(gradients)
