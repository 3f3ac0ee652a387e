"""Logistic regression with non-negative weights, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 400
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return ``A @ vector``, where ``vector`` has one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return ``A.T @ vector``, where ``vector`` has one entry per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, lasso: float = 0.0
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept to targets between 0 and 1.

    Minimises the total cross-entropy plus an L1 penalty of strength ``lasso``, using accelerated
    projected gradient descent. The intercept is regularized by one pseudo-observation with target
    0.5, which keeps it finite if all targets are equal and makes it 0 if there are none.
    """
    # Absolute row sums bound the curvature, which gives a safe step size for each weight.
    abs_features = SparseMatrix(
        features.rows, features.columns, abs(features.values), features.shape
    )
    row_curvature = (abs_features.times(np.ones(features.shape[1])) + 1) / 4
    curvature = np.append(
        abs_features.transposed_times(row_curvature), row_curvature.sum() + 0.25
    )

    solution = lookahead = np.zeros(len(curvature))
    for step in range(_NUM_ITERATIONS):
        weights, intercept = lookahead[:-1], lookahead[-1]
        errors = sigmoid(features.times(weights) + intercept) - targets
        gradient = np.append(
            features.transposed_times(errors) + lasso + _L2_PENALTY * weights,
            errors.sum() + sigmoid(intercept) - 0.5,
        )
        updated = lookahead - gradient / (curvature + _L2_PENALTY)
        updated[:-1] = np.maximum(updated[:-1], 0)
        solution, lookahead = updated, updated + step / (step + 3) * (
            updated - solution
        )
    return solution[:-1], float(solution[-1])
