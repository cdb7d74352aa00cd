"""Logistic regression with piecewise-linear features, fitted on a sample and scored in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

# Quantiles for each feature's spline knots, since both low and high values can be predictive.
_KNOTS = (0.0, 0.1, 0.5, 0.9)
_L2_PENALTY = 1.0
_TOLERANCE = 1e-8


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """Models log-odds as `intercept` + sum(slope * max(x - knot, 0)), with knots in `bends`."""

    bends: np.ndarray
    slopes: np.ndarray
    intercept: float

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds for a feature array column."""
        terms = (
            greatest(features[i] - knot, lit(0.0)) * slope
            for knots, slopes in zip(self.bends.tolist(), self.slopes.tolist())
            for i, (knot, slope) in enumerate(zip(knots, slopes))
        )
        return sum(terms, lit(self.intercept))


def fit_logistic(features: np.ndarray, targets: np.ndarray) -> LogisticModel:
    """Fit to targets in [0, 1] by Newton's method until convergence. Empty input gives log-odds 0.

    L2 regularization keeps the optimum finite even if the classes are separable or one is absent.
    """
    if not len(targets):
        zeros = np.zeros((len(_KNOTS), features.shape[1]))
        return LogisticModel(zeros, zeros, 0.0)
    knots = np.quantile(features, _KNOTS, axis=0)
    hinge_basis = np.maximum(features[:, None, :] - knots, 0).reshape(len(features), -1)
    mean = hinge_basis.mean(axis=0)
    scale = np.tile(features.std(axis=0), len(_KNOTS)) + 1e-3
    design = np.column_stack([(hinge_basis - mean) / scale, np.ones(len(hinge_basis))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _L2_PENALTY / 2 * weights @ weights

    weights, improvement = np.zeros(design.shape[1]), np.inf
    while improvement > _TOLERANCE:
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - _L2_PENALTY * weights
        )
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights = weights + step
    slopes = weights[:-1] / scale
    return LogisticModel(
        knots, slopes.reshape(knots.shape), float(weights[-1] - slopes @ mean)
    )
