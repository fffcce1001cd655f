"""Cross-validated lasso regularization path, computed in a single scan of the data.

Squared error depends on the data only through its means and covariances. These are aggregated per
fold, and all fits and held-out errors are derived from them, so the scan cost doesn't grow with the
number of penalties or folds.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.frames import create_local_df
from tallyhouse.functions.numbers import is_finite
from tallyhouse.models.linear import Moments, group_moments
from tallyhouse.models.preparation import TrainingRows

_LOG = logging.getLogger(__name__)

PATH_SCHEMA = "step_no INT, feature STRING, penalty DOUBLE, weight DOUBLE, cv_rmse DOUBLE, chosen BOOLEAN"

_MAX_SWEEPS = 2000
# Convergence tolerance for the gradient, relative to the smallest penalty that makes every weight 0.
_TOLERANCE = 1e-12
# Added to the Gram matrix only when solving for a step, so the system stays solvable with collinear features.
_DAMPING = 1e-12


@dataclass(frozen=True)
class LassoPath:
    """The ``penalties``, the ``weights`` fitted on all rows, and the cross-validated RMSE, indexed by step."""

    features: Sequence[str]
    penalties: np.ndarray
    weights: np.ndarray
    cv_rmse: np.ndarray

    @property
    def chosen(self) -> int:
        """The step with the lowest error. Ties go to the earliest, and therefore sparsest, step."""
        return int(self.cv_rmse.argmin())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one ``PATH_SCHEMA`` row per step and feature."""
        rows = [
            (
                step,
                name,
                self.penalties[step],
                weight,
                self.cv_rmse[step],
                step == self.chosen,
            )
            for step, weights in enumerate(self.weights)
            for name, weight in zip(self.features, weights, strict=True)
        ]
        return create_local_df(spark, rows, PATH_SCHEMA)


def fit_lasso_path(
    train: TrainingRows,
    target: str,
    fold: Column,
    n_steps: int = 31,
    steps_per_decade: int = 10,
) -> LassoPath:
    """Minimize half the mean squared error plus an L1 penalty on the weights, with an unpenalized intercept.

    Penalties decrease from the smallest that makes every weight 0. Features are not rescaled,
    rows are unweighted, and rows without a finite target are dropped. Each row's error comes from
    the fit that excludes its ``fold``, so at least two folds are required.
    """
    folds = list(
        group_moments(
            train.rows.where(is_finite(target)), [*train.features, target], fold
        ).values()
    )
    if len(folds) < 2:
        raise ValueError("Cross-validation needs rows in at least two folds.")
    pooled = Moments.pooled(folds)
    penalties = np.abs(pooled.covariance[:-1, -1]).max() * 10.0 ** (
        -np.arange(n_steps) / steps_per_decade
    )

    squared_errors = np.zeros(n_steps)
    for n, held_out in enumerate(folds):
        train_moments = Moments.pooled(folds[:n] + folds[n + 1 :])
        residual_coefs = np.array(
            [
                [*-weights, 1.0]
                for weights in _coordinate_descent_path(
                    train_moments.covariance, penalties
                )
            ]
        )
        variance = (residual_coefs @ held_out.covariance * residual_coefs).sum(axis=1)
        mean_diff = held_out.means - train_moments.means
        squared_errors += held_out.n_rows * (
            variance.clip(min=0) + (residual_coefs @ mean_diff) ** 2
        )
    weights = np.array(list(_coordinate_descent_path(pooled.covariance, penalties)))
    return LassoPath(
        train.features, penalties, weights, np.sqrt(squared_errors / pooled.n_rows)
    )


def _coordinate_descent_path(
    covariance: np.ndarray, penalties: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the weights for each penalty by warm-started coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""
    gram = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    weights = np.zeros(len(gram))
    tolerance = _TOLERANCE * np.abs(target_cov).max()
    for penalty in penalties:
        for _ in range(_MAX_SWEEPS):
            neg_gradient = target_cov - gram @ weights
            kkt_violation = np.where(
                weights == 0,
                np.abs(neg_gradient) - penalty,
                np.abs(neg_gradient - penalty * np.sign(weights)),
            )
            if kkt_violation.max() <= tolerance:
                break
            for n in np.flatnonzero(gram.diagonal()):
                residual_cov = (
                    target_cov[n] - gram[n] @ weights + gram[n, n] * weights[n]
                )
                weights[n] = (
                    residual_cov - np.clip(residual_cov, -penalty, penalty)
                ) / gram[n, n]
            _solve_active_set(gram, target_cov, penalty, weights)
        else:
            _LOG.warning("The lasso has not fully converged at penalty %g", penalty)
        yield weights.copy()


def _solve_active_set(
    gram: np.ndarray, target_cov: np.ndarray, penalty: float, weights: np.ndarray
) -> None:
    """Optimize the nonzero weights in place with their signs fixed, zeroing any that would change sign.

    Coordinate descent alone would need thousands of sweeps to converge on nearly collinear features.
    """
    while len(active := np.flatnonzero(weights)):
        neg_gradient = (target_cov - gram @ weights - penalty * np.sign(weights))[
            active
        ]
        hessian = gram[np.ix_(active, active)] + _DAMPING * np.diag(
            gram.diagonal()[active]
        )
        step = np.linalg.solve(hessian, neg_gradient)
        overshoot = -step / weights[active]
        weights[active] += step / max(overshoot.max(), 1.0)
        if overshoot.max() < 1:
            return
        weights[active[overshoot.argmax()]] = 0.0
