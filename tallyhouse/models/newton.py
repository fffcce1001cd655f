"""Newton's method for convex losses where each derivative evaluation requires a pass over the data."""

import logging
from collections.abc import Callable

import numpy as np

_LOG = logging.getLogger(__name__)

Derivatives = tuple[float, np.ndarray, np.ndarray]

_MAX_ITERATIONS = 100
# Convergence is quadratic, so a step this small can be accepted without re-evaluating the loss.
_STEP_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-12


def minimize(
    loss_fn: Callable[[np.ndarray], Derivatives], n_weights: int, ridge: float
) -> np.ndarray:
    """Return the weights that minimize ``loss_fn`` plus ``ridge`` times half their squared L2 norm.

    ``loss_fn`` returns the loss, gradient and Hessian. A step that increases the objective or overflows is halved.
    """
    best_weights = np.zeros(n_weights)
    best_loss = np.inf
    step = np.zeros(n_weights)
    for _ in range(_MAX_ITERATIONS):
        weights = best_weights - step
        loss, gradient, hessian = loss_fn(weights)
        loss += ridge * weights @ weights / 2
        if not (
            loss <= best_loss + _ROUNDING_TOLERANCE * abs(best_loss)
            and np.isfinite(hessian).all()
        ):
            step = step / 2
            continue
        best_weights, best_loss = weights, loss
        step = np.linalg.solve(
            hessian + ridge * np.eye(n_weights), gradient + ridge * weights
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_weights - step
    _LOG.warning(
        "The fit has not converged after %d passes; its best weights so far are used",
        _MAX_ITERATIONS,
    )
    return best_weights
