"""Forward feature selection for least-squares regression."""

import math

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.frames import create_local_df
from tallyhouse.functions.numbers import is_finite
from tallyhouse.models.linear import compute_moments
from tallyhouse.models.preparation import TrainingRows

_TIE_TOLERANCE = 1e-9
_MIN_RESIDUAL_VARIANCE = 1e-9
# A feature with less than this fraction of its variance unexplained is collinear with the selected features.
_COLLINEARITY_TOLERANCE = 1e-12


def forward_selection(train: TrainingRows, target: str) -> DataFrame:
    """Return each ``feature`` with the ``step_no`` that adds it, the resulting ``train_r2`` and a ``selected`` flag.

    Each step adds the feature that increases R squared the most; near ties are broken by name. Steps
    up to the minimum Bayesian information criterion (BIC) are selected. All fits are derived from the
    correlation matrix, computed in one scan of the rows with a finite target.
    """
    valid_df = train.rows.where(is_finite(target))
    features = sorted(train.features)
    n_rows, residual_cov = valid_df.count(), np.zeros(
        (len(features) + 1, len(features) + 1)
    )
    if n_rows:
        _, covariance = compute_moments(valid_df, [*features, target])
        stddevs = np.where(
            covariance.diagonal() > 0, np.sqrt(covariance.diagonal()), 1.0
        )
        residual_cov = covariance / np.outer(stddevs, stddevs)

    candidates = list(range(len(features)))
    selection_order = []
    r2_scores = [0.0]
    while candidates:
        gains = {
            i: (
                residual_cov[i, -1] ** 2 / residual_cov[i, i]
                if residual_cov[i, i] > _COLLINEARITY_TOLERANCE
                else 0.0
            )
            for i in candidates
        }
        best = next(
            i for i in candidates if gains[i] >= max(gains.values()) - _TIE_TOLERANCE
        )
        if residual_cov[best, best] > _COLLINEARITY_TOLERANCE:
            residual_cov = (
                residual_cov
                - np.outer(residual_cov[:, best], residual_cov[best])
                / residual_cov[best, best]
            )
        candidates.remove(best)
        selection_order.append(features[best])
        r2_scores.append(min(r2_scores[-1] + float(gains[best]), 1.0))

    bic = [
        n_rows * math.log(max(1 - r2, _MIN_RESIDUAL_VARIANCE))
        + k * math.log(n_rows or 1)
        for k, r2 in enumerate(r2_scores)
    ]
    steps = [
        (name, k, r2_scores[k], k <= bic.index(min(bic)))
        for k, name in enumerate(selection_order, start=1)
    ]
    return create_local_df(
        valid_df.sparkSession,
        steps,
        "feature STRING, step_no INT, train_r2 DOUBLE, selected BOOLEAN",
    )
