"""Unoptimized NumPy reference implementations for validating the Spark models and metrics."""

import numpy as np


def standardized(train, *other_splits):
    scale = np.where(np.ptp(train, axis=0) == 0, 1.0, train.std(axis=0))
    return [(split - train.mean(axis=0)) / scale for split in (train, *other_splits)]


def logistic_fit(features, labels):
    """Return the weights and intercept that minimize summed log loss plus half the squared L2 norm of the weights."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(hessian, design.T @ (probs - labels) + penalty @ coefs)
    return coefs[:-1], coefs[-1]


def fit_least_squares(features, targets):
    """Return the minimum-norm least-squares weights and the intercept, ignoring non-finite targets."""
    features = features[np.isfinite(targets)]
    targets = targets[np.isfinite(targets)]
    weights = np.linalg.lstsq(
        features - features.mean(axis=0), targets - targets.mean(), rcond=1e-9
    )[0]
    return weights, targets.mean() - features.mean(axis=0) @ weights


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def reference_roc_auc(labels, scores):
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels != 1]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def reference_pr_auc(labels, scores):
    predicted_positive = scores >= np.unique(scores)[::-1, None]
    true_positives = predicted_positive @ labels
    return np.trapezoid(
        [1, *true_positives / predicted_positive.sum(axis=1)],
        [0, *true_positives / labels.sum()],
    )
