"""Least squares and ridge logistic regression, with predictions computed as native column expressions."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    every,
    exp,
    lit,
    posexplode,
    some,
)

from tallyhouse.functions.numbers import is_finite
from tallyhouse.models.preparation import (
    ESTIMATOR_COLUMNS,
    NO_TRAINING_ROWS_MESSAGE,
    Scaler,
    TrainingRows,
    class_label,
)

_MAX_ITERATIONS = 1000
# Eigenvalues below this fraction of the largest are treated as exact collinearity plus numerical noise.
_RANK_CUTOFF = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of features plus an intercept."""

    weights: Mapping[str, float]
    intercept: float

    def margin(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.margin())

    def on_raw_features(self, scaler: Scaler) -> "LinearModel":
        """Return the equivalent model for features that have not been standardized by ``scaler``."""
        weights = {
            name: weight / scaler.spreads[name] for name, weight in self.weights.items()
        }
        shift = sum(weight * scaler.centers[name] for name, weight in weights.items())
        return replace(self, weights=weights, intercept=self.intercept - shift)


class LogisticModel(LinearModel):
    """A linear model whose margin is the log odds of label 1."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, 1 / (1 + exp(-self.margin())))


class Moments(NamedTuple):
    """The row count, means and population covariance matrix of a set of columns."""

    n_rows: float
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence["Moments"]) -> "Moments":
        """Combine the moments of several groups. A column that is constant across all groups keeps zero variance."""
        sizes, means, covariances = map(np.array, zip(*groups, strict=True))
        fractions = sizes / sizes.sum()
        mean = means[0] + fractions @ (means - means[0])
        between_group_cov = (means - mean).T * fractions @ (means - mean)
        return cls(
            sizes.sum(),
            mean,
            np.tensordot(fractions, covariances, axes=1) + between_group_cov,
        )


def fit_logistic(train: TrainingRows, label: str) -> LogisticModel:
    """Minimize summed log loss plus half the squared L2 norm of the weights; the intercept is not penalized.

    MLlib's L-BFGS approaches the optimum in cheap passes but needs many more to reach full precision,
    so its solution is refined with a single Newton step.
    """
    is_positive = col(label) == 1
    total_weight, any_positive, all_positive = train.rows.agg(
        F.sum(train.weight), some(is_positive), every(is_positive)
    ).first()
    if total_weight is None:
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    if all_positive or not any_positive:
        return LogisticModel(
            dict.fromkeys(train.features, 0.0), math.inf if all_positive else -math.inf
        )

    # MLlib averages the loss, so divide the penalty by the total weight to match.
    fitted = LogisticRegression(
        regParam=1 / total_weight,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        **ESTIMATOR_COLUMNS,
    ).fit(train.as_vectors(class_label(label)))
    initial_model = LogisticModel(
        _weights_by_feature(train.features, fitted.coefficients.toArray()),
        fitted.intercept,
    )
    return _newton_step(initial_model, train, is_positive)


def fit_linear(train: TrainingRows, target: str) -> LinearModel:
    """Fit unweighted least squares with an intercept on the rows with a finite target.

    One scan computes the covariance matrix, whose size depends only on the number of features. The
    pseudo-inverse gives the minimum-norm solution when features are collinear, such as two rates that
    sum to 1. MLlib's solvers would return an arbitrary optimal solution.
    """
    means, covariance = compute_moments(
        train.rows.where(is_finite(target)), [*train.features, target]
    )
    weights = (
        np.linalg.pinv(covariance[:-1, :-1], _RANK_CUTOFF, hermitian=True)
        @ covariance[:-1, -1]
    )
    weights[covariance.diagonal()[:-1] == 0] = 0.0
    return LinearModel(
        _weights_by_feature(train.features, weights),
        float(means[-1] - weights @ means[:-1]),
    )


def _newton_step(
    model: LogisticModel, train: TrainingRows, is_positive: Column
) -> LogisticModel:
    probability = col("_chance")
    terms = [*train.features, "_one"]
    helper_cols = {
        "_one": lit(1.0),
        "_residual": train.weight * (probability - is_positive.cast("double")),
        "_curvature": train.weight * probability * (1 - probability),
    }

    def build_derivative_aggs(term: Column) -> list[Column]:
        weighted_term = term * col("_curvature")
        return [
            F.sum(term * col("_residual")),
            *[F.sum(weighted_term * col(other)) for other in terms],
        ]

    [sums] = _aggregate_per_column(
        model.predict(train.rows, "_chance").withColumns(helper_cols),
        terms,
        build_derivative_aggs,
    ).values()
    solution = np.array([*model.weights.values(), model.intercept])
    penalty = np.array([1.0] * len(train.features) + [0.0])
    solution -= np.linalg.solve(
        sums[:, 1:] + np.diag(penalty), sums[:, 0] + penalty * solution
    )
    return LogisticModel(
        _weights_by_feature(train.features, solution[:-1]), float(solution[-1])
    )


def compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and covariance matrix. Covariances of a constant column are exactly 0."""
    if not (moments := group_moments(df, columns, lit(0))):
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    return moments[0].means, moments[0].covariance


def group_moments(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, Moments]:
    """Compute per-group moments in one scan, for a small number of integer-keyed groups such as folds."""

    def build_moment_aggs(column: Column) -> list[Column]:
        is_nonconstant = (F.min(column) < F.max(column)).cast("double")
        return [
            count("*"),
            avg(column),
            is_nonconstant,
            *[covar_pop(column, other) for other in columns],
        ]

    return {
        group_id: Moments(
            stats[0, 0], stats[:, 1], stats[:, 3:] * np.outer(stats[:, 2], stats[:, 2])
        )
        for group_id, stats in _aggregate_per_column(
            df, columns, build_moment_aggs, group
        ).items()
    }


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[Column], list[Column]],
    group: Column | int = 0,
) -> dict[int, np.ndarray]:
    """Return a matrix for each group with one row of aggregates per column, computed in one scan.

    Grouping by column keeps the query plan linear in the number of features rather than quadratic.
    """
    unpivoted_df = df.select(
        "*",
        lit(group).alias("_group"),
        posexplode(array(*columns)).alias("_column", "_each"),
    )
    stats_by_group = defaultdict(list)
    aggregated_df = unpivoted_df.groupBy("_group", "_column").agg(
        array(*build_aggs(col("_each")))
    )
    for group_id, _, stats in sorted(aggregated_df.collect()):
        stats_by_group[group_id].append(stats)
    return {group_id: np.array(stats) for group_id, stats in stats_by_group.items()}


def _weights_by_feature(
    features: Sequence[str], weights: np.ndarray
) -> dict[str, float]:
    return dict(zip(features, weights.tolist(), strict=True))
