"""Probability calibration: map a model's scores to probabilities that match observed rates.

In-sample scores are overly optimistic, so the calibration is fitted on out-of-fold scores: each row
is scored by a model trained on the other folds.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from tallyhouse.frames import create_local_df, union_all
from tallyhouse.functions.draws import Draws
from tallyhouse.functions.numbers import as_flag
from tallyhouse.models.coalitions import Predictor
from tallyhouse.models.preparation import (
    ESTIMATOR_COLUMNS,
    FEATURES,
    LABEL,
    NO_TRAINING_ROWS_MESSAGE,
    WEIGHT,
)
from tallyhouse.operators.random_order import exact_sample_predicates
from tallyhouse.session import run_concurrently


def assign_folds(
    df: DataFrame, draws: Draws, label_col: str, n_folds: int
) -> DataFrame:
    """Add a random 1-based ``fold`` to labelled rows, and null to the rest. Fold sizes differ by at most one."""
    is_labelled = col(label_col).isNotNull()
    predicates = exact_sample_predicates(
        df.where(is_labelled),
        draws,
        lambda n: [n * fold // n_folds for fold in range(1, n_folds)],
    )
    return df.withColumn(
        "fold",
        when(
            is_labelled, sum((as_flag(~predicate) for predicate in predicates), lit(1))
        ),
    )


def out_of_fold_scores(
    df: DataFrame, n_folds: int, fit: Callable[[DataFrame], Predictor], name: str
) -> DataFrame:
    """Score each row with a model fitted on the other folds. Rows with a null ``fold`` get the mean of all models."""
    fold = col("fold")
    fit_jobs = {
        fold_id: partial(fit, df.where(fold != fold_id))
        for fold_id in range(1, n_folds + 1)
    }
    models = run_concurrently(df.sparkSession, fit_jobs)
    unassigned = df.where(fold.isNull())
    for fold_id, model in models.items():
        unassigned = model.predict(unassigned, f"_score{fold_id}")
    mean_score = sum(col(f"_score{fold_id}") for fold_id in models) / n_folds
    held_out = [
        model.predict(df.where(fold == fold_id), name)
        for fold_id, model in models.items()
    ]
    return union_all(
        [*held_out, unassigned.select(*df.columns, mean_score.alias(name))]
    )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing map from scores to probabilities: linear between its knots, and constant beyond them."""

    _isotonic: IsotonicRegressionModel

    def apply(self, df: DataFrame, score_col: str, name: str) -> DataFrame:
        """Add a column with the calibrated probability for each row's score."""
        scored = df.withColumn(FEATURES, col(score_col))
        return self._isotonic.transform(
            scored, {self._isotonic.predictionCol: name}
        ).drop(FEATURES)

    def knots(self, spark: SparkSession) -> DataFrame:
        """Return each knot's ``score`` and ``probability``, in ascending order."""
        knots = zip(
            self._isotonic.boundaries.toArray(),
            self._isotonic.predictions.toArray(),
            strict=True,
        )
        return create_local_df(
            spark, knots, "score DOUBLE, probability DOUBLE"
        ).coalesce(1)


def fit_calibration(scored: DataFrame, score_col: str, label_col: str) -> Calibration:
    """Fit a least-squares isotonic regression of the label on the score, using only labelled rows.

    Equal scores are pre-aggregated, so a hot key becomes a single row. MLlib then pools adjacent violators
    within each range partition, and only the endpoints of the remaining pools are merged in a final pass.
    """
    rates = (
        scored.dropna(subset=label_col)
        .groupBy(col(score_col).alias(FEATURES))
        .agg(avg(as_flag(col(label_col) == 1)).alias(LABEL), count("*").alias(WEIGHT))
    )
    isotonic = IsotonicRegression(**ESTIMATOR_COLUMNS).fit(rates)
    if not len(isotonic.boundaries):
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    return Calibration(isotonic)
