"""A linear ranker trained on all positive-negative row pairs without materializing them.

A pair contributes to the loss only if the positive's score, minus a margin of 1, is below the negative's.
With rows sorted by this adjusted score, the contributing pairs are those where the positive comes first
(Chapelle and Keerthi, 2010). Sums over these pairs are derived from cumulative sums, which merge exactly
across consecutive segments. Each Newton step therefore needs one distributed sort, regardless of ties.
"""

from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.functions.numbers import as_flag
from tallyhouse.models.linear import LogisticModel
from tallyhouse.models.newton import Derivatives, minimize
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.operators.sweeps import fold_slices, register_pickle_by_value
from tallyhouse.session import choose_num_partitions
from tallyhouse.sources.scratch import materialize

register_pickle_by_value(__name__)


class _SegmentStats(NamedTuple):
    """Sums of outer products of the vectors ``[1, *features, label]`` over consecutive rows.

    ``pairs`` sums the outer products of the differences between each positive and every later negative.
    """

    positives: np.ndarray
    negatives: np.ndarray
    pairs: np.ndarray


def fit_pairwise_ranker(train: TrainingRows, label: str) -> LogisticModel:
    """Minimize the mean pairwise squared hinge loss, ``max(0, 1 - score difference) ** 2``, with a ridge penalty.

    The penalty is half the squared L2 norm of the weights divided by the row count. Rows are unweighted
    and there is no intercept. All weights are 0 if either class is missing. The model outputs the sigmoid
    of the score, which preserves the ranking but is not a calibrated probability.
    """
    is_positive = as_flag(col(label).eqNullSafe(1)).alias("_is_positive")
    rows = materialize(
        train.rows.select(
            xxhash64(train.key).alias("_draw"), *train.features, is_positive
        )
    )
    n_rows, n_positives = rows.agg(
        count("*"), count_if(col("_is_positive") == 1)
    ).first()
    weights = np.zeros(len(train.features))
    if 0 < n_positives < n_rows:
        weights = minimize(
            partial(pairwise_loss, rows, n_rows), len(weights), ridge=1 / n_rows
        )
    return LogisticModel(dict(zip(train.features, weights.tolist(), strict=True)), 0.0)


def pairwise_loss(rows: DataFrame, n_rows: int, weights: np.ndarray) -> Derivatives:
    """Return the mean pairwise loss with its gradient and Hessian.

    ``rows`` must contain a tie-breaker column, the features and a 0/1 label, in that order.
    """
    tie_breaker, *terms = rows.columns
    coefficients = np.append(weights, -1.0)
    adjusted_score = sum(
        col(name) * weight
        for name, weight in zip(terms, coefficients.tolist(), strict=True)
    )
    sort_keys = ["_place", tie_breaker]
    n_partitions = choose_num_partitions(rows.sparkSession, n_rows)
    sorted_df = (
        rows.withColumn("_place", adjusted_score)
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    empty_stats = _SegmentStats(*np.zeros((3, len(terms) + 1, len(terms) + 1)))
    partition_stats = fold_slices(
        sorted_df.select(spark_partition_id(), lit(1), *terms),
        _update_segment_stats,
        defaultdict(lambda: empty_stats),
    )
    total_stats = reduce(_merge_segment_stats, partition_stats.values(), empty_stats)
    mean = total_stats.pairs[1:, 1:] / (
        total_stats.positives[0, 0] * total_stats.negatives[0, 0]
    )
    return (
        coefficients @ mean @ coefficients,
        2 * mean[:-1] @ coefficients,
        2 * mean[:-1, :-1],
    )


def _update_segment_stats(earlier: _SegmentStats, rows: np.ndarray) -> _SegmentStats:
    positives = rows * rows[:, -1:]
    negatives = rows - positives
    cumulative_positives = positives.cumsum(axis=0)
    n_remaining_negatives = negatives[:, 0].sum() - negatives[:, 0].cumsum()
    n_pairs = np.where(
        rows[:, -1] == 1, n_remaining_negatives, cumulative_positives[:, 0]
    )
    cross_terms = cumulative_positives.T @ negatives
    pairs = rows.T * n_pairs @ rows - cross_terms - cross_terms.T
    return _merge_segment_stats(
        earlier, _SegmentStats(positives.T @ positives, negatives.T @ negatives, pairs)
    )


def _merge_segment_stats(earlier: _SegmentStats, later: _SegmentStats) -> _SegmentStats:
    """Merge consecutive segments, pairing every positive in ``earlier`` with every negative in ``later``."""
    positives = earlier.positives
    negatives = later.negatives
    cross_terms = np.outer(positives[0], negatives[0])
    cross_segment_pairs = (
        negatives[0, 0] * positives
        + positives[0, 0] * negatives
        - cross_terms
        - cross_terms.T
    )
    return _SegmentStats(
        positives + later.positives,
        earlier.negatives + negatives,
        earlier.pairs + later.pairs + cross_segment_pairs,
    )
