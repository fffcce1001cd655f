"""Approximate ROC and PR AUC from a score histogram, with guaranteed error bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log, log1p, struct, when

from tallyhouse.functions.numbers import ratio_or_zero, safe_ratio, total
from tallyhouse.metrics.curves import (
    class_counts,
    cumulative_confusion,
    pr_auc,
    roc_auc,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import order_groups
from tallyhouse.sources.scratch import materialize

_BINS_PER_LOGIT = 128
# Exceeds the absolute logit of any double strictly between 0 and 1.
_LOGIT_BOUND = 750


def estimate_curve_areas(
    scored: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.02,
) -> DataFrame:
    """Return each group's ``n_scored`` and ``n_positive``, plus ``auc_roc`` and ``auc_pr`` within the tolerances.

    Scores in the same histogram bin are treated as tied, which reduces a group to a few thousand rows
    before any shuffle. The histogram also bounds the error from ignoring the order within bins.
    Groups whose scores are too tightly clustered to meet the tolerances are recomputed exactly.
    """
    score = col("prediction")
    histogram = scored.groupBy(*by, _score_bin(score).alias("cell")).agg(
        *class_counts(), (F.min(score) < F.max(score)).alias("is_mixed")
    )
    ordered = order_groups(
        materialize(histogram).dropna(subset="cell"), by, [-col("cell")]
    )
    confusion = ordered.running_totals({"tp": col("pos"), "fp": col("neg")}).rows
    is_within_tolerance = (_roc_error_bound() <= roc_tolerance) & (
        _pr_error_bound() <= pr_tolerance
    )
    estimates = materialize(
        confusion.groupBy(*by).agg(
            *_auc_aggregates(), is_within_tolerance.alias("is_close")
        )
    )

    accepted = estimates.where("is_close").drop("is_close")
    fallback_groups = estimates.where("NOT is_close").select(struct(*by).alias("_set"))
    if fallback_groups.isEmpty():
        return accepted
    fallback_rows = lookup(
        scored.withColumn("_set", struct(*by)), fallback_groups, "_set", "left_semi"
    )
    return accepted.unionByName(
        cumulative_confusion(fallback_rows, by).groupBy(*by).agg(*_auc_aggregates())
    )


def _score_bin(score: Column) -> Column:
    """Map a score to an order-preserving bin index. Bins are narrowest near 0 and 1, where probabilities cluster."""
    extended_logit = (
        when(score <= 0, -log1p(-score) - _LOGIT_BOUND)
        .when(score >= 1, log(score) + _LOGIT_BOUND)
        .otherwise(log(score / (1 - score)))
    )
    return floor(extended_logit * _BINS_PER_LOGIT)


def _auc_aggregates() -> list[Column]:
    return [
        F.sum(col("pos") + col("neg")).alias("n_scored"),
        F.sum("pos").alias("n_positive"),
        roc_auc().alias("auc_roc"),
        when(roc_auc().isNotNull(), pr_auc()).alias("auc_pr"),
    ]


def _roc_error_bound() -> Column:
    """Bound the ROC AUC error: each pair in a bin of mixed scores counts as 0.5 but could be 0, 0.5 or 1."""
    ambiguous_pairs = total(
        when(col("is_mixed"), col("pos").cast("double") * col("neg"))
    )
    return ratio_or_zero(ambiguous_pairs, F.sum("pos") * 2.0 * F.sum("neg"))


def _pr_error_bound() -> Column:
    """Bound the PR AUC error: precision in a mixed bin lies between its negatives-first and positives-first values."""
    tp, fp, pos, neg = (col(name) for name in ("tp", "fp", "pos", "neg"))
    max_precision = coalesce(safe_ratio(tp, tp + fp - neg), lit(1.0))
    min_precision = coalesce(safe_ratio(tp - pos, tp - pos + fp), lit(1.0))
    return ratio_or_zero(
        total(when(col("is_mixed"), pos * (max_precision - min_precision))), F.sum(pos)
    )
