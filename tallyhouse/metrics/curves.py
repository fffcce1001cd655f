"""ROC and precision-recall curves, their AUCs, and threshold selection.

All are derived from one cumulative confusion table with a row per distinct score. MLlib's evaluators aren't used:
they evaluate one group per job, bin the scores, and use a different start point for the precision-recall curve.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    max_by,
    rint,
    struct,
    when,
)

from tallyhouse.frames import alias_columns
from tallyhouse.functions.numbers import ratio_or_zero, round_scaled, safe_ratio, total
from tallyhouse.operators.ordering import order_groups, ordinal_rank
from tallyhouse.sources.scratch import materialize


def class_counts() -> list[Column]:
    """Return aggregates that count the positive (``pos``) and negative (``neg``) scored rows."""
    is_positive = col("flag") == 1
    return [count_if(is_positive).alias("pos"), count_if(~is_positive).alias("neg")]


def cumulative_confusion(
    scored: DataFrame, by: Sequence[str], mark_corners: bool = False
) -> DataFrame:
    """Return one row per group and distinct score (``threshold``), numbered by ``point`` in descending order.

    ``pos`` and ``neg`` count the rows at that score, ``tp`` and ``fp`` those at or above it, and
    ``tp_total`` and ``fp_total`` those of the whole group. Functions that use ROC corner points require
    ``mark_corners``, which adds ``is_corner``: false for an interior point whose step equals the next one.
    """
    counts = scored.groupBy(*by, col("prediction").alias("threshold")).agg(
        *class_counts()
    )
    ordered = order_groups(
        materialize(counts).dropna(subset="threshold"), by, [-col("threshold")]
    )
    points = ordered.running_totals(
        {"tp": col("pos"), "fp": col("neg"), "point": lit(1)}
    )
    if not mark_corners:
        return points.rows
    is_corner = (col("point") == 1) | ~col("_next").eqNullSafe(struct("pos", "neg"))
    return (
        points.with_next("_next", ["pos", "neg"])
        .rows.withColumn("is_corner", is_corner)
        .drop("_next")
    )


def roc_auc() -> Column:
    """Aggregate a confusion table into ROC AUC, counting ties as half. Null unless both classes are present."""
    twice_concordant_pairs = F.sum(col("neg") * (col("tp") * 2.0 - col("pos")))
    return safe_ratio(twice_concordant_pairs, F.sum("pos") * 2.0 * F.sum("neg"))


def pr_auc() -> Column:
    """Aggregate a confusion table into trapezoidal PR AUC, starting from recall 0 and precision 1."""
    prev_tp = col("tp") - col("pos")
    prev_fp = col("fp") - col("neg")
    prev_precision = coalesce(safe_ratio(prev_tp, prev_tp + prev_fp), lit(1.0))
    return ratio_or_zero(
        F.sum(col("pos") * (_precision() + prev_precision)), F.sum("pos") * 2
    )


def f1_where(is_predicted_positive: Column) -> Column:
    """Aggregate a confusion table into F1, predicting positive at the thresholds that match the condition."""
    tp, fp = (
        total(when(is_predicted_positive, col(count_col)))
        for count_col in ("pos", "neg")
    )
    return ratio_or_zero(tp * 2, tp + fp + F.sum("pos"))


def recall_at_fpr(max_fpr: float) -> Column:
    """Aggregate a confusion table into the highest recall among ROC corner points with FPR at most ``max_fpr``."""
    is_eligible = col("is_corner") & (ratio_or_zero("fp", "fp_total") <= max_fpr)
    return ratio_or_zero(F.max(when(is_eligible, col("tp"))), F.sum("pos"))


def pr_curve(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision and recall at every threshold, preceded by a start point at recall 0."""
    point = {name: col(name) for name in ("point", "threshold", "tp", "fp")}
    point |= {"precision": _precision(), "recall": _true_positive_rate()}
    start = {
        "point": 0,
        "threshold": None,
        "tp": 0,
        "fp": 0,
        "precision": 1.0,
        "recall": 0.0,
    }
    return confusion.select(*by, _prepend_start_point(start, point))


def roc_curve(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC curve's corner points, numbered consecutively after a start point at the origin."""
    corners = ordinal_rank(
        materialize(_corner_points(confusion, by)), by, [-col("threshold")], "point"
    )
    start = {"point": 0, "threshold": None, "fpr": 0.0, "tpr": 0.0}
    return corners.select(
        *by, _prepend_start_point(start, {name: col(name) for name in start})
    )


def cutoffs_by_fpr(
    confusion: DataFrame, by: Sequence[str], max_pct: int = 10
) -> DataFrame:
    """Return the highest corner point threshold and its TPR for each FPR, rounded to a whole percent."""
    corners = _corner_points(confusion, by).withColumn(
        "fpr_pct", rint(col("fpr") * 100).cast("int")
    )
    return (
        corners.where(col("fpr_pct").between(1, max_pct) & col("tpr").isNotNull())
        .groupBy(*by, "fpr_pct")
        .agg(
            round_scaled(F.max("threshold"), 2).alias("threshold"),
            round_scaled(max_by("tpr", "threshold"), 2).alias("tpr"),
        )
    )


def best_f1_thresholds(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1 for each group, breaking ties by highest threshold."""
    denominator = col("tp") + col("fp") + col("tp_total")
    # Unlike doubles, 24 decimal places distinguish all fractions with denominators below 10^12.
    sort_key = col("tp").cast("decimal(38,24)") / denominator.cast("decimal(14,0)")
    candidate = struct(
        "threshold", (col("tp") * 2 / denominator).alias("f1"), "tp", "fp"
    )
    best = max_by(candidate, struct(sort_key, "threshold")).alias("best")
    return confusion.groupBy(*by).agg(best).select(*by, "best.*")


def recall_at_budget(
    confusion: DataFrame, by: Sequence[str], max_fraction: Fraction
) -> DataFrame:
    """Compute each group's recall when flagging at most ``max_fraction`` of its rows. Ties are never split."""
    n_flagged = col("tp") + col("fp")
    n_rows = col("tp_total") + col("fp_total")
    is_within_budget = (
        n_flagged * max_fraction.denominator <= n_rows * max_fraction.numerator
    )
    n_true_positives = total(when(is_within_budget, col("pos")))
    return confusion.groupBy(*by).agg(
        F.max(n_rows).alias("n_scored"),
        F.min(when(is_within_budget, col("threshold"))).alias("threshold"),
        total(when(is_within_budget, col("pos") + col("neg"))).alias("n_flagged"),
        n_true_positives.alias("n_caught"),
        ratio_or_zero(n_true_positives, F.sum("pos")).alias("recall"),
    )


def _precision() -> Column:
    return col("tp") / (col("tp") + col("fp"))


def _true_positive_rate() -> Column:
    return safe_ratio("tp", "tp_total")


def _corner_points(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    rates = {"fpr": safe_ratio("fp", "fp_total"), "tpr": _true_positive_rate()}
    return confusion.where("is_corner").select(*by, "threshold", *alias_columns(rates))


def _prepend_start_point(
    start: Mapping[str, object], point: Mapping[str, Column]
) -> Column:
    """Return a generator expression that emits each point, plus the start point before a group's first one."""
    start_struct = struct(*[lit(value).alias(name) for name, value in start.items()])
    point_struct = struct(*alias_columns(point))
    return inline(
        when(col("point") == 1, array(start_struct, point_struct)).otherwise(
            array(point_struct)
        )
    )
