"""Metric suites for each task type. Results are unrounded, with one row per prediction set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from tallyhouse.frames import union_all
from tallyhouse.functions.numbers import as_flag, ratio_or_zero
from tallyhouse.metrics.curves import (
    cumulative_confusion,
    f1_where,
    pr_auc,
    recall_at_fpr,
    roc_auc,
)
from tallyhouse.metrics.pointwise import f1, binary_prediction_auc, mae, r_squared, rmse
from tallyhouse.metrics.ranking import (
    precision_at,
    cumulative_precision,
    sum_precision_at_hits,
)

CAMPAIGN_SIZE = 1000
DECISION_THRESHOLD = 0.5
_TOP_K_VALUES = (100, 500, CAMPAIGN_SIZE)
_MAX_FPR = 0.05


def ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, precision at three values of k, and two variants of average precision at 1000.

    ``map_1000`` divides by the total number of positives, capped at 1000. ``hit_precision_1000`` divides
    by the number of positives in the top 1000.
    """
    auc_summary = (
        cumulative_confusion(scored, by)
        .groupBy(*by)
        .agg(
            roc_auc().alias("auc_roc"),
            least(F.sum("pos"), lit(CAMPAIGN_SIZE)).alias("_listable"),
        )
    )
    top_k_summary = (
        cumulative_precision(scored, by, CAMPAIGN_SIZE)
        .groupBy(*by)
        .agg(
            *[precision_at(k).alias(f"prec_{k}") for k in _TOP_K_VALUES],
            sum_precision_at_hits().alias("_summed"),
            F.max("hits").alias("_listed"),
        )
    )
    ap_cols = {
        "map_1000": ratio_or_zero("_summed", "_listable"),
        "hit_precision_1000": ratio_or_zero("_summed", "_listed"),
    }
    return (
        _merge_summaries(auc_summary, top_k_summary, by)
        .withColumns(ap_cols)
        .drop("_summed", "_listable", "_listed")
    )


def rare_event_metrics(
    scored: DataFrame, by: Sequence[str], flag_at_cutoff: bool = True
) -> DataFrame:
    """Compute PR AUC, F1 at the decision threshold, and recall at 5% FPR."""
    return (
        cumulative_confusion(scored, by, mark_corners=True)
        .groupBy(*by)
        .agg(
            pr_auc().alias("auc_pr"),
            _f1_at_threshold(flag_at_cutoff),
            recall_at_fpr(_MAX_FPR).alias("recall_at_5fpr"),
        )
    )


def probability_metrics(
    scored: DataFrame, by: Sequence[str], flag_at_cutoff: bool = True
) -> DataFrame:
    """Compute ROC AUC, and F1 at the decision threshold."""
    confusion = cumulative_confusion(scored, by)
    return confusion.groupBy(*by).agg(
        roc_auc().alias("auc_roc"), _f1_at_threshold(flag_at_cutoff)
    )


def amount_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute RMSE, MAE and R squared of ``prediction`` against ``amount``."""
    return scored.groupBy(*by).agg(*_regression_error_metrics())


def dual_target_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the regression metrics, plus ROC AUC and F1 of ``predicted_flag`` against ``flag``."""
    return scored.groupBy(*by).agg(
        *_regression_error_metrics(),
        binary_prediction_auc("flag", "predicted_flag").alias("auc_roc"),
        f1("flag", "predicted_flag").alias("f1"),
    )


def reliability_curve(
    scored: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Return the row count, mean ``prediction`` and observed positive rate per equal-width probability bin."""
    bin_start = least(floor(col("prediction") * n_bins), lit(n_bins - 1)) / n_bins
    return scored.groupBy(*by, bin_start.alias("band_from")).agg(
        count("*").alias("n_rows"),
        avg("prediction").alias("mean_prediction"),
        avg(as_flag(col("flag") == 1)).alias("observed_rate"),
    )


def unpivot_metrics(*summaries: DataFrame) -> DataFrame:
    """Unpivot single-row summaries into one (``metric``, ``value``) row per column."""
    return union_all(
        summary.unpivot([], summary.columns, "metric", "value") for summary in summaries
    )


def _regression_error_metrics() -> list[Column]:
    metric_fns = {"rmse": rmse, "mae": mae, "r2": r_squared}
    return [
        metric_fn("amount", "prediction").alias(name)
        for name, metric_fn in metric_fns.items()
    ]


def _f1_at_threshold(flag_at_cutoff: bool) -> Column:
    threshold = col("threshold")
    is_predicted_positive = (
        threshold >= DECISION_THRESHOLD
        if flag_at_cutoff
        else threshold > DECISION_THRESHOLD
    )
    return f1_where(is_predicted_positive).alias("f1")


def _merge_summaries(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge two tables with one row per group. Unlike a join, this also handles null keys and an empty ``by``."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in combined.columns if name not in by]
    )
