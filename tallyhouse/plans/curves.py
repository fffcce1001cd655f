"""ROC and PR curves, thresholds and campaign lists for all probability submissions, including invalid ones."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.metrics import curves
from tallyhouse.metrics.estimates import estimate_curve_areas
from tallyhouse.metrics.ranking import cumulative_precision
from tallyhouse.metrics.suites import CAMPAIGN_SIZE
from tallyhouse.scoring.lines import SUBMISSION_KEY, get_scored_lines
from tallyhouse.sources.scratch import releases_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.tasks import ADOPTION, FRAUD, PROBABILITY_TASKS, Task

REVIEW_BUDGET = Fraction(5, 100)


def pr_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative counts, precision and recall at each distinct score of each submission."""
    return curves.pr_curve(_build_confusion_table(spark, folder), SUBMISSION_KEY)


@releases_scratch
def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC curve of each submission, dropping redundant intermediate points."""
    return curves.roc_curve(
        _build_confusion_table(spark, folder, mark_corners=True), SUBMISSION_KEY
    )


@releases_scratch
def threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's threshold and true positive rate at false positive rates from 1% to 10%."""
    return curves.cutoffs_by_fpr(
        _build_confusion_table(spark, folder, mark_corners=True), SUBMISSION_KEY
    )


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each submission."""
    return curves.best_f1_thresholds(
        _build_confusion_table(spark, folder), SUBMISSION_KEY
    )


def recall_at_review_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's fraud recall when analysts can review only 5% of all transactions."""
    confusion_df = curves.cumulative_confusion(
        _read_scored_lines(spark, folder, [FRAUD]), ["team"]
    )
    return curves.recall_at_budget(confusion_df, ["team"], REVIEW_BUDGET)


@releases_scratch
def approx_curve_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ROC AUC to within 0.005 and PR AUC to within 0.02, without sorting the predictions."""
    return estimate_curve_areas(
        _read_scored_lines(spark, folder, PROBABILITY_TASKS), SUBMISSION_KEY
    )


def campaign_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's top 1000 customers by adoption probability, with the precision at each rank."""
    ranked_df = cumulative_precision(
        _read_scored_lines(spark, folder, [ADOPTION]), ["team"], CAMPAIGN_SIZE
    )
    return ranked_df.withColumnsRenamed(
        {"entity_id": "customer_id", "flag": "adopted"}
    ).select(
        "team",
        "list_rank",
        "customer_id",
        "prediction",
        "adopted",
        "hits",
        "precision",
        "hit_precision",
    )


def _read_scored_lines(
    spark: SparkSession, folder: str, tasks: Sequence[Task]
) -> DataFrame:
    return get_scored_lines(
        read_table(spark, folder, "submissions"),
        read_table(spark, folder, "outcomes"),
        tasks,
    )


def _build_confusion_table(
    spark: SparkSession, folder: str, mark_corners: bool = False
) -> DataFrame:
    return curves.cumulative_confusion(
        _read_scored_lines(spark, folder, PROBABILITY_TASKS),
        SUBMISSION_KEY,
        mark_corners,
    )
