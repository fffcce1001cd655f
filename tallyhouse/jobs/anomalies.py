"""Unsupervised anomaly detection to select transactions for review.

The review job writes all ``scores``, the ``review_list`` in rank order, the ``forest`` for scoring
future transactions, and ``metrics`` on the labelled subset. The reasons job writes the ``reasons``
for each flagged transaction, and ``main_reasons`` aggregated over the review list.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count_if, desc, row_number, when

from tallyhouse.frames import rows_from
from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.functions.numbers import as_flag
from tallyhouse.metrics.curves import cumulative_confusion, roc_auc
from tallyhouse.metrics.suites import unpivot_metrics
from tallyhouse.models.coalitions import exact_shapley_values, typical_row
from tallyhouse.models.isolation import IsolationForest, fit_isolation_forest
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.plans.curves import REVIEW_BUDGET
from tallyhouse.plans.fraud_rows import read_transaction_measures
from tallyhouse.sources.catalog import TRANSACTION_MEASURES
from tallyhouse.sources.outputs import new_run, publish_tables, write_tables
from tallyhouse.sources.scratch import materialize, releases_scratch


@releases_scratch
def fraud_anomaly_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Fraction = REVIEW_BUDGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank all transactions by anomaly score and flag the top ``budget`` fraction (default 5%) for review.

    An isolation forest scores the five measures jointly, with ties broken by id. Labels are only used for metrics.
    """
    transactions = materialize(read_transaction_measures(spark, input_dir))
    forest = fit_isolation_forest(
        transactions, Draws("transaction_id", seed), TRANSACTION_MEASURES
    )
    ranked = _rank_anomalies(transactions, forest, budget)
    scores = ranked.select("transaction_id", "anomaly_score", "anomaly_rank", "review")
    flagged = materialize(
        scores.where("review")
        .drop("review")
        .join(transactions.drop("is_fraud"), "transaction_id")
    )
    tables = {
        "scores": scores,
        "review_list": flagged.orderBy("anomaly_rank"),
        "metrics": _evaluate_against_labels(ranked),
    }
    with new_run(spark, output_dir) as run_dir:
        forest.save(f"{run_dir}/forest")
        write_tables(spark, tables, run_dir)
    return scores


@releases_scratch
def fraud_anomaly_reasons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget: Fraction = REVIEW_BUDGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each feature's contribution to the anomaly score of every transaction on the review list.

    The list matches ``fraud_anomaly_review`` for the same budget and seed. Returns one row per transaction and
    feature, with its ``value``, the median ``typical_value`` and its exact Shapley ``contribution``, ranked in
    descending order. A transaction's contributions sum to its ``anomaly_score`` minus the ``typical_score``.
    """
    transactions = materialize(read_transaction_measures(spark, input_dir))
    keys = ["transaction_id", "anomaly_rank"]
    forest = fit_isolation_forest(
        transactions, Draws("transaction_id", seed), TRANSACTION_MEASURES
    )
    flagged = materialize(
        _rank_anomalies(transactions, forest, budget)
        .where("review")
        .select(*keys)
        .join(transactions, "transaction_id")
    )
    baseline = (
        dict.fromkeys(TRANSACTION_MEASURES, 0.0)
        if transactions.isEmpty()
        else typical_row(transactions, TRANSACTION_MEASURES)
    )

    feature_values = rows_from(
        {"feature": name, "value": col(name), "typical_value": baseline[name]}
        for name in baseline
    )
    shapley_values = exact_shapley_values(forest, flagged, "transaction_id", baseline)
    rank = row_number().over(
        Window.partitionBy("transaction_id").orderBy(desc("contribution"), "feature")
    )
    reasons = flagged.select(*keys, feature_values).join(
        shapley_values, ["transaction_id", "feature"]
    )
    column_renames = {"prediction": "anomaly_score", "base_prediction": "typical_score"}
    reasons = materialize(
        reasons.withColumnsRenamed(column_renames).withColumn("reason_rank", rank)
    )
    main_reasons = reasons.groupBy("feature").agg(
        count_if(col("reason_rank") == 1).alias("n_transactions"),
        avg("contribution").alias("mean_contribution"),
    )
    tables = {
        "reasons": reasons.orderBy("anomaly_rank", "reason_rank"),
        "main_reasons": main_reasons,
    }
    publish_tables(spark, tables, output_dir)
    return reasons


def _rank_anomalies(
    rows: DataFrame, forest: IsolationForest, budget: Fraction
) -> DataFrame:
    scored = materialize(
        forest.score(rows, ["transaction_id", "is_fraud"]).drop("mean_path_length")
    )
    ranked = ordinal_rank(
        scored, [], [-col("anomaly_score"), "transaction_id"], "anomaly_rank"
    )
    within_budget = (
        col("anomaly_rank") * budget.denominator
        <= col("anomaly_rank_total") * budget.numerator
    )
    return materialize(ranked.withColumn("review", within_budget), replaces=[scored])


def _evaluate_against_labels(ranked: DataFrame) -> DataFrame:
    labelled = ranked.dropna(subset="is_fraud").withColumnsRenamed(
        {"is_fraud": "flag", "anomaly_score": "prediction"}
    )
    fraud_recall = avg(when(col("flag") == 1, as_flag(col("review")))).alias(
        "fraud_share_under_review"
    )
    return unpivot_metrics(
        cumulative_confusion(labelled, []).agg(roc_auc().alias("auc_roc")),
        labelled.agg(fraud_recall),
    )
