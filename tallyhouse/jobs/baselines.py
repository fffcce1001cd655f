"""Baseline jobs for the four tasks: audit the raw tables, then generate, evaluate and write predictions.

Each run contains ``predictions``, ``metrics`` for the train and eval splits, and the audit tables
``table_sizes``, ``null_counts``, ``foreign_keys`` and ``class_balance``. Eval labels are used only
for metrics.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.numbers import round_clip, threshold_flag
from tallyhouse.metrics.suites import (
    dual_target_metrics,
    probability_metrics,
    ranking_metrics,
    rare_event_metrics,
)
from tallyhouse.models.linear import fit_linear, fit_logistic
from tallyhouse.models.preparation import TrainingRows, class_weights
from tallyhouse.models.trees import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest_classifier,
)
from tallyhouse.operators import profiling
from tallyhouse.operators.joins import repeat_rows
from tallyhouse.plans.fraud_model import FraudModel
from tallyhouse.plans.fraud_rows import read_fraud_transactions
from tallyhouse.plans.quality import report_foreign_key_integrity, report_duplicates
from tallyhouse.plans.training import label_transactions, task_examples
from tallyhouse.plans.transactions import (
    HISTORY_FEATURES,
    HISTORY_MODEL_FEATURES,
    fraud_history_features,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.tasks import ADOPTION, CASHFLOW, EVAL, FRAUD, LOAN_DEFAULT, TRAIN, Task

Tables = dict[str, DataFrame]

_EARLIEST_DEFAULT_DAYS = 1
_LATEST_DEFAULT_DAYS = 3650


@releases_scratch
def adoption_baseline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out customer's product adoption probability with logistic regression."""
    tables = read_tables(
        spark, input_dir, ["bank_customers", "products", "digital_activity"]
    )
    type_counts_df = profiling.value_counts(
        tables["products"], ["product_type"], top=10
    )
    return _run(
        spark,
        output_dir,
        partial(_build_adoption_results, spark, input_dir),
        tables,
        product_types=type_counts_df,
    )


@releases_scratch
def fraud_baseline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Predict each unlabelled transaction's fraud probability with a class-balanced random forest.

    In both training and reports, training rows are weighted by the join fan-out from duplicate
    customers and merchants. Held-out transactions count once.
    """

    def predict() -> Tables:
        transactions_df = materialize(read_fraud_transactions(spark, input_dir))
        scored_df = FraudModel.fit(transactions_df, forest).predict(
            transactions_df, "prediction"
        )
        predictions_df = scored_df.select(
            "transaction_id", "is_fraud", "copies", "prediction"
        )
        return _build_fraud_results(
            materialize(predictions_df, replaces=[transactions_df]),
            input_dir,
            col("copies"),
        )

    tables = read_tables(
        spark, input_dir, ["card_transactions", "bank_customers", "merchants"]
    )
    unlabelled_df = tables["card_transactions"].where(col("is_fraud").isNull())
    return _run(
        spark,
        output_dir,
        predict,
        tables,
        eval_repeats=report_duplicates({"card_transactions": unlabelled_df}),
    )


@releases_scratch
def cashflow_baseline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out business's cash flow shortfall amount and flag.

    Uses linear regression for the amount, rounded to the cent, and logistic regression for the flag.
    """
    tables = read_tables(
        spark, input_dir, ["businesses", "financials", "business_loans"]
    )
    month_counts_df = profiling.value_counts(tables["financials"], ["reporting_month"])
    predict = partial(
        _build_dual_target_results,
        spark,
        input_dir,
        CASHFLOW,
        round_clip("prediction", 2),
    )
    return _run(spark, output_dir, predict, tables, months=month_counts_df)


@releases_scratch
def loan_default_baseline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out loan's days to default and default flag.

    Uses linear regression for the days, rounded to an integer, and logistic regression for the flag.
    """
    tables = read_tables(
        spark, input_dir, ["loans", "bank_customers", "payment_history"]
    )
    delinquency_stats_df = profiling.describe_numeric(
        {"payment_history": tables["payment_history"].select("days_delinquent")}
    )
    rounded_days = round_clip(
        "prediction", 0, _EARLIEST_DEFAULT_DAYS, _LATEST_DEFAULT_DAYS
    ).cast("int")
    predict = partial(
        _build_dual_target_results, spark, input_dir, LOAN_DEFAULT, rounded_days
    )
    days_column = LOAN_DEFAULT.prediction_column
    return _run(
        spark, output_dir, predict, tables, days_late=delinquency_stats_df
    ).withColumn(days_column, col(days_column).cast("double"))


@releases_scratch
def fraud_history_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Predict fraud with a class-balanced random forest that adds time and customer history features.

    Returns the history features alongside each probability. The raw tables are not audited.
    """
    features_df = materialize(fraud_history_features(spark, input_dir))
    train = TrainingRows(
        features_df.dropna(subset="is_fraud"), "transaction_id", HISTORY_MODEL_FEATURES
    )
    model = fit_forest_classifier(train.balanced("is_fraud"), "is_fraud", forest)
    predictions_df = materialize(
        model.predict(features_df.where(col("is_fraud").isNull()), "prediction")
    )
    publish_tables(
        spark, _build_fraud_results(predictions_df, input_dir, lit(1)), output_dir
    )
    return predictions_df.select(
        "transaction_id",
        *HISTORY_FEATURES,
        col("prediction").alias(FRAUD.prediction_column)
    )


def _run(
    spark: SparkSession,
    output_dir: str | None,
    predict: Callable[[], Tables],
    tables: Tables,
    **details: DataFrame
) -> DataFrame:
    """Run prediction and the raw table audit concurrently, write both, and return the predictions."""

    def count_nulls() -> DataFrame:
        return materialize(profiling.report_per_table(tables, profiling.null_counts))

    results, null_counts_df = run_concurrently(
        spark, {"results": predict, "gaps": count_nulls}
    ).values()
    sizes_df = profiling.table_sizes(null_counts_df)
    foreign_keys_df = report_foreign_key_integrity(tables)
    audit_tables = {
        "table_sizes": sizes_df,
        "null_counts": null_counts_df,
        "foreign_keys": foreign_keys_df,
    }
    publish_tables(spark, results | audit_tables | details, output_dir)
    return results["predictions"]


def _build_adoption_results(spark: SparkSession, input_dir: str) -> Tables:
    examples = task_examples(spark, input_dir, ADOPTION).standardized()
    scored_df = fit_logistic(examples.train, "flag").predict(
        examples.rows, "prediction"
    )
    return _build_result_tables(
        ADOPTION,
        _filter_eval_split(scored_df),
        scored_df,
        ranking_metrics(scored_df, ["split"]),
    )


def _build_dual_target_results(
    spark: SparkSession, input_dir: str, task: Task, final_amount: Column
) -> Tables:
    """Fit and evaluate both targets. ``final_amount`` post-processes the raw ``prediction`` for submission."""
    examples = task_examples(spark, input_dir, task).standardized()
    train = examples.train
    trainers = {
        "prediction": partial(fit_linear, train, "amount"),
        "probability": partial(fit_logistic, train, "flag"),
    }
    scored_df = examples.rows
    for output_column, model in run_concurrently(spark, trainers).items():
        scored_df = model.predict(scored_df, output_column)
    scored_df = scored_df.withColumns(
        {"prediction": final_amount, "predicted_flag": threshold_flag("probability")}
    )

    probability_metrics_df = probability_metrics(
        scored_df.withColumn("prediction", col("probability")), ["split"]
    )
    auc_df = probability_metrics_df.select(
        "split", col("auc_roc").alias("probability_auc_roc")
    )
    return _build_result_tables(
        task,
        _filter_eval_split(scored_df),
        scored_df,
        dual_target_metrics(scored_df, ["split"]).join(auc_df, "split"),
    )


def _build_fraud_results(
    predictions_df: DataFrame, input_dir: str, copies: Column
) -> Tables:
    labelled_df = label_transactions(
        predictions_df, read_table(predictions_df.sparkSession, input_dir, "outcomes")
    )
    scored_df = repeat_rows(
        labelled_df, when(col("split") == TRAIN, copies).otherwise(1)
    )
    unlabelled_df = predictions_df.where(col("is_fraud").isNull()).withColumnRenamed(
        "transaction_id", "entity_id"
    )
    return _build_result_tables(
        FRAUD, unlabelled_df, scored_df, rare_event_metrics(scored_df, ["split"])
    )


def _filter_eval_split(scored_df: DataFrame) -> DataFrame:
    return scored_df.where(col("split") == EVAL)


def _build_result_tables(
    task: Task, predictions_df: DataFrame, scored_df: DataFrame, metrics: DataFrame
) -> Tables:
    return {
        "predictions": predictions_df.select(
            *[col(field).alias(name) for field, name in task.prediction_fields.items()]
        ),
        "metrics": metrics,
        "class_balance": class_weights(scored_df, "flag", ["split"]),
    }
