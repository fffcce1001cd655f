"""The labelled examples of each task, and what fitted models say about their features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.frames import create_local_df
from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.models.attribution import linear_shapley_values, rank_features
from tallyhouse.models.examples import Examples, attach_labels
from tallyhouse.models.learnability import LabelledTable, fit_probe
from tallyhouse.models.linear import fit_linear, fit_logistic
from tallyhouse.models.preparation import TrainingRows, fit_scaler
from tallyhouse.models.rebalancing import rebalance
from tallyhouse.models.selection import forward_selection
from tallyhouse.operators.cleaning import sanitize_features
from tallyhouse.operators.encoding import fit_label_encoding, ordered_target_encode
from tallyhouse.plans import features, fraud_rows
from tallyhouse.plans.entities import deduplicate_entities, read_entities
from tallyhouse.scoring.lines import answer_key
from tallyhouse.sources.catalog import TRANSACTION_MEASURES
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.tasks import ADOPTION, CASHFLOW, EVAL, FRAUD, LOAN_DEFAULT, TRAIN, Task

USUAL_FRAUD_RATE = 0.04

_CODED_CATEGORIES = {
    "customer_id": "customer_code",
    "merchant_id": "merchant_code",
    "is_online": "online_code",
}
_ENTITY_FEATURES = {
    ADOPTION: features.adoption_features,
    CASHFLOW: features.cashflow_features,
    LOAN_DEFAULT: features.loan_features,
}


def task_examples(spark: SparkSession, folder: str, task: Task) -> Examples:
    """A task's unscaled feature rows that have a label, of both splits."""
    if task is FRAUD:
        return fraud_examples(spark, folder)
    outcomes = read_table(spark, folder, "outcomes")
    return attach_labels(_ENTITY_FEATURES[task](spark, folder), outcomes, task)


def fraud_examples(
    spark: SparkSession, folder: str, labelled_ids: bool = True
) -> Examples:
    """The examples of the fraud task. Without ``labelled_ids``, only the held-out ones have an ``entity_id``."""
    outcomes = read_table(spark, folder, "outcomes")
    rows = materialize(
        fraud_rows.read_fraud_transactions(spark, folder, labelled_ids=labelled_ids)
    )
    coded = fraud_rows.encode_transactions(
        rows, fit_label_encoding(rows, fraud_rows.FRAUD_CATEGORIES)
    )
    return Examples(
        label_transactions(coded, outcomes),
        fraud_rows.FRAUD_FEATURES,
        key="row_no",
        copies="copies",
    )


def label_transactions(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Transactions by ``entity_id`` with their ``split`` and ``flag``.

    Training rows carry their own label. The others take it from the answer key, or are left out.
    """
    named = rows.withColumnsRenamed({"transaction_id": "entity_id", "is_fraud": "flag"})
    answers = answer_key(outcomes, [FRAUD]).select("entity_id", "flag")
    held_out = named.where(col("flag").isNull()).drop("flag").join(answers, "entity_id")
    train = named.dropna(subset="flag").withColumn("split", lit(TRAIN))
    return train.unionByName(held_out.withColumn("split", lit(EVAL)))


def read_raw_labelled_transactions(spark: SparkSession, folder: str) -> LabelledTable:
    """All labelled transaction rows as delivered, with their raw measures and categories."""
    rows = read_table(spark, folder, "card_transactions").dropna(subset="is_fraud")
    features = TRANSACTION_MEASURES, fraud_rows.PAYMENT_CATEGORIES
    return LabelledTable("card_transactions", rows, "row_no", "is_fraud", *features)


def fraud_logistic_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The scaler and weights of a ridge logistic regression of fraud on the five measures."""
    train = sanitize_features(
        read_raw_labelled_transactions(spark, folder).rows, TRANSACTION_MEASURES
    )
    scaler = fit_scaler(train, TRANSACTION_MEASURES)
    model = fit_logistic(
        TrainingRows(scaler.apply(train), "row_no", TRANSACTION_MEASURES), "is_fraud"
    )
    rows = [
        (name, scaler.centers[name], scaler.spreads[name], weight)
        for name, weight in model.weights.items()
    ]
    rows.append(("intercept", None, None, model.intercept))
    return create_local_df(
        spark, rows, "feature STRING, center DOUBLE, spread DOUBLE, weight DOUBLE"
    )


@releases_scratch
def linear_feature_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by the dollars they move the shortfall model's held-out predictions."""
    examples = task_examples(spark, folder, CASHFLOW).standardized()
    model = fit_linear(examples.train, "amount")
    return rank_features(linear_shapley_values(model, examples.held_out))


@releases_scratch
def boosted_feature_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by how far they move the log odds of the signal report's boosted trees."""
    return fit_probe(read_raw_labelled_transactions(spark, folder)).feature_ranking()


@releases_scratch
def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """The cash-flow features in the order that best explains the training shortfalls, and which are worth it."""
    return forward_selection(task_examples(spark, folder, CASHFLOW).train, "amount")


@releases_scratch
def rebalance_classes(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A fraud training set with equal classes: fraud is tripled by SMOTE and the rest is undersampled."""
    labelled = read_table(spark, folder, "card_transactions").where(
        col("is_fraud").isin(0, 1)
    )
    first = deduplicate_entities(
        labelled, "card_transactions", "row_no", *TRANSACTION_MEASURES, "is_fraud"
    ).drop("transaction_id")
    rows = materialize(sanitize_features(first, TRANSACTION_MEASURES))
    return rebalance(rows, Draws("row_no", seed), TRANSACTION_MEASURES, "is_fraud")


@releases_scratch
def ordered_category_codes(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Each transaction's customer, merchant and channel as the fraud rate of those before it in a random order.

    No transaction's own label reaches its codes. Unlabelled ones get the rate of all labelled ones.
    """
    rows = materialize(
        read_entities(
            spark, folder, "card_transactions", *_CODED_CATEGORIES, "is_fraud"
        )
    )
    draws = Draws("transaction_id", seed)["order"]
    coded = ordered_target_encode(
        rows, draws, _CODED_CATEGORIES, "is_fraud", USUAL_FRAUD_RATE
    )
    return coded.withColumnRenamed("position", "new_position")
