"""Calibrate fraud probabilities to observed fraud rates.

Each run writes ``predictions`` and the calibration ``mapping``. It also writes ``metrics`` and ``reliability``
(per probability bin), both evaluated against the answer key before and after calibration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.metrics.pointwise import brier_score
from tallyhouse.metrics.suites import unpivot_metrics, reliability_curve
from tallyhouse.models.calibration import (
    fit_calibration,
    out_of_fold_scores,
    assign_folds,
)
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.trees import (
    DEFAULT_FOREST,
    ForestModel,
    ForestSettings,
    fit_forest_classifier,
)
from tallyhouse.plans.fraud_rows import read_transaction_measures
from tallyhouse.scoring.lines import answer_key
from tallyhouse.sources.catalog import TRANSACTION_MEASURES
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.tasks import FRAUD

N_FOLDS = 3


@releases_scratch
def calibrated_fraud_probabilities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each transaction's ``raw_score`` from class-balanced forests and its calibrated fraud probability.

    Class balancing makes a forest greatly overestimate fraud. Three forests trained on the five measures
    produce out-of-fold scores, and isotonic regression maps those scores to observed rates.
    Unlabelled transactions get the mean score across forests. The answer key is used only for evaluation.
    """

    def fit_fold(train_df: DataFrame) -> ForestModel:
        train = TrainingRows(train_df, "transaction_id", TRANSACTION_MEASURES)
        return fit_forest_classifier(train.balanced("is_fraud"), "is_fraud", forest)

    transactions_df = materialize(read_transaction_measures(spark, input_dir))
    folds_df = assign_folds(
        transactions_df, Draws("transaction_id", seed)["fold"], "is_fraud", N_FOLDS
    )
    scored_df = out_of_fold_scores(folds_df, N_FOLDS, fit_fold, "raw_score")
    scored_df = materialize(
        scored_df.select("transaction_id", "is_fraud", "fold", "raw_score"),
        replaces=[transactions_df],
    )
    calibration = fit_calibration(scored_df, "raw_score", "is_fraud")
    calibrated_df = calibration.apply(scored_df, "raw_score", "fraud_probability")

    unlabelled_df = calibrated_df.where(col("is_fraud").isNull())
    answer_key_df = answer_key(read_table(spark, input_dir, "outcomes"), [FRAUD])
    eval_df = unlabelled_df.join(
        answer_key_df, col("transaction_id") == col("entity_id")
    )
    unpivoted_df = eval_df.unpivot(
        "flag", ["raw_score", "fraud_probability"], "score", "prediction"
    )
    brier_df = eval_df.agg(
        brier_score("flag", "raw_score").alias("mse_before"),
        brier_score("flag", "fraud_probability").alias("mse_after"),
    )
    tables = {
        "predictions": unlabelled_df.select("transaction_id", "fraud_probability"),
        "mapping": calibration.knots(spark).toDF("raw_score", "fraud_probability"),
        "metrics": unpivot_metrics(brier_df),
        "reliability": reliability_curve(unpivoted_df, ["score"]),
    }
    publish_tables(spark, tables, output_dir)
    return calibrated_df
