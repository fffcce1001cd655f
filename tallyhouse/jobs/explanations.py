"""Explain models with per-row Shapley values and per-feature accumulated local effects (ALE).

Shapley runs write the ``contributions`` and ``feature_ranking`` tables. ALE runs write ``effects``.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number

from tallyhouse.frames import union_all
from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.models.coalitions import (
    DEFAULT_PERMUTATIONS,
    FittedModel,
    sampled_shapley_values,
    typical_row,
)
from tallyhouse.models.effects import DEFAULT_INTERVALS, accumulated_local_effects
from tallyhouse.models.linear import LinearModel, fit_logistic
from tallyhouse.models.preparation import TrainingRows, fit_scaler
from tallyhouse.models.trees import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest_classifier,
)
from tallyhouse.operators.encoding import fit_label_encoding
from tallyhouse.operators.joins import repeat_rows
from tallyhouse.plans.fraud_rows import (
    FRAUD_CATEGORIES,
    FRAUD_FEATURES,
    encode_transactions,
    read_fraud_transactions,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import TRANSACTION_MEASURES
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import materialize, releases_scratch

_NUMERIC_FEATURES = (*TRANSACTION_MEASURES, "account_age_days")


@releases_scratch
def explain_models(
    models: Mapping[str, FittedModel],
    rows: DataFrame,
    key: str,
    typical: Mapping[str, object],
    output_dir: str | None = None,
    n_rings: int = DEFAULT_PERMUTATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute per-row feature contributions for each model with ``models.coalitions.sampled_shapley_values``.

    Writes and returns the contributions. Also writes a ranking of each model's features by ``importance``
    (mean absolute contribution), along with the mean standard error of the individual contributions.
    """

    def compute_contributions(name: str) -> DataFrame:
        shapley_df = sampled_shapley_values(
            models[name], rows, key, typical, n_rings, seed
        )
        return materialize(shapley_df.select(lit(name).alias("model"), "*"))

    spark = rows.sparkSession
    contributions_df = union_all(
        run_concurrently(
            spark, {name: partial(compute_contributions, name) for name in models}
        ).values()
    )
    importance_df = contributions_df.groupBy("model", "feature").agg(
        avg(F.abs("contribution")).alias("importance"),
        avg("std_error").alias("mean_std_error"),
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("importance"), "feature")
    )
    ranking_df = importance_df.withColumn("importance_rank", rank)
    publish_tables(
        spark,
        {"contributions": contributions_df, "feature_ranking": ranking_df},
        output_dir,
    )
    return contributions_df


@releases_scratch
def fraud_score_explanations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    n_rings: int = DEFAULT_PERMUTATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Explain each unlabelled transaction's fraud probability relative to the median training row.

    Fits and explains the fraud baseline's class-balanced ``forest`` and an unweighted ``logistic`` regression.
    A transaction's contributions sum to the difference between its probability and that of the median row.
    """
    train, unlabelled_df = _split_labelled_unlabelled(
        read_fraud_transactions(spark, input_dir)
    )
    compute_medians = partial(
        typical_row, repeat_rows(train.rows, train.weight), FRAUD_FEATURES
    )
    models = run_concurrently(
        spark, _get_fraud_trainers(train, forest) | {"typical": compute_medians}
    )
    reference_row = models.pop("typical")
    contributions_df = explain_models(
        models,
        unlabelled_df,
        "transaction_id",
        reference_row,
        output_dir,
        n_rings,
        seed,
    )
    column_renames = {
        "prediction": "fraud_probability",
        "base_prediction": "base_probability",
    }
    return contributions_df.drop("std_error").withColumnsRenamed(column_renames)


@releases_scratch
def fraud_feature_effects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    n_intervals: int = DEFAULT_INTERVALS,
) -> DataFrame:
    """Compute how the fraud probability varies with each transaction measure and with account age.

    Returns ALE curves for the class-balanced ``forest`` and the unweighted ``logistic`` regression over all
    unlabelled transactions. The curves show the feature values at which predicted risk starts to rise.
    """
    train, unlabelled_df = _split_labelled_unlabelled(
        read_fraud_transactions(spark, input_dir).drop("transaction_id")
    )
    trainers = _get_fraud_trainers(train, forest)
    features_df = materialize(unlabelled_df.select(*FRAUD_FEATURES))

    def compute_ale(name: str) -> DataFrame:
        curves_df = accumulated_local_effects(
            trainers[name](), features_df, _NUMERIC_FEATURES, n_intervals
        )
        return materialize(curves_df.select(lit(name).alias("model"), "*"))

    effects_df = union_all(
        run_concurrently(
            spark, {name: partial(compute_ale, name) for name in trainers}
        ).values()
    )
    publish_tables(
        spark,
        {"effects": effects_df.orderBy("model", "feature", "value_to")},
        output_dir,
    )
    return effects_df


def _split_labelled_unlabelled(
    transactions_df: DataFrame,
) -> tuple[TrainingRows, DataFrame]:
    """Split transactions into labelled and unlabelled sets that share the same categorical encoding."""
    enriched_df = materialize(transactions_df)
    encoded_df = encode_transactions(
        enriched_df, fit_label_encoding(enriched_df, FRAUD_CATEGORIES)
    )
    train = TrainingRows(
        encoded_df.dropna(subset="is_fraud"), "row_no", FRAUD_FEATURES, col("copies")
    )
    return train, encoded_df.where(col("is_fraud").isNull())


def _get_fraud_trainers(
    train: TrainingRows, forest: ForestSettings
) -> dict[str, Callable[[], FittedModel]]:
    def fit_unscaled_logistic() -> LinearModel:
        scaler = fit_scaler(repeat_rows(train.rows, train.weight), FRAUD_FEATURES)
        scaled_train = TrainingRows(
            scaler.apply(train.rows), train.key, FRAUD_FEATURES, train.weight
        )
        return fit_logistic(scaled_train, "is_fraud").on_raw_features(scaler)

    return {
        "forest": lambda: fit_forest_classifier(
            train.balanced("is_fraud"), "is_fraud", forest
        ),
        "logistic": fit_unscaled_logistic,
    }
