"""Measure how learnable a labelled table is, using gradient-boosted trees on an 80/10/10 split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.frames import create_local_df
from tallyhouse.functions.draws import DEFAULT_SEED, Draws
from tallyhouse.functions.numbers import as_flag
from tallyhouse.metrics.curves import cumulative_confusion, cutoffs_by_fpr, roc_auc
from tallyhouse.models.attribution import boosted_shapley_values, rank_features
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.trees import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    TreeModel,
    fit_boosted_classifier,
)
from tallyhouse.operators.cleaning import sanitize_features
from tallyhouse.operators.encoding import ordered_target_encode
from tallyhouse.operators.profiling import null_counts
from tallyhouse.operators.splits import split_three_way
from tallyhouse.sources.scratch import materialize
from tallyhouse.tasks import EVAL, TEST, TRAIN

_NUMERIC_FILL_VALUE = -1
# Encoding for a category not seen in any earlier row. A prior computed from the labels would leak each row's label.
_UNSEEN_RATE = 0.5
_SUMMARY_SCHEMA = """
    name STRING, label STRING, n_rows BIGINT, n_positive BIGINT, missing_share DOUBLE, n_features INT, n_trees INT
"""


@dataclass(frozen=True)
class LabelledTable:
    """A named dataset with a unique ``key``, a ``label`` whose positive class is 1, and raw features."""

    name: str
    rows: DataFrame
    key: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    seed: int = DEFAULT_SEED

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]


@dataclass(frozen=True)
class Probe:
    """A gradient-boosted model and the encoded rows of all three splits."""

    model: TreeModel
    rows: DataFrame

    def feature_ranking(self) -> DataFrame:
        """Rank features by mean absolute Shapley value on the test split."""
        return rank_features(
            boosted_shapley_values(self.model, self.rows.where(col("split") == TEST))
        )


def fit_probe(
    table: LabelledTable, settings: BoostingSettings = DEFAULT_BOOSTING
) -> Probe:
    """Split the rows and fit a classifier on ``train``, using ``eval`` only for early stopping.

    Missing numeric values are filled with -1. Categories are not normalized, and null is its own
    category. Ordered target encoding replaces each with its positive rate among the preceding training
    rows in a random order, so even an ID column can't leak a row's own label.
    """
    label_flag = as_flag(col(table.label) == 1).alias("flag")
    draws = Draws(table.key, table.seed)
    df = split_three_way(table.rows, draws["split"]).select(
        table.key, "split", label_flag, *table.features
    )
    df = materialize(sanitize_features(df, table.numeric, _NUMERIC_FILL_VALUE))
    if table.categorical:
        df = materialize(
            _ordered_target_encode(df, draws["order"], table.categorical), replaces=[df]
        )
    train_and_eval = TrainingRows(
        df.where(col("split") != TEST), table.key, table.features
    )
    return Probe(
        fit_boosted_classifier(train_and_eval, "flag", col("split") == EVAL, settings),
        df,
    )


def _ordered_target_encode(
    df: DataFrame, draws: Draws, categorical: Sequence[str]
) -> DataFrame:
    """Target-encode the categorical columns using only labels from the training split."""
    output_cols = {name: f"_code{i}" for i, name in enumerate(categorical)}
    masked_df = df.withColumn("flag", when(col("split") == TRAIN, col("flag")))
    encodings = ordered_target_encode(
        masked_df, draws, output_cols, "flag", _UNSEEN_RATE
    ).drop("position")
    encoded_df = df.drop(*categorical).join(encodings, draws.key_columns)
    return encoded_df.select(
        *[col(output_cols.get(name, name)).alias(name) for name in df.columns]
    )


def learnability_report(
    table: LabelledTable, settings: BoostingSettings = DEFAULT_BOOSTING
) -> dict[str, DataFrame]:
    """Build the ``summary``, ``features``, ``performance``, ``thresholds`` and ``feature_ranking`` tables.

    The summary's ``missing_share`` is the fraction of rows with a null or NaN in any column.
    """
    spark = table.rows.sparkSession
    probe = fit_probe(table, settings)
    confusion = cumulative_confusion(
        probe.model.predict(probe.rows, "prediction"), ["split"], mark_corners=True
    )
    metrics_df = confusion.groupBy("split").agg(
        F.sum(col("pos") + col("neg")), F.sum("pos"), roc_auc()
    )
    splits = {name: (0, 0, None) for name in (TRAIN, EVAL, TEST)} | {
        row[0]: row[1:] for row in metrics_df.collect()
    }
    n_rows, n_positive, _ = zip(*splits.values(), strict=True)
    feature_type = when(
        col("column_name").isin(list(table.numeric)), "numeric"
    ).otherwise("categorical")
    missing_share = 1 - table.rows.dropna().count() / sum(n_rows)
    summary = (
        table.name,
        table.label,
        sum(n_rows),
        sum(n_positive),
        missing_share,
        len(table.features),
    )
    return {
        "summary": create_local_df(
            spark, [(*summary, probe.model.n_trees)], _SUMMARY_SCHEMA
        ),
        "features": null_counts(table.rows.select(*table.features)).withColumn(
            "kind", feature_type
        ),
        "performance": create_local_df(
            spark,
            [(name, *metrics) for name, metrics in splits.items()],
            "split STRING, n_rows BIGINT, n_positive BIGINT, auc_roc DOUBLE",
        ),
        "thresholds": cutoffs_by_fpr(confusion.where(col("split") == TEST), []).orderBy(
            "fpr_pct"
        ),
        "feature_ranking": probe.feature_ranking(),
    }
