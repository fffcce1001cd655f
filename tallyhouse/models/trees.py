"""Random forests and gradient-boosted trees."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyhouse.frames import cached, repartition_for_parallelism
from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.functions.numbers import is_finite
from tallyhouse.models.boosting import BoostedTrees, fit_boosted_trees
from tallyhouse.models.forests import Forest, fit_random_forest
from tallyhouse.models.preparation import (
    ESTIMATOR_COLUMNS,
    LABEL,
    NO_TRAINING_ROWS_MESSAGE,
    TrainingRows,
    class_label,
)
from tallyhouse.session import (
    get_large_boosting_threshold,
    get_large_forest_threshold,
    choose_num_partitions,
)
from tallyhouse.sources.filesystem import get_filesystem_and_path

_IS_VALIDATION = "_is_validation"
_OUTPUT = "_output"
# A few thousand stored rows, enough for scoring time to outweigh each task's cost of loading the trees.
_SCORING_BYTES_PER_TASK = 256 << 10
# Complete trees double in size with each level. Deeper trees fall back to MLlib, which stores only the nodes in use.
_MAX_COMPLETE_DEPTH = 12
# Boosting histograms are aggregated on the driver, so they must stay small.
_MAX_BOOSTED_DEPTH = 7
_MAX_BOOSTED_HISTOGRAMS = 4096


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every tree is bootstrapped from the full training set.

    Training takes one pass per tree level, so depth determines the cost.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 5
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training stops early once a tree improves validation loss by less than ``min_gain``."""

    max_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.6
    min_gain: float = 0.002
    min_leaf_rows: int = 20
    seed: int = DEFAULT_SEED


DEFAULT_FOREST = ForestSettings()
DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib pipeline of a feature assembler followed by a tree ensemble."""

    stages: PipelineModel

    @classmethod
    def of(cls, train: TrainingRows, ensemble: Model) -> "TreeModel":
        if getattr(ensemble, "hasSummary", False):
            # The summary references the session, which can't be serialized to tasks once it has observed metrics.
            ensemble._java_obj.setSummary(
                train.rows.sparkSession._jvm.scala.Option.empty()
            )
        if ensemble.hasParam("probabilityCol"):
            ensemble.setProbabilityCol(_OUTPUT).setRawPredictionCol(
                ""
            ).setPredictionCol("")
        else:
            ensemble.setPredictionCol(_OUTPUT)
        return cls(PipelineModel([train.assembler(), ensemble]))

    @property
    def features(self) -> list[str]:
        return self.stages.stages[0].getInputCols()

    @property
    def ensemble(self) -> Model:
        [_, ensemble] = self.stages.stages
        return ensemble

    @property
    def n_trees(self) -> int:
        return self.ensemble.getNumTrees

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a classifier's probability of label 1, or a regressor's prediction."""
        return self.predict_in_place(
            repartition_for_parallelism(df, _SCORING_BYTES_PER_TASK), output_col
        )

    def predict_in_place(self, df: DataFrame, output_col: str) -> DataFrame:
        """Like ``predict``, but without repartitioning, for input that already has enough parallelism."""
        output = (
            vector_to_array(_OUTPUT)[1]
            if self.ensemble.hasParam("probabilityCol")
            else col(_OUTPUT)
        )
        return self.stages.transform(df).select(*df.columns, output.alias(output_col))

    def save(self, path: str) -> None:
        self.stages.save(path)

    @classmethod
    def load(cls, path: str) -> "TreeModel":
        return cls(PipelineModel.load(path))


ForestModel = TreeModel | Forest


def load_forest(spark: SparkSession, path: str) -> ForestModel:
    """Load a saved forest as a ``TreeModel`` or a ``Forest``, depending on its format."""
    fs, stages_path = get_filesystem_and_path(spark, f"{path}/stages")
    return TreeModel.load(path) if fs.exists(stages_path) else Forest.load(spark, path)


def fit_forest_classifier(
    train: TrainingRows, label: str, settings: ForestSettings = DEFAULT_FOREST
) -> ForestModel:
    """Fit a random forest that predicts the probability of label 1. Each split considers sqrt(n_features) features."""
    make_estimator = partial(RandomForestClassifier, featureSubsetStrategy="sqrt")
    return _fit_forest(
        make_estimator,
        train,
        class_label(label),
        math.ceil(math.sqrt(len(train.features))),
        settings,
    )


def fit_forest_regressor(
    train: TrainingRows, target: str, settings: ForestSettings = DEFAULT_FOREST
) -> ForestModel:
    """Fit a random forest regressor on the rows with a finite target. Each split considers all features."""
    make_estimator = partial(RandomForestRegressor, featureSubsetStrategy="all")
    return _fit_forest(
        make_estimator,
        train.where(is_finite(target)),
        col(target).alias(LABEL),
        len(train.features),
        settings,
    )


def fit_boosted_classifier(
    train_val: TrainingRows,
    label: str,
    is_validation: Column,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> TreeModel | BoostedTrees:
    """Fit boosted trees that predict the probability of label 1. Validation rows are used only for early stopping."""
    n_rows, n_validation = train_val.rows.agg(
        count("*"), count_if(is_validation)
    ).first()
    n_train = n_rows - n_validation
    n_trees = settings.max_trees
    depth = settings.max_depth
    fits_on_driver = (
        1 <= depth <= _MAX_BOOSTED_DEPTH
        and len(train_val.features) << depth <= _MAX_BOOSTED_HISTOGRAMS
    )
    if (
        fits_on_driver
        and n_trees > 0
        and n_train >= max(get_large_boosting_threshold(train_val.rows.sparkSession), 1)
    ):
        params = (
            settings.learning_rate,
            settings.min_gain,
            settings.min_leaf_rows,
            settings.seed,
        )
        return fit_boosted_trees(
            train_val,
            class_label(label),
            is_validation.eqNullSafe(True),
            n_train,
            n_trees,
            depth,
            *params,
        )
    booster = GBTClassifier(
        maxIter=settings.max_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        validationTol=settings.min_gain,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
        **ESTIMATOR_COLUMNS,
    )
    if n_validation:
        booster.setValidationIndicatorCol(_IS_VALIDATION)
    with cached(
        _partition_and_sort_by_key(train_val, n_rows).as_vectors(
            class_label(label), is_validation.alias(_IS_VALIDATION)
        )
    ) as vectors:
        return TreeModel.of(train_val, booster.fit(vectors))


def _fit_forest(
    make_estimator: Callable[..., Estimator],
    train: TrainingRows,
    target: Column,
    max_features: int,
    settings: ForestSettings,
) -> ForestModel:
    """Fit with ``fit_random_forest`` for large tables within the depth limit, and with MLlib otherwise.

    MLlib traverses each tree one row at a time, which is affordable only for small tables.
    """
    n_rows = train.rows.count()
    depth = settings.max_depth
    if (
        n_rows
        and n_rows >= get_large_forest_threshold(train.rows.sparkSession)
        and 1 <= depth <= _MAX_COMPLETE_DEPTH
    ):
        return fit_random_forest(
            train,
            target,
            n_rows,
            settings.trees,
            depth,
            max_features,
            settings.min_leaf_rows,
            settings.seed,
        )
    estimator = make_estimator(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
        **ESTIMATOR_COLUMNS,
    )
    with cached(
        _partition_and_sort_by_key(train, n_rows).as_vectors(target)
    ) as vectors:
        return TreeModel.of(train, estimator.fit(vectors))


def _partition_and_sort_by_key(train: TrainingRows, n_rows: int) -> TrainingRows:
    """Repartition the training rows by key and sort each partition by it.

    MLlib samples rows by position within partitions. This layout makes training independent of
    how the input was stored, and makes recomputing a lost partition deterministic.
    """
    if not n_rows:
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    n_partitions = choose_num_partitions(train.rows.sparkSession, n_rows)
    return replace(
        train,
        rows=train.rows.repartition(n_partitions, train.key).sortWithinPartitions(
            train.key
        ),
    )
