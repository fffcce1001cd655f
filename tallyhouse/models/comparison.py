"""Compare linear models and random forests, trained on the same rows and evaluated on the held-out split."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit

from tallyhouse.frames import create_local_df, union_all
from tallyhouse.functions.numbers import as_flag
from tallyhouse.metrics.suites import (
    amount_metrics,
    probability_metrics,
    ranking_metrics,
    rare_event_metrics,
)
from tallyhouse.models.examples import Examples
from tallyhouse.models.linear import LinearModel, fit_linear, fit_logistic
from tallyhouse.models.preparation import TrainingRows
from tallyhouse.models.trees import (
    DEFAULT_FOREST,
    ForestSettings,
    TreeModel,
    fit_forest_classifier,
    fit_forest_regressor,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.tasks import EVAL, TRAIN, TaskKind

_REPORT_SCHEMA = "model STRING, metric STRING, value DOUBLE, n_train BIGINT, n_eval BIGINT, positive_rate DOUBLE"


@dataclass(frozen=True)
class _ModelGroup:
    """Candidate models for one target and the metrics used to compare them."""

    entrants: Mapping[str, Callable[[], LinearModel | TreeModel]]
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]


def compare_models(
    examples: Examples, kind: TaskKind, forest_settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Return one row per ``model`` and ``metric``, with the train and eval sizes and the positive rate.

    Features are standardized, classes are not weighted, and a probability of exactly 0.5
    is classified as negative.
    """
    spark, examples = examples.rows.sparkSession, examples.standardized()
    groups = _build_model_groups(examples.train, kind, forest_settings)
    results_by_group = run_concurrently(
        spark,
        {
            n: partial(_evaluate_model_group, group, examples)
            for n, group in enumerate(groups)
        },
    )
    results = [
        result
        for group_results in results_by_group.values()
        for result in group_results
    ]
    split_stats = (
        examples.one_by_one(examples.rows)
        .agg(
            count_if(col("split") == TRAIN),
            count_if(col("split") == EVAL),
            avg(as_flag(col("flag") == 1)),
        )
        .first()
    )
    return create_local_df(
        spark, [(*result, *split_stats) for result in results], _REPORT_SCHEMA
    )


def _build_model_groups(
    train: TrainingRows, kind: TaskKind, settings: ForestSettings
) -> list[_ModelGroup]:
    logistic = partial(fit_logistic, train, "flag")
    forest = partial(fit_forest_classifier, train, "flag", settings)
    if kind is TaskKind.RANKING:
        return [_ModelGroup({"logistic": logistic, "forest": forest}, _top_k_metrics)]
    if kind is TaskKind.RARE_EVENT:
        return [
            _ModelGroup(
                {"logistic": logistic, "forest": forest},
                partial(rare_event_metrics, flag_at_cutoff=False),
            )
        ]
    regressors = {
        "linear": partial(fit_linear, train, "amount"),
        "forest_regressor": partial(fit_forest_regressor, train, "amount", settings),
    }
    classifiers = {"logistic": logistic, "forest_classifier": forest}
    return [
        _ModelGroup(regressors, amount_metrics),
        _ModelGroup(classifiers, partial(probability_metrics, flag_at_cutoff=False)),
    ]


def _top_k_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking_metrics(scored, by).drop("map_1000")


def _evaluate_model_group(
    contest: _ModelGroup, examples: Examples
) -> list[tuple[str, str, float | None]]:
    models = run_concurrently(examples.rows.sparkSession, contest.entrants)
    predictions = union_all(
        model.predict(examples.held_out, "prediction")
        .drop(*examples.features)
        .withColumn("model", lit(name))
        for name, model in models.items()
    )
    metrics = contest.measure(examples.one_by_one(materialize(predictions)), ["model"])
    by_model = {row.model: row.asDict() for row in metrics.collect()}
    return [
        (name, metric, by_model.get(name, {}).get(metric))
        for name in models
        for metric in metrics.columns[1:]
    ]
