"""Benchmark linear models against random forests. Each run writes the ``benchmark`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.draws import DEFAULT_SEED
from tallyhouse.models.comparison import compare_models
from tallyhouse.models.examples import Examples
from tallyhouse.models.trees import DEFAULT_FOREST, ForestSettings
from tallyhouse.plans.entities import read_entities
from tallyhouse.plans.training import fraud_examples, task_examples
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import releases_scratch
from tallyhouse.synthetic.recipes import generate_signal_examples
from tallyhouse.tasks import ADOPTION, CASHFLOW, FRAUD, LOAN_DEFAULT, Task


@releases_scratch
def compare_adoption_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare logistic regression and a random forest on ROC AUC and call list precision."""
    return _report(
        task_examples(spark, input_dir, ADOPTION), ADOPTION, forest, output_dir
    )


@releases_scratch
def compare_fraud_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare logistic regression and a random forest on imbalanced classification metrics."""
    return _report(
        fraud_examples(spark, input_dir, labelled_ids=False), FRAUD, forest, output_dir
    )


@releases_scratch
def compare_cashflow_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare linear models and random forests on shortfall amount regression and shortfall classification."""
    return _report(
        task_examples(spark, input_dir, CASHFLOW), CASHFLOW, forest, output_dir
    )


@releases_scratch
def compare_loan_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare linear models and random forests on days-to-default regression and default classification."""
    return _report(
        task_examples(spark, input_dir, LOAN_DEFAULT), LOAN_DEFAULT, forest, output_dir
    )


@releases_scratch
def compare_signal_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    task: Task = ADOPTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a task's benchmark on a clean synthetic signal, with one example per entity.

    This shows achievable model performance before fault injection, which helps tune the task's difficulty.
    """
    entity_ids_df = read_entities(spark, input_dir, task.entity_table)
    return _report(
        generate_signal_examples(entity_ids_df, task, seed), task, forest, output_dir
    )


def _report(
    examples: Examples, task: Task, forest: ForestSettings, output_dir: str | None
) -> DataFrame:
    report_df = compare_models(examples, task.kind, forest)
    publish_tables(report_df.sparkSession, {"benchmark": report_df}, output_dir)
    return report_df
