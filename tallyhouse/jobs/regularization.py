"""Lasso feature selection. Each run writes the ``path`` and ``selected_features`` tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df
from tallyhouse.functions.numbers import is_finite
from tallyhouse.models.examples import Examples
from tallyhouse.models.lasso import PATH_SCHEMA, fit_lasso_path
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.plans.training import task_examples
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import releases_scratch
from tallyhouse.tasks import CASHFLOW

N_FOLDS = 5


@releases_scratch
def shortfall_lasso_path(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weights of the standardized cash-flow features for 31 decreasing lasso penalties.

    Training businesses with a finite amount are assigned round-robin to five folds in id order. The penalty
    with the lowest cross-validation error is flagged as ``chosen``. Fewer than five businesses give an empty path.
    """
    path = _compute_lasso_path(task_examples(spark, input_dir, CASHFLOW))
    selected = path.where(col("chosen") & (col("weight") != 0)).select(
        "feature", "weight", "penalty"
    )
    publish_tables(
        spark,
        {"path": path, "selected_features": selected.orderBy(-F.abs("weight"))},
        output_dir,
    )
    return path


def _compute_lasso_path(examples: Examples) -> DataFrame:
    spark = examples.rows.sparkSession
    has_amount = is_finite("amount")
    if len(examples.train.rows.where(has_amount).take(N_FOLDS)) < N_FOLDS:
        return create_local_df(spark, [], PATH_SCHEMA)
    train = examples.standardized().train.where(has_amount)
    ranked_train = replace(
        train, rows=ordinal_rank(train.rows, [], [train.key], "_position")
    )
    return fit_lasso_path(ranked_train, "amount", col("_position") % N_FOLDS).table(
        spark
    )
