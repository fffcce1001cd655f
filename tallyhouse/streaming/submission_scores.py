"""Provisional scores for the dual-target tasks, updated incrementally as prediction lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt

from tallyhouse.frames import cached
from tallyhouse.functions.numbers import is_finite, ratio_or_zero
from tallyhouse.scoring.lines import SUBMISSION_KEY, VALUE_FIELDS, get_scored_lines
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.runner import RunningStream, start_foreach_batch
from tallyhouse.streaming.store import UpsertTable
from tallyhouse.tasks import DUAL_TASKS

_PARTIAL_SUM_COLUMNS = (
    "squared_errors",
    "absolute_errors",
    "true_positives",
    "wrong_flags",
)
_SCHEMA = """
    team STRING, task STRING, n_scored BIGINT, rmse DOUBLE, mae DOUBLE, f1 DOUBLE,
    squared_errors DOUBLE, absolute_errors DOUBLE, true_positives BIGINT, wrong_flags BIGINT
"""


def start_submission_scores(
    submissions: DataFrame, input_dir: str, work_dir: str, interval: str | None = None
) -> RunningStream:
    """Start a stream that maintains ``scores``: RMSE, MAE and F1 per team and task over all usable lines so far.

    Files aren't validated, since they may still be incomplete. Each row also stores the partial sums
    for its metrics, which later batches add to. A streaming aggregation could hold those sums, but the
    upstream join could then not handle the skew from a team submitting the same id many times.
    """
    spark = submissions.sparkSession
    table = UpsertTable(spark, f"{work_dir}/scores", _SCHEMA, SUBMISSION_KEY)
    outcomes = read_table(spark, input_dir, "outcomes").where(is_finite("amount"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _compute_partial_sums(
                get_scored_lines(batch_df, outcomes, DUAL_TASKS).dropna(
                    subset=VALUE_FIELDS
                )
            )
        ) as batch_sums:
            previous_sums = table.read(
                as_of_batch=batch_id - 1, keys_of=batch_sums
            ).select(*batch_sums.columns)
            table.upsert(_compute_scores(batch_sums.union(previous_sums)), batch_id)

    return RunningStream(
        start_foreach_batch(submissions, upsert_batch, work_dir, interval),
        table,
        _PARTIAL_SUM_COLUMNS,
    )


def _compute_partial_sums(scored_lines: DataFrame) -> DataFrame:
    error = col("prediction") - col("amount")
    is_positive = col("flag") == 1
    is_predicted_positive = col("predicted_flag") == 1
    return scored_lines.groupBy(*SUBMISSION_KEY).agg(
        count("*").alias("n_scored"),
        F.sum(error * error).alias("squared_errors"),
        F.sum(F.abs(error)).alias("absolute_errors"),
        count_if(is_positive & is_predicted_positive).alias("true_positives"),
        count_if(is_positive != is_predicted_positive).alias("wrong_flags"),
    )


def _compute_scores(partial_sums: DataFrame) -> DataFrame:
    sums = partial_sums.groupBy(*SUBMISSION_KEY).agg(
        *[F.sum(name).alias(name) for name in ("n_scored", *_PARTIAL_SUM_COLUMNS)]
    )
    n_scored = col("n_scored")
    f1_numerator = col("true_positives") * 2
    return sums.withColumns(
        {
            "rmse": sqrt(col("squared_errors") / n_scored),
            "mae": col("absolute_errors") / n_scored,
            "f1": ratio_or_zero(f1_numerator, f1_numerator + col("wrong_flags")),
        }
    )
