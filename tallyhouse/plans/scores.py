"""Validation and official scores of the prediction files in the ``submissions`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.metrics.uncertainty import compare_roc_aucs
from tallyhouse.operators.cleaning import first_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.scoring.lines import (
    SUBMISSION_KEY,
    answer_key,
    join_answer_key,
    parse_lines,
)
from tallyhouse.scoring.scorer import score_submissions
from tallyhouse.scoring.validation import audit_format, find_file_problems
from tallyhouse.sources.catalog import ARRIVAL_ORDER_COLUMN
from tallyhouse.sources.scratch import materialize, releases_scratch
from tallyhouse.sources.submissions import (
    Submissions,
    filter_team_rows,
    submissions_from_table,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.tasks import ADOPTION, DUAL_TASKS, FRAUD, PROBABILITY_TASKS, TASKS, Task


@releases_scratch
def submission_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem that voids a team's file for one of the four tasks."""
    submissions = _read_submissions(spark, folder)
    key = answer_key(read_table(spark, folder, "outcomes"), TASKS)
    parsed = parse_lines(submissions.lines, TASKS)
    return find_file_problems(
        submissions, parsed, join_answer_key(parsed, key, "inner"), key, TASKS
    )


def submission_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each file departs from the documented format, which is stricter than the scorer."""
    key = answer_key(read_table(spark, folder, "outcomes"), TASKS)
    return audit_format(_read_submissions(spark, folder).lines, key, TASKS)


@releases_scratch
def score_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area, precision at three list lengths and average precision of each valid adoption file."""
    return _compute_scores(spark, folder, [ADOPTION]).drop("task")


@releases_scratch
def score_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall area, F1 and recall at 5% false positives of each valid fraud file."""
    return _compute_scores(spark, folder, [FRAUD]).drop("task")


@releases_scratch
def score_dual_target(spark: SparkSession, folder: str) -> DataFrame:
    """Amount errors and flag agreement of each valid cash-flow and loan file."""
    return _compute_scores(spark, folder, DUAL_TASKS)


@releases_scratch
def team_auc_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the gap between every two teams' ROC areas is more than luck, on the adoption and fraud tasks.

    Only valid files take part, and each id of the answer key counts once, by its first line.
    """
    table = read_table(spark, folder, "submissions")
    tasks = PROBABILITY_TASKS
    key = answer_key(read_table(spark, folder, "outcomes"), tasks)
    lines = materialize(
        join_answer_key(
            parse_lines(filter_team_rows(table), tasks, keep=[ARRIVAL_ORDER_COLUMN]),
            key,
        )
    )
    matched = lines.dropna(subset="flag")
    problems = materialize(
        find_file_problems(submissions_from_table(table), lines, matched, key, tasks)
    )
    valid = lookup(
        matched, problems.select(*SUBMISSION_KEY), SUBMISSION_KEY, "left_anti"
    )
    scored = materialize(
        first_per_key(
            valid,
            [*SUBMISSION_KEY, "entity_id"],
            ARRIVAL_ORDER_COLUMN,
            ["prediction", "flag"],
        )
    )
    return materialize(compare_roc_aucs(scored, ["task"], "team"))


def _read_submissions(spark: SparkSession, folder: str) -> Submissions:
    return submissions_from_table(read_table(spark, folder, "submissions"))


def _compute_scores(
    spark: SparkSession, folder: str, tasks: Sequence[Task]
) -> DataFrame:
    results = score_submissions(
        _read_submissions(spark, folder), read_table(spark, folder, "outcomes"), tasks
    )
    [scores] = results.scores.values()
    return scores
