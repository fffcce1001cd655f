"""Scores of all valid prediction files, and the ranking of teams by them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, coalesce, col, lit, rint

from tallyhouse.functions.numbers import as_flag, safe_ratio
from tallyhouse.metrics.suites import (
    dual_target_metrics,
    ranking_metrics,
    rare_event_metrics,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import ordinal_rank
from tallyhouse.scoring.lines import (
    SUBMISSION_KEY,
    answer_key,
    join_answer_key,
    filter_by_tasks,
    parse_lines,
)
from tallyhouse.scoring.validation import find_file_problems
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.submissions import Submissions
from tallyhouse.tasks import TASKS, Task, TaskKind

_METRICS_BY_TASK_KIND = {
    TaskKind.RANKING: ranking_metrics,
    TaskKind.RARE_EVENT: rare_event_metrics,
    TaskKind.DUAL_TARGET: dual_target_metrics,
}
_DECIMALS = 4
_AMOUNT_DECIMALS = {"rmse": 2, "mae": 2}


@dataclass(frozen=True)
class ScoringResults:
    """The ``problems`` of invalid files, and the rounded metrics of valid ones by kind of task."""

    problems: DataFrame
    scores: Mapping[TaskKind, DataFrame]


def score_submissions(
    submissions: Submissions, outcomes: DataFrame, tasks: Sequence[Task] = TASKS
) -> ScoringResults:
    """Validate and score the teams' files. Lines are parsed and joined to the answer key once."""
    key = answer_key(outcomes, tasks)
    lines = materialize(join_answer_key(parse_lines(submissions.lines, tasks), key))
    matched = lines.dropna(subset="flag")
    problems = materialize(find_file_problems(submissions, lines, matched, key, tasks))
    scored = lookup(
        matched, problems.select(*SUBMISSION_KEY), SUBMISSION_KEY, "left_anti"
    )

    def score(kind: TaskKind) -> DataFrame:
        metrics = _METRICS_BY_TASK_KIND[kind](
            filter_by_tasks(scored, [task for task in tasks if task.kind is kind]),
            SUBMISSION_KEY,
        )
        if kind is TaskKind.RANKING:
            # With a single class there is nothing to rank, so the file stays unscored.
            metrics = metrics.dropna(subset="auc_roc")
        return metrics.select(
            *SUBMISSION_KEY, *[_round_metric(name) for name in kind.metrics]
        )

    steps = {task.kind: partial(score, task.kind) for task in tasks}
    return ScoringResults(problems, run_concurrently(outcomes.sparkSession, steps))


def rank_teams(
    teams: DataFrame, results: ScoringResults, tasks: Sequence[Task] = TASKS
) -> DataFrame:
    """One row per team: its rank, composite score, number of scored tasks and all its metrics.

    The composite is the mean of the primary metrics of the tasks that were scored, so skipping a
    task carries no penalty; ``tasks_scored`` shows who did. Teams without a score come last.
    """
    board = teams
    for task in tasks:
        metrics = [
            col(name).alias(f"{task.prefix}_{name}") for name in task.kind.metrics
        ]
        board = board.join(
            filter_by_tasks(results.scores[task.kind], [task]).select("team", *metrics),
            "team",
            "left",
        )

    primaries = [col(f"{task.prefix}_{task.primary_metric}") for task in tasks]
    n_scored = sum(as_flag(metric.isNotNull()) for metric in primaries)
    # Summed as whole ten-thousandths, the mean is exact where it lies halfway.
    units = sum(
        coalesce(rint(metric * 10**_DECIMALS), lit(0.0)) for metric in primaries
    )
    composite = rint(safe_ratio(units, n_scored)) / 10**_DECIMALS + 0.0
    rated = materialize(
        board.withColumns({"composite": composite, "tasks_scored": n_scored})
    )

    ranked = ordinal_rank(
        rated, [], [col("composite").isNull(), -col("composite"), "team"], "team_rank"
    )
    leading = [col("team_rank").cast("int"), "team", "composite", "tasks_scored"]
    return materialize(ranked.select(*leading, *board.drop("team").columns))


def _round_metric(metric: str) -> Column:
    return bround(metric, _AMOUNT_DECIMALS.get(metric, _DECIMALS)).alias(metric)
