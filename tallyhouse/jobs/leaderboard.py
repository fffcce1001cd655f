"""Score team submissions. Each run writes ``leaderboard``, sorted by rank, and ``errors``, sorted by team and task."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scoring.scorer import rank_teams, score_submissions
from tallyhouse.scoring.validation import add_problem_messages
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import releases_scratch
from tallyhouse.sources.submissions import scan_team_folders, submissions_from_table
from tallyhouse.sources.tables import read_table
from tallyhouse.tasks import TASKS


@releases_scratch
def leaderboard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    teams_dir: str | None = None,
) -> DataFrame:
    """Validate and score every team's four prediction files, and rank the teams.

    Answer keys come from the ``outcomes`` table in ``input_dir``. Predictions are read from
    ``<teams_dir>/<team>/<task>.csv`` if ``teams_dir`` is set, otherwise from the ``submissions`` table.
    """
    if teams_dir:
        submissions = scan_team_folders(spark, teams_dir)
    else:
        submissions = submissions_from_table(
            read_table(spark, input_dir, "submissions")
        )
    if submissions.lines.isEmpty() and submissions.teams.isEmpty():
        raise ValueError(
            f"No team was found in {teams_dir or input_dir}; files belong at <team>/<task>.csv."
        )

    results = score_submissions(submissions, read_table(spark, input_dir, "outcomes"))
    leaderboard_df = rank_teams(submissions.teams, results).orderBy("team_rank")
    errors_df = add_problem_messages(results.problems, TASKS).orderBy(
        "team", "task", "problem", "field"
    )
    publish_tables(
        spark, {"leaderboard": leaderboard_df, "errors": errors_df}, output_dir
    )
    return leaderboard_df
