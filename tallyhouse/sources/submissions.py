"""Read team predictions from a ``submissions`` table or from ``<root>/<team>/<task>.csv``."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from tallyhouse.frames import create_local_df, union_all
from tallyhouse.functions.numbers import parse_decimal
from tallyhouse.functions.text import null_markers
from tallyhouse.sources.csv_records import (
    CsvFile,
    UnreadableCsvError,
    inspect_files,
    read_cells,
)
from tallyhouse.sources.filesystem import Entry, list_data_files, list_entries
from tallyhouse.sources.scratch import materialize
from tallyhouse.tasks import TASKS, Task

_LOG = logging.getLogger(__name__)

_FIELDS = ("entity_id", "prediction", "predicted_flag")
_LINE_COLUMNS = ("team", "task", "header", *_FIELDS)
_REJECTED_SCHEMA = "team STRING, task STRING, problem STRING, n BIGINT"


@dataclass(frozen=True)
class Submissions:
    """Predictions submitted by all teams.

    ``lines`` holds the raw cells of each data line with its ``team``, ``task`` and ``header``.
    ``teams`` lists every team, including those without a valid file. ``rejected`` lists the files that
    failed CSV parsing, with the error type (``problem``) and its occurrence count (``n``).
    """

    lines: DataFrame
    teams: DataFrame
    rejected: DataFrame

    def typed_lines(self) -> DataFrame:
        """Return the lines with numeric predictions. Values that are not finite numbers become null."""
        numeric_columns = [
            parse_decimal(name).alias(name) for name in ("prediction", "predicted_flag")
        ]
        return self.lines.select("team", "task", "entity_id", *numeric_columns)


class _FileLayout(NamedTuple):
    """Grouping key for files that can be read in one scan."""

    task: Task
    header: tuple[str, ...]
    depth_below_team: int


class _SubmissionFile(NamedTuple):
    """A team's submission for one task, which may consist of several part files."""

    team: Entry
    task: Task
    parts: tuple[Entry, ...]


def filter_team_rows(df: DataFrame) -> DataFrame:
    """Keep the ``submissions`` rows that belong to a team, excluding names that start with a dot."""
    return df.where(~col("team").startswith("."))


def submissions_from_table(df: DataFrame) -> Submissions:
    """Build ``Submissions`` from the rows of a ``submissions`` table."""
    lines = filter_team_rows(df).select(*_LINE_COLUMNS)
    rejected = create_local_df(df.sparkSession, [], _REJECTED_SCHEMA)
    return Submissions(lines, lines.select("team").distinct(), rejected)


def scan_team_folders(spark: SparkSession, root: str) -> Submissions:
    """Discover the teams under ``root`` and read their submissions, using each file's own header.

    Every directory not starting with a dot is a team. ``<task>.csv`` is a file or a directory of part
    files. Files with the same header share one distributed scan. All files are parsed once, eagerly,
    so that unreadable ones are rejected before downstream processing.
    """
    teams = [
        e
        for e in list_entries(spark, root)
        if e.is_folder and not e.name.startswith(".")
    ]
    _LOG.info("Teams found in %s: %s", root, ", ".join(team.name for team in teams))
    expected_files = [
        _SubmissionFile(
            team, task, tuple(list_data_files(spark, f"{team.path}/{task.name}.csv"))
        )
        for team in teams
        for task in TASKS
    ]
    parsed_dfs, unreadable_files = _parse_files(
        spark, [file for file in expected_files if file.parts]
    )

    empty_df = create_local_df(
        spark, [], ", ".join(f"{name} STRING" for name in (*_LINE_COLUMNS, "surplus"))
    )
    lines = union_all([empty_df, *parsed_dfs])
    surplus_counts = (
        lines.dropna(subset="surplus")
        .groupBy("team", "task", lit("surplus_cells").alias("problem"))
        .count()
    )
    failures = [
        (file.team.name, file.task.name, "unreadable_file", 1)
        for file in unreadable_files
    ]
    return Submissions(
        lines=lines.drop("surplus"),
        teams=create_local_df(spark, [(team.name,) for team in teams], "team STRING"),
        rejected=create_local_df(spark, failures, _REJECTED_SCHEMA).union(
            surplus_counts
        ),
    )


def _parse_files(
    spark: SparkSession, files: Sequence[_SubmissionFile]
) -> tuple[list[DataFrame], list[_SubmissionFile]]:
    """Return materialized DataFrames of parsed lines and the unreadable files, isolated by bisection."""
    if not files:
        return [], []
    try:
        return [materialize(_scan_files(spark, files))], []
    except (UnreadableCsvError, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and "FAILED_READ_FILE" not in str(error):
            raise
        if len(files) == 1:
            _LOG.warning(
                "The %s file of %s can't be read: %.500s",
                files[0].task.name,
                files[0].team.name,
                error,
            )
            return [], list(files)
    mid = len(files) // 2
    (left_dfs, left_unreadable), (right_dfs, right_unreadable) = _parse_files(
        spark, files[:mid]
    ), _parse_files(spark, files[mid:])
    return left_dfs + right_dfs, left_unreadable + right_unreadable


def _scan_files(spark: SparkSession, files: Sequence[_SubmissionFile]) -> DataFrame:
    submission_by_part = {part: file for file in files for part in file.parts}
    parts_by_layout = defaultdict(list)
    for part, (team, task, _) in zip(
        inspect_files(spark, list(submission_by_part)),
        submission_by_part.values(),
        strict=True,
    ):
        parts_by_layout[
            _FileLayout(task, part.header, part.path.count("/") - team.path.count("/"))
        ].append(part)
    return union_all(
        _read_lines(spark, layout, parts) for layout, parts in parts_by_layout.items()
    )


def _read_lines(
    spark: SparkSession, layout: _FileLayout, files: Sequence[CsvFile]
) -> DataFrame:
    def resolve_column(field: str) -> Column:
        source_name = layout.task.prediction_fields.get(field)
        if source_name not in layout.header:
            return lit(None).cast("string")
        return null_markers(f"cell{layout.header.index(source_name)}")

    relative_path = substring_index("file", "/", -layout.depth_below_team - 1)
    # File paths are percent-encoded. Escape literal plus signs so url_decode doesn't turn them into spaces.
    team = url_decode(
        replace(substring_index(relative_path, "/", 1), lit("+"), lit("%2B"))
    )
    return read_cells(spark, files, len(layout.header) + 1).select(
        team.alias("team"),
        lit(layout.task.name).alias("task"),
        lit(",".join(layout.header)).alias("header"),
        *[resolve_column(field).alias(field) for field in _FIELDS],
        col(f"cell{len(layout.header)}").alias("surplus"),
    )
