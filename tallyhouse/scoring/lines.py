"""Parse raw prediction lines into numeric values and join them to the answer keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tallyhouse.functions.numbers import parse_decimal, truncated_flag
from tallyhouse.functions.text import null_markers
from tallyhouse.operators.joins import lookup
from tallyhouse.tasks import EVAL, Task

SUBMISSION_KEY = ["team", "task"]
FIELDS = ("entity_id", "prediction", "predicted_flag")
VALUE_FIELDS = ("prediction", "predicted_flag")


def filter_by_tasks(df: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    return df.where(col("task").isin([task.name for task in tasks]))


def value_by_task(tasks: Sequence[Task], value_fn: Callable[[Task], object]) -> Column:
    """Build an expression that selects the column or literal ``value_fn`` returns for each row's task."""
    return coalesce(*[when(col("task") == task.name, value_fn(task)) for task in tasks])


def answer_key(outcomes: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Return the eval-split ids for the given tasks, with their ground-truth ``flag`` and ``amount``."""
    return filter_by_tasks(outcomes, tasks).where(col("split") == EVAL).drop("split")


def parse_lines(
    lines: DataFrame, tasks: Sequence[Task], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the tasks' lines: ``prediction`` as a number and ``predicted_flag`` as 0 or 1, or null if invalid.

    ``<field>_unnamed`` is true if the field is missing from the header, and ``<field>_blank`` if the
    cell is empty or a null marker. ``keep`` lists additional columns to pass through.
    """
    delimited_header = concat(lit(","), "header", lit(","))

    def is_missing_from_header(field: str) -> Column:
        return ~delimited_header.contains(
            value_by_task(tasks, lambda task: f",{task.prediction_fields.get(field)},")
        )

    return filter_by_tasks(lines, tasks).select(
        *SUBMISSION_KEY,
        *keep,
        "entity_id",
        parse_decimal("prediction").alias("prediction"),
        truncated_flag(parse_decimal("predicted_flag")).alias("predicted_flag"),
        *[is_missing_from_header(field).alias(f"{field}_unnamed") for field in FIELDS],
        *[
            null_markers(field).isNull().alias(f"{field}_blank")
            for field in VALUE_FIELDS
        ],
    )


def join_answer_key(
    lines: DataFrame, answer_key: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each line to the answer key. After a left join, ``flag`` is null for unmatched ids."""
    return lookup(lines, answer_key, ["entity_id", "task"], how)


def get_scored_lines(
    lines: DataFrame, outcomes: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return all lines matching the answer key, including those from invalid files. Predictions may be null."""
    return join_answer_key(
        parse_lines(lines, tasks), answer_key(outcomes, tasks), "inner"
    )
