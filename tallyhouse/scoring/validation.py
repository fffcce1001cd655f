"""Validation checks that disqualify a prediction file, plus a stricter format audit."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    replace,
    when,
)

from tallyhouse.frames import alias_columns, rows_from
from tallyhouse.functions.numbers import as_flag, parse_decimal
from tallyhouse.functions.text import map_values
from tallyhouse.scoring.lines import (
    FIELDS,
    SUBMISSION_KEY,
    VALUE_FIELDS,
    join_answer_key,
    filter_by_tasks,
    value_by_task,
)
from tallyhouse.sources.submissions import Submissions
from tallyhouse.tasks import Task

_MESSAGES = {
    "no_file": "no file with data lines was handed in",
    "unreadable_file": "the file can't be read as CSV with a header",
    "surplus_cells": "lines with more cells than the header has names: {n}",
    "missing_column": "the header lacks {name}",
    "missing_ids": "ids of the answer key that are absent: {n}",
    "missing_values": "empty cells in {name}: {n}",
    "bad_values": "cells of {name} without a usable number: {n}",
}


def find_file_problems(
    submissions: Submissions,
    parsed_lines: DataFrame,
    matched_lines: DataFrame,
    answer_key: DataFrame,
    tasks: Sequence[Task],
) -> DataFrame:
    """Return one row per ``team``, ``task``, ``problem`` and ``field``, with its count ``n``.

    ``parsed_lines`` holds all lines, and ``matched_lines`` those whose id is in ``answer_key``. A file
    with no rows in the result is valid. Unknown or duplicate ids, extra columns and probabilities
    outside 0..1 are allowed.
    """
    agg_exprs = {"n_lines": count("*")}
    for field in FIELDS:
        agg_exprs[f"{field}_unnamed"] = bool_or(
            _requires_field(tasks, field) & col(f"{field}_unnamed")
        )
    for field in VALUE_FIELDS:
        is_required = _requires_field(tasks, field)
        is_blank = col(f"{field}_blank")
        agg_exprs[f"{field}_blank"] = count_if(is_required & is_blank)
        agg_exprs[f"{field}_bad"] = count_if(
            is_required & ~is_blank & col(field).isNull()
        )
    matched_id_counts = matched_lines.groupBy(*SUBMISSION_KEY).agg(
        count_distinct("entity_id").alias("n_ids")
    )
    submission_stats = (
        parsed_lines.groupBy(*SUBMISSION_KEY)
        .agg(*alias_columns(agg_exprs))
        .join(matched_id_counts, SUBMISSION_KEY, "left")
        .fillna(0, "n_ids")
    )

    expected_files = submissions.teams.select(
        "team", explode(lit([task.name for task in tasks])).alias("task")
    )
    files_to_check = expected_files.join(
        submissions.rejected, SUBMISSION_KEY, "left_anti"
    )
    file_stats = _with_answer_key_size(
        files_to_check.join(submission_stats, SUBMISSION_KEY, "left"), answer_key
    )

    has_required_cols = ~greatest(*[f"{field}_unnamed" for field in FIELDS])
    checks = [
        ("no_file", "file", as_flag(col("n_lines").isNull())),
        *[
            ("missing_column", field, as_flag(col(f"{field}_unnamed")))
            for field in FIELDS
        ],
        (
            "missing_ids",
            "entity_id",
            when(has_required_cols, col("n_key_ids") - col("n_ids")),
        ),
        *[
            ("missing_values", field, when(has_required_cols, col(f"{field}_blank")))
            for field in VALUE_FIELDS
        ],
        *[
            ("bad_values", field, when(has_required_cols, col(f"{field}_bad")))
            for field in VALUE_FIELDS
        ],
    ]
    check_results = file_stats.select(
        *SUBMISSION_KEY,
        rows_from(
            {"problem": problem, "field": field, "n": n.cast("long")}
            for problem, field, n in checks
        ),
    )
    return check_results.where(col("n") > 0).unionByName(
        submissions.rejected.withColumn("field", lit("file"))
    )


def add_problem_messages(problems: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Add a ``message`` that tells the team what to fix, using the submission file's column names."""
    column_name = value_by_task(
        tasks, lambda task: map_values("field", {"file": "", **task.prediction_fields})
    )
    message_template = replace(
        map_values("problem", _MESSAGES), lit("{name}"), column_name
    )
    return problems.withColumn(
        "message", replace(message_template, lit("{n}"), col("n").cast("string"))
    )


def audit_format(
    lines: DataFrame, answer_key: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Audit each file against the strict format: one row per id, exactly the required columns and values in range."""
    checked_lines = filter_by_tasks(lines, tasks).select(
        *SUBMISSION_KEY,
        "entity_id",
        coalesce(value_by_task(tasks, _has_valid_values), lit(False)).alias(
            "values_ok"
        ),
        value_by_task(tasks, _has_exact_header).alias("header_ok"),
    )
    id_stats = checked_lines.groupBy(*SUBMISSION_KEY, "entity_id").agg(
        count("*").alias("n"),
        count_if(~col("values_ok")).alias("n_bad"),
        bool_and("header_ok").alias("header_ok"),
    )
    is_known_id = col("flag").isNotNull()
    n_rows = col("n")
    file_stats = (
        join_answer_key(id_stats, answer_key)
        .groupBy(*SUBMISSION_KEY)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            count_if(is_known_id).alias("n_ids"),
            F.sum(when(is_known_id, 0).otherwise(n_rows)).alias("n_unknown_ids"),
            F.sum(when(col("entity_id").isNull(), 0).otherwise(n_rows - 1)).alias(
                "n_repeated_ids"
            ),
            F.sum("n_bad").alias("n_bad_rows"),
            bool_and("header_ok").alias("header_ok"),
        )
    )
    violation_cols = ["n_missing_ids", "n_unknown_ids", "n_repeated_ids", "n_bad_rows"]
    conforms = col("header_ok") & (greatest(*violation_cols) == 0)
    audit_df = _with_answer_key_size(file_stats, answer_key).withColumn(
        "n_missing_ids", col("n_key_ids") - col("n_ids")
    )
    return audit_df.select(
        *SUBMISSION_KEY,
        "n_rows",
        *violation_cols,
        "header_ok",
        conforms.alias("conforms"),
    )


def _requires_field(tasks: Sequence[Task], field: str) -> Column:
    return col("task").isin(
        [task.name for task in tasks if field in task.prediction_fields]
    )


def _with_answer_key_size(file_stats: DataFrame, answer_key: DataFrame) -> DataFrame:
    id_counts_by_task = answer_key.groupBy("task").agg(count("*").alias("n_key_ids"))
    return file_stats.join(broadcast(id_counts_by_task), "task", "left").fillna(
        0, "n_key_ids"
    )


def _has_valid_values(task: Task) -> Column:
    prediction = parse_decimal("prediction")
    if not task.is_dual:
        return prediction.between(0, 1)
    is_valid_amount = (
        prediction % 1 == 0 if task.whole_amounts else prediction.isNotNull()
    )
    return is_valid_amount & parse_decimal("predicted_flag").isin(0.0, 1.0)


def _has_exact_header(task: Task) -> Column:
    return col("header").isin(
        [",".join(names) for names in permutations(task.prediction_fields.values())]
    )
