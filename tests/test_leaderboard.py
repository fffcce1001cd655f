"""Test the scoring job on team submission folders. All teams and files are synthetic."""

import pytest

from tallyhouse.frames import create_local_df
from tallyhouse.jobs.leaderboard import leaderboard
from tallyhouse.scoring.scorer import ScoringResults, rank_teams
from tallyhouse.sources.submissions import scan_team_folders
from tallyhouse.tasks import DUAL_TASKS, TaskKind
from tests.support import read_csv_as_pandas, get_single_run, collect_sorted_rows

CSV_HEADER = b"customer_id,adoption_probability\n"
SUBMISSION_FILES = {
    "perfect/product_recommendation.csv": CSV_HEADER
    + b"C1,0.9\nC2,0.1\nC3,0.8\nstranger,0.5\n",
    "perfect/loan_default.csv": b"predicted_default_flag,loan_id,predicted_days_to_default\r\n1,L1,150\r\n0,L2,250\r\n",
    "_in parts+50% [2]/product_recommendation.csv/a.csv": CSV_HEADER + b"C1, 0.9\n",
    "_in parts+50% [2]/product_recommendation.csv/b.csv": b'x,adoption_probability,customer_id\n,0.5,C2\n,"0.2",C3\n',
    "_in parts+50% [2]/product_recommendation.csv/_SUCCESS": b"",
    "broken/product_recommendation.csv": CSV_HEADER + b"C1,0.9\nC2,0,1\nC3,0.8\n",
    "broken/fraud_detection.csv": b"",
    "broken/loan_default.csv": b"\xff\xfe\x00\x80",
    "sloppy/product_recommendation.csv": CSV_HEADER + b"C1,NA\nC2,high\nNULL,0.3\n",
    "sloppy/loan_default.csv": b"LOAN_ID,predicted_days_to_default,predicted_default_flag\nL1,5,1\n",
    "idle/notes.txt": b"nothing yet",
    ".trash/product_recommendation.csv": CSV_HEADER + b"C1,0.9\n",
    "stray.csv": CSV_HEADER,
}
ANSWER_KEYS = {
    "product_recommendation/answer_key.csv": b"customer_id,adopted_new_product\nC1,1\nC2,0\nC3,1\n",
    "loan_default/answer_key.csv": b"loan_id,days_to_early_default,default_flag\nL1,100,1\nL2,300,0\n",
}


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    submissions = scan_team_folders(spark, write_files(tmp_path, SUBMISSION_FILES))
    assert [team for (team,) in collect_sorted_rows(submissions.teams)] == [
        "_in parts+50% [2]",
        "broken",
        "idle",
        "perfect",
        "sloppy",
    ]
    assert collect_sorted_rows(
        submissions.typed_lines()
        .where("team NOT IN ('perfect', 'broken')")
        .drop("task")
    ) == [
        ("_in parts+50% [2]", "C1", 0.9, None),
        ("_in parts+50% [2]", "C2", 0.5, None),
        ("_in parts+50% [2]", "C3", 0.2, None),
        ("sloppy", "C1", None, None),
        ("sloppy", "C2", None, None),
        ("sloppy", None, 0.3, None),
        ("sloppy", None, 5.0, 1.0),
    ]


def test_accepts_mixed_line_endings_and_multiline_headers(spark, tmp_path):
    files = {
        "mixed/product_recommendation.csv": b"customer_id,adoption_probability\r\nC1,0.9\nC2,0.1\r\nC3,0.8\n",
        "noted/product_recommendation.csv": b'"my\nnote",'
        + CSV_HEADER
        + b'"a\r\nb",C1,0.9\r\n,C2,0.1\n,C3,0.8',
    }
    leaderboard_df = leaderboard(
        spark,
        write_files(tmp_path / "keys", ANSWER_KEYS),
        teams_dir=write_files(tmp_path / "teams", files),
    )
    assert collect_sorted_rows(leaderboard_df.select("team", "composite")) == [
        ("mixed", 1.0),
        ("noted", 1.0),
    ]


def test_mid_file_parse_failure_does_not_affect_other_files(spark, tmp_path):
    files = {
        "good/product_recommendation.csv": CSV_HEADER + b"C1,0.9\n",
        "garbled/product_recommendation.csv": CSV_HEADER
        + b"C1,0.9\n"
        + b"x," * 30_000
        + b"\n",
    }
    submissions = scan_team_folders(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(submissions.lines.select("team", "entity_id")) == [
        ("good", "C1")
    ]
    assert collect_sorted_rows(submissions.rejected) == [
        ("garbled", "product_recommendation", "unreadable_file", 1)
    ]


def test_reports_invalid_files_and_ranks_valid_submissions(spark, tmp_path):
    keys_dir = write_files(tmp_path / "keys", ANSWER_KEYS)
    teams_dir = write_files(tmp_path / "teams", SUBMISSION_FILES)
    leaderboard(spark, keys_dir, f"{tmp_path}/out", teams_dir=teams_dir)
    run_dir = get_single_run(tmp_path / "out")

    leaderboard_pdf = read_csv_as_pandas(run_dir / "leaderboard").fillna(-1)
    assert leaderboard_pdf[
        ["team_rank", "team", "composite", "tasks_scored"]
    ].to_numpy().tolist() == [
        [1, "perfect", 0.875, 2],
        [2, "_in parts+50% [2]", 0.5, 1],
        [3, "broken", -1, 0],
        [4, "idle", -1, 0],
        [5, "sloppy", -1, 0],
    ]
    errors = read_csv_as_pandas(run_dir / "errors")
    assert errors.set_index(["team", "task"]).index.is_monotonic_increasing
    assert errors[errors.problem != "no_file"].message.tolist() == [
        "the file can't be read as CSV with a header",
        "the file can't be read as CSV with a header",
        "lines with more cells than the header has names: 1",
        "the header lacks loan_id",
        "cells of adoption_probability without a usable number: 1",
        "ids of the answer key that are absent: 1",
        "empty cells in adoption_probability: 1",
    ]
    assert (errors.problem == "no_file").sum() == 12


def test_raises_when_no_team_folders_exist(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="No team was found"):
        leaderboard(
            spark, tiny_dir, teams_dir=write_files(tmp_path, {".git/config": b""})
        )


def test_composite_rounds_half_to_even_and_ties_break_by_team_name(spark):
    r2_by_team = {
        "up": (0.1235, 0.1236),
        "down": (0.1236, 0.1237),
        "negative": (-3.0, None),
    }
    rows = [
        (team, task.name, 1, 1, r2, 1, 1)
        for team, r2_scores in r2_by_team.items()
        for task, r2 in zip(DUAL_TASKS, r2_scores, strict=True)
    ]
    columns = ", ".join(f"{name} DOUBLE" for name in TaskKind.DUAL_TARGET.metrics)
    results = ScoringResults(
        None,
        {
            TaskKind.DUAL_TARGET: create_local_df(
                spark, rows, f"team STRING, task STRING, {columns}"
            )
        },
    )
    teams_df = create_local_df(
        spark, [(team,) for team in ["absent", *r2_by_team]], "team STRING"
    )
    assert [
        row[:4]
        for row in collect_sorted_rows(rank_teams(teams_df, results, DUAL_TASKS))
    ] == [
        (1, "down", 0.1236, 2),
        (2, "up", 0.1236, 2),
        (3, "negative", -3.0, 1),
        (4, "absent", None, 0),
    ]
