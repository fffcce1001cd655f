import json

import pytest

from tallyhouse import cli
from tallyhouse.synthetic.faults import Damage
from tallyhouse.tasks import LOAN_DEFAULT
from tests.support import read_csv_as_pandas, get_single_run


def parse_cli_args(*args):
    return vars(
        cli.build_parser().parse_args([*args, "--input", "in", "--output", "out"])
    )


def test_query_result_is_printed_and_written(
    spark, tiny_dir, tmp_path, capsys, monkeypatch
):
    release_calls = []
    monkeypatch.setattr(cli, "release_scratch", release_calls.append)
    cli.main(
        [
            "split_three_way",
            "--input",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--seed",
            "7",
            "--show",
            "2",
        ]
    )
    assert "transaction_id" in capsys.readouterr().out and len(release_calls) == 1
    assert set(
        read_csv_as_pandas(get_single_run(tmp_path) / "split_three_way").split
    ) == {"train", "eval", "test"}


def test_options_are_parsed_into_job_arguments(tmp_path):
    options = parse_cli_args(
        "compare_signal_models", "--max-depth", "9", "--task", "loan_default"
    )
    assert (options["forest"].max_depth, options["task"], options["output_dir"]) == (
        9,
        LOAN_DEFAULT,
        "out",
    )
    assert "seed" not in options
    (tmp_path / "damage.json").write_text(json.dumps({"products": {"null_rate": 0.5}}))
    assert parse_cli_args("holdout_bundle", "--damage", f"{tmp_path}/damage.json")[
        "damage"
    ] == {"products": Damage(0.5)}


def test_job_requires_output_directory():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["leaderboard", "--input", "in"])


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in (*cli.JOBS, *cli.QUERIES, *cli.STREAMS))
