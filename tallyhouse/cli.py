"""Run a job, a query or a stream by name: ``python -m tallyhouse <name> --input DIR --output DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.jobs import (
    anomalies,
    baselines,
    bundles,
    calibration,
    campaign,
    cleaning,
    comparisons,
    explanations,
    first_look,
    ingestion,
    leaderboard,
    loan_survival,
    publishing,
    regularization,
    signal,
)
from tallyhouse.models.trees import ForestSettings
from tallyhouse.plans import (
    curves,
    damage,
    features,
    generation,
    lending,
    quality,
    sampling,
    scores,
    targets,
    training,
    transactions,
)
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import TABLES
from tallyhouse.sources.outputs import publish_tables
from tallyhouse.sources.scratch import materialize, release_scratch
from tallyhouse.streaming.fraud_scoring import start_fraud_scoring
from tallyhouse.streaming.intake import start_transaction_intake
from tallyhouse.streaming.runner import read_table_stream
from tallyhouse.streaming.submission_scores import start_submission_scores
from tallyhouse.streaming.velocity import start_customer_velocity
from tallyhouse.synthetic.faults import Damage
from tallyhouse.tasks import TASKS, Task


def _discover_commands(
    modules: Sequence[ModuleType], input_parameter: str
) -> dict[str, Callable]:
    """Find public functions in ``modules`` that take a session and an input path and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        == ["spark", input_parameter]
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = _discover_commands(
    [baselines, bundles, cleaning, comparisons, leaderboard, publishing, signal],
    "input_dir",
)
JOBS |= _discover_commands(
    [anomalies, calibration, campaign, explanations, loan_survival, regularization],
    "input_dir",
)
JOBS |= _discover_commands([first_look, ingestion], "csv_path")
QUERIES = _discover_commands(
    [
        curves,
        damage,
        features,
        generation,
        lending,
        quality,
        sampling,
        scores,
        targets,
        training,
        transactions,
    ],
    "folder",
)
# Maps each stream name to its start function and source table.
STREAMS = {
    "stream_transaction_intake": (start_transaction_intake, "card_transactions"),
    "stream_fraud_scoring": (start_fraud_scoring, "card_transactions"),
    "stream_customer_velocity": (start_customer_velocity, "card_transactions"),
    "stream_submission_scores": (start_submission_scores, "submissions"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tallyhouse {name}")
    try:
        _run(spark, name, options).show(n_rows, truncate=40)
    finally:
        release_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and options derived from its parameters."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job, a query or a stream."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, function in (
        JOBS
        | QUERIES
        | {name: start_stream for name, (start_stream, _) in STREAMS.items()}
    ).items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in _OPTIONS:
                flag, converter, help_text = _OPTIONS[parameter.name]
                is_required = (
                    parameter.default is parameter.empty
                    or parameter.name == "output_dir"
                )
                subparser.add_argument(
                    flag,
                    dest=parameter.name,
                    type=converter,
                    help=help_text,
                    required=is_required,
                )
        if name in QUERIES:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                help="folder to write the result to, as CSV",
            )
        if name in STREAMS:
            subparser.add_argument(
                "--landing", required=True, help="folder in which Parquet files arrive"
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                default=None,
                help="most files in one batch",
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def _run(spark: SparkSession, name: str, options: dict) -> DataFrame:
    if "schema" in options:
        options["schema"] = _parse_schema(options["schema"])
    if name in JOBS:
        return JOBS[name](spark, **options)
    if name in STREAMS:
        start_stream, table = STREAMS[name]
        stream_df = read_table_stream(
            spark, options.pop("landing"), table, options.pop("files_per_batch")
        )
        return start_stream(stream_df, **options).result()
    output_dir = options.pop("output_dir", None)
    result_df = QUERIES[name](spark, **options)
    if output_dir:
        result_df = materialize(result_df)
        publish_tables(spark, {name: result_df}, output_dir)
    return result_df


def _forest(depth: str) -> ForestSettings:
    return ForestSettings(max_depth=int(depth))


def _damage(path: str) -> dict[str, Damage]:
    return {
        table: Damage(**settings)
        for table, settings in json.loads(Path(path).read_text()).items()
    }


def _parse_schema(table_or_ddl: str) -> StructType:
    return (
        TABLES[table_or_ddl].schema
        if table_or_ddl in TABLES
        else StructType.fromDDL(table_or_ddl)
    )


def _task(name: str) -> Task:
    tasks_by_name = {task.name: task for task in TASKS}
    if name not in tasks_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(tasks_by_name)}")
    return tasks_by_name[name]


# Maps each parameter name to its CLI flag, type converter and help text.
_OPTIONS = {
    "folder": ("--input", str, "folder of the tables"),
    "input_dir": ("--input", str, "folder of the tables"),
    "csv_path": (
        "--input",
        str,
        "CSV file or tree of folders, each file with a header",
    ),
    "output_dir": ("--output", str, "folder that receives this run's tables"),
    "work_dir": ("--output", str, "folder for the stream's checkpoint and tables"),
    "teams_dir": (
        "--teams",
        str,
        "folder of <team>/<task>.csv files, instead of the submissions table",
    ),
    "publish_to": ("--publish-to", str, "file-system address for the second copy"),
    "spec_file": ("--spec", str, "JSON file that declares the table"),
    "schema": (
        "--schema",
        str,
        "name of a catalog table, or columns such as 'id STRING, amount DOUBLE'",
    ),
    "damage": (
        "--damage",
        _damage,
        "local JSON file with the damage settings of each table",
    ),
    "forest": ("--max-depth", _forest, "depth of the forests' trees"),
    "n_rings": (
        "--rings",
        int,
        "random rings of features per explained row; more give smaller errors",
    ),
    "n_intervals": ("--intervals", int, "quantile intervals of each feature's curve"),
    "budget": (
        "--budget",
        Fraction,
        "share of the transactions that can be reviewed, such as 0.05",
    ),
    "task": ("--task", _task, "name of the prediction task"),
    "seed": ("--seed", int, "seed of all random draws"),
    "interval": (
        "--interval",
        str,
        "keep running, with a batch this often, such as '1 minute'",
    ),
}
