"""Publish job outputs atomically.

Each run writes to a new directory, ``<output>/run-<number>-<token>``, and commits by creating an empty
``_COMPLETE`` marker as its last step. The highest-numbered committed directory is the job's output.
Nothing is overwritten or renamed, so an interrupted run can't corrupt the last successful one, reruns
need no cleanup, and the protocol also works on object stores.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.filesystem import (
    exists,
    glob_entries,
    get_filesystem_and_path,
    touch,
)
from tallyhouse.sources.scratch import new_scratch_path

_LOG = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def numbered_folder(
    spark: SparkSession, parent: str, kind: str, number: int
) -> Iterator[str]:
    """Yield a new directory path, marking it complete on success and deleting it on error."""
    directory = f"{parent.rstrip('/')}/{kind}-{number:06d}-{uuid4().hex[:12]}"
    try:
        yield directory
    except Exception:
        fs, hadoop_path = get_filesystem_and_path(spark, directory)
        fs.delete(hadoop_path, True)
        raise
    touch(spark, f"{directory}/{COMPLETE_MARKER}")


def list_complete_folders(
    spark: SparkSession, parent: str, kind: str
) -> dict[int, str]:
    """Return the committed directories of the given ``kind``, keyed by sequence number."""
    markers = glob_entries(spark, parent, f"{kind}-[0-9]*-*/{COMPLETE_MARKER}")
    directories = [
        marker.path.removesuffix(f"/{COMPLETE_MARKER}") for marker in markers
    ]
    return {int(directory.rsplit("-", 2)[1]): directory for directory in directories}


@contextmanager
def new_run(spark: SparkSession, output_dir: str | None) -> Iterator[str]:
    """Yield the directory for a new job run, under the scratch directory if ``output_dir`` is not set."""
    parent = output_dir or new_scratch_path(spark, "output")
    run_number = max(list_complete_folders(spark, parent, "run"), default=0) + 1
    with numbered_folder(spark, parent, "run", run_number) as run_dir:
        yield run_dir
    _LOG.info("Wrote %s", run_dir)


def find_latest_run(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest committed run, or ``None`` if no run has finished."""
    runs = list_complete_folders(spark, output_dir, "run")
    return runs[max(runs)] if runs else None


def find_table(spark: SparkSession, base_dir: str, table_name: str) -> str | None:
    """Return a table's path in ``base_dir`` or its latest committed run, or ``None`` if not found."""
    for suffix in (".parquet", ".csv", ""):
        path = f"{base_dir}/{table_name}{suffix}"
        if exists(spark, path):
            return path
    run_dir = find_latest_run(spark, base_dir)
    return find_table(spark, run_dir, table_name) if run_dir else None


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table as CSV to ``<output_dir>/<name>``."""
    run_concurrently(
        spark,
        {
            name: partial(write_csv, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        },
    )


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str | None
) -> str:
    """Publish the tables as one atomic run under any filesystem URI, and return the run directory."""
    with new_run(spark, output_dir) as run_dir:
        write_tables(spark, tables, run_dir)
    return run_dir
