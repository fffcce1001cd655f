"""Read a table from a directory tree of CSV files, each with its own header.

Hive-style ``column=value`` directories add a partition column to all files below them, at any depth.
Files may also sit alongside partition directories. The schema is the union of all header and
partition columns.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df, union_all
from tallyhouse.functions.text import null_markers
from tallyhouse.sources.csv_records import CsvFile, inspect_files, read_cells
from tallyhouse.sources.filesystem import Entry, qualify_path, walk

# Placeholder that Spark and Hive use for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CsvTree:
    """Data files in path order with their partition values, plus the skipped empty or hidden entries."""

    spark: SparkSession
    files: Mapping[CsvFile, Mapping[str, str | None]]
    skipped: Sequence[Entry]

    @cached_property
    def header_names(self) -> list[str]:
        """Column names from all headers in first-seen order, preserving duplicates within a header."""
        headers = dict.fromkeys(file.header for file in self.files)
        return [
            name
            for name, _ in dict.fromkeys(
                key for header in headers for key in _index_duplicate_names(header)
            )
        ]

    @cached_property
    def names(self) -> list[str]:
        """Header column names, followed by partition columns that appear in no header."""
        partition_columns = dict.fromkeys(
            name for values in self.files.values() for name in values
        )
        return [
            *self.header_names,
            *(name for name in partition_columns if name not in self.header_names),
        ]

    def lacking(self, column: str) -> list[CsvFile]:
        """Return the files where ``column`` is missing from both the header and the partition values."""
        return [
            file
            for file, values in self.files.items()
            if column not in file.header and column not in values
        ]

    def cells(self, columns: Sequence[str], markers_as_null: bool = True) -> DataFrame:
        """Read ``columns`` as strings named ``value0``, ``value1``, etc., with the ``read_cells`` ordering columns.

        Header columns take precedence over partition columns, and missing columns are null. ``surplus``
        holds the first cell beyond the header width. Files with the same header share one scan.
        """
        files_by_header = defaultdict(list)
        to_column = null_markers if markers_as_null else col
        for file in self.files:
            files_by_header[file.header].append(file)

        def scan_files(header: Sequence[str], files: Sequence[CsvFile]) -> DataFrame:
            header_columns = {
                key: to_column(f"cell{i}")
                for i, key in enumerate(_index_duplicate_names(header))
            }
            requested = {
                f"value{i}": key
                for i, key in enumerate(_index_duplicate_names(columns))
            }
            records = read_cells(self.spark, files, len(header) + 1)
            records = records.withColumns(
                {
                    alias: header_columns[key]
                    for alias, key in requested.items()
                    if key in header_columns
                }
            )
            if missing_columns := {
                alias: key[0]
                for alias, key in requested.items()
                if key not in header_columns
            }:
                records = records.join(
                    self._folder_values(files, missing_columns), "file", "left"
                )
            return records.select(
                *requested,
                col(f"cell{len(header)}").alias("surplus"),
                "file",
                "block",
                "position",
            )

        return union_all(
            scan_files(header, files) for header, files in files_by_header.items()
        )

    def _folder_values(
        self, files: Sequence[CsvFile], columns_by_alias: Mapping[str, str]
    ) -> DataFrame:
        rows = [
            (file.uri, *map(self.files[file].get, columns_by_alias.values()))
            for file in files
        ]
        return create_local_df(
            self.spark,
            rows,
            ", ".join(f"{column} STRING" for column in ("file", *columns_by_alias)),
        )


def open_csv_tree(spark: SparkSession, path: str) -> CsvTree:
    """List a CSV file or directory tree and read its headers. Raises ``UnreadableCsvError`` if one is unreadable."""
    entries = walk(spark, path)
    root = qualify_path(spark, path)
    data_files = [entry for entry in entries if entry.size and not entry.is_hidden]
    if not data_files:
        raise FileNotFoundError(f"No CSV data at {path}")
    files = {
        file: _parse_partition_values(file.path.removeprefix(root))
        for file in inspect_files(spark, data_files)
    }
    return CsvTree(
        spark, files, [entry for entry in entries if entry.is_hidden or not entry.size]
    )


def _parse_partition_values(relative_path: str) -> dict[str, str | None]:
    pairs = [
        segment.split("=", 1)
        for segment in relative_path.split("/")[:-1]
        if "=" in segment
    ]
    return {
        unquote(name): (
            None if value in ("", _HIVE_DEFAULT_PARTITION) else unquote(value)
        )
        for name, value in pairs
    }


def _index_duplicate_names(names: Iterable[str]) -> list[tuple[str, int]]:
    """Pair each name with its zero-based occurrence index, since a header may contain duplicates."""
    counts, indexed_names = Counter(), []
    for name in names:
        indexed_names.append((name, counts[name]))
        counts[name] += 1
    return indexed_names
