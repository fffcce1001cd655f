"""Parse CSV files with a consistent dialect, regardless of file size or input splits.

Outside quotes, LF, CRLF and CR all terminate a record, and only empty lines are skipped. A cell is
quoted only if its first character is a quote, and embedded quotes are escaped by doubling.

A file is *plain* if every line is one well-formed record. Plain files use Spark's CSV reader. For
any other file, that reader would use a single task and recognize only one line terminator, so
those files are read as text and their lines are reassembled into records in parallel.
"""

import csv
import io
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.frames import union_all
from tallyhouse.functions.numbers import as_flag
from tallyhouse.functions.text import null_markers
from tallyhouse.sources.filesystem import (
    Entry,
    literal_path,
    get_filesystem_and_path,
    read_bytes,
)
from tallyhouse.sources.scratch import materialize, memoize_per_call, releases_scratch

DIALECT = {
    "header": True,
    "escape": '"',
    # Left at its default, this option makes the reader drop NUL characters within quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_QUOTED = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED}"|(?!"))[^,]*+'
_CLOSED_FROM_OUTSIDE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_CLOSED_FROM_INSIDE = rf'\A{_QUOTED}"[^,]*+(?:,{_CELL})*+\z'
_STRICT_CELL = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
# Spark's reader also skips lines that contain only spaces and control characters.
_PLAIN_LINE = rf"\A(?:(?![\x00-\x20]++\z){_STRICT_CELL}(?:,{_STRICT_CELL})*+)?\r?\z"

_SHORT_HEADER_BYTES = 1 << 12
_HEADER_READS = (1 << 16, 1 << 20, 1 << 24)
_MAX_REMEMBERED_FILES = 100_000
_EXAMINED: dict[Entry, "CsvFile"] = {}


class UnreadableCsvError(ValueError):
    """Raised when a file has no valid UTF-8 header or ends inside a quoted cell."""


@dataclass(frozen=True)
class CsvFile:
    """CSV file metadata: path, URI as reported by Spark scans, header, and whether the file is plain."""

    path: str
    uri: str
    header: tuple[str, ...]
    is_plain: bool


def inspect_files(spark: SparkSession, files: Sequence[Entry]) -> list[CsvFile]:
    """Collect metadata for all files in one distributed pass, reusing cached results for unchanged files."""
    metadata = {file: _EXAMINED.get(file) for file in files}
    if uncached := [file for file, cached in metadata.items() if cached is None]:
        metadata |= _build_file_metadata(
            spark,
            uncached,
            _summarize_files(_lines(spark, [file.path for file in uncached])),
        )
        _cache_file_metadata(metadata)
    return [metadata[file] for file in files]


def inspect_files_with_flags(
    spark: SparkSession, files: Sequence[Entry], flags: Callable[[Column], Column]
) -> list[int] | None:
    """Inspect the files and compute the bitwise AND of ``flags`` for each column in the same pass.

    ``flags`` maps a cell (null if missing) to a bitmask. The pass assumes one record per line and
    that all files share the first file's header. Returns ``None`` if these assumptions fail or all
    files are already cached, in which case the caller must scan the cells itself.
    """
    if all(file in _EXAMINED for file in files):
        return None
    header = _parse_header(spark, files[0].path, b"")
    text = btrim("value", lit("\r"))
    lines = _lines(spark, [file.path for file in files]).withColumn(
        "cells", _split_cells(text)
    )
    is_header = col("cells") == lit(list(header))
    null_flags = flags(lit(None).cast("string"))
    lines = lines.withColumn("is_data", (text != "") & ~is_header)
    lines = lines.withColumn(
        "flags", transform(transform("cells", null_markers), flags)
    )
    cell_flags = [
        when(col("is_data"), coalesce(get("flags", i), null_flags))
        for i in range(len(header))
    ]
    common_flags = array(*map(bit_and, cell_flags))
    summaries = _summarize_files(
        lines, count_if(is_header).alias("n_headers"), common_flags.alias("shared")
    )
    metadata = _build_file_metadata(spark, files, summaries)
    _cache_file_metadata(metadata)

    is_uniform = all(
        file.is_plain and file.header == header for file in metadata.values()
    )
    if not is_uniform or any(summary.n_headers != 1 for summary in summaries):
        return None
    flags_per_file = [
        summary.shared for summary in summaries if None not in summary.shared
    ]
    return [
        reduce(and_, column_flags) for column_flags in zip(*flags_per_file, strict=True)
    ] or None


def register_plain_files(
    spark: SparkSession, files: Sequence[Entry], header: Sequence[str]
) -> None:
    """Cache metadata for plain files written with a known header, so ``inspect_files`` can skip scanning them."""
    uris = {
        file: get_filesystem_and_path(spark, file.path)[1].toUri().toString()
        for file in files
    }
    _cache_file_metadata(
        {
            file: CsvFile(file.path, uri, tuple(header), True)
            for file, uri in uris.items()
        }
    )


def read_cells(
    spark: SparkSession, files: Sequence[CsvFile], n_cells: int
) -> DataFrame:
    """Read the first ``n_cells`` cells of each data record as string columns ``cell0``, ``cell1``, etc.

    Empty or missing cells are null. ``file``, ``block`` and ``position`` define the record order, and
    positions are consecutive within a block. Reassembled records are reused if a job rereads the same files.
    """
    columns = [f"cell{i}" for i in range(n_cells)]
    dfs = []
    if plain_paths := [literal_path(file.path) for file in files if file.is_plain]:
        cells = (
            spark.read.options(**DIALECT)
            .schema(", ".join(f"{name} STRING" for name in columns))
            .csv(plain_paths)
        )
        dfs.append(cells.select(*columns, *_place()))
    if other_paths := [file.path for file in files if not file.is_plain]:
        cells = [
            nullif(get("cells", i), lit("")).alias(name)
            for i, name in enumerate(columns)
        ]
        records = memoize_per_call(
            (spark, _joined_records, *other_paths),
            partial(_joined_records, spark, other_paths),
        )
        dfs.append(records.select(*cells, "file", lit(0).alias("block"), "position"))
    return union_all(dfs)


def number_records(cells_df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index to ``read_cells`` output, ordered by file name and position in the file.

    The index is independent of input splits. Rows are materialized first so that counting and
    numbering see the same blocks.
    """
    records = materialize(cells_df)
    blocks = records.groupBy("file", "block").agg(
        count("*").alias("n_rows"), F.min("position").alias("first")
    )
    offset = (
        F.sum("n_rows").over(Window.orderBy("file", "block"))
        - col("n_rows")
        - col("first")
    )
    block_offsets = materialize(blocks.select("file", "block", offset.alias("shift")))
    return records.join(block_offsets, ["file", "block"]).withColumn(
        name, col("position") + col("shift")
    )


def _summarize_files(lines: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row per file: its URI, first-line prefix, distinct plain-line flags, and ``extra_aggs``."""
    line = col("value")
    is_simple = line.contains(",") & ~line.contains('"') & ~line.contains("\r")
    sort_key = when((col("block") == 0) & ~line.isin("", "\r"), col("position"))
    prefix = substring(min_by(line, sort_key).cast("binary"), 1, _SHORT_HEADER_BYTES)
    return (
        lines.groupBy("file")
        .agg(prefix, collect_set(is_simple | line.rlike(_PLAIN_LINE)), *extra_aggs)
        .collect()
    )


def _build_file_metadata(
    spark: SparkSession, files: Sequence[Entry], summaries: Sequence[Row]
) -> dict[Entry, CsvFile]:
    summary_by_path = {
        unquote(uri): (uri, first_line, plain_flags)
        for uri, first_line, plain_flags, *_ in summaries
    }
    metadata = {}
    for file in files:
        uri, first_line, plain_flags = summary_by_path.get(
            file.path, (file.path, None, [])
        )
        is_plain = first_line is not None and all(plain_flags)
        metadata[file] = CsvFile(
            file.path, uri, _parse_header(spark, file.path, first_line or b""), is_plain
        )
    return metadata


def _cache_file_metadata(files: Mapping[Entry, CsvFile]) -> None:
    if len(_EXAMINED) > _MAX_REMEMBERED_FILES:
        _EXAMINED.clear()
    _EXAMINED.update(files)


def _parse_header(spark: SparkSession, path: str, first_line: bytes) -> tuple[str, ...]:
    """Parse the header, opening the file only if ``first_line`` does not contain the complete record."""
    try:
        columns = _parse_first_record(first_line, len(first_line) < _SHORT_HEADER_BYTES)
        for max_bytes in _HEADER_READS:
            if not columns:
                prefix = read_bytes(spark, path, max_bytes)
                columns = _parse_first_record(prefix, len(prefix) < max_bytes)
        if columns:
            return tuple(name.encode().decode() for name in columns)
    except (csv.Error, UnicodeError) as error:
        raise UnreadableCsvError(f"{path}: {error}") from error
    raise UnreadableCsvError(f"{path} has no header line")


def _parse_first_record(start: bytes, ends_at_line_boundary: bool) -> list[str] | None:
    """Return the first record, or ``None`` if it may be truncated. It is complete if another record can follow it."""
    text = (
        start.decode("utf-8-sig", "surrogateescape") + "\nmore" * ends_at_line_boundary
    )
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    first_record = next(records, None)
    return first_record if next(records, None) else None


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(map(literal_path, paths)), lineSep="\n").select(
        "value", *_place()
    )


def _place() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    ]


@releases_scratch
def _joined_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Reassemble lines into data records, returning each record's ``file``, ``position`` and ``cells``.

    A block may start inside or outside quotes, so it is parsed under both assumptions. A per-block
    summary then resolves the actual start state and the number of preceding records.
    """
    text = col("text")
    split_lines = regexp_extract_all(
        concat("value", lit("\n")), lit(r"[^\r\n]*+[\r\n]++"), 0
    )
    lines = _lines(spark, paths).select(
        "file", "block", explode(split_lines).alias("text")
    )
    line_metadata = {
        "position": monotonically_increasing_id(),
        "is_filled": btrim(text, lit("\r\n")) != "",
        "open0": as_flag(~text.rlike(_CLOSED_FROM_OUTSIDE)),
        "open1": as_flag(~text.rlike(_CLOSED_FROM_INSIDE)),
    }
    block_window = _cumulative_window(
        Window.partitionBy("file", "block").orderBy("position")
    )
    lines = _propagate_quote_state(
        materialize(lines.withColumns(line_metadata)), block_window
    )
    record_counts = {
        f"ended{n}": count_if(col("is_filled") & (col(f"open{n}") == 0)).over(
            block_window
        )
        for n in range(2)
    }
    lines = lines.withColumns(record_counts)

    lines_with_state = lines.join(_compute_block_start_states(lines), ["file", "block"])
    is_record_end = col("is_filled") & (_select_by_start_state("open") == 0)
    record_index = (
        col("n_before") + _select_by_start_state("ended") - as_flag(is_record_end)
    ).alias("record")
    sorted_lines = sort_array(collect_list(struct("block", "position", text)))
    grouped_lines = lines_with_state.groupBy("file", record_index).agg(
        sorted_lines.alias("parts")
    )
    record = btrim(concat_ws("", "parts.text"), lit("\r\n"))
    records = grouped_lines.where((col("record") > 0) & (record != ""))
    return materialize(
        records.select(
            "file", col("record").alias("position"), _split_cells(record).alias("cells")
        )
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records end before it."""
    end_states = [
        max_by(name, "position").alias(name)
        for name in ("open0", "open1", "ended0", "ended1")
    ]
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = _propagate_quote_state(
        lines.groupBy("file", "block").agg(*end_states), _cumulative_window(file_window)
    )
    blocks = blocks.withColumn("starts_open", lag("open0", default=0).over(file_window))
    n_before = F.sum(_select_by_start_state("ended")).over(
        _cumulative_window(file_window)
    ) - _select_by_start_state("ended")
    has_unclosed_quote = (col("open0") == 1) & lead("block").over(file_window).isNull()
    start_states = blocks.select(
        "file",
        "block",
        "starts_open",
        n_before.alias("n_before"),
        has_unclosed_quote.alias("is_broken"),
    )
    start_states = materialize(start_states)
    if malformed_block := start_states.where("is_broken").first():
        raise UnreadableCsvError(
            f"{unquote(malformed_block.file)} ends within a quoted cell"
        )
    return start_states


def _propagate_quote_state(spans: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Propagate quote state across consecutive text spans.

    On input, ``open0`` and ``open1`` indicate whether a span ends inside quotes when it starts outside
    or inside them, respectively. On output, they cover all spans up to and including the current one.

    Each span preserves, toggles or resets the state, so the cumulative state is the value of the
    last reset with all later toggles applied.
    """
    flips = count_if(col("open0") > col("open1")).over(running_window)
    last_reset = last(
        when(col("open0") == col("open1"), col("open0") + col("flips")), True
    ).over(running_window)
    cumulative_states = {
        f"open{n}": (coalesce(last_reset, lit(n)) + col("flips")) % 2 for n in range(2)
    }
    return spans.withColumn("flips", flips).withColumns(cumulative_states)


def _select_by_start_state(name: str) -> Column:
    return when(col("starts_open") == 1, col(f"{name}1")).otherwise(col(f"{name}0"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _split_cells(record: Column) -> Column:
    def unquote_cell(cell: Column) -> Column:
        content, suffix = (
            regexp_extract(cell, rf'(?s)\A"({_QUOTED})"(.*)', group) for group in (1, 2)
        )
        return when(
            cell.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
        ).otherwise(cell)

    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    return when(record.contains('"'), transform(cells, unquote_cell)).otherwise(
        split(record, ",")
    )
