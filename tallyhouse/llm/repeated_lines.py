"""Remove duplicate runs of lines across a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest run of lines, extending forwards or backwards from any line, that reaches a
minimum character count. Its fingerprint is its minimum line hash. Identical windows select the same
fingerprint, so every duplicate run of the minimum length shares a fingerprint with its original.

1. Join on fingerprint positions only. Most fingerprints are unique and need no further work.
2. Extend each matched position in both directions to the windows that selected it.
3. Mark an extension as a duplicate if it also occurs at an earlier position. Overlapping duplicates
   cover the full run, which is then deleted.

Extensions are compared by hash against their first occurrence rather than pairwise, so even a line
shared by a third of the corpus costs only one row per occurrence.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import let
from tallyhouse.llm.key_filters import prefiltered_left_join, split_by_keys
from tallyhouse.llm.rows import (
    document_key,
    named,
    unwrap_rows,
    sanitized_text,
    wrap_rows,
)
from tallyhouse.llm.workers import row_udf
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize, releases_scratch

# About eight words. Shorter runs of whole lines can repeat by chance.
MIN_RUN_CHARS = 40

_LINES_SCHEMA = "struct<hashes: array<long>, sizes: array<int>, numbers: array<int>, fingerprints: array<int>>"
_EXTENSIONS_SCHEMA = "array<struct<content: long, first: int, last: int>>"


@releases_scratch
def delete_repeated_runs(
    docs: DataFrame,
    min_run_chars: int = MIN_RUN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Delete every run of lines with at least ``min_run_chars`` characters, except its first occurrence.

    Occurrences are ordered by document id (nulls last), then by start position within the document.
    Lines are stripped before being compared and measured, and blank lines are kept or deleted with
    the preceding line. ``removed_lines`` lists the zero-based numbers of the deleted lines and
    overwrites any existing column of that name.

    All rows are preserved, even if every line is deleted. Null and empty texts are unchanged. Rows with
    the same id and text count as one document and get the same result; other rows sharing an id are
    ordered by text hash. Texts and lines are never truncated, and empty input produces empty output.
    """
    if min_run_chars < 1:
        raise ValueError("A run must have at least one character")
    doc_key = document_key(named(id_column), xxhash64(named(text_column)))

    def winnow(text: str) -> dict:
        return _winnow(text, min_run_chars)

    winnowed = docs.select(
        doc_key.alias("doc"),
        row_udf(winnow, _LINES_SCHEMA)(sanitized_text(text_column)).alias("lines"),
    )
    lines = materialize(winnowed.select("doc", "lines.*"))
    duplicate_lines = _find_duplicate_lines(
        _extend_matches(lines, _matched_positions(lines), min_run_chars)
    )

    joined = prefiltered_left_join(
        wrap_rows(docs, doc=doc_key), duplicate_lines, "doc", keys_like=lines
    )
    text = col("row")[text_column]
    removed = col("removed")
    deduped_text = when(removed.isNull(), text).otherwise(_remove_lines(text, removed))
    return unwrap_rows(
        joined, {text_column: deduped_text, "removed_lines": coalesce(removed, array())}
    )


@releases_scratch
def texts_before_deletion(
    docs: DataFrame,
    originals: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and text from ``originals`` for each document that retains only a subset of its lines.

    Lines are compared by hash, so only the required texts are fetched. Ids with multiple distinct
    originals are excluded.
    """
    doc_id = named(id_column)
    text = sanitized_text(text_column)

    def hash_lines(df: DataFrame) -> DataFrame:
        line_hashes = transform(split(text, "\n"), lambda line: F.hash(line))
        return df.where(doc_id.isNotNull()).select(
            doc_id.alias("id"), line_hashes.alias("lines")
        )

    before = (
        hash_lines(originals)
        .groupBy("id")
        .agg(F.min("lines").alias("before"), F.max("lines").alias("other"))
    )
    joined = lookup(
        hash_lines(docs),
        before.where(col("before") == col("other")).drop("other"),
        "id",
        "inner",
    )
    is_shortened = (size("lines") < size("before")) & (
        size(array_except("lines", "before")) == 0
    )
    shortened_ids = materialize(joined.where(is_shortened).select("id").distinct())
    texts = originals.select(doc_id.alias("id"), text.alias("text"))
    matched_texts = lookup(
        split_by_keys(texts, shortened_ids, "id")[0],
        shortened_ids,
        "id",
        "inner",
        keys_like=texts,
    )
    return materialize(matched_texts.toDF(id_column, text_column))


def _matched_positions(lines: DataFrame) -> DataFrame:
    """Return, per document, the positions of fingerprints that occur more than once in the corpus."""
    entries = transform(
        "fingerprints",
        lambda i: struct(i.alias("position"), col("hashes")[i].alias("hash")),
    )
    positions = lines.select("doc", inline(entries))
    shared = materialize(
        positions.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    return (
        lookup(positions, shared, "hash", "left_semi")
        .groupBy("doc")
        .agg(collect_set("position").alias("matched"))
    )


def _extend_matches(lines: DataFrame, matches: DataFrame, min_chars: int) -> DataFrame:
    def extend(
        hashes: list[int], sizes: list[int], line_numbers: list[int], matched: list[int]
    ) -> list[tuple]:
        hash_array = np.array(hashes, np.int64)
        anchors = set(matched)
        return [
            (
                _hash(hash_array[start:end].tobytes()),
                line_numbers[start],
                line_numbers[end] - 1,
            )
            for start, end, anchor in _windows(hashes, sizes, min_chars)
            if anchor in anchors
        ]

    extensions = row_udf(extend, _EXTENSIONS_SCHEMA)(
        "hashes", "sizes", "numbers", "matched"
    )
    return materialize(
        lines.dropDuplicates(["doc"])
        .join(matches, "doc")
        .select("doc", inline(extensions))
    )


def _find_duplicate_lines(extensions: DataFrame) -> DataFrame:
    """Return, per document, the line numbers covered by extensions that have an earlier occurrence."""
    position = struct("doc", "first")
    content_stats = extensions.groupBy("content").agg(
        F.min(position).alias("original"), count("*").alias("count")
    )
    first_occurrences = materialize(content_stats.where(col("count") > 1).drop("count"))
    duplicates = lookup(extensions, first_occurrences, "content", "inner").where(
        position > col("original")
    )
    line_numbers = array_distinct(flatten(collect_list(sequence("first", "last"))))
    return materialize(
        duplicates.groupBy("doc").agg(sort_array(line_numbers).alias("removed"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)


def _winnow(text: str, min_chars: int) -> dict:
    """Return the hashes, lengths and line numbers of non-blank lines, plus the fingerprint positions."""
    lines = [line.strip() for line in text.split("\n")]
    line_numbers = [n for n, line in enumerate(lines) if line]
    hashes = [_hash(lines[n].encode()) for n in line_numbers]
    sizes = [len(lines[n]) for n in line_numbers]
    fingerprints = sorted(
        {anchor for _, _, anchor in _windows(hashes, sizes, min_chars)}
    )
    return {
        "hashes": hashes,
        "sizes": sizes,
        "numbers": [*line_numbers, len(lines)],
        "fingerprints": fingerprints,
    }


def _windows(
    hashes: list[int], sizes: Sequence[int], min_chars: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each window's start, end and the position of its minimum hash."""
    offsets = [0, *accumulate(sizes)]
    forward_windows = {
        (i, bisect_left(offsets, offset + min_chars))
        for i, offset in enumerate(offsets)
    }
    backward_windows = {
        (bisect_right(offsets, offset - min_chars) - 1, i)
        for i, offset in enumerate(offsets)
    }
    for start, end in sorted(forward_windows | backward_windows):
        if start >= 0 and end <= len(hashes):
            yield start, end, hashes.index(min(hashes[start:end]), start)


def _hash(content: bytes) -> int:
    return xxh3_64_intdigest(content) - 2**63
