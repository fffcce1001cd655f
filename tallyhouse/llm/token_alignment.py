"""Token alignment between two tokenizers, for distilling a model into a different vocabulary.

In each batch, an as-of join keyed by document matches every token to the other tokenizer's token that
covers its start offset. When two tokens overlap, one always covers the other's start, so joining in both
directions finds all overlapping pairs, or *links*. A link whose tokens share an end offset closes a
*group*: a minimal span that starts and ends on a token boundary in both tokenizations.
"""

from collections.abc import Callable
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.llm.rows import unwrap_rows, sanitized_text, wrap_rows
from tallyhouse.llm.tokenizer_pair import TokenizerPair
from tallyhouse.llm.workers import batch_udf, share, split_batch_by_bytes

_CHUNK_BYTES = 1 << 19
_ALIGNMENT_FIELDS = (
    "a_ids",
    "b_ids",
    "link_a",
    "link_b",
    "group_a_ends",
    "group_b_ends",
)
# Delimiters for serialized groups: between ids on one side, between the two sides, and between groups.
_SEPARATORS = ",|;"


class Alignment:
    """The tokens ``a`` and ``b`` for a batch of texts, with their links and groups in text order.

    Link n pairs tokens ``link_a[n]`` and ``link_b[n]``. The exclusive end indices of group n are
    ``group_a_ends[n]`` and ``group_b_ends[n]``. Token indices are global across the batch.
    """

    def __init__(self, texts: list[bytes], tokenizers: TokenizerPair):
        self.n_texts, (self.a, self.b) = len(texts), tokenizers.encode(texts)
        a_to_b = _covering_tokens(self.a, self.b)
        b_to_a = _covering_tokens(self.b, self.a)
        # Tokens with the same start offset match in both directions; deduplicate by keeping the A-to-B match.
        b_starts_inside = np.flatnonzero(
            self.a["start"].to_numpy().take(b_to_a) < self.b["start"].to_numpy()
        )
        link_a = np.concatenate([np.arange(len(self.a)), b_to_a.take(b_starts_inside)])
        link_b = np.concatenate([a_to_b, b_starts_inside])
        # Links never cross, so sorting each side independently preserves the pairing.
        self.link_a = np.sort(link_a, kind="stable")
        self.link_b = np.sort(link_b, kind="stable")
        ends_a = self.a["end"].to_numpy().take(self.link_a)
        ends_b = self.b["end"].to_numpy().take(self.link_b)
        end_links = np.flatnonzero(ends_a == ends_b)
        self.group_a_ends, self.group_b_ends = (
            self.link_a.take(end_links) + 1,
            self.link_b.take(end_links) + 1,
        )

    @cached_property
    def bounds(self) -> dict[str, np.ndarray]:
        """Per-text start offsets into ``a``, ``b``, ``groups`` and ``links``, followed by the final end offset."""
        a, b = (
            np.searchsorted(side["doc"].to_numpy(), np.arange(self.n_texts + 1))
            for side in (self.a, self.b)
        )
        groups = np.searchsorted(self.group_a_ends, a, side="right")
        links = np.searchsorted(self.link_a, a)
        return {"a": a, "b": b, "groups": groups, "links": links}

    def group_digests(self) -> list[str]:
        """Return the SHA-256 of each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``, or "" if it has no tokens."""
        run_lengths = np.diff(
            np.column_stack([self.group_a_ends, self.group_b_ends]), axis=0, prepend=0
        ).ravel()
        run_sides = np.tile(np.array([1, 2], np.int8), len(self.group_a_ends))
        sides = np.repeat(run_sides, run_lengths)
        ids = np.empty(len(sides), np.int32)
        ids[np.flatnonzero(sides == 1)], ids[np.flatnonzero(sides == 2)] = (
            self.a["id"],
            self.b["id"],
        )
        codes, unique_ids = pd.factorize(ids)
        codes *= len(_SEPARATORS)
        codes[run_lengths.cumsum() - 1] += run_sides

        id_strings = [
            f"{token_id}{separator}"
            for token_id in unique_ids.tolist()
            for separator in _SEPARATORS
        ]
        _, offsets, data = pa.array(id_strings, pa.large_string()).take(codes).buffers()
        doc_bounds = (
            np.frombuffer(offsets, np.int64)
            .take(self.bounds["a"] + self.bounds["b"])
            .tolist()
        )
        return [
            sha256(data[start : end - 1]).hexdigest() if start < end else ""
            for start, end in pairwise(doc_bounds)
        ]


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, text_column: str = "text"
) -> DataFrame:
    """Add ``a_ids``, ``b_ids`` and the link and group columns described in ``Alignment`` for each full text.

    Token indices start at 0 in each text. Every row is preserved and aligned independently, without a
    shuffle. Texts that are null, empty or fail to round-trip through either tokenizer get empty arrays.
    Empty input returns an empty DataFrame, and existing columns with an output name are overwritten.
    """
    schema = ", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS)
    wrapped_df = wrap_rows(
        docs,
        aligned=map_alignments(
            docs.sparkSession, tokenizers, _as_arrays, schema, text_column
        ),
    )
    return unwrap_rows(
        wrapped_df, {name: f"aligned.{name}" for name in _ALIGNMENT_FIELDS}
    )


def map_alignments(
    spark: SparkSession,
    tokenizers: TokenizerPair,
    func: Callable[[Alignment], dict],
    schema: str,
    text_column: str,
) -> Column:
    """Return a struct column with the output of ``func`` for each text, aligning about 512 KiB at a time."""
    broadcast = share(spark, tokenizers)

    def align_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(Alignment(chunk.to_pylist(), broadcast.value))
            for chunk in split_batch_by_bytes(texts, _CHUNK_BYTES)
        ]
        return pa.concat_arrays(
            [pa.record_batch(columns).to_struct_array() for columns in results]
        )

    return batch_udf(align_batch, schema)(sanitized_text(text_column).cast("binary"))


def _covering_tokens(tokens: pd.DataFrame, other_tokens: pd.DataFrame) -> np.ndarray:
    """For each token, return the index in ``other_tokens`` of the same-document token covering its first byte."""
    indexed = other_tokens[["doc", "start"]].assign(token=np.arange(len(other_tokens)))
    return pd.merge_asof(tokens[["doc", "start"]], indexed, on="start", by="doc")[
        "token"
    ].to_numpy()


def _as_arrays(alignment: Alignment) -> dict[str, pa.Array]:
    bounds = alignment.bounds

    def split_by_text(
        values: np.ndarray, bounds_key: str, relative_to: str | None = None
    ) -> pa.Array:
        if relative_to:
            values = values - np.repeat(
                bounds[relative_to][:-1], np.diff(bounds[bounds_key])
            )
        return pa.ListArray.from_arrays(
            bounds[bounds_key].astype(np.int32), values.astype(np.int32)
        )

    return {
        "a_ids": split_by_text(alignment.a["id"].to_numpy(), "a"),
        "b_ids": split_by_text(alignment.b["id"].to_numpy(), "b"),
        "link_a": split_by_text(alignment.link_a, "links", "a"),
        "link_b": split_by_text(alignment.link_b, "links", "b"),
        "group_a_ends": split_by_text(alignment.group_a_ends, "groups", "a"),
        "group_b_ends": split_by_text(alignment.group_b_ends, "groups", "b"),
    }
