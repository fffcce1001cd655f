"""Document frequencies of linked token id pairs, and per-document scores based on those frequencies.

Texts are aligned once. Each document's distinct pairs are stored in one compressed blob, and the
blobs are scanned twice: to count the pairs, then to score the documents. Scoring broadcasts the most
frequent pairs, up to a fixed limit. Only the rarer pairs are joined, so the join has no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, coalesce, col, inline, lit

from tallyhouse.frames import quote_identifier, repartition_for_parallelism
from tallyhouse.llm.rows import materialize_with_row_ids, unwrap_rows, wrap_rows
from tallyhouse.llm.token_alignment import Alignment, map_alignments
from tallyhouse.llm.tokenizer_pair import TokenizerPair
from tallyhouse.llm.workers import batch_udf, share, split_batch_by_bytes
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.quantiles import order_statistics
from tallyhouse.sources.scratch import materialize

# At 17 bytes per pair, the broadcast stays under 18 MB.
MAX_BROADCAST_PAIRS = 1 << 20

_CHUNK_BYTES = 1 << 20
_SUMMARY_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
_SCORE_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, n_links: long>>"
)


@dataclass(frozen=True)
class LinkCounts:
    """The result of ``count_links``.

    ``pairs`` maps one vocabulary to the other. It has each linked ``a_id`` and ``b_id``, their document
    frequency ``n_docs``, and whether that is the maximum for the ``a_id`` (``is_best``, ties included).

    ``documents`` has the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, the number of ``is_best``
    links ``n_best``, the sum of ``n_docs`` over all links ``count_sum``, and ``groups_sha256``.
    """

    pairs: DataFrame
    documents: DataFrame


def count_links(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    text_column: str = "text",
) -> LinkCounts:
    """Align every text without truncation and compute the document frequency of each token id pair.

    Every row counts as a document, including duplicates and rows without an id. Input columns are preserved,
    except the text and any that collide with a result column. A text that is null, empty or doesn't round-trip
    through both tokenizers gets zero counts and an empty digest. Empty input gives empty results.
    """
    n_a_ids = tokenizers.n_a_ids
    n_b_ids = tokenizers.n_b_ids

    def summarize(alignment: Alignment) -> dict:
        sizes = {
            f"n_{name}": np.diff(offsets) for name, offsets in alignment.bounds.items()
        }
        return sizes | {
            "groups_sha256": alignment.group_digests(),
            "pairs": _encode_pairs(alignment, n_a_ids, n_b_ids),
        }

    summary = map_alignments(
        docs.sparkSession, tokenizers, summarize, _SUMMARY_SCHEMA, text_column
    )
    summary_df = wrap_rows(
        repartition_for_parallelism(docs, _CHUNK_BYTES), summary=summary
    )
    without_text = (
        col("row").withField(quote_identifier(text_column), lit("")).alias("row")
    )
    summary_df = materialize_with_row_ids(
        summary_df.select(without_text, "summary.*"), "number"
    )
    pairs = _count_pairs(summary_df, n_b_ids)

    result_columns = (
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
    scored_df = unwrap_rows(
        _score_links(summary_df, pairs, max_broadcast_pairs),
        dict(zip(result_columns, result_columns, strict=True)),
    )
    return LinkCounts(
        pairs.select("a_id", "b_id", "n_docs", "is_best"), scored_df.drop(text_column)
    )


def _count_pairs(summary_df: DataFrame, n_b_ids: int) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch["pairs"], _CHUNK_BYTES):
                yield pa.record_batch(
                    list(np.unique(_decode_pairs(chunk)[0], return_counts=True)),
                    ["pair", "n_docs"],
                )

    partial_counts = summary_df.select("pairs").mapInArrow(
        count_per_chunk, "pair long, n_docs long"
    )
    id_columns = {
        "a_id": call_function("div", col("pair"), lit(n_b_ids)),
        "b_id": col("pair") % n_b_ids,
    }
    counts = materialize(
        partial_counts.groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .withColumns(id_columns)
    )
    # Safe to broadcast: at most one row per vocabulary id.
    max_counts = broadcast(counts.groupBy("a_id").agg(F.max("n_docs").alias("highest")))
    flagged_df = counts.join(max_counts, "a_id").withColumn(
        "is_best", col("n_docs") == col("highest")
    )
    return materialize(flagged_df.drop("highest"), replaces=[counts])


def _score_links(
    summary_df: DataFrame, pairs: DataFrame, max_broadcast_pairs: int
) -> DataFrame:
    """Add the ``n_best`` and ``count_sum`` columns to each document."""
    n_rare = pairs.count() - max_broadcast_pairs
    if n_rare <= 0:
        return _score_frequent_links(summary_df, pairs)

    [count_stats] = order_statistics(
        [(pairs, ["n_docs"])], lambda n_pairs: [n_rare - 1]
    )
    is_rare = col("n_docs") <= count_stats.at_rank[n_rare - 1]
    scored_df = materialize(
        _score_frequent_links(summary_df, pairs.where(~is_rare)), replaces=[summary_df]
    )
    rare_links = lookup(
        scored_df.select("number", inline("rare")),
        pairs.where(is_rare),
        "pair",
        "inner",
    )
    weights = {"n_best": col("is_best").cast("long"), "count_sum": col("n_docs")}
    rare_scores = rare_links.groupBy("number").agg(
        *[F.sum(w * col("n_links")).alias(f"rare_{n}") for n, w in weights.items()]
    )
    totals = {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in weights}
    return (
        scored_df.drop("rare").join(rare_scores, "number", "left").withColumns(totals)
    )


def _score_frequent_links(
    summary_df: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Score each document's links that are in ``frequent_pairs``, and list the rest in the ``rare`` column."""
    return summary_df.withColumn("rating", _link_score_column(frequent_pairs)).select(
        *summary_df.drop("pairs").columns, "rating.*"
    )


def _link_score_column(frequent_pairs: DataFrame) -> Column:
    table = frequent_pairs.select("pair", "n_docs", "is_best").toArrow().sort_by("pair")
    # Pairs missing from the lookup table map to a trailing sentinel entry with zero weight.
    sentinel = {"pair": np.iinfo(np.int64).max, "n_docs": 0, "is_best": False}
    shared_lookup = share(
        frequent_pairs.sparkSession,
        [np.append(table[name].to_numpy(), value) for name, value in sentinel.items()],
    )

    def score_batch(blobs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_chunk(chunk, *shared_lookup.value)
                for chunk in split_batch_by_bytes(blobs, _CHUNK_BYTES)
            ]
        )

    return batch_udf(score_batch, _SCORE_SCHEMA)("pairs")


def _score_chunk(
    blobs: pa.Array, frequent_pairs: np.ndarray, n_docs: np.ndarray, is_best: np.ndarray
) -> pa.Array:
    pairs, n_links, offsets = _decode_pairs(blobs)
    lookup_indices = np.searchsorted(frequent_pairs, pairs)
    rare_indices = np.flatnonzero(frequent_pairs.take(lookup_indices) != pairs)
    lookup_indices[rare_indices] = len(frequent_pairs) - 1
    sums = [
        np.diff(np.append(0, (weight.take(lookup_indices) * n_links).cumsum())[offsets])
        for weight in (is_best, n_docs)
    ]
    rare_links = pa.StructArray.from_arrays(
        [pairs[rare_indices], n_links[rare_indices]], ["pair", "n_links"]
    )
    rare_by_doc = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, offsets).astype(np.int32), rare_links
    )
    return pa.StructArray.from_arrays(
        [*sums, rare_by_doc], ["n_best", "count_sum", "rare"]
    )


def _encode_pairs(alignment: Alignment, n_a_ids: int, n_b_ids: int) -> list[bytes]:
    """Delta-encode each text's sorted, distinct pairs and compress them with their link counts into one blob."""
    a_tokens = alignment.a
    b_tokens = alignment.b
    n_possible_pairs = n_a_ids * n_b_ids
    base_keys = (
        a_tokens["doc"].to_numpy() * n_a_ids + a_tokens["id"].to_numpy()
    ) * n_b_ids
    link_keys = base_keys.take(alignment.link_a) + b_tokens["id"].to_numpy().take(
        alignment.link_b
    )
    keys, n_links = np.unique(link_keys, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(alignment.n_texts + 1) * n_possible_pairs)
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(
            np.append(
                np.diff(keys[start:end], prepend=doc_index * n_possible_pairs),
                n_links[start:end],
            )
        )
        for doc_index, (start, end) in enumerate(pairwise(offsets))
    ]


def _decode_pairs(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the blobs into concatenated pairs, their link counts and per-document offsets."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [
        np.frombuffer(decompressor.decompress(blob), np.int64).reshape(2, -1)
        for blob in blobs.to_pylist()
    ]
    pairs = np.concatenate([deltas.cumsum() for deltas, _ in parts])
    n_links = np.concatenate([n for _, n in parts])
    return pairs, n_links, np.cumsum([0, *(part.shape[1] for part in parts)])
