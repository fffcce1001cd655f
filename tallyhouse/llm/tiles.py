"""Find all remaining links within groups of similar texts, using tiles of bounded size.

Texts generated from one template share most of their k-mers and have no rare ones, so no blocking key
can separate them. Instead, the group is split into blocks, and each task receives one or two blocks
with one copy of each text. Per-text k-mer bitmaps give an upper bound on a pair's matches (Sandes,
Teodoro and Melo, 2020). Only pairs that pass this filter and are still in different equivalence
classes are aligned.

Large groups first go through rounds that compare texts only within randomly assigned blocks. These
cost one pass each and merge a well-connected group into one class. The final round compares pairs of
blocks, but only pairs containing texts outside the group's largest class. No links are missed.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.order_minhash import OrderMinHash, label_occurrences
from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

# Target block size in shingles (8 MB), or in texts when they are short.
_BLOCK_SHINGLES, _BLOCK_TEXTS = 1 << 20, 1024
_BITS_PER_KMER = 8
_MAX_TILE_BITS = 1 << 28
# Continue intra-block rounds while at most this fraction of the classes remains after each one.
_WORTHWHILE_ROUND = 0.8


def with_class(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each node's connected component as ``class``, plus ``is_linked``. Unlinked nodes are singleton classes."""
    labels = {
        "class": coalesce("component", "node"),
        "is_linked": col("component").isNotNull(),
    }
    return nodes.join(classes, "node", "left").withColumns(labels).drop("component")


def merge_classes_in_groups(
    members: DataFrame, classes: DataFrame, shingled: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Merge ``classes`` until no ``group`` in ``members`` contains similar nodes from different classes.

    ``shingled`` contains each node's ``shingles`` as bytes and its shingle count as ``length``.
    """
    weight = greatest(col("length") / _BLOCK_SHINGLES, lit(1 / _BLOCK_TEXTS)).alias(
        "weight"
    )
    members = members.join(shingled.select("node", weight), "node")
    prev_n_classes = math.inf
    for round_index in count():
        members = materialize(
            with_class(members.select("group", "node", "weight"), classes)
        )
        groups = materialize(_find_multi_class_groups(members))
        is_large = col("n_outer") > 1
        n_groups, n_classes = groups.agg(
            F.count("*"), F.sum(when(is_large, col("n_classes")))
        ).first()
        if not n_groups:
            return classes
        is_last_round = not n_classes or n_classes > _WORTHWHILE_ROUND * prev_n_classes
        members = lookup(members, groups, "group", "inner").withColumn(
            "goes_on", is_large & lit(not is_last_round)
        )
        links = _find_links(
            _assign_tiles(members, xxhash64("node", lit(round_index))),
            shingled,
            minhash,
        )
        classes = connected_components(links.union(classes))
        if is_last_round:
            return classes
        members = members.where("goes_on")
        prev_n_classes = n_classes


def _find_multi_class_groups(members: DataFrame) -> DataFrame:
    """Return groups with multiple classes, with block counts for the largest class and for the rest."""
    groups = (
        members.groupBy("group", "class")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.count("*").alias("n_classes"),
            max_by("class", struct("weight", "class")).alias("largest"),
            ceil(F.max("weight")).alias("n_inner"),
            ceil(F.sum("weight") - F.max("weight")).alias("n_outer"),
            ceil(F.sum("weight")).alias("n_blocks"),
        )
    )
    return groups.where(col("n_classes") > 1)


def _assign_tiles(members: DataFrame, draw: Column) -> DataFrame:
    """Return one row per member and assigned tile. A tile is a block pair (``first``, ``second``) in a group."""
    is_paired = ~col("goes_on") & (col("n_blocks") > 1)
    is_outer = col("class") != col("largest")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = col("block")
    block_by_class = when(is_outer, pmod(draw, n_outer)).otherwise(
        n_outer + pmod(draw, n_inner)
    )
    assigned = members.withColumn(
        "block", when(is_paired, block_by_class).otherwise(pmod(draw, "n_blocks"))
    )
    partners = sequence(lit(0), n_outer - 1 + when(is_outer, n_inner).otherwise(0))
    exploded = assigned.withColumn(
        "partner", explode(when(is_paired, partners).otherwise(array(block)))
    )
    tile = struct(
        "group",
        least(block, "partner").alias("first"),
        greatest(block, "partner").alias("second"),
    )
    return exploded.select(tile.alias("tile"), "block", "node", "class")


def _find_links(
    tiles: DataFrame, shingled: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    spark = tiles.sparkSession
    n_aligned = spark.sparkContext.accumulator(0)

    def find_tile_links(texts: pa.Table) -> pa.Table:
        texts, tile = texts.sort_by("block"), texts["tile"][0].as_py()
        shingles = [
            np.frombuffer(buffer, np.uint64) for buffer in texts["shingles"].to_pylist()
        ]
        nodes = texts["node"].to_numpy()
        classes = texts["class"].to_numpy().copy()
        links = []
        n_left = np.count_nonzero(texts["block"].to_numpy() == tile["first"])
        right_start = n_left if tile["first"] < tile["second"] else 0
        for left, right in _iter_candidate_pairs(
            shingles, classes, n_left, right_start, minhash
        ):
            n_aligned.add(1)
            if minhash.are_similar(shingles[left], shingles[right]):
                classes[classes == classes[right]] = classes[left]
                links += [left, right]
        return pa.table({"left": nodes[links[::2]], "right": nodes[links[1::2]]})

    # Tiles are compute-heavy relative to their byte size, so AQE must not coalesce these partitions.
    joined = tiles.join(shingled.select("node", "shingles"), "node").repartition(
        get_shuffle_partitions(spark), "tile"
    )
    links = materialize(
        joined.groupBy("tile").applyInArrow(find_tile_links, "left long, right long")
    )
    _LOG.info("Aligned %d pairs in tiles", n_aligned.value)
    return links


def _iter_candidate_pairs(
    shingles: Sequence[np.ndarray],
    classes: np.ndarray,
    n_left: int,
    right_start: int,
    minhash: OrderMinHash,
) -> Iterator[tuple[int, int]]:
    """Yield each text's candidate pairs, most likely first, lazily skipping any already merged in ``classes``."""
    lengths = np.array([len(text_shingles) for text_shingles in shingles])
    bitmaps = _build_bitmaps(shingles)
    for left in range(n_left):
        start = max(left + 1, right_start)
        right_indices = start + np.flatnonzero(classes[start:] != classes[left])
        hamming_distances = np.bitwise_count(
            bitmaps[right_indices] ^ bitmaps[left]
        ).sum(axis=1, dtype=np.int64)
        max_matches = (lengths[left] + lengths[right_indices] - hamming_distances) / 2
        margins = max_matches - minhash.needed_matches(
            lengths[left], lengths[right_indices]
        )
        candidates = right_indices[margins >= 0][np.argsort(-margins[margins >= 0])]
        yield from (
            (left, right)
            for right in candidates.tolist()
            if classes[right] != classes[left]
        )


def _build_bitmaps(shingles: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap per text. Each k-mer flips one bit, so Hamming distance is a lower bound on unshared k-mers."""
    n_words = (
        min(_BITS_PER_KMER * max(map(len, shingles)), _MAX_TILE_BITS // len(shingles))
        // 64
        + 1
    )
    bitmaps = np.zeros((len(shingles), n_words), np.uint64)
    for bitmap, kmers in zip(bitmaps, map(label_occurrences, shingles), strict=True):
        np.bitwise_xor.at(bitmap, kmers // 64 % n_words, 1 << kmers % 64)
    return bitmaps
