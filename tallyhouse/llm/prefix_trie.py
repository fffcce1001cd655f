"""Build a prefix trie of conversations from sorted, range-partitioned shards.

Each conversation is encoded as a path with one digest per turn, so no text is shuffled. Paths are
deduplicated and range-partitioned at sampled splitters. A node can span two shards only if it lies on
a splitter's path, so the trie of the splitters is broadcast. Each shard computes all other nodes in
one sorted scan and emits partial aggregates for the splitter nodes, which are then merged.

No row holds more than ``segment_turns`` steps. Longer conversations are split into segments, each
prefixed with an anchor that identifies all preceding turns. The subtries under those anchors are
aggregated first, and their totals are attached to the ends of the preceding segments, at any trie depth.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    length,
    lit,
    md5,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.frames import ColumnOrName
from tallyhouse.functions.draws import Draws
from tallyhouse.llm.rows import materialize_with_row_ids, sanitized_text
from tallyhouse.llm.trie_shards import (
    NODE_COLUMNS,
    STEP_BYTES,
    TOTAL_COLUMNS,
    SplitterTrie,
    scan_shards,
)
from tallyhouse.llm.workers import row_udf, share
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import order_groups, ordinal_rank
from tallyhouse.operators.skew import SAMPLES_PER_SLICE, repartition_round_robin
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, releases_scratch

SEGMENT_TURNS = 256

_ROOT = bytes(STEP_BYTES)
_SUBTREE_TOTAL_COLUMNS = ("children_below", "leaves_below", "saved_below")


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as DataFrames. See ``build_prefix_trie``.

    ``nodes`` has one row per ``node``, with its ``parent``, its ``depth``, the ``size`` of its last turn,
    its own and its parent's minimum ``conv_id``, and counts of its conversations (``n_convs``), those
    that end there (``n_ends``) and its children. Over its subtree, itself included, ``n_leaves`` counts
    the leaf nodes and ``saved_tokens`` the tokens saved by storing each shared turn once.

    ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame
    _turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, giving the prefix-deduplicated corpus."""
        texts = self._turns.select("conv_id", "step", "role", "text").dropDuplicates(
            ["conv_id", "step"]
        )
        return lookup(self.nodes, texts, ["conv_id", "step"])


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Every distinct conversation prefix is a node, under a root at depth 0. ``conversations`` may
    list additional ids; those without turns end at the root. ``size`` is a turn's token count
    (by default its length in code points) and must depend only on role and text.

    A null role or text is treated as empty, and texts are compared in full. A null ``turn`` sorts first,
    ties on ``turn`` are broken by digest, and a duplicate row counts as another turn. Rows with a null
    ``conv_id`` are dropped. If there are no conversations, the trie is empty and has no root.
    """
    if segment_turns < 1:
        raise ValueError("A segment must hold at least one turn")
    role = sanitized_text("role")
    text = sanitized_text("text")
    turns = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        _digest(length(role), role, text).alias("step"),
        coalesce(length(text) if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
    )
    segments = _split_into_segments(turns, conversations, segment_turns)
    is_short = (col("depth") == 0) & (F.size("sizes") < segment_turns)
    paths = _with_anchored_path(segments.where(is_short), lit(_ROOT))
    long_conv_segments = segments.where(~is_short)
    if long_conv_segments.isEmpty():
        nodes = _nodes(paths)
    else:
        long_conv_segments = _anchor_segments(long_conv_segments)
        paths = paths.unionByName(
            _with_subtree_totals(long_conv_segments.drop("next_anchor"))
        )
        nodes = _resolve_anchors(_nodes(paths), long_conv_segments)
    return PrefixTrie(
        nodes,
        paths.where("is_last").select("conv_id", _node_id("path").alias("node")),
        turns,
    )


def _digest(*columns: ColumnOrName) -> Column:
    return substring(unhex(sha2(concat_ws(":", *columns), 256)), 1, STEP_BYTES)


def _node_id(path_column: str) -> Column:
    return unhex(md5(path_column))


@releases_scratch
def _split_into_segments(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Return one row per conversation segment, with its starting ``depth``, ``steps``, ``sizes`` and ``is_last``."""
    steps = materialize_with_row_ids(
        turns.select("conv_id", "turn", "step", "size"), "row"
    )
    ranked = ordinal_rank(steps, ["conv_id"], ["turn", "step", "row"], "position")
    ranked = ranked.withColumn("turn", struct("position", "step", "size"))
    if conversations is not None:
        empty_conversations = (
            conversations.select("conv_id")
            .dropna()
            .subtract(steps.select("conv_id").distinct())
        )
        ranked = ranked.unionByName(empty_conversations, allowMissingColumns=True)
    turn_index = coalesce(col("position") - 1, lit(0))
    segments = ranked.groupBy(
        "conv_id", (turn_index - turn_index % segment_turns).alias("depth")
    ).agg(
        sort_array(collect_list("turn")).alias("turns"),
        F.max("position").eqNullSafe(F.max("position_total")).alias("is_last"),
    )
    concatenated_steps = aggregate(
        "turns.step", lit(b""), lambda path, step: concat(path, step)
    )
    return materialize(
        segments.withColumns(
            {"steps": concatenated_steps, "sizes": col("turns.size")}
        ).drop("turns")
    )


def _with_anchored_path(segments: DataFrame, anchor: Column) -> DataFrame:
    zero_totals = dict.fromkeys(_SUBTREE_TOTAL_COLUMNS, lit(0).cast("long"))
    return segments.withColumns({"path": concat(anchor, "steps"), **zero_totals}).drop(
        "steps"
    )


def _anchor_segments(segments: DataFrame) -> DataFrame:
    """Derive each anchor from prefix sums of earlier segment hashes, since sums can be computed in parallel."""
    hashes = {
        f"sum{seed}": xxhash64(lit(seed), "depth", "steps").cast("decimal(19)")
        for seed in range(2)
    }
    prefix_sums = (
        order_groups(segments, ["conv_id"], ["depth"]).running_totals(hashes).rows
    )
    prefix_digest = _digest(
        *[col(name) - segment_hash for name, segment_hash in hashes.items()]
    )
    anchor = when(col("depth") == 0, _ROOT).otherwise(prefix_digest).alias("anchor")
    anchored = prefix_sums.select(
        *segments.columns, anchor, _digest(*hashes).alias("next_anchor")
    )
    return materialize(_with_anchored_path(anchored, col("anchor")).drop("anchor"))


def _resolve_anchors(nodes: DataFrame, segments: DataFrame) -> DataFrame:
    """Replace each anchor with the last node of the preceding segment."""
    anchor_map = segments.groupBy(
        _node_id("next_anchor").alias("parent"), _node_id("path").alias("joint")
    )
    anchor_map = materialize(anchor_map.agg(F.min("conv_id").alias("of_joint")))
    trie_nodes = lookup(
        nodes.where(col("parent").isNotNull() | (col("depth") == 0)),
        anchor_map,
        "parent",
    )
    parents = {
        "parent": coalesce("joint", "parent"),
        "parent_conv_id": coalesce("of_joint", "parent_conv_id"),
    }
    return trie_nodes.withColumns(parents).select(*nodes.columns)


def _with_subtree_totals(segments: DataFrame) -> DataFrame:
    """Propagate each anchor's subtree totals via its minimum ``conv_id``, whose path covers all its ancestors.

    The preceding segment already counts the anchor's node as a leaf, so the leaf count is reduced by one.
    """
    anchors = _nodes(segments.where(col("depth") > 0)).where(col("parent").isNull())
    totals = anchors.select(
        "conv_id", col("depth").alias("end"), "n_children", "n_leaves", "saved_tokens"
    )
    with_end_depth = segments.drop(*_SUBTREE_TOTAL_COLUMNS).withColumn(
        "end", col("depth") + F.size("sizes")
    )
    joined = with_end_depth.join(totals, ["conv_id", "end"], "left")
    joined = materialize(
        joined.fillna({"n_children": 0, "n_leaves": 1, "saved_tokens": 0})
    )
    sums = {"leaves_below": col("n_leaves") - 1, "saved_below": col("saved_tokens")}
    suffix_sums = (
        order_groups(joined, ["conv_id"], [-col("depth")]).running_totals(sums).rows
    )
    return materialize(
        suffix_sums.withColumnRenamed("n_children", "children_below").select(
            *segments.columns
        )
    )


@releases_scratch
def _nodes(segments: DataFrame) -> DataFrame:
    """Return all nodes on the segments' paths, including anchors."""
    paths = segments.groupBy("path").agg(
        *[F.min(name).alias(name) for name in ("conv_id", "depth", "sizes")],
        count("*").alias("n_convs"),
        count_if("is_last").alias("n_ends"),
        *[F.sum(name).alias(name) for name in _SUBTREE_TOTAL_COLUMNS],
    )
    scanned = materialize(_scan_paths(materialize(paths)))
    splitter_nodes = (
        scanned.where("is_partial")
        .groupBy("node", "parent", "step", "depth")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("size", "conv_id", "parent_conv_id")
            ],
            *[F.sum(name).alias(name) for name in TOTAL_COLUMNS],
        )
    )
    splitter_nodes = materialize(splitter_nodes)
    nodes = (
        scanned.where(~col("is_partial")).drop("is_partial").unionByName(splitter_nodes)
    )
    parents = splitter_nodes.select(
        col("node").alias("parent"), col("conv_id").alias("of_skeleton")
    )
    joined = lookup(nodes, parents, "parent", keys_like=scanned)
    return joined.withColumn(
        "parent_conv_id", coalesce("parent_conv_id", "of_skeleton")
    ).select(*nodes.columns)


def _scan_paths(paths: DataFrame) -> DataFrame:
    splitters = _choose_splitters(paths, get_shuffle_partitions(paths.sparkSession))
    # The broadcast is bounded: there are fewer splitters than shuffle partitions, each one segment long.
    splitter_trie = share(paths.sparkSession, SplitterTrie(splitters))
    schema = StructType.fromDDL(
        NODE_COLUMNS.format(id=paths.schema["conv_id"].dataType.simpleString())
    )
    arrow_schema = to_arrow_schema(schema)

    def find_shard(path: bytes) -> int:
        return bisect_left(splitter_trie.value.paths, path)

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scan_shards(batches, splitter_trie.value, arrow_schema)

    shards = repartition_round_robin(
        paths.withColumn("shard", row_udf(find_shard, "int")("path")),
        "shard",
        len(splitters) + 1,
    )
    return shards.sortWithinPartitions("path").mapInArrow(build_nodes, schema)


def _choose_splitters(paths: DataFrame, n_shards: int) -> list[dict]:
    """Return fewer than ``n_shards`` sorted boundary paths that roughly balance the number of steps per shard."""
    [n_bytes] = paths.agg(F.sum(length("path"))).first()
    sample_probability = length("path") * (
        SAMPLES_PER_SLICE * n_shards / (n_bytes or 1)
    )
    sample = paths.where(Draws("path").unit() < sample_probability).select(
        "path", "depth", "sizes"
    )

    def rank_to_shard(rank: Column) -> Column:
        return floor(rank * n_shards / (col("rank_total") + 1))

    ranked = ordinal_rank(sample, [], ["path"], "rank")
    rank = col("rank")
    splitters = ranked.where(rank_to_shard(rank) > rank_to_shard(rank - 1)).select(
        *sample.columns
    )
    return sorted(
        splitters.toArrow().to_pylist(), key=lambda splitter: splitter["path"]
    )
