"""Build trie nodes in a single pass over a sorted shard of paths. Shards come from ``llm.prefix_trie``.

A path is an anchor followed by one step per turn, and a node's id is the MD5 of its path prefix. Each
shard starts with the nodes of its lower splitter on the stack with empty aggregates, as if resuming the
previous shard's scan. Every aggregate is a sum or a minimum, so partial results merge across shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import md5
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa

STEP_BYTES = 16
TOTAL_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = """
    node binary, parent binary, step binary, depth long, size long, conv_id {id}, parent_conv_id {id},
    n_convs long, n_ends long, n_children long, n_leaves long, saved_tokens long, is_partial boolean
"""

_NODES_PER_BATCH = 8192


class SplitterTrie:
    """The sorted splitters (shard boundaries) and their trie node ids. Splitter n is the last path of shard n."""

    def __init__(self, splitters: Sequence[dict]):
        self.splitters = splitters
        self.paths = [splitter["path"] for splitter in splitters]
        self.nodes = {
            _node_id(path, level)
            for path in self.paths
            for level in range(len(path) // STEP_BYTES)
        }


def scan_shards(
    batches: Iterable[pa.RecordBatch], splitter_trie: SplitterTrie, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield nodes for distinct, sorted paths. Splitter nodes are partial; their children lack ``parent_conv_id``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        node_rows = map(
            attrgetter(*schema.names), _scan_shard(shard_rows, splitter_trie, shard)
        )
        while batch_rows := list(islice(node_rows, _NODES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows, strict=True))), schema=schema
            )


class _Node:
    """A trie node visited by the scan. Buffers its finalized children until its minimum ``conv_id`` is known."""

    def __init__(
        self, row: dict, above: Sequence["_Node"], splitter_trie: SplitterTrie
    ):
        level = len(above)
        self.node = _node_id(row["path"], level)
        self.parent = above[-1].node if above else None
        self.step = _step_at(row["path"], level)
        self.depth = row["depth"] + level
        self.size = row["sizes"][level - 1] if above else 0
        self.is_partial = self.node in splitter_trie.nodes
        self.waiting = []
        self.conv_id = self.parent_conv_id = None
        self.n_convs = self.n_ends = self.n_children = self.n_leaves = (
            self.saved_tokens
        ) = 0

    def take_in(self, conv_id, n_convs: int, n_leaves: int, saved_tokens: int) -> None:
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens + n_convs * self.size


def _scan_shard(
    rows: Iterable[dict], splitter_trie: SplitterTrie, shard: int
) -> Iterator[_Node]:
    stack: list[_Node] = []
    while shard and len(stack) <= len(splitter_trie.splitters[shard - 1]["sizes"]):
        stack.append(_Node(splitter_trie.splitters[shard - 1], stack, splitter_trie))
    for row in rows:
        n_shared = next(
            (
                i
                for i, node in enumerate(stack)
                if node.step != _step_at(row["path"], i)
            ),
            len(stack),
        )
        if stack and n_shared == len(stack):
            # This path extends the previous one, whose last node was counted as a leaf.
            stack[-1].n_leaves -= 1
        yield from _finalize_nodes(stack, n_shared)
        while len(stack) <= len(row["sizes"]):
            if stack:
                stack[-1].n_children += 1
            stack.append(_Node(row, stack, splitter_trie))
            stack[-1].saved_tokens = -stack[-1].size
        terminal_node = stack[-1]
        terminal_node.n_ends, terminal_node.n_children = (
            row["n_ends"],
            row["children_below"],
        )
        terminal_node.take_in(
            row["conv_id"], row["n_convs"], 1 + row["leaves_below"], row["saved_below"]
        )
    yield from _finalize_nodes(stack, 0)


def _finalize_nodes(stack: list[_Node], target_size: int) -> Iterator[_Node]:
    while len(stack) > target_size:
        node = stack.pop()
        while node.waiting:
            child = node.waiting.pop()
            child.parent_conv_id = node.conv_id
            yield child
        if stack:
            stack[-1].take_in(
                node.conv_id, node.n_convs, node.n_leaves, node.saved_tokens
            )
        if stack and not stack[-1].is_partial:
            stack[-1].waiting.append(node)
        else:
            yield node


def _node_id(path: bytes, level: int) -> bytes:
    return md5(path[: (level + 1) * STEP_BYTES], usedforsecurity=False).digest()


def _step_at(path: bytes, level: int) -> bytes:
    return path[level * STEP_BYTES : (level + 1) * STEP_BYTES]
