"""Tests for the prefix trie against a tuple-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tallyhouse.frames import create_local_df
from tallyhouse.llm.digests import member_digests
from tallyhouse.llm.prefix_trie import build_prefix_trie
from tallyhouse.llm.queries import conversation_trie, trie_summary
from tests.llm.support import read_corpus_rows, with_clashing_columns
from tests.support import collect_sorted_rows, session_settings

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
SUMMARY_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
TURNS = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", "\N{GRINNING FACE} there"),
    ("use", "rhi"),
    ("", ""),
]


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie_summary(conversations):
    """Return the expected ``trie_summary`` rows for a mapping of conversation ID to (role, text) turns."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        child_nodes, conv_ids = [(*node, turn) for turn in children[node]], members[
            node
        ]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes) + (
            len(conv_ids) - 1
        ) * len(node[-1][1] if node else "")
        parent_conv_id = min(members[node[:-1]]) if node else None
        ends_sha256 = hash_ids(
            conv_id for conv_id in conv_ids if len(conversations[conv_id]) == len(node)
        )
        rows.append(
            (
                min(conv_ids),
                len(node),
                parent_conv_id,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                ends_sha256,
            )
        )
    return sorted(rows)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_local_df(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMA
    ).repartition(3)


def make_branching_conversations(count):
    """Build conversations from prefixes of earlier ones, giving branches, duplicates and prefixes at every depth."""
    rng, paths = random.Random(count), [TURNS * 3]
    while len(paths) < count:
        base_path = rng.choice(paths)
        paths.append(
            base_path[: rng.randint(1, len(base_path) + 4)]
            + rng.choices(TURNS, k=rng.choice([0, 1, 2, 6]))
        )
    return dict(zip(rng.sample(range(-50, 2000), count), paths, strict=True))


@pytest.mark.parametrize(
    ("n_shards", "segment_turns"), [(1, 256), (23, 256), (8, 4), (5, 1)]
)
def test_nodes_are_independent_of_shard_count_and_segment_size(
    spark, n_shards, segment_turns
):
    conversations = make_branching_conversations(200)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(n_shards)}):
        trie = build_prefix_trie(
            make_turns_df(spark, conversations), segment_turns=segment_turns
        )
        nodes = {row.node: row for row in trie.with_turns().collect()}
        terminal_nodes = dict(trie.ends.collect())
    actual = sorted(
        tuple(node[name] for name in SUMMARY_COLUMNS) for node in nodes.values()
    )
    assert actual == [row[:-1] for row in reference_trie_summary(conversations)]
    assert sum(node.n_ends for node in nodes.values()) == len(conversations)

    def reconstruct_turns(node):
        return (
            [*reconstruct_turns(nodes[node.parent]), (node.role, node.text)]
            if node.parent
            else []
        )

    assert {
        conv_id: reconstruct_turns(nodes[node_id])
        for conv_id, node_id in terminal_nodes.items()
    } == conversations


def test_handles_skewed_prefix_duplicates_and_long_conversation(spark, as_if_huge):
    conversations = {n: [TURNS[0], ("assistant", str(n % 150))] for n in range(300)}
    conversations |= {n: TURNS[:3] for n in range(300, 900)}
    conversations |= {
        900: [("user", str(n)) for n in range(1200)],
        901: [("user", str(n)) for n in range(512)],
    }
    assert collect_sorted_rows(
        trie_summary(make_turns_df(spark, conversations))
    ) == reference_trie_summary(conversations)


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "", None),
        (3, 1, "user", long_text[1:] + "e"),
        (None, 0, "user", "nobody's"),
    ]
    conv_ids_df = create_local_df(
        spark, [(1,), (7,), (7,), (10,), (None,)], "conv_id BIGINT"
    )
    turns_df = with_clashing_columns(
        create_local_df(spark, rows, SCHEMA),
        "step",
        "size",
        "depth",
        "position",
        "path",
    )
    empty_turn = ("", "")
    user_turn = ("user", long_text)
    expected = {
        1: [empty_turn, user_turn],
        2: [empty_turn, user_turn, user_turn],
        3: [empty_turn, rows[6][2:]],
        7: [],
        10: [],
    }
    assert collect_sorted_rows(
        trie_summary(turns_df, conv_ids_df)
    ) == reference_trie_summary(expected)


def test_supports_string_ids_custom_sizes_and_deterministic_tie_breaking(spark):
    rows = [
        ("a", 0, "user", "x", 7),
        ("a", 0, "user", "y", 4),
        ("b", 0, "user", "y", 4),
        ("b", 0, "user", "x", 7),
    ]
    turns_df = create_local_df(
        spark, rows, "conv_id STRING, turn INT, role STRING, text STRING, n_tokens INT"
    )
    nodes_df = build_prefix_trie(turns_df, size=col("n_tokens")).nodes
    assert collect_sorted_rows(nodes_df.select(*SUMMARY_COLUMNS))[:2] == [
        ("a", 0, None, 2, 1, 1, 11),
        ("a", 1, "a", 2, 1, 1, 11),
    ]


def test_member_digests_use_numeric_order_across_runs(spark):
    groups = {"large": range(-700, 9000, 7), "small": [10, 9, 100]}
    members_df = create_local_df(
        spark,
        [(name, n) for name, ids in groups.items() for n in ids],
        "g STRING, n BIGINT",
    )
    assert dict(member_digests(members_df, "g", "n", "sum").collect()) == {
        g: hash_ids(ids) for g, ids in groups.items()
    }


def test_conversation_trie_matches_reference_on_sample_data(spark, small_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_corpus_rows(small_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert collect_sorted_rows(
        conversation_trie(spark, small_dir)
    ) == reference_trie_summary(conversations)
