import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.frames import create_local_df
from tallyhouse.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tallyhouse.llm.pieces import TOKEN_ID_DTYPE, Encoder, split_into_pieces
from tallyhouse.llm.queries import training_sequences
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    read_tokenizer_json,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, session_settings

FRAGMENTS = [*" \n\t\v\x1c\xa0́'a7!", "J̌", "ΑΣ", "'s", "The", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_json("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        read_tokenizer_json("word_bpe_49k.json"), 1, by_word=True, cache_bytes=2000
    )


def reference_packing(lengths, capacity):
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        sequence = []
        for length in unpacked[:]:
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(sequence) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter([*unpacked, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        sequences.append(sorted(sequence))
    return sequences


def ids_of(blob):
    return np.frombuffer(blob, TOKEN_ID_DTYPE).tolist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 20), max_size=12),
    st.lists(st.integers(1, 12), max_size=5),
    st.integers(1, 12),
)
def test_histogram_plan_matches_reference_packing(
    base_lengths, repeated_lengths, n_repeats
):
    lengths = base_lengths + repeated_lengths * n_repeats
    plan = best_two_fit(Counter(lengths), 20)
    actual = [
        sorted(pattern.elements()) for pattern, repeats in plan for _ in range(repeats)
    ]
    assert actual == reference_packing(lengths, 20)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit(Counter([5, 4, 4, 3, 2, 2]), 10)) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 4, 2]), 1),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    expected = [
        [*library.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert (
        list(map(ids_of, encoder.encode(pa.array(texts, pa.string())).to_pylist()))
        == expected
    )


def test_whitespace_preserving_tokenizer_supports_only_full_text_encoding():
    tokenizer_json = read_tokenizer_json("byte_bpe_50k.json")
    text = "two  spaces\n"
    [actual] = Encoder(tokenizer_json, 7).encode(pa.array([text])).to_pylist()
    assert ids_of(actual) == [*Tokenizer.from_str(tokenizer_json).encode(text).ids, 7]
    with pytest.raises(ValueError, match="keeps white space"):
        Encoder(tokenizer_json, 7, by_word=True)


def test_documents_round_trip_through_packed_sequences(
    spark, either_scale, library, encoder
):
    rows = [(n, random_text(n, random.Random(n).randrange(30))) for n in range(80)] + [
        (5, "a hot row")
    ] * 50
    rows += [
        (90, None),
        (91, ""),
        (None, "no id"),
        (92, "a " * 63),
        (93, "a " * 64),
        (94, random_text(94, 3000)),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "piece", "start", "length", "token_ids", "offset"
    )
    packed = pack_pieces(split_into_pieces(docs, encoder, 64), 64)
    sequences = {
        row.sequence_id: ids_of(row.token_ids)
        for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    piece_lengths = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(piece_lengths[piece.sequence_id])
        piece_lengths[piece.sequence_id].append(piece.length)
    assert [
        sorted(piece_lengths[n]) for n in range(len(piece_lengths))
    ] == reference_packing([piece.length for piece in pieces], 64)

    encoded = [
        (doc_id, [*library.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            *sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ]
    assert Counter(actual) == Counter(expected)
    assert_clashing_columns_preserved(pieces)


def test_packing_is_independent_of_partitioning_and_empty_pieces_use_no_capacity(spark):
    pieces = create_local_df(
        spark,
        [(0, None), (1, 0), *[(n, 3) for n in range(2, 12)]],
        "doc_id BIGINT, length INT",
    )
    packed_rows = collect_sorted_rows(pack_pieces(pieces, 30))
    assert packed_rows == collect_sorted_rows(pack_pieces(pieces.repartition(4), 30))
    assert packed_rows[:2] == [(0, None, 0, 0), (1, 0, 0, 0)]
    assert sorted(row[2:] for row in packed_rows[2:]) == [
        (0, offset) for offset in accumulate([0] + [3] * 9)
    ]
    with pytest.raises(ValueError, match="between 0 and 2"):
        pack_pieces(pieces, 2)


def test_per_word_encoding_matches_tokenizer_for_case_and_trailing_punctuation_variants():
    fragments = [
        *"aZéßÉİſ.,;:!?' \n1",
        " ",
        "word",
        "'s",
        "\u0301",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    tokenizer_json = read_tokenizer_json("word_bpe_49k.json")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = (
        Encoder(tokenizer_json, 1, by_word=True).encode(pa.array(texts)).to_pylist()
    )
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        [*encoding.ids, 1] for encoding in expected
    ]


@pytest.mark.parametrize("n_pieces", [0, 3000])
def test_sharded_packing_matches_unsharded_packing(spark, n_pieces):
    lengths = random.Random(0).choices([None, 0, 3, 7, 12, 20, 32, 32, 32], k=n_pieces)
    rows = [(n % 1000 or None, length) for n, length in enumerate(lengths)]
    pieces = create_local_df(spark, rows, "doc_id long, length long")
    sharded = pack_pieces(pieces, 32, sharded=True)
    assert Counter(sharded.drop("shard").collect()) == Counter(
        pack_pieces(pieces, 32).collect()
    )


def test_training_sequences_shuffles_token_ids_once(spark):
    docs = create_local_df(
        spark,
        [(n, "some words " * 40 * n) for n in range(30)],
        "doc_id long, text string",
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        stack, n_shuffles = [
            training_sequences(docs)._jdf.queryExecution().executedPlan()
        ], 0
    while stack:
        node = stack.pop()
        leaf_schemas = [
            node.collectLeaves().apply(n).schema().catalogString()
            for n in range(node.collectLeaves().size())
        ]
        n_shuffles += node.nodeName() == "Exchange" and any(
            "token_ids" in schema for schema in leaf_schemas
        )
        stack += [node.children().apply(n) for n in range(node.children().size())]
    assert n_shuffles == 1
