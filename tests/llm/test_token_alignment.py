"""Tests for token alignment and link counts against a byte-level reference built from full-text tokenizer output."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.link_counts import count_links
from tallyhouse.llm.queries import token_alignment
from tallyhouse.llm.token_alignment import Alignment, align_tokens
from tallyhouse.llm.tokenizer_pair import TokenizerPair
from tests.llm.support import (
    assert_clashing_columns_preserved,
    read_corpus_rows,
    documents,
    random_text,
    read_tokenizer_json,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
RESULT_COLUMNS = [
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "\0",
    "the",
    "'s",
    "'",
    "é",
    "42",
]
FRAGMENTS += [
    "мир",
    "漢字",
    "\N{GRINNING FACE}",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "<unk>",
    "«",
    "...",
    "�",
]
TEXTS = [random_text(n % 30, 5 + n % 30) for n in range(40)] + [
    "".join(FRAGMENTS),
    " ",
    "a ",
    f"x{SPACE_MARK}y",
    "",
    None,
]
ROWS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (None, "no id"),
    (99, random_text(99, 80_000)),
    (100, "=" * 5000),
]


@cache
def libraries():
    byte_bpe = Tokenizer.from_str(read_tokenizer_json("byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    return byte_bpe, SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    )


@cache
def tokenizer_pair():
    return TokenizerPair(
        read_tokenizer_json("byte_bpe_50k.json"),
        libraries()[1].serialized_model_proto(),
        cached_words=50,
    )


@cache
def plain_alignment(text):
    """Return both tokenizers' token IDs, the linked token index pairs, and each group's exclusive end indices."""
    byte_bpe, sp_model = libraries()
    a_encoding = byte_bpe.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in zip(b_ids, map(sp_model.id_to_piece, b_ids), strict=True)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], []
    # Byte-level BPE tokens have one character per byte.
    byte_to_a, byte_to_b = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_encoding.tokens, b_bytes)
    )
    boundaries = sorted(
        set(accumulate(map(len, a_encoding.tokens)))
        & set(accumulate(map(len, b_bytes)))
    )
    links = sorted(set(zip(byte_to_a, byte_to_b, strict=True)))
    return (
        a_encoding.ids,
        b_ids,
        links,
        [(byte_to_a[end - 1] + 1, byte_to_b[end - 1] + 1) for end in boundaries],
    )


def plain_digest(text):
    a_ids, b_ids, _, ends = plain_alignment(text)
    groups = [
        (a_ids[start[0] : end[0]], b_ids[start[1] : end[1]])
        for start, end in pairwise([(0, 0), *ends])
    ]
    serialized_groups = ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )
    return serialized_groups and hashlib.sha256(serialized_groups.encode()).hexdigest()


def reference_counts(rows):
    """Return the expected rows and the document frequency of each token ID pair."""
    alignments = [plain_alignment(text) for _, text in rows]
    pairs_per_doc = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for a_ids, b_ids, links, _ in alignments
    ]
    counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), n_docs in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n_docs)
    expected = Counter()
    for (doc_id, text), (a_ids, b_ids, _, ends), pairs in zip(
        rows, alignments, pairs_per_doc, strict=True
    ):
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        count_sum = sum(map(counts.get, pairs))
        expected[
            doc_id,
            len(a_ids),
            len(b_ids),
            len(ends),
            len(pairs),
            n_best,
            count_sum,
            plain_digest(text),
        ] += 1
    return expected, counts


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, SPACE_MARK]) | st.text(max_size=2), max_size=14
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_groups(texts):
    alignment = Alignment([text.encode() for text in texts], tokenizer_pair())
    assert alignment.group_digests() == list(map(plain_digest, texts))


def test_links_cover_all_overlapping_token_pairs(spark):
    aligned_df = align_tokens(
        with_clashing_columns(documents(spark, ROWS), "a_ids", "aligned"),
        tokenizer_pair(),
    )
    actual = aligned_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(ROWS)
    for row in actual:
        links = zip(row.link_a, row.link_b, strict=True)
        ends = zip(row.group_a_ends, row.group_b_ends, strict=True)
        assert (row.a_ids, row.b_ids, list(links), list(ends)) == plain_alignment(
            row.text
        )
    assert_clashing_columns_preserved(actual)


@pytest.mark.parametrize("max_broadcast_pairs", [0, 25, 100_000])
def test_counts_are_independent_of_broadcast_limit(spark, max_broadcast_pairs):
    docs = with_clashing_columns(documents(spark, ROWS), "n_best", "pairs", "summary")
    result, (expected, expected_counts) = count_links(
        docs, tokenizer_pair(), max_broadcast_pairs
    ), reference_counts(ROWS)
    actual = result.documents.collect()
    assert (
        Counter((row.doc_id, *(row[name] for name in RESULT_COLUMNS)) for row in actual)
        == expected
    )
    assert {
        (row.a_id, row.b_id): row.n_docs for row in result.pairs.collect()
    } == expected_counts
    assert_clashing_columns_preserved(actual)


def test_corpus_without_tokens_returns_zero_counts(spark):
    result_df = count_links(
        documents(spark, [(1, None), (2, SPACE_MARK)]), tokenizer_pair()
    ).documents
    assert collect_sorted_rows(result_df) == [(n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2)]


def test_first_tokenizer_must_be_byte_level():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            read_tokenizer_json("word_bpe_49k.json"),
            libraries()[1].serialized_model_proto(),
        )


def test_token_alignment_matches_reference_on_sample_data(spark, tiny_dir):
    result_df = token_alignment(spark, tiny_dir)
    assert (
        Counter(collect_sorted_rows(result_df))
        == reference_counts(
            [(row["doc_id"], row["text"]) for row in read_corpus_rows(tiny_dir)]
        )[0]
    )
    assert "Exchange" not in get_physical_plan(result_df)
