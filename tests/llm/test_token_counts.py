import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm.token_counts import CompiledTokenizer, count_tokens
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    read_tokenizer_json,
    with_clashing_columns,
)

FRAGMENTS = [
    *"'strevlmdS  \n\t\xa0\x85\x1c\0-=1²é中😀\u0301",
    "aaaa",
    "----",
    "the",
    "ing",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=60).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def count():
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_json("byte_bpe_50k.json"))
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer(read_tokenizer_json("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def cramped():
    return CompiledTokenizer(
        read_tokenizer_json("byte_bpe_50k.json"), window_chars=7, max_states=100
    )


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_counts_match_reference_tokenizer(compiled, count, texts):
    assert compiled.count(pa.array(texts, pa.string())).tolist() == list(
        map(count, texts)
    )


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_small_windows_and_state_eviction_do_not_affect_counts(cramped, count, texts):
    assert cramped.count(pa.array(texts, pa.string())).tolist() == list(
        map(count, texts)
    )


def test_counts_match_reference_across_unicode_range(compiled, count):
    text = "".join(
        f"a{chr(n)}1" for n in range(0, sys.maxunicode, 37) if not 0xD800 <= n < 0xE000
    )
    assert compiled.count(pa.array([text])).tolist() == [count(text)]


def test_handles_null_empty_duplicate_and_long_documents(spark, compiled, count):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(0, 30_000)),
        (5, "ab" * 50_000),
    ]
    actual = count_tokens(
        with_clashing_columns(documents(spark, rows), "n_tokens"), compiled
    ).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == Counter(
        (doc_id, count(text)) for doc_id, text in rows
    )
    assert_clashing_columns_preserved(actual)


def test_invalid_utf8_counts_as_replacement_character(spark, compiled, count):
    # Synthetic input: the byte 0xFF never occurs in valid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert count_tokens(invalid_df, compiled).select("n_tokens").first()[0] == count(
        "a\ufffdb"
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        CompiledTokenizer(read_tokenizer_json("word_bpe_49k.json"))
