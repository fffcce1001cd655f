"""Exact token counts using a tokenizer compiled into finite-state transducers.

The texts in a batch are concatenated into one stream. A parallel prefix scan composes the state maps of
its chunks, so each chunk can locate its piece (pre-token) boundaries. The counter resets at each piece,
so a piece's map is just its token count and the scan reduces to a cumulative sum. Tokens are never
materialized, and no shuffle is needed.
"""

import json
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from tallyhouse.llm import transducers as fst
from tallyhouse.llm.rows import sanitized_text
from tallyhouse.llm.workers import share, split_batch_by_bytes

# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(
    docs: DataFrame, tokenizer: "CompiledTokenizer", text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, excluding BOS and EOS tokens.

    A special token's string in the text counts as one token. Null and empty texts have 0 tokens, and
    long texts are never truncated. All rows are preserved, including duplicates. Empty input returns
    an empty DataFrame, and an existing ``n_tokens`` column is overwritten.
    """
    broadcast = share(docs.sparkSession, tokenizer)

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast.value.count(texts))

    return docs.withColumn(
        "n_tokens", arrow_udf(token_count, "long")(sanitized_text(text_column))
    )


class CompiledTokenizer:
    """A byte-level BPE tokenizer, from the JSON of the ``tokenizers`` library. Other kinds are refused.

    ``window_chars`` characters are read at a time, and compiled states are dropped once there
    are ``max_states``. Both bound a worker's memory, and neither affects a count.
    """

    def __init__(
        self,
        tokenizer_json: str,
        window_chars: int = 1 << 20,
        max_states: int = 500_000,
    ):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_tokens = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        )
        self._classes = _character_classes()
        self._splitter = fst.Splitter()
        self._counter = fst.BpeTokenCounter(_byte_merges(config["model"]["merges"]))
        self._window_chars = window_chars
        self._max_states = max_states

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = [
            self._count_slab(chunk.to_pylist())
            for chunk in split_batch_by_bytes(texts, self._window_chars)
        ]
        return np.concatenate([np.zeros(0, np.int64), *counts])

    def _count_slab(self, texts: list[str]) -> np.ndarray:
        # A boundary character, counted as one token, replaces each added token and terminates each text.
        split_texts = [self._added_tokens.split(text) for text in texts]
        stream = "\0".join([part for parts in split_texts for part in parts] + [""])
        boundaries = (
            np.cumsum([len(part) + 1 for parts in split_texts for part in parts]) - 1
        )
        text_ends = np.cumsum([len(parts) for parts in split_texts]) - 1
        return (
            np.diff(self._tokens_before(stream, boundaries)[text_ends], prepend=-1) - 1
        )

    def _tokens_before(self, stream: str, boundaries: np.ndarray) -> np.ndarray:
        """Return the cumulative token count before each boundary. Both transducers carry state across windows."""
        results = []
        total = 0
        split_state = fst.START_STATE
        count_state = 0
        for start in range(0, len(stream), self._window_chars):
            end = min(start + self._window_chars, len(stream))
            # A split can be emitted one character late, so the splitter needs one character of lookahead.
            classes = self._classes.take(
                _code_points(stream[start : end + 1].ljust(end - start + 1))
            )
            window_boundaries = (
                boundaries[(boundaries >= start) & (boundaries <= end)] - start
            )
            classes[window_boundaries] = fst.BORDER
            flags, states = self._splitter.run(classes, split_state)
            splits = np.flatnonzero(
                flags[:-1] & fst.CUT_HERE | flags[1:] & fst.CUT_BEFORE
            )
            split_state = states[-1]

            counts, count_state = self._count_pieces(
                stream[start:end].encode(), splits, count_state
            )
            running_totals = total + np.cumsum(counts)
            results.append(
                running_totals[
                    np.searchsorted(
                        splits, window_boundaries[window_boundaries < end - start]
                    )
                ]
            )
            total = running_totals[-1]
        return np.concatenate(results)

    def _count_pieces(
        self, data: bytes, splits: np.ndarray, state: int
    ) -> tuple[np.ndarray, int]:
        """Return a window's token counts before the first split and after each split, and the final counter state."""
        continuations = np.flatnonzero(np.frombuffer(data, np.int8) < -64)
        byte_splits = splits + np.searchsorted(
            continuations - np.arange(len(continuations)), splits, side="right"
        )
        offsets = np.concatenate([[0], byte_splits, [len(data)]]).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(splits) + 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_encoded = pieces.dictionary_encode()
        run_counter = self._counter.run
        counts = self._counter.run_all(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        counts[0], state = run_counter(pieces[0].as_py(), state)
        if len(splits):
            _, state = run_counter(pieces[-1].as_py())
        is_cache_full = self._counter.n_states > self._max_states
        return counts, self._counter.forget(state) if is_cache_full else state


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled")


def _byte_merges(merges: list) -> list[tuple[bytes, bytes]]:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    to_latin1 = dict(enumerate(remapped_bytes, 0x100))
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return [
        tuple(token.translate(to_latin1).encode("latin-1") for token in pair)
        for pair in pairs
    ]


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode tables of the tokenizer's own regex engine."""
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    classes = np.full(sys.maxunicode + 1, fst.OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (fst.LETTER, r"\P{L}+"),
        (fst.DIGIT, r"\P{N}+"),
        (fst.BLANK, r"\S+"),
    ):
        classes[
            _code_points(
                normalizers.Replace(Regex(exclude_pattern), "").normalize_str(all_chars)
            )
        ] = char_class
    for char_class, chars in fst.OWN_CLASSES.items():
        classes[_code_points(chars)] = char_class
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
