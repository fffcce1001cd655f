"""Tokenize documents and split them into pieces that fit a training sequence."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from tallyhouse.llm.rows import unwrap_rows, sanitized_text, wrap_rows
from tallyhouse.llm.workers import batch_udf, share, split_batch_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 8 << 20
_WORDS_PER_CALL = 4096
# A plain word has only Latin letters that remain letters under any normalization, plus optional trailing punctuation.
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[A-Za-zß-öø-ÿ]+[{_PUNCTUATION}]?$"


class Encoder:
    """Encodes texts as token ids with the ``tokenizers`` library, appending ``end_id`` to each text.

    Set ``by_word`` if the tokenizer discards whitespace and so encodes a word the same way in any position.
    Each distinct word is then encoded once and cached, up to about ``cache_bytes``. If the tokenizer also
    lowercases and splits on punctuation, ``Word``, ``word`` and ``word,`` share a cache entry.
    """

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int,
        by_word: bool = False,
        cache_bytes: int = 48 << 20,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        self._by_word = by_word
        self._cache = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._cache_bytes = cache_bytes
        probe = " One, two\tand\n\nthree "
        if by_word and self._ids([probe]) != [b"".join(self._ids(probe.split()))]:
            raise ValueError(
                "This tokenizer keeps white space, so it can't encode by word"
            )
        raw, normalized = (
            [f"{word}{punct}" for punct in _PUNCTUATION]
            for word in ("The Café", "the café ")
        )
        self._by_stem = self._ids(raw) == self._ids(normalized)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian uint32 values."""
        encode_chunk = self._encode_words if self._by_word else self._encode_texts
        encoded = [
            pc.binary_join_element_wise(encode_chunk(chunk), self._end, b"")
            for chunk in split_batch_by_bytes(texts, _CHUNK_BYTES)
        ]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids([text])[0] for text in texts.to_pylist()], pa.binary()
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = (self._look_up_stems if self._by_stem else self._look_up)(
            dict_encoded.dictionary
        ).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _look_up_stems(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
        punctuation = pc.if_else(
            has_punctuation, pc.utf8_slice_codeunits(words, -1), ""
        )
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. The cache never evicts, since frequent words appear early."""
        cache_hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        batches = (
            cache_misses[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        new_entries = pa.table(
            [cache_misses, [ids for batch in batches for ids in self._ids(batch)]],
            self._cache.schema,
        )
        if self._cache.get_total_buffer_size() < self._cache_bytes:
            self._cache = pa.concat_tables([self._cache, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(words, entries["word"].combine_chunks()))
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, max_length: int, text_column: str = "text"
) -> DataFrame:
    """Return one row per document piece, with ``piece`` (0-based), ``start``, ``length`` and ``token_ids``.

    Documents longer than ``max_length`` tokens are split into pieces of that length; only the last may be shorter.
    Null or empty text yields a single piece containing the end id. Duplicate rows are split independently,
    text is never truncated, and empty input returns an empty DataFrame.
    The text column is dropped. Other columns pass through unless an output column overwrites them.
    """
    shared_encoder = share(docs.sparkSession, encoder)

    def tokenize(texts: pa.Array) -> pa.Array:
        # Spark already runs a task on every core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return shared_encoder.value.encode(texts)

    tokenized = wrap_rows(
        docs, ids=batch_udf(tokenize, "binary")(sanitized_text(text_column))
    )
    piece_bytes = max_length * TOKEN_ID_DTYPE.itemsize
    start_positions = sequence(lit(1), length("ids"), lit(piece_bytes))
    piece_structs = transform(
        start_positions,
        lambda pos, i: struct(
            i.alias("n"), substring("ids", pos, piece_bytes).alias("ids")
        ),
    )
    pieces = unwrap_rows(tokenized, {"piece": piece_structs}).drop(text_column)
    piece = col("piece")
    return pieces.withColumn("piece", explode_outer(piece)).withColumns(
        {
            "piece": piece["n"],
            "start": piece["n"].cast("long") * max_length,
            "length": (length(piece["ids"]) / TOKEN_ID_DTYPE.itemsize).cast("long"),
            "token_ids": piece["ids"],
        }
    )
