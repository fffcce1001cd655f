"""Encode texts with two tokenizers so that both token sequences cover the same bytes."""

import json
import os
from array import array
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_LONGEST_CACHED_WORD = 64
_WORDS_PER_CALL = 4096
# Lookup table by leading UTF-8 byte: true if the character cannot be whitespace.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B) that puts a space before each text.

    A is given that space too. Neither adds special tokens, and their strings in a text are plain
    text. If no token of either can reach over the start of a word, texts are encoded word by word
    and the first ``cached_words`` words are remembered. That gives the same tokens sooner.
    """

    def __init__(
        self,
        byte_bpe_json: str,
        sentencepiece_model: bytes,
        cached_words: int = 600_000,
    ):
        self._definitions = (byte_bpe_json, sentencepiece_model)
        self._cache = {}
        self._cached_words = cached_words
        config = json.loads(byte_bpe_json)
        self._a_bytes = _byte_level_entries(config)
        self._b_bytes = _piece_entries(
            SentencePieceProcessor(model_proto=sentencepiece_model)
        )
        self.n_a_ids, self.n_b_ids = len(self._a_bytes), len(self._b_bytes)
        # A word's codes are its A ids, then its B ids offset by n_a_ids. The first unused code flags a mismatch.
        self._widths = np.array([*map(len, self._a_bytes + self._b_bytes)])
        self._mismatch = len(self._widths)
        splits_words = config["pre_tokenizer"].get(
            "use_regex", True
        ) and not config.get("normalizer")
        added_tokens_are_special = all(
            token["special"] for token in config["added_tokens"]
        )
        spans_words = any(b" " in piece.lstrip(b" ") for piece in self._b_bytes)
        self._by_word = splits_words and added_tokens_are_special and not spans_words

    def encode(self, texts: list[bytes]) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return A's and B's tokens in order, with text index ``doc``, ``id`` and byte offsets ``start`` and ``end``.

        Offsets are cumulative across texts. Texts that are empty or fail to round-trip byte for byte
        through either tokenizer produce no tokens.
        """
        words, docs = self._split([b" " + text if text else b"" for text in texts])
        word_dict = words.dictionary_encode()
        encoded = pa.array(
            self._codes(word_dict.dictionary.to_pylist()), pa.large_binary()
        ).take(word_dict.indices)
        docs = np.repeat(
            docs, pc.binary_length(encoded).to_numpy() // np.dtype(np.intc).itemsize
        )
        codes = np.frombuffer(encoded.buffers()[2], np.intc, len(docs))
        if len(invalid_docs := docs[codes == self._mismatch]):
            is_valid = ~np.isin(docs, invalid_docs)
            docs, codes = docs[is_valid], codes[is_valid]

        def to_df(indices: np.ndarray, id_offset: int) -> pd.DataFrame:
            token_codes = codes.take(indices)
            bounds = np.append(0, self._widths.take(token_codes).cumsum())
            tokens = {
                "doc": docs.take(indices),
                "id": token_codes - id_offset,
                "start": bounds[:-1],
                "end": bounds[1:],
            }
            return pd.DataFrame(tokens, copy=False)

        return to_df(np.flatnonzero(codes < self.n_a_ids), 0), to_df(
            np.flatnonzero(codes >= self.n_a_ids), self.n_a_ids
        )

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the words, each with its leading space, and the index of the text each came from."""
        content = b"".join(texts)
        doc_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        values = np.frombuffer(content, np.uint8)
        is_split = np.zeros(len(content) + 1, bool)
        if self._by_word:
            is_split[1:-2] = (
                (values[1:-1] == ord(" "))
                & (values[:-2] != ord(" "))
                & _STARTS_WORD.take(values[2:])
            )
        is_split[0] = is_split[doc_ends] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(content)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ), np.searchsorted(doc_ends, splits[1:])

    def _codes(self, words: list[bytes]) -> list[bytes]:
        codes = list(map(self._cache.get, words))
        cache_misses = [i for i, cached in enumerate(codes) if cached is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, encoded in zip(
                indices, self._encode_words([words[i] for i in indices]), strict=True
            ):
                codes[i] = encoded
                if (
                    len(self._cache) < self._cached_words
                    and len(words[i]) <= _LONGEST_CACHED_WORD
                ):
                    self._cache[words[i]] = encoded
        return codes

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        def pack_codes(word: bytes, a_ids: list[int], b_ids: list[int]) -> bytes:
            if (
                b"".join([self._a_bytes[i] for i in a_ids])
                == word
                == b"".join([self._b_bytes[i] for i in b_ids])
            ):
                return array("i", a_ids + [self.n_a_ids + i for i in b_ids]).tobytes()
            return array("i", [self._mismatch]).tobytes()

        (tokenizer_a, tokenizer_b), decoded = self._libraries, [
            word.decode() for word in words
        ]
        a_ids = [
            encoding.ids
            for encoding in tokenizer_a.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return list(
            map(
                pack_codes,
                words,
                a_ids,
                tokenizer_b.encode([word[1:] for word in decoded], num_threads=1),
            )
        )

    @cached_property
    def _libraries(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        # Spark already runs one task per core, so the library's own threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        byte_bpe = Tokenizer.from_str(self._definitions[0])
        byte_bpe.no_padding()
        byte_bpe.no_truncation()
        byte_bpe.encode_special_tokens = True
        return byte_bpe, SentencePieceProcessor(model_proto=self._definitions[1])

    def __getstate__(self) -> dict:
        # Pickling a tokenizer loses its encode_special_tokens setting, so each process loads its own.
        return {
            name: value for name, value in vars(self).items() if name != "_libraries"
        }


def _byte_level_entries(config: dict) -> list[bytes]:
    """Return each token id's bytes. The vocabulary stores printable bytes as is and maps the rest to U+0100 onward."""
    if (config.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError("The first tokenizer must be a byte-level one")
    code_points = count(0x100)
    to_byte = {
        byte if byte != 0x20 and chr(byte).isprintable() else next(code_points): byte
        for byte in range(256)
    }
    vocab = {
        i: entry.translate(to_byte).encode("latin-1")
        for entry, i in config["model"]["vocab"].items()
    }
    vocab |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [vocab.get(i, b"") for i in range(max(vocab) + 1)]


def _piece_entries(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(p[3:5])
            if model.is_byte(i)
            else p.replace(_SPACE_MARKER, " ").encode()
        )
        for i, p in pieces
    ]
