"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
import struct
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ridegrid.llm.batches import to_binary_array, flatten_bytes

TOKEN_DTYPE = np.dtype("<u4")

CACHE_BYTES = 80 << 20
_CACHE_ENTRY_BYTES = 120

# Latin-1 and Russian letters, whose normalisation does not depend on context.
_PLAIN_LETTERS = "".join(
    filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿА-я]").match, map(chr, range(0x450)))
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_TRAILING_PUNCTUATION = b'.,;:!?)"'

_PROBE_TEXT = (
    "It's one of the tests, e.g. of  12 3 words.\n\nÉtat  des lieux ,\n a.b\t c\n\n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer that is broadcast to executors. Only the driver needs the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str, eos_id: int) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = eos_id
        self.largest_id = max(
            eos_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text token counts, with EOS appended to each text."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = WordCachingTokenizer(state["definition"])
        token_ids, token_counts = state["tokenizer"].encode(texts)
        return (
            np.insert(token_ids, np.cumsum(token_counts), self.end_id),
            token_counts + 1,
        )


class WordCachingTokenizer:
    """Produces the same ids as ``encode(text, add_special_tokens=False)``, several times faster.

    Texts are split at boundaries where word-based tokenizers split anyway, and only cache misses
    are passed to the library. Words made of plain letters go directly to the tokenizer's model.
    Falls back to encoding whole texts if word-level encoding changes the ids of a probe text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._model = self._tokenizer.model
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _PLAIN_LETTERS
        }
        self._spellings[ord(" ")] = self._spelling(" a").removesuffix(
            self._spelling("a")
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" ".join([_PROBE_TEXT, *added_tokens, _PLAIN_LETTERS, _PROBE_TEXT])]
        )
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text token counts."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), TOKEN_DTYPE), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded_words = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))
        token_bytes, word_offsets = flatten_bytes(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        token_counts = (
            np.diff(word_offsets[np.searchsorted(boundaries, text_offsets)])
            // TOKEN_DTYPE.itemsize
        )
        return token_bytes.view(TOKEN_DTYPE), token_counts

    def _look_up(self, words: np.ndarray) -> list[bytes]:
        if self._known_bytes > CACHE_BYTES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while self._known_bytes > CACHE_BYTES * 3 // 4:
                self._known_bytes -= (
                    sum(map(len, self._known.popitem())) + _CACHE_ENTRY_BYTES
                )
        get_cached = self._known.get
        return [
            self._learn(word) if (cached := get_cached(word)) is None else cached
            for word in words
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN_WORD.fullmatch(text):
            token_ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spellings))
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = self._known[word] = struct.pack(f"<{len(token_ids)}I", *token_ids)
        self._known_bytes += len(word) + len(encoded) + _CACHE_ENTRY_BYTES
        return encoded

    def _spelling(self, text: str) -> str:
        """Normalise and pre-tokenize a text into the form that the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits before a word's leading space, on both sides of a newline that precedes a word, and
    before trailing punctuation.
    """
    current_bytes, next_bytes = data[:-1], data[1:]
    starts_word = (next_bytes > ord(" ")) & ~_is_in(next_bytes, _SPACE_LEAD_BYTES)
    ends_letter = ((current_bytes | 0x20) >= ord("a")) & (
        (current_bytes | 0x20) <= ord("z")
    )
    # Characters with lead byte 0xC3 are all letters, except the multiplication and division signs.
    ends_letter[1:] |= (current_bytes[:-1] == 0xC3) & ~_is_in(
        current_bytes[1:], "×÷".encode()
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current_bytes)] = _is_in(current_bytes, b" \n") & starts_word
    is_boundary[text_offsets - 1] = False
    is_boundary[1 : len(data)] |= is_boundary[: len(current_bytes)] & (
        current_bytes == ord("\n")
    )
    is_boundary[1 : len(data)] |= ends_letter & _is_in(
        next_bytes, _TRAILING_PUNCTUATION
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_in(data: np.ndarray, values: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == value for value in values))
