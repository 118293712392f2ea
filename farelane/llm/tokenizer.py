"""Encode text as serialized token ids using a `tokenizers` definition file."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farelane.llm.arrays import Texts, to_binary_array, sizes_to_offsets
from farelane.llm.runtime import get_balanced_slices

_CACHE_BYTES = 32 * 1024 * 1024
_BYTES_PER_CALL = 64 * 1024
_WORDS_PER_STRING = 128

_OTHER, _ALPHANUMERIC, _SPACE = range(3)


def _build_char_class_table() -> np.ndarray:
    """Map the last two bytes to a class: definitely alphanumeric, possibly whitespace, or other."""
    table = np.full((256, 256), _OTHER, np.uint8)
    for character in map(chr, range(0x3001)):
        *leading_bytes, last_byte = character.encode()
        prev_byte = leading_bytes[-1] if leading_bytes else slice(None)
        if character.isspace():
            table[prev_byte, last_byte] = _SPACE
        elif character.isalnum() and len(leading_bytes) < 2:
            table[prev_byte, last_byte] = _ALPHANUMERIC
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()
_IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)


class Encoder:
    """Encodes texts as little-endian token ids, treating special token strings as ordinary text.

    A byte-level tokenizer never merges a word with the following space or punctuation, so each
    worker encodes a word once and caches the result. Other tokenizers are run on the full texts.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.dtype = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")
        self._by_word = _is_plain_byte_level(json.loads(self.definition))
        self._cache = _WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, strings: pa.Array | pa.ChunkedArray) -> list[bytes]:
        """Return the serialized token ids of each text. Null text yields no ids."""
        texts = Texts.of(strings)
        if not self._by_word:
            return to_binary_array(*self._call_library(texts)).to_pylist()
        boundaries = _find_word_boundaries(texts)
        words = to_binary_array(texts.data, boundaries).dictionary_encode()
        if self._cache.size > _CACHE_BYTES:
            self._cache = _WordCache()
        ids = Texts.of(
            self._cache.get(words.dictionary, self._encode_words).take(words.indices)
        )
        return to_binary_array(
            ids.data, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating the self-delimiting ones to halve tokenization time.

        The resulting ids are split back into words using each token's byte length.
        """
        raw = Texts.of(words)
        has_leading_space = raw.data[raw.offsets[:-1]] == 0x20
        joinable = has_leading_space & (
            _char_class_before(raw.data, raw.offsets[1:]) != _SPACE
        )
        joined = Texts.of(words.filter(joinable))
        string_offsets = np.append(
            joined.offsets[:-1:_WORDS_PER_STRING], joined.offsets[-1]
        )
        ids, _ = self._call_library(Texts(joined.data, string_offsets))
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), joined.offsets
        )
        standalone_ids = to_binary_array(
            *self._call_library(Texts.of(words.filter(~joinable)))
        )
        indices = (
            np.where(
                joinable, np.cumsum(joinable), joinable.sum() + np.cumsum(~joinable)
            )
            - 1
        )
        return pa.concat_arrays(
            [to_binary_array(ids, id_offsets), standalone_ids]
        ).take(indices)

    def _call_library(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `texts` and return the flattened ids with each text's offset."""
        strings = to_binary_array(texts.data, texts.offsets).view(pa.string())
        id_lists = []
        for start, stop in get_balanced_slices(texts.sizes, _BYTES_PER_CALL):
            batch = strings[start:stop].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += (encoding.ids for encoding in encodings)
        counts = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), self.dtype), sizes_to_offsets(
            counts
        )


class _WordCache:
    """Caches token ids by word in flat arrays, which use a quarter of the memory of a dict."""

    def __init__(self):
        self._words = self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._slots = np.zeros(1, np.int32)

    @property
    def size(self) -> int:
        """Size of the cached words and ids in bytes."""
        return self._words.nbytes + self._ids.nbytes

    def get(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the token ids of distinct `words`, encoding and storing any cache misses."""
        raw = Texts.of(words)
        hashes = raw.hash_spans(raw.offsets[:-1], raw.offsets[1:])
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        slots = self._slots[positions]
        is_miss = pc.not_equal(self._words.take(slots), words).to_numpy(
            zero_copy_only=False
        )

        slots[is_miss] = len(self._words) + np.arange(is_miss.sum())
        ids = pa.concat_arrays([self._ids, encode(words.filter(is_miss))])
        self._ids, self._words = ids, pa.concat_arrays(
            [self._words, words.filter(is_miss)]
        )
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._slots = np.insert(self._slots, positions[is_miss], slots[is_miss])
        return self._ids.take(slots[np.argsort(order)])


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the offsets where the pre-tokenizer pattern always splits, regardless of what follows."""
    positions = np.flatnonzero(_IS_SEPARATOR[texts.data[2:]]) + 2
    prev_class = _char_class_before(texts.data, positions)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[positions] = (prev_class == _ALPHANUMERIC) | (
        (prev_class == _OTHER) & (texts.data[positions] == 0x20)
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _char_class_before(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _CHAR_CLASS_TABLE[data[positions - 2], data[positions - 1]]


def _is_plain_byte_level(definition: dict) -> bool:
    """Check whether a tokenizer uses the standard split pattern and lossless byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )
