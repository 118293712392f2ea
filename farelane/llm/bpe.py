"""Byte-level BPE encoding and decoding, vectorized with numpy.

A batch's pre-tokenized pieces are deduplicated and bucketed by length into padded matrices. Each
iteration merges the leftmost lowest-rank pair in every row, drops one column and removes finished
rows. Only the two pairs next to a merge are looked up again, in a hash table of all mergeable pairs.
"""

import base64
import heapq
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelane.llm import columns
from farelane.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from farelane.llm.runtime import get_balanced_slices, with_computed_columns

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both to pad rows of ids and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max

# One merge per iteration is quadratic in row length, so longer pieces use a heap-based merge.
_MAX_MATRIX_WIDTH = 512

_MATRIX_CELLS = 1 << 18
_SPLIT_BYTES = 1 << 18


def encode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Tokenize each full text into a `token_ids` column, treating special tokens as ordinary text.

    Null or empty text yields no ids. See the package docstring for how null ids, duplicate rows,
    empty tables and other columns are handled.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "token_ids array<int>"
    return with_computed_columns(
        docs, columns.text(), lambda texts: (vocab_bc.value.encode(texts),), schema
    )


def decode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which may end mid-character.

    Null lists and null ids yield no bytes. An out-of-vocabulary id is an error.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "decoded binary"
    return with_computed_columns(
        docs, col("token_ids"), lambda ids: (vocab_bc.value.decode(ids),), schema
    )


def round_trip(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Encode and then decode each text, using one Python worker per task instead of two."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids = vocab_bc.value.encode(texts)
        return ids, vocab_bc.value.decode(ids)

    schema = "token_ids array<int>, decoded binary"
    return with_computed_columns(docs, columns.text(), encode_and_decode, schema)


class Vocabulary:
    """A byte-level BPE vocabulary, ranked by merge order. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairRankTable(
            [
                (ranks[token[:split]], ranks[token[split:]], rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            ]
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, counts = self._split(texts)
        distinct = pieces.dictionary_encode()
        encoded = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return to_list_array(
            encoded.values, encoded.offsets.to_numpy()[sizes_to_offsets(counts)]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        token_bytes = Texts.of(self.tokens.take(token_ids.flatten()))
        list_offsets = sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return to_binary_array(token_bytes.data, token_bytes.offsets[list_offsets])

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize `texts`, returning all pattern matches and the match count per text."""
        chunks, counts = [pa.array([], pa.string())], []
        for start, stop in get_balanced_slices(
            pc.binary_length(texts).to_numpy(), _SPLIT_BYTES
        ):
            matches = [
                self.pattern.findall(text) for text in texts[start:stop].to_pylist()
            ]
            chunks.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
            counts += map(len, matches)
        return pa.concat_arrays(chunks).cast(pa.binary()), np.array(counts, np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece by merging its byte ids in place and padding the freed slots."""
        raw = Texts.of(pieces)
        ids = self._byte_ids[raw.data]
        starts = raw.offsets[:-1]
        sizes = raw.sizes
        piece_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        in_vocab = piece_ids >= 0
        ids[np.repeat(in_vocab, sizes)] = _NO_RANK
        ids[starts[in_vocab]] = piece_ids[in_vocab]

        for piece in np.flatnonzero(~in_vocab & (sizes > _MAX_MATRIX_WIDTH)):
            positions = slice(starts[piece], starts[piece] + sizes[piece])
            ids[positions] = _merge_long_row(ids[positions], self._pairs)

        pending = np.flatnonzero(~in_vocab & (sizes > 1) & (sizes <= _MAX_MATRIX_WIDTH))
        length_buckets = np.ceil(2 * np.log2(sizes[pending]))
        for bucket_id in np.unique(length_buckets):
            bucket = pending[length_buckets == bucket_id]
            width = sizes[bucket].max() + 1
            for rows in np.array_split(
                bucket, len(bucket) * width // _MATRIX_CELLS + 1
            ):
                positions = concat_ranges(starts[rows], sizes[rows])
                token_mask = np.arange(width) < sizes[rows, None]
                matrix = np.full(token_mask.shape, _NO_RANK, np.int32)
                matrix[token_mask] = ids[positions]
                ids[positions] = _merge_rows(matrix, self._pairs)[token_mask]

        is_token = ids != _NO_RANK
        return to_list_array(ids[is_token], sizes_to_offsets(is_token)[raw.offsets])


class _PairRankTable:
    """An open-addressing hash table that maps a pair of adjacent token ids to its merge rank."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._mask = (1 << self._bits) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_RANK, np.int32)
        keys = left << 32 | right
        slots = self._home(keys)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = ranks[placed]
            keys = keys[~placed]
            ranks = ranks[~placed]
            slots = (slots[~placed] + 1) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._home(keys)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys >= 0) & (slot_keys != keys[probing])]
            slots[probing] = (slots[probing] + 1) & self._mask
        return self._ranks[slots]

    def rank(self, left: int, right: int) -> int:
        """Look up the merge rank of a single pair."""
        key = left << 32 | right
        slot = key * GOLDEN_GAMMA % 2**64 >> 64 - self._bits
        while self._keys.item(slot) not in (key, -1):
            slot = (slot + 1) & self._mask
        return self._ranks.item(slot)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)


def _merge_rows(ids: np.ndarray, pairs: _PairRankTable) -> np.ndarray:
    """Apply all BPE merges to each matrix row. Rows must end in at least one padding value."""
    result = np.full_like(ids, _NO_RANK)
    ranks = pairs.ranks(ids.ravel(), np.roll(ids, -1, axis=1).ravel()).reshape(
        ids.shape
    )
    src_rows = np.arange(len(ids))
    while len(src_rows):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(pos)), pos]
        active = merged != _NO_RANK
        result[src_rows[~active], : ids.shape[1]] = ids[~active]
        ids, ranks, src_rows, pos, merged = (
            x[active] for x in (ids, ranks, src_rows, pos, merged)
        )

        shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
        row = np.arange(len(pos))
        ids[row, pos] = merged
        ranks[row, pos] = pairs.ranks(merged, ids[row, pos + 1])
        # At position 0 the index wraps to the last column, which is padding and never merges.
        ranks[row, pos - 1] = pairs.ranks(ids[row, pos - 1], merged)
    return result


def _merge_long_row(row: np.ndarray, pairs: _PairRankTable) -> list[int]:
    """Merge one row using a heap, in the same order as `_merge_rows`. Removed ids become padding."""
    ids = [*row.tolist(), _NO_RANK]
    ranks = [*pairs.ranks(row[:-1], row[1:]).tolist(), _NO_RANK, _NO_RANK]
    prev_pos = list(range(-1, len(row)))
    next_pos = list(range(1, len(row) + 2))
    heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = rank, _NO_RANK, _NO_RANK
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            ranks[left] = pairs.rank(ids[left], ids[right])
            if ranks[left] != _NO_RANK:
                heapq.heappush(heap, (ranks[left], left))
    return ids[:-1]
