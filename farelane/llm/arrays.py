"""Contiguous numpy text buffers with vectorized word and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits: the golden ratio and SplitMix64 finalizer constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Limits memory use: hashing allocates several integers per 8 bytes of a span, and spans may overlap.
_SPAN_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def get_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of rows that are equal in all `columns`."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def reduce_over_groups(
    ufunc: np.ufunc, values: np.ndarray, *keys: np.ndarray
) -> np.ndarray:
    """Group `values` by `keys`, reduce with `ufunc`, and return the group's result for each row."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    starts, lengths = find_runs(*(key[order] for key in keys))
    result = np.empty_like(values)
    result[order] = np.repeat(ufunc.reduceat(values[order], starts), lengths)
    return result


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per group. Starts and ends must both be ascending."""
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > ends[:-1]) | (groups[1:] != groups[:-1])
    return starts[is_start], ends[np.roll(is_start, -1)], groups[is_start]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside the given sorted, disjoint spans."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` (in rows, not bytes) into an Arrow binary array."""
    data = np.ascontiguousarray(data)
    byte_offsets = offsets.astype(np.int64) * (
        data.itemsize * int(np.prod(data.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
        if not offsets[-1]:
            return cls(np.empty(0, np.uint8), offsets)
        _, offsets_buffer, data_buffer = values.buffers()
        start = np.frombuffer(offsets_buffer, np.int64)[values.offset]
        return cls(
            np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def integers(self, dtype: str) -> np.ndarray:
        """Read an integer at every byte offset, including the end, zero-padding past the data."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, dtype, padded, strides=(1,))

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        chunks = self.integers("<u8")
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
            hashes[batch] = _hash_chunks(
                chunks, starts[batch], ends[batch] - starts[batch]
            )
        return hashes

    def without(
        self, starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
    ) -> pa.Array:
        """Return the texts minus sorted, disjoint spans. `text_indices` maps spans to texts."""
        removed_sizes = np.bincount(
            text_indices, ends - starts, len(self.sizes)
        ).astype(np.int64)
        remaining_data = self.data[~spans_to_mask(starts, ends, len(self.data))]
        return to_binary_array(
            remaining_data, sizes_to_offsets(self.sizes - removed_sizes)
        )


def _hash_chunks(
    chunks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tail = (
        chunks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    tail = mix64(tail + offset.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(tail, sizes_to_offsets(tail_counts)[:-1])
    return mix64(hashes + (lengths.astype(np.uint64) + 1) * GOLDEN_GAMMA)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, delimited by ASCII whitespace.

    `starts` and `ends` are byte offsets. Text `i` has words `offsets[i]` up to `offsets[i + 1]`.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split `texts` into words and hash each word."""
        is_word_byte = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(starts, ends, texts.hash_spans(starts, ends), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each `width`-word window within a text."""
        counts = np.maximum(self.counts - (width - 1), 0)
        return concat_ranges(self.offsets[:-1], counts), get_segment_ids(counts)

    def hash_runs(
        self, starts: np.ndarray, length: np.ndarray | int, base: int = GOLDEN_GAMMA
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of `length` words from each start. `base` must be odd."""
        size = len(self.hashes)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(size, base, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(size, pow(base, -1, 2**64), np.uint64))
        return mix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )
