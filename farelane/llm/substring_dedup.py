"""Deduplicate passages across documents using fixed-block anchors.

Each document is split into reference blocks of half a window, so every window fully contains one.
All sliding n-grams of that length probe the reference block index, and each match is an anchor.
Anchors are extended to their surrounding windows, whose 96-bit fingerprints are used to look up the
first document containing them. Overlapping duplicate windows are then merged into maximal spans.

Occurrences are never compared pairwise: a passage in a million documents costs a million lookups.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from farelane.llm.arrays import (
    MIX_MULTIPLIERS,
    Words,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    reduce_over_groups,
    find_runs,
)
from farelane.llm.blocks import (
    Block,
    DistributedHashCounter,
    Corpus,
    process_requests,
    gather_replies,
    bucket_count,
    bucket_of,
    pack,
    build_message_schema,
    build_replies,
    unpack_field,
)
from farelane.llm.columns import get_unique_column_name
from farelane.llm.runtime import BATCH_BYTES

# A low estimate, used only to size the index buckets.
_BYTES_PER_WORD = 5

_ADDED_COLUMN_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "removed_words": "array<struct<start: long, end: long>>",
    "kept_text": "string",
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are delimited by ASCII whitespace and compared without normalization. Windows are matched
    on the original input. Duplicates within a document, or between rows with the same id, are kept.

    Adds `n_words`, `n_removed`, `removed_words` (maximal spans of zero-based word positions, end
    exclusive) and `kept_text`, which preserves the remaining text's spacing. Null text becomes an
    empty string, and text with fewer than `window` words is unchanged. Rows with a null id are
    deduplicated against all rows with an id. See the package docstring for the handling of
    duplicate rows, empty tables and extra columns.
    """
    return _with_dedup_columns(docs, list(_ADDED_COLUMN_TYPES), window, block_bytes)


def apply_passage_dedup(
    docs: DataFrame,
    window: int = 50,
    length_column: str | None = None,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_passages`, dropping rows that become empty.

    If `docs` has `length_column`, it is updated to the new character count for modified rows.
    Rows with nothing removed are unchanged.
    """
    temp_cols = [get_unique_column_name(docs, name) for name in _ADDED_COLUMN_TYPES]
    n_words, n_removed, _, kept_text = map(col, temp_cols)
    new_values = {"text": kept_text}
    if length_column in docs.columns:
        new_values[length_column] = length(kept_text)
    updates = {
        name: when(n_removed > 0, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    dedup_df = _with_dedup_columns(docs, temp_cols, window, block_bytes)
    return (
        dedup_df.filter((n_removed == 0) | (n_removed < n_words))
        .withColumns(updates)
        .drop(*temp_cols)
    )


def _with_dedup_columns(
    docs: DataFrame, output_cols: list[str], window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus.of(docs, block_bytes)
    hash_counter = DistributedHashCounter(
        bucket_count(corpus.text_bytes // _BYTES_PER_WORD)
    )
    search = _AnchorSearch(window, hash_counter)
    anchors, _ = hash_counter.repeats(
        corpus.map(search.probe, DistributedHashCounter.SCHEMA)
    )
    windows = corpus.receive(
        search.extend, build_message_schema("hash", "check", "doc_id"), anchors
    )
    output_ddl = ", ".join(
        map(" ".join, zip(output_cols, _ADDED_COLUMN_TYPES.values()))
    )
    return corpus.extend(
        search.cut, output_ddl, anchors, process_requests(windows, _get_min_doc_ids)
    )


@dataclass(frozen=True)
class _CandidateWindows:
    """A block's anchored windows, grouped by fingerprint. `starts` holds each group's offset."""

    first_words: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray


@dataclass(frozen=True)
class _AnchorSearch:
    """The three per-block deduplication passes: `probe`, `extend` and `cut`."""

    window: int
    census: DistributedHashCounter

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    def probe(self, block: Block) -> pa.Table:
        """Emit the hash of every anchor-length n-gram, flagging the reference blocks."""
        words = Words.of(block.texts)
        ngram_starts, row_indices = words.windows(self.anchor)
        is_reference = (ngram_starts - words.offsets[row_indices]) % self.anchor == 0
        return self.census.ask(
            block, words.hash_runs(ngram_starts, self.anchor), is_reference
        )

    def extend(self, block: Block, replies: pa.Table) -> pa.Table:
        """Emit each distinct anchored window with its minimum `doc_id` within the block."""
        candidates = self._candidates(Words.of(block.texts), replies)
        min_doc_ids = np.minimum.reduceat(block.ids[candidates.rows], candidates.starts)
        buckets = bucket_of(candidates.hashes, self.census.buckets)
        return pack(
            buckets,
            block.number,
            hash=candidates.hashes,
            check=candidates.checks,
            doc_id=min_doc_ids,
        )

    def cut(self, block: Block, replies: pa.Table) -> tuple:
        """Remove windows that also occur in a document with a smaller id."""
        words = Words.of(block.texts)
        candidates = self._candidates(words, replies)
        min_doc_ids = gather_replies(
            bucket_of(candidates.hashes, self.census.buckets), replies, np.int64
        )
        is_duplicate = (
            np.repeat(min_doc_ids, candidates.lengths) < block.ids[candidates.rows]
        )
        starts = np.sort(candidates.first_words[is_duplicate])
        row_indices = np.sort(candidates.rows[is_duplicate])
        return _remove_word_spans(
            block, words, *merge_spans(starts, starts + self.window, row_indices)
        )

    def _candidates(self, words: Words, replies: pa.Table) -> _CandidateWindows:
        probe_starts, _ = words.windows(self.anchor)
        is_anchor = np.zeros(len(words.hashes), bool)
        is_anchor[probe_starts] = (
            self.census.totals(replies, words.hash_runs(probe_starts, self.anchor)) > 1
        )
        anchor_prefix_sum = sizes_to_offsets(is_anchor)
        window_starts, row_indices = words.windows(self.window)
        has_anchor = (
            anchor_prefix_sum[window_starts + self.anchor]
            > anchor_prefix_sum[window_starts]
        )
        window_starts = window_starts[has_anchor]
        row_indices = row_indices[has_anchor]

        hashes = words.hash_runs(window_starts, self.window)
        checksums = words.hash_runs(
            window_starts, self.window, MIX_MULTIPLIERS[0]
        ).astype(np.uint32)
        order = np.lexsort((checksums, hashes))
        run_starts, run_lengths = find_runs(hashes[order], checksums[order])
        unique_indices = order[run_starts]
        return _CandidateWindows(
            window_starts[order],
            row_indices[order],
            run_starts,
            run_lengths,
            hashes[unique_indices],
            checksums[unique_indices],
        )


def _get_min_doc_ids(parcels: pa.Table) -> pa.Table:
    keys = unpack_field(parcels, "check", np.uint32), unpack_field(
        parcels, "hash", np.uint64
    )
    min_doc_ids = reduce_over_groups(
        np.minimum, unpack_field(parcels, "doc_id", np.int64), *keys
    )
    return build_replies(parcels, "doc_id", np.int64, min_doc_ids)


def _remove_word_spans(
    block: Block,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    row_indices: np.ndarray,
) -> tuple:
    """Remove the given word spans and return the output columns.

    Each span is removed with its trailing whitespace. A span at the end of a document also has its
    leading whitespace removed.
    """
    num_rows = len(block.table)
    first_word = words.offsets[row_indices]
    at_start = starts == first_word
    at_end = ends == words.offsets[row_indices + 1]
    prev_word_end = np.where(
        at_start, block.texts.offsets[row_indices], words.ends[starts - 1]
    )
    next_word_start = np.where(
        at_end, block.texts.offsets[row_indices + 1], np.append(words.starts, 0)[ends]
    )
    kept_text = block.texts.without(
        np.where(at_end, prev_word_end, words.starts[starts]),
        next_word_start,
        row_indices,
    )
    spans = pa.StructArray.from_arrays(
        [starts - first_word, ends - first_word], ["start", "end"]
    )
    return (
        words.counts,
        np.bincount(row_indices, ends - starts, num_rows).astype(np.int64),
        to_list_array(
            spans, sizes_to_offsets(np.bincount(row_indices, minlength=num_rows))
        ),
        kept_text.view(pa.string()),
    )
