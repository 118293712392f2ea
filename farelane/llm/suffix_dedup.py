"""Cross-document exact substring deduplication using prefix-free parsing.

A rolling hash selects trigger strings, which split the texts into phrases that each end in a
trigger. The phrase suffixes are then prefix-free, so two corpus suffixes can be compared using two
much smaller orderings: first by the suffixes of the dictionary of distinct phrases, then, to break
ties, by the suffixes of the parse that follow the phrase.

Triggers are closed syncmers, which are dense enough that every substring of the minimum length
contains one. Equal substrings share the same first trigger, so suffixes can be sharded by trigger
and ranked independently, up to the required depth. Phrases whose trigger occurs only once cannot
contain duplicates and are skipped. To limit skew, phrases with a hot (very frequent) trigger are
partitioned by the hash of the full substring instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from farelane.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    to_binary_array,
    to_list_array,
    merge_spans,
    mix64,
    sizes_to_offsets,
    reduce_over_groups,
    get_segment_ids,
    concat_ranges,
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
    transcode_field,
    build_replies,
    unpack_field,
)
from farelane.llm.runtime import BATCH_BYTES

_PHRASES_PER_SHARD = 40_000
_CONTEXTS_AT_ONCE = 250_000

_ADDED_COLUMNS_SCHEMA = (
    "n_bytes long, n_removed long, removed_bytes array<struct<start: long, end: long>>, "
    "kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    hot_trigger: int = _PHRASES_PER_SHARD // 2,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove substrings of at least `min_length` UTF-8 bytes that also occur in a lower `doc_id`.

    Matches never span documents and are computed on the original input. Duplicates within one
    document, or between rows with the same id, are kept. A trigger that occurs more than
    `hot_trigger` times is distributed across all shards, which does not affect the result.

    Adds `n_bytes`, `n_removed`, `removed_bytes` (maximal spans, zero-based and end-exclusive) and
    `kept_bytes`, which is binary because a span boundary may split a character. Null text yields
    no bytes, and text shorter than `min_length` is unchanged. Rows with a null id are deduplicated
    against all rows that have an id. See the package docstring for the handling of duplicate rows,
    empty tables and other columns.
    """
    if min_length < 5:
        raise ValueError("min_length must be at least 5")
    corpus = Corpus.of(docs, block_bytes)
    parser = PhraseParser(min_length)
    counter = DistributedHashCounter(bucket_count(2 * corpus.text_bytes // parser.gap))

    def request_trigger_counts(block: Block) -> pa.Table:
        return counter.ask(
            block, parser.hashes(block.texts, parser.phrases(block.texts))
        )

    triggers, num_phrases = counter.repeats(
        corpus.map(request_trigger_counts, DistributedHashCounter.SCHEMA)
    )
    sharder = _PhraseSharder(
        parser, counter, bucket_count(num_phrases, _PHRASES_PER_SHARD), hot_trigger
    )
    requests = corpus.receive(
        sharder.send,
        build_message_schema("context", "least", "most", "doc_id"),
        triggers,
    )
    replies = process_requests(requests, sharder.judge)
    return corpus.extend(sharder.cut, _ADDED_COLUMNS_SCHEMA, triggers, replies)


@dataclass(frozen=True)
class Phrases:
    """Phrase occurrences, stored as parallel arrays.

    `at` is the byte offset of each trigger and `rows` is the index of its text. A phrase covers the
    suffixes that start between `least` and `most` bytes before its trigger. That distance is called
    the suffix's lead.
    """

    at: np.ndarray
    rows: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def take(self, selector: np.ndarray) -> "Phrases":
        """Select phrases by index array or boolean mask."""
        return Phrases(
            self.at[selector],
            self.rows[selector],
            self.least[selector],
            self.most[selector],
        )


@dataclass(frozen=True)
class PhraseParser:
    """Parses texts with a trigger in every `depth`-byte window and ranks suffixes to that depth."""

    depth: int

    @property
    def gap(self) -> int:
        """Maximum distance in bytes between consecutive triggers."""
        return min((self.depth - 3) // 2, 32)

    @property
    def width(self) -> int:
        """Trigger length in bytes."""
        return self.depth - self.gap + 1

    def phrases(self, texts: Texts) -> Phrases:
        """Return phrases that together cover each suffix of at least `depth` bytes exactly once."""
        positions = self._triggers(texts)
        rows = np.searchsorted(texts.offsets, positions, side="right") - 1
        least = np.maximum(positions + self.depth - texts.offsets[rows + 1], 0)
        most = np.minimum(
            np.diff(positions, prepend=-1) - 1, positions - texts.offsets[rows]
        )
        return Phrases(positions, rows, least, most).take(least <= most)

    def _triggers(self, texts: Texts) -> np.ndarray:
        """Find offsets where the minimum of the next `gap + 1` 4-byte hashes is first or last."""
        if len(texts.data) < self.depth:
            return np.empty(0, np.int64)
        hashes = texts.integers("<u4") * np.uint32(GOLDEN_GAMMA >> 32)
        window_min, window_size = hashes, 1
        while window_size <= self.gap:
            step = min(window_size, self.gap + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (window_min == hashes[: -self.gap]) | (window_min == hashes[self.gap :])
        )

    def hashes(self, texts: Texts, phrases: Phrases) -> np.ndarray:
        """Return the hash of each phrase's trigger."""
        return texts.hash_spans(phrases.at, phrases.at + self.width)

    def contexts(self, texts: Texts, phrases: Phrases) -> np.ndarray:
        """Return one zero-padded row per phrase containing the bytes of its suffixes.

        The trigger always starts in column `gap - 1`.
        """
        margin = self.gap - 1
        windows = sliding_window_view(
            np.pad(texts.data, (margin, self.depth)), margin + self.depth
        )
        column = np.arange(-margin, self.depth)
        mask = (column >= -phrases.most[:, None]) & (
            column < self.depth - phrases.least[:, None]
        )
        return windows[phrases.at] * mask

    def suffix_ranks(
        self, contexts: np.ndarray, least: np.ndarray, most: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, lead and rank of every suffix covered by the given phrases.

        Suffixes are ranked by their first `depth` bytes, and ties share a rank.
        """
        margin = self.gap - 1
        phrase_idx = get_segment_ids(most - least + 1)
        lead = concat_ranges(least, most - least + 1)

        entry_idx, unique_idx = _dense_ranks(
            np.column_stack([contexts[:, : self.depth], np.uint8(most)])
        )
        dictionary_ranks = self._dictionary_ranks(
            contexts[unique_idx, : self.depth], most[unique_idx]
        )
        phrase_ranks = dictionary_ranks[
            sizes_to_offsets(most[unique_idx] + 1)[entry_idx[phrase_idx]] + lead
        ]

        # The parse continues at the trigger. The longer the lead, the fewer following bytes count.
        tail_ranks, unique_idx = _dense_ranks(contexts[:, margin:])
        sorted_tails = contexts[unique_idx, margin:]
        common_prefix_lengths = np.append(
            0, (sorted_tails[1:] != sorted_tails[:-1]).argmax(axis=1)
        )
        classes = np.cumsum(
            common_prefix_lengths < self.depth - np.arange(self.gap)[:, None], axis=1
        )
        return (
            phrase_idx,
            lead,
            phrase_ranks * (len(common_prefix_lengths) + 1)
            + classes[lead, tail_ranks[phrase_idx]],
        )

    def _dictionary_ranks(self, entries: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Return the dictionary's inverse suffix array for each entry's leads from 0 to `most`."""
        margin = self.gap - 1
        suffixes = sliding_window_view(
            np.pad(entries, ((0, 0), (0, margin))), self.depth, axis=1
        )
        return _dense_ranks(
            suffixes[get_segment_ids(most + 1), margin - concat_ranges(0, most + 1)]
        )[0]


def _dense_ranks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each row of a byte matrix, and one row index per rank."""
    strings = to_binary_array(rows, np.arange(len(rows) + 1))
    ranks = pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    unique_idx = np.empty(ranks.max(initial=-1) + 1, np.int64)
    unique_idx[ranks] = np.arange(len(rows))
    return ranks, unique_idx


@dataclass(frozen=True)
class _Merged:
    """A block's `phrases` and their document `ids`, with duplicates mapped to the same `entry`.

    For each entry, `examples` holds the index of a representative phrase, `hashes` the content hash
    and `first_ids` the lowest document id.
    """

    phrases: Phrases
    ids: np.ndarray
    entry: np.ndarray
    examples: np.ndarray
    hashes: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, phrases: Phrases, ids: np.ndarray, depth: int
    ) -> "_Merged":
        hashes = texts.hash_spans(
            phrases.at - phrases.most, phrases.at - phrases.least + depth
        )
        order = np.argsort(hashes, kind="stable")
        starts, lengths = find_runs(hashes[order])
        entry_idx = np.empty_like(order)
        unique_idx = order[starts]
        entry_idx[order] = get_segment_ids(lengths)
        first_ids = np.minimum.reduceat(ids[order], starts)
        return cls(phrases, ids, entry_idx, unique_idx, hashes[unique_idx], first_ids)

    def repeated_leads(self, entry_masks: np.ndarray) -> np.ndarray:
        """Return each phrase's duplicate-lead bitmask, given those for each entry's lowest id."""
        full_masks = (2 << self.phrases.most) - (1 << self.phrases.least)
        return np.where(
            self.ids > self.first_ids[self.entry],
            full_masks,
            full_masks & entry_masks[self.entry],
        )


@dataclass(frozen=True)
class _PhraseBatch:
    """A block's `whole` phrases, the `pieces` of their entries, and the target shards (`to`).

    An entry yields one piece, or one per suffix if its trigger is hot. `parts` holds these counts.
    """

    whole: _Merged
    parts: np.ndarray
    pieces: _Merged
    to: np.ndarray

    def repeated_leads(self, replies: np.ndarray) -> np.ndarray:
        """Combine the shards' `replies` into a duplicate-lead bitmask for each whole phrase."""
        piece_masks = self.pieces.repeated_leads(replies)
        entry_masks = np.bitwise_or.reduceat(
            piece_masks, sizes_to_offsets(self.parts)[:-1]
        )
        return self.whole.repeated_leads(entry_masks)


@dataclass(frozen=True)
class _PhraseSharder:
    """Routes phrases with repeated triggers to shards and removes the duplicates found there."""

    parser: PhraseParser
    census: DistributedHashCounter
    shards: int
    hot_trigger: int

    def send(self, block: Block, messages: pa.Table) -> pa.Table:
        """Build requests with each distinct piece's context and lowest document id in the block."""
        batch = self._shipment(block, messages)
        pieces, shard_ids = batch.pieces, batch.to

        def build_requests(mask: np.ndarray) -> pa.Table:
            phrases = pieces.phrases.take(pieces.examples[mask])
            packed = pack(
                shard_ids[mask],
                block.number,
                context=self.parser.contexts(block.texts, phrases),
                least=phrases.least.astype(np.uint8),
                most=phrases.most.astype(np.uint8),
                doc_id=pieces.first_ids[mask],
            )
            # Zstandard compresses text much better than the default shuffle codec.
            return transcode_field(
                packed, "context", zstandard.ZstdCompressor().compress
            )

        num_chunks = len(shard_ids) // _CONTEXTS_AT_ONCE + 1
        chunk_ids = shard_ids % num_chunks
        return pa.concat_tables(
            build_requests(chunk_ids == chunk) for chunk in range(num_chunks)
        )

    def judge(self, requests: pa.Table) -> pa.Table:
        """Reply to each phrase with a bitmask of the leads whose substring occurs in a lower id."""
        ids = unpack_field(requests, "doc_id", np.int64)
        requests = transcode_field(
            requests, "context", zstandard.ZstdDecompressor().decompress
        )
        phrase_idx, lead, ranks = self.parser.suffix_ranks(
            unpack_field(requests, "context", np.uint8).reshape(len(ids), -1),
            unpack_field(requests, "least", np.uint8).astype(np.int64),
            unpack_field(requests, "most", np.uint8).astype(np.int64),
        )
        is_duplicate = (
            reduce_over_groups(np.minimum, ids[phrase_idx], ranks) < ids[phrase_idx]
        )
        lead_masks = np.bincount(
            phrase_idx[is_duplicate], 1 << lead[is_duplicate], len(ids)
        )
        return build_replies(requests, "doc_id", np.int64, lead_masks.astype(np.uint32))

    def cut(self, block: Block, messages: pa.Table) -> tuple:
        """Remove substrings flagged by a shard or found in an earlier document of the block."""
        batch = self._shipment(block, messages)
        phrases = batch.whole.phrases
        lead_masks = batch.repeated_leads(gather_replies(batch.to, messages, np.uint32))

        texts, num_rows = block.texts, len(block.table)
        is_duplicate_start = np.zeros(len(texts.data), bool)
        for lead in range(self.parser.gap):
            is_duplicate = (
                (phrases.least <= lead)
                & (lead <= phrases.most)
                & (lead_masks >> lead & 1 == 1)
            )
            is_duplicate_start[phrases.at[is_duplicate] - lead] = True
        edges = np.flatnonzero(np.diff(is_duplicate_start, prepend=False, append=False))
        rows = np.searchsorted(texts.offsets, edges[::2], side="right") - 1
        starts, ends, rows = merge_spans(
            edges[::2], edges[1::2] - 1 + self.parser.depth, rows
        )

        text_offsets = texts.offsets[rows]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return (
            texts.sizes,
            np.bincount(rows, ends - starts, num_rows).astype(np.int64),
            to_list_array(
                spans, sizes_to_offsets(np.bincount(rows, minlength=num_rows))
            ),
            texts.without(starts, ends, rows),
        )

    def _shipment(self, block: Block, messages: pa.Table) -> _PhraseBatch:
        """Build the batch of candidate phrases, deduplicating them before splitting hot ones."""
        texts, depth = block.texts, self.parser.depth
        phrases, is_hot = self._of_repeated_triggers(texts, messages)
        whole = _Merged.of(texts, phrases, block.ids[phrases.rows], depth)
        entries = phrases.take(whole.examples)
        is_hot = is_hot[whole.examples]

        piece_counts = np.where(is_hot, entries.most - entries.least + 1, 1)
        entry_idx = get_segment_ids(piece_counts)
        least = concat_ranges(entries.least, piece_counts)
        most = np.where(is_hot[entry_idx], least, entries.most[entry_idx])
        split_phrases = Phrases(
            entries.at[entry_idx], entries.rows[entry_idx], least, most
        )
        pieces = _Merged.of(texts, split_phrases, whole.first_ids[entry_idx], depth)

        entry_idx = entry_idx[pieces.examples]
        trigger_hashes = mix64(self.parser.hashes(texts, entries))
        shard_keys = np.where(
            is_hot[entry_idx], pieces.hashes, trigger_hashes[entry_idx]
        )
        return _PhraseBatch(
            whole, piece_counts, pieces, bucket_of(shard_keys, self.shards)
        )

    def _of_repeated_triggers(
        self, texts: Texts, messages: pa.Table
    ) -> tuple[Phrases, np.ndarray]:
        """Return the phrases whose trigger repeats in the corpus, and a mask of the hot ones."""
        phrases = self.parser.phrases(texts)
        counts = self.census.totals(messages, self.parser.hashes(texts, phrases))
        return phrases.take(counts > 1), counts[counts > 1] > self.hot_trigger
