"""Tests for passage-level and byte-level deduplication against brute-force references."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from farelane.llm import suffix_dedup
from farelane.llm.arrays import Texts
from farelane.llm.blocks import Block, DistributedHashCounter
from farelane.llm.substring_dedup import apply_passage_dedup, remove_repeated_passages
from farelane.llm.suffix_dedup import PhraseParser, remove_repeated_bytes
from farelane.operators.frames import create_small_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    edge_case_rows,
    generate_overlapping_docs,
    generate_text,
)


@pytest.fixture(autouse=True)
def many_buckets(monkeypatch):
    """Force multiple buckets and shards, even for small test inputs."""
    for module in ("substring_dedup", "suffix_dedup"):
        monkeypatch.setattr(f"farelane.llm.{module}.bucket_count", lambda *sizes: 7)


@pytest.mark.parametrize(
    ("rows", "window"),
    [
        (edge_case_rows() + generate_overlapping_docs(1, 60, 130), 50),
        (generate_overlapping_docs(2, 80, 12), 5),
        (generate_overlapping_docs(3, 9, 5), 1),
    ],
)
def test_passage_dedup_matches_brute_force(spark, rows, window):
    tokenized = [(doc_id, brute_force.split_words(text)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            brute_force.mask_to_spans(mask),
            _filter_unmasked(words, mask),
        )
        for (doc_id, words), mask in zip(
            tokenized, brute_force.duplicate_window_masks(tokenized, window)
        )
    ]
    result_df = remove_repeated_passages(
        create_docs_df(spark, rows), window, block_bytes=4000
    ).drop("text")
    records = [list(record.values()) for record in result_df.toArrow().to_pylist()]
    assert_same_rows(
        [
            (*rest, brute_force.split_words(deduped_text))
            for *rest, deduped_text in records
        ],
        expected,
    )


def test_passage_dedup_preserves_whitespace_and_drops_only_fully_duplicated_documents(
    spark,
):
    texts = ["a b c", " x\n\ny a b\tc  z\n", "x\ta b c\n", " a b c ", "a b", None]
    rows = [(doc_id, text, 99, "mine") for doc_id, text in enumerate(texts)]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, n_chars long, n_removed string"
    )
    deduped_df = apply_passage_dedup(docs_df, window=3, length_column="n_chars")
    assert deduped_df.dtypes == docs_df.dtypes
    changed_rows = [(1, " x\n\ny z\n", 8, "mine"), (2, "x", 1, "mine")]
    assert_same_rows(deduped_df, [rows[0], *changed_rows, rows[4], rows[5]])


@pytest.mark.parametrize(
    ("rows", "length", "hot_trigger"),
    [
        (edge_case_rows() + generate_overlapping_docs(4, 80, 16), 50, 1000),
        (generate_overlapping_docs(5, 80, 16), 50, 4),
        (generate_overlapping_docs(6, 40, 4), 6, 10),
        (generate_overlapping_docs(7, 40, 40), 101, 10),
    ],
)
def test_byte_dedup_matches_brute_force(spark, rows, length, hot_trigger):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            brute_force.mask_to_spans(mask),
            bytes(_filter_unmasked(data, mask)),
        )
        for (doc_id, data), mask in zip(
            encoded, brute_force.duplicate_window_masks(encoded, length)
        )
    ]
    result_df = remove_repeated_bytes(
        create_docs_df(spark, rows), length, hot_trigger, block_bytes=2000
    )
    assert_same_rows(result_df.drop("text"), expected)


def test_shard_sizing_counts_trigger_occurrences_in_distinct_contexts(
    spark, monkeypatch
):
    key_counts = []
    monkeypatch.setattr(
        suffix_dedup,
        "bucket_count",
        lambda num_keys, *_: key_counts.append(num_keys) or 7,
    )
    footer = "this footer is the only thing that these texts have in common"
    remove_repeated_bytes(
        create_docs_df(spark, [(n, f"{n} {footer} {n}") for n in range(500)])
    )
    assert key_counts[-1] >= 500


def all_triggers_hot_job(monkeypatch):
    """Return a phrase sharder with counts patched so that every trigger is a hot key."""
    monkeypatch.setattr(
        DistributedHashCounter,
        "totals",
        lambda self, messages, hashes: np.full(len(hashes), 99),
    )
    return suffix_dedup._PhraseSharder(
        PhraseParser(50), DistributedHashCounter(1), shards=20, hot_trigger=10
    )


def test_peak_memory_is_bounded_for_duplicates_with_hot_triggers(monkeypatch):
    block = Block(
        0, pa.table({"doc_id": range(1000), "text": [generate_text(8, 250)] * 1000})
    )
    job = all_triggers_hot_job(monkeypatch)
    tracemalloc.start()
    try:
        job.send(block, pa.table({}))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 * len(block.texts.data)


def test_batching_does_not_change_shard_messages(monkeypatch):
    ids, texts = zip(*generate_overlapping_docs(9, 20, 16))
    block = Block(0, pa.table({"doc_id": ids, "text": texts}))
    job = all_triggers_hot_job(monkeypatch)
    unbatched_messages = job.send(block, pa.table({}))
    monkeypatch.setattr(suffix_dedup, "_CONTEXTS_AT_ONCE", 50)
    assert job.send(block, pa.table({})).sort_by("to") == unbatched_messages


@pytest.mark.parametrize("depth", [5, 12, 50, 80])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"\x00\x00\x00\x00\x01", b"ab", b"abcdefgh\xff"]
)
def test_suffix_ranks_match_lexicographic_order(depth, alphabet):
    rng = random.Random(depth)
    fragments = [bytes(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(6)]
    documents = [
        b"".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(20)
    ]
    texts = Texts.of(pa.array(documents))
    parser = PhraseParser(depth)
    phrases = parser.phrases(texts)
    phrase_indices, offsets, ranks = parser.suffix_ranks(
        parser.contexts(texts, phrases), phrases.least, phrases.most
    )
    order = np.argsort(ranks)
    starts = (phrases.at[phrase_indices] - offsets)[order]
    actual = [tuple(texts.data[start : start + depth].tolist()) for start in starts]
    assert actual == sorted(
        w for text in documents for w in brute_force.windows(text, depth)
    )
    assert (np.diff(ranks[order]) == 0).tolist() == [
        a == b for a, b in zip(actual, actual[1:])
    ]


def _filter_unmasked(items, mask):
    return [item for item, masked in zip(items, mask) if not masked]
