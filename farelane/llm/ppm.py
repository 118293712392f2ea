"""Score texts with a byte-level PPM model trained on the corpus itself.

Prediction by partial matching encodes a byte in the longest context in which it was observed. Each
longer context observed without that byte costs an escape, weighted by the number of distinct bytes
that followed the context (method C). Bytes seen in a longer context are excluded from shorter ones.

The context trie grows with the corpus, so it is never collected to the driver. Contexts ending in
the same two bytes form a subtree, and a single task computes the code lengths of all its n-grams.
Only the top two levels (at most 65,536 counts) are broadcast. Documents then look up their n-grams.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log10,
    log2,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from farelane.llm.arrays import (
    Texts,
    Words,
    spans_to_mask,
    mix64,
    reduce_over_groups,
    get_segment_ids,
    find_runs,
)
from farelane.llm.blocks import (
    ROW_BITS,
    Block,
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
from farelane.llm.runtime import (
    BATCH_BYTES,
    materialize_and_count_rows,
    materialize_with_metrics,
)

# This byte never occurs in UTF-8. It terminates each text and pads the context of its first bytes.
END_MARKER = b"\xff"

# An n-gram and its row index are packed into a single 64-bit sort key.
MAX_ORDER = (64 - ROW_BITS) // 8 - 1

# A low estimate of text bytes per distinct n-gram or word in a block, used only to size buckets.
_BYTES_PER_KEY = 4

_NGRAMS_PER_SHARD = 100_000

_SCORED_SCHEMA = (
    "doc_id long, trained_on boolean, n_bytes long, score double, n_tokens long, n_known long, "
    "log_counts double, type_share double"
)


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 4, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Train on all rows where `is_training` is true, then score every row.

    Texts are ASCII-lowercased and whitespace-normalized. A null text is treated as empty and
    consists of just the end marker. Contexts have up to `order` bytes. Returns for each row:

    - `doc_id`, `trained_on` and `n_bytes` (including the end marker);
    - `score`, the log10 probability of the text under PPM, and `bits_per_byte`;
    - `base_score`, the log10 probability under a unigram baseline with add-one smoothing. Tokens
      are the words plus one end token: `n_tokens` counts them, `n_known` counts those seen in
      training, and `train_tokens` is the total number of training tokens.

    Duplicate rows are each trained on and scored. Ids do not affect scores, other columns are
    ignored, and empty input gives an empty result. Without training rows, all bytes are equally
    likely.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 2 and {MAX_ORDER}")
    flagged_docs = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("trained_on")
    )
    corpus = Corpus.of(flagged_docs, block_bytes)
    model = _Model(order, bucket_count(corpus.text_bytes // _BYTES_PER_KEY))

    ngram_requests = corpus.map(
        model.count_grams, build_message_schema("gram", "count")
    )
    requests_by_bucket = ngram_requests.groupBy("to")
    ngram_counts, n_ngrams = materialize_and_count_rows(
        requests_by_bucket.applyInArrow(
            lambda inbox: model.sum_grams(inbox), "gram long, count long"
        )
    )
    lookups_by_bucket = ngram_requests.drop("count").groupBy("to")
    log_probs = lookups_by_bucket.cogroup(
        _build_log_prob_table(ngram_counts, n_ngrams, model).groupBy("bucket")
    ).applyInArrow(
        lambda inbox, table: model.look_up(inbox, table), build_message_schema("answer")
    )
    token_counts = process_requests(
        corpus.map(model.count_tokens, build_message_schema("token", "count")),
        _sum_tokens,
    )
    scored = corpus.receive(
        model.score,
        _SCORED_SCHEMA,
        log_probs,
        token_counts.withColumnRenamed("answer", "total"),
    )
    return _with_base_score(scored)


def _with_base_score(scored: DataFrame) -> DataFrame:
    """Add `train_tokens`, the unigram `base_score` and `bits_per_byte`.

    Each of a token's c occurrences adds 1/c to `type_share`, so the sum over training rows is the
    vocabulary size.
    """
    scored, metrics = materialize_with_metrics(
        scored,
        tokens=F.sum(when(col("trained_on"), col("n_tokens"))),
        types=F.sum(when(col("trained_on"), col("type_share"))),
    )
    train_tokens = metrics["tokens"] or 0
    vocab_size = round(metrics["types"] or 0)
    new_columns = {
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": col("log_counts")
        - col("n_tokens") * log10(lit(train_tokens + vocab_size + 1)),
        "bits_per_byte": -col("score") * log2(lit(10)) / col("n_bytes"),
    }
    return scored.withColumns(new_columns).drop("log_counts", "type_share")


def _build_log_prob_table(
    ngram_counts: DataFrame, n_ngrams: int, model: "_Model"
) -> DataFrame:
    """Compute the log10 probability of each n-gram's last byte given the preceding bytes."""
    bigram_counts = (
        ngram_counts.groupBy(col("gram").bitwiseAND(0xFFFF))
        .agg(F.sum("count"))
        .toArrow()
    )
    broadcast_bigrams = ngram_counts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in bigram_counts.columns]
    )

    def score_shard(table: pa.Table) -> pa.Table:
        ngrams = table["gram"].to_numpy()
        log_probs = compute_log_probabilities(
            ngrams, table["count"].to_numpy(), model.order, *broadcast_bigrams.value
        )
        return pa.table(
            {"bucket": model.bucket_of(ngrams), "gram": ngrams, "log": log_probs}
        )

    subtree_key = shiftright("gram", 8).bitwiseAND(0xFFFF)
    shard = pmod(xxhash64(subtree_key), lit(bucket_count(n_ngrams, _NGRAMS_PER_SHARD)))
    sharded = ngram_counts.withColumn("shard", shard).groupBy("shard")
    return sharded.applyInArrow(score_shard, "bucket long, gram long, log double")


def compute_log_probabilities(
    ngrams: np.ndarray,
    counts: np.ndarray,
    order: int,
    bigrams: np.ndarray,
    bigram_counts: np.ndarray,
) -> np.ndarray:
    """Compute log10 probabilities of `ngrams`, backing off from the longest to the empty context.

    Each n-gram is an integer whose least significant byte is the predicted byte. `ngrams` must
    contain complete subtrees, and `bigrams` the last two bytes of all n-grams in the corpus. A
    count of zero means unseen.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    prev_level = None
    for context_length in range(order, -1, -1):
        level = (
            _TrieLevel(ngrams, counts, context_length)
            if context_length > 1
            else _TrieLevel(bigrams, bigram_counts, context_length)
        )
        pending_ngrams = ngrams[pending]
        total, n_distinct = level.sum_by_context(level.counts, pending_ngrams)
        if prev_level is not None:
            # PPM exclusion: bytes seen after the longer context also follow this one; subtract them.
            excluded = prev_level.sum_by_context(
                level.count_of(prev_level.edges), pending_ngrams
            )
            total = total - excluded[0]
            n_distinct = n_distinct - excluded[1]
        count = level.count_of(pending_ngrams)
        weight = np.where(count > 0, count, n_distinct)
        log_probs[pending] += np.log10(
            np.maximum(weight, 1) / np.maximum(total + n_distinct, 1)
        )
        pending, prev_level = pending[count == 0], level
    log_probs[pending] -= np.log10(max(256 - len(prev_level.edges), 1))
    return log_probs


class _TrieLevel:
    """Sorted outgoing trie edges and their counts, for contexts of `context_length` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, context_length: int):
        self._mask = (1 << 8 * (context_length + 1)) - 1
        self.edges, self.counts = _sum_by_key(
            ngrams[counts > 0] & self._mask, counts[counts > 0]
        )

    def count_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last byte followed its context at this level."""
        return _lookup_or_zero(self.edges, self.counts, ngrams & self._mask)

    def sum_by_context(
        self, values: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sum of the per-edge `values` and the edge count for each n-gram's context."""
        starts, n_edges = find_runs(self.edges >> 8)
        contexts = self.edges[starts] >> 8
        query_contexts = (ngrams & self._mask) >> 8
        sums = np.add.reduceat(values, starts)
        return _lookup_or_zero(contexts, sums, query_contexts), _lookup_or_zero(
            contexts, n_edges, query_contexts
        )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or zero if the key is missing."""
    return np.append(values, 0)[
        pc.index_in(query_keys, pa.array(keys)).fill_null(-1).to_numpy()
    ]


def _sum_tokens(inbox: pa.Table) -> pa.Table:
    counts = unpack_field(inbox, "count", np.uint32).astype(np.int64)
    totals = reduce_over_groups(np.add, counts, unpack_field(inbox, "token", np.uint64))
    return build_replies(inbox, "token", np.uint64, totals)


@dataclass(frozen=True)
class _Occurrences:
    """Inverted index from a block's distinct `keys` to `rows`, sliced by `starts` and `lengths`."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_sorted(cls, keys: np.ndarray, rows: np.ndarray) -> "_Occurrences":
        starts, lengths = find_runs(keys)
        return cls(keys[starts], rows, starts, lengths)

    def training_counts(self, block: Block) -> np.ndarray:
        trained_on = block.table.column(2).to_numpy()
        return np.add.reduceat(trained_on[self.rows], self.starts, dtype=np.uint32)

    def sum_by_row(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, np.repeat(values, self.lengths))


@dataclass(frozen=True)
class _Model:
    """Executor-side training and scoring steps, applied per block or per n-gram bucket."""

    order: int
    buckets: int

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return bucket_of(mix64(keys.view(np.uint64)), self.buckets)

    def count_grams(self, block: Block) -> pa.Table:
        """Emit the block's distinct n-grams, packed into `order + 1` bytes, with training counts."""
        occurrences = self._grams(_normalize_texts(block))
        ngram_bytes = (
            occurrences.keys.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self.order + 1]
        )
        counts = occurrences.training_counts(block)
        return pack(
            self.bucket_of(occurrences.keys),
            block.number,
            gram=ngram_bytes,
            count=counts,
        )

    def count_tokens(self, block: Block) -> pa.Table:
        occurrences = _tokens(_normalize_texts(block))
        counts = occurrences.training_counts(block)
        return pack(
            self.bucket_of(occurrences.keys),
            block.number,
            token=occurrences.keys,
            count=counts,
        )

    def sum_grams(self, inbox: pa.Table) -> pa.Table:
        ngrams, counts = _sum_by_key(
            self._unpack_grams(inbox), unpack_field(inbox, "count", np.uint32)
        )
        return pa.table({"gram": ngrams, "count": counts})

    def look_up(self, inbox: pa.Table, log_prob_table: pa.Table) -> pa.Table:
        query_ngrams = self._unpack_grams(inbox)
        log_probs = _lookup_or_zero(
            log_prob_table["gram"].to_numpy(),
            log_prob_table["log"].to_numpy(),
            query_ngrams,
        )
        return build_replies(
            inbox,
            "gram",
            np.dtype((np.uint8, self.order + 1)),
            log_probs.astype(np.float32),
        )

    def score(self, block: Block, inbox: pa.Table) -> pa.Table:
        texts = _normalize_texts(block)
        ngrams = self._grams(texts)
        tokens = _tokens(texts)
        log_probs = gather_replies(self.bucket_of(ngrams.keys), inbox, np.float32)
        token_counts = gather_replies(
            self.bucket_of(tokens.keys), inbox, np.int64, "total"
        )
        return pa.table(
            {
                "doc_id": block.table.column(0).cast(pa.int64()),
                "trained_on": block.table.column(2),
                "n_bytes": Texts.of(texts).sizes + 1,
                "score": ngrams.sum_by_row(log_probs),
                "n_tokens": np.bincount(tokens.rows),
                "n_known": tokens.sum_by_row(token_counts > 0).astype(np.int64),
                "log_counts": tokens.sum_by_row(np.log10(token_counts + 1)),
                "type_share": tokens.sum_by_row(1 / np.maximum(token_counts, 1)),
            }
        )

    def _grams(self, texts: pa.ChunkedArray) -> _Occurrences:
        padded = Texts.of(
            pc.binary_join_element_wise(END_MARKER * self.order, texts, END_MARKER, b"")
        )
        starts = padded.offsets[:-1]
        ends = padded.offsets[1:] - self.order
        keys = padded.integers(">u8")[spans_to_mask(starts, ends, len(padded.data) + 1)]
        keys = keys.astype(np.uint64)
        keys >>= 8 * (7 - self.order)
        keys <<= ROW_BITS
        keys |= np.repeat(np.arange(len(starts), dtype=np.uint16), ends - starts)
        keys.sort()
        rows = keys.astype(np.uint16)
        keys >>= ROW_BITS
        return _Occurrences.of_sorted(keys, rows)

    def _unpack_grams(self, inbox: pa.Table) -> np.ndarray:
        ngram_bytes = unpack_field(inbox, "gram", np.uint8).reshape(-1, self.order + 1)
        return np.pad(ngram_bytes, ((0, 0), (0, 7 - self.order))).view("<i8").ravel()


def _normalize_texts(block: Block) -> pa.ChunkedArray:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(block.strings))
    return pc.binary_join(pc.ascii_split_whitespace(trimmed), " ").cast(pa.binary())


def _tokens(texts: pa.ChunkedArray) -> _Occurrences:
    """Index words by their 64-bit hash, using key zero for each text's end token."""
    words = Words.of(Texts.of(texts))
    keys = np.concatenate([words.hashes, np.zeros(len(texts), np.uint64)])
    rows = np.concatenate([get_segment_ids(words.counts), np.arange(len(texts))])
    order = np.argsort(keys)
    return _Occurrences.of_sorted(keys[order], rows[order])
