"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Both sides hash their word k-grams and keep the minimum of every `w` consecutive hashes. A shared
span of `w + k - 1` words contains `w` complete k-grams, so both sides select the same fingerprint
and no such span is missed. The fingerprints are joined, and each match is extended word by word in
both directions, so the result is exact even with hash collisions.

Everything is a DataFrame expression. Document fingerprints are checked against a Bloom filter of
the benchmark fingerprints in the task that reads the document. Those that pass carry a few words of
context, so extending a match never rereads or shuffles the full text.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline_outer,
    lit,
    pmod,
    regexp_count,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from farelane.llm import columns
from farelane.llm.columns import (
    ngram_hashes,
    let,
    sliding_reduce,
    get_unique_column_name,
)
from farelane.llm.runtime import (
    store,
    materialize_and_count_rows,
    materialize_with_metrics,
)
from farelane.operators.frames import union_all
from farelane.operators.joins import broadcast_or_merge_hint, join_salted

# Runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# A text is under 2**31 bytes, so every word position fits in 30 bits.
_POSITION_MASK = 2**30 - 1

# Maximum number of 64-bit rows in the Bloom filter, regardless of benchmark size. At ten million
# fingerprints the false positive rate is about 5%; the join drops those false positives.
_FILTER_CELLS = 2**20
_BLOOM_FILTER_HASHES = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    max_hit_percent: int = 5,
) -> DataFrame:
    """Flag the words of `docs` in any run of `window` words shared with a `benchmark` item.

    `benchmark` has `item_id` and `text` columns. Matching ignores ASCII case and ASCII punctuation.
    Items shorter than `window` must match in full, and items with no words never match. `gram` is
    the winnowing k-gram size and only affects performance.

    Adds `n_words`, `n_hit`, `hit_words` (maximal spans of zero-based word positions, end exclusive),
    `item_ids` (distinct and sorted; items with a null id match but are not listed) and
    `contaminated`, which is true when at least `max_hit_percent` percent of the words match. Null or
    empty text has no words and is not contaminated. See the package docstring for how null ids,
    duplicate rows, empty tables and other columns are handled.
    """
    overlaps, metrics = materialize_with_metrics(
        _find_benchmark_overlaps(docs, benchmark, window, gram, max_hit_percent),
        entries=F.sum(1 + size("hit_words") + size("item_ids")),
    )
    key_col = get_unique_column_name(docs, "key")
    overlap_col = get_unique_column_name(docs, "found")
    lookup = broadcast_or_merge_hint(
        overlaps.select(struct("*").alias(overlap_col)), metrics["entries"] or 0
    )
    defaults = {"n_hit": 0, "hit_words": [], "item_ids": [], "contaminated": False}
    result_cols = {
        field: coalesce(
            col(overlap_col)[field], lit(value).cast(overlaps.schema[field].dataType)
        )
        for field, value in defaults.items()
    }
    # Compute text-derived columns before the join, so Spark can prune `text` if it is not selected.
    n_words = regexp_count(columns.text(), lit(WORD_PATTERN)).cast("long")
    keyed_docs = docs.withColumns({key_col: _document_key(), "n_words": n_words})
    joined = keyed_docs.join(lookup, col(key_col) == col(overlap_col)["key"], "left")
    return joined.withColumns(result_cols).drop(key_col, overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    max_hit_percent: int = 5,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    key_col = get_unique_column_name(docs, "key")
    overlaps = _find_benchmark_overlaps(docs, benchmark, window, gram, max_hit_percent)
    keys, count = materialize_and_count_rows(
        overlaps.filter("contaminated").select(col("key").alias(key_col))
    )
    return docs.join(
        broadcast_or_merge_hint(keys, count), _document_key() == col(key_col), "anti"
    )


def _find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, max_hit_percent: int
) -> DataFrame:
    """Return one row of overlap results per document `key` with at least one match."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select("item_id", _words()).filter(size("words") > 0)
    items = store(items.withColumn("needed", F.least(size("words"), lit(window))))
    match_lengths = [row.needed for row in items.select("needed").distinct().collect()]
    schemes = _build_winnowing_schemes(match_lengths or [window], window, gram)
    item_fingerprints, count = materialize_and_count_rows(
        _fingerprint_benchmark(items, schemes)
    )

    texts = docs.select(_document_key().alias("key"), _words()).withColumn(
        "n_words", size("words")
    )
    candidates = _add_context(
        _apply_bloom_filter(_winnow_fingerprints(texts, schemes), item_fingerprints),
        schemes,
    )
    matches = _extend_matches(
        join_salted(candidates, item_fingerprints, "fingerprint", count, width=16)
    )
    n_hit = aggregate(
        "hit_words", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return (
        matches.groupBy("key", "n_words")
        .agg(
            collect_set("span").alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit_words", _merge_spans(col("hit_words")))
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated", 100 * col("n_hit") >= max_hit_percent * col("n_words")
        )
    )


@dataclass(frozen=True)
class _WinnowingScheme:
    """Winnowing with k = `gram`, for items that require a match of `least` to `most` words."""

    gram: int
    least: int
    most: int

    def fingerprints(self, words: Column) -> Column:
        """Return the `fingerprint` and `position` of the minimum k-gram per `least`-word window.

        K-grams are ranked by the upper bits of their hashes, with ties going to the leftmost, so a
        window selects the same k-gram regardless of its offset in the text.
        """

        def encode_rank(hash_: Column, position: Column) -> Column:
            return hash_.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

        def select_fingerprints(hashes: Column) -> Column:
            def decode_rank(rank: Column) -> Column:
                pos = rank.bitwiseAND(_POSITION_MASK).cast("int")
                return struct(
                    get(hashes, pos).alias("fingerprint"), pos.alias("position")
                )

            min_ranks = sliding_reduce(
                transform(hashes, encode_rank), self.least - self.gram + 1, F.least
            )
            return transform(array_distinct(min_ranks), decode_rank)

        return let(ngram_hashes(words, self.gram), select_fingerprints)


def _build_winnowing_schemes(
    match_lengths: list[int], window: int, gram: int
) -> list[_WinnowingScheme]:
    """Build one scheme for full windows, one for shorter items and one per length below `gram`."""
    groups = [[n] for n in sorted(match_lengths) if n < gram]
    groups += [
        [n for n in match_lengths if gram <= n < window],
        [window] * (window in match_lengths),
    ]
    return [
        _WinnowingScheme(min(gram, *group), min(group), max(group))
        for group in groups
        if group
    ]


def _words() -> Column:
    return columns.extract_words(
        columns.ascii_lower(columns.text()), WORD_PATTERN
    ).alias("words")


def _document_key() -> Column:
    """Build the document join key. Including the id keeps duplicate texts from forming a hot key."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(columns.MAX_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("version"))


def _winnow_fingerprints(
    texts: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Return one row per fingerprint of `words`, to be passed to `_add_context`.

    Within whole-stage codegen these rows share one `words` array; outside it, each would get a copy.
    Higher-order functions do not support codegen, so they run first. The outer generator stops Spark
    from evaluating them again in an inferred filter on empty arrays.
    """
    fingerprints = concat(*(scheme.fingerprints(col("words")) for scheme in schemes))
    return texts.withColumn("kept", fingerprints).select(
        *texts.columns, inline_outer("kept")
    )


def _add_context(fingerprints: DataFrame, schemes: list[_WinnowingScheme]) -> DataFrame:
    """Replace `words` with the context needed to extend each k-gram to a full window.

    `before` holds the preceding words in reverse order, and `after` starts with the k-gram itself.
    """
    position = col("position")
    lookback = F.least(
        position, lit(max(scheme.most - scheme.gram for scheme in schemes))
    )
    context = {
        "before": reverse(F.slice("words", position - lookback + 1, lookback)),
        "after": F.slice("words", position + 1, max(scheme.most for scheme in schemes)),
    }
    return fingerprints.withColumns(context).drop("words")


def _fingerprint_benchmark(
    items: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Return the benchmark fingerprints with their context words."""
    fingerprints = union_all(
        _winnow_fingerprints(
            items.filter(col("needed").between(scheme.least, scheme.most)), [scheme]
        )
        .transform(_add_context, [scheme])
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        for scheme in schemes
    )
    return fingerprints.drop("position").distinct()


def _apply_bloom_filter(df: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Filter `df` with a blocked Bloom filter of `item_fingerprints`. False positives may remain."""

    def bit_mask(seed: int) -> Column:
        bit_index = pmod(F.hash("fingerprint", lit(seed)), lit(64))
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    cell = pmod("fingerprint", lit(_FILTER_CELLS))
    bits = reduce(
        lambda a, b: a.bitwiseOR(b), map(bit_mask, range(_BLOOM_FILTER_HASHES))
    )
    bloom_filter = item_fingerprints.groupBy(cell.alias("cell")).agg(
        bit_or(bits).alias("bits")
    )
    might_contain = (col("cell") == cell) & (col("bits").bitwiseAND(bits) == bits)
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Extend each candidate in both directions and keep those whose `span` is long enough."""
    start = col("position") - _common_prefix_length("before", "item_before")
    end = col("position") + _common_prefix_length("after", "item_after")
    spans = candidates.withColumn(
        "span", struct(start.alias("start"), end.alias("end"))
    )
    return spans.filter("span.end - span.start >= needed")


def _common_prefix_length(left: str, right: str) -> Column:
    equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(equal, False), False) - 1


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans`.

    Starts and ends are sorted independently; a gap occurs wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda pos, i: (i == size(ends) - 1) | (pos < get(starts, i + 1))
        )
        return zip_with(
            run_starts, run_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    sorted_starts = sort_array(spans["start"])
    sorted_ends = sort_array(spans["end"])
    return let(
        sorted_starts, lambda starts: let(sorted_ends, lambda ends: merge(starts, ends))
    )
