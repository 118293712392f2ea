"""Quality rules with thresholds calibrated to bound the false rejection rate.

Each rule rejects documents above a threshold on one metric. Documents labelled good form the
holdout set: a threshold is certified if an exact binomial test shows that its false rejection rate
is within the rule's risk budget. A rule's thresholds are nested, so testing them from loose to
strict needs no multiple-testing correction; a Bonferroni correction is applied across rules and
strata. Any certified threshold preserves the guarantee, and documents labelled bad are used to
select among them (Learn then Test; Angelopoulos et al., 2021).

All logic uses DataFrame expressions, and calibration runs on histograms of all labelled rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    exp,
    explode,
    expm1,
    floor,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farelane.llm import columns
from farelane.llm.columns import (
    ngram_hashes,
    let,
    get_unique_column_name,
    expand_struct,
)
from farelane.llm.runtime import store, materialize_and_count_rows
from farelane.operators.joins import broadcast_or_merge_hint

SYMBOL_PATTERN = "[#*$%&|<>]"

# Base rules: a document always fails if it has too few words or too many in repeated n-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Each calibrated rule limits the ratio of two metric columns: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "stutter": ("n_stutter_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "word_length": ("word_chars", "n_words"),
}

# Candidate thresholds are evenly spaced in log(1 + ratio), which bounds the histogram size.
_BINS_PER_UNIT = 200


def measure(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules and the `base_failed` flag.

    Words are delimited by ASCII whitespace; `n_words` counts them and `word_chars` counts their
    code points. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier
    line. `n_repeat_words` counts words in repeated 5-grams, and `n_stutter_words` counts words
    equal to the previous word. `n_symbols` and `n_capitals` are character counts.

    Null or empty text gets zero for every metric and fails. See the package docstring for the
    handling of null ids, duplicate rows, empty tables and extra columns.
    """
    text = columns.text()

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                ngram_hashes(words, REPEAT_WINDOW), _count_words_in_repeated_ngrams
            ),
            "n_lines": size(lines),
            "n_stutter_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN)
    )
    metrics = let(
        columns.extract_words(text),
        lambda w: let(non_blank_lines, lambda lines: build_metrics(w, lines)),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return expand_struct(docs, metrics).withColumn("base_failed", base_failed)


def _count_words_in_repeated_ngrams(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to make duplicates adjacent."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            adjacent_hashes = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return ngram["hash"].isin(*adjacent_hashes)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(REPEAT_WINDOW))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(
        hashes, lambda hash_, pos: struct(hash_.alias("hash"), pos.alias("at"))
    )
    has_duplicates = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_duplicates,
        let(let(sort_array(ngrams), find_duplicate_positions), count_covered_words),
    ).otherwise(0)


def calibrate_thresholds(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
    rejection_cost: float = 10.0,
) -> DataFrame:
    """Calibrate per-stratum rule thresholds on the labelled documents in `metrics_df`.

    `labels` has `doc_id` and `quality` (1 good, 0 bad). Null labels and ids are ignored, and an id
    with conflicting labels counts as good. With probability `confidence`, simultaneously across all
    strata, the combined rules reject at most `max_false_rejection` of the good documents that pass
    the base rules, provided the labelled documents are a random sample. Within that bound, a
    threshold is used only if it rejects more than `rejection_cost` bad documents per good document
    rejected. Ties go to the loosest threshold.

    Returns `stratum`, `rule`, `cutoff` (null disables the rule), `n_good`, `good_rejected` and
    `bad_rejected`. Rows with a null stratum are calibrated on the whole corpus. They are the
    fallback for documents without a stratum and for strata with too few labels to certify any
    threshold, which are omitted from the result. With too few labels overall, the result is empty.
    """
    risk = max_false_rejection / len(RULES)
    histograms = store(_build_histograms(metrics_df, labels, stratum))
    min_holdout_size = math.log((1 - confidence) / len(RULES)) / math.log1p(-risk)
    holdouts = histograms.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"))
    holdouts, num_tests = materialize_and_count_rows(
        holdouts.filter(col("n_good") >= min_holdout_size)
    )
    max_failures = max_allowed_failures(
        col("n_good"), risk, (1 - confidence) / max(num_tests, 1)
    )
    holdouts = expand_struct(holdouts, struct(max_failures.alias("allowed"))).filter(
        "allowed >= 0"
    )

    window_spec = Window.partitionBy("stratum", "rule").orderBy(desc("step"))
    # To reject a bin and all above it, place the threshold midway to the next lower non-empty bin.
    next_bin = lead("step").over(window_spec)
    candidates = histograms.select(
        struct("stratum", "rule").alias("test"),
        expm1(floor((col("step") + next_bin) / 2) / _BINS_PER_UNIT).alias("cutoff"),
        F.sum("good").over(window_spec).alias("good_rejected"),
        F.sum("bad").over(window_spec).alias("bad_rejected"),
    )
    gain = col("bad_rejected") - rejection_cost * col("good_rejected")
    is_eligible = (
        (col("good_rejected") <= col("allowed"))
        & (gain > 0)
        & col("cutoff").isNotNull()
    )
    candidate = struct(gain.alias("gain"), "cutoff", "good_rejected", "bad_rejected")
    return (
        candidates.join(holdouts, col("test") == struct("stratum", "rule"))
        .groupBy("stratum", "rule", "n_good")
        .agg(F.max(when(is_eligible, candidate)).alias("best"))
        .select("stratum", "rule", "n_good", "best.*")
        .drop("gain")
        .fillna(0, ["good_rejected", "bad_rejected"])
    )


def max_allowed_failures(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if none exists.

    Requires `alpha` < 1/2. With at most k failures, the exact upper confidence bound on the failure
    rate is at most `risk`.
    """

    def add_term(state: Column, k: Column) -> Column:
        tail = state["tail"] + exp(state["log_term"])
        log_ratio = log((trials - k) / (k + 1)) + math.log(risk / (1 - risk))
        allowed = when(tail <= alpha, k).otherwise(state["allowed"])
        return build_state(state["log_term"] + log_ratio, tail, allowed)

    def build_state(log_term: Column, tail: Column, allowed: Column) -> Column:
        return struct(
            log_term.alias("log_term"), tail.alias("tail"), allowed.alias("allowed")
        )

    initial_state = build_state(
        trials * math.log1p(-risk), lit(0.0), lit(-1).cast("long")
    )
    failure_counts = sequence(lit(0).cast("long"), floor(trials * risk))
    return aggregate(failure_counts, initial_state, add_term)["allowed"]


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return col(numerator) / greatest(col(denominator), lit(1))


def _build_histograms(
    metrics_df: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """Count labelled documents by stratum, rule and ratio bin, with totals under a null stratum."""
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("quality").alias("quality"))
    bin_cols = [
        ceil(log1p(_rule_ratio(rule)) * _BINS_PER_UNIT).alias(rule) for rule in RULES
    ]
    strata = array_distinct(array(col(stratum).cast("string"), lit(None)))
    return (
        metrics_df.filter("NOT base_failed")
        .select("doc_id", strata.alias("strata"), *bin_cols)
        .join(doc_labels, "doc_id")
        .withColumn("stratum", explode("strata"))
        .unpivot(["stratum", "quality"], list(RULES), "rule", "step")
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("quality").alias("good"), F.sum(1 - col("quality")).alias("bad"))
    )


def judge(
    metrics_df: DataFrame, thresholds_df: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add `failed_rules` (the rules whose ratio exceeds the threshold) and the `kept` flag.

    A document is kept if it passes both the calibrated and base rules. A ratio equal to the
    threshold passes.
    """
    by_stratum, num_strata = materialize_and_count_rows(
        thresholds_df.groupBy("stratum").agg(
            map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
        )
    )
    global_rows = by_stratum.filter("stratum IS NULL").collect()
    global_thresholds = global_rows[0].cutoffs if global_rows else {}
    lookup_col = get_unique_column_name(metrics_df, "limits")
    lookup_df = broadcast_or_merge_hint(
        by_stratum.select(struct("*").alias(lookup_col)), num_strata, width=8
    )
    stratum_entry = col(lookup_col)

    def check_rule(rule: str) -> Column:
        fallback = lit(global_thresholds.get(rule)).cast("double")
        threshold = when(stratum_entry.isNull(), fallback).otherwise(
            stratum_entry["cutoffs"][rule]
        )
        return when(_rule_ratio(rule) > threshold, rule)

    return (
        metrics_df.join(
            lookup_df, col(stratum).cast("string") == stratum_entry["stratum"], "left"
        )
        .withColumn("failed_rules", array_compact(array(*map(check_rule, RULES))))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(lookup_col)
    )


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options: float
) -> DataFrame:
    """Compute metrics once, calibrate thresholds on the labelled documents, and apply the rules.

    `options` are passed to `calibrate_thresholds`. The result is built from a materialized table
    and includes all columns of `docs` except `text`.
    """
    metrics_df = store(measure(docs).drop("text"))
    return judge(
        metrics_df,
        calibrate_thresholds(metrics_df, labels, stratum, **options),
        stratum,
    )


def drop_rejected(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options: float
) -> DataFrame:
    """Return the rows of `docs` that pass `apply_quality_rules`, unchanged."""
    wrapped_df = docs.select(
        "doc_id", "text", col(stratum).alias("group"), struct("*").alias("row")
    )
    return (
        apply_quality_rules(wrapped_df, labels, "group", **options)
        .filter("kept")
        .select("row.*")
    )
