"""Brute-force reference implementations of the exact text operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tokenizers import Tokenizer

from farelane.llm.queries import tokenizer_path
from tests.llm.corpora import Rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def mask_to_spans(mask: list[bool]) -> list[dict]:
    runs = (
        list(run)
        for marked, run in groupby(range(len(mask)), mask.__getitem__)
        if marked
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def duplicate_window_masks(
    rows: list[tuple[int | None, Sequence]], width: int
) -> list[list[bool]]:
    """Return a mask per row of the items in windows that also occur in a row with a smaller id."""
    rows = [(math.inf if doc_id is None else doc_id, items) for doc_id, items in rows]
    first_doc_ids = {}
    for doc_id, items in sorted(rows, key=lambda row: row[0]):
        for window in windows(items, width):
            first_doc_ids.setdefault(window, doc_id)
    masks = [[False] * len(items) for _, items in rows]
    for (doc_id, items), mask in zip(rows, masks):
        for start, window in enumerate(windows(items, width)):
            if first_doc_ids[window] < doc_id:
                mask[start : start + width] = [True] * width
    return masks


def contamination(rows: Rows, benchmark_items: Rows, width: int) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        if item_tokens := tokenize(text):
            for window in windows(item_tokens, min(width, len(item_tokens))):
                item_ids_by_window[window].add(item_id)
    result = []
    for doc_id, text in rows:
        matched_ids = set()
        mask = [False] * len(tokenize(text))
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(windows(tokenize(text), length)):
                if window in item_ids_by_window:
                    mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_window[window]
        is_contaminated = any(mask) and 20 * sum(mask) >= len(mask)
        result.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                mask_to_spans(mask),
                sorted(matched_ids - {None}),
                is_contaminated,
            )
        )
    return result


def shingle_sets(rows: Rows, width: int) -> list[set]:
    documents = [split_words(lower(text)) for _, text in rows]
    return [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in documents
    ]


def jaccard_links(rows: Rows, width: int, threshold: Fraction) -> list[tuple]:
    link_counts = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets(rows, width)), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            link_counts.update((i, j))
    return [(doc_id, link_counts[index]) for index, (doc_id, _) in enumerate(rows)]


def jaccard_classes(rows: Rows, width: int, threshold: Fraction) -> list[tuple]:
    doc_shingles = shingle_sets(rows, width)
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2):
        if labels[i] != labels[j] and (overlap := len(a & b)):
            if overlap >= threshold * (len(a) + len(b) - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    members = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        members[label].append(doc_id)
    return [
        (
            doc_id,
            len(shingles),
            min(set(members[label]) - {None}, default=None),
            len(members[label]),
        )
        for (doc_id, _), shingles, label in zip(rows, doc_shingles, labels)
    ]


def quality_counts(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(windows(tokens, 5))
    repeated_positions = set()
    for start, window in enumerate(windows(tokens, 5)):
        if window_counts[window] > 1:
            repeated_positions.update(range(start, start + 5))
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def ppm_scores(
    training_texts: list[str | None], texts: list[str | None], order: int
) -> list[float]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        return windows(
            b"\xff" * order + " ".join(split_words(lower(text))).encode() + b"\xff",
            order + 1,
        )

    next_byte_counts = defaultdict(Counter)
    for text in training_texts:
        for ngram in extract_ngrams(text):
            for start in range(order + 1):
                next_byte_counts[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram: tuple) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in next_byte_counts[ngram[start:-1]].items()
                if b not in excluded
            }
            if ngram[-1] in counts:
                return (
                    escape_prob
                    * counts[ngram[-1]]
                    / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    counts_per_text = (Counter(extract_ngrams(text)).items() for text in texts)
    return [
        sum(n * math.log10(probability(ngram)) for ngram, n in ngram_counts)
        for ngram_counts in counts_per_text
    ]


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*split_words(lower(text)), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    counts_per_text = (
        [counts[token] for token in [*split_words(lower(text)), None]] for text in texts
    )
    num_training_tokens = counts.total()
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            num_training_tokens,
            sum(math.log10((n + 1) / smoothed_total) for n in token_counts),
        )
        for token_counts in counts_per_text
    ]


def reference_token_ids(name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
