"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of its most frequent words. The most frequent
come last, where back-references are cheapest. A text is compressed with every dictionary and
assigned the language with the smallest output, unless the margin over the runner-up is too small.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from farelane.llm import columns
from farelane.llm.runtime import with_computed_columns
from farelane.llm.sampling import sampling_key, sampling_threshold
from farelane.operators.ranking import top_k

UNDETERMINED = "und"

# Limits the number of dictionaries collected to the driver and broadcast to executors.
MAX_LANGUAGES = 500

# Any non-letter ASCII character separates words. Long runs, as in unspaced scripts, are split.
_WORD_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]{1,24}"
_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)

# Softmax temperature: this many extra compressed bytes make a language e times less likely.
_BYTES_PER_NAT = 2.0


def train_dictionaries(
    labelled: DataFrame, sample_docs: int = 1000, dictionary_bytes: int = 64 * 1024
) -> dict[str, bytes]:
    """Train a dictionary for each `lang` in `labelled` from at most `sample_docs` full texts.

    Rows with a null language or no letters are ignored; if no rows remain, the result is empty.
    Sampled texts are deduplicated, and each word is counted once per text.
    """
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.select(
        col("lang").cast("string"), "text", sampling_key().alias("draw")
    )
    lang_counts = valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return {}
    thresholds = [
        lit(entry)
        for lang, n in lang_counts
        for entry in (lang, sampling_threshold(sample_docs, n))
    ]
    presampled = valid_docs.filter(col("draw") < create_map(*thresholds)[col("lang")])
    deduplicated = presampled.groupBy("lang", "text").agg(F.min("draw").alias("draw"))
    sample = top_k(deduplicated, ["draw", "text"], sample_docs, per=["lang"])

    distinct_words = array_distinct(columns.extract_words(lower("text"), _WORD_PATTERN))
    word_counts = (
        sample.withColumn("word", explode(distinct_words))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    ranked_words = word_counts.withColumn(
        "depth", F.sum(octet_length("word") + 1).over(frequency_window)
    )
    sorted_words = sort_array(collect_list(struct("depth", "word")), asc=False)["word"]
    vocabularies = (
        ranked_words.filter(col("depth") <= dictionary_bytes)
        .groupBy("lang")
        .agg(sorted_words)
    )
    return {
        lang: " ".join([*words, ""]).encode()
        for lang, words in sorted(vocabularies.collect())
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add the detected language of each full text, based only on its lowercased words.

    `best_language` gives the smallest compressed size, with ties broken by name. `margin` is the
    fraction of bytes it saves over the runner-up, and `score` its normalized likelihood (0 to 1).
    `language` is `best_language`, or `und` if `rejected` because the margin is below `min_margin`.

    If a text has no letters (including null and empty texts) or there are no dictionaries, both
    language columns are `und`, and `margin` and `score` are 0. See the package docstring for the
    handling of null ids, duplicate rows, empty tables and other columns.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    def identify_batch(texts: pa.Array) -> tuple:
        languages = np.array([*broadcast_dicts.value, UNDETERMINED])
        sizes = _compute_compressed_sizes(
            pc.utf8_lower(texts), list(broadcast_dicts.value.values())
        )
        # Pad with two large sentinels so that every text has a best and a second-best size.
        sizes = np.pad(sizes, ((0, 0), (0, 2)), constant_values=2.0**60)
        best_size, second_best_size = np.sort(sizes, axis=1)[:, :2].T
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        is_identifiable = has_letter & bool(broadcast_dicts.value)

        best_index = np.where(is_identifiable, sizes.argmin(axis=1), -1)
        margin = is_identifiable * (1 - best_size / np.maximum(second_best_size, 1))
        score = is_identifiable / np.exp(
            (best_size[:, None] - sizes) / _BYTES_PER_NAT
        ).sum(axis=1)
        rejected = is_identifiable & (margin < min_margin)
        return (
            languages[np.where(rejected, -1, best_index)],
            languages[best_index],
            margin,
            score,
            rejected,
        )

    output_schema = "language string, best_language string, margin double, score double, rejected boolean"
    return with_computed_columns(docs, columns.text(), identify_batch, output_schema)


def _compute_compressed_sizes(
    texts: pa.Array, dictionaries: list[bytes], frame_bytes: int = 4096
) -> np.ndarray:
    """Return the compressed size in bytes of each text under each dictionary.

    Long texts are split into frames; otherwise matches within the text would soon outweigh matches
    against the dictionary.
    """
    rows, frames = [], []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        normalized = b" ".join(text.translate(_NON_ALPHA_TO_SPACE).split())
        for start in range(0, len(normalized), frame_bytes):
            rows.append(row)
            frames.append(b" %b " % normalized[start : start + frame_bytes])
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=frame_bytes,
        dict_size=max(map(len, dictionaries), default=0),
        min_match=4,
    )
    sizes = np.zeros((len(texts), len(dictionaries)))
    for dict_index, content in enumerate(dictionaries):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
        np.add.at(
            sizes[:, dict_index], rows, [len(compress(frame)) for frame in frames]
        )
    return sizes
