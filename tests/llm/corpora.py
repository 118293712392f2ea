"""Small synthetic corpora for testing the text operators."""

import hashlib
import random
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelane.operators.frames import create_small_df

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi né ru sa ti vö xe zu 山 ß".split()

# Column names the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = "row Fields found key limits kept n_words kept_text held_out score draw c0 a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(2, 5)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def generate_overlapping_docs(seed: int, num_docs: int, max_span_words: int) -> Rows:
    """Generate documents in random id order from spans of a few shared source texts."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed + n, 2 * max_span_words).split() for n in range(3)
    ] + [["la", "di"] * max_span_words]

    def sample_span() -> str:
        start = rng.randrange(max_span_words)
        return " ".join(
            rng.choice(sources)[start : start + rng.randint(1, max_span_words)]
        )

    def generate_document() -> str:
        parts = [
            sample_span(),
            generate_text(rng.getrandbits(32), rng.randrange(max_span_words)),
            sample_span(),
        ]
        return rng.choice([" ", "\n", "  "]).join(rng.sample(parts, rng.randint(1, 3)))

    return [
        (doc_id, generate_document())
        for doc_id in rng.sample(range(-5, 10 * num_docs), num_docs)
    ]


def edge_case_rows() -> Rows:
    """Return edge cases: nulls, blanks, special characters, duplicate rows and ids, very long texts and words."""
    base_text = generate_text(1, 120)
    other_text = generate_text(2, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, base_text),
        (5, base_text),
        (6, base_text),
        (7, other_text),
        (7, f"{generate_text(3, 70)} {other_text}"),
        (None, other_text),
        (None, generate_text(4, 60)),
        (None, generate_text(4, 60)),
        (None, None),
        (
            -8,
            "NUL\x00in it, İ and ΑΣ, no-break space , 🙂 \x1c\x85 <|endoftext|> it's  \n",
        ),
        (9, f"{generate_text(5, 30_000)} {base_text.upper()}"),
        (10, "a" * 20_000),
        (11, "a" * 70),
        (12, "ha " * 3000),
        (2**40, "ha " * 60),
    ]


def create_docs_df(
    spark: SparkSession, rows: Rows, id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of ids and texts with at most three partitions."""
    return create_small_df(spark, rows, f"{id_column} long, text string").coalesce(3)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_tables(data_dir: Path, rows: Rows, benchmark_texts: list[str | None]) -> str:
    """Write the documents (with conflicting column names), labels and benchmark tables as Parquet."""

    def make_cyclic_array(values, dtype):
        return pa.array(islice(cycle(values), len(rows)), dtype)

    ids = [row[0] for row in rows]
    texts = pa.array([row[1] for row in rows], "string")
    placeholder_values = make_cyclic_array([None, "mine", "mine"], "string")
    tables = {
        "documents": {
            "doc_id": pa.array(ids, "int64"),
            "text": texts,
            "n_chars": pc.utf8_length(texts).cast("int64"),
            "seen": make_cyclic_array([0], pa.timestamp("us", "UTC")),
            **dict.fromkeys(
                ["lang", "source", *CONFLICTING_COLUMNS], placeholder_values
            ),
        },
        "labels": {
            "doc_id": pa.array(ids, "int64"),
            "quality": make_cyclic_array([1, 0, None], "int32"),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_texts)), "int64"),
            "text": pa.array(benchmark_texts, "string"),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def sha256(data: str | bytes) -> str:
    """Return the SHA-256 hex digest, matching the format the queries use."""
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()
