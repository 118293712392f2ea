"""Tests for BPE and the token store against the reference tokenizer libraries."""

import random
import struct
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
import zstandard

from farelane.llm import bpe
from farelane.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_path
from farelane.llm.token_store import read_token_store, write_token_store
from farelane.llm.tokenizer import Encoder
from farelane.session import shuffle_partitions
from tests.compare import assert_same_rows
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpora import create_docs_df, edge_case_rows, generate_overlapping_docs


def generate_random_texts(seed: int, num_texts: int) -> list[str]:
    """Generate random texts dense in characters that exercise the pre-tokenization split pattern."""
    rng = random.Random(seed)
    parts = [*"   \n\t\r\x1c\x85  　'sta1٣.!é山🙂\x00", "'ll", " the", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(num_texts)]


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_bpe_matches_tiktoken_and_round_trips(spark):
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(RANKS_FILE))
    rows = edge_case_rows() + list(enumerate(generate_random_texts(1, 3000)))
    result_df = bpe.decode(
        bpe.encode(create_docs_df(spark, rows), vocabulary), vocabulary
    )
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert_same_rows(
        result_df, [(n, t, encode(t or ""), (t or "").encode()) for n, t in rows]
    )


@pytest.mark.parametrize("seed", range(4))
def test_bpe_merge_order_matches_tiktoken_when_token_outranks_its_parts(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(50)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = [
        "".join(rng.choices("ab", k=size)) for size in [*range(60), 511, 512, 513, 3000]
    ]
    expected = build_tiktoken_encoding(vocabulary).encode_ordinary_batch(texts)
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_decoding_skips_nulls(spark):
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    token_ids_df = spark.sql(
        "SELECT * FROM VALUES (array(104, NULL, 195)), (NULL) AS t(token_ids)"
    )
    assert_same_rows(
        bpe.decode(token_ids_df, vocabulary).select("decoded"), [(b"h\xc3",), (b"",)]
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("farelane.llm.tokenizer._CACHE_BYTES", 100_000)
    encoder = Encoder(tokenizer_path(name))
    for seed in range(4):
        texts = generate_random_texts(seed, 1000)
        expected = [
            struct.pack(f"<{len(ids)}H", *ids)
            for ids in reference_token_ids(name, texts)
        ]
        assert encoder.encode(pa.array(texts)) == expected


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write a multi-shard token store and return its directory and expected rows."""
    store_dir = tmp_path_factory.mktemp("tokens") / "the 100% store"
    rows = edge_case_rows() + generate_overlapping_docs(12, 300, 20)
    path = tokenizer_path(TOKENIZER_FILE)
    write_token_store(
        create_docs_df(spark, rows), str(store_dir), path, end_id=7, shard_bytes=4000
    )
    rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )
    token_ids = [
        [*ids, 7]
        for ids in reference_token_ids(TOKENIZER_FILE, [text or "" for _, text in rows])
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    return store_dir, [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]


def test_store_round_trips_in_doc_id_order(spark, stored):
    store_dir, expected = stored
    assert len(list(store_dir.glob("shards/*.bin"))) > 2
    assert_same_rows(read_token_store(spark, str(store_dir)), expected)


def test_store_read_is_partitioned_into_contiguous_ranges(spark, stored):
    partitions_df = read_token_store(spark, str(stored[0])).selectExpr(
        "start", "spark_partition_id()"
    )
    partition_ids = [
        partition_id for _, partition_id in sorted(partitions_df.collect())
    ]
    assert partition_ids == sorted(partition_ids) and len(
        set(partition_ids)
    ) == shuffle_partitions(spark)


def test_store_supports_random_access_by_document_offset(spark, stored):
    store_dir, expected = stored
    expected_row = next(row for row in expected if row[0] == 2**40)
    assert_same_rows(
        read_token_store(spark, str(store_dir), f"doc_id = {2**40}"), [expected_row]
    )

    entry = (
        spark.read.parquet(str(store_dir / "index")).filter(f"doc_id = {2**40}").first()
    )
    compressed = (store_dir / "shards" / entry.shard).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zstd").read_bytes()
    )
    serialized = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert dictionary.dict_id() and serialized == struct.pack(
        f"<{expected_row[2]}H", *expected_row[3]
    )


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    docs_df = create_docs_df(spark, [(1, "hi")])
    args = docs_df, str(tmp_path / "store"), tokenizer_path(TOKENIZER_FILE), 0
    write_token_store(*args)
    with pytest.raises(FileExistsError):
        write_token_store(*args)
    (tmp_path / "store" / "dictionary.zstd").write_bytes(
        b"deliberately corrupted for the test"
    )
    with pytest.raises(ValueError, match="another dictionary"):
        read_token_store(spark, str(tmp_path / "store"))
