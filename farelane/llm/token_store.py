"""Binary storage for token ids with random access to individual documents.

Each document is a separate zstandard frame. Such short frames compress poorly on their own, so they
share a dictionary trained on serialized id arrays. A store is a folder containing:

- `dictionary.zstd`: the shared dictionary.
- `shards/*.bin`: a header (`FLTOK1`, bytes per id as 16 bits, and the dictionary's SHA-256)
  followed by frames of little-endian ids. Documents are sorted by id across shards in name order.
- `index/`: Parquet with each document's `shard`, `offset`, `length`, `start` and `n_tokens`.
- `manifest.json`: written last, marking the store as complete.

Each task attempt writes its own shards. Only shards referenced by the committed index belong to the
store, so a lost executor at worst leaves an orphan file that is never read.
"""

import hashlib
import io
import json
import struct
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from farelane.llm import columns
from farelane.llm.arrays import Texts, to_list_array, sizes_to_offsets
from farelane.llm.runtime import (
    BATCH_BYTES,
    get_balanced_slices,
    prepare_workers,
    materialize_and_count_rows,
    materialize_with_metrics,
)
from farelane.llm.sampling import presample_documents
from farelane.llm.tokenizer import Encoder
from farelane.operators.joins import broadcast_or_merge_hint
from farelane.session import shuffle_partitions
from farelane.sources.files import FileSystemClient

_HEADER = struct.Struct("<6sH32s")
_MAGIC = b"FLTOK1"

# The dictionary targets documents up to this size. With the row limit, this caps the sample size.
_SHORT_TEXT_BYTES = 16 * 1024

_INDEX_ENTRY_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("shard", pa.string())]
    + [(name, pa.int64()) for name in ("offset", "length", "start", "n_tokens")]
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    sample_docs: int = 2000,
    dictionary_bytes: int = 110 * 1024,
    shard_bytes: int = 512 * 1024 * 1024,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write a store to `folder`.

    `folder` must not exist yet, and must be a path or URI accessible to both Spark and `pyarrow.fs`
    from every node. The dictionary is trained on at most `sample_docs` short documents.

    Null or empty text is stored as just `end_id`. Null ids sort last, rows with the same id are
    ordered by text, and duplicate rows are preserved. Other columns are ignored. An empty table
    produces an empty store.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(docs.sparkSession)
    encoder = Encoder(tokenizer_file)
    if fs.exists(folder):
        raise FileExistsError(folder)
    prepare_workers(spark)
    folder = fs.qualified(folder)
    end_bytes = np.array([end_id], encoder.dtype).tobytes()
    text_df = docs.select(col("doc_id").cast("long"), columns.text().alias("text"))

    short_df = text_df.filter(octet_length("text") <= _SHORT_TEXT_BYTES)
    sample = (
        presample_documents(short_df, sample_docs)
        .orderBy("draw")
        .limit(sample_docs)
        .toArrow()["text"]
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    dictionary = _train_dictionary(
        [ids + end_bytes for ids in encoder.encode(sample)], dictionary_bytes
    )
    digest = hashlib.sha256(dictionary).digest()
    fs.make_folder(f"{folder}/shards")
    with _open_output_stream(f"{folder}/dictionary.zstd") as stream:
        stream.write(dictionary)
    header = _HEADER.pack(_MAGIC, encoder.dtype.itemsize, digest)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with _ShardWriter(f"{folder}/shards", header, shard_bytes) as writer:
            for batch in batches:
                for start, stop in get_balanced_slices(
                    Texts.of(batch["text"]).sizes, BATCH_BYTES
                ):
                    doc_ids, texts = batch[start:stop].columns
                    arrays = (
                        array + end_bytes
                        for array in broadcast_encoder.value.encode(texts)
                    )
                    entries = [
                        writer.add(
                            doc_id,
                            compressor.compress(array),
                            len(array) // len(end_bytes),
                        )
                        for doc_id, array in zip(doc_ids.to_pylist(), arrays)
                    ]
                    yield pa.record_batch(
                        list(map(list, zip(*entries))), schema=_INDEX_ENTRY_SCHEMA
                    )

    id_order = col("doc_id").asc_nulls_last()
    sorted_df = text_df.repartitionByRange(id_order).sortWithinPartitions(
        id_order, "text"
    )
    entries, metrics = materialize_with_metrics(
        sorted_df.mapInArrow(
            write_shards,
            "doc_id long, shard string, offset long, length long, start long, n_tokens long",
        ),
        documents=count("*"),
        tokens=coalesce(F.sum("n_tokens"), lit(0)),
    )
    _with_global_offsets(entries).write.parquet(f"{folder}/index")
    manifest = {
        "id_bytes": encoder.dtype.itemsize,
        "end_id": end_id,
        "dictionary_sha256": digest.hex(),
        "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
    }
    fs.create_text(f"{folder}/manifest.json", json.dumps(manifest | metrics, indent=2))


def read_token_store(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `where` is a predicate on the index, such as `doc_id = 7`, and only matching frames are read.
    Raises an error if the dictionary or a shard does not belong to the store, or if a frame fails
    its checksum.
    """
    prepare_workers(spark)
    folder = FileSystemClient(spark).qualified(folder)
    manifest = json.loads(FileSystemClient(spark).read_text(f"{folder}/manifest.json"))
    with _open_input_file(f"{folder}/dictionary.zstd") as file:
        dictionary = file.read()
    digest = hashlib.sha256(dictionary).digest()
    if digest.hex() != manifest["dictionary_sha256"]:
        raise ValueError(f"{folder} was written with another dictionary")
    header = _HEADER.pack(_MAGIC, manifest["id_bytes"], digest)
    dtype = f"<u{manifest['id_bytes']}"

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for batch in batches:
            for start, stop in get_balanced_slices(
                4 * batch["n_tokens"].to_numpy(), BATCH_BYTES
            ):
                entries = batch[start:stop]
                frames = _read_frames(f"{folder}/shards", header, entries)
                arrays = [np.frombuffer(decompress(frame), dtype) for frame in frames]
                counts = np.fromiter(map(len, arrays), np.int64)
                ids = to_list_array(
                    np.concatenate(arrays).astype(np.int32), sizes_to_offsets(counts)
                )
                token_columns = {"n_tokens": counts, "token_ids": ids}
                yield pa.record_batch(
                    {name: entries[name] for name in ("doc_id", "start")}
                    | token_columns
                )

    index_df = spark.read.parquet(f"{folder}/index").filter(where)
    # Index entries are much smaller than their frames, so one input split would overload a task.
    partitioned_df = index_df.repartitionByRange(shuffle_partitions(spark), "start")
    schema = "doc_id long, start long, n_tokens long, token_ids array<int>"
    return partitioned_df.sortWithinPartitions("start").mapInArrow(read_frames, schema)


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there is too little training data."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return (_MAGIC + b"".join(samples))[:size]


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert `start` to a global token offset. The window processes only one row per shard."""
    shard_sizes = entries.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_offsets, num_shards = materialize_and_count_rows(
        shard_sizes.select("shard", preceding_tokens.alias("earlier"))
    )
    joined_df = entries.join(
        broadcast_or_merge_hint(shard_offsets, num_shards, width=2), "shard"
    )
    return joined_df.withColumn("start", col("start") + col("earlier")).select(
        *_INDEX_ENTRY_SCHEMA.names
    )


class _ShardWriter(ExitStack):
    """Appends a task's frames to shards, rolling over to a new shard at the size limit."""

    def __init__(self, folder: str, header: bytes, shard_bytes: int):
        super().__init__()
        self._folder = folder
        self._header = header
        self._shard_bytes = shard_bytes
        self._shards = 0

    def add(self, doc_id: int | None, frame: bytes, n_tokens: int) -> tuple:
        """Write a frame and return its index entry, with `start` relative to the shard."""
        if not self._shards or self._offset >= self._shard_bytes:
            self._start_shard()
        entry = doc_id, self._name, self._offset, len(frame), self._tokens, n_tokens
        self._stream.write(frame)
        self._offset += len(frame)
        self._tokens += n_tokens
        return entry

    def _start_shard(self) -> None:
        self.close()
        partition_id = TaskContext.get().partitionId()
        self._name = f"{partition_id:07d}-{self._shards:05d}-{uuid.uuid4().hex}.bin"
        self._stream = self.enter_context(
            _open_output_stream(f"{self._folder}/{self._name}")
        )
        self._stream.write(self._header)
        self._shards, self._offset, self._tokens = (
            self._shards + 1,
            len(self._header),
            0,
        )


def _read_frames(
    folder: str, header: bytes, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the frame for each index entry, fetching contiguous frames in a single read."""
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    skipped_bytes = (offsets - sizes_to_offsets(lengths)[:-1]).tolist()
    locations = zip(
        entries["shard"].to_pylist(), skipped_bytes, offsets.tolist(), lengths.tolist()
    )
    for shard, shard_locations in groupby(locations, lambda location: location[0]):
        with _open_input_file(f"{folder}/{shard}") as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(
                    f"{shard} was written with another dictionary or format"
                )
            for _, run in groupby(shard_locations, lambda location: location[1]):
                _, _, starts, sizes = zip(*run)
                yield from map(
                    io.BytesIO(file.read_at(sum(sizes), starts[0])).read, sizes
                )


def _open_output_stream(location: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def _open_input_file(location: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not URI-escaped, to an Arrow filesystem and path."""
    scheme, _, path = location.partition(":")
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
