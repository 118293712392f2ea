"""Split a corpus into blocks of a few megabytes, for jobs that compare all pairs of positions.

These jobs have far more keys than documents. Each block pre-aggregates its duplicate keys, then
shuffles one message (a row of packed arrays, or "parcel") to each key bucket. The buckets' replies
are cogrouped with the blocks. A key therefore costs a few bytes instead of a row, and even a hot
key that makes up a third of the corpus is sent to its bucket only once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from farelane.llm.arrays import Texts, to_binary_array, find_runs
from farelane.llm.columns import MAX_ID
from farelane.llm.runtime import (
    BATCH_BYTES,
    get_balanced_slices,
    prepare_workers,
    materialize_with_metrics,
)

# Bits reserved for a row's index within its block, and for a block's index within its task.
ROW_BITS = 16
_SEQUENCE_BITS = 20

_KEYS_PER_BUCKET = 1_500_000


@dataclass(frozen=True)
class Block:
    """A batch of complete corpus rows. The first two columns are the ids and the texts."""

    number: int
    table: pa.Table

    @cached_property
    def ids(self) -> np.ndarray:
        """Each row's `doc_id`, with nulls replaced by `MAX_ID`."""
        return self.table.column(0).cast(pa.int64()).fill_null(MAX_ID).to_numpy()

    @cached_property
    def strings(self) -> pa.ChunkedArray:
        """Each row's text, with nulls replaced by the empty string."""
        return self.table.column(1).cast(pa.string()).fill_null("")

    @cached_property
    def texts(self) -> Texts:
        """The texts as a contiguous byte buffer."""
        return Texts.of(self.strings)

    @property
    def row_numbers(self) -> np.ndarray:
        """Row numbers that are unique across the corpus, even for duplicate rows."""
        return (self.number << ROW_BITS) + np.arange(len(self.table))


@dataclass(frozen=True)
class Corpus:
    """Documents materialized once as compressed blocks. Block numbers survive executor loss."""

    blocks: DataFrame
    schema: StructType
    stored_order: list[int]
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BATCH_BYTES) -> "Corpus":
        """Split each partition of `docs` into blocks, without a shuffle."""
        prepare_workers(docs.sparkSession)
        names = [name.lower() for name in docs.columns]
        leading = [names.index("doc_id"), names.index("text")]
        order = [*leading, *(i for i in range(len(names)) if i not in leading)]
        positional_df = docs.toDF(*(f"c{i}" for i in range(len(names))))
        packed = positional_df.select(*(f"c{i}" for i in order)).mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes),
            "block long, text_bytes long, content binary",
        )
        blocks, metrics = materialize_with_metrics(
            packed, text_bytes=F.sum("text_bytes")
        )
        return cls(
            blocks.select("block", "content"),
            docs.schema,
            order,
            metrics["text_bytes"] or 0,
        )

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, content in zip(*batch.columns):
                    yield from func(_unpack_block(number, content)).to_batches()

        return self.blocks.mapInArrow(map_blocks, schema)

    def receive(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
        *parcels: DataFrame,
    ) -> DataFrame:
        """Cogroup each block with its messages in `parcels` and apply `func` to the pair."""

        def process_cogroup(block_row: pa.Table, messages: pa.Table) -> pa.Table:
            (number,), (content,) = block_row["block"], block_row["content"]
            return func(_unpack_block(number, content), messages)

        all_messages = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), parcels
        )
        cogrouped = self.blocks.groupBy("block").cogroup(all_messages.groupBy("to"))
        return cogrouped.applyInArrow(process_cogroup, schema)

    def extend(
        self,
        compute: Callable[[Block, pa.Table], tuple],
        added_schema: str,
        *parcels: DataFrame,
    ) -> DataFrame:
        """Return the documents with the `added_schema` columns, built per block by `compute`."""
        added = StructType.fromDDL(added_schema)
        retained = [
            i
            for i, name in enumerate(self.schema.names)
            if name.lower() not in added.names
        ]
        stored_indices = [self.stored_order.index(i) for i in retained]

        def append_columns(block: Block, messages: pa.Table) -> list:
            return [
                *block.table.select(stored_indices).columns,
                *compute(block, messages),
            ]

        return self._rebuild(
            append_columns, [*(self.schema[i] for i in retained), *added], *parcels
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the documents whose row number is not in the `row` column of `rows`."""
        stored_indices = np.argsort(self.stored_order).tolist()

        def drop_rows(block: Block, messages: pa.Table) -> list:
            keep_mask = ~np.isin(block.row_numbers, messages["row"].to_numpy())
            return block.table.select(stored_indices).filter(keep_mask).columns

        deletions = rows.select(shiftright("row", ROW_BITS).alias("to"), "row")
        return self._rebuild(drop_rows, self.schema.fields, deletions)

    def _rebuild(
        self, build_columns: Callable, fields: list[StructField], *parcels: DataFrame
    ) -> DataFrame:
        """Call `receive`, matching output columns to `fields` by position instead of by name."""
        positional_schema = StructType(
            [StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
        )
        arrow_schema = to_arrow_schema(positional_schema)

        def build_table(block: Block, messages: pa.Table) -> pa.Table:
            return pa.table(build_columns(block, messages), arrow_schema.names).cast(
                arrow_schema
            )

        return self.receive(build_table, positional_schema, *parcels).toDF(
            *(f.name for f in fields)
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    partition_id = TaskContext.get().partitionId()
    for sequence, batch in enumerate(_split_batches(batches, block_bytes)):
        content = pa.BufferOutputStream()
        with pa.ipc.new_stream(content, batch.schema, options=options) as writer:
            writer.write(batch)
        yield pa.record_batch(
            {
                "block": [partition_id << _SEQUENCE_BITS | sequence],
                "text_bytes": [len(Texts.of(batch.column(1)).data)],
                "content": [content.getvalue().to_pybytes()],
            }
        )


def _split_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in get_balanced_slices(
            Texts.of(batch.column(1)).sizes, block_bytes
        ):
            for offset in range(start, stop, 1 << ROW_BITS):
                yield batch[offset : min(stop, offset + (1 << ROW_BITS))]


def _unpack_block(number: pa.Scalar, content: pa.Scalar) -> Block:
    # Release memory Arrow pooled for the previous block; numpy's separate allocator cannot reuse it.
    pa.default_memory_pool().release_unused()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    stream = pa.ipc.open_stream(content.as_buffer(), options=options)
    return Block(number.as_py(), stream.read_all())


def build_message_schema(*fields: str) -> str:
    """Return the DDL schema for messages with the given packed array fields."""
    return ", ".join(["to long", "sender long", *(f"{name} binary" for name in fields)])


def pack(to: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Pack the arrays into one message per distinct recipient in `to`, preserving entry order."""
    order = np.argsort(to, kind="stable")
    starts, _ = find_runs(to[order])
    offsets = np.append(starts, len(to))
    headers = {
        "to": to[order[starts]].astype(np.int64),
        "sender": np.full(len(starts), sender),
    }
    payloads = {
        name: to_binary_array(values[order], offsets) for name, values in fields.items()
    }
    return pa.table(headers | payloads)


def unpack_field(parcels: pa.Table, field: str, dtype: np.dtype | type) -> np.ndarray:
    """Unpack `field` from all messages into one array, in message order."""
    return Texts.of(parcels[field]).data.view(dtype)


def transcode_field(
    parcels: pa.Table, field: str, codec: Callable[[bytes], bytes]
) -> pa.Table:
    """Compress or decompress `field` in each message using `codec`."""
    transcoded = pa.array(
        [codec(payload) for payload in parcels[field].to_pylist()], pa.binary()
    )
    return parcels.set_column(parcels.column_names.index(field), field, transcoded)


def get_senders(parcels: pa.Table, field: str, dtype: np.dtype | type) -> np.ndarray:
    """Return the sender of each entry of `unpack_field(parcels, field, dtype)`."""
    entry_counts = (
        pc.binary_length(parcels[field]).to_numpy() // np.dtype(dtype).itemsize
    )
    return np.repeat(parcels["sender"].to_numpy(), entry_counts)


def build_replies(
    parcels: pa.Table, field: str, dtype: np.dtype | type, answers: np.ndarray
) -> pa.Table:
    """Build replies with one `answer` per entry of `unpack_field(parcels, field, dtype)`."""
    return pack(
        get_senders(parcels, field, dtype), parcels["to"][0].as_py(), answer=answers
    )


def process_requests(
    requests: DataFrame, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `handler` to each bucket's requests and return its replies (see `build_replies`)."""
    return requests.groupBy("to").applyInArrow(
        lambda group: handler(group), build_message_schema("answer")
    )


def gather_replies(
    to: np.ndarray, replies: pa.Table, dtype: type, field: str = "answer"
) -> np.ndarray:
    """Return the replies to the entries packed for `to`, in the original entry order."""
    answers = np.empty(len(to), dtype)
    answers[np.argsort(to, kind="stable")] = unpack_field(
        replies.sort_by("sender"), field, dtype
    )
    return answers


def bucket_count(num_keys: int, keys_per_bucket: int = _KEYS_PER_BUCKET) -> int:
    """Return the number of buckets needed for each to fit in a Python worker's memory."""
    return num_keys // keys_per_bucket + 1


def bucket_of(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket by its upper 32 bits. Hashes must be well mixed."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int64)


@dataclass(frozen=True)
class DistributedHashCounter:
    """Counts hashes across a corpus and reports to each block which of its hashes are duplicated.

    Only 32 bits of a hash are compared within its bucket, so collisions may inflate a count. Counts
    are never underestimated and are consistent across blocks.
    """

    buckets: int

    SCHEMA = build_message_schema("key", "count", "marked")

    def ask(
        self, block: Block, hashes: np.ndarray, marked: np.ndarray | None = None
    ) -> pa.Table:
        """Build count requests. With `marked`, only hashes marked in some block get a reply."""
        keys = self._keys(hashes)
        distinct, counts = np.unique(keys, return_counts=True)
        is_marked = np.full(len(distinct), marked is None)
        if marked is not None:
            is_marked[np.searchsorted(distinct, keys[marked])] = True
        key = distinct.astype(np.uint32)
        count = counts.astype(np.uint32)
        return pack(
            distinct >> 32, block.number, key=key, count=count, marked=is_marked
        )

    def repeats(self, requests: DataFrame) -> tuple[DataFrame, int]:
        """Return materialized per-block replies for duplicate hashes, and their total occurrences."""
        schema = f"{build_message_schema('key', 'total')}, occurrences long"
        replies = requests.groupBy("to").applyInArrow(_count_bucket, schema)
        replies, metrics = materialize_with_metrics(
            replies, occurrences=F.sum("occurrences")
        )
        return replies.drop("occurrences"), metrics["occurrences"] or 0

    def totals(self, messages: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each of a block's hashes, or 1 if it got no reply."""
        replies = messages.filter(messages["key"].is_valid())
        keys = get_senders(replies, "key", np.uint32) << 32 | unpack_field(
            replies, "key", np.uint32
        )
        indices = (
            pc.index_in(self._keys(hashes), pa.array(keys)).fill_null(-1).to_numpy()
        )
        return np.append(unpack_field(replies, "total", np.int64), 1)[indices]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return bucket_of(hashes, self.buckets) << 32 | hashes.astype(np.uint32)


def _count_bucket(parcels: pa.Table) -> pa.Table:
    keys = unpack_field(parcels, "key", np.uint32)
    counts = unpack_field(parcels, "count", np.uint32)
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    marked = np.logical_or.reduceat(
        unpack_field(parcels, "marked", np.bool_)[order], starts
    )
    needs_reply = marked & (totals > 1)
    entries = order[np.repeat(needs_reply, lengths)]
    to = get_senders(parcels, "key", np.uint32)[entries]
    total = totals[needs_reply].repeat(lengths[needs_reply])
    replies = pack(to, parcels["to"][0].as_py(), key=keys[entries], total=total)
    occurrences = np.bincount(
        np.searchsorted(replies["to"].to_numpy(), to), counts[entries]
    )
    return replies.append_column("occurrences", pa.array(occurrences.astype(np.int64)))
