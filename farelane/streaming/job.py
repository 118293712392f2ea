"""Shared source readers, checkpointing and startup logic for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from farelane.ingest.conform import conform_to_raw_schema
from farelane.ingest.deliveries import DeliveryFolder
from farelane.schemas import RAW_TRIPS_SCHEMA, TRIP_RECORD_SCHEMA
from farelane.sources.scratch import scratch_scope
from farelane.sources.tables import Table
from farelane.warehouse import Warehouse


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming reader that discovers new files recursively."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    # A delivery may have been written long before it is moved here, so never skip files by age.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_records(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw records from the Parquet files that `land_records` writes under `folder`.

    A null `source_month` fails the stream. Leave `files_per_batch` unset for jobs that validate
    whole deliveries, or a delivery may be split across batches.
    """
    records = (
        file_stream_reader(spark, files_per_batch)
        .schema(RAW_TRIPS_SCHEMA)
        .parquet(folder)
    )
    error_message = concat(
        "_metadata.file_path", lit(" has a record without a source_month")
    )
    source_month = coalesce("source_month", raise_error(error_message)).alias(
        "source_month"
    )
    return records.select(*TRIP_RECORD_SCHEMA.names, source_month)


def land_records(landing: DeliveryFolder, month: str, delivery_df: DataFrame) -> None:
    """Conform a delivery in any supported schema and land it for `read_records` to read."""
    landing.land(month, conform_to_raw_schema(month, delivery_df))


class TableOwnershipError(RuntimeError):
    """Raised when a stream that must be a table's only source finds that another job built it."""


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs on a stream of raw records. Checkpoints are stored with the tables."""

    name: ClassVar[str]
    warehouse: Warehouse

    def catch_up(self, records: DataFrame) -> None:
        """Process all records that have arrived since the last run, then stop."""
        self.run(records)

    def run(self, records: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the job and block until it terminates."""
        self.start(records, trigger_interval).awaitTermination()

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start in the background. With an interval such as `5 minutes` the job keeps running."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_path = self.warehouse.path(f"streams/{self.name}/checkpoint")
        return (
            self.writer(records)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_path)
        )

    def own_table(self, name: str, *partition_by: str) -> Table:
        """Return a private state table, tied to this job's checkpoint and stored next to it."""
        return self.warehouse.table(f"streams/{self.name}/{name}", *partition_by)

    def claim(self, table: Table) -> Table:
        """Register this job as the owner of `table` and return the table.

        Raises `TableOwnershipError` if another job built it, to avoid overwriting that job's trips.
        """
        claims = self.warehouse.journal(f"streams/{self.name}/claims")
        relative_path = table.path.removeprefix(self.warehouse.root)
        if all(entry["table"] != relative_path for entry in claims.newest_first()):
            if table.exists():
                raise TableOwnershipError(
                    f"the stream {self.name} did not create {table.path}; "
                    "the stream named warehouse keeps built marts current"
                )
            claims.record(table=relative_path)
        return table

    @abstractmethod
    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return the stream writer for this job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output of all batches processed so far from the job's tables."""


class ForeachBatchJob(StreamJob):
    """A job that updates its tables with batch operations through `foreachBatch`.

    Scratch folders are deleted after each batch, so state for later batches must go in a table.
    """

    def prepare(self, records: DataFrame) -> DataFrame:
        """Filter and project the stream. Later, per-batch filters are not pushed to the scan."""
        return records

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch. Must be idempotent, as Spark replays the last one after a failure."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                self.process(batch_df, batch_id)

        return self.prepare(records).writeStream.foreachBatch(process_with_cleanup)


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append to a table partitioned by `batch_id`, so that a replay overwrites its own rows."""
    table.replace_partition(
        batch_id, df.withColumn("batch_id", lit(batch_id).cast("long"))
    )
