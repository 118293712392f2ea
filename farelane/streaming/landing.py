"""Streaming jobs that ingest records unchanged, either into one table or split by validity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from farelane.functions.labels import first_matching_label
from farelane.models.staging import broken_rules, is_valid
from farelane.operators.ranking import share_of
from farelane.schemas import PICKUP_TIME, RAW_TRIPS_SCHEMA
from farelane.sources.tables import Table
from farelane.streaming.job import ForeachBatchJob, StreamJob, append_batch


class RawIngest(StreamJob):
    """Appends every record, unchanged, to a raw table using Spark's exactly-once file sink."""

    name = "raw_ingest"

    @property
    def path(self) -> str:
        """The raw table path. Only this job may write here, as reads use the sink's file log."""
        return self.warehouse.path("trips_raw_stream")

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        """Return control totals of the raw table per delivery and pickup date."""
        raw_df = self.warehouse.spark.read.schema(RAW_TRIPS_SCHEMA).parquet(self.path)
        pickup_date = col(PICKUP_TIME).cast("date").alias("pickup_date")
        return raw_df.groupBy("source_month", pickup_date).agg(
            count("*").alias("row_count"),
            F.sum(F.abs("total_amount")).alias("gross_amount"),
        )


class QualityRouter(ForeachBatchJob):
    """Routes each record to the accepted table or, with its first failed rule, to quarantine."""

    name = "quality_routing"

    @property
    def accepted(self) -> Table:
        """The table of valid records, stored unchanged."""
        return self.warehouse.table("accepted_records", "batch_id")

    @property
    def quarantined(self) -> Table:
        """The table of invalid records, stored unchanged with a rejection `reason`."""
        return self.warehouse.table("quarantined_records", "batch_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        labeled_df = batch_df.withColumn(
            "reason", first_matching_label(broken_rules(batch_df.schema))
        )
        append_batch(
            self.accepted, batch_df.filter(is_valid(batch_df.schema)), batch_id
        )
        append_batch(
            self.quarantined, labeled_df.filter(col("reason").isNotNull()), batch_id
        )

    def result(self) -> DataFrame:
        """Return running counts per delivery and outcome, with their share of the delivery."""
        accepted_df = self.accepted.read().withColumn("reason", lit("accepted"))
        return (
            accepted_df.unionByName(self.quarantined.read())
            .groupBy("source_month", col("reason").alias("outcome"))
            .agg(count("*").alias("row_count"))
            .withColumn("share", share_of("row_count", within=["source_month"]))
        )
