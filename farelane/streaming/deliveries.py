"""A streaming job that incrementally updates an existing warehouse from raw monthly files."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, split

from farelane.ingest.deliveries import DeliveryError, DeliveryFolder
from farelane.maintenance.deliveries import apply_deliveries
from farelane.models.enrichment import pickup_date
from farelane.sources.files import FileSystemClient
from farelane.sources.tables import FILE_LISTING_SCHEMA
from farelane.streaming.job import ForeachBatchJob, file_stream_reader

_MONTH_PATTERN = r"(\d{4}-(?:0[1-9]|1[0-2]))"


def read_arrivals(
    landing: DeliveryFolder, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each new file in `landing`, without reading its contents."""
    reader = file_stream_reader(landing.spark, files_per_batch).format("binaryFile")
    return (
        reader.schema(FILE_LISTING_SCHEMA)
        .load(landing.folder, ignoreMissingFiles=True)
        .select("path")
    )


@dataclass(frozen=True)
class LiveWarehouse(ForeachBatchJob):
    """Loads each delivery from `read_arrivals` into the raw table, fact table and daily mart.

    Schemas vary between deliveries, so the stream carries only paths and each delivery is read
    separately. The month is parsed from the filename. The stream fails if a filename has no month
    or a delivery is missing a required trip column.
    """

    name = "warehouse"
    landing: DeliveryFolder

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fs = FileSystemClient(self.landing.spark)
        path_depth = fs.qualified(self.landing.folder).count("/") + 1
        batch_files = batch.select(split("path", "/")[path_depth]).distinct().collect()
        # A rejected file is replayed after a restart, so skip it if it has since been removed.
        existing_files = {filename for (filename,) in batch_files} & set(
            fs.names(self.landing.folder)
        )
        months = map(self._month_of, sorted(existing_files))
        apply_deliveries(
            self.warehouse, {month: self.landing.read(month) for month in months}
        )

    def result(self) -> DataFrame:
        """Return the daily mart joined with control totals from the fact and raw tables."""
        marts = self.warehouse.live()
        facts_by_day = marts.facts.read().groupBy(col("pickup_date").alias("day"))
        raw_by_day = self.warehouse.raw_trips.read().groupBy(pickup_date().alias("day"))
        fact_totals = facts_by_day.agg(
            count("*").alias("fact_rows"), F.sum("total_amount").alias("fact_revenue")
        )
        raw_totals = raw_by_day.agg(
            count("*").alias("raw_rows"), F.max("source_month").alias("last_delivery")
        )
        return (
            marts.daily_stats.read()
            .join(fact_totals, "day", "full")
            .join(raw_totals, "day", "left")
        )

    def _month_of(self, filename: str) -> str:
        match = re.fullmatch(
            _MONTH_PATTERN.join(map(re.escape, self.landing.pattern.split("{}"))),
            filename,
        )
        if not match:
            raise DeliveryError(
                filename, f"is not named {self.landing.pattern.format('YYYY-MM')}"
            )
        return match[1]
