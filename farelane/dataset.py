"""Access to a directory of input tables and the models derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelane.models import marts
from farelane.models.enrichment import with_measures
from farelane.models.staging import stage_trips, stage_zones


@dataclass(frozen=True)
class Dataset:
    """Inputs stored as `<folder>/<table>.parquet`. All DataFrames are lazy; nothing is written."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of an input table, which may be a single file or a directory."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def raw(self) -> DataFrame:
        """The raw meter records."""
        return self.table("trips_raw")

    @cached_property
    def lookup(self) -> DataFrame:
        """The raw zone lookup table."""
        return self.table("taxi_zone_lookup")

    @cached_property
    def zones(self) -> DataFrame:
        """The staged zones."""
        return stage_zones(self.lookup)

    @cached_property
    def dimension(self) -> DataFrame:
        """The zone dimension table."""
        return marts.build_zone_dimension(self.zones)

    def trips(self, *details: str) -> DataFrame:
        """Return staged trips with their key, identity and measure columns, plus `details`."""
        return with_measures(stage_trips(self.raw, details))

    def facts(self, *details: str) -> DataFrame:
        """Build the fact table with the detail columns required by `details` (default: all)."""
        return marts.build_trip_facts(
            stage_trips(self.raw, details or marts.FACT_DETAILS), self.zones
        )

    def daily_stats(self, details: Sequence[str] = marts.DAILY_DETAILS) -> DataFrame:
        """Build the daily mart with the metrics available from `details` (default: all)."""
        return marts.daily_stats(self.trips(*details))
