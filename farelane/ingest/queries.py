"""Ingestion queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import Dataset
from farelane.ingest.conform import union_deliveries
from farelane.ingest.positional import load_by_position
from farelane.ingest.zone_csv import seed_from_lines
from farelane.operators.frames import lowercase_column_names
from farelane.schemas import TRIP_RECORD_SCHEMA
from farelane.warehouse import Warehouse


def seed_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the zone lookup from a hand-edited CSV file and return each line's load status."""
    lines_df = Dataset(spark, data_dir).table("zone_csv_lines")
    return seed_from_lines(Warehouse.scratch(spark), lines_df)


def union_drifted_files(
    spark: SparkSession, data_dir: str, next_month: str = "2023-04"
) -> DataFrame:
    """Write the raw records and the next delivery to one table, reconciling schema drift."""
    dataset = Dataset(spark, data_dir)
    combined_df = union_deliveries(
        {"trips_raw": dataset.raw, next_month: dataset.table("trips_delta")}
    )
    return (
        Warehouse.scratch(spark)
        .raw_trips.replace(lowercase_column_names(combined_df))
        .read()
    )


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three deliveries with mismatched numeric types by position and return the report."""
    dataset = Dataset(spark, data_dir)
    deliveries = {
        "trips_delta": dataset.table("trips_delta"),
        "trips_raw": dataset.raw.select(*TRIP_RECORD_SCHEMA.names),
        "trips_text": dataset.table("trips_text").select(*TRIP_RECORD_SCHEMA.names),
    }
    return load_by_position(
        Warehouse.scratch(spark).table("trips_raw"), deliveries
    ).drop("refusal")
