"""Queries that run data quality tests, monitors and audits on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import Dataset
from farelane.models.build import write_daily_stats
from farelane.models.marts import DAILY_DETAILS, aggregate_daily_totals
from farelane.models.staging import stage_trips_with_all_details, valid_records
from farelane.quality import drift, monitors, raw_audits
from farelane.quality.suite import check_inputs
from farelane.warehouse import Warehouse


def quality_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality test on the staging models and marts."""
    dataset = Dataset(spark, data_dir)
    return check_inputs(
        Warehouse.scratch(spark), dataset.raw, dataset.lookup
    ).results.drop("model_rows")


def failing_test_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail a data quality test, with their row counts."""
    dataset = Dataset(spark, data_dir)
    return check_inputs(
        Warehouse.scratch(spark), dataset.raw, dataset.lookup
    ).failing_values()


def monitor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stored daily mart is populated, and its latest day."""
    _, freshness_df = monitors.check_freshness(_with_daily_mart(spark, data_dir))
    return freshness_df


def monitor_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether trip volume changed by over 20% on the stored daily mart's latest day."""
    return monitors.run_monitors(_with_daily_mart(spark, data_dir)).volume


def volume_anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume monitor, returning its status for every day."""
    return monitors.compute_volume_history(
        aggregate_daily_totals(Dataset(spark, data_dir).trips())
    )


def zone_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a location's pickups deviate from its prior four-week same-weekday mean."""
    return monitors.detect_zone_volume_anomalies(Dataset(spark, data_dir).trips())


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in which a vendor reported no pickups."""
    return monitors.find_vendor_gaps(Dataset(spark, data_dir).raw)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each delivery and the previous one."""
    return drift.compute_delivery_drift(Dataset(spark, data_dir).raw)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records rejected by cleaning, with reasons, to a quarantine table and read it back."""
    rejected_df = raw_audits.get_rejected_records(Dataset(spark, data_dir).raw)
    return Warehouse.scratch(spark).store("quarantined_trips", rejected_df)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's record count into rejected, duplicate and kept records."""
    return raw_audits.load_reconciliation(Dataset(spark, data_dir).raw)


def distinct_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical raw records, returning each with its count and first delivery."""
    return raw_audits.get_distinct_records(Dataset(spark, data_dir).raw)


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip keys that are not unique before deduplication."""
    return raw_audits.duplicate_keys(Dataset(spark, data_dir).raw)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric raw column in each delivery."""
    return raw_audits.profile_columns(Dataset(spark, data_dir).raw)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null when cast, for each column of the text delivery."""
    return raw_audits.summarize_cast_failures(
        Dataset(spark, data_dir).table("trips_text")
    )


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pickup months in each delivery to expose late-arriving records and clock resets."""
    return raw_audits.pickup_months_by_delivery(Dataset(spark, data_dir).raw)


def _with_daily_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    write_daily_stats(warehouse, Dataset(spark, data_dir).trips(*DAILY_DETAILS))
    return warehouse
