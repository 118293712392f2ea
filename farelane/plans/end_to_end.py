"""End-to-end pipeline from a folder of deliveries to the dashboard data."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelane.dashboard.panels import build_all_panels
from farelane.dashboard.selection import Selection
from farelane.ingest.deliveries import DeliveryFolder
from farelane.ingest.refresh import load_months
from farelane.plans.nightly import NightlyRun
from farelane.quality.monitors import run_monitors
from farelane.warehouse import Warehouse

log = logging.getLogger(__name__)

LOOKUP_FILE = "taxi_zone_lookup.csv"


class JobResult(NamedTuple):
    """A job's output report and whether its tests and monitors passed."""

    report: DataFrame
    passed: bool = True


def run_end_to_end(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    pattern: str = DeliveryFolder.pattern,
) -> JobResult:
    """Load, build, test and monitor the marts in `output_folder`, then compute all panels.

    `input_folder` contains the monthly deliveries and the zone lookup CSV. Test and monitor
    failures are stored, logged and reported, but do not block the dashboard.
    """
    deliveries = DeliveryFolder(spark, input_folder, pattern)
    warehouse = Warehouse(spark, output_folder)
    load_months(deliveries, deliveries.names(), warehouse.raw_trips)
    tests_passed = NightlyRun(
        warehouse, warehouse.raw_trips.path, f"{input_folder}/{LOOKUP_FILE}"
    ).run()
    if not tests_passed:
        log.warning("some model tests failed; see %s", warehouse.test_results.path)
    monitors_passed = run_monitors(warehouse).passed
    return JobResult(build_dashboard_data(warehouse), tests_passed and monitors_passed)


def build_dashboard_data(
    warehouse: Warehouse, selection: Selection = Selection()
) -> DataFrame:
    """Compute all dashboard panels from the live marts."""
    live = warehouse.live()
    return build_all_panels(
        live.facts.read(), live.dimension.read(), live.daily_stats.read(), selection
    )
