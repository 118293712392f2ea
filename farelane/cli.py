"""Command-line interface with one subcommand per job, for manual and scheduled runs.

Each command prints its report and exits with status 1 if a test or monitor fails.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from farelane.catalog import QUERIES
from farelane.dashboard.selection import Selection
from farelane.domain import PAYMENT_CODES, REPORTING_START
from farelane.ingest import zone_csv
from farelane.ingest.deliveries import DeliveryFolder
from farelane.ingest.incremental import load_new_deliveries
from farelane.ingest.refresh import ingest_months, load_months
from farelane.maintenance import comparison, daily, facts, zones
from farelane.maintenance.deliveries import merge_into_marts, withdraw_delivery
from farelane.models.relations import register_tables
from farelane.models.staging import stage_zones
from farelane.plans.end_to_end import JobResult, build_dashboard_data, run_end_to_end
from farelane.plans.nightly import NightlyRun
from farelane.plans.publish import publish
from farelane.quality.monitors import run_monitors
from farelane.quality.suite import check_warehouse
from farelane.session import build_session, tune_shuffle_partitions
from farelane.sources.files import FileSystemClient
from farelane.sources.scratch import scratch_scope
from farelane.sources.tables import read_parquet
from farelane.streaming.alerts import LateTripRouter, VolumeAlerts
from farelane.streaming.deliveries import LiveWarehouse, read_arrivals
from farelane.streaming.job import land_records, read_records
from farelane.streaming.landing import QualityRouter, RawIngest
from farelane.streaming.marts import (
    LiveDailyStats,
    LiveDemand,
    LiveFacts,
    LiveLeaderboard,
)
from farelane.warehouse import Warehouse

_STREAMS_WITH_ZONES = {job.name: job for job in (LiveFacts, LiveDemand)}
_OTHER_STREAMS = {
    job.name: job
    for job in (
        RawIngest,
        QualityRouter,
        LiveDailyStats,
        LiveLeaderboard,
        VolumeAlerts,
        LateTripRouter,
    )
}

# Options that may point to large trip datasets, used to tune the shuffle partition count.
_TRIP_INPUTS = ("source", "landing", "raw", "delivery", "warehouse", "data")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or build_session(options.master)
    input_paths = (path for name, path in vars(options).items() if name in _TRIP_INPUTS)
    tune_shuffle_partitions(spark, max(map(FileSystemClient(spark).size, input_paths)))
    with scratch_scope(spark):
        result = options.run(spark, options)
        if options.output:
            result.report.write.parquet(options.output)
        else:
            result.report.show(options.show, truncate=False)
    return 0 if result.passed else 1


def _load(spark: SparkSession, options: Namespace) -> JobResult:
    """Overwrite the raw table with the listed months, skipping missing ones."""
    landing = DeliveryFolder(spark, options.landing, options.pattern)
    table = Warehouse(spark, options.warehouse).raw_trips
    return JobResult(load_months(landing, options.months, table))


def _ingest(spark: SparkSession, options: Namespace) -> JobResult:
    """Fetch months not in the landing directory and overwrite the raw table, retrying once."""
    source = DeliveryFolder(spark, options.source, options.pattern)
    landing = DeliveryFolder(spark, options.landing, options.pattern)
    table = Warehouse(spark, options.warehouse).raw_trips
    return JobResult(ingest_months(source, landing, options.months, table))


def _load_new(spark: SparkSession, options: Namespace) -> JobResult:
    """Incrementally load new deliveries into the raw table."""
    landing = DeliveryFolder(spark, options.landing, options.pattern)
    return JobResult(load_new_deliveries(landing, Warehouse(spark, options.warehouse)))


def _seed(spark: SparkSession, options: Namespace) -> JobResult:
    """Load the zone lookup from a hand-edited CSV file, quarantining invalid lines."""
    lines = zone_csv.read_lines(spark, options.lookup)
    return JobResult(
        zone_csv.seed_from_lines(Warehouse(spark, options.warehouse), lines)
    )


def _nightly(spark: SparkSession, options: Namespace) -> JobResult:
    """Seed the lookup, build and test the marts, and write the catalog."""
    nightly_run = NightlyRun(
        Warehouse(spark, options.warehouse), options.raw, options.lookup
    )
    passed = nightly_run.run(options.resume)
    return JobResult(nightly_run.summary(), passed)


def _test(spark: SparkSession, options: Namespace) -> JobResult:
    """Run data quality tests on the current marts and list any failing values."""
    warehouse = Warehouse(spark, options.warehouse)
    raw_trips = read_parquet(spark, options.raw)
    lookup = warehouse.zone_lookup.read()
    test_result = check_warehouse(warehouse, raw_trips, lookup)
    return JobResult(
        warehouse.store("test_failures", test_result.failing_values()),
        test_result.passed,
    )


def _publish(spark: SparkSession, options: Namespace) -> JobResult:
    """Build candidate marts and publish them only if all tests pass."""
    raw_trips = read_parquet(spark, options.raw)
    lookup = zone_csv.read_lookup(spark, options.lookup)
    publish_result = publish(Warehouse(spark, options.warehouse), raw_trips, lookup)
    return JobResult(publish_result.report(), publish_result.verdict.passed)


def _monitor(spark: SparkSession, options: Namespace) -> JobResult:
    """Check the daily mart for freshness and its latest day for volume anomalies."""
    monitor_result = run_monitors(
        Warehouse(spark, options.warehouse), options.expected_day
    )
    return JobResult(monitor_result.volume, monitor_result.passed)


def _dashboard(spark: SparkSession, options: Namespace) -> JobResult:
    """Build the data for every dashboard panel from the marts."""
    selection = Selection(
        options.start, options.end, options.boroughs, options.payment_methods
    )
    return JobResult(
        build_dashboard_data(Warehouse(spark, options.warehouse), selection)
    )


def _run_all(spark: SparkSession, options: Namespace) -> JobResult:
    """Run the full pipeline, from the landed deliveries and zone lookup to the dashboard data."""
    return run_end_to_end(spark, options.landing, options.warehouse, options.pattern)


def _merge(spark: SparkSession, options: Namespace) -> JobResult:
    """Merge a new delivery into the daily mart and the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    delivery = read_parquet(spark, options.delivery)
    return JobResult(merge_into_marts(warehouse, delivery).orderBy("day"))


def _withdraw(spark: SparkSession, options: Namespace) -> JobResult:
    """Roll back a faulty delivery from the raw table and the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    withdraw_delivery(warehouse, options.month)
    return JobResult(warehouse.daily_stats.read().orderBy("day"))


def _revise_zones(spark: SparkSession, options: Namespace) -> JobResult:
    """Merge lookup revisions into the zone dimension and update the names in the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    revised_zones = zones.merge_revisions(
        warehouse, read_parquet(spark, options.revisions)
    )
    facts.relabel_zones(warehouse.facts, warehouse.dimension.read())
    return JobResult(revised_zones.orderBy("location_id"))


def _backfill(spark: SparkSession, options: Namespace) -> JobResult:
    """Backfill a range of pickup dates in the fact table and the daily mart."""
    warehouse = Warehouse(spark, options.warehouse)
    date_range = (options.first, options.last)
    raw_trips = read_parquet(spark, options.raw)
    backfill_report = facts.backfill(
        warehouse.facts, [raw_trips], warehouse.dimension.read(), *date_range
    )
    daily.rebuild_period(warehouse.daily_stats, warehouse.facts.read(), *date_range)
    return JobResult(backfill_report.orderBy("pickup_date"))


def _compact(spark: SparkSession, options: Namespace) -> JobResult:
    """Compact the small files that streaming writes leave in the fact table."""
    return JobResult(
        facts.compact(Warehouse(spark, options.warehouse).facts).orderBy("pickup_date")
    )


def _diff(spark: SparkSession, options: Namespace) -> JobResult:
    """List trips that differ between the live fact table and that of another warehouse."""
    live = Warehouse(spark, options.warehouse)
    other = Warehouse(spark, options.other)
    return JobResult(comparison.diff_trips(live.facts.read(), other.facts.read()))


def _land(spark: SparkSession, options: Namespace) -> JobResult:
    """Convert a delivery into raw records for the record-based streaming jobs."""
    landing = DeliveryFolder(spark, options.landing, options.pattern)
    land_records(landing, options.month, read_parquet(spark, options.delivery))
    return JobResult(landing.read(options.month).groupBy("source_month").count())


def _stream(spark: SparkSession, options: Namespace) -> JobResult:
    """Run a streaming job over the available files, or keep it running on a trigger interval."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = DeliveryFolder(spark, options.landing, options.pattern)
    reads_file_arrivals = options.job == LiveWarehouse.name
    if reads_file_arrivals:
        job = LiveWarehouse(warehouse, landing)
    elif options.job in _STREAMS_WITH_ZONES:
        job = _STREAMS_WITH_ZONES[options.job](
            warehouse, stage_zones(warehouse.zone_lookup.read())
        )
    else:
        job = _OTHER_STREAMS[options.job](warehouse)
    source = (
        read_arrivals(landing)
        if reads_file_arrivals
        else read_records(spark, landing.folder)
    )
    job.run(source, options.every)
    return JobResult(job.result())


def _sql(spark: SparkSession, options: Namespace) -> JobResult:
    """Run a Spark SQL statement over the tables and views of a warehouse."""
    register_tables(Warehouse(spark, options.warehouse))
    return JobResult(spark.sql(options.statement))


def _query(spark: SparkSession, options: Namespace) -> JobResult:
    """Run a predefined query on a directory of input tables."""
    return JobResult(QUERIES[options.name](spark, options.data))


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the written tables"},
    "--landing": {"required": True, "help": "folder in which deliveries arrive"},
    "--source": {"required": True, "help": "folder from which deliveries are fetched"},
    "--pattern": {
        "default": DeliveryFolder.pattern,
        "help": "file name, with {} for the month",
    },
    "--months": {"required": True, "nargs": "+", "metavar": "YYYY-MM"},
    "--month": {"required": True, "metavar": "YYYY-MM", "help": "the delivery's name"},
    "--raw": {"required": True, "help": "Parquet table of raw records"},
    "--lookup": {"required": True, "help": "CSV file of the zones"},
    "--resume": {"action": "store_true", "help": "continue the latest run"},
    "--expected-day": {
        **_DATE_ARG_KWARGS,
        "help": "fail if the mart ends before this day",
    },
    "--start": {**_DATE_ARG_KWARGS, "default": REPORTING_START},
    "--end": _DATE_ARG_KWARGS,
    "--boroughs": {"nargs": "*", "default": ()},
    "--payment-methods": {
        "nargs": "*",
        "choices": PAYMENT_CODES,
        "default": tuple(PAYMENT_CODES),
    },
    "--delivery": {"required": True, "help": "Parquet file or folder of the delivery"},
    "--revisions": {"required": True, "help": "Parquet table of lookup revisions"},
    "--first": {**_DATE_ARG_KWARGS, "required": True},
    "--last": {**_DATE_ARG_KWARGS, "required": True},
    "--other": {
        "required": True,
        "help": "another warehouse, such as a rejected candidate",
    },
    "job": {"choices": [LiveWarehouse.name, *_STREAMS_WITH_ZONES, *_OTHER_STREAMS]},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "statement": {"help": "such as 'SELECT count(*) FROM fct_trips'"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--master": {"help": "Spark master, unless started by spark-submit"},
    "--output": {
        "help": "write the report to this new Parquet folder instead of printing it"
    },
    "--show": {"type": int, "default": 50, "metavar": "ROWS", "help": "rows to print"},
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], JobResult], str]] = {
    "load": (_load, "--landing --pattern --months --warehouse"),
    "ingest": (_ingest, "--source --landing --pattern --months --warehouse"),
    "load-new": (_load_new, "--landing --pattern --warehouse"),
    "seed": (_seed, "--lookup --warehouse"),
    "nightly": (_nightly, "--raw --lookup --warehouse --resume"),
    "test": (_test, "--raw --warehouse"),
    "publish": (_publish, "--raw --lookup --warehouse"),
    "monitor": (_monitor, "--warehouse --expected-day"),
    "dashboard": (_dashboard, "--warehouse --start --end --boroughs --payment-methods"),
    "run-all": (_run_all, "--landing --pattern --warehouse"),
    "merge": (_merge, "--delivery --warehouse"),
    "withdraw": (_withdraw, "--month --warehouse"),
    "revise-zones": (_revise_zones, "--revisions --warehouse"),
    "backfill": (_backfill, "--raw --first --last --warehouse"),
    "compact": (_compact, "--warehouse"),
    "diff": (_diff, "--warehouse --other"),
    "land": (_land, "--delivery --month --landing --pattern"),
    "stream": (_stream, "job --landing --pattern --warehouse --every"),
    "sql": (_sql, "statement --warehouse"),
    "query": (_query, "name --data"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*option_names.split(), "--master", "--output", "--show"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
