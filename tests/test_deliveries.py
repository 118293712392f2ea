"""Check that incrementally applying or withdrawing deliveries matches a full rebuild."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from farelane.ingest.deliveries import DeliveryFolder
from farelane.ingest.incremental import get_loaded_deliveries
from farelane.maintenance.deliveries import (
    apply_deliveries,
    merge_into_marts,
    withdraw_delivery,
)
from farelane.models import build
from farelane.models.staging import stage_trips, stage_zones
from farelane.operators import joins, sizing
from farelane.sources.tables import Table
from farelane.streaming.deliveries import LiveWarehouse, read_arrivals
from tests.compare import assert_same_frame, assert_same_rows
from tests.faults import stopped_at
from tests.records import make_zone_lookup_df, make_raw_df, record, make_trip_records
from tests.writes import watched_writes


@pytest.fixture
def built(spark, warehouse):
    raw_df = warehouse.raw_trips.replace(
        make_raw_df(spark, *make_trip_records("2023-01-10", 3))
    ).read()
    fact_table = build.write_facts(warehouse, raw_df, make_zone_lookup_df(spark))
    build.write_dimension(warehouse, make_zone_lookup_df(spark))
    build.write_daily_stats(warehouse, fact_table.read())
    return warehouse


@pytest.fixture
def february(spark):
    """A schema-drifted delivery: a new date, a lower total, and a tie broken by a non-fact column."""
    updates = record(total_amount=5.0), record(seconds=601, extra=-1.0, tip_amount=3.0)
    delivery_df = make_raw_df(spark, record("2023-02-01"), *updates).drop(
        "source_month"
    )
    drifted_df = delivery_df.withColumn(
        "passenger_count", col("passenger_count").cast("long")
    )
    return drifted_df.withColumnRenamed("airport_fee", "Airport_fee")


def assert_matches_full_rebuild(warehouse, records):
    raw_df = warehouse.raw_trips.read()
    zones_df = stage_zones(make_zone_lookup_df(warehouse.spark))
    assert raw_df.count() == records
    expected = build.build_lazy_models(stage_trips(raw_df), zones_df)
    for name, mart_df in build.read_marts(warehouse).items():
        assert_same_frame(mart_df, expected[name])


def test_withdrawal_restores_superseded_records_and_drops_empty_dates(built, february):
    apply_deliveries(built, {"2023-02": february})
    assert get_loaded_deliveries(built.raw_trips) == {"2023-02"}
    withdraw_delivery(built, "2023-02")
    assert_matches_full_rebuild(built, records=3)
    assert not get_loaded_deliveries(built.raw_trips)

    files_before = set(built.facts.read().inputFiles())
    for name in ("2023-02", "../absent"):
        withdraw_delivery(built, name)
    assert set(built.facts.read().inputFiles()) == files_before


def test_merge_stages_delivery_once_for_both_marts(spark, built):
    edge_cases = record(VendorID=None, tip_amount=None), record(
        tpep_pickup_datetime=None
    )
    delivery_df = built.store(
        "delivered",
        make_raw_df(spark, record(total_amount=5.0), *edge_cases, *edge_cases),
    )
    with watched_writes() as writes:
        merge_into_marts(built, delivery_df)
    assert sum(write.plan.count("FileScan parquet [VendorID") for write in writes) == 1
    empty_merge_df = merge_into_marts(built, delivery_df.limit(0))
    assert_same_rows(empty_merge_df.select("trips", "action"), [(4, "kept")])
    built.raw_trips.append(delivery_df)
    assert_matches_full_rebuild(built, records=8)


def test_stream_updates_existing_marts_after_interruption(
    spark, built, february, tmp_path
):
    landing = DeliveryFolder(spark, str(tmp_path / "new files"))
    landing.land("2023-02", february)
    job = LiveWarehouse(built, landing)
    with stopped_at(Table, "replace_partition"):
        job.catch_up(read_arrivals(landing))
    job.catch_up(read_arrivals(landing))

    assert_matches_full_rebuild(built, records=6)
    daily_df = job.result().select(
        "trips", "fact_revenue", "avg_tip", "raw_rows", "last_delivery"
    )
    assert_same_rows(
        daily_df, [(3, 29.0, 7 / 3, 5, "2023-02"), (1, 12.0, 2.0, 1, "2023-02")]
    )


@pytest.mark.parametrize(
    ("file", "dropped", "problem"),
    [
        ("trips_latest.parquet", [], "trips_latest.parquet is not named"),
        ("trips_2023-02.parquet", ["mta_tax"], "2023-02 lacks the columns mta_tax"),
    ],
)
def test_invalid_file_fails_stream_until_removed(
    spark, built, february, tmp_path_factory, file, dropped, problem
):
    landing_dir = tmp_path_factory.mktemp("landing")
    pq.write_table(february.drop(*dropped).toArrow(), landing_dir / file)
    job = LiveWarehouse(built, DeliveryFolder(spark, str(landing_dir)))
    with pytest.raises(StreamingQueryException, match=problem):
        job.catch_up(read_arrivals(job.landing))
    (landing_dir / file).rename(landing_dir / f"_{file}")
    job.catch_up(read_arrivals(job.landing))
    assert built.raw_trips.read().count() == 3


def test_withdrawing_most_of_a_day_does_not_shuffle_fact_rows(spark, built):
    apply_deliveries(
        built, {"2023-02": make_raw_df(spark, *make_trip_records("2023-01-10", 9)[2:])}
    )
    with patch.object(joins, "BROADCAST_LIMIT_ROWS", 2), watched_writes() as writes:
        withdraw_delivery(built, "2023-02")
    (plan,) = (write.plan for write in writes if write.path == built.facts.path)
    plan_above_fact_scan, _ = plan.split("FileScan parquet [surrogate_key", 1)
    assert " Exchange " not in plan_above_fact_scan and plan.count("SortMergeJoin") <= 2
    assert_matches_full_rebuild(built, records=3)


@pytest.mark.parametrize("broadcast_rows", [1000, 1])
def test_withdrawal_prunes_partitions_on_stale_flag(spark, built, broadcast_rows):
    edge_cases = record("2023-01-11", VendorID=None), record(tpep_pickup_datetime=None)
    apply_deliveries(
        built,
        {
            "2023-02": make_raw_df(
                spark, record(total_amount=5.0), *edge_cases, *edge_cases
            )
        },
    )
    with (
        patch.object(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows),
        watched_writes() as writes,
    ):
        withdraw_delivery(built, "2023-02")
    (plan,) = (write.plan for write in writes if write.path == built.facts.path)
    partition_filters = re.findall(
        r"FileScan parquet \[trip#.*PartitionFilters: \[(.*?)\]", plan
    )
    assert partition_filters and all(
        "stale" in predicate for predicate in partition_filters
    )
    assert_matches_full_rebuild(built, records=3)


def test_withdrawing_delivery_with_no_valid_records_does_not_rewrite_facts(
    spark, built
):
    files_before = set(built.facts.read().inputFiles())
    built.raw_trips.append(make_raw_df(spark, record("2023-02-01", PULocationID=None)))
    withdraw_delivery(built, "2023-02")
    assert set(built.facts.read().inputFiles()) == files_before
    assert_matches_full_rebuild(built, records=3)


@pytest.mark.parametrize("broadcast_rows", [0, 1])
def test_upsert_above_broadcast_limit_is_range_partitioned_by_date(
    built, february, broadcast_rows
):
    with (
        patch.object(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows),
        watched_writes() as writes,
    ):
        apply_deliveries(built, {"2023-02": february})
    (plan,) = (write.plan for write in writes if write.path == built.facts.path)
    assert plan.count("rangepartitioning") == 1
    assert plan.count("REBALANCE") == (0 if broadcast_rows else 1)
    assert_matches_full_rebuild(built, records=6)


@pytest.mark.parametrize("broadcast_rows", [1000, 1])
def test_staging_delivery_does_not_rescan_raw_table(spark, built, broadcast_rows):
    edge_cases = record("2023-01-11", VendorID=None, tip_amount=None), record(
        tpep_pickup_datetime=None
    )
    apply_deliveries(built, {"2023-02": make_raw_df(spark, *edge_cases, *edge_cases)})
    higher_totals = [
        trip | {"total_amount": 20.0}
        for trip in (*edge_cases, *make_trip_records("2023-01-10", 2))
    ]
    with (
        patch.object(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows),
        patch.object(
            sizing, "SHARE_BYTES", sizing.estimated_bytes(built.raw_trips.read()) // 40
        ),
        watched_writes() as writes,
    ):
        apply_deliveries(
            built, {"2023-03": make_raw_df(spark, *higher_totals, *higher_totals)}
        )
    (plan,) = (write.plan for write in writes if write.path == built.facts.path)
    assert "FileScan parquet [VendorID" not in plan
    assert 20 < int(re.search(r"rangepartitioning\(.*, (\d+)\)", plan)[1]) < 100
    assert_matches_full_rebuild(built, records=15)


def test_only_records_for_existing_dates_are_matched_against_facts(spark, built):
    delivery_df = make_raw_df(
        spark, record(total_amount=5.0), *make_trip_records("2023-02-01", 20)
    )
    with watched_writes() as writes:
        apply_deliveries(built, {"2023-02": delivery_df})
    (join_keys_path,) = (
        write.path for write in writes if write.columns == ["trip", "day"]
    )
    assert spark.read.parquet(join_keys_path).count() == 1
    assert_matches_full_rebuild(built, records=24)
