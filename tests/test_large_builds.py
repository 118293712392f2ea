"""Tests that large builds shuffle each trip once, in packed form, and match small-build output."""

from math import inf, nan
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, least, lit, when

from farelane.dataset import Dataset
from farelane.models import build
from farelane.models.packing import pack_trips, unpack_trips
from farelane.models.staging import valid_records
from farelane.operators import joins, repeats
from farelane.operators.dedupe import deduplicate_hot_keys
from farelane.operators.sizing import split_hot_keys
from farelane.plans.nightly import NightlyRun
from farelane.quality.expectations import Unique, evaluate_expectations
from tests.compare import assert_same_frame, assert_same_rows
from tests.faults import stopped_at
from tests.records import make_zone_lookup_csv, make_raw_df, record, make_trip_records
from tests.writes import simulate_large_input, get_physical_plan, watched_writes


def test_nightly_run_shuffles_trips_once_and_does_not_stage_surrogate_key(
    spark, warehouse, tmp_path
):
    raw_table = warehouse.raw_trips.replace(
        make_raw_df(spark, record(), record(seconds=5))
    )
    (tmp_path / "zones.csv").write_text(make_zone_lookup_csv())
    with watched_writes() as writes:
        assert NightlyRun(warehouse, raw_table.path, str(tmp_path / "zones.csv")).run()
    staging_write, facts_write = (
        write for write in writes if "trip_distance" in write.columns
    )
    assert (staging_write.plan + facts_write.plan).count(" Exchange ") == 1
    assert "surrogate_key" not in staging_write.columns


def test_nightly_run_stages_raw_table_with_small_input_splits(
    spark, warehouse, tmp_path
):
    raw_table = warehouse.raw_trips.replace(make_raw_df(spark, record()))
    (tmp_path / "zones.csv").write_text(make_zone_lookup_csv())
    with watched_writes() as writes, stopped_at(build, "write_staged_facts"):
        NightlyRun(warehouse, raw_table.path, str(tmp_path / "zones.csv")).run()
    (staging_write,) = (write for write in writes if "trip_distance" in write.columns)
    assert staging_write.split_size == str(16 * 1024 * 1024)


def test_large_build_produces_same_facts(spark, warehouse, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    with simulate_large_input():
        table = build.write_facts(warehouse, dataset.raw, dataset.lookup)
    assert_same_frame(table.read(), dataset.facts())


def test_packing_nulls_columns_of_typical_trip_and_round_trips_losslessly(spark):
    tips = (
        0.0,
        -0.0,
        0.1 + 0.2,
        655.34,
        655.35,
        655.36,
        -1.0,
        5e-324,
        1e308,
        inf,
        nan,
        None,
    )
    durations_sec = (0, 0.000001, -1, 65534, 65535, 10**7)
    records = [
        *(record(tip_amount=tip, trip_distance=655.34) for tip in tips),
        *(record("2023-03-12 01:59", duration) for duration in durations_sec),
    ]
    trips_df = valid_records(make_raw_df(spark, record(), *records))
    typical_trip = pack_trips(trips_df).first()
    assert (
        typical_trip.tip_amount
        is typical_trip.trip_distance
        is typical_trip.tpep_dropoff_datetime
        is None
    )
    unpacked_df = unpack_trips(pack_trips(trips_df)).select(trips_df.columns)
    assert repr(unpacked_df.toArrow().to_pylist()) == repr(
        trips_df.toArrow().to_pylist()
    )


def test_deduplicate_hot_keys_removes_duplicates_and_preserves_other_keys(spark):
    df = spark.range(20_000).select(least("id", lit(5000)).alias("key"), "id")
    with simulate_large_input():
        deduplicated_df = deduplicate_hot_keys(df, ["key"], ["id"])
    assert_same_rows(deduplicated_df, [(key, key) for key in range(5001)])


def test_staging_without_hot_keys_scans_input_once(spark, warehouse):
    null_vendor_records = record(VendorID=None), record(
        VendorID=None, total_amount=5.0, tip_amount=None
    )
    raw_df = make_raw_df(
        spark,
        *make_trip_records("2023-01-11", 5000),
        *null_vendor_records,
        record(),
        record(),
    )
    with simulate_large_input():
        trips_df = build.stage_for_facts(warehouse.raw_trips.replace(raw_df).read())
    assert (
        get_physical_plan(trips_df).count("FileScan")
        == get_physical_plan(trips_df).count(" Exchange ")
        == 1
    )
    assert trips_df.count() == 5002
    null_vendor_df = trips_df.filter("vendorid IS NULL").select(
        "total_amount", "tip_amount"
    )
    assert_same_rows(null_vendor_df, [(5.0, None)])


@pytest.mark.parametrize("key", [-1, None])
@pytest.mark.parametrize(("size", "copies"), [(0, 0), (200_000, 201)])
def test_split_hot_keys_isolates_only_keys_above_one_thousandth_of_rows(
    spark, key, size, copies
):
    df = spark.range(size).select(when(col("id") % 999 == 0, key).otherwise(col("id")))
    hot_df, remaining_df = split_hot_keys(df.toDF("key"), ["key"])
    assert_same_rows(hot_df, [(key,)] * copies)
    assert remaining_df.count() == size - copies


@pytest.mark.parametrize(("broadcast_rows", "suspects"), [(1000, 4), (1, 5002)])
def test_unique_check_fully_compares_only_candidate_duplicates(
    spark, warehouse, broadcast_rows, suspects
):
    df = spark.range(5004).select(when(col("id") < 5002, col("id") % 5000).alias("key"))
    unique_check = Unique("model", "key")
    with (
        simulate_large_input(),
        patch.object(repeats, "GROUP_ROWS", 100),
        patch.object(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows),
    ):
        assert (
            unique_check.flag(df, "suspect", {}).filter("suspect").count() == suspects
        )
        report = evaluate_expectations(
            {"model": df}, [unique_check], warehouse.test_results
        )
        failing_values_df = report.failing_values().select("value", "occurrences")
    assert_same_rows(report.results.select("failures", "model_rows"), [(2, 5004)])
    assert_same_rows(failing_values_df, [("0", 2), ("1", 2)])
