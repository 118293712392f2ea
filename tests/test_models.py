"""Tests for staging, enrichment and mart rules using hand-written cases."""

import hashlib
from datetime import timedelta
from math import inf, nan

import pytest
from pyspark.sql.functions import lit, rand

from farelane.dataset import Dataset
from farelane.models import marts, queries
from farelane.models.enrichment import with_measures
from farelane.models.staging import stage_trips, stage_zones
from tests.compare import assert_same_frame, assert_same_rows
from tests.records import (
    day,
    make_zone_lookup_df,
    make_raw_df,
    record,
    make_trip_records,
)


def test_surrogate_key_is_md5_of_concatenated_natural_key(spark):
    raw_df = make_raw_df(
        spark, record("2023-01-01 00:05:00.5", 59.5, VendorID=None, trip_distance=1e7)
    )
    natural_key = "|2023-01-01 00:05:00.5|2023-01-01 00:06:00|1|2|10000000.0"
    assert (
        stage_trips(raw_df).first().surrogate_key
        == hashlib.md5(natural_key.encode()).hexdigest()
    )


def test_staging_filters_invalid_records_at_boundary_values(spark):
    valid_cases = [
        {"passenger_count": 0.51},
        {"PULocationID": 263},
        {"fare_amount": nan},
        {"extra": None},
    ]
    invalid_cases = [
        {"passenger_count": 0.5},
        {"passenger_count": nan},
        {"DOLocationID": 264},
    ]
    invalid_cases += [
        {"PULocationID": 0},
        {"total_amount": 0.0},
        {"tpep_dropoff_datetime": None},
    ]
    records = (
        record(VendorID=n, **overrides)
        for n, overrides in enumerate(valid_cases + invalid_cases)
    )
    vendors_df = stage_trips(make_raw_df(spark, *records)).select("vendorid")
    assert_same_rows(vendors_df, [(0,), (1,), (2,), (3,)])


def test_deduplication_keeps_lowest_valid_total_and_breaks_ties_in_column_order(spark):
    raw_df = make_raw_df(
        spark,
        record(total_amount=-12.0, tip_amount=1.0),
        record(total_amount=13.0, tip_amount=2.0),
        record(RatecodeID=None, tip_amount=3.0),
        record(extra=1.0, tip_amount=4.0),
        record(tip_amount=5.0),
    )
    assert_same_rows(
        stage_trips(raw_df).select("total_amount", "tip_amount"), [(12.0, 5.0)]
    )


@pytest.mark.parametrize(
    "details", [(), ("total_amount",), ("payment_type",), ("tip_amount",)]
)
def test_pruning_detail_columns_preserves_values(spark, awkward_dir, details):
    raw_df = Dataset(spark, awkward_dir).raw
    pruned_df = stage_trips(raw_df, details)
    assert set(details) <= set(pruned_df.columns)
    assert_same_frame(pruned_df, stage_trips(raw_df).select(*pruned_df.columns))


def test_staging_ignores_row_order_and_duplicates(spark, awkward_dir):
    raw_df = Dataset(spark, awkward_dir).raw
    assert_same_frame(
        stage_trips(raw_df.union(raw_df).orderBy(rand(1))),
        stage_trips(raw_df.distinct()),
    )


def test_staging_casts_string_columns(spark):
    raw_df = make_raw_df(spark, record())
    string_df = raw_df.withColumns(
        {"passenger_count": lit(" 1 "), "total_amount": lit("1.2e1")}
    )
    assert_same_frame(stage_trips(string_df), stage_trips(raw_df))


def test_staging_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="airport_fee"):
        stage_trips(make_raw_df(spark, record()).drop("airport_fee"))


def test_blank_borough_check_trims_only_spaces(spark):
    boroughs = {
        -1: "Queens",
        1: "  ",
        2: "",
        3: None,
        4: "\t",
        5: " queens ",
        264: "Queens",
    }
    lookup_df = make_zone_lookup_df(
        spark, *((*zone, None, None) for zone in boroughs.items())
    )
    zones_df = stage_zones(lookup_df).select("location_id", "borough")
    assert_same_rows(zones_df, [(-1, "Queens"), (4, "\t"), (5, " queens ")])


def test_speed_and_category_at_boundary_values(spark):
    cases = [
        (0.99, 0, inf, "Short"),
        (1.0, -60, -60.0, "Medium"),
        (10.0, 1800, 20.0, "Long"),
    ]
    raw_df = make_raw_df(
        spark, *(record(seconds=case[1], trip_distance=case[0]) for case in cases)
    )
    measures_df = with_measures(stage_trips(raw_df)).select(
        "trip_speed_mph", "trip_category"
    )
    assert_same_rows(
        measures_df, [(speed, f"{category} Trip") for _, _, speed, category in cases]
    )


def test_facts_keep_trips_with_unmatched_zones(spark):
    trips_df = stage_trips(make_raw_df(spark, record(PULocationID=99)))
    facts_df = marts.build_trip_facts(trips_df, stage_zones(make_zone_lookup_df(spark)))
    assert tuple(facts_df.columns) == marts.FACT_COLUMNS
    assert_same_rows(
        facts_df.select("pu_zone", "pu_borough", "do_zone"), [(None, None, "Midtown")]
    )


def test_moving_average_spans_seven_rows_across_date_gaps(spark):
    dates = [f"2023-01-{n:02d}" for n in (1, 2, 3, 10, 11, 20, 21, 31)]
    records = [
        trip
        for n, date in enumerate(dates, start=1)
        for trip in make_trip_records(date, n)
    ]
    daily_df = marts.daily_stats(
        with_measures(stage_trips(make_raw_df(spark, *records)))
    )
    averages = [1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0]
    assert_same_rows(
        daily_df.select("day", "avg_trips_7d_ma"), zip(map(day, dates), averages)
    )


def test_enriched_view_exposes_duration_as_interval(spark, small_dir):
    queries.trips_enhanced(spark, small_dir)
    view_df = spark.table("trips_enhanced")
    trip = view_df.first()
    assert view_df.columns == [*marts.FACT_COLUMNS, "trip_duration"]
    assert trip.trip_duration == timedelta(seconds=trip.trip_duration_sec)
