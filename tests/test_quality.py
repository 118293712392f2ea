"""Tests that data quality checks and monitors detect bad data without false positives."""

import pytest

from farelane.operators.frames import create_small_df
from farelane.quality import drift, monitors, raw_audits
from farelane.quality.expectations import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    evaluate_expectations,
)
from farelane.quality.suite import check_inputs
from tests.compare import assert_same_rows
from tests.records import ZONES, day, make_zone_lookup_df, make_raw_df, record

EXPECTATIONS = [
    NotNull("child", "x"),
    Unique("child", "x"),
    AcceptedValues("child", "x", (1, 2)),
    Relationship("child", "x", "parent", "x"),
]


def make_daily_counts_df(spark, counts):
    rows = [
        (day(f"2023-01-{day_of_month:02d}"), trips)
        for day_of_month, trips in counts.items()
    ]
    return create_small_df(spark, rows, "day date, trips long")


@pytest.mark.parametrize(
    ("values", "failures"),
    [
        ([], [0, 0, 0, 0]),
        ([1, 2], [0, 0, 0, 0]),
        ([None, None, 1, 7, 7, 7, 8], [2, 1, 2, 4]),
    ],
)
def test_counts_failures_per_expectation_type(spark, warehouse, values, failures):
    models = {
        "child": create_small_df(spark, [(value,) for value in values], "x int"),
        "parent": create_small_df(spark, [(1,), (1,), (2,), (None,)], "x int"),
    }
    validation = evaluate_expectations(models, EXPECTATIONS, warehouse.test_results)
    expected = [
        ("child", "x", expectation.kind, count, count == 0, len(values))
        for expectation, count in zip(EXPECTATIONS, failures)
    ]
    assert_same_rows(validation.results, expected)
    assert validation.passed == (not any(failures))


def test_lists_failing_values_per_expectation(spark, warehouse):
    models = {
        "child": create_small_df(
            spark, [(None,), (None,), (1,), (2,), (7,), (7,), (7,)], "x int"
        ),
        "parent": create_small_df(spark, [(1,), (7,), (7,), (None,)], "x int"),
    }
    validation = evaluate_expectations(models, EXPECTATIONS, warehouse.test_results)
    assert_same_rows(
        validation.failing_values().select("test", "value", "occurrences"),
        [
            ("not_null", None, 2),
            ("unique", "7", 3),
            ("accepted_values", "7", 3),
            ("relationships", "2", 1),
        ],
    )


def test_unique_check_flags_only_exact_duplicates(spark, warehouse):
    key = "4a" * 16
    values = [
        key,
        key,
        key.upper(),
        f"{key}\n",
        key[1:],
        f"0{key[1:]}",
        "J" * 16,
        "",
        "",
    ]
    models = {"child": create_small_df(spark, list(zip(values)), "x string")}
    validation = evaluate_expectations(
        models, [Unique("child", "x")], warehouse.test_results
    )
    assert_same_rows(
        validation.failing_values().select("value", "occurrences"), [(key, 2), ("", 2)]
    )


def test_supports_model_with_only_row_level_expectations(spark, warehouse):
    models = {"child": create_small_df(spark, [(None,)], "x int")}
    validation = evaluate_expectations(models, EXPECTATIONS[:1], warehouse.test_results)
    assert_same_rows(validation.results, [("child", "x", "not_null", 1, False, 1)])


def test_duplicate_zone_id_fails_downstream_unique_checks(spark, warehouse):
    lookup_df = make_zone_lookup_df(spark, *ZONES, (1, "Queens", "Again", None))
    validation = check_inputs(warehouse, make_raw_df(spark, record()), lookup_df)
    failed_df = validation.results.filter("not passed").select(
        "model", "test", "model_rows"
    )
    expected = [
        ("stg_zones", "unique", 4),
        ("dim_zones", "unique", 4),
        ("fct_trips", "unique", 2),
    ]
    assert_same_rows(failed_df, expected)


def test_custom_expectations_can_target_any_column(spark, warehouse):
    raw_df = make_raw_df(spark, record(tip_amount=None, airport_fee=None))
    for expectation in (
        NotNull("stg_trips", "airport_fee"),
        NotNull("agg_daily_stats", "avg_tip"),
    ):
        assert check_inputs(
            warehouse, raw_df, make_zone_lookup_df(spark), [expectation]
        ).failed == [expectation]


@pytest.mark.parametrize(
    ("counts", "status"),
    [
        ({1: 100, 2: 120}, "ok"),
        ({1: 100, 2: 80}, "ok"),
        ({1: 100, 2: 121}, "anomaly"),
        ({1: 100, 2: 79}, "anomaly"),
        ({1: 0, 2: 5}, "ok"),
        ({1: 100, 2: 100, 4: 100}, "incomplete"),
        ({}, "no_data"),
    ],
)
def test_volume_monitor_compares_latest_day_to_previous_calendar_day(
    spark, counts, status
):
    (result,) = monitors.get_latest_volume_status(
        make_daily_counts_df(spark, counts)
    ).collect()
    assert result.status == status


@pytest.mark.parametrize(
    ("counts", "expected_day", "status"),
    [
        ({1: 10, 2: 99}, None, "fresh"),
        ({}, None, "empty"),
        ({1: 10}, day("2023-01-02"), "stale"),
    ],
)
def test_monitor_run_fails_only_for_stale_or_empty_mart(
    spark, warehouse, counts, expected_day, status
):
    warehouse.daily_stats.replace(make_daily_counts_df(spark, counts))
    run = monitors.run_monitors(warehouse, expected_day)
    assert run.passed == (status == "fresh")
    assert warehouse.table("monitor_freshness").read().first().status == status


def test_zone_anomaly_detection_requires_four_weeks_of_history(spark):
    weekly_counts = {
        1: [5, 5, 5, 5, 6],
        2: [5, 5, 5, 5, 7],
        3: [5, 5, 5, 5, 0],
        4: [5, 0, 5, 5, 50],
    }
    trips = [
        (location_id, day(f"2023-01-{1 + 7 * week:02d}"))
        for location_id, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    anomalies_df = monitors.detect_zone_volume_anomalies(
        create_small_df(spark, trips, "pu_location_id int, pickup_date date")
    )
    latest_day = day("2023-01-29")
    assert_same_rows(
        anomalies_df,
        [(2, latest_day, 7, 5.0, "spike"), (3, latest_day, 0, 5.0, "drop")],
    )


def test_drift_is_reported_only_for_changed_column_and_delivery(spark):
    unit_factors = {"2023-01": 1.0, "2023-02": 1.0, "2023-04": 1.609}
    records = [
        record(f"{month}-10 08:00", trip_distance=miles * factor)
        for month, factor in unit_factors.items()
        for miles in (0.7, 1.2, 1.7, 2.5) * 50
    ]
    drift_df = drift.compute_delivery_drift(make_raw_df(spark, *records)).drop(
        "stability_index"
    )
    expected = [("2023-04", "2023-02", "trip_distance", "changed")]
    assert_same_rows(drift_df.filter("status != 'stable'"), expected)


def test_rejected_record_lists_all_violated_rules(spark):
    raw_df = make_raw_df(
        spark, record(), record(fare_amount=None, passenger_count=0.4, DOLocationID=0)
    )
    rejected_df = raw_audits.get_rejected_records(raw_df).select(
        "reasons", "passenger_count"
    )
    assert_same_rows(
        rejected_df, [("bad_fare,bad_passengers,bad_dropoff_location", 0.4)]
    )


def test_profile_distinguishes_integers_beyond_double_precision(spark):
    raw_df = make_raw_df(spark, record(VendorID=2**60), record(VendorID=2**60 + 1))
    profile_df = raw_audits.profile_columns(raw_df).filter("column_name = 'vendorid'")
    assert profile_df.first().distinct_count == 2
