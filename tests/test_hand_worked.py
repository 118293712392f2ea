"""Check reports on synthetic boundary cases against manually calculated results."""

from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelane.catalog import QUERIES
from tests.compare import assert_same_rows
from tests.records import (
    ZONES,
    day,
    make_zone_lookup_df,
    moment,
    make_raw_df,
    record,
    make_trip_records,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a catalog query on the given records, zones and extra tables."""

    def run_query(query_name, *records, zones=ZONES, **tables):
        tables["trips_raw"] = make_raw_df(spark, *records).toArrow()
        tables["taxi_zone_lookup"] = make_zone_lookup_df(spark, *zones).toArrow()
        for table_name, arrow_table in tables.items():
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def test_reconciliation_deduplicates_by_lowest_total_then_earliest_delivery(report):
    result_df = report(
        "load_reconciliation",
        record(),
        record(source_month="2023-02"),
        record(seconds=900),
        record(seconds=900, total_amount=11.99, source_month="2023-02"),
        record(passenger_count=0.5, source_month="2023-03"),
    )
    monthly_rows = [("2023-01", 2, 0, 1, 1, 12.0), ("2023-02", 2, 0, 1, 1, 11.99)]
    assert_same_rows(result_df, [*monthly_rows, ("2023-03", 1, 1, 0, 0, 0.0)])


@pytest.mark.parametrize("column", ["fare_amount", "total_amount", "trip_distance"])
def test_nan_is_retained_when_parquet_statistics_show_no_positive_values(
    report, column
):
    records = record(**{column: nan}), record(seconds=900, **{column: -1.0})
    assert_same_rows(report("stg_trips", *records).select(column), [(nan,)])
    counts_df = report("load_reconciliation", *records).drop("kept_revenue")
    assert_same_rows(counts_df, [("2023-01", 2, 1, 0, 1)])


def test_duplicate_trip_keys_counts_only_valid_records(report):
    result_df = report(
        "duplicate_trip_keys",
        *[record(VendorID=None)] * 2,
        record(VendorID=None, total_amount=nan, source_month="2023-02"),
        record(VendorID=None, total_amount=nan),
        record(),
        record(total_amount=0.0),
    )
    assert_same_rows(result_df.drop("surrogate_key"), [(4, 2, 12.0, nan, 2)])


def test_distinct_raw_trips_normalizes_signed_zeros_and_nans_but_not_strings(report):
    result_df = report(
        "distinct_raw_trips",
        record(extra=-0.0, tip_amount=nan, source_month="2023-03"),
        record(extra=0.0, tip_amount=nan, source_month="2023-02"),
        record(tip_amount=nan, store_and_fwd_flag="N "),
    )
    expected = [("N", 2, "2023-02"), ("N ", 1, "2023-01")]
    assert_same_rows(
        result_df.select("store_and_fwd_flag", "copies", "first_month"), expected
    )


def test_cast_failure_report_uses_target_type_and_breaks_ties_by_code_point(
    spark, report
):
    strings = pa.array(
        [None, " 2. ", ".5", "2147483647.5", "NaN", "a", "B", "1,5", "1,5"]
    )
    table = (
        make_raw_df(spark, *make_trip_records("2023-01-10", len(strings)))
        .drop("source_month")
        .toArrow()
    )
    numeric_cols = set(table.column_names[3:]) - {"store_and_fwd_flag"}
    columns = {
        name: strings if name in numeric_cols else table[name]
        for name in table.column_names
    }
    columns |= {
        "record_id": range(len(strings)),
        "extra": [*strings.to_pylist()[:-2], "1", "1e3"],
    }
    result_df = report("cast_failure_report", trips_text=pa.table(columns))
    assert_same_rows(
        result_df.filter("column_name IN ('payment_type', 'fare_amount', 'extra')"),
        [
            ("payment_type", 1, 2, 6, "1,5"),
            ("fare_amount", 1, 4, 4, "1,5"),
            ("extra", 1, 6, 2, "B"),
        ],
    )


def test_out_of_month_boundaries_have_microsecond_precision(report):
    times = [
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-01-31 23:59:59.999999",
        "2023-02-01",
    ]
    dated_records = [record(time, source_month="2023-01") for time in times]
    late, month_start, month_end, early = map(moment, times)
    assert_same_rows(
        report("out_of_month_trips", *dated_records, record(tpep_pickup_datetime=None)),
        [
            ("2023-01", "2022-12", "late", 1, late, late),
            ("2023-01", "2023-01", "on_time", 2, month_start, month_end),
            ("2023-01", "2023-02", "early", 1, early, early),
            ("2023-01", "none", "undated", 1, None, None),
        ],
    )


def test_flow_matrix_averages_only_positive_durations_and_keeps_unmatched_zones(report):
    result_df = report(
        "borough_flow_matrix",
        *(record(seconds=seconds) for seconds in (0, 100, 300)),
        record(seconds=-5, DOLocationID=9),
        record(PULocationID=9),
    )
    assert_same_rows(
        result_df,
        [
            ("Queens", "Manhattan", 3, 36.0, 200.0, 0.75),
            ("Queens", None, 1, 12.0, None, 0.25),
            (None, "Manhattan", 1, 12.0, 600.0, 1.0),
        ],
    )


def test_top_routes_breaks_ties_by_location_id_and_keeps_top_ten(report):
    top_route_trips = [
        record(seconds=n, DOLocationID=50, total_amount=float(n)) for n in (1, 2, 5, 90)
    ]
    result_df = report(
        "top_routes_per_borough",
        *top_route_trips,
        *(record(DOLocationID=n) for n in range(1, 11)),
    )
    tied_routes = [("Queens", n + 1, 1, n, 1, 12.0, 12.0) for n in range(1, 10)]
    assert_same_rows(result_df, [("Queens", 1, 1, 50, 4, 98.0, 3.5), *tied_routes])


def test_trip_category_lower_bounds_are_inclusive(report):
    result_df = report(
        "trip_category_mix",
        record(trip_distance=0.99, payment_type=2),
        record(trip_distance=1.0),
        record(trip_distance=9.99, fare_amount=30.0, tip_amount=None),
        record(trip_distance=10.0, tip_amount=0.0),
    )
    assert_same_rows(
        result_df,
        [
            ("2023-01", "Short Trip", 1, 0.25, 12.0, 10.0, None),
            ("2023-01", "Medium Trip", 2, 0.5, 24.0, 20.0, 0.2),
            ("2023-01", "Long Trip", 1, 0.25, 12.0, 10.0, 0.0),
        ],
    )


def test_zone_ranking_compares_revenue_in_cents_and_has_no_previous_rank_after_gap(
    report,
):
    result_df = report(
        "monthly_zone_ranking",
        record("2022-12-05", total_amount=12.004),
        record("2022-12-05", PULocationID=2),
        record("2022-12-05", PULocationID=3, total_amount=6.0),
        record("2023-01-05", PULocationID=3),
        record("2023-02-05"),
    )
    assert_same_rows(
        result_df,
        [
            ("2022-12", 1, 12.004, 1, None, None),
            ("2022-12", 2, 12.0, 1, None, None),
            ("2022-12", 3, 6.0, 3, None, None),
            ("2023-01", 3, 12.0, 1, 3, 2.0),
            ("2023-02", 1, 12.0, 1, None, None),
        ],
    )


def test_filter_options_include_all_boroughs_and_latest_valid_date(report):
    zones = [*ZONES[:2], (3, "queens", "Quay", None), (4, "Queens", "Pier", None)]
    result_df = report(
        "filter_domains", record(), record("2023-03-01", fare_amount=0.0), zones=zones
    )
    payment_methods = [
        "Credit Card",
        "Cash",
        "No Charge",
        "Dispute",
        "Unknown",
        "Voided Trip",
    ]
    assert_same_rows(
        result_df,
        [
            *(("borough", name, None) for name in ("Queens", "Manhattan", "queens")),
            *(("payment", name, code) for code, name in enumerate(payment_methods, 1)),
            ("min_date", "2023-01-01", None),
            ("max_date", "2023-01-10", None),
        ],
    )


def test_request_trend_uses_inclusive_date_range_and_ignores_other_filters(report):
    jan_1 = day("2023-01-01")
    jan_2 = day("2023-01-02")
    requests = {
        "request_id": [1, 2, 3],
        "start_date": [None, jan_2, jan_2],
        "end_date": [None, jan_2, jan_1],
        "boroughs": [["Bronx"]] * 3,
        "payment_methods": [["Cash"]] * 3,
    }
    records = (
        record("2022-12-31"),
        record("2023-01-01"),
        *make_trip_records("2023-01-02", 2),
    )
    result_df = report(
        "requests_daily_trend", *records, dashboard_requests=pa.table(requests)
    )
    assert_same_rows(
        result_df, [(1, jan_1, 1, 12.0), (1, jan_2, 2, 24.0), (2, jan_2, 2, 24.0)]
    )


def test_route_fare_baselines_exclude_extreme_outlier(report):
    result_df = report(
        "route_fare_norms",
        *make_trip_records("2023-01-09", 30),
        record(fare_amount=1e200),
    )
    assert_same_rows(result_df, [(1, 2, 31, 30, 10.0, 10.0, 10.0, 1)])


def test_volume_monitor_flags_far_future_timestamp_without_reporting_gap(report):
    future_record = record("2088-01-01", source_month="2023-01")
    result_df = report("learned_volume_monitor", record(), future_record).filter(
        "measure = 'trips'"
    )
    assert_same_rows(
        result_df.groupBy("status").count(), [("learning", 10), ("stray", 1)]
    )
