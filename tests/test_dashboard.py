"""Tests for dashboard filters and consistency across fact, cube and request log queries."""

import pytest
from pyspark.sql.functions import col, lit

from farelane.dashboard import requests
from farelane.dashboard.cube import build_cube, compute_kpis_from_cube
from farelane.dashboard.panels import Panels, build_all_panels, get_daily_trend
from farelane.dashboard.selection import Selection
from farelane.models import marts
from farelane.models.staging import stage_trips, stage_zones
from farelane.operators.frames import create_small_df, union_all
from farelane.sources.scratch import materialize
from tests.compare import assert_same_frame, assert_same_rows
from tests.records import day, make_zone_lookup_df, make_raw_df, record

EXPECTED_TRIP_COUNTS = {
    Selection(): 5,
    Selection(payment_methods=()): 7,
    Selection(payment_methods=("cash",)): 7,
    Selection(payment_methods=("Cash", "Cash", "Voided Trip")): 2,
    Selection(boroughs=("Orl's Reach",)): 1,
    Selection(boroughs=("queens",)): 0,
    Selection(start=day("2022-12-31"), end=day("2023-01-10")): 5,
    Selection(start=day("2023-02-01"), end=day("2023-01-01")): 0,
}


@pytest.fixture(scope="module")
def star(spark):
    zones_df = stage_zones(
        make_zone_lookup_df(
            spark,
            (1, "Queens", "Park", None),
            (2, "Queens", "Park", None),
            (3, "Orl's Reach", "Quay", None),
            (4, "Bronx", None, None),
        )
    )
    raw_df = make_raw_df(
        spark,
        record(),
        record(PULocationID=2, payment_type=2),
        record(PULocationID=3, payment_type=6),
        record(PULocationID=4),
        record("2023-01-11 23:59"),
        record(seconds=1, payment_type=0),
        record(seconds=2, payment_type=None),
        record(PULocationID=99),
        record("2022-12-31 23:59"),
    )
    facts_df = marts.build_trip_facts(stage_trips(raw_df), zones_df)
    return materialize(facts_df), materialize(marts.build_zone_dimension(zones_df))


@pytest.mark.parametrize(("selection", "trips"), EXPECTED_TRIP_COUNTS.items())
def test_cube_kpis_match_fact_table_kpis(star, selection, trips):
    kpi_df = Panels.select(*star, selection).kpi_summary()
    assert kpi_df.first().total_trips == trips
    assert_same_frame(compute_kpis_from_cube(build_cube(*star), selection), kpi_df)


@pytest.mark.parametrize(
    ("per_request", "panel"),
    [
        (requests.kpi_per_request, Panels.kpi_summary),
        (requests.top_zones_per_request, Panels.top_zones),
        (requests.payments_per_request, Panels.payment_breakdown),
        (requests.demand_per_request, Panels.demand_matrix),
    ],
)
def test_logged_request_results_match_live_panels(spark, star, per_request, panel):
    selections = dict(enumerate(EXPECTED_TRIP_COUNTS))
    request_log_df = create_small_df(
        spark,
        [
            (n, s.start, s.end, s.boroughs, s.payment_methods)
            for n, s in selections.items()
        ],
        "request_id long, start_date date, end_date date, boroughs array<string>, "
        "payment_methods array<string>",
    )
    expected_df = union_all(
        panel(Panels.select(*star, selection)).select(
            lit(request_id).alias("request_id"), "*"
        )
        for request_id, selection in selections.items()
    )
    assert_same_rows(per_request(*star, request_log_df), expected_df.collect())


def test_top_zones_groups_by_label_and_sorts_null_labels_last(star):
    expected = [
        (1, "Queens - Park", 36.0),
        (2, "Orl's Reach - Quay", 12.0),
        (3, None, 12.0),
    ]
    assert_same_rows(Panels.select(*star).top_zones(), expected)


def test_rare_payment_methods_are_grouped_as_other(star):
    expected = [("Credit Card", 3, 0.6), ("Cash", 1, 0.2), ("Other", 1, 0.2)]
    assert_same_rows(Panels.select(*star).payment_breakdown(), expected)


def test_daily_trend_is_sorted_and_applies_only_date_filters(star):
    trend_df = get_daily_trend(
        marts.daily_stats(star[0]), Selection(boroughs=("Bronx",))
    )
    assert trend_df.collect() == [
        (day("2023-01-10"), 7, 84.0),
        (day("2023-01-11"), 1, 12.0),
    ]


def test_trip_counts_are_consistent_across_panels(star):
    counts_df = build_all_panels(*star, marts.daily_stats(star[0])).filter(
        col("measure") == "total_trips"
    )
    panels = ("kpi_summary", "payment_breakdown", "demand_by_hour_borough")
    assert_same_rows(
        counts_df.groupBy("panel").sum("value"), [(panel, 5.0) for panel in panels]
    )
