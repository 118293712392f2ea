"""Check that approximate reports stay within their stated error bounds of exact results."""

import math
from datetime import timedelta

import numpy as np
import pytest

from farelane.analytics import queries
from farelane.dataset import Dataset
from farelane.models.queries import fct_trips
from farelane.models.staging import surrogate_key, valid_records
from farelane.plain_sql import load_plain_sql
from tests.brute_force import assert_locally_optimal_communities
from tests.compare import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def facts(data_dir):
    return run_sql(load_plain_sql(fct_trips), data_dir).to_pandas()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, facts):
    estimates = queries.approx_trip_quantiles(spark, data_dir).collect()
    assert len(estimates) == facts.pu_borough.nunique() * 3 * 3
    for row in estimates:
        values = facts[facts.pu_borough == row.pickup_borough][row.measure]
        values = np.sort(values[np.isfinite(values)])
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n == len(values)
        assert np.abs(ranks - row.n * row.percent / 100).min() <= 0.002 * row.n + 1


def test_approx_distinct_trips_are_within_one_percent(spark, data_dir):
    valid_df = valid_records(Dataset(spark, data_dir).raw, "source_month")
    keys = valid_df.select("source_month", surrogate_key()).toPandas()
    keys_by_delivery = {"all": keys, **dict(list(keys.groupby("source_month")))}
    estimates = queries.approx_distinct_trips(spark, data_dir).collect()
    assert sorted(row.delivery for row in estimates) == sorted(keys_by_delivery)
    for row in estimates:
        trip_keys = keys_by_delivery[row.delivery].surrogate_key
        assert row.valid_rows == len(trip_keys)
        assert row.est_trips == pytest.approx(trip_keys.nunique(), rel=0.01, abs=2)


def test_approx_distinct_routes_are_within_five_percent(spark, data_dir, facts):
    route_keys = facts.pu_location_id * 1000 + facts.do_location_id
    estimates = queries.approx_distinct_routes(spark, data_dir).collect()
    assert sorted(row.day for row in estimates) == sorted(set(facts.pickup_date))
    for row in estimates:
        for estimate, days_back in ((row.est_routes, 0), (row.est_routes_7d, 6)):
            in_window = facts.pickup_date.between(
                row.day - timedelta(days=days_back), row.day
            )
            assert estimate == pytest.approx(
                route_keys[in_window].nunique(), rel=0.05, abs=2
            )


def test_kpi_preview_is_within_five_standard_errors(spark, data_dir, facts):
    trips = facts[
        (facts.tpep_pickup_datetime >= "2023-01-01") & facts.payment_type.between(1, 6)
    ]
    preview = queries.approx_kpi_preview(spark, data_dir).collect()
    assert len(preview) == trips.pu_borough.nunique()
    for row in preview:
        totals = trips[trips.pu_borough == row.pickup_borough].total_amount.to_numpy()
        n = len(totals)
        k = min(len(totals), max(500, math.ceil(len(totals) / 100)))
        margin = 1e-9 if k == n else 5 * totals.std() / math.sqrt(k)
        assert (row.trips, row.sampled) == (n, k)
        assert row.est_avg_fare == pytest.approx(totals.mean(), abs=margin, nan_ok=True)
        assert row.est_revenue == pytest.approx(n * row.est_avg_fare, nan_ok=True)


def test_zone_communities_are_locally_optimal_and_outperform_boroughs(
    spark, data_dir, facts
):
    route_counts = facts.groupby(["pu_location_id", "do_location_id"]).size()
    edges = [(*route, trip_count) for route, trip_count in route_counts.items()]
    boroughs = dict(
        Dataset(spark, data_dir).zones.select("location_id", "borough").collect()
    )
    assignments = queries.zone_flow_communities(spark, data_dir).collect()
    communities = {row.location_id: row.community for row in assignments}
    assert_locally_optimal_communities(edges, communities, boroughs, 1e-6)
    for row in assignments:
        assert row.trip_ends == sum(
            n for a, b, n in edges if a != b and row.location_id in (a, b)
        )
