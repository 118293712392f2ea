"""Tests that ML models beat simple baselines on held-out days and detect injected anomalies."""

import random
from datetime import timedelta
from itertools import count
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from farelane.dataset import Dataset
from farelane.learning import (
    demand,
    duration,
    expected_volume,
    queries,
    tariff,
    tips,
    unusual_trips,
)
from farelane.learning.regression import MAX_FEATURES, Regression, least_squares
from farelane.models.enrichment import with_measures
from farelane.models.marts import build_trip_facts
from farelane.models.queries import fct_trips
from farelane.models.staging import stage_trips, stage_zones
from farelane.operators.frames import create_small_df
from farelane.plain_sql import load_plain_sql
from farelane.sources.scratch import materialize
from tests.brute_force import distances_to_centroids
from tests.compare import assert_same_frame, assert_same_rows, run_sql
from tests.records import (
    day,
    make_zone_lookup_df,
    make_raw_df,
    record,
    make_trip_records,
)

ML_QUERIES = [
    queries.trip_duration_model,
    queries.generous_tip_model,
    queries.hourly_demand_forecast,
    queries.zone_demand_clusters,
    queries.trip_anomaly_scores,
    queries.learned_volume_monitor,
]
MODEL_OUTPUT_COLUMNS = [
    "predicted_sec",
    "probability",
    "forecast_trips",
    "distance",
    "score",
    "expected",
]


@pytest.fixture(scope="module")
def facts(medium_dir):
    return run_sql(load_plain_sql(fct_trips), medium_dir).to_pandas()


def make_trips_df(spark, *records):
    return with_measures(stage_trips(make_raw_df(spark, *records)))


def test_fit_tariff_recovers_coefficients_only_with_sufficient_full_rank_data(spark):
    def make_month_records(month, miles_and_minutes):
        return [
            record(
                f"{month}-05 08:00",
                60 * t,
                trip_distance=d,
                fare_amount=3 + 2.5 * d + 0.5 * t,
            )
            for d, t in miles_and_minutes
        ]

    full_rank = [(1.0 + n % 7, 5 + n) for n in range(30)]
    collinear = [(0.3 * t, t) for _, t in full_rank]
    constant_distance = [(2.1, t) for _, t in full_rank]
    samples_by_month = {
        "2023-01": full_rank,
        "2023-02": full_rank[1:],
        "2023-03": collinear,
        "2023-04": constant_distance,
    }
    trips_df = make_trips_df(
        spark,
        *(
            trip
            for item in samples_by_month.items()
            for trip in make_month_records(*item)
        ),
    )
    (fit,) = tariff.fit_tariff(trips_df).collect()
    assert tuple(fit) == pytest.approx(("2023-01", 30, 3.0, 2.5, 0.5, 0.0), abs=1e-6)


def test_duration_model_beats_average_speed_baseline(spark, medium_dir, facts):
    valid_pdf = facts[
        (facts.trip_distance <= 100) & facts.trip_duration_sec.between(60, 10800)
    ]
    is_holdout = valid_pdf.tpep_pickup_datetime >= "2023-03-01"
    train_pdf = valid_pdf[~is_holdout]
    holdout_pdf = valid_pdf[is_holdout]
    seconds_per_mile = train_pdf.trip_duration_sec.sum() / train_pdf.trip_distance.sum()
    baseline_mae = (
        (holdout_pdf.trip_distance * seconds_per_mile - holdout_pdf.trip_duration_sec)
        .abs()
        .mean()
    )

    predictions_pdf = queries.trip_duration_model(spark, medium_dir).toPandas()

    assert sorted(predictions_pdf.surrogate_key) == sorted(holdout_pdf.surrogate_key)
    assert (
        predictions_pdf.predicted_sec - predictions_pdf.actual_sec
    ).abs().mean() <= 0.75 * baseline_mae


def test_generous_tip_model_auc_is_above_chance(spark, medium_dir, facts):
    holdout_pdf = facts[
        (facts.tpep_pickup_datetime >= "2023-03-01") & (facts.payment_type == 1)
    ]
    holdout_pdf = holdout_pdf[holdout_pdf.tip_amount.notna()]
    is_generous = (
        5 * (holdout_pdf.tip_amount * 100).round()
        >= (holdout_pdf.fare_amount * 100).round()
    )

    scored_pdf = queries.generous_tip_model(spark, medium_dir).toPandas()

    assert_same_rows(
        zip(scored_pdf.surrogate_key, scored_pdf.generous),
        zip(holdout_pdf.surrogate_key, is_generous),
    )
    positive_ranks = scored_pdf.probability.rank()[scored_pdf.generous]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored_pdf) - len(positive_ranks)
    )
    assert auc >= 0.60


@pytest.mark.parametrize("examples", [0, 3])
def test_models_score_unseen_categories_with_little_or_no_training_data(
    spark, warehouse, examples
):
    zones_df = stage_zones(make_zone_lookup_df(spark))
    train_df = make_trips_df(spark, *make_trip_records("2023-01-01", examples))
    unseen_df = make_trips_df(
        spark, record("2023-03-05 23:00", VendorID=None, PULocationID=200)
    )
    duration.train_duration_model(train_df, zones_df, warehouse.path("duration"))
    tips.train_tip_model(train_df, zones_df, warehouse.path("tips"))
    (duration_prediction,) = duration.predict_durations(
        unseen_df, zones_df, warehouse.path("duration")
    ).collect()
    (tip_prediction,) = tips.predict_generous_tips(
        unseen_df, zones_df, warehouse.path("tips")
    ).collect()
    assert 500 < duration_prediction.predicted_sec < 1000
    assert 0 <= tip_prediction.probability <= 1


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, medium_dir, facts):
    train_pdf = facts[facts.pickup_date.between(day("2023-01-01"), day("2023-03-24"))]
    hourly_counts = facts.groupby(
        ["pu_location_id", facts.tpep_pickup_datetime.dt.floor("h")]
    ).size()

    forecast_pdf = queries.hourly_demand_forecast(spark, medium_dir).toPandas()

    def get_trip_counts(hours):
        zone_hour_index = pd.MultiIndex.from_arrays(
            [forecast_pdf.pu_location_id, hours]
        )
        return hourly_counts.reindex(zone_hour_index, fill_value=0).to_numpy()

    def compute_sse(forecast):
        return ((forecast - forecast_pdf.actual_trips) ** 2).sum()

    assert len(forecast_pdf) == train_pdf.pu_location_id.nunique() * 168
    assert (forecast_pdf.actual_trips == get_trip_counts(forecast_pdf.hour_start)).all()
    seasonal_naive = get_trip_counts(forecast_pdf.hour_start - timedelta(days=7))
    hourly_mean = (
        forecast_pdf.pu_location_id.map(train_pdf.pu_location_id.value_counts()) / 1992
    )
    assert compute_sse(forecast_pdf.forecast_trips) <= 0.95 * min(
        compute_sse(seasonal_naive), compute_sse(hourly_mean)
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, small_dir):
    trips_df = Dataset(spark, small_dir).trips()
    train_start = day("2023-01-01")
    holdout_start = day("2023-03-25")
    forecasts = [
        demand.backtest_week(input_df, train_start, holdout_start).drop("actual_trips")
        for input_df in (trips_df, trips_df.where(col("pickup_date") < holdout_start))
    ]
    assert_same_frame(*forecasts)


def test_demand_clusters_are_no_worse_than_peak_period_baseline(
    spark, medium_dir, facts
):
    counts = pd.crosstab(facts.pu_location_id, facts.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    peak_period = counts.to_numpy().reshape(-1, 4, 6).sum(2).argmax(1)

    clusters_pdf = (
        queries.zone_demand_clusters(spark, medium_dir)
        .orderBy("pu_location_id")
        .toPandas()
    )

    assert list(zip(clusters_pdf.pu_location_id, clusters_pdf.trips)) == list(
        counts.sum(axis=1).items()
    )
    min_zone_ids = clusters_pdf.groupby("cluster_id").pu_location_id.min()
    assert len(min_zone_ids) == 4 and (min_zone_ids == min_zone_ids.index).all()
    assigned_dist, nearest_dist = distances_to_centroids(
        profiles, clusters_pdf.cluster_id
    )
    assert np.allclose(clusters_pdf.distance, assigned_dist) and np.allclose(
        assigned_dist, nearest_dist
    )
    assert (assigned_dist**2).sum() <= (
        distances_to_centroids(profiles, peak_period)[0] ** 2
    ).sum()


def test_injected_anomalies_rank_first_for_review_with_correct_aspect(spark):
    rng = random.Random(9)
    normal_records = [
        record(seconds=rng.gauss(600, 60), trip_distance=rng.gauss(2, 0.1))
        for _ in range(300)
    ]
    anomalies = {
        "distance": {"trip_distance": nan},
        "duration": {"seconds": -5},
        "fare": {"fare_amount": 400.0, "total_amount": 480.0},
        "extras": {"total_amount": 300.0},
    }
    anomalous_records = [
        record(VendorID=i, **overrides)
        for i, overrides in enumerate(anomalies.values())
    ]
    raw_df = make_raw_df(spark, *normal_records, *anomalous_records)
    facts_df = materialize(
        build_trip_facts(stage_trips(raw_df), stage_zones(make_zone_lookup_df(spark)))
    )
    scores_df = unusual_trips.score_trips(
        facts_df, materialize(unusual_trips.fit_peer_baselines(facts_df))
    )
    ranked_df = unusual_trips.with_review_rank(materialize(scores_df))
    assert ranked_df.count() == 304
    review_queue_df = ranked_df.where(col("review_rank").isNotNull())
    assert_same_rows(
        review_queue_df.select("vendorid", "main_aspect"), enumerate(anomalies)
    )
    assert_same_rows(review_queue_df.select("review_rank"), [(1,)] * len(anomalies))


def test_review_rank_orders_all_anomalies_per_aspect_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (str(n), "fare" if n % 5 else "extras", float(n % 9), n % 9 > 2)
        for n in range(4000)
    ]
    schema = (
        "surrogate_key string, main_aspect string, score double, is_unusual boolean"
    )
    ranked_df = unusual_trips.with_review_rank(create_small_df(session, rows, schema))

    rank_counters = {"fare": count(1), "extras": count(1)}
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert_same_rows(
        ranked_df,
        [
            (*row, next(rank_counters[row[1]]) if row[3] else None)
            for row in sorted_rows
        ],
    )
    assert next(rank_counters["fare"]) > 2000 and len(ranked_df.inputFiles()) > 8


def test_regression_keeps_all_categories_or_raises_above_feature_limit(
    spark, warehouse
):
    model = Regression((), ("vendor",), least_squares, prior_rows=1, default_score=0.0)
    train_df = spark.range(MAX_FEATURES + 1).selectExpr("id AS vendor", "id AS y")
    model.train(train_df.where("vendor < 300"), "y", warehouse.path("model"))
    assert warehouse.table("model").read().count() == 301
    with pytest.raises(ValueError, match="values of vendor"):
        model.train(train_df, "y", warehouse.path("model"))


def test_volume_monitor_flags_outage_and_spike_but_not_trend_or_seasonality(spark):
    rng = np.random.default_rng(10)
    start = day("2023-01-02")
    weekday_factors = [1.0, 1.1, 1.1, 1.2, 1.4, 0.8, 0.5]
    anomaly_factors = {50: 0.0, 61: 1.4}
    daily_rows = []
    for n in range(84):
        trip_count = int(
            rng.poisson(
                (2000 + 6 * n) * weekday_factors[n % 7] * anomaly_factors.get(n, 1.0)
            )
        )
        daily_rows.append(
            ("Queens", start + timedelta(days=n), trip_count, trip_count * 20.0)
        )
    daily_df = create_small_df(
        spark, daily_rows, "pickup_borough string, day date, trips long, revenue double"
    )

    ranges_df = expected_volume.compute_expected_ranges(daily_df)

    alerts_df = ranges_df.where(col("status").isin("low", "high")).select(
        "day", "measure", "status"
    )
    expected = [
        (start + timedelta(days=n), measure, status)
        for n, status in ((50, "low"), (61, "high"))
        for measure in ("trips", "revenue")
    ]
    assert_same_rows(alerts_df, expected)
    up_to_cutoff = col("day") <= start + timedelta(days=55)
    assert_same_frame(
        expected_volume.compute_expected_ranges(daily_df.where(up_to_cutoff)),
        ranges_df.where(up_to_cutoff),
    )


@pytest.mark.parametrize(
    ("query", "column"), list(zip(ML_QUERIES, MODEL_OUTPUT_COLUMNS))
)
def test_ml_queries_handle_edge_case_and_empty_input(
    spark, awkward_dir, empty_dir, query, column
):
    values = [row[0] for row in query(spark, awkward_dir).select(column).collect()]
    outputs = np.array(
        [value for value in values if value is not None or column != "expected"]
    )
    assert len(outputs) and np.isfinite(outputs).all() and (outputs >= 0).all()
    assert query(spark, empty_dir).isEmpty()
