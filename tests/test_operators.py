"""Tests for relational operators, mostly against brute-force results on small random datasets."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from math import inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, explode, greatest, lit, when

from farelane.operators import series
from farelane.operators.clipping import sigma_clip
from farelane.operators.dedupe import deduplicate_by_key
from farelane.operators.frames import create_small_df, upsert
from farelane.operators.intervals import daily_peak_overlap, find_event_gaps
from farelane.operators.joins import (
    as_of_join,
    join_salted,
    join_skewed,
    look_up,
    salt_join_keys,
)
from farelane.operators.ledger import IncrementalAggregator
from farelane.operators.quantiles import exact_quantiles, locate_ranks
from farelane.operators.ranges import blocks_holding, blocks_tiling
from farelane.operators.ranking import top_k
from farelane.operators.sampling import stratified_sample
from tests.compare import assert_same_frame, assert_same_rows
from tests.records import day, moment


def make_grouped_values_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_small_df(spark, rows, "g string, x double")


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicate_by_key_orders_nan_after_numbers_and_nulls_last(spark, partitions):
    rows = [
        (1.0, 5.0, None),
        (1.0, 5.0, "b"),
        (1.0, 5.0, "B"),
        (1.0, 6.0, "A"),
        (1.0, 5.0, "B"),
    ]
    rows += [(None, None, "a"), (None, nan, "b"), (nan, nan, "a"), (nan, inf, "b")]
    df = create_small_df(spark, rows, "k double, a double, b string").repartition(
        partitions
    )
    expected = [(1.0, 5.0, "B"), (None, nan, "b"), (nan, inf, "b")]
    for order_by in (["a", "b"], ["a"], []):
        assert_same_rows(
            deduplicate_by_key(df, ["k"], order_by),
            [row[: len(order_by) + 1] for row in expected],
        )


def test_incremental_aggregator_excludes_retracted_rows_from_totals(spark):
    retained = {
        "plain": [1.5, 2.5, None],
        "huge": [1e300, 1e300],
        "infinite": [inf, 1.0],
        None: [None],
    }
    retracted = {
        name: [nan, inf, -inf, 1e300, 7.0, None] for name in (*retained, "emptied")
    }
    aggregator = IncrementalAggregator(["g"], ["x"])

    def make_deltas(groups, sign):
        return aggregator.entries(
            make_grouped_values_df(spark, groups).withColumn("s", lit(sign)), "s"
        )

    state_df = aggregator.balances(
        make_deltas(retained, 1).unionByName(make_deltas(retracted, 1))
    )
    totals_df = aggregator.totals(
        aggregator.balances(state_df.unionByName(make_deltas(retracted, -1)))
    )
    expected = [
        ("plain", 3, 4.0, 2.0),
        ("huge", 2, 2e300, 1e300),
        ("infinite", 2, inf, inf),
    ]
    assert_same_rows(totals_df, [*expected, (None, 1, None, None)])


def test_look_up_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    df = create_small_df(spark, [(1,), (2,), (None,)], "origin int")
    lookup_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], "id int, name string"
    )
    joined_df = look_up(df, lookup_df, ("origin", "id"), {"name": "origin_name"})
    assert_same_rows(joined_df, [(1, "a"), (1, "b"), (2, None), (None, None)])


def test_as_of_join_returns_latest_value_even_if_null(spark):
    df = create_small_df(
        spark, [(1, 1), (1, 2), (1, 2), (1, 4), (1, 9), (None, 5)], "k int, t int"
    )
    history_rows = [
        (1, 2, "a"),
        (1, 5, None),
        (1, None, "undated"),
        (None, 1, "no key"),
    ]
    history_df = create_small_df(spark, history_rows, "k int, t int, v string")
    expected = [
        (1, 1, None),
        (1, 2, "a"),
        (1, 2, "a"),
        (1, 4, "a"),
        (1, 9, None),
        (None, 5, None),
    ]
    assert_same_rows(as_of_join(df, history_df, "k", "t"), expected)


def test_top_k_ranks_start_at_one_per_group(spark):
    df = make_grouped_values_df(spark, {"a": [1.0, 3.0, 2.0], None: [9.0]})
    expected_per_group = [("a", 3.0, 1), ("a", 2.0, 2), (None, 9.0, 1)]
    assert_same_rows(top_k(df, [desc("x")], 2, ["g"]), expected_per_group)
    assert_same_rows(top_k(df, [desc("x")], 1), [(None, 9.0, 1)])


def test_upsert_overwrites_with_null_values_and_matches_null_keys(spark):
    target_df = create_small_df(
        spark, [(1, "old"), (2, "old"), (None, "old")], "k int, v string"
    )
    updates_df = create_small_df(
        spark, [(2, None), (3, "new"), (None, "new")], "k int, v string"
    )
    expected = [(1, "old"), (2, None), (3, "new"), (None, "new")]
    assert_same_rows(upsert(target_df, updates_df, ["k"]), expected)


def test_moving_average_is_row_based_and_previous_day_is_calendar_based(spark):
    daily_rows = [
        (day(f"2023-01-{n:02d}"), value)
        for n, value in ((1, 1), (2, 2), (3, 3), (10, 4))
    ]
    result_df = create_small_df(spark, daily_rows, "day date, x long").select(
        series.moving_average("x", "day", 3),
        series.running_total("x", "day"),
        series.previous_day_value("x", "day"),
    )
    assert_same_rows(
        result_df, [(1.0, 1, None), (1.5, 3, 1), (2.0, 6, 2), (3.0, 10, None)]
    )


def test_fill_missing_days_covers_range_endpoints_and_gaps(spark):
    days = [day(f"2023-01-0{n}") for n in range(1, 7)]
    observed = {("a", days[1]): 5, ("a", days[4]): 7, (None, days[5]): 1}
    daily_df = create_small_df(
        spark, [(*key, x) for key, x in observed.items()], "g string, day date, x int"
    )
    filled_df = series.fill_missing_days(
        daily_df, ["g"], "day", (lit(days[0]), lit(days[-1])), {"x": 0}
    )
    assert_same_rows(
        filled_df, [(g, d, observed.get((g, d), 0)) for g in ("a", None) for d in days]
    )


@pytest.mark.parametrize("size", [1, 16, 21])
def test_range_blocks_cover_each_position_exactly_once(spark, size):
    bounds = [
        (first, last) for first in range(-2, size + 2) for last in range(-2, size + 2)
    ]
    bounds += [(-700_000, 3_000_000), (-700_000, -600_000), (3_000_000, 3_000_001)]
    range_blocks_df = create_small_df(spark, bounds, "first int, last int").withColumn(
        "block", explode(blocks_tiling(col("first"), col("last"), size))
    )
    positions_df = spark.range(size).withColumn(
        "block", explode(blocks_holding(col("id"), size))
    )
    expected = [(a, b, p) for a, b in bounds for p in range(size) if a <= p <= b]
    assert_same_rows(
        range_blocks_df.join(positions_df, "block").drop("block"), expected
    )


@pytest.mark.parametrize("max_span_rows", [3, 1_000_000])
def test_exact_quantiles_match_numpy(spark, max_span_rows):
    rng = random.Random(2)
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(9) for _ in range(700)],
        "narrow": [100 + rng.random() * 1e-6 for _ in range(1500)],
        "ties": [7.0] * 400 + [float(rng.randrange(9)) for _ in range(200)],
        "zeros": [0.0, -0.0, 1e-300, -1e-300],
        None: [4.0],
    }
    df = make_grouped_values_df(spark, groups | {"only nulls": [None]})
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["g"], "x", quantiles, max_span_rows), expected
    )


def test_exact_quantiles_sort_nan_above_infinity(spark):
    groups = {
        "a": [1.0, 2.0, nan],
        "b": [1.0, inf, inf, nan],
        "c": [1.0, nan],
        "d": [-inf, 1.0],
    }
    medians_df = exact_quantiles(
        make_grouped_values_df(spark, groups), ["g"], "x", {"median": 0.5}, 1
    )
    assert_same_rows(
        medians_df, [("a", 3, 2.0), ("b", 4, inf), ("c", 2, nan), ("d", 2, -inf)]
    )


def test_locate_ranks_narrows_dense_group_to_max_span_rows(spark):
    df = spark.range(200_000).select(
        lit("hot").alias("g"), (5 + col("id") / 1e9).alias("x")
    )
    (span,) = locate_ranks(
        df, ["g"], "x", lambda n: [n / 2], max_span_rows=50
    ).collect()
    assert span["size"] <= 50
    assert span.before <= 100_000 < span.before + span["size"]


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    stratum = when(col("id") < 20_000, "big").when(col("id") < 20_007, "small")
    df = spark.range(20_050).withColumn("s", stratum)

    def draw_sample(input_df):
        return stratified_sample(
            input_df, "s", "id", lambda n: greatest(lit(10), ceil(n / 10))
        )

    sample_df = draw_sample(df)
    sampled_rows = sample_df.collect()
    sample_sizes = Counter(
        (row.s, row.stratum_rows, row.weight) for row in sampled_rows
    )
    assert sample_sizes == {
        ("big", 20_000, 10.0): 2000,
        ("small", 7, 1.0): 7,
        (None, 43, 4.3): 10,
    }
    assert len({row.id for row in sampled_rows}) == len(sampled_rows)
    quartile_counts = Counter(row.id // 5000 for row in sampled_rows if row.s == "big")
    assert all(420 < count < 580 for count in quartile_counts.values())
    assert_same_frame(draw_sample(df.repartition(3)), sample_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr("farelane.operators.joins._HOT_KEYS", 2)
    keys = [1] * 9 + [None] * 5 + [2, 2, 3, 4]
    df = create_small_df(spark, list(enumerate(keys)), "n int, k int")
    lookup_df = create_small_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string"
    )
    assert_same_frame(
        join_skewed(df, lookup_df, "k", 10**9, how), df.join(lookup_df, "k", how)
    )


def test_salted_join_distributes_hot_keys_and_matches_regular_join(spark):
    keys = [0] * 1000 + [None] * 5 + list(range(1000))
    df = create_small_df(spark, [(key,) for key in keys], "k int")
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "a"), (7, "b"), (None, "c")], "k int, v string"
    )
    assert_same_frame(join_salted(df, lookup_df, "k", 10**9), df.join(lookup_df, "k"))
    assert join_salted(df.limit(0), lookup_df, "k", 10**9).isEmpty()
    salted_df, replicated_lookup_df = salt_join_keys(df, lookup_df, "k")
    assert (
        salted_df.groupBy("k", "_salt").count().agg(F.max("count")).first()[0]
        < len(keys) / 5
    )
    assert replicated_lookup_df.filter("k = 7").count() == 1


def test_sigma_clip_matches_reference_implementation(spark):
    rng = random.Random(3)
    groups = {
        "heavy tail": [round(rng.paretovariate(1.5), 1) for _ in range(300)],
        "flat fare": [66.0] * 200 + [66.01, 70.0, 1e12],
        "huge and equal": [1e20 / 3] * 7,
        "too huge to square": [10.0] * 30 + [1e120, 1e200, 1.7e308],
        "odd": [5.0, nan, inf, None],
    }
    expected = []
    for name, values in groups.items():
        inliers = finite = [
            value for value in values if value is not None and isfinite(value)
        ]
        for passes in range(len(finite)):
            mean, threshold = (
                statistics.mean(inliers),
                3 * statistics.pstdev(inliers) + 0.01,
            )
            if all(abs(value - mean) <= threshold for value in inliers):
                expected.append(
                    (
                        name,
                        len(finite),
                        len(inliers),
                        mean,
                        min(inliers),
                        max(inliers),
                        passes,
                    )
                )
                break
            inliers = [value for value in inliers if abs(value - mean) <= threshold]
    df = make_grouped_values_df(spark, groups | {"nothing finite": [nan]})
    assert_same_rows(sigma_clip(df, ["g"], "x", 3, 0.01), expected)


def test_daily_peak_overlap_matches_brute_force(spark):
    rng = random.Random(4)
    intervals = []
    for _ in range(400):
        start = moment("2023-03-11 23:00") + timedelta(seconds=20 * rng.randrange(900))
        end = start + timedelta(seconds=20 * rng.choice([1, 2, 30, 200]))
        intervals.append((rng.choice(["a", "a", "b", None]), start, end))
    overlaps_by_group = defaultdict(list)
    for key, timestamp, _ in intervals:
        count = sum(
            other_key == key and start <= timestamp < end
            for other_key, start, end in intervals
        )
        overlaps_by_group[key, timestamp.date()].append((-count, timestamp))
    expected = [
        (*group, -min(overlaps)[0], min(overlaps)[1])
        for group, overlaps in overlaps_by_group.items()
    ]
    intervals_df = create_small_df(
        spark, intervals, "k string, a timestamp_ntz, b timestamp_ntz"
    )
    assert_same_rows(daily_peak_overlap(intervals_df, "k", "a", "b"), expected)


def test_find_event_gaps_returns_closed_and_ongoing_gaps_above_threshold(spark):
    times = [
        moment(f"2023-03-12 {t}")
        for t in ("00:10", "00:20", "03:20", "06:20:00.5", "07:00")
    ]
    events = [(1, time) for time in times]
    events += [(1, None), (2, times[0]), (2, times[0]), (3, times[3])]
    gaps_df = find_event_gaps(
        create_small_df(spark, events, "k int, t timestamp_ntz"), "k", "t", 3
    )
    expected = [
        (1, times[2], times[3], 10800.5, False),
        (2, times[0], times[4], 24600.0, True),
    ]
    assert_same_rows(gaps_df, expected)
