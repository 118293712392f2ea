"""Approximate aggregates from sketches and samples that are much smaller than the trip data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    unix_date,
    when,
    xxhash64,
)

from farelane.dashboard.panels import filter_trips_by_selection
from farelane.dashboard.selection import Selection
from farelane.functions.clock import DAYS_PER_WEEK
from farelane.functions.numbers import is_finite
from farelane.models.enrichment import with_pickup_borough
from farelane.models.staging import TRIP_NATURAL_KEY, valid_records
from farelane.operators.sampling import stratified_sample
from farelane.schemas import PICKUP_TIME, ROUTE
from farelane.sources.scratch import materialize

QUANTILE_MEASURES = ("total_amount", "trip_distance", "trip_duration_sec")
QUANTILE_PERCENTS = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# HLL sketches have 2 ** lg_k registers: a standard error of 0.2% for trips and 0.6% for routes.
_TRIP_SKETCH_LG_K = 18
_ROUTE_SKETCH_LG_K = 15

# Previews downsample each borough's trips by this factor, subject to a minimum sample size.
_PREVIEW_DOWNSAMPLE_FACTOR = 100
_PREVIEW_MIN_SAMPLE_SIZE = 500


def estimate_trip_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of total amount, distance and duration per pickup borough."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]

    def summarize_measure(measure: str) -> Column:
        finite_value = when(is_finite(col(measure)), col(measure))
        return struct(
            lit(measure).alias("measure"),
            count(finite_value).alias("n"),
            percentile_approx(finite_value, probabilities, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )

    return (
        with_pickup_borough(trips, zones)
        .groupBy("pickup_borough")
        .agg(array(*map(summarize_measure, QUANTILE_MEASURES)).alias("measures"))
        .select("pickup_borough", inline("measures"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("percent", lit(list(QUANTILE_PERCENTS))[col("place")])
        .select("pickup_borough", "measure", "percent", "n", "estimate")
    )


def build_delivery_sketches(raw_trips: DataFrame) -> DataFrame:
    """Build a valid-row count and HLL trip sketch per delivery, without shuffling raw records."""
    trip_hash = xxhash64(*TRIP_NATURAL_KEY)
    return (
        valid_records(raw_trips, "source_month")
        .groupBy(col("source_month").alias("delivery"))
        .agg(
            count("*").alias("valid_rows"),
            hll_sketch_agg(trip_hash, _TRIP_SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per delivery and overall (`all`) from `build_delivery_sketches`."""
    overall = sketches.agg(
        lit("all").alias("delivery"),
        coalesce(F.sum("valid_rows"), lit(0)).alias("valid_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = least(hll_sketch_estimate("sketch"), "valid_rows").alias("est_trips")
    return sketches.unionByName(overall).select("delivery", "valid_rows", estimate)


def build_route_sketches(raw_trips: DataFrame) -> DataFrame:
    """Build a daily HLL sketch of routes. HLL ignores duplicates, so no deduplication is needed."""
    return (
        valid_records(raw_trips)
        .groupBy(col(PICKUP_TIME).cast("date").alias("day"))
        .agg(hll_sketch_agg(xxhash64(*ROUTE), _ROUTE_SKETCH_LG_K).alias("sketch"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct route counts from `build_route_sketches`."""
    window_7d = Window.orderBy(unix_date("day")).rangeBetween(
        1 - DAYS_PER_WEEK, Window.currentRow
    )
    return sketches.select(
        "day",
        hll_sketch_estimate("sketch").alias("est_routes"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)).alias(
            "est_routes_7d"
        ),
    )


def build_preview_sample(
    facts: DataFrame, dimension: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Build a deterministic, weighted sample of selected trips, stratified by pickup borough."""

    def get_sample_size(trip_count: Column) -> Column:
        return greatest(
            lit(_PREVIEW_MIN_SAMPLE_SIZE), ceil(trip_count / _PREVIEW_DOWNSAMPLE_FACTOR)
        )

    trips = filter_trips_by_selection(facts, dimension, selection)
    trip_amounts = materialize(
        trips.select("surrogate_key", "pickup_borough", "total_amount")
    )
    return stratified_sample(
        trip_amounts, "pickup_borough", "surrogate_key", get_sample_size
    )


def estimate_kpis(sample: DataFrame) -> DataFrame:
    """Estimate each borough's mean total amount and revenue from `build_preview_sample`."""
    return sample.groupBy("pickup_borough").agg(
        F.max("stratum_rows").alias("trips"),
        count("*").alias("sampled"),
        avg("total_amount").alias("est_avg_fare"),
        F.sum(col("weight") * col("total_amount")).alias("est_revenue"),
    )
