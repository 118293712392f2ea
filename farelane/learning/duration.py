"""Predict trip duration from features available at pickup."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log

from farelane.domain import ORDINARY_TRIP_MAX_MILES, ORDINARY_TRIP_SECONDS
from farelane.functions.clock import HOURS_PER_DAY, is_weekend
from farelane.functions.numbers import clamp, round_to_multiple
from farelane.learning.regression import Regression, least_squares
from farelane.models.enrichment import is_plausible_trip, with_zone_names

# Traffic has a multiplicative effect on duration, so the model is linear in log space.
# This also targets the median duration, which keeps the absolute error low.
_MODEL = Regression(
    numbers=("log_miles", "log_miles_squared"),
    categories=(
        "hour_of_day_type",
        "pu_borough",
        "do_borough",
        "pu_service_zone",
        "do_service_zone",
        "pu_location_id",
        "do_location_id",
    ),
    estimator=least_squares,
    prior_rows=10,
    default_score=math.log(15 * 60),
)

# Distances below this many miles are meter noise.
_MIN_MILES = 0.1


def train_duration_model(trips: DataFrame, zones: DataFrame, model_path: str) -> None:
    """Train the duration model on plausible trips and save it to `model_path`."""
    train_df = _build_features(trips, zones).withColumn(
        "log_seconds", log("trip_duration_sec")
    )
    _MODEL.train(train_df, "log_seconds", model_path)


def predict_durations(trips: DataFrame, zones: DataFrame, model_path: str) -> DataFrame:
    """Return actual and predicted seconds per plausible trip, using the model at `model_path`."""
    return _MODEL.score(_build_features(trips, zones), model_path).select(
        "surrogate_key",
        col("trip_duration_sec").alias("actual_sec"),
        clamp(exp("score"), *ORDINARY_TRIP_SECONDS).alias("predicted_sec"),
    )


def _build_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    miles = clamp(col("trip_distance"), _MIN_MILES, ORDINARY_TRIP_MAX_MILES)
    log_miles = round_to_multiple(log(miles), 0.05)
    weekend_flag = is_weekend(col("pickup_date")).cast("int")
    enriched_df = with_zone_names(
        trips.filter(is_plausible_trip()), zones, ("borough", "service_zone")
    )
    return enriched_df.withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "hour_of_day_type": weekend_flag * HOURS_PER_DAY + col("pickup_hour"),
        }
    )
