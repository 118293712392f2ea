"""Estimate the metered tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from farelane.functions.clock import month_label, start_of_month
from farelane.functions.numbers import is_finite
from farelane.models.enrichment import is_plausible_trip

METERED_RATE_CODE = 1

# Miles and minutes are collinear if their squared correlation is this close to one.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariff(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Return each month's least-squares base fare, per-mile rate, per-minute rate and RMSE.

    With two regressors there is a closed-form solution in terms of covariances, so one aggregation
    fits all months. Months with too few metered trips or no unique solution are excluded.
    """
    metered_df = trips.filter(
        (col("rate_code_id") == METERED_RATE_CODE)
        & is_finite(col("fare_amount"))
        & is_plausible_trip()
    ).select(
        start_of_month(col("pickup_date")).alias("month"),
        col("fare_amount").alias("fare"),
        col("trip_distance").alias("miles"),
        (col("trip_duration_sec") / 60).alias("minutes"),
    )
    var_miles = var_pop("miles")
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop("miles", "minutes")
    cov_fare_miles = covar_pop("fare", "miles")
    cov_fare_minutes = covar_pop("fare", "minutes")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    per_mile = try_divide(
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes, determinant
    )
    per_minute = try_divide(
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes, determinant
    )
    base_fare = avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")
    var_residual = (
        var_pop("fare") - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    fits_df = metered_df.groupBy("month").agg(
        month_label(col("month")).alias("pickup_month"),
        count("*").alias("trips"),
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(greatest(var_residual, lit(0.0))).alias("rmse"),
        (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes).alias(
            "is_unique"
        ),
    )
    return fits_df.filter((col("trips") >= min_trips) & col("is_unique")).drop(
        "month", "is_unique"
    )
