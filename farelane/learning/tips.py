"""Predict whether a card trip gets a generous tip, defined as at least 20% of the fare."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log

from farelane.domain import PAYMENT_CODES
from farelane.functions.numbers import clamp, is_finite, round_to_multiple
from farelane.learning.regression import Regression, logistic
from farelane.models.enrichment import with_zone_names

# Trip detail columns needed to build the label and features.
TIP_DETAIL_COLUMNS = ("passenger_count", "payment_type", "fare_amount", "tip_amount")

# To avoid target leakage, neither the tip nor the total, which includes it, may be a feature.
_MODEL = Regression(
    numbers=("log_fare", "passengers"),
    categories=(
        "fare_band",
        "pickup_hour",
        "vendorid",
        "pu_borough",
        "pu_service_zone",
    ),
    estimator=logistic,
    prior_rows=10,
    default_score=0.0,
)


def train_tip_model(trips: DataFrame, zones: DataFrame, model_path: str) -> None:
    """Train the tip model on card trips and save it to `model_path`."""
    _MODEL.train(_build_card_trip_features(trips, zones), "generous", model_path)


def predict_generous_tips(
    trips: DataFrame, zones: DataFrame, model_path: str
) -> DataFrame:
    """Return each card trip's `generous` label and the probability predicted by the saved model."""
    probability = 1 / (1 + exp(-col("score")))
    scored_df = _MODEL.score(_build_card_trip_features(trips, zones), model_path)
    return scored_df.select(
        "surrogate_key", "generous", probability.alias("probability")
    )


def _build_card_trip_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the label and features for card trips only, since cash tips are not recorded."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    is_card_payment = col("payment_type") == PAYMENT_CODES["Credit Card"]
    valid_df = trips.filter(is_card_payment & is_finite(fare) & is_finite(tip))
    log_fare = log(clamp(fare, 1, 1000))
    return with_zone_names(valid_df, zones, ("borough", "service_zone")).withColumns(
        {
            "generous": 5 * F.round(tip * 100) >= F.round(fare * 100),
            "log_fare": round_to_multiple(log_fare, 0.1),
            "fare_band": round_to_multiple(log_fare, 0.5),
            "passengers": clamp(col("passenger_count"), 1, 6),
        }
    )
