"""ML queries that run against a directory of input tables. Predictions cover a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.dataset import Dataset
from farelane.domain import REPORTING_START
from farelane.learning import (
    demand,
    duration,
    expected_volume,
    tariff,
    tips,
    unusual_trips,
)
from farelane.sources.scratch import materialize
from farelane.warehouse import Warehouse

# Trip models are trained on pickups before this date and scored on pickups on or after it.
HOLDOUT_START = date(2023, 3, 1)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's metered tariff from the observed fares."""
    return tariff.fit_tariff(
        Dataset(spark, data_dir).trips("rate_code_id", "fare_amount")
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save the duration model, then return actual and predicted holdout durations."""
    dataset = Dataset(spark, data_dir)
    model_path = Warehouse.scratch(spark).path("duration_model")
    train_df, holdout_df = _split(dataset.trips(), holdout_start)
    duration.train_duration_model(train_df, dataset.zones, model_path)
    return duration.predict_durations(holdout_df, dataset.zones, model_path)


def generous_tip_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save the tip model, then predict generous-tip probability on holdout card trips."""
    dataset = Dataset(spark, data_dir)
    model_path = Warehouse.scratch(spark).path("tip_model")
    train_df, holdout_df = _split(
        dataset.trips(*tips.TIP_DETAIL_COLUMNS), holdout_start
    )
    tips.train_tip_model(train_df, dataset.zones, model_path)
    return tips.predict_generous_tips(holdout_df, dataset.zones, model_path)


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, week_start: date = date(2023, 3, 25)
) -> DataFrame:
    """Write and return one week of forecast and actual trips per pickup location and hour."""
    backtest_df = demand.backtest_week(
        Dataset(spark, data_dir).trips(), REPORTING_START, week_start
    )
    return Warehouse.scratch(spark).store("hourly_demand_forecast", backtest_df)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations by hourly demand profile."""
    return demand.cluster_locations_by_demand(Dataset(spark, data_dir).trips())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score and its breakdown, with all anomalies ranked for review."""
    facts = Dataset(spark, data_dir).facts(*unusual_trips.SCORED_DETAIL_COLUMNS)
    facts = materialize(facts.select(*unusual_trips.SCORED_COLUMNS))
    baselines_df = Warehouse.scratch(spark).store(
        "trip_norms", unusual_trips.fit_peer_baselines(facts)
    )
    return unusual_trips.with_review_rank(
        materialize(unusual_trips.score_trips(facts, baselines_df))
    )


def learned_volume_monitor(
    spark: SparkSession, data_dir: str, until: date | None = None
) -> DataFrame:
    """Compare each borough's daily trips and revenue with the range expected from earlier days.

    Days after `until`, by default the end of the latest delivery's month, get the status `stray`.
    """
    dataset = Dataset(spark, data_dir)
    until = until or expected_volume.get_delivery_end_date(dataset.raw)
    daily_df = expected_volume.aggregate_daily_by_borough(
        dataset.trips("total_amount"), dataset.zones, until=until
    )
    return expected_volume.compute_expected_ranges(daily_df, until=until)


def _split(trips: DataFrame, holdout_start: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into training and holdout sets by pickup date.

    Both filters are pushed down to the scan, so each record is staged only once.
    """
    pickup_date = col("pickup_date")
    return trips.filter(pickup_date < holdout_start), trips.filter(
        pickup_date >= holdout_start
    )
